"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np

from licita.llm import exact_dedup, near_dedup, repeated_text
from licita.llm.components import connected_components

from .conftest import document_rows, prose


def test_exact_copies_keep_the_smallest_id_and_a_repeated_batch_changes_nothing(docs, no_docs, spark, tmp_dir):
    index = exact_dedup.open_index(spark, os.path.join(tmp_dir, "index"), buckets=4)
    normal = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in document_rows()}
    rows = [normal[r[0]] for r in document_rows()]
    want = sorted((k, min(i for i, t in normal.items() if t == normal[k]), rows.count(normal[k]))
                  for k in (r[0] for r in document_rows()))
    for _ in range(2):
        got = exact_dedup.deduplicate(docs, index).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
        assert spark.table(index).count() == len(set(rows))
    later = spark.createDataFrame([(-5, "two words"), (90, "new text"), (None, "no id")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, index).collect()} == {
        (-5, 5, False), (90, 90, True), (None, None, True)}
    assert exact_dedup.deduplicate(no_docs, index).count() == 0


def test_dropping_copies_keeps_the_columns(docs, spark, tmp_dir):
    left = exact_dedup.drop_copies(docs, exact_dedup.open_index(spark, os.path.join(tmp_dir, "other"), buckets=4))
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r[0] for r in document_rows()} - {1, 4}


def components_by_force(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    found = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and found[b] > found[a]:
                    found[b], changed = found[a], True
    return found


def test_near_copies_match_a_comparison_of_all_pairs(spark, docs, no_docs):
    got = {r.doc_id: r.component_id for r in near_dedup.group_near_duplicates(docs, 3, 85).collect()}
    assert got == components_by_force({r[0]: r[1] for r in document_rows()}, 3, 85)
    assert near_dedup.group_near_duplicates(no_docs).count() == 0


def test_a_chain_of_near_copies_is_one_group(spark):
    words, texts = prose(100, 7).split(), {}
    for k in range(40):  # each differs from the next in one word, the ends in forty
        words[2 * k] = f"changed{k}"
        texts[k] = " ".join(words)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.group_near_duplicates(table, 3, 85).collect()}
    assert got == components_by_force(texts, 3, 85) == dict.fromkeys(range(40), 0)


def test_links_join_components_once():
    sets = [range(20), range(1, 21), range(100, 120), range(2, 21)]
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    links = near_dedup.joining_links(np.arange(4), np.zeros(4), True, np.concatenate([np.array(s) for s in sets]), starts, 85)
    assert len(links) == 2 and {k for link in links for k in link} == {0, 1, 3}


def test_components_of_chains_loops_and_no_links(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(3, 2), (2, 1), (5, 5), (100, 10)]
    want = {**dict.fromkeys([*range(10, 61), 100], 10), 1: 1, 2: 1, 3: 1}
    table = spark.createDataFrame(links, "a long, b long")
    assert {r.node: r.component for r in connected_components(table).collect()} == want
    assert connected_components(table.where("a = b")).count() == 0


def test_repeated_passages_match_a_count_of_all_strings(spark, docs, no_docs):
    passage = prose(60, 9)
    more = [(100, prose(90, 10) + passage + prose(5, 11), None), (101, passage[3:] + prose(50, 12), None), (102, passage[:199], None)]
    rows = [(r[0], r[1]) for r in document_rows()] + [r[:2] for r in more]
    texts = [(k, (text or "").encode()) for k, text in rows]
    seen = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    want = []
    for k, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        want.append((k, bytes(b for b, g in zip(t, gone) if not g), sum(gone),
                     sum(g and not before for g, before in zip(gone, [False, *gone]))))
    got = repeated_text.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got.collect()) == sorted(want)
    assert repeated_text.remove_repeated(no_docs).count() == 0


def test_the_cover_has_every_distance():
    assert {int(a - b) % repeated_text.PERIOD for a in repeated_text.COVER for b in repeated_text.COVER} == set(range(repeated_text.PERIOD))

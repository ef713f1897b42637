"""Runs found through the automaton equal those of a direct search."""

from __future__ import annotations

import random

from licita.llm.periodic_runs import collapse_runs, find_runs, summarise_runs


def direct_search(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            run = words[start:at]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not shorter:
                found.append((start, len(run), period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_direct_search():
    chosen = random.Random(5)
    for _ in range(3000):
        words = chosen.choices(range(chosen.choice((1, 2, 3, 6))), k=chosen.randrange(40))
        for _ in range(chosen.randrange(3)):
            unit = chosen.choices(range(4), k=chosen.randint(1, 7))
            words += (unit * 9)[:chosen.randint(3, 5 * len(unit))] + chosen.choices(range(4), k=chosen.randrange(4))
        assert find_runs(words) == direct_search(words), words


def test_long_periods_and_long_texts():
    words = list(range(900)) * 5
    assert find_runs(words) == [(0, 4500, 900)]
    assert find_runs([7] * 30_000) == [(0, 30_000, 1)]
    assert find_runs(list(range(50_000))) == []


def test_texts_keep_one_period_of_each_run(spark, docs, no_docs):
    rows = [(1, "so a b a b\ta b a  b end"), (2, None), (3, ""), (4, "no no no no no"), (5, "x " * 12 + "y " * 6), (5, "z")]
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in
           collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got) == [(1, [(1, 8, 2)], "so a b end"), (2, [], ""), (3, [], ""), (4, [], "no no no no no"),
                           (5, [], "z"), (5, [(0, 12, 1), (12, 6, 1)], "x y")]
    assert collapse_runs(docs).count() == docs.count() and collapse_runs(no_docs).count() == 0


def test_summary_names_the_run_that_repeats_most(spark):
    rows = [(1, "a b c " * 5 + "q " * 7 + "a b " * 4), (2, "k " * 6 + ". " * 6), (3, None)]
    got = {r.doc_id: tuple(r)[1:6] for r in summarise_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (3, 15, 7, 1, 7000), 2: (2, 0, 6, 1, 6000), 3: (0, None, None, None, None)}

"""Quality, secrets, tokens, packing, page text and archives on small made-up rows."""

from __future__ import annotations

import base64
import glob
import hashlib
import os

import numpy as np
import pyarrow as pa

from licita.llm import byte_bpe, main_text, packing, quality_model, quality_rules, secret_scan, web_archive

from .conftest import document_rows, prose


def test_quality_rules_count_and_judge(spark, docs, no_docs):
    repeated = "one two three four five six seven eight nine ten"
    rows = [(k, prose(150, k), "en") for k in range(20)]
    rows += [(50, f"{repeated} {repeated} x\n{repeated}\n{repeated}", "en"), (51, "### " * 100, None),
             (52, prose(150, 60).upper() + "!!", "en"), (55, prose(150, 60).upper() + "!!", "xx"), (53, None, None), (54, " \n", "en")]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[k].kept for k in range(20))
    assert (got[50].n_words, got[50].n_repeat_words, got[50].n_dup_lines, got[50].base_failed) == (41, 40, 1, True)
    assert (got[51].n_symbols, got[51].word_chars, got[51].n_repeat_words) == (300, 300, 100)
    assert not got[52].base_failed and not got[52].kept
    assert got[55].kept  # nothing shows that this language is written otherwise
    assert [got[k].n_words for k in (53, 54)] == [0, 0] and not got[53].kept
    assert quality_rules.judge(docs).count() == len(document_rows())
    assert quality_rules.judge(no_docs).count() == 0
    assert quality_rules.drop_junk(docs).columns == docs.columns


def test_no_document_is_rejected_for_its_language(spark):
    def written(seed: int, *frequent: str) -> str:  # invented text with two frequent words in five
        words = prose(150, seed).split()
        return " ".join(frequent[(seed + k) % len(frequent)] if frequent and k % 5 < 2 else w for k, w in enumerate(words)
                        if frequent or w not in quality_rules.VOCABULARY)

    portuguese, dutch = ("o", "e", "do", "da", "em", "um", "os", "uma"), ("het", "een", "van", "te", "dat", "niet", "zijn")
    rows = [(k, written(k, "the", "of", "and", "to", "in", "is", "it"), "en") for k in range(30)]
    rows += [(100 + k, written(k, *portuguese), "pt") for k in range(30)]
    rows += [(200, written(1, *dutch), "nl"), (201, written(2, *dutch), None), (300, written(3), "pt"), (301, written(3), "en")]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {k for k, r in got.items() if not r.kept} == {300, 301}
    assert {k for k, r in got.items() if r.word_distance is None} == {201} == {k for k, r in got.items() if r.class_distance is None}


def test_verdicts_follow_from_the_references(spark):
    schema = "doc_id long, text string, lang string"
    phrases = " ".join("".join(chr(0x4E00 + (k * 7 + j * 13) % 500) for j in range(6)) for k in range(90))  # not a real text
    rows = [(100 + k, prose(150, k), "en") for k in range(25)] + [(10, phrases, "zh"), (11, phrases, None), (12, "#x " + prose(150, 12).upper(), "en")]
    table = spark.createDataFrame(rows, schema)
    whole = {r.doc_id: tuple(r) for r in quality_rules.judge(table).collect()}
    assert {k for k, r in whole.items() if not r[-1]} == {12}
    references = quality_rules.fit_references(table)
    alone = [tuple(quality_rules.judge(table.where(f"doc_id = {k}"), references).first()) for k in (100, 10, 12)]
    assert alone == [whole[k] for k in (100, 10, 12)]


def test_quality_model_learns_structure(spark, no_docs):
    rows = [(k, prose(60, k) if k % 3 else " ".join(w + "$$" for w in prose(60, k).split()), int(k % 3 > 0)) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit(table, table.where("doc_id < 200").select("doc_id", "quality"))
    held_out = {r.doc_id: r for r in quality_model.score(table.where("doc_id >= 200"), model).collect()}
    assert sum(held_out[k].predicted == int(k % 3 > 0) for k in held_out) >= 95
    odd = quality_model.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert len({r.score for r in odd}) == 1 and 0 <= odd[0].score <= 1
    assert quality_model.score(no_docs, quality_model.fit(no_docs, table.select("doc_id", "quality"))).count() == 0
    again = quality_model.fit(table.repartition(3), table.where("doc_id < 200").select("quality", "doc_id"))
    assert (again.vectors == model.vectors).all()


def test_pair_interactions_equal_their_sum_over_all_pairs():
    random = np.random.default_rng(0)
    model = quality_model.FactorisationMachine(np.ones(1), random.normal(size=9), random.normal(size=(9, 3)))
    x = random.normal(size=5)
    pairs = sum(model.vectors[i] @ model.vectors[j] * x[i] * x[j] for i in range(5) for j in range(i))
    raw, _ = model.sums(np.arange(5), x, np.array([0]))
    assert np.isclose(raw[0], 1 + model.weights[:5] @ x + pairs)


def test_secrets():
    # All credentials below are made up.
    key, word = "AKIA" + "Z" * 16, "aB3" * 8
    assert secret_scan.find_spans(f'é password = "abcdef" {key} {"0a" * 12}') == [(2, 20, "assign"), (22, 42, "access"), (43, 67, "hex")]
    assert secret_scan.find_spans("Token: abcde, AKIAZZ, 0a0a0a") == []
    assert secret_scan.find_spans('token:"token:abcdefgh') == []
    assert [k for *_, k in secret_scan.find_spans(f"{key} {word}")] == ["access", "random"]
    assert secret_scan.find_spans(word) == secret_scan.find_spans("user=anna https://example.org/x") == []
    assert [k for *_, k in secret_scan.find_spans(f"https://example.org/x user=anna {word}")] == ["endpoint", "identifier", "random"]
    assert secret_scan.find_spans(key + " " * 300 + word)[1:] == []


def test_addresses_of_pages_are_no_secrets():
    # All credentials and addresses below are made up.
    page = "see https://en.example.org/wiki/Battle1066OfHastings today"
    assert secret_scan.find_spans(page) == [] == secret_scan.find_spans(f"{page}, user: anna")
    assert secret_scan.find_spans(f"https://example.org/x {'aB3' * 8}") == []
    word = "aB3" * 8
    found = secret_scan.find_spans(f"user=anna postgres://anna:{word}@db.example.org/x")
    assert [k for *_, k in found] == ["identifier", "endpoint", "random"]


def test_secrets_assigned_without_spaces():
    # All credentials below are made up.
    key, word = "AKIA" + "Z" * 16, "aB3/" * 10
    for text in (f"aws_access_key_id={key}\naws_secret_access_key={word}\n",
                 f"export AWS_ACCESS_KEY_ID={key}\nexport AWS_SECRET_ACCESS_KEY='{word}'\n",
                 f"DB_USER=anna\nDB_KEY={word}\n",
                 f"DefaultEndpointsProtocol=https;AccountName=anna;AccountKey={word}==;EndpointSuffix=example.org"):
        found = {text[s:e].rstrip("=") for s, e, kind in secret_scan.find_spans(text) if kind == "random"}
        assert found == {word}, text
        assert word not in secret_scan.redact(text, secret_scan.find_spans(text))
    assert secret_scan.find_spans(f"checksum={word}") == []


def test_a_long_secret_is_near_what_follows_its_end():
    # All credentials below are made up.
    token = "token=" + "aB3." * 150
    assert [k for *_, k in secret_scan.find_spans(f"{token}\nlogin: anna")] == ["assign", "identifier"]
    assert [k for *_, k in secret_scan.find_spans(token + " " * 200 + "login: anna")] == ["assign", "identifier"]
    assert [k for *_, k in secret_scan.find_spans(token + " " * 201 + "login: anna")] == ["assign"]


def test_redaction_changes_only_secrets(spark, docs, no_docs):
    made_up = spark.createDataFrame([(1, "my password=abcdefgh ok", 99)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in secret_scan.redact_secrets(made_up).collect()] == [(1, "my [SECRET] ok", 14)]
    assert sorted(map(repr, secret_scan.redact_secrets(docs).collect())) == sorted(map(repr, docs.collect()))
    assert {len(r.spans) for r in secret_scan.scan_secrets(docs).collect()} == {0}
    assert secret_scan.scan_secrets(no_docs).count() == 0


ODD_TEXTS = ["", " ", "  a", "a  b", "a \n b", "a\n b\t c  ", "I'll  don't x", "🙂🙂 漢字 é", "=" * 37 + " " * 9 + "-" * 7, "ab" * 33 + "aaaaa",
             "<|endoftext|> x", "  x 　y", "x\r\n\r\n  y"]


def test_encoding_equals_the_rank_library(spark, docs, no_docs, tokenizers_folder):
    import tiktoken

    path = os.path.join(tokenizers_folder, "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    definition = byte_bpe.tokenizer_of_ranks(path)
    encoder = byte_bpe.Encoder(definition)
    random = np.random.default_rng(2)
    texts = ODD_TEXTS + ["".join(random.choice(list("aab -=.\n é漢"), 60)) for _ in range(3000)]
    for size in (1, 100):
        for at in range(0, len(texts), size):
            part = texts[at:at + size]
            assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(part))] == library.encode_ordinary_batch(part), part
    rows = byte_bpe.decode(byte_bpe.encode(docs, definition, offsets=True), definition).collect()
    originals = {r[0]: r[1] or "" for r in document_rows()}
    assert len(rows) == len(document_rows())
    for r in rows:
        assert bytes(r.decoded).decode() == originals[r.doc_id]
        assert len(r.starts) == len(r.ids) // 4 and r.starts == sorted(r.starts)
    assert byte_bpe.encode(no_docs, definition).count() == 0


def test_both_libraries_give_the_same_ids(tokenizers_folder):
    with open(os.path.join(tokenizers_folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    random = np.random.default_rng(6)
    texts = ODD_TEXTS + ["".join(map(chr, random.choice([32, 10, 39, 115, 116, 48, 233, 0x3000, 0x4e00, 0x1f600, *range(33, 700)], 50))) for _ in range(2000)]
    one, other = byte_bpe.Encoder(definition).encode(pa.array(texts)), byte_bpe.whole_text_encoder(definition)(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in one] == other


def test_packing_places_each_token_once(spark, docs, no_docs, tokenizers_folder):
    with open(os.path.join(tokenizers_folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    encoder = byte_bpe.Encoder(definition)
    single = docs.dropDuplicates(["doc_id"]).coalesce(1)
    rows = packing.pack(single, definition).collect()
    for doc_id, text in {r[0]: r[1] or "" for r in document_rows()}.items():
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == encoder.encode(pa.array([text]))[0] + bytes(4)
    sequences = {k: sorted((r for r in rows if r.sequence_id == k), key=lambda r: r.offset) for k in {r.sequence_id for r in rows}}
    sizes = [sum(len(r.ids) // 4 for r in s) for s in sequences.values()]
    assert all(r.offset == sum(len(x.ids) // 4 for x in s[:k]) for s in sequences.values() for k, r in enumerate(s))
    assert max(sizes) <= 1024 and len(sizes) * 1024 - sum(sizes) < 1024
    assert packing.pack(no_docs, definition).count() == 0


def test_differencing_balances_windows():
    sizes = np.random.default_rng(4).integers(1, 200, 400).tolist()
    windows = np.bincount(packing.differencing(sizes, 40), sizes, 40)
    assert windows.sum() == sum(sizes) and windows.max() - windows.min() <= 5


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>%s<aside>More</aside>
<form><p>Name</p></form><section id="comments"><p>First comment of a reader, which is as long as a paragraph of the text.</p></section>
<footer>&copy; 2024</footer></body></html>"""


def test_page_text():
    article = "<article><h1>A &amp; B</h1><p>One<br>two\n three <b>four</b>.<p>Short.</p><div class='ad'>Buy</div></article>"
    assert main_text.main_text(PAGE % article) == "A & B\n\nOne two three four.\n\nShort."
    prose_page = "<div><h2>Heading</h2><p>%s</p><p>Short.</p><p>%s</p></div><ul><li><a href='/x'>A link to another page</a></li></ul>"
    first, last = ("the cat of the house is in the garden and it was on the roof for a while " + w for w in ("today", "again"))
    assert main_text.main_text(PAGE % (prose_page % (first, last))) == f"Heading\n\n{first}\n\nShort.\n\n{last}"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""
    assert main_text.main_text("<article><p>cut of<p cla") == "cut of"


PROSE = [f"the {w} of the house is in the garden and it was on the roof for a while with the others" for w in ("cat", "dog", "bird")]


def test_an_article_does_not_decide_a_page_alone():
    body = "<div><h2>Heading</h2></div>" + "".join(f"<div>{p}</div>" for p in PROSE)
    teaser = "<article><h3><a href='/x'>Another story</a></h3><p>Read it too.</p></article>"
    for page in (body + teaser, teaser + body, f"<main>{body}{teaser}</main>"):
        assert main_text.main_text(PAGE % page) == "\n\n".join(["Heading", *PROSE])
    links = "<ul>%s</ul>" % "".join(f"<li><a href='/{k}'>Another story {k}</a></li>" for k in range(4))
    title = "<h1><a href='/this'>Title</a></h1>"
    article = f"<article>{title}<p>{PROSE[0]}</p>{links}<p>Short.</p></article>"
    assert main_text.main_text(PAGE % article) == f"Title\n\n{PROSE[0]}\n\nShort."
    assert main_text.main_text(PAGE % f"<article><p>Short.</p>{links}</article><p>By Ann</p>") == "Short."


def test_a_marked_class_does_not_remove_the_page():
    text, ad = "".join(f"<p>{p}</p>" for p in PROSE), "<div class='ad'>Buy</div>"
    comments = f"<ol class='comment-list'><li><article class='comment-body'><p>{PROSE[0]} too</p></article></li></ol>"
    for page in (f"<article class='post has-comments'>{text}{ad}</article>", f"<article class='share'>{text}</article>{comments}",
                 f"<div class='content with-sidebar'>{text}{ad}</div>", f"<div class='page sidebar'>{ad}{text}</div>",
                 f"<div class='share-enabled'><article>{text}</article>{comments}</div>",
                 f"<div class='widget'><main>{text}</main>{ad}</div><div class='related'><p>{PROSE[0]} too</p></div>"):
        assert main_text.main_text(PAGE % page) == "\n\n".join(PROSE), page
    assert main_text.main_text("<div class='page sidebar'><article>Short.</article></div>") == "Short."
    assert main_text.main_text("<div class='widget'>" * 3000 + PROSE[0]) == PROSE[0]


def test_broken_pages_are_read_in_one_pass():
    deep = 50_000
    for start in ("<div>", "<article>", "<b><hr>", "<span></i>", "<div class='menu-bar'>"):
        assert main_text.main_text(start * deep + PROSE[0]) == PROSE[0]
    assert main_text.main_text(f"<p>{PROSE[0]}</p>" + "<a " * deep) == PROSE[0]
    assert main_text.main_text(f"<p>{PROSE[0]}<!-- x <p>{PROSE[1]}") == PROSE[0]
    assert main_text.main_text(f"<p>{PROSE[0]}<!--><p>{PROSE[1]}<!-- a --!>") == f"{PROSE[0]}\n\n{PROSE[1]}"


def test_plain_footers_are_left_out():
    for footer in ("Copyright 2024 Acme", "© 2019-2024 Acme. All rights reserved.", "Copyright (c) 2024 Acme"):
        assert main_text.main_text(f"<div>{PROSE[0]}</div><div>Copyright law</div><div>{footer}</div>") == f"{PROSE[0]}\n\nCopyright law"


def test_archives_read_back(spark, tmp_dir):
    copy = "<p>é漢🙂 WARC/1.1\r\n\r\n\r\n</p>" * 60
    pages = {1: copy, 2: "small", 3: "small", 4: copy, 5: None, 6: "", 7: "é🙂" * 40_000, 8: copy, 9: copy + "."}
    table = spark.createDataFrame([(k, f"http://example.org/é {k}" if k % 2 else None, h, "x") for k, h in pages.items()],
                                  "page_id long, url string, html string, digest string")
    path = os.path.join(tmp_dir, "archives")
    archive_id = web_archive.write_archives(table, path, segment_bytes=50_001)
    got = {r.page_id: r for r in web_archive.read_archives(spark, path, archive_id).collect()}
    assert got.keys() == pages.keys()
    for k, html in pages.items():
        payload = (html or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[k].record_type, got[k].refers_to) == (("revisit", 8) if k in (1, 4) else ("response", None))
    assert web_archive.read_records(spark, path, archive_id).where("segmented").count() == 5
    lines = [line for part in glob.glob(f"{path}/part-*") for line in open(part, "rb").read().split(b"\r\n")]
    ids = [line for line in lines if line.startswith(b"WARC-Record-ID: <urn:uuid:")]
    assert len(ids) == len(set(ids)) == sum(line.startswith(b"WARC-Date: 2") for line in lines) == 1 + len(pages) + 4
    assert f"WARC-Record-ID: <urn:uuid:{archive_id}>".encode() in ids

    # Two pages of one id, both longer than a segment.
    twice = spark.createDataFrame([(1, None, "a" * 27_000), (1, None, "b" * 34_000), (1, None, "b" * 34_000)], "page_id long, url string, html string")
    again = os.path.join(tmp_dir, "again")
    sizes = web_archive.read_archives(spark, again, web_archive.write_archives(twice, again, segment_bytes=10_000)).select("payload_bytes", "payload_digest")
    assert sorted(map(tuple, sizes.collect())) == sorted((len(t), hashlib.sha1(t).hexdigest()) for t in (b"a" * 27_000, b"b" * 34_000, b"b" * 34_000))
    empty = os.path.join(tmp_dir, "empty")
    assert web_archive.read_archives(spark, empty, web_archive.write_archives(table.limit(0), empty)).count() == 0

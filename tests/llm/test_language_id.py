"""Languages are told apart on held-out rows, and odd texts get defined answers."""

from __future__ import annotations

import random

import numpy as np

from licita.llm import language_id

SYLLABLES = {"aa": ("ka", "lo", "mi", "ne"), "bb": ("sch", "ung", "ver", "lo"), "cc": ("éa", "que", "oi", "mi")}


def invented(language: str, seed: int, words: int = 40) -> str:
    chosen = random.Random(f"{language} {seed}")
    return " ".join("".join(chosen.choices(SYLLABLES[language], k=chosen.randint(1, 3))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rows = [(k, invented(language, k), language) for language in SYLLABLES for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs.where("doc_id >= 40"), language_id.fit(docs.where("doc_id < 40"))).collect()
    wanted = {text: language for k, text, language in rows if k >= 40}
    by_text = language_id.fit(docs.where("doc_id < 40")).predict(list(wanted))
    assert len(found) == 60 and all(0 <= r.score <= 1 for r in found)
    assert sum(language == right for (language, _), right in zip(by_text, wanted.values())) >= 58


def test_odd_texts(spark, docs, no_docs):
    languages = language_id.fit(spark.createDataFrame([(1, "the thing", "en"), (2, "das Ding", "de"), (3, None, "fr"), (4, "x", None)],
                                                      "doc_id long, text string, lang string"))
    assert languages.languages == ["de", "en"]
    found = languages.predict([None, "", "12 34 !?", "漢字漢字", "THE", "a"])
    assert [language for language, _ in found[:3]] == ["und"] * 3 and found[3] == ("de", 0.0)
    assert found[4] == ("en", 1.0)
    assert language_id.identify(docs, languages).count() == docs.count()
    assert language_id.identify(no_docs, languages).count() == 0
    none = language_id.fit(no_docs)
    assert none.predict(["the thing"]) == [("und", 0.0)]


def test_more_languages_than_bits_in_a_word():
    typical = {f"l{k:03}": np.arange(50 * k, 50 * k + 50, dtype=np.uint64) for k in range(130)}
    made = language_id.LanguageFilter.of(sorted(typical), typical)
    for k in (0, 63, 64, 129):
        first, *others = made.places(typical[f"l{k:03}"])
        masks = made.rows[first]
        for places in others:
            masks &= made.rows[places]
        assert made.counts(masks)[k] == 50 and sorted(made.counts(masks))[-2] < 5


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "Ein  langer, 12 Text -- mit Wörtern " * 20
    table = language_id.letter_table()
    whole = np.concatenate(list(language_id.hashed_sequences(text, table)))
    monkeypatch.setattr(language_id, "PART", 7)
    assert np.concatenate(list(language_id.hashed_sequences(text, table))).tolist() == whole.tolist()

"""Rule-based quality filtering with built-in functions only.

Counts of words, symbols, repeated lines and repeated passages reject the clearest
junk.  Each remaining document is compared with its language: the distribution of
character classes and of common words must lie near that of the language's other
documents, measured by the Jensen-Shannon distance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from licita.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words by language.  Those of other languages are counted in their documents.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "des", "auf", "für", "ist", "im", "dem", "ein"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "with", "as", "by"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con", "una"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "est", "que", "qui", "dans", "pour", "par"],
}
VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words})

# Words counted for a language without a list.
LISTED = 16
# Documents with fewer have too uneven a distribution to be judged by it.
LEAST_CHARS = 200
LEAST_WORDS = 80
MOST_CLASS_DISTANCE = 0.15
MOST_WORD_DISTANCE = 0.3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _only(text: Column, characters: str) -> Column:
    """Number of the text's characters in a character class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of eight words that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda o: F.sort_array(F.filter(F.transform(o, lambda x, k: F.when(
            (F.get(o, k - 1)["h"] == x["h"]) | (F.get(o, k + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull())))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda i, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), i - F.get(s, k - 1)))),
            F.lit(0), lambda total, n: total + n))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def by_language(values: dict[str, list]) -> Column:
    """The list that belongs to the row's ``lang``, null if there is none."""
    pairs = [x for lang, items in values.items() for x in (F.lit(lang), F.array(*map(F.lit, items)))]
    return F.try_element_at(F.create_map(*pairs), F.col("lang"))


def frequent_words(docs: DataFrame) -> dict[str, list[str]]:
    """The most frequent words of each language that has no list.  One row per language reaches
    the driver."""
    langs = [r.lang for r in docs.where(~F.col("lang").isin(*COMMON_WORDS)).select("lang").distinct().collect()]
    if not langs:
        return {}
    words = docs.where(F.col("lang").isin(*langs)).select("lang", let(_words(F.col("text")), lambda w: F.when(
        (F.size(w) >= 20) & (100 * _repeated_words(w) <= 30 * F.size(w)), w)).alias("words"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    rows = (words.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").count()
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LISTED)
            .groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("words")).collect())
    return {r.lang: r.words for r in rows}


def _counts(text: Column, frequent: dict[str, list[str]]) -> Column:
    """All counts of one text, as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_own(words: Column, own: Column) -> Column:
        return let(F.filter(words, lambda w: F.array_contains(own, w)), lambda c: F.concat(
            F.array(F.size(words) - F.size(c)), F.transform(own, lambda w: F.size(c) - F.size(F.array_remove(c, w)))))

    def of_words(words: Column) -> Column:
        common = F.filter(words, lambda w: w.isin(*VOCABULARY))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            let(common, lambda c: F.array(F.size(words) - F.size(c), *[F.size(c) - F.size(F.array_remove(c, w))
                                                                       for w in VOCABULARY])).alias("common"),
            (let(by_language(frequent), lambda own: F.when(own.isNotNull(), of_own(words, own))) if frequent
             else F.lit(None).cast("array<int>")).alias("own"))

    return F.struct(
        let(_words(text), of_words).alias("w"),
        F.length(text).alias("chars"),
        _only(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _only(text, r"\p{Lu}").alias("upper"), _only(text, r"\p{P}").alias("marks"))


def count_features(docs: DataFrame, frequent: dict[str, list[str]]) -> DataFrame:
    """``doc_id``, ``lang`` and the counts that the rules judge, for each row; null text counts as empty.
    ``own`` counts the words that ``frequent`` has for the row's language."""
    c = F.col("c")
    other = c["w"]["word_chars"] - c["upper"] - c["marks"]
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    return (docs.select("doc_id", "lang", _counts(F.coalesce("text", F.lit("")), frequent).alias("c"))
            .select("doc_id", "lang", "c.w.n_words", "c.w.word_chars", "c.n_symbols", "c.n_dup_lines",
                    "c.w.n_repeat_words", c["chars"].alias("chars"),
                    F.array(*[x.cast("double") for x in (c["upper"], c["marks"], other, c["chars"] - c["w"]["word_chars"])]).alias("classes"),
                    *[F.transform(f"c.w.{h}", lambda n: n.cast("double")).alias(h) for h in ("common", "own")])
            .withColumn("base_failed", (n_words < 20) | (100 * repeated > 30 * n_words)))


def language_references(counts: DataFrame, frequent: dict[str, list[str]]) -> dict[str, Row]:
    """Summed histograms (``classes``, ``common`` and ``own``) of each language with common
    words, over all documents that pass the basic rules and hold few symbols.  At most one row
    per language reaches the driver."""
    sizes = {"classes": 4, "common": len(VOCABULARY) + 1, "own": max(map(len, frequent.values()), default=0) + 1}
    sums = [F.array(*[F.sum(F.get(h, F.lit(i))) for i in range(n)]).alias(h) for h, n in sizes.items()]
    rows = counts.where(~F.col("base_failed") & (100 * F.col("n_symbols") <= F.col("word_chars"))
                        & F.col("lang").isin(*COMMON_WORDS, *frequent)).groupBy("lang").agg(*sums).orderBy("lang").collect()
    return {r.lang: r for r in rows if sum(r.common) > 0}


def shares(histogram: list[float | None]) -> list[float]:
    counts = [x for x in histogram if x is not None]
    return [x / sum(counts) for x in counts]


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram and a reference's shares; 1 for an empty one."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)

    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def divergence(n: Column) -> Column:
        terms = F.zip_with(counts, reference,
                           lambda x, q: part(x / n, (x / n + q) / 2) + part(q, (x / n + q) / 2))
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))

    return F.when(total > 0, let(total, divergence)).otherwise(1.0)


@dataclass
class References:
    """What each language looks like: its frequent words, where it has no list, and histograms."""

    frequent: dict[str, list[str]]
    histograms: dict[str, Row]


def fit_references(docs: DataFrame) -> References:
    """References of all languages in ``docs``, to judge this and later collections by."""
    frequent = frequent_words(docs)
    return References(frequent, language_references(stored(count_features(docs, frequent), "quality-counts"), frequent))


def judge(docs: DataFrame, references: References | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``lang``) with its counts and verdict.

    With ``references`` a document's verdict depends on nothing else; without them they are
    taken from ``docs``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated passages.
    ``class_distance`` and ``word_distance`` are the distances to the nearest of the listed
    languages and the document's own; null where the document is too short to be judged by
    them, or its language is unknown or has no reference.  ``kept`` is false if a rule fails;
    where the distances are null, only the basic rules decide.
    """
    frequent = references.frequent if references else frequent_words(docs)
    counts = stored(count_features(docs, frequent), "quality-counts")
    histograms = references.histograms if references else language_references(counts, frequent)
    listed, others = ({k: r for k, r in histograms.items() if (k in COMMON_WORDS) == known} for known in (True, False))

    def nearest(histogram: str, own: str) -> Column:
        distances = [jensen_shannon(F.col(histogram), F.array(*map(F.lit, shares(r[histogram])))) for r in listed.values()]
        if others:
            distances.append(F.when(F.col("lang").isin(*others), let(
                by_language({k: shares(r[own]) for k, r in others.items()}), lambda r: jensen_shannon(F.col(own), r))))
        return F.array_min(F.array(*distances)) if distances else F.lit(0.0)

    known = F.col("lang").isin(*histograms) if histograms else F.lit(False)
    return (counts.withColumn("class_distance", F.when((F.col("chars") >= LEAST_CHARS) & known, nearest("classes", "classes")))
            .withColumn("word_distance", F.when((F.col("n_words") >= LEAST_WORDS) & known, nearest("common", "own")))
            .withColumn("kept", ~F.col("base_failed")
                        & (F.coalesce("class_distance", F.lit(0.0)) <= MOST_CLASS_DISTANCE)
                        & (F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE))
            .drop("lang", "chars", "classes", "common", "own"))


def drop_junk(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the rows that the rules reject."""
    rejected = judge(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)

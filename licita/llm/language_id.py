"""Language of texts by which languages' frequent letter sequences they hold.

For each hashed sequence of letters, the rows of a Bloom filter hold one bit per language; bits
set in all of a sequence's rows name every language that it is typical of.  A text is given to
the language with most hits, after taking out those that the filter makes by chance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from licita.llm.storage import stored

# Letters in a sequence; one space stands for everything between two words.
LETTERS = 3
FILTER_ROWS, HASHES = 1 << 18, 3
# The filter is fitted on about this many documents of each language, chosen by a hash of their ids.
FITTED_DOCUMENTS = 2000
# A sequence is typical of a language if it makes up this part of the sequences there, and at
# least this share of its part in the language where it is most frequent.
LEAST_RATE, LEAST_SHARE = 1e-5, 0.25
UNKNOWN = "und"
# Characters that are looked at together, which bounds memory on long texts.
PART = 1 << 19
SPACE = ord(" ")


def letter_table() -> np.ndarray:
    """For each character the lower-case letter that it counts as, or a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for code in range(sys.maxunicode + 1):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def hashed_sequences(text: str, table: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the text's letter sequences, part by part; none for a text without letters."""
    before = np.array([SPACE], np.uint32)
    for at in range(0, len(text), PART):
        codes = table[np.frombuffer(text[at:at + PART].encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = np.concatenate((before, codes, [SPACE] if at + PART >= len(text) else [])).astype(np.uint64)
        codes = codes[np.concatenate(([True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)))]
        before = codes[1 - LETTERS:]
        sequences = len(codes) - LETTERS + 1
        if sequences > 0:
            found = np.zeros(sequences, np.uint64)
            for k in range(LETTERS):
                found = (found ^ codes[k:k + sequences]) * np.uint64(0x9E3779B97F4A7C15)
                found ^= found >> np.uint64(29)
            yield found


@dataclass
class LanguageFilter:
    """Bits of all languages, 64 to a column, in each row of the filter."""

    languages: list[str]
    rows: np.ndarray

    @staticmethod
    def places(hashes: np.ndarray) -> Iterator[np.ndarray]:
        """The filter rows of each hash."""
        for k in range(HASHES):
            yield (hashes * np.uint64(2 * k + 0xD1342543DE82EF95) >> np.uint64(40)) % np.uint64(FILTER_ROWS)

    @classmethod
    def of(cls, languages: list[str], typical: dict[str, np.ndarray]) -> LanguageFilter:
        """A filter of each language's typical sequences, given as hashes."""
        rows = np.zeros((FILTER_ROWS, -(-len(languages) // 64)), np.uint64)
        for k, language in enumerate(languages):
            for places in cls.places(typical[language]):
                rows[places, k // 64] |= np.uint64(1 << k % 64)
        return cls(languages, rows)

    def counts(self, rows: np.ndarray) -> np.ndarray:
        """In how many rows each language's bit is set."""
        return np.unpackbits(rows.view(np.uint8), axis=1, bitorder="little", count=len(self.languages)).sum(0, dtype=np.int64)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        table, found = letter_table(), []
        by_chance = np.minimum(self.counts(self.rows) / FILTER_ROWS, 0.99) ** HASHES
        for text in texts:
            hits, sequences = np.zeros(len(self.languages)), 0
            for hashes in hashed_sequences(text or "", table):
                first, *others = self.places(hashes)
                masks = self.rows[first]
                for places in others:
                    masks &= self.rows[places]
                hits, sequences = hits + self.counts(masks), sequences + len(hashes)
            hits = np.maximum(0, hits - sequences * by_chance) / (1 - by_chance)
            known = sequences and self.languages
            found.append((self.languages[hits.argmax()] if known else UNKNOWN, float(hits.max() / max(1e-9, hits.sum())) if known else 0.0))
        return found


def fit(docs: DataFrame, most: int = FITTED_DOCUMENTS) -> LanguageFilter:
    """A filter of the languages in ``lang``, from about ``most`` documents of each.

    Rows without a language are ignored.  Only a hash limit for each language is sent to the
    texts, so these are read in place; the driver gets at most 1 / LEAST_RATE sequences of each
    language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        for batch in batches:
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                for hashes in hashed_sequences(text.as_py() or "", table):
                    sequences, times = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(times), pa.string()), pa.array(sequences.view(np.int64)),
                                                      pa.array(times)], ["lang", "sequence", "n"])

    known = docs.where("lang IS NOT NULL").withColumn("place", F.xxhash64(F.col("doc_id").cast("string")))
    first = Window.partitionBy("lang").orderBy("place")
    limits = (known.select("lang", "place").withColumn("k", F.row_number().over(first)).where(F.col("k") <= most)
              .groupBy("lang").agg(F.max("place").alias("last")))
    chosen = known.join(F.broadcast(limits), "lang").where(F.col("place") <= F.col("last"))
    counts = stored(chosen.select("lang", "text").mapInArrow(count, "lang string, sequence long, n long")
                    .groupBy("lang", "sequence").agg(F.sum("n").alias("n")), "letter-sequences")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    typical = rates.withColumn("most", F.max("rate").over(Window.partitionBy("sequence"))).where(
        (F.col("rate") >= LEAST_RATE) & (F.col("rate") >= LEAST_SHARE * F.col("most")))
    listed = typical.select("lang", "sequence").toArrow().to_pandas()
    sequences = {language: part.to_numpy().view(np.uint64) for language, part in listed.groupby("lang")["sequence"]}
    return LanguageFilter.of(sorted(sequences), sequences)


def identify(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``doc_id``, ``language`` and ``score`` (0 to 1, the share of the hits that are this
    language's) of each row's ``text``.

    Null texts and texts without a letter get ``und`` and 0.  A text in an unknown script has no
    hits: it gets the first language and 0.  Whole texts are read; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found, scores = zip(*languages.predict(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                                 ["doc_id", "language", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, language string, score double")

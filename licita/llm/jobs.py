"""Jobs over the text tables: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.llm import (byte_bpe, exact_dedup, language_id, main_text, near_dedup, packing, quality_model, quality_rules,
                        repeated_text, secret_scan, web_archive)
from licita.llm.storage import read_table
from licita.plans.workspace import scratch


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its ids."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        pieces = packing.pack(read_table(spark, folder, "documents"), f.read())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts of the certain kinds and all spans as text."""
    kinds = list(secret_scan.CERTAIN)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return secret_scan.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *map(count, kinds), F.sha2(written(certain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 200 bytes, and a digest of the rest."""
    return repeated_text.remove_repeated(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' counts, distances and verdict for each document."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by a model that never sees a third of the labels, chosen
    by a checksum of the id, so that its accuracy can be measured on them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    model = quality_model.fit(docs, labels)
    return quality_model.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    definition = byte_bpe.tokenizer_of_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(read_table(spark, folder, "documents"), definition, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words."""
    return near_dedup.group_near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, found through a new digest index."""
    index = exact_dedup.open_index(spark, scratch(spark, "digest-index"))
    return exact_dedup.deduplicate(read_table(spark, folder, "documents"), index)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page as it reads back from newly written archives."""
    path = scratch(spark, "archives")
    return web_archive.read_archives(spark, path, web_archive.write_archives(read_table(spark, folder, "pages"), path))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document by a filter that never sees a third of the documents, chosen by
    a checksum of the id, so that its accuracy can be measured on them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return language_id.identify(docs, language_id.fit(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")

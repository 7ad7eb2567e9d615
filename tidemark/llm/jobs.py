"""The operators applied to the tables in a folder; each job is ``job(spark, root)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    codes, languages, minhash, mixing, packing, pii, quality, repeats, scoring, secrets, sharding, vectors,
)
from tidemark.session import cut_lineage


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """All documents shuffled into shards whose row counts differ by one at most."""
    docs = sharding.shuffle_into_shards(_table(spark, root, "documents"), shards)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, root: str, max_repeats: float = 1.5) -> DataFrame:
    """The documents in mixing order: sources made more equal, none repeated over ``max_repeats`` times."""
    return mixing.mix(_table(spark, root, "documents"), max_repeats).select("doc_id", "source", "epoch", "place")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbol, line and repetition counts of every document, and whether it is kept."""
    return quality.judge(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: exact spans counted by kind, and all spans."""
    found = pii.find(_table(spark, root, "documents").select("doc_id", "text"), pii.SpanModel(spark))
    return found.select(
        "doc_id",
        *[_count_of("exact", kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(span_list(F.col("exact")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: exact spans counted by kind, and all spans."""
    found = secrets.find(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[_count_of("exact", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(span_list(F.col("exact")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def pack_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of 4,096, one row per piece."""
    return packing.pack(_table(spark, root, "documents"), tokenizer_file).drop("token_ids")


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """The log10 chance of every document's text, learned from six sevenths of the documents."""
    docs = _table(spark, root, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return scoring.score(docs, fold != 2, scoring.in_blocks(docs))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies by four-word shingles, one document kept of each."""
    return minhash.near_duplicates(_table(spark, root, "documents"), size=4)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur elsewhere too."""
    found = repeats.remove_repeats(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's near copies of the same label, one vector kept of each group."""
    return vectors.near_duplicates(_table(spark, root, "embeddings"))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = languages.fit(docs.where(F.coalesce(~held_out, F.lit(True))))
    return languages.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight code bytes, with its own squared error and that of its label."""
    found, books = codes.compress(_table(spark, root, "embeddings"))
    found = cut_lineage(found, "vector-codes")
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

"""Turn raw documents into packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame that :func:`run` writes as
Parquet and reads back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import minhash, mixing, packing, pii, quality
from tidemark.session import cut_lineage


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs).where("kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return minhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    found = pii.find(docs, pii.SpanModel(spark))
    masked = found.withColumn("text", pii.mask(found.text, found.spans))
    return masked.selectExpr(*["cast(length(text) as long) n_chars" if c == "n_chars" else c for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that small sources carry more weight."""
    return mixing.mix(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokens packed into sequences, one row per piece."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet`` and return the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), f"corpus-{name}")
    return docs

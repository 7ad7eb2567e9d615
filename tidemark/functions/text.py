"""Text expressions: maker-name folding and word sets.

Maker names arrive in several spellings (case, extra or non-breaking spaces). Folding
applies Unicode compatibility normalisation (NFKC), which Spark has no built-in for, so
it runs in an Arrow-batched pandas UDF. To keep Python off the hot path the UDF is
applied to the *distinct* raw spellings only and the result is joined back; that side
is small (one row per spelling), so adaptive execution broadcasts it when its measured
size is under the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_name(value: str | None) -> str | None:
    """NFKC-normalise, trim, collapse inner white space to one space, lower-case."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", value).split()).lower()


def fold_name_udf(column: Column) -> Column:
    """``fold_name`` as an Arrow-batched pandas UDF over a string column.

    The function shipped to Python workers is built here and refers to nothing in this
    package, so it is serialised by value and workers need not have the package
    installed.
    """
    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda v: " ".join(ud.normalize("NFKC", v).split()).lower(), na_action="ignore")

    return F.pandas_udf(fold, T.StringType())(column)


def with_folded(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out`` = folded ``column``, computing the fold once per distinct spelling."""
    spellings = (
        df.select(F.col(column).alias("_spelling")).where(F.col("_spelling").isNotNull()).distinct()
        .withColumn("_folded", fold_name_udf(F.col("_spelling")))
    )
    joined = df.join(spellings, df[column] == spellings["_spelling"], "left")
    return joined.drop("_spelling").withColumnRenamed("_folded", out)


# Words: maximal runs of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def word_set(text: Column | str) -> Column:
    """Distinct lower-cased words of a text, as an array."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0))


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two distinct-word arrays; 1.0 when both are empty."""
    union = F.size(F.array_union(a, b))
    inter = F.size(F.array_intersect(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(inter.cast("double") / union.cast("double"))

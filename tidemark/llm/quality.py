"""Document quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in SQL expression of the text, so a rule run is one scan with no
shuffle and no user function. ``RULES`` is data: callers pass their own table to change it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import WORD, let, words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8  # a power of two: run hashes are built by doubling

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in that is was for with on as it be are by from at or an he this not "
    "der die und das von zu mit den im ist ein eine nicht sich dem auf des "
    "la le les et du une dans qui est sur au pas pour que un il "
    "el en los se del las por con para es al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep documents whose ``measure`` lies in [low, high]; only texts of ``from_words`` up are judged."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0


#: Ratios a clean document keeps within. Short texts vary more, so some rules start later.
RULES = (
    Rule("mean_word_chars", 2.0, 14.0),
    Rule("symbols_per_word", high=0.05),
    Rule("marks_per_word", high=0.2),
    Rule("upper_case_share", high=0.4),
    Rule("stop_word_share", low=0.05, from_words=50),
    Rule("dup_line_share", high=0.5),
)


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a ``WINDOW``-word run that occurs at least twice among ``tokens``.

    Runs are compared by 64-bit hash. Only texts with a repeated run pay for the sort that
    finds where the repeats are.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when(
                (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"])),
            lambda i: i.isNotNull()))
        return F.aggregate(
            F.sort_array(starts),
            F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
            lambda a, i: F.struct((i + WINDOW).alias("end"),
                                  (a["n"] + i + WINDOW - F.greatest(i, a["end"])).cast("long").alias("n")),
            lambda a: a["n"])

    def paired(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    def runs(w: Column) -> Column:
        """A hash per run, built from hashes of its halves, quarters and words."""
        return let(F.transform(w, lambda x: F.xxhash64(x)), lambda one: let(
            paired(one, 1), lambda two: let(paired(two, 2), lambda four: F.slice(
                paired(four, 4), 1, F.size(w) - (WINDOW - 1)))))

    return let(tokens, lambda w: F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(
        let(runs(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
            .otherwise(covered(h)))))


def measures(text: Column) -> Column:
    """A struct of counts over a whole text; every count is 0 for NULL."""
    text = F.coalesce(text, F.lit(""))
    stop = [*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("lines"),
                                      (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeats"))).alias("line"),
        repeated_words(w).alias("n_repeat_words"),
        count("[!?]{2}").alias("marks"),
        count(r"\p{Lu}").alias("upper"),
        F.size(F.filter(w, lambda x: x.isin(*stop))).cast("long").alias("stop"),
    ))


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the measured counts, ``base_failed`` and the verdict ``kept``.

    A NULL or empty text has no words and fails. Repeated rows are judged alike. Input
    columns that bear the name of a result column are replaced.
    """
    out = docs.withColumn("__m", measures(F.col(text)))
    m = F.col("__m")
    n = F.greatest(m["n_words"], F.lit(1))
    ratios = {
        "mean_word_chars": m["word_chars"] / n,
        "symbols_per_word": m["n_symbols"] / n,
        "marks_per_word": m["marks"] / n,
        "upper_case_share": m["upper"] / F.greatest(m["word_chars"], F.lit(1)),
        "stop_word_share": m["stop"] / n,
        "dup_line_share": m["line"]["repeats"] / F.greatest(m["line"]["lines"], F.lit(1)),
    }
    passed = F.lit(True)
    for rule in rules:
        passed &= (m["n_words"] < rule.from_words) | ratios[rule.measure].between(rule.low, rule.high)
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return out.withColumns({
        "n_words": m["n_words"], "word_chars": m["word_chars"], "n_symbols": m["n_symbols"],
        "n_dup_lines": m["line"]["repeats"], "n_repeat_words": m["n_repeat_words"],
        "base_failed": failed, "kept": ~failed & passed,
    }).drop("__m")

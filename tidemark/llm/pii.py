"""Find and mask personal data with SQL expressions only.

Exact patterns give the certain spans. Looser generators propose further candidates, which
may overlap: spelled-out addresses, phone numbers without a country code, short card
numbers. Boosted trees score each candidate by its form and its surroundings, and a
threshold calibrated per kind on held-out examples decides. The trees are compiled to a
column expression, so a corpus is searched in one scan without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import let

KINDS = ("email", "ip", "card", "phone")
CONTEXT = 40

#: Exact forms. A match may start only where a run of its characters does (or where the last
#: match ended), which keeps the search linear on long runs and changes no match.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose forms, by kind.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{2,64} ?(?:\[at\]|\(at\)| at ) ?[a-z0-9-]{2,63}"
             r"(?: ?(?:\[dot\]|\(dot\)| dot ) ?[a-z0-9-]{2,24}){1,4}(?![a-z0-9])",
    "card": r"(?<![0-9+.,-])[0-9](?:[\x20-]?[0-9]){12,14}(?![0-9.,-]*[0-9])",
    "phone": r"(?<![0-9+.,/-])(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.,/-]*[0-9])",
}
OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CONTEXT_WORDS = {
    "phone": r"(?i)\b(?:call|tel|phone|mobile|cell|fax|ring|telefon|tel[eé]fono|t[eé]l[eé]phone|text)\b",
    "card": r"(?i)\b(?:card|visa|amex|credit|debit|karte|carte|tarjeta)\b",
    "email": r"(?i)\b(?:mail|e-mail|email|contact|write|reach|address|correo)\b",
    "other": r"(?i)\b(?:order|invoice|isbn|part|serial|page|version|ticket|item|no|ref|sum|total|id)\b",
}

SPAN = "array<struct<start:int,end:int,found:string,before:string,after:string>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return let(_digits(found), lambda d: F.length(d).between(16, 19) & _luhn(d))
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches with code point positions and nearby text.

    The text between matches comes from a split by the same pattern; positions are sums of
    the lengths passed.
    """
    def place(found: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda gaps: F.aggregate(
            F.transform(found, lambda m, i: F.struct(
                m.alias("found"), F.length(m).alias("size"), F.length(F.get(gaps, i)).alias("gap"),
                F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after"))),
            F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out")),
            lambda a, m: F.struct(
                (a["at"] + m["gap"] + m["size"]).alias("at"),
                F.concat(a["out"], F.array(F.struct(
                    (a["at"] + m["gap"]).alias("start"), (a["at"] + m["gap"] + m["size"]).alias("end"),
                    m["found"].alias("found"), m["before"].alias("before"), m["after"].alias("after")))).alias("out")),
            lambda a: a["out"]))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, place(found)).otherwise(F.array().cast(SPAN)))


def exact_spans(text: Column) -> Column:
    """Certain spans as ``array<struct<kind, start, end>>``, by kind in the order of ``KINDS``, then start."""
    def one(kind: str) -> Column:
        found = F.transform(F.filter(matches(text, EXACT[kind]), lambda m: _valid(kind, m["found"])),
                            lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"]))
        return F.when(F.contains(text, F.lit("@")), found).otherwise(F.slice(found, 1, 0)) if kind == "email" else found

    return F.concat(*[one(kind) for kind in KINDS])


def features(kind: str, m: Column) -> list[Column]:
    """Form and surroundings of one candidate, as numbers."""
    found, near = m["found"], F.concat(m["before"], F.lit(" "), m["after"])
    flag = lambda c: c.cast("double")
    return [
        F.lit(float(LOOSE_KINDS.index(kind))),
        F.length(_digits(found)).cast("double"),
        F.length(found).cast("double"),
        F.regexp_count(found, F.lit(r"[\x20.-]")).cast("double"),
        flag(found.rlike(r"[\[(]")),
        flag(F.when(F.lit(kind == "card"), _luhn(_digits(found))).otherwise(F.lit(False))),
        flag(near.rlike(CONTEXT_WORDS[kind])),
        flag(near.rlike(CONTEXT_WORDS["other"])),
        flag(m["before"].rlike(r"[$€£#]\x20?$")),
    ]


LOOSE_KINDS = tuple(LOOSE)

#: Made-up training sentences: kind, whether it is personal data, text before, form, text after.
#: ``9`` stands for any digit and ``x`` for any letter.
EXAMPLES = (
    ("phone", 1, "please call ", "(999) 999-9999", " before noon"),
    ("phone", 1, "my phone is ", "999-999-9999", ", thanks"),
    ("phone", 1, "tel. ", "999 999 9999", " or fax"),
    ("phone", 1, "mobile ", "999.999.9999", " at night"),
    ("phone", 1, "you can text me on ", "9999 999 999", "."),
    ("phone", 0, "order no ", "999-999-9999", " was sent"),
    ("phone", 0, "isbn ", "999-999-9999", " second print"),
    ("phone", 0, "counts of ", "999 999 9999", " in each row"),
    ("phone", 0, "the total is ", "99 999 999", " units"),
    ("phone", 0, "serial ", "9999.9999.9999", " on the back"),
    ("phone", 0, "between ", "999 9999 9999", " and more"),
    ("card", 1, "amex card ", "999999999999999", " valid until"),
    ("card", 1, "paid by credit card ", "9999 999999 99999", " today"),
    ("card", 0, "ticket ", "99999999999999", " is closed"),
    ("card", 0, "item ", "9999999999999", " in stock"),
    ("card", 0, "a count of ", "999999999999999", " rows"),
    ("email", 1, "mail me: ", "xxxxx.xxx [at] xxxxxx [dot] com", " any time"),
    ("email", 1, "contact ", "xxxx(at)xxxxxxx(dot)org", " for help"),
    ("email", 1, "reach me: ", "xxxxxx at xxxxx dot net", " please"),
    ("email", 0, "she looked ", "xxxxxx at xxx dot xxxxxxx", " and left"),
    ("email", 0, "we stared ", "xxx at xxxxx dot xxxx", " on the map"),
)


def _training_rows(spark: SparkSession, copies: int) -> DataFrame:
    """``copies`` variants of every example with features, label and a fold number."""
    table = spark.createDataFrame(
        list(EXAMPLES), "kind string, label int, before string, form string, after string")
    spelled = F.array_join(F.transform(F.split("form", ""), lambda c, i: (
        F.when(c == "9", F.pmod(F.xxhash64("copy", "form", i), F.lit(10)).cast("string"))
        .when(c == "x", F.char(F.pmod(F.xxhash64("copy", "form", i), F.lit(26)) + 97)).otherwise(c))), "")
    rows = table.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).withColumn(
        "text", F.concat("before", spelled, "after"))
    parts = []
    for kind in LOOSE:
        found = rows.where(F.col("kind") == kind).withColumn("m", F.explode(matches(F.col("text"), LOOSE[kind])))
        parts.append(found.select("kind", "label", "copy", *[
            c.alias(f"f{i}") for i, c in enumerate(features(kind, F.col("m")))]))
    return reduce(DataFrame.unionByName, parts)


def _tree(node, inputs: list[Column]) -> Column:
    if node.numDescendants() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(inputs[split.featureIndex()] <= float(split.threshold()),
                  _tree(node.leftChild(), inputs)).otherwise(_tree(node.rightChild(), inputs))


class SpanModel:
    """Boosted trees over candidate spans and one threshold per kind.

    Fitted on ``copies`` variants of each entry of ``EXAMPLES`` (a fixed, bounded training
    set): every fourth is held out, and a kind's threshold is the lowest score from which
    on ``precision`` of its held-out candidates are personal data.
    """

    def __init__(self, spark: SparkSession, copies: int = 40, precision: float = 0.99) -> None:
        rows = _training_rows(spark, copies).coalesce(1).cache()
        names = [c for c in rows.columns if c[0] == "f"]
        train = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("copy % 4 != 0"))
        fitted = GBTClassifier(maxIter=12, maxDepth=3, seed=7, checkpointInterval=-1).fit(train)
        self._trees = [(w, t._call_java("rootNode")) for w, t in zip(fitted.treeWeights, fitted.trees, strict=True)]
        held = rows.where("copy % 4 = 0").select("kind", "label", self.score([F.col(c) for c in names]).alias("score"))
        above = Window.partitionBy("kind").orderBy(F.desc("score"))
        right = held.withColumn("share", F.avg("label").over(above)).where(F.col("share") >= precision)
        self.thresholds = {r["kind"]: r["score"] for r in right.groupBy("kind").agg(F.min("score").alias("score")).collect()}
        rows.unpersist()

    def score(self, inputs: list[Column]) -> Column:
        """The margin of the boosted trees; above 0 means personal data is more likely."""
        return reduce(lambda a, b: a + b, [F.lit(w) * _tree(node, inputs) for w, node in self._trees])

    def _accepted(self, text: Column, kind: str, threshold: float) -> Column:
        """Candidates of one kind that reach its threshold, the best first when sorted."""
        marks = r"(?i)[\[( ]dot[\]) ]" if kind == "email" else r"[0-9][)\x20.-]?[\x20.-]?[0-9]{3}"
        scored = F.transform(matches(text, LOOSE[kind]), lambda m: let(
            F.array(*features(kind, m)), lambda f: F.struct(
                (-self.score([f[i] for i in range(9)])).alias("loss"), F.lit(kind).alias("kind"), m["start"], m["end"])))
        none = F.array().cast("array<struct<loss:double,kind:string,start:int,end:int>>")
        return F.when(text.rlike(marks), F.filter(scored, lambda c: c["loss"] <= -threshold)).otherwise(none)

    def spans(self, text: Column, exact: Column) -> Column:
        """Accepted candidates that touch no exact span, and of overlapping ones the best."""
        found = [self._accepted(text, kind, threshold) for kind, threshold in sorted(self.thresholds.items())]
        if not found:
            return F.array().cast("array<struct<kind:string,start:int,end:int>>")
        touches = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
        free = F.filter(F.concat(*found), lambda c: ~F.exists(exact, lambda e: touches(c, e)))
        best = let(F.sort_array(free), lambda s: F.filter(s, lambda c, i: ~F.exists(
            F.slice(s, 1, i), lambda other: touches(c, other))))
        return F.transform(best, lambda c: F.struct(c["kind"], c["start"], c["end"]))


def find(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with ``exact`` and ``spans``, arrays of (kind, start, end) in code points, end exclusive.

    ``spans`` holds the exact spans and those the model adds, by kind, then start. A NULL or
    empty text has none. Input columns with these two names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    order = lambda a: F.transform(F.sort_array(F.transform(a, lambda s: F.struct(
        rank(s).alias("k"), s["start"], s["end"], s["kind"]))), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    found = let(exact_spans(body), lambda e: F.struct(e.alias("exact"), order(F.concat(e, model.spans(body, e))).alias("spans")))
    return docs.withColumn("__found", found).withColumns(
        {"exact": F.col("__found.exact"), "spans": F.col("__found.spans")}).drop("__found")


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    merged = F.aggregate(
        by_start, F.array().cast("array<struct<start:int,end:int,kind:string>>"),
        lambda out, s: let(F.get(out, F.size(out) - 1), lambda last: F.when(
            last["end"] > s["start"],
            F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.struct(
                last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind")))))
            .otherwise(F.concat(out, F.array(s)))))
    cut = let(merged, lambda m: F.concat(
        F.array_join(F.transform(m, lambda s, i: let(F.coalesce(F.get(m, i - 1)["end"], F.lit(0)), lambda at: F.concat(
            F.substring(text, at + 1, s["start"] - at), F.lit("["), F.upper(s["kind"]), F.lit("]")))), ""),
        F.substring(text, F.get(m, F.size(m) - 1)["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)

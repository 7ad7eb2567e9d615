"""Seeding the feature table from a catalog of makers, models and features.

Choices that would be random draws (model, note template, numbers in the note,
backdating) are hashes of the seed, the key and the field, so a rerun gives exactly the
same rows on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Short notes a seeded row starts with. Each names the feature; the placeholders take
# an integer drawn from the range given in NOTE_RANGES for the same position.
NOTE_TEMPLATES = [
    "{feature} is listed for this car and awaiting its first update.",
    "{feature} entered testing in {n} regions.",
    "{feature} was refined with {n} fixes in the last release.",
    "{feature} now covers {n} additional road types.",
    "{feature} has no public news yet.",
]
# Inclusive integer ranges for the placeholder of each note (None: no number).
NOTE_RANGES = [None, (1, 9), (10, 50), (10, 40), None]


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """One row per (group, feature item) in catalog order, numbered from 1 without gaps.

    Offsets come from a running sum of array sizes over the catalog table (one row per
    maker group), then each group's array is exploded with its position.
    """
    sizes = catalog.select("group_pos", F.coalesce(F.size("features"), F.lit(0)).alias("_n"))
    before = Window.orderBy("group_pos").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("group_pos", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    items = catalog.select("group_pos", "car_manufacturer", "models",
                           F.posexplode("features").alias("_i", "core_feature"))
    out = items.join(offsets, "group_pos")
    return out.select(
        (F.col("_off") + F.col("_i") + 1).cast("long").alias("item_id"),
        "group_pos", "car_manufacturer", (F.col("_i") + 1).cast("int").alias("pos"), "core_feature",
        F.size("models").cast("int").alias("models_count"), "models")


def _draw(seed: int, key: Column, field: str, modulus: Column | int) -> Column:
    """A repeatable integer in [0, modulus) from the seed, the key and the field name."""
    mod = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(field)), mod.cast("long"))


def seed_attributes(items: DataFrame, as_of: Column, seed: int, key: str = "item_id") -> DataFrame:
    """Feature-table rows for catalog items: chosen model, a note, a backdated time."""
    k = F.col(key)
    model = F.get(F.col("models"), _draw(seed, k, "model", F.greatest(F.size("models"), F.lit(1))).cast("int"))
    choice = _draw(seed, k, "note", len(NOTE_TEMPLATES)).cast("int")
    note = F.lit(None).cast("string")
    feature = F.coalesce(F.col("core_feature"), F.lit(""))
    for i, (template, rng) in enumerate(zip(NOTE_TEMPLATES, NOTE_RANGES)):
        head, _, tail = template.partition("{feature}")
        if rng is None:
            text = F.concat(F.lit(head), feature, F.lit(tail))
        else:
            lo, hi = rng
            n = (_draw(seed, k, f"number{i}", hi - lo + 1) + F.lit(lo)).cast("string")
            mid, _, end = tail.partition("{n}")
            text = F.concat(F.lit(head), feature, F.lit(mid), n, F.lit(end))
        note = F.when(choice == i, text).otherwise(note)
    days = _draw(seed, k, "days", 31).cast("int")
    return items.select(
        k.cast("int").alias("core_feature_id"),
        "car_manufacturer",
        F.concat(F.col("car_manufacturer"), F.lit(" "), model).alias("car_name"),
        model.alias("car_model"),
        "core_feature",
        note.alias("core_feature_news"),
        (as_of - F.make_dt_interval(days)).alias("news_updated"),
    )

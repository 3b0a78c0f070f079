"""Things that resemble each other: product types by their factors, company names by their letters.

Neither compares all pairs. Both give each row some keys that similar rows share, and compare only rows that meet
in a key.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key joins this many random projections, cut into steps of this width; a row has one key per table.
TABLES = 20
PROJECTIONS = 4
STEP = 0.5


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def similar_items(items: DataFrame, n: int = 5, least: float = 0.8) -> DataFrame:
    """Per item its ``n`` most similar others: ``name, other, similarity, rank``.

    ``items`` has ``name`` and ``features`` (an array of numbers, as long for every item). Similarity is the cosine and
    at least ``least``. Random projections of the directions are rounded to steps, and items whose rounded
    projections agree in some table are compared: of the pairs with a cosine of 0.8 about one in
    thirty is missed, of closer ones fewer. Items without a direction have no similar ones.
    """
    first = items.where("features is not null").select(F.size("features")).first()
    rng = random.Random(42)
    planes = [[rng.gauss(0, 1) for _ in range(first[0] if first else 1)] for _ in range(TABLES * PROJECTIONS)]
    planes = [[x / sum(y * y for y in plane) ** 0.5 for x in plane] for plane in planes]
    values = F.transform("features", lambda x: x.cast("double"))
    found = (items.select("name", values.alias("values")).withColumn("length", F.sqrt(_dot(F.col("values"), F.col("values"))))
             .where("length > 0").select("name", F.expr("transform(values, x -> x / length)").alias("direction")))
    steps = F.transform(F.lit(planes), lambda plane: F.floor(_dot(F.col("direction"), plane) / STEP))
    keys = F.transform(F.sequence(F.lit(0), F.lit(TABLES - 1)),
                       lambda t: F.xxhash64(t, F.slice("steps", t * PROJECTIONS + 1, F.lit(PROJECTIONS))))
    keyed = (found.withColumn("steps", steps).select("name", "direction", F.explode(keys).alias("key"))).checkpoint()
    others = keyed.select(F.col("name").alias("other"), F.col("direction").alias("other_direction"), "key")
    pairs = (keyed.join(others, "key").where("name < other")
             .withColumn("similarity", _dot(F.col("direction"), F.col("other_direction")))
             .where(F.col("similarity") >= least).select("name", "other", "similarity").dropDuplicates(["name", "other"]))
    both = pairs.union(pairs.select("other", "name", "similarity"))
    order = Window.partitionBy("name").orderBy(F.col("similarity").desc(), "other")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


# Names up to this length are compared by what is left of them without one or two letters.
SHORT_NAME = 30
MOST_EDITS = 2


def _without_one(texts: Column) -> Column:
    return F.array_distinct(F.flatten(F.transform(texts, lambda t: F.transform(
        F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))))))


def name_keys(name: Column) -> Column:
    """Keys of which any two names share one if at most two edits, and a quarter of the longer one, part them.

    Two short names that are so near are equal once each has lost at most that many letters. Of a long name's thirds,
    one is the same in the other name: the first at its start, the last at its end, or the middle one moved by at most
    one letter.
    """
    length = F.length(name)
    edits = F.least(F.lit(MOST_EDITS), F.floor((length + MOST_EDITS) / 4))
    whole = F.array(name)
    one = F.when(edits >= 1, _without_one(whole)).otherwise(F.array().cast("array<string>"))
    two = F.when(edits >= 2, _without_one(_without_one(whole))).otherwise(F.array().cast("array<string>"))
    short = F.transform(F.array_distinct(F.concat(whole, one, two)), lambda t: F.xxhash64(t))

    thirds = []
    for shorter in range(MOST_EDITS + 1):  # by how much the other name may be shorter
        size = length - shorter
        third = F.floor(size / 3).cast("int")
        parts = [("first", F.lit(1)), ("last", length - third + 1), *(("middle", third + 1 + moved) for moved in (-1, 0, 1))]
        thirds += [F.xxhash64(size, F.lit(part), F.substring(name, start, third)) for part, start in parts]
    none = F.array().cast("array<bigint>")
    return F.concat(F.when(length <= SHORT_NAME + MOST_EDITS, short).otherwise(none),
                    F.when(length > SHORT_NAME, F.array_distinct(F.array(*thirds))).otherwise(none))


def misspelt_companies(resolved: DataFrame) -> DataFrame:
    """Pairs of company names that at most two typing errors, and a quarter of the longer name, part.

    ``resolved`` comes from :func:`orderlake.plans.customers.resolve_companies`. ``norm`` is the name on
    fewer lines, taken for the misspelt one, ``likely_norm`` the other. Names with different codes are two companies.
    """
    lines = sum(F.sum(c) for c in ("order_lines", "ledger_lines", "surveys", "complaints"))
    names = resolved.groupBy("norm", "company_code").agg(lines.alias("lines")) \
        .withColumn("key", F.explode(name_keys(F.col("norm")))).checkpoint()
    likely = names.select("key", *(F.col(c).alias(f"likely_{c}") for c in ("norm", "company_code", "lines")))
    fewer = (F.col("lines") < F.col("likely_lines")) | (
        (F.col("lines") == F.col("likely_lines")) & (F.col("norm") > F.col("likely_norm")))
    same_code = F.col("company_code") == F.col("likely_company_code")
    near = F.levenshtein("norm", "likely_norm", MOST_EDITS)
    longer = F.greatest(F.length("norm"), F.length("likely_norm"))
    return (names.join(likely, "key").where(fewer & F.coalesce(same_code, F.lit(True)) & (near >= 0) & (near * 4 <= longer))
            .select("norm", "likely_norm", near.alias("distance"), "lines", "likely_lines",
                    F.coalesce(same_code, F.lit(False)).alias("same_code"))
            .distinct())

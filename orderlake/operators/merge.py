"""One wide row per store key across families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_families(families: dict[str, DataFrame], key: str = "row_key") -> DataFrame:
    """Full outer merge of keyed family tables on ``key``.

    Each input is unique on ``key``. The output has ``key`` and one nullable
    struct per family, NULL where the key has no row in that family. Built as
    a union and one aggregation, so all families share a single shuffle on
    the key instead of a chain of full joins. Pass families already narrowed
    to the columns you need; the structs carry whatever they hold.
    """
    names = list(families)
    parts = []
    for name, df in families.items():
        value = F.struct(*[c for c in df.columns if c != key])
        parts.append(df.select(
            key,
            *[(value if other == name else F.lit(None).cast(value_type(families[other], key))).alias(other)
              for other in names],
        ))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy(key).agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])


def value_type(df: DataFrame, key: str) -> str:
    """DDL of the struct holding every column of ``df`` but the key."""
    fields = [f for f in df.schema.fields if f.name != key]
    return "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in fields) + ">"

"""The keyed store: cell versions under (row_key, family, qualifier).

A store table has one row per stored cell version: ``row_key``, ``family``,
``qualifier``, ``value`` and ``written_at``. Reading it gives the latest
version of each cell; a family read gives one row per key with one column
per qualifier, NULL where the key has no such cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.layouts import FAMILY_QUALIFIERS


# The current value of every stored cell, in SQL over a table named store_cells.
CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, value, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                   ORDER BY written_at DESC) AS version_rank
      FROM store_cells) AS versions
WHERE version_rank = 1
"""


def scan_keyed(cells: DataFrame, families: Iterable[str] | None = None) -> DataFrame:
    """The current value of every stored cell, optionally of some families only.

    The family filter reaches the Parquet scan. Older versions are removed
    with a top-1 window per cell, which Spark plans with a partial group
    limit before the shuffle, so a cell with many versions ships one per task.
    """
    if families is not None:
        cells = cells.where(F.col("family").isin(list(families)))
    newest = Window.partitionBy("row_key", "family", "qualifier").orderBy(F.col("written_at").desc())
    return (
        cells.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .select("row_key", "family", "qualifier", "value", "written_at")
    )


def family_rows(cells: DataFrame, family: str,
                qualifiers: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """The stored rows of one family: ``row_key`` and one column per
    (qualifier, column) pair, the newest version of each cell, NULL where the
    key has no such cell.

    One aggregation on the key: the newest version of each qualifier is the
    greatest (written_at, value) pair, and versions tied on written_at are
    copies. The aggregate runs partially before the shuffle, so a key with
    many versions ships one row per task.
    """
    qualifiers = qualifiers or FAMILY_QUALIFIERS[family]
    names = [q for q, _ in qualifiers]
    newest = [
        F.max(F.when(F.col("qualifier") == q, F.struct("written_at", "value"))).alias(column)
        for q, column in qualifiers
    ]
    return (cells.where((F.col("family") == family) & F.col("qualifier").isin(names))
            .groupBy("row_key").agg(*newest)
            .select("row_key", *[F.col(f"{column}.value").alias(column) for _, column in qualifiers]))


def family_keys(cells: DataFrame, families: Iterable[str]) -> DataFrame:
    """The distinct row keys holding any cell of the given families."""
    return cells.where(F.col("family").isin(list(families))).select("row_key").distinct()

"""Keyed upserts: last write wins per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.quality import ACCEPTED, HEADER

# Provenance of a row in a family table: the line that wrote it. Rows that came
# from the store without provenance rank below every loaded line.
VERSION_COLUMNS = ("delivered_at", "file_path", "line_no")


def latest_per_key(rows: DataFrame, key: str | list[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is last in ``order`` (all descending).

    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, so a key delivered many times ships at most one row per task.
    """
    window = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rows.withColumn("_pick", F.row_number().over(window)).where(F.col("_pick") == 1).drop("_pick")


def upsert_latest(existing: DataFrame, batch: DataFrame, key: str, columns: Sequence[str],
                  version: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """Merge a batch into a keyed table: one row per key of either side.

    A row replaces every column of its key. The row with the greatest
    ``version`` (delivered_at, file_path, line_no) wins; a row without a
    version (one that came from the store before any load) loses to every
    loaded line. The result keeps the version columns, so merging the same
    batch again, or batches out of order, gives the same table. One shuffle,
    on the key.
    """
    value_columns = [c for c in columns if c != key]
    types = dict(zip(VERSION_COLUMNS, ("timestamp_ntz", "string", "int")))

    def shape(df: DataFrame) -> DataFrame:
        cols = set(df.columns)
        return df.select(
            key, *value_columns,
            *[(F.col(v) if v in cols else F.lit(None)).cast(types.get(v, "string")).alias(v)
              for v in version],
        )

    return latest_per_key(shape(existing).unionByName(shape(batch)), key, version)


def upsert_with_rejects(existing: DataFrame, lines: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """:func:`upsert_latest` of the accepted ones of classified ``lines``, and the rejected lines beside them.

    Both come from one pass over the lines. ``status`` tells them apart: a rejected line keeps its
    text in ``line`` and has neither key nor columns. Header lines are left out.
    """
    accepted = F.col("status") == ACCEPTED
    text = F.when(~accepted, F.col("text"))
    values = [F.when(accepted, F.col(c)).alias(c) for c in columns]
    new = lines.where(F.col("status") != HEADER).select(*values, *VERSION_COLUMNS, text.alias("line"), "status")
    fixed = {"delivered_at": "timestamp_ntz", "file_path": "string", "line_no": "int", "line": "string"}
    stored = existing.select(*columns, *(F.lit(None).cast(t).alias(c) for c, t in fixed.items()),
                             F.lit(ACCEPTED).alias("status"))
    # Each rejected line is a key of its own, so they don't gather in one task.
    own = F.when(F.col("status") != ACCEPTED, F.struct("file_path", "line_no"))
    return latest_per_key(stored.union(new).withColumn("_own", own), [key, "_own"], VERSION_COLUMNS).drop("_own")

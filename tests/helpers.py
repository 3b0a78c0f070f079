"""Building small line tables by hand and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.lines import LINE_SCHEMA

BASE_TIME = dt.datetime(2022, 1, 1)


def line_table(spark: SparkSession, files: dict[str, list[str | bytes]],
               delivered: dict[str, dt.datetime] | None = None) -> DataFrame:
    """A line table from {path: [line, ...]}; text lines are GBK-encoded.
    Files land one hour apart in the given order unless ``delivered`` says otherwise."""
    rows = []
    for i, (path, lines) in enumerate(files.items()):
        when = (delivered or {}).get(path, BASE_TIME + dt.timedelta(hours=i))
        for n, line in enumerate(lines, start=1):
            raw = line if isinstance(line, bytes) else line.encode("gbk")
            rows.append((path, n, bytearray(raw), when))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def rows_of(df: DataFrame, columns: list[str] | None = None) -> Counter:
    columns = columns or df.columns
    return Counter(tuple(r) for r in df.select(*columns).collect())

"""Export lines: the raw input of every loader.

A *line table* has one row per physical line of an exported file:
``file_path`` (relative to the export root), ``line_no`` (1-based),
``line`` (the bytes, GBK, without the line feed) and ``delivered_at``
(when the file landed). Lines can come from a stored line table or straight
from a directory tree of files with :func:`read_export_files`.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import decode_gbk, replacement_count, split_fields
from orderlake.layouts import Layout

LINE_COLUMNS = ("file_path", "line_no", "line", "delivered_at")
LINE_SCHEMA = "file_path string, line_no int, line binary, delivered_at timestamp_ntz"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored line table (Parquet)."""
    return spark.read.parquet(path)


def read_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, at any depth and of any extension, as a line table.

    ``file_path`` is relative to ``root``, ``delivered_at`` is the file's
    modification time. Line numbers are exact without reading a file in one
    task: each file split numbers its own lines, and a split's offset is the
    line count of the splits before it in the same file. The small table of
    split counts is the only extra aggregate. Names starting with ``_`` or
    ``.`` are skipped, as Hadoop listing does.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
        .text(root)
        .select(
            F.col("value").cast("binary").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
            F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.file_block_start")).alias("_split"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    # One row per file split: 16 bytes once keyed by a hash of (path, block
    # start), so AQE can broadcast it under its runtime size check and the
    # lines themselves are never shuffled.
    splits = (
        raw.groupBy("_path", "_block", "_split")
        .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.partitionBy("_path").orderBy("_block")
                    .rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_split", (F.col("_offset") - F.col("_first") + 1).alias("_shift"))
    )
    tail = _path_tail(root)
    # File URIs percent-encode spaces, '%' and non-ASCII names but keep '+',
    # which form decoding would turn into a space.
    path = F.url_decode(F.regexp_replace(F.col("_path"), r"\+", "%2B"))
    return (
        raw.join(splits, "_split")
        .select(
            F.substring(path, F.instr(path, tail) + len(tail), F.length(path)).alias("file_path"),
            (F.col("_row") + F.col("_shift")).cast("int").alias("line_no"),
            "line",
            F.col("_mtime").cast("timestamp_ntz").alias("delivered_at"),
        )
    )


def _path_tail(root: str) -> str:
    """The root folder without scheme or authority, ending in '/', as it
    appears inside the scanned file URIs."""
    if "://" in root:
        tail = root.split("://", 1)[1]
        tail = tail[tail.find("/"):] if "/" in tail else "/"
    elif ":" in root.split("/", 1)[0]:
        tail = root.split(":", 1)[1]
    else:
        # A plain local path; Spark resolves a relative one against the
        # working directory, and so does abspath.
        tail = os.path.abspath(root)
    return tail.rstrip("/") + "/"


def path_in(layout_or_prefixes: Layout | Iterable[str], excludes: Iterable[str] = ()) -> Column:
    """Predicate on ``file_path``: under one of the prefixes and none of the excludes."""
    if isinstance(layout_or_prefixes, Layout):
        prefixes, excludes = layout_or_prefixes.prefixes, layout_or_prefixes.excludes
    else:
        prefixes = tuple(layout_or_prefixes)
    path = F.col("file_path")
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | path.startswith(prefix)
    for prefix in excludes:
        cond = cond & ~path.startswith(prefix)
    return cond


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``: the GBK-decoded line with one trailing CR dropped.

    Like :func:`split_lines`, the text comes out of a one-row generator so a
    filter on it does not decode the line again.
    """
    return lines.select("*", F.inline(F.array(F.struct(decode_gbk("line").alias("text")))))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` and ``fields`` (plain comma split, empty fields kept).

    Both come out of a one-row generator. A filter on a column derived from
    them (a line's class, say) then stays above the decode: over a plain
    projection Catalyst would push it down and inline the decode into every
    reference, decoding each line several times.
    """
    text = decode_gbk("line")
    decoded = F.struct(text.alias("text"), split_fields(text).alias("fields"))
    return lines.select("*", F.inline(F.array(decoded)))


def scan_delimited(lines: DataFrame) -> DataFrame:
    """Every line as its positional text fields; headers and blank lines included.

    Columns: file_path, line_no, fields.
    """
    return split_lines(lines).select("file_path", "line_no", "fields")


def scan_tree(lines: DataFrame, root: str = "orders/",
              exclude: Iterable[str] = ("orders/legacy/",)) -> DataFrame:
    """All lines of files under ``root``, outside the excluded subtrees, decoded.

    Columns: file_path, line_no, text.
    """
    return (decode_lines(lines.where(path_in([root], exclude)))
            .select("file_path", "line_no", "text"))


def undecodable_lines(sources: dict[str, DataFrame]) -> DataFrame:
    """Lines that are not valid GBK, by source table, with the number of bad spots.

    Columns: source, file_path, line_no, bad_bytes, text.
    """
    parts = [
        decode_lines(df)
        .select(F.lit(name).alias("source"), "file_path", "line_no",
                replacement_count("text").alias("bad_bytes"), "text")
        .where(F.col("bad_bytes") > 0)
        for name, df in sources.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

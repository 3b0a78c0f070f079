"""Deal a corpus into shards that all carry the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlake.llm.batches import saved

# Ranks are counted within this many slices of the shuffled order, so no task
# sorts a whole source, however large.
SLICES = 4096


def _starts(rows: DataFrame, keys: list[str], within: list[str]) -> DataFrame:
    """Rows per slice, the rows before it, and the rows of all slices together."""
    before = W.partitionBy(*within).orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    return (rows.groupBy(*keys).agg(F.count("*").alias("n"))
            .select(*keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                    F.sum("n").over(W.partitionBy(*within)).alias("total")))


def interleave(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """One row per document with its shard and its slot in that shard.

    Documents are shuffled by a seeded hash and ranked within their source; the
    rank divided by the source's size orders the whole corpus, and that order is
    cut into ``shards`` runs whose row counts differ by at most one. A source
    with share p of the corpus so has share p of every shard, to within a row or
    two. Each source starts at its own offset; sources of one document
    therefore spread evenly too.

    Returns ``doc_id, size, text_crc32, shard, slot``. ``size`` is the text's
    UTF-8 bytes plus one. A null text counts as no bytes, a null source is a
    source of its own, a null doc_id or a repeated row is dealt like any other
    row, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
        .withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int")))

    shuffled = W.partitionBy("stratum", "slice").orderBy("draw", "doc_id", "text_crc32", "size")
    offset = (F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 30)) + F.lit(0.5)) / F.lit(float(1 << 30))
    ranked = (rows.join(_starts(rows, ["stratum", "slice"], ["stratum"]), ["stratum", "slice"])
              .withColumn("place", (F.col("before") + F.row_number().over(shuffled) - offset) / F.col("total"))
              .select("doc_id", "size", "text_crc32", "stratum", "draw", "place",
                      F.floor(F.col("place") * SLICES).cast("int").alias("slice")))
    ranked = saved(ranked)

    # One row per slice: at most SLICES + 1 rows, whatever the corpus holds.
    cuts = F.broadcast(_starts(ranked.withColumn("all", F.lit(0)), ["all", "slice"], ["all"]).drop("all"))
    order = W.partitionBy("slice").orderBy("place", "stratum", "draw", "doc_id", "text_crc32", "size")
    return (ranked.join(cuts, "slice")
            .withColumn("position", F.col("before") + F.row_number().over(order) - 1)
            .withColumn("shard", F.expr(f"cast(position * {shards} div total as int)"))
            .select("doc_id", "size", "text_crc32", "shard",
                    F.expr(f"position - (shard * total + {shards - 1}) div {shards}").alias("slot")))

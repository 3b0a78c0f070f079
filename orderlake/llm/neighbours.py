"""Set every document beside the one that follows it by doc_id."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Documents are dealt into runs of neighbouring doc_ids of about this many bytes, and
# into this many for each core where that gives fewer, so no core has far more than others.
RUN_BYTES = 128 << 20
RUNS_PER_CORE = 16


def _firsts(ids: DataFrame, runs: int) -> list[int]:
    """The smallest doc_id of each of about ``runs`` evenly filled ranges, in order."""
    ranged = ids.repartitionByRange(runs, "doc_id").select("doc_id", F.spark_partition_id().alias("range"))
    return sorted(r.first for r in ranged.groupBy("range").agg(F.min("doc_id").alias("first")).select("first").collect())


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next``: each text and that of the next document by ascending doc_id.

    The first document follows the last one. Null texts are empty. Rows of one doc_id follow each
    other by a hash of their text; a row without a doc_id has no place in the order, so
    its ``next`` is null. Ids may lie any distance apart.

    Only doc_ids and one boundary per run come to the driver; each run also gets the first
    document of the run after it, so texts are shuffled once.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = docs.where("doc_id is not null")
    total = named.agg(F.sum(F.octet_length("text") + 16)).first()[0]
    unnamed = docs.where("doc_id is null").withColumn("next", F.lit(None).cast("string"))
    if total is None:
        return unnamed
    runs = max(RUNS_PER_CORE * spark.sparkContext.defaultParallelism, total // RUN_BYTES)
    cuts = sorted({float(first) for first in _firsts(named.select("doc_id"), runs)})
    dealer = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place", outputCol="run")

    def dealt(rows: DataFrame) -> DataFrame:
        return dealer.transform(rows.withColumn("place", F.col("doc_id").cast("double"))).drop("place")

    own = dealt(named)
    # Ids that are equal as floating point numbers share a run, so its first id is looked up again.
    firsts = dealt(named.select("doc_id")).groupBy("run").agg(F.min("doc_id").alias("doc_id")).orderBy("run").collect()
    homes = [(r.doc_id, before.run) for before, r in zip([firsts[-1], *firsts[:-1]], firsts, strict=True)]
    mark = F.xxhash64("text")
    lent = (named.join(F.broadcast(spark.createDataFrame(homes, "doc_id long, run double")), "doc_id")
            .groupBy("doc_id", "run").agg(F.min_by("text", mark).alias("text")))
    rows = (own.withColumn("lent", F.lit(False))
            .unionByName(lent.withColumn("lent", F.lit(True))))
    following = F.lead("text").over(W.partitionBy("run").orderBy("lent", "doc_id", mark))
    return rows.withColumn("next", following).where("not lent").select("doc_id", "text", "next").union(unnamed)

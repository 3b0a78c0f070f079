"""Groups of customers that behave alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_SEGMENTS = 10
MEASURES = ("orders", "revenue", "complaints", "days_since_order")


def customer_segments(overview: DataFrame, latest: DataFrame, most: int = MOST_SEGMENTS) -> DataFrame:
    """Each customer with the number of its segment.

    ``overview`` comes from :func:`orderlake.plans.customers.customer_overview`, ``latest`` has the last order date per
    ``company_code``. Customers are grouped by k-means over the logarithms of four measures, scaled alike, with the
    number of segments, 2 to ``most``, that parts them best by silhouette. Fewer than three different
    customers form one segment. A customer without a dated order counts as long ago as the one furthest back.
    """
    days = F.date_diff(latest.select(F.max("latest")).scalar(), F.col("latest"))
    known = (overview.where("company_code is not null").join(latest, "company_code", "left")
             .select("company_code", "orders", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "complaints",
                     days.alias("days_since_order"))).checkpoint()
    longest = known.select(F.coalesce(F.max("days_since_order"), F.lit(0))).scalar()
    customers = known.withColumn("days_since_order", F.coalesce("days_since_order", longest))
    logs = {m: F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in MEASURES}
    sizes = customers.agg(*(f(logs[m]).alias(f"{name}_{m}") for m in MEASURES for name, f in (("mean", F.mean), ("std", F.stddev_pop)))).first()
    scaled = {f"_{m}": (logs[m] - sizes[f"mean_{m}"]) / sizes[f"std_{m}"] if (sizes[f"std_{m}"] or 0) > 1e-9 else F.lit(0.0)
              for m in MEASURES}
    placed = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(customers.withColumns(scaled)).drop(*scaled)
    # Equal customers are one point with a weight.
    points = placed.groupBy("features").agg(F.count("*").cast("double").alias("weight")).checkpoint()
    different = points.count()
    if different < 3:
        return customers.select("company_code", *MEASURES, F.lit(0).alias("segment"))
    judge, best = ClusteringEvaluator(weightCol="weight"), (-2.0, None)
    for k in range(2, min(most, different - 1) + 1):
        model = KMeans(k=k, seed=42, maxIter=50, weightCol="weight").fit(points)
        grouped = model.transform(points)
        if grouped.select("prediction").distinct().count() > 1:
            best = max(best, (judge.evaluate(grouped), model), key=lambda found: found[0])
    found = best[1].transform(placed)
    used = sorted(r.prediction for r in found.select("prediction").distinct().collect())
    numbers = F.array_position(F.lit(used), F.col("prediction")).cast("int") - 1
    return found.select("company_code", *MEASURES, numbers.alias("segment"))

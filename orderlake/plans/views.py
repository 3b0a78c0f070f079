"""SQL views over the store and the feedback, for analysts' queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_VIEW = "order_info"
SATISFACTION_VIEW = "satisfaction"
COMPLAINT_VIEW = "complaint"


def register_order_view(info: DataFrame, name: str = ORDER_VIEW) -> str:
    """Expose order info to every session of the application, as a global
    temporary view; returns the qualified name to use in SQL."""
    info.createOrReplaceGlobalTempView(name)
    shared = info.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{shared}.{name}"


def register_feedback_views(surveys: DataFrame, complaints: DataFrame) -> None:
    """Expose the raw (uncleaned) surveys and complaints to this session."""
    surveys.createOrReplaceTempView(SATISFACTION_VIEW)
    complaints.createOrReplaceTempView(COMPLAINT_VIEW)


def pairs_sql(spark: SparkSession, order_view: str) -> DataFrame:
    """Distinct (company, product_type) of the order view, in SQL."""
    return spark.sql(f"SELECT company, product_type FROM {order_view} GROUP BY company, product_type")

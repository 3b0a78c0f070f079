"""Cleaning and scoring of surveys and complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import trim_spaces
from orderlake.layouts import NO_PRODUCT

# Survey answers the rating can use: the overall feeling as one digit 1 to 5.
VALID_SCORES = ("1", "2", "3", "4", "5")


def clean_satisfaction(surveys: DataFrame) -> DataFrame:
    """Answered surveys: overall_feeling not NULL. A NULL company passes; the
    score's validity is left to its users."""
    return surveys.where(F.col("overall_feeling").isNotNull())


def clean_complaints(complaints: DataFrame) -> DataFrame:
    """Complaints naming a company and a product other than 无 ("none").
    A NULL product is dropped too; ' 无' or other spellings are kept."""
    return complaints.where(
        F.col("company").isNotNull() & F.col("complaint_product").isNotNull()
        & (F.col("complaint_product") != NO_PRODUCT)
    )


def valid_score(feeling: Column | str) -> Column:
    """The score 1..5 of an overall-feeling text with ASCII spaces trimmed, else NULL."""
    trimmed = trim_spaces(feeling)
    return F.when(trimmed.isin(*VALID_SCORES), trimmed.cast("int"))


def company_satisfaction(clean_surveys: DataFrame) -> DataFrame:
    """Per non-NULL company with a valid score: scores, score_sum, mean_score.
    Repeated survey rows count each time. Partial aggregation keeps the
    shuffle to one row per company and task, however large one company is."""
    return (
        clean_surveys.where(F.col("company").isNotNull())
        .withColumn("_score", valid_score("overall_feeling"))
        .where(F.col("_score").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("scores"), F.sum("_score").cast("bigint").alias("score_sum"))
        .withColumn("mean_score", F.col("score_sum") / F.col("scores"))
    )

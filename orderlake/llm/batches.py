"""Run Python steps over whole texts, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake import session as sess

# A batch closes at this many bytes, so a run of long texts cannot fill a
# worker's memory; one longer text still travels whole, alone in its batch.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_batches(df: DataFrame, make: Callable[[], Callable[[dict], dict]], schema: str) -> DataFrame:
    """Apply a function from column lists to column lists to every batch.

    ``make`` runs once per task and returns that function, so tables and caches
    it builds serve all batches of the task.
    """
    bound_batches(df.sparkSession)
    fields = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        step = make()
        for batch in batches:
            out = step(batch.to_pydict())
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in fields], schema=fields)

    return df.mapInArrow(run, schema)


def filter_batches(df: DataFrame, make: Callable[[], Callable[[list], list]], column: str = "text") -> DataFrame:
    """Keep the rows, whole and unchanged, whose value in ``column`` passes.

    ``make`` runs once per task; the function it returns takes a batch's values and
    says for each whether its row stays.
    """
    bound_batches(df.sparkSession)
    place = df.columns.index(column)

    def run(batches):
        stays = make()
        for batch in batches:
            yield batch.filter(pa.array(stays(batch.column(place).to_pylist()), type=pa.bool_()))

    return df.mapInArrow(run, df.schema)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """These column names, each made longer until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def saved(df: DataFrame) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and go on from there.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    spark: SparkSession = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(sess.work_dir(spark))
    return df.checkpoint()

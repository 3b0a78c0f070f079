"""Writing tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _norm(path: str) -> str:
    path = path.rstrip("/")
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme):]
    return path


def write_table(df: DataFrame, path: str, inputs: Iterable[str] = (), *folders: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path``, with folders by the columns ``folders``, and return it read back.

    Refuses a path equal to, inside or around one of the inputs: overwriting
    a table that the same plan reads deletes the data before the plan runs.
    An existing path is an error too, so a version is never written twice.
    """
    target = _norm(path)
    for source in inputs:
        source = _norm(source)
        if target == source or target.startswith(source + "/") or source.startswith(target + "/"):
            raise ValueError(f"refusing to write {path}: it is an input of the same job")
    df.write.mode("errorifexists").partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def complete_versions(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """IDs of the complete (``_SUCCESS``) sub-folders ``<prefix><id>``, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [(status.getPath().getName(), status.getPath()) for status in fs.listStatus(root)]
    return sorted(int(name[len(prefix):]) for name, at in names
                  if name.startswith(prefix) and fs.exists(path(at, "_SUCCESS")))

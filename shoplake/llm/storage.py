"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplake.session import new_work_dir

#: Spark then deletes a query's shuffle files as soon as the query has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders made in this run, by the table read from them.
MADE: dict[int, str] = {}


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage, outlives lost executors, lets Spark plan with the true size, and frees the
    disks of the shuffles that led to it.
    """
    conf, path = df.sparkSession.conf, new_work_dir(df.sparkSession, purpose)
    before = conf.get(CLEAN_UP)
    conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEAN_UP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    MADE[id(table)] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``saved`` returned in this run, once nothing reads it any more."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(MADE.pop(id(table)))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)

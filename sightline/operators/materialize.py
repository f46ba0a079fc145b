"""Compute an intermediate result once for all the branches that read it.

A DataFrame consumed by several branches of one plan is otherwise recomputed
per branch (column pruning makes the branches differ, so their shuffles are
not reused).  ``write_through`` writes it as Parquet under the shared work
folder and reads it back.  Nothing stays in the executors' memory or on their
disks, branches read only the columns they need, and the lineage is cut, so a
lost executor costs no recomputation of what came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sightline.session import new_work_dir


def write_through(df: DataFrame, name: str = "stage") -> DataFrame:
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)  # texts seen again and again take little room
    return spark.read.parquet(path)

"""Tables kept in buckets, of which a merge rewrites only those it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.sources.tables import path_status


def read_bucketed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's own columns, read with ``schema``: a column that older files lack is null."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def merge_into(
    spark: SparkSession,
    path: str,
    schema: StructType,
    rows: DataFrame,
    key: Column,
    buckets: int,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> None:
    """Replaces the buckets that ``rows`` touch by ``merge(existing rows, rows)``.

    Rows are dealt to ``buckets`` buckets by ``key``, a hash of columns that ``merge``
    keeps.  Other buckets are neither read nor written; adaptive execution gives a large
    bucket several tasks.  The number of buckets is part of the table's layout, and a
    merge with another number fails.  To change it, merge the table's rows into a new
    one.  Only a table that is not there yet counts as
    empty; any error in reading it fails the merge before anything is replaced.  New
    files are staged and moved in when all are complete; a driver lost in the middle of
    those moves leaves some buckets merged, and running the merge again completes it.
    """
    existing, bucket = None, F.pmod(key, F.lit(buckets)).cast("int")
    if path_status(spark, path) is not None:
        stored = spark.read.schema(StructType([*schema.fields]).add("buckets", "integer").add("bucket", "integer")).parquet(path)
        if not stored.where(F.col("buckets") != buckets).isEmpty():
            raise ValueError(f"the table at {path} does not have {buckets} buckets")
        touched = rows.select(bucket.alias("bucket")).distinct()
        existing = stored.join(touched, "bucket", "left_semi").select(*schema.fieldNames())
    merged = merge(existing, rows).withColumns({"buckets": F.lit(buckets), "bucket": bucket}).hint("rebalance", "bucket")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("buckets", "bucket").parquet(path)

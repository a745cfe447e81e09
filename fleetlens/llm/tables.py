"""Reading corpus tables and cutting lineage through the shared workspace."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import new_run_dir
from fleetlens.sources.tables import write_and_read

# ASCII white space: what separates words throughout this package.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared workspace and read back.

    Cuts lineage in a way that survives lost executors, and gives the planner
    the table's true size, so that it broadcasts a side only when that is small.
    """
    return write_and_read(df, new_run_dir(df.sparkSession, job))


def uniform(*keys: Column) -> Column:
    """A number in (0, 1) that depends on nothing but ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + F.lit(0.5)) / F.lit(float(2**53))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


@contextmanager
def filtered_joins(spark: SparkSession) -> Iterator[None]:
    """Joins planned inside filter their larger side by a Bloom filter of the smaller
    side's keys before it is shuffled, however small the larger side is."""
    name = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "0")
    try:
        yield
    finally:
        spark.conf.set(name, before)

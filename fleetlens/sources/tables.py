"""Reading the recorded tables, batch or streaming, with their declared schemas.

A table named ``name`` under a data folder is either the file
``<folder>/<name>.parquet`` or a folder of Parquet files of that name; both
are read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def path_status(spark: SparkSession, path: str) -> str | None:
    """``"file"``, ``"folder"`` or None if nothing is there, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not store.exists(target):
        return None
    return "folder" if store.getFileStatus(target).isDirectory() else "file"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of all files that :func:`read_table_stream` takes for one table."""
    reader, folder = spark.read.schema(SCHEMAS[name]), table_path(data_dir, name)
    if path_status(spark, folder) == "folder":
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", _file_names(name)).parquet(data_dir)


def _file_names(name: str) -> str:
    return f"{name}{{,_[0-9]*}}.parquet"


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming scan of one table, whose files become micro-batches as they arrive.

    If ``<name>.parquet`` is a folder, all Parquet files in it belong to the table.
    Otherwise those in ``data_dir`` named ``<name>.parquet`` or
    ``<name>_<digits>...parquet`` do (so ``lidar_000.parquet`` belongs to ``lidar``
    and not to ``lidar_returns``)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = table_path(data_dir, name)
    if path_status(spark, folder) == "folder":
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", _file_names(name)).parquet(data_dir)


def write_and_read(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), **options: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` (failing if it exists) and
    return the written table, read with ``df``'s own schema so that an empty
    result reads back as an empty table."""
    writer = df.write.mode("errorifexists")
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

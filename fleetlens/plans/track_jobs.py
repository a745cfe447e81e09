"""Jobs over the tracks of whole drives: same routes, and storage by place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import routes
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import read_table
from fleetlens.sources.track_store import write_by_place

DISTINCT_TRACK_ROWS_SQL = "SELECT DISTINCT * FROM drive_tracks"


def same_route_drives(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Pairs of drives that took the same route from the same depot, and how far they strayed."""
    return routes.same_route_drives(read_table(spark, data_dir, "drive_tracks"), work_dir or new_run_dir(spark, "same_route_drives"))


def tracks_by_place(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All drive tracks written as a table that is fast to search by place and time."""
    return write_by_place(read_table(spark, data_dir, "drive_tracks"), out_dir or new_run_dir(spark, "tracks_by_place"))

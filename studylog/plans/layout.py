"""Maintenance jobs for a release's file layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.schemas import TABLES
from studylog.scratch import stage
from studylog.sources.release import Release
from studylog.sources.tables import import_release


def compact_user_files(
    source: Release, target: Release, tables: Sequence[str] = TABLES
) -> None:
    """Compact fragmented tables to one file per user, with the reviews in order."""
    target.write_tables({table: source.read(table) for table in tables})


def number_stored_reviews(source: Release, target: Release) -> None:
    """Backfill ``review_th`` for a legacy release that records chronology only as row order.

    The value comes from the row's index in its file, so no window or sort is needed to compute it.

    Raises:
        studylog.sources.release.UnknownOrderError: A user's partition has multiple data files.
    """
    target.write("revlogs", source.read_in_file_order())


def review_file_layout(release: Release) -> DataFrame:
    """Return each review with its position in its file (``file_row``) and its user's ``n_files``."""
    reviews = release.read_with_files("revlogs")
    file_counts = reviews.groupBy("user_id").agg(
        F.count_distinct("file_name").alias("n_files")
    )
    # Stage the counts so Spark knows they are small enough to broadcast, avoiding a review shuffle.
    return reviews.join(stage(file_counts), "user_id").drop("file_name")


def write_partitioned_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published tables partitioned by user, and count rows and files per partition."""
    return import_release(spark, data_dir).partition_sizes()


def scan_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published reviews partitioned by user, and read them back with ``user_id``."""
    return import_release(spark, data_dir, "revlogs").read("revlogs")

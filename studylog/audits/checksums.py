"""Per-partition content checksums for verifying copies and comparing releases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.operators.stacking import stack_tables
from studylog.operators.views import number_reviews
from studylog.schemas import PUBLISHED_COLUMNS
from studylog.sources.release import Release
from studylog.sources.tables import read_published

_PARTITION_KEYS = ["table_name", "user_id"]


def partition_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a row count and content checksum per table and user.

    The checksum detects changed values, duplicate rows and reordered reviews. It is independent of
    the file layout and of which column stores the review order.
    """

    def compute_checksums(table: str, df: DataFrame) -> DataFrame:
        columns = PUBLISHED_COLUMNS[table]
        if table == "revlogs":
            df = number_reviews(df)
            columns = (*columns, "review_th")
        hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))
        return df.groupBy("user_id").agg(
            F.count("*").alias("n_rows"), F.xxhash64(hash_sum).alias("checksum")
        )

    return stack_tables(
        {table: compute_checksums(table, df) for table, df in tables.items()}
    )


def compare_releases(source: Release, target: Release) -> DataFrame:
    """Return partitions whose content differs, with source and target row counts (0 if missing)."""

    def get_checksums(release: Release, side: str) -> DataFrame:
        column_mapping = {"n_rows": f"{side}_rows", "checksum": side}
        return partition_checksums(release.read_tables()).withColumnsRenamed(
            column_mapping
        )

    return (
        get_checksums(source, "source")
        .join(get_checksums(target, "target"), _PARTITION_KEYS, "full")
        .filter(~F.col("source").eqNullSafe(F.col("target")))
        .select(*_PARTITION_KEYS, "source_rows", "target_rows")
        .fillna(0)
    )


def partition_checksums_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and checksum of each published partition, for verifying copies."""
    return partition_checksums(read_published(spark, data_dir))

"""Copy a release, or a subset of it, to another storage root."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog import folders
from studylog.operators.stacking import stack_tables
from studylog.schemas import PUBLISHED_COLUMNS, TABLES
from studylog.scratch import checkpoint
from studylog.session import run_concurrently
from studylog.sources.batch_log import BatchLog
from studylog.sources.files import arrow_can_open, copy_files
from studylog.sources.partitions import read_user_partitions, write_user_partitions
from studylog.sources.release import DATA_SUFFIX, Release
from studylog.sources.tables import import_release, read_table, create_scratch_release

# Default sample for getting started: the reviews of the first ten users.
SAMPLE_TABLES = ("revlogs",)
SAMPLE_USERS = range(1, 11)

_PARTITION_KEYS = ["table_name", "user_id"]


class ExtraPartitionsError(ValueError):
    """Raised when the target of an exact copy has partitions that are not in the source."""


class CopyReport(NamedTuple):
    """The number of files copied, and the partitions that exist only in the target."""

    n_copied: int
    only_in_target: DataFrame


def copy_dataset(
    source: Release,
    target: Release,
    *,
    exact: bool = False,
    without: DataFrame | None = None,
) -> CopyReport:
    """Publish or fetch a release by copying only its Parquet data files.

    Files are copied byte for byte, without decoding or shuffling rows, which preserves review
    order and any extra columns. Target names are deterministic (``data.parquet`` for a user's
    first file), so a rerun overwrites files instead of duplicating them. A file is skipped only if
    it has already been copied in full. A target partition that contains extra files is overwritten
    entirely. If tasks cannot open the files under either root, Spark rewrites the rows instead, in
    their stored order.

    A copy never deletes a user. Partitions that exist only in the target are kept and reported;
    with ``exact``, they raise `ExtraPartitionsError` before anything is written. Users listed in
    ``without`` are treated as absent from the source.
    """

    def exclude_users(rows: DataFrame) -> DataFrame:
        return rows if without is None else rows.join(without, "user_id", "left_anti")

    _require_distinct_roots(source, target)
    file_number = F.row_number().over(
        Window.partitionBy(*_PARTITION_KEYS).orderBy("file_path")
    )
    file_stem = F.when(file_number == 1, "data").otherwise(
        F.format_string("data_%06d", file_number)
    )
    manifest = exclude_users(source.data_files()).withColumn(
        "target_path",
        F.format_string("%s/user_id=%d/%s.parquet", *_PARTITION_KEYS, file_stem),
    )
    target_files = target.data_files().select(
        *_PARTITION_KEYS, F.col("file_path").alias("target_path")
    )
    manifest, target_files = run_concurrently(
        source.spark, checkpoint, [manifest, target_files]
    )

    unmatched = (
        target_files.join(manifest, "target_path", "left_anti")
        .select(*_PARTITION_KEYS)
        .distinct()
    )
    extra_partitions = unmatched.join(manifest, _PARTITION_KEYS, "left_anti")
    if exact and (example := extra_partitions.orderBy(*_PARTITION_KEYS).first()):
        raise ExtraPartitionsError(
            f"{target.root} has {extra_partitions.count()} partition(s) that the source lacks, such as"
            f" {example.table_name}/user_id={example.user_id}."
        )
    folders.create(target.spark, target.root)
    if not all(
        arrow_can_open(release.spark, release.root) for release in (source, target)
    ):
        for (table,) in manifest.select("table_name").distinct().collect():
            rows = exclude_users(_read_with_row_position(source, table))
            write_user_partitions(
                rows, target.path(table), "place", "parquet", store_order=False
            )
        return CopyReport(manifest.count(), extra_partitions)
    stale_partitions = checkpoint(
        unmatched.join(manifest, _PARTITION_KEYS, "left_semi")
    )
    for (table,) in stale_partitions.select("table_name").distinct().collect():
        target.write(
            table,
            source.read(table, stale_partitions.filter(F.col("table_name") == table)),
        )
    return CopyReport(copy_files(manifest, source.root, target.root), extra_partitions)


def _read_with_row_position(source: Release, table: str) -> DataFrame:
    """Read a table with its merged schema, adding each row's file name and index as ``place``."""
    spark, path = source.spark, source.path(table)
    options = {"format": "parquet", "pathGlobFilter": f"*{DATA_SUFFIX}"}
    merged_df = spark.read.load(
        path, recursiveFileLookup=True, mergeSchema=True, **options
    )
    schema = merged_df.drop("user_id").schema.add("user_id", "long")
    rows = read_user_partitions(spark, path, [path], schema, **options)
    return rows.withColumn(
        "place", F.struct("_metadata.file_name", "_metadata.row_index")
    )


def write_public_table(rows: DataFrame, target: Release, table: str) -> None:
    """Write only a table's published columns, preserving review order as physical row order."""
    order_column = next(
        (name for name in ("review_th", "row_pos") if name in rows.columns), None
    )
    rows = rows.select(
        "user_id", *PUBLISHED_COLUMNS[table], *filter(None, [order_column])
    )
    write_user_partitions(
        rows, target.path(table), order_column, "parquet", store_order=False
    )


def publish_release(source: Release, target: Release) -> DataFrame:
    """Write a release in the public format, overwriting matching partitions in the target.

    Each source partition becomes exactly one ``data.parquet``, regardless of the source or target
    layout, so that readers can fetch it by name. It contains only the published columns, with the
    reviews in order. An interrupted run can be recovered by rerunning it.

    Returns:
        The partitions that exist only in the target, which are left in place.
    """
    _require_distinct_roots(source, target)
    run_concurrently(
        source.spark, lambda t: write_public_table(source.read(t), target, t), TABLES
    )
    extra_files = target.data_files().join(
        source.data_files(), _PARTITION_KEYS, "left_anti"
    )
    return extra_files.select(*_PARTITION_KEYS).distinct()


def extract_user_subset(
    source: Release,
    target: Release,
    tables: Sequence[str] = SAMPLE_TABLES,
    users: Iterable[int] = SAMPLE_USERS,
) -> None:
    """Copy the given users and tables, reading only their partitions. Missing users are skipped."""
    _require_distinct_roots(source, target)
    users = list(users)
    target.write_tables({table: source.read(table, users) for table in tables})


def get_unmatched_requests_log(target: Release) -> BatchLog:
    """Return the log of subset requests that matched no data, with one batch per run."""
    columns = "request_id long, table_name string, user_id long, reason string"
    return BatchLog(target.spark, f"{target.root}/_unmet_requests", columns)


def extract_requested_subset(
    source: Release, target: Release, requests: DataFrame
) -> DataFrame:
    """Copy the partitions in a manually maintained request list, deduplicating the requests.

    Each request has a ``user_id`` and a ``table_name``. The name is matched ignoring case and
    surrounding spaces, and a null name selects all three tables.

    Returns:
        The requests that matched no data, with a ``reason``: unknown_table, no_user or no_rows.
        They are also logged to `get_unmatched_requests_log`.
    """
    _require_distinct_roots(source, target)
    parsed_name = F.regexp_extract(
        "table_name", rf"(?i)\A *({'|'.join(TABLES)}) *\z", 1
    )
    requested_tables = F.when(
        F.col("table_name").isNull(), F.lit(list(TABLES))
    ).otherwise(F.array(F.lower(parsed_name)))
    parsed_requests = requests.withColumn("meant", requested_tables)
    requested_partitions = checkpoint(
        parsed_requests.select("user_id", "meant")
        .distinct()
        .withColumn("wanted", F.explode("meant"))
    )

    def extract_table(table: str) -> DataFrame:
        rows = source.read(table, requested_partitions.filter(F.col("wanted") == table))
        target.write(table, rows)
        return rows.select("user_id").distinct()

    copied = stack_tables(
        dict(zip(TABLES, run_concurrently(source.spark, extract_table, TABLES))),
        "wanted",
    )
    matched = requested_partitions.join(copied, ["wanted", "user_id"], "left_semi")
    reason = (
        F.when(parsed_name == "", "unknown_table")
        .when(F.col("user_id").isNull(), "no_user")
        .otherwise("no_rows")
    )
    unmatched = parsed_requests.join(matched, ["user_id", "meant"], "left_anti")
    return get_unmatched_requests_log(target).append(
        unmatched.withColumn("reason", reason)
    )


def _require_distinct_roots(source: Release, target: Release) -> None:
    if folders.qualify_path(source.spark, source.root) == folders.qualify_path(
        target.spark, target.root
    ):
        raise ValueError(f"Source and target are the same folder: {source.root}")


def extract_user_subset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reviews of users 1 to 10 from the stored release and return the subset."""
    source = import_release(spark, data_dir, "revlogs")
    target = create_scratch_release(spark, source.order)
    extract_user_subset(source, target)
    return target.read("revlogs")


def extract_requested_subset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all requested partitions from the stored release and return the subset."""
    source = import_release(spark, data_dir)
    target = create_scratch_release(spark, source.order)
    extract_requested_subset(
        source, target, read_table(spark, data_dir, "subset_requests")
    )
    return target.read_stacked()

"""Backfill an ID dictionary for a release built without one, to keep its published codes stable.

A regular build does not persist its ID-to-code mapping, but it records the source export of each
partition, so the mapping can be recovered by re-encoding those exports. Before anything is written,
the tables are rebuilt with the recovered codes and verified against the stored tables by checksum.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.audits.checksums import partition_checksums
from studylog.operators.dictionaries import RAW_ID_KEY, find_new_entries
from studylog.operators.stacking import stack_tables
from studylog.operators.windows import plan_from_sizes
from studylog.plans.codes import build_per_export_dictionaries
from studylog.plans.publish import merge_exports, get_versions_table
from studylog.plans.stable_codes import IdDictionary, count_code_usage, encode_table
from studylog.schemas import TABLES, USER_KEY
from studylog.scratch import scratch_path, stage, stage_result
from studylog.session import run_concurrently
from studylog.sources.exports import decode_pages, is_usable, explode_raw_tables
from studylog.sources.release import Release
from studylog.sources.tables import read_export_files, create_scratch_release
from studylog.sources.wire import LIST_SIZE_COLUMNS

_PARTITION_KEY = ["table_name", "user_id"]


class AdoptionError(ValueError):
    """A release's codes cannot be recovered from the given exports into the given dictionary."""


def adopt_release(
    files: DataFrame, dictionary: IdDictionary, release: Release
) -> DataFrame:
    """Initialize a dictionary with a release's codes, recovered from its source exports.

    Each user keeps the codes of the latest source export across their partitions. A stale partition
    from an older export has join keys that do not match the other tables, so it is re-encoded. The
    dictionary is written last, so an interrupted run can be completed by rerunning it.

    Returns:
        The ``table_name`` and ``user_id`` of the re-encoded partitions. Other files are unchanged.

    Raises:
        AdoptionError: The dictionary already exists, or the exports do not reproduce the release.
    """
    release.require_outside(dictionary.root)
    if dictionary.exists():
        raise AdoptionError(f"There is a dictionary at {dictionary.root} already.")
    return stage_result(release.spark, lambda: _adopt(files, dictionary, release))


def _adopt(files: DataFrame, dictionary: IdDictionary, release: Release) -> DataFrame:
    sources = stage(_get_partition_sources(release))
    pages = decode_pages(files.join(sources, "file_path", "left_semi")).filter(
        is_usable()
    )
    pages = stage(pages, large_rows=True)
    codes = stage(_recover_codes(pages, sources))
    n_entries = F.max(sum(F.col(name) for name in LIST_SIZE_COLUMNS.values())).alias(
        "n_rows"
    )
    windows = plan_from_sizes(pages.groupBy(*USER_KEY).agg(n_entries), USER_KEY)

    def rebuild(table: str, partitions: DataFrame) -> DataFrame:
        exports = partitions.filter(F.col("table_name") == table)
        raw = explode_raw_tables(pages.join(exports, "file_path", "left_semi"))
        return encode_table(codes, raw, table, windows)

    def checksum(tables: dict[str, DataFrame], alias: str) -> DataFrame:
        summary = F.struct("n_rows", "checksum").alias(alias)
        return partition_checksums(tables).select(*_PARTITION_KEY, summary)

    mismatches = stage(
        checksum(release.read_tables(), "stored")
        .join(
            checksum({t: rebuild(t, sources) for t in TABLES}, "derived"),
            _PARTITION_KEY,
            "left",
        )
        .filter("NOT stored <=> derived")
        .join(sources, _PARTITION_KEY, "left")
    )
    unexpected = mismatches.filter("is_newest OR NOT stored.n_rows <=> derived.n_rows")
    if example := unexpected.orderBy(*_PARTITION_KEY).first():
        raise AdoptionError(
            f"The exports do not reproduce {unexpected.count()} partition(s) of {release.root},"
            f" such as {example.table_name}/user_id={example.user_id}."
        )
    stale_tables = [
        table for (table,) in mismatches.select("table_name").distinct().collect()
    ]
    run_concurrently(
        release.spark, lambda t: release.write(t, rebuild(t, mismatches)), stale_tables
    )
    dictionary.start(codes)
    return mismatches.select(*_PARTITION_KEY)


def _get_partition_sources(release: Release) -> DataFrame:
    """Return each partition's source ``file_path`` and whether it is the user's latest source."""
    versions = stack_tables(
        {table: get_versions_table(release, table).read() for table in TABLES}
    )
    version = F.struct("modified_at", "file_path")
    is_newest = version == F.max(version).over(Window.partitionBy(*USER_KEY))
    return versions.select(*_PARTITION_KEY, "file_path", is_newest.alias("is_newest"))


def _recover_codes(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the latest exports' codes, plus new codes for IDs found only in older exports."""
    candidates = build_per_export_dictionaries(
        pages, sources.select("file_path", "user_id", "is_newest").distinct()
    )
    first_path = F.col("file_path").alias("first_path")
    published = candidates.filter("is_newest").select(*RAW_ID_KEY, "code", first_path)
    return published.unionByName(
        find_new_entries(published, candidates.filter("NOT is_newest"))
    )


def adopt_release_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all exports into a release, backfill its dictionary, and return code usage counts."""
    files = read_export_files(spark, data_dir)
    release = create_scratch_release(spark)
    dictionary = IdDictionary(spark, scratch_path(spark, "dictionary"))
    merge_exports(files, release)
    adopt_release(files, dictionary, release)
    return count_code_usage(dictionary, release)

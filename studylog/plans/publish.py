"""Build a release from export files, with support for resuming and incremental updates.

Files are processed in *waves*: batches that keep all files of a user together. Each wave is
decoded, built and committed before the next starts, which limits scratch space, shuffle size and
the work lost on failure.

A release stores three private metadata tables alongside its data:

``_rejected``
    The rejected files and their rejection reasons.
``_versions``
    The export that each partition was built from.
``_finished``
    The files from completed waves, which later runs can skip. A build invalidates the entries of
    the users it is about to overwrite, so that a later merge reingests their updates.

The last two are written only after the data is committed, so an interrupted run can be recovered
by rerunning it.
"""

import math
import operator
import posixpath
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog import folders
from studylog.functions.arithmetic import total
from studylog.functions.entries import UNKNOWN_KIND, LEARNING, has_rated_entry
from studylog.functions.paths import (
    has_export_suffix,
    is_delivery,
    is_first_delivery,
    is_update,
    user_id_from_path,
)
from studylog.operators.lookups import is_in_values
from studylog.operators.sequences import valid_reviews
from studylog.operators.stacking import stack_tables, union_all
from studylog.operators.windows import Windows, plan_from_sizes
from studylog.plans.build import rebuild_users, write_table
from studylog.plans.landing import quarantine, restore_first_delivery
from studylog.schemas import TABLES, USER_KEY
from studylog.scratch import scratch_scope, stage, stage_and_aggregate
from studylog.session import run_concurrently
from studylog.sources.batch_log import BatchLog
from studylog.sources.bucketed import UpsertTable
from studylog.sources.export_pieces import decode_in_pieces, get_piece_bytes
from studylog.sources.export_source import scan_exports
from studylog.sources.exports import (
    ERROR_STATUSES,
    RawTables,
    decode_pages,
    build_file_report,
    list_exports,
    explode_raw_tables,
    get_rejected_files,
    unnest,
)
from studylog.sources.files import arrow_can_open, read_files
from studylog.sources.release import Release
from studylog.sources.tables import read_export_files, create_scratch_release
from studylog.sources.wire import LIST_SIZE_COLUMNS

# Spark config key for the target size of a wave, in bytes of export files.
WAVE_BYTES_SETTING = "spark.studylog.waveBytes"
DEFAULT_WAVE_BYTES = 1 << 40

Comparison = Callable[[Column, Column], Column]
WriteTable = Callable[[RawTables, Release, str, Windows], None]

_MAX_REPORTED_ERRORS = 10
_FILE_KEY_COLUMNS = ["file_path", "modified_at", "n_bytes"]


class RejectedExportError(ValueError):
    """Raised when a strict build finds invalid export files."""


def get_rejected_files_log(release: Release) -> BatchLog:
    """Return the log of files rejected by builds and merges into a release, with the reasons."""
    return quarantine(release.spark, f"{release.root}/_rejected")


def get_versions_table(release: Release, table: str) -> UpsertTable:
    """Return the table that tracks the source export of each user partition in ``table``."""
    columns = "user_id long, modified_at timestamp, file_path string"
    return UpsertTable(
        release.spark, f"{release.root}/_versions/{table}", columns, USER_KEY
    )


def get_processed_files_table(release: Release) -> UpsertTable:
    """Return the table of files that have been fully ingested into a release."""
    columns = "file_path string, modified_at timestamp, n_bytes long"
    return UpsertTable(
        release.spark, f"{release.root}/_finished", columns, ["file_path"]
    )


@scratch_scope()
def build_dataset(
    export_folder: str,
    release: Release,
    *,
    strict: bool = False,
    resume: bool = False,
    users: Iterable[int] | None = None,
) -> DataFrame:
    """Build a release from the ``<user_id>.revlog`` files in a folder.

    Args:
        export_folder: The input folder. Subfolders are ignored.
        release: The target release. Users with no new rows in a table keep their existing rows.
        strict: Raise `RejectedExportError` on an invalid file, before anything is written.
        resume: Skip the files and partitions completed by an earlier run.
        users: Build only these users, without listing the folder.

    Returns:
        The rejected files and their reasons, which are also logged to `get_rejected_files_log`.
    """
    area, folder_name = folders.split(release.spark, export_folder)
    if users is None:
        listing = list_exports(release.spark, area, folder_name)
    else:
        user_filter = is_in_values("user_id", users)
        listing = scan_exports(
            release.spark, export_folder, user_filter, payloads=False
        ).withColumn(
            "file_path", F.concat(F.lit(posixpath.join(folder_name, "")), "file_path")
        )
    if resume:
        listing = _get_pending_user_files(listing, release)
    waves = _split_into_waves(listing)
    if strict and len(waves) > 1:
        combined_wave = waves[0]._replace(
            listing=union_all(wave.listing for wave in waves)
        )
        _raise_on_invalid_files(
            build_file_report(
                combined_wave.decode(area, lists=()), reject_duplicates=True
            )
        )

    def build_wave(pages: DataFrame) -> DataFrame:
        report = build_file_report(pages, reject_duplicates=True)
        if strict:
            _raise_on_invalid_files(report)
        rejected = get_rejected_files_log(release).append(get_rejected_files(report))
        accepted = pages.join(rejected, "file_path", "left_anti")
        _invalidate_processed_files(accepted, release)
        _publish(accepted, release, supersedes=operator.ne if resume else None)
        return rejected

    return _ingest_waves(waves, build_wave, area, release)


@scratch_scope()
def merge_landing_area(
    area: str,
    release: Release,
    publish: Callable[[DataFrame, Release], None] | None = None,
) -> DataFrame:
    """Merge a landing area's unprocessed files into a release, as `merge_exports` does.

    Each wave's pages are passed to ``publish``, which defaults to `publish_newer`.
    """
    listing = list_exports(release.spark, area, recursive=True).filter(is_delivery())
    new_files = listing.join(
        get_processed_files_table(release).read(), _FILE_KEY_COLUMNS, "left_anti"
    )

    def merge_wave(pages: DataFrame) -> DataFrame:
        rejected = get_rejected_files_log(release).append(_get_rejected_files(pages))
        (publish or publish_newer)(pages, release)
        return rejected

    return _ingest_waves(_split_into_waves(new_files), merge_wave, area, release)


@scratch_scope()
def merge_exports(files: DataFrame, release: Release) -> DataFrame:
    """Merge any mix of first deliveries and later exports into a release.

    For each user, a table keeps the latest export that produces rows for it, ordered by
    ``modified_at`` and then by path. The result is therefore independent of delivery order, and
    an export with no reviews leaves the existing reviews in place. Superseded exports are not
    built.

    Args:
        files: Landed files, with paths relative to the landing area.
        release: The release to update; it may be empty.

    Returns:
        The rejected files and their reasons, which are also logged to `get_rejected_files_log`.
    """
    pages, rejected = decode_deliveries(files)
    rejected = get_rejected_files_log(release).append(rejected)
    publish_newer(pages, release)
    return rejected


def decode_deliveries(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode the delivered exports once, and return the staged pages and the rejected files."""
    pages = _stage_pages(
        decode_pages(files.filter(is_delivery() & has_export_suffix()))
    )
    return pages, _get_rejected_files(pages)


def publish_newer(
    pages: DataFrame, release: Release, write: WriteTable = write_table
) -> None:
    """Overwrite the partitions for which `decode_deliveries` found a newer export."""
    _publish(pages, release, operator.gt, write)


def _get_rejected_files(pages: DataFrame) -> DataFrame:
    return get_rejected_files(build_file_report(pages, reject_duplicates=False))


class _Wave(NamedTuple):
    """The file listing for a batch of users, and whether any file may need to be split."""

    listing: DataFrame
    has_large_files: bool

    def decode(self, area: str, lists: Sequence[str] = TABLES) -> DataFrame:
        """Decode the files into pages, splitting large ones across tasks if Arrow can open them."""
        spark = self.listing.sparkSession
        if not (self.has_large_files and arrow_can_open(spark, area)):
            return decode_pages(read_files(self.listing, area), lists)
        large_files = self.listing.filter(_is_large(spark))
        small_files = self.listing.filter(~_is_large(spark))
        large_file_pages = decode_in_pieces(
            large_files, area, get_piece_bytes(spark), lists
        )
        return decode_pages(read_files(small_files, area), lists).unionByName(
            large_file_pages
        )


def _is_large(spark: SparkSession) -> Column:
    return user_id_from_path().isNotNull() & (
        F.zeroifnull("n_bytes") > get_piece_bytes(spark)
    )


def _split_into_waves(listing: DataFrame) -> list[_Wave]:
    """Stage the listing and hash-partition it by user into waves of about the configured size."""
    spark = listing.sparkSession
    listing, stats = stage_and_aggregate(
        listing, n_bytes=total("n_bytes"), n_large=F.count_if(_is_large(spark))
    )
    wave_bytes = int(spark.conf.get(WAVE_BYTES_SETTING, str(DEFAULT_WAVE_BYTES)))
    n_waves = max(1, math.ceil(stats.n_bytes / wave_bytes))
    wave_index = F.pmod(F.xxhash64(user_id_from_path()), n_waves)
    return [
        _Wave(listing.filter(wave_index == i), stats.n_large > 0)
        for i in range(n_waves)
    ]


def _ingest_waves(
    waves: list[_Wave],
    job: Callable[[DataFrame], DataFrame],
    area: str,
    release: Release,
) -> DataFrame:
    """Run ``job`` on each wave's pages in sequence. The job must return the files it rejected."""
    first_batch = get_rejected_files_log(release).next_batch()
    for wave in waves:
        with scratch_scope():
            rejected = job(_stage_pages(wave.decode(area)))
        get_processed_files_table(release).upsert(
            None, wave.listing.join(rejected, "file_path", "left_anti")
        )
    return get_rejected_files_log(release).read(first_batch).drop("batch")


def _invalidate_processed_files(pages: DataFrame, release: Release) -> None:
    """Delete the processed-file entries of the users in ``pages``."""
    processed_table = get_processed_files_table(release)
    if processed_table.changes.next_batch():
        processed_files = processed_table.read().withColumn(
            "user_id", user_id_from_path()
        )
        stale_files = processed_files.join(
            pages.select("user_id"), "user_id", "left_semi"
        )
        processed_table.upsert(None, stale_files.withColumn("deleted", F.lit(True)))


def _get_pending_user_files(listing: DataFrame, release: Release) -> DataFrame:
    """Return all files of users with an unprocessed file, as duplicate detection needs them all."""
    listing = stage(
        listing.withColumn("user_id", F.coalesce(user_id_from_path(), F.lit(-1)))
    )
    pending_files = listing.join(
        get_processed_files_table(release).read(), _FILE_KEY_COLUMNS, "left_anti"
    )
    return listing.join(
        pending_files.select("user_id").distinct(), "user_id", "left_semi"
    )


def _raise_on_invalid_files(report: DataFrame) -> None:
    invalid_files = stage(report.filter(F.col("status").isin(*ERROR_STATUSES)))
    examples = invalid_files.orderBy("file_path").take(_MAX_REPORTED_ERRORS)
    if examples:
        details = ", ".join(f"{file.file_path} ({file.status})" for file in examples)
        raise RejectedExportError(
            f"{invalid_files.count()} export file(s) cannot be used: {details}"
        )


def _stage_pages(pages: DataFrame) -> DataFrame:
    """Stage the pages with a ``gives_rows`` struct flagging the tables each produces rows for."""
    table_flags = F.struct(
        # A user's first valid learning entry always starts a sequence, so one is enough.
        has_rated_entry("revlogs", LEARNING).alias("revlogs"),
        has_rated_entry("revlogs", UNKNOWN_KIND).alias("perhaps_revlogs"),
        (F.size("cards") > 0).alias("cards"),
        (F.size("decks") > 0).alias("decks"),
    )
    return stage(pages.withColumn("gives_rows", table_flags), large_rows=True)


def _filter_pages_with_rows(pages: DataFrame, table: str) -> DataFrame:
    """Filter to the exports that produce rows for a table, keeping at least one page of each."""
    confirmed_pages = pages.filter(F.col("gives_rows")[table])
    candidate_pages = pages.filter("gives_rows.perhaps_revlogs")
    if table != "revlogs" or candidate_pages.isEmpty():
        return confirmed_pages
    entries = unnest(
        pages.join(candidate_pages.select("file_path"), "file_path", "left_semi"), table
    )
    reviews_by_card = valid_reviews(entries).groupBy("file_path", "cid")
    first_kinds = reviews_by_card.agg(F.min_by("review_kind", "pos").alias("kind"))
    sequence_starts = first_kinds.filter(F.col("kind") == UNKNOWN_KIND)
    return confirmed_pages.unionByName(
        pages.join(sequence_starts, "file_path", "left_semi")
    )


def _publish(
    pages: DataFrame,
    release: Release,
    supersedes: Comparison | None,
    write: WriteTable = write_table,
) -> None:
    """Build and write each table from each user's latest export that produces rows for it.

    With ``supersedes``, an existing partition is overwritten only if ``supersedes(new_version,
    stored_version)`` is true. Without it, the pages must contain at most one export per user.
    """
    n_entries = sum(F.col(size_column) for size_column in LIST_SIZE_COLUMNS.values())
    windows = plan_from_sizes(
        pages.groupBy(*USER_KEY).agg(F.max(n_entries).alias("n_rows")), USER_KEY
    )
    version = F.struct("modified_at", "file_path")

    def get_latest_versions(table: str) -> DataFrame:
        pages_with_rows = _filter_pages_with_rows(pages, table)
        return pages_with_rows.groupBy("user_id").agg(F.max(version).alias("newest"))

    def upsert_versions(table: str, versions: DataFrame) -> None:
        get_versions_table(release, table).upsert(
            None, versions.select("user_id", "newest.*")
        )

    def publish_table(table: str) -> None:
        stored_versions = (
            get_versions_table(release, table)
            .read(touching=pages)
            .withColumn("stored", version)
        )
        new_versions, stats = stage_and_aggregate(
            get_latest_versions(table)
            .join(stored_versions, "user_id", "left")
            .filter(
                F.col("stored").isNull() | supersedes(F.col("newest"), F.col("stored"))
            )
            .select("user_id", "newest"),
            n_users=F.count("*"),
        )
        if stats["n_users"]:
            selected_pages = pages.join(
                new_versions.select("newest.file_path"), "file_path", "left_semi"
            )
            write(explode_raw_tables(selected_pages), release, table, windows)
            upsert_versions(table, new_versions)

    if supersedes:
        run_concurrently(release.spark, publish_table, TABLES)
    else:
        rebuild_users(
            explode_raw_tables(pages),
            release,
            windows,
            lambda t: upsert_versions(t, get_latest_versions(t)),
        )


def build_dataset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a release from the first delivery and return all of its rows."""
    release = create_scratch_release(spark)
    build_dataset(restore_first_delivery(spark, data_dir), release)
    return release.read_stacked()


def merge_export_updates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the first delivery, then updates, and return each partition's source and row count."""
    files = read_export_files(spark, data_dir)
    release = create_scratch_release(spark)
    merge_exports(files.filter(is_first_delivery()), release)
    merge_exports(files.filter(is_update()), release)
    versions = stack_tables(
        {table: get_versions_table(release, table).read() for table in TABLES}
    )
    return (
        release.partition_sizes()
        .join(versions, ["table_name", "user_id"], "left")
        .select("table_name", "user_id", "file_path", "n_rows")
    )

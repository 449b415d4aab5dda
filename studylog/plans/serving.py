"""Serve a release, either by reading selected users' partitions or by loading a warehouse."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.operators.stacking import stack_tables, union_all
from studylog.operators.views import number_reviews, review_view
from studylog.operators.windows import plan_by_user
from studylog.plans.build import rebuild_users
from studylog.plans.transfer import write_public_table
from studylog.schemas import ATTRIBUTE_COLUMNS, REVLOG_COLUMNS, TABLES
from studylog.scratch import scratch_path, scratch_scope, stage
from studylog.session import run_concurrently, num_partitions_for_shuffle
from studylog.sources.named_tables import (
    create_database,
    read_registered,
    register_release,
)
from studylog.sources.release import Release
from studylog.sources.tables import (
    import_release,
    open_release,
    read_published,
    read_raw,
    read_table,
    read_tables,
    create_scratch_release,
)
from studylog.sources.warehouse import TableChange, LoadMetadata, Warehouse

_NUMBERED_REVIEW_COLUMNS = ("user_id", "review_th", *REVLOG_COLUMNS)


def scan_user(
    release: Release, table: str, users: int | Iterable[int] | DataFrame
) -> DataFrame:
    """Read a table for one user, several, or a DataFrame of ``user_id``, with reviews numbered.

    Other users' partitions are never listed or opened, so corruption there has no effect. No data
    is copied. Null, duplicate and unknown user IDs are ignored.
    """
    df = release.read(table, [users] if isinstance(users, int) else users)
    return (
        number_reviews(df).select(*_NUMBERED_REVIEW_COLUMNS)
        if table == "revlogs"
        else df
    )


@scratch_scope()
def load_warehouse(release: Release, warehouse: Warehouse) -> LoadMetadata:
    """Overwrite the warehouse tables with a full load from a release, which is not modified.

    Raises:
        studylog.sources.warehouse.IncompleteLoadError: The row counts do not match, for example
            after a concurrent write to the release. The warehouse is left unchanged.
    """
    listing = stage(release.data_files())
    tables = release.read_tables()
    listed_counts = release.rows_in(listing)

    def count_expected_rows(table: str) -> int:
        # Rows with a null user_id have their own partition, which is read but not listed.
        return (
            listed_counts[table]
            + tables[table].filter(F.col("user_id").isNull()).count()
        )

    expected_counts = listed_counts and dict(
        zip(TABLES, run_concurrently(release.spark, count_expected_rows, TABLES))
    )
    numbered_tables = tables | {"revlogs": number_reviews(tables["revlogs"])}
    return warehouse.replace(numbered_tables, listing, expected_counts)


@scratch_scope()
def refresh_warehouse(release: Release, warehouse: Warehouse) -> LoadMetadata:
    """Refresh a warehouse incrementally, producing the same rows as `load_warehouse`.

    A partition is reloaded if any of its files was added, removed, or changed in size or
    modification time since the last load. Files are listed before they are read, so a file that is
    replaced concurrently is reread by the next refresh. Writes nothing if there are no changes,
    and falls back to a full load if the warehouse has never been loaded.
    """
    previous_listing = warehouse.sources()
    if previous_listing is None:
        return load_warehouse(release, warehouse)
    listing = stage(release.data_files())
    changed = stage(find_changed_partitions(previous_listing, listing))
    if changed.isEmpty():
        return warehouse.attach()
    expected_counts = release.rows_in(
        listing.join(changed, changed.columns, "left_semi")
    )

    def build_change(table: str) -> TableChange:
        users = changed.filter(F.col("table_name") == table).select("user_id")
        return TableChange(
            users,
            scan_user(release, table, users),
            expected_counts and expected_counts[table],
        )

    return warehouse.update(
        dict(zip(TABLES, run_concurrently(release.spark, build_change, TABLES))),
        listing,
    )


def find_changed_partitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `Release.data_files` listings and return the changed ``(table_name, user_id)``."""
    file_counts = before.unionByName(after).groupBy(*after.columns).count()
    return (
        file_counts.filter(F.col("count") == 1)
        .select("table_name", "user_id")
        .distinct()
    )


def build_warehouse_view(warehouse: Warehouse) -> DataFrame:
    """Build the review view for all users, using bucketed joins to avoid a shuffle.

    Each bucket is read by a single task, so hot users are split out and repartitioned to avoid skew.
    """
    tables = [warehouse.table(table) for table in TABLES]
    windows = plan_by_user(*tables)

    def prepare_bucketed(df: DataFrame) -> DataFrame:
        return (df.filter(~windows.maybe_hot) if windows.has_hot_groups else df).hint(
            "merge"
        )

    def prepare_skewed(df: DataFrame) -> DataFrame:
        return df.filter(windows.maybe_hot).repartition(num_partitions_for_shuffle(df))

    strategies = (
        [prepare_bucketed, prepare_skewed]
        if windows.has_hot_groups
        else [prepare_bucketed]
    )
    view = union_all(review_view(*map(strategy, tables)) for strategy in strategies)
    return view.select(*_NUMBERED_REVIEW_COLUMNS, *ATTRIBUTE_COLUMNS)


def _create_scratch_database(spark: SparkSession) -> str:
    database = f"studylog_{uuid.uuid4().hex}"
    create_database(spark, database, scratch_path(spark, "database"))
    return database


def scan_user_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered reviews of all requested users, scanning only their partitions."""
    release = open_release(spark, data_dir, "revlogs")
    return scan_user(release, "revlogs", read_table(spark, data_dir, "subset_requests"))


def scan_registered_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cards of users who were requested or have raw entries, using catalog partitions."""
    database = _create_scratch_database(spark)
    register_release(import_release(spark, data_dir, "cards"), database)
    user_tables = read_tables(
        spark, data_dir, "subset_requests", "raw_cards", "raw_decks"
    )
    users = union_all(df.select("user_id") for df in user_tables)
    return read_registered(database, "cards", users, eager=True)


def load_warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a public-format release into bucketed catalog tables and join them without a shuffle."""
    release = create_scratch_release(spark, order=None)
    published = read_published(spark, data_dir)
    run_concurrently(
        spark,
        lambda table: write_public_table(published[table], release, table),
        TABLES,
    )
    warehouse = Warehouse(
        spark, scratch_path(spark, "warehouse"), _create_scratch_database(spark)
    )
    load_warehouse(release, warehouse)
    return build_warehouse_view(warehouse)


def refresh_warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a release, rebuild the users in the raw tables, and return the refreshed warehouse."""
    release = create_scratch_release(spark)
    published = read_published(spark, data_dir)
    release.write_tables(published, number_reviews)
    warehouse = Warehouse(
        spark, scratch_path(spark, "warehouse"), _create_scratch_database(spark)
    )
    load_warehouse(release, warehouse)
    rebuild_users(read_raw(spark, data_dir), release)
    refresh_warehouse(release, warehouse)
    return stack_tables({table: warehouse.table(table) for table in TABLES})

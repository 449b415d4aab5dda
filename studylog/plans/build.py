"""Build a release from the raw tables.

The three tables are written independently. A user's partition is overwritten if the build produces
at least one row for it. All other partitions are preserved, even if a user's rebuild is empty.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.operators.features import derive_features
from studylog.operators.keys import (
    id_dictionary,
    rekey_cards,
    rekey_cards_from_starts,
    rekey_decks,
)
from studylog.operators.sequences import valid_reviews
from studylog.operators.stacking import union_all
from studylog.operators.views import number_reviews
from studylog.operators.windows import Windows, plan_by_user
from studylog.schemas import REVLOG_COLUMNS, TABLES
from studylog.scratch import checkpoint, scratch_scope
from studylog.session import run_concurrently
from studylog.sources.exports import RawTables
from studylog.sources.release import Release
from studylog.sources.tables import (
    import_release,
    read_published,
    read_raw,
    create_scratch_release,
)


def write_revlogs(raw_reviews: DataFrame, release: Release, windows: Windows) -> None:
    """Build and write the review table, overwriting the partitions of users with output rows.

    Hot users are written in a separate job, so all other users need only one shuffle.
    """
    _write_review_parts(_build_review_parts(raw_reviews, windows), release)


def _build_review_parts(
    raw_reviews: DataFrame, windows: Windows
) -> list[tuple[DataFrame, Windows]]:
    columns = ("user_id", *REVLOG_COLUMNS, "review_th", "cid", "pos", "is_start")
    parts = windows.split(valid_reviews(raw_reviews))
    return [(derive_features(df, plan).select(*columns), plan) for df, plan in parts]


def _write_review_parts(
    parts: list[tuple[DataFrame, Windows]], release: Release
) -> None:
    release = release.ordered_by("review_th")
    run_concurrently(
        release.spark, lambda part: release.write_review_part(*part), parts
    )


@scratch_scope()
def write_table(
    raw: RawTables, release: Release, table: str, windows: Windows | None = None
) -> None:
    """Build and write one table, overwriting the partitions of users with output rows.

    Pass ``windows`` if per-user row counts are known; otherwise they are computed from the inputs.
    """
    if table == "revlogs":
        write_revlogs(raw.reviews, release, windows or plan_by_user(raw.reviews))
    elif table == "cards":
        windows = windows or plan_by_user(raw.reviews, raw.cards)
        release.write(table, rekey_cards(raw.reviews, raw.cards, windows))
    else:
        windows = windows or plan_by_user(raw.cards, raw.decks)
        release.write(table, rekey_decks(raw.cards, raw.decks, windows))


@scratch_scope()
def rebuild_users(
    raw: RawTables,
    release: Release,
    windows: Windows | None = None,
    on_stored: Callable[[str], None] = lambda table: None,
) -> None:
    """Rebuild the partitions of the users in the raw tables, leaving other users' files unchanged.

    Reviews are shuffled once. The retained rows are cached and reused for the review table and the
    initial card codes. ``on_stored`` is called with each table's name as soon as it is written.
    """
    windows = windows or plan_by_user(*raw)
    parts = [
        (df.persist(), plan) for df, plan in _build_review_parts(raw.reviews, windows)
    ]

    def write(table: str) -> None:
        if table == "revlogs":
            _write_review_parts(parts, release)
        elif table == "cards":
            start_reviews = union_all(df for df, _ in parts).filter("is_start")
            release.write(
                table, rekey_cards_from_starts(start_reviews, raw.cards, windows)
            )
        else:
            write_table(raw, release, table, windows)
        on_stored(table)

    try:
        run_concurrently(release.spark, write, TABLES)
    finally:
        for df, _ in parts:
            df.unpersist()


def _build_and_read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    release = create_scratch_release(spark)
    write_table(read_raw(spark, data_dir), release, table)
    return release.read(table)


def build_revlogs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review table from the raw tables, write it, and read it back."""
    return _build_and_read_table(spark, data_dir, "revlogs")


def build_cards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card table from the raw tables, write it, and read it back."""
    return _build_and_read_table(spark, data_dir, "cards")


def build_decks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deck table from the raw tables, write it, and read it back."""
    return _build_and_read_table(spark, data_dir, "decks")


def shared_id_dictionary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw card, note, deck and preset ID to its code, for tracing published rows."""
    return id_dictionary(*read_raw(spark, data_dir))


def rebuild_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published tables, rebuild the users in the raw tables, and return all rows."""
    published = read_published(spark, data_dir)
    raw = read_raw(spark, data_dir)
    release = create_scratch_release(spark)

    def write_and_rebuild(table: str) -> None:
        release.write_tables({table: published[table]}, number_reviews)
        write_table(raw, release, table)

    run_concurrently(spark, write_and_rebuild, TABLES)
    return release.read_stacked()


def overwrite_user_partitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the deck table over the published one, and flag users with a newly written file."""
    release = import_release(spark, data_dir, "decks")
    before = checkpoint(
        release.data_files().select("user_id", F.col("modified_at").alias("old"))
    )
    write_table(read_raw(spark, data_dir), release, "decks")
    row_counts = (
        release.read("decks").groupBy("user_id").agg(F.count("*").alias("n_rows"))
    )
    after = row_counts.join(release.data_files(), "user_id").join(
        before, "user_id", "left"
    )
    is_new_file = ~F.col("modified_at").eqNullSafe(F.col("old"))
    return after.select("user_id", "n_rows", is_new_file.alias("is_new_file"))


def skip_empty_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three tables, and return the (table, user) pairs that have no partition."""
    raw = read_raw(spark, data_dir)
    release = create_scratch_release(spark)
    rebuild_users(raw, release)
    users = union_all(df.select("user_id") for df in raw).distinct()
    all_pairs = users.select(
        F.explode(F.lit(list(TABLES))).alias("table_name"), "user_id"
    )
    return all_pairs.join(
        release.partition_sizes(), ["table_name", "user_id"], "left_anti"
    )

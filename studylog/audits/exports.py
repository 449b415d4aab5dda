"""Audits that detect out-of-order entries and missing history in exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.functions.arithmetic import sum_columns
from studylog.functions.entries import is_after_rollover
from studylog.functions.paths import is_delivery
from studylog.operators.measures import lag_value
from studylog.operators.windows import Windows, add_windows, plan_windows
from studylog.schemas import RAW_CARD_KEY, USER_KEY
from studylog.scratch import stage
from studylog.sources.exports import decode_pages, is_usable
from studylog.sources.tables import read_export_files, read_table

_CHANGE_NAMES = {"revlogs": "reviews", "cards": "cards", "decks": "decks"}


def audit_export_order(raw_reviews: DataFrame) -> DataFrame:
    """Count ordering violations per user: a card's entries should be contiguous and chronological.

    The build computes elapsed time from the previous entry in the export, so per-card values are
    only guaranteed to be correct for users marked ``in_order``.
    """

    def count_violations(entries: DataFrame, windows: Windows) -> DataFrame:
        lagged = windows.add(entries, USER_KEY, ["pos"], previous_cid=lag_value("cid"))
        lagged = windows.add(lagged, RAW_CARD_KEY, ["pos"], previous_id=lag_value("id"))
        card_stats = lagged.groupBy(*RAW_CARD_KEY).agg(
            F.count("*").alias("n_entries"),
            F.count_if(~F.col("cid").eqNullSafe(F.col("previous_cid"))).alias("n_runs"),
            F.count_if(F.col("id") < F.col("previous_id")).alias("backward_steps"),
            (F.count("*") - F.count_distinct("id")).alias("repeated_entries"),
            F.count_if(is_after_rollover()).alias("after_rollover"),
        )
        return card_stats.groupBy("user_id").agg(
            *sum_columns("n_entries"),
            F.count("*").alias("n_cards"),
            F.count_if(F.col("n_runs") > 1).alias("split_cards"),
            *sum_columns("backward_steps", "repeated_entries", "after_rollover"),
        )

    in_order = (F.col("split_cards") == 0) & (F.col("backward_steps") == 0)
    user_stats = plan_windows(raw_reviews, USER_KEY).chain(
        raw_reviews, count_violations
    )
    return user_stats.withColumn("in_order", in_order)


def audit_export_order_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users whose out-of-order reviews make their elapsed times unreliable."""
    return audit_export_order(read_table(spark, data_dir, "raw_reviews"))


def interval_chain_breaks(raw_reviews: DataFrame) -> DataFrame:
    """Return entries whose ``last_interval`` differs from the card's previous ``new_interval``.

    A mismatch suggests that entries between the two are missing. Entries are deduplicated by card
    and timestamp, keeping the first in export order.
    """
    windows = plan_windows(raw_reviews, RAW_CARD_KEY)
    entries = windows.add(
        raw_reviews, RAW_CARD_KEY, ["id", "pos"], previous_id=lag_value("id")
    )
    entries = windows.settle(
        entries.filter(~F.col("id").eqNullSafe(F.col("previous_id")))
    )
    return (
        windows.add(
            entries,
            RAW_CARD_KEY,
            ["id", "pos"],
            previous_wait=lag_value("new_interval"),
        )
        .select(
            "user_id",
            "pos",
            "cid",
            "last_interval",
            F.coalesce("previous_wait", F.lit(0)).alias("expected_interval"),
            (F.col("id") - F.col("previous_id")).alias("gap_ms"),
        )
        .filter(F.col("last_interval") != F.col("expected_interval"))
    )


def interval_chain_breaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report interval mismatches between consecutive entries that suggest missing card history."""
    return interval_chain_breaks(read_table(spark, data_dir, "raw_reviews"))


def export_changes(files: DataFrame) -> DataFrame:
    """Count the reviews, cards and decks added and removed in each export after a user's first.

    Each export appears in at most two comparisons, once as the newer side and once as the older.
    Reviews are keyed by timestamp and card; cards and decks are keyed by id.
    """
    pages = stage(decode_pages(files.filter(is_delivery())).filter(is_usable()))
    exports = pages.filter("is_head").select("file_path", "user_id", "modified_at")
    pair_key = ("file_path", "user_id", "previous_path")
    order_columns = ["modified_at", "file_path"]
    comparison_sides = (
        add_windows(
            exports, USER_KEY, order_columns, previous_path=lag_value("file_path")
        )
        .filter(F.col("previous_path").isNotNull())
        .select(
            *pair_key,
            F.posexplode(F.array("previous_path", "file_path")).alias("newer", "side"),
        )
    )
    page_items = pages.select(
        F.col("file_path").alias("side"), _item_keys().alias("items")
    )
    item_changes = (
        comparison_sides.join(page_items, "side")
        .select(*pair_key, "newer", F.inline_outer("items"))
        .groupBy(*pair_key, "list_name", "id", "cid")
        .agg(
            (F.min("newer") == 1).alias("added"), (F.max("newer") == 0).alias("removed")
        )
    )
    return item_changes.groupBy(*pair_key).agg(
        *(
            F.count_if((F.col("list_name") == list_name) & F.col(change)).alias(
                f"{prefix}_{change}"
            )
            for list_name, prefix in _CHANGE_NAMES.items()
            for change in ("added", "removed")
        )
    )


def _item_keys() -> Column:
    """Return a single array of the keys of a page's reviews, cards and decks."""

    def extract_keys(list_name: str) -> Column:
        return F.transform(
            list_name,
            lambda entry: F.struct(
                F.lit(list_name).alias("list_name"),
                entry["id"].alias("id"),
                (
                    entry["cid"] if list_name == "revlogs" else F.lit(0).cast("long")
                ).alias("cid"),
            ),
        )

    return F.concat(*map(extract_keys, _CHANGE_NAMES))


def export_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records added and removed between a user's consecutive exports to detect data loss."""
    return export_changes(read_export_files(spark, data_dir))

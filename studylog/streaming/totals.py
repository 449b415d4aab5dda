"""Streaming jobs that maintain running aggregates in stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studylog.functions.arithmetic import sum_columns
from studylog.functions.entries import (
    REVIEW,
    time_ordered_struct,
    is_valid_review,
    is_failed,
    utc_date,
)
from studylog.operators.lookups import semi_join_with_pushdown
from studylog.operators.sequences import valid_reviews
from studylog.operators.sessions import (
    merge_spans,
    number_sessions,
    aggregate_slot_spans,
)
from studylog.operators.stacking import union_all
from studylog.schemas import RAW_CARD_KEY, REVLOG_COLUMNS
from studylog.scratch import scratch_path, stage
from studylog.sources.bucketed import BucketedLog, UpsertTable
from studylog.streaming.runner import replay_table, start_batches

_GROUP_KEYS = ("review_date", "review_kind")


def _start_upserts(
    updates: DataFrame, table: UpsertTable, every: str | None
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch_df)

    return start_batches(updates, upsert_batch, table.root, every)


def card_state_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the output table of `stream_card_state`."""
    schema = (
        "user_id long, cid long, last_ms long, new_interval int, ease_factor long,"
        " last_rating long, n_answers long, n_lapses long"
    )
    return UpsertTable(spark, root, schema, RAW_CARD_KEY)


def stream_card_state(
    entries: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each card's schedule, latest rating and counts, upserting only changed cards.

    The schedule comes from the latest entry of any kind, the rating from the latest valid review.
    Entries are ordered by event time, so arrival order does not matter.
    """
    card_aggregates = entries.groupBy(*RAW_CARD_KEY).agg(
        F.max(time_ordered_struct("new_interval", "ease_factor")).alias("entry"),
        F.max(F.when(is_valid_review(), time_ordered_struct("button_chosen"))).alias(
            "answer"
        ),
        F.count_if(is_valid_review()).alias("n_answers"),
        F.count_if((F.col("review_kind") == REVIEW) & is_failed()).alias("n_lapses"),
    )
    card_states = card_aggregates.withColumns(
        {
            "last_ms": F.col("entry.id"),
            "new_interval": F.col("entry.new_interval"),
            "ease_factor": F.col("entry.ease_factor"),
            "last_rating": F.col("answer.button_chosen"),
        }
    )
    return _start_upserts(
        card_states, card_state_table(entries.sparkSession, root), every
    )


def stream_card_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw reviews into a table of each card's latest state, and return it."""
    root = scratch_path(spark, "card_state")
    stream_card_state(
        replay_table(spark, data_dir, "raw_reviews"), root
    ).awaitTermination()
    return card_state_table(spark, root).read()


def daily_totals_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the output table of `stream_daily_totals`."""
    schema = (
        "review_date date, review_kind int,"
        " n_reviews long, n_users long, n_failed long, total_ms long"
    )
    return UpsertTable(spark, root, schema, _GROUP_KEYS)


def stream_daily_totals(
    entries: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain totals and exact distinct user counts per UTC date and review kind.

    Each batch is aggregated per user and added to the stored totals. A user is counted only if the
    first-visit log has no record of them for that date and kind. The totals and the log are
    bucketed by date, and only the buckets for the batch's dates are read. Out-of-range timestamps
    get a null date.
    """
    spark = entries.sparkSession
    table = daily_totals_table(spark, root)
    visit_schema = "review_date date, review_kind int, user_id long"
    visit_log = BucketedLog(spark, f"{root}/_visits", visit_schema, ["review_date"])
    metrics = ("n_reviews", "n_users", "n_failed", "total_ms")
    # A struct join key is null-safe, so visits with a null date still match.
    visit_key = F.struct(*_GROUP_KEYS, "user_id").alias("visit")

    def update_totals(reviews: DataFrame, batch_id: int) -> None:
        visits = reviews.groupBy(visit_key).agg(
            F.count("*").alias("n_reviews"),
            F.count_if(is_failed()).alias("n_failed"),
            F.sum("taken_millis").alias("total_ms"),
        )
        seen = visit_log.read(batch_id, touching=reviews).select(
            visit_key, F.lit(0).alias("n_users")
        )
        flagged_visits = visits.join(seen, "visit", "left").fillna(1, ["n_users"])
        deltas = stage(
            flagged_visits.select("visit.*", *metrics, F.lit(True).alias("changed"))
        )
        visit_log.write(batch_id, deltas.filter("n_users = 1"))
        totals = (
            union_all([table.read(batch_id, touching=deltas), deltas])
            .groupBy(*_GROUP_KEYS)
            .agg(*sum_columns(*metrics), F.bool_or("changed").alias("changed"))
        )
        table.upsert(batch_id, totals.filter("changed"))

    dated_reviews = valid_reviews(entries).withColumn("review_date", utc_date())
    return start_batches(dated_reviews, update_totals, root, every)


def stream_daily_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw reviews into daily totals over all users, and return them."""
    root = scratch_path(spark, "daily_totals")
    stream_daily_totals(
        replay_table(spark, data_dir, "raw_reviews"), root
    ).awaitTermination()
    return daily_totals_table(spark, root).read()


def sessions_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the output table of `stream_study_sessions`."""
    schema = "user_id long, start_ms long, end_ms long, n_reviews long, total_ms long"
    return UpsertTable(spark, root, schema, ("user_id", "start_ms"))


def stream_study_sessions(
    entries: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Sessionise each user's reviews, including open sessions and arbitrarily late data.

    Each batch is merged with its users' stored sessions. Only sessions with new reviews are
    upserted. If a stored session's start time changes, the row with the old key is deleted.
    """
    table = sessions_table(entries.sparkSession, root)

    def merge_sessions(reviews: DataFrame, batch_id: int) -> None:
        agg_exprs = F.count("*").alias("n_reviews"), F.sum("taken_millis").alias(
            "total_ms"
        )
        spans = stage(
            aggregate_slot_spans(reviews, *agg_exprs).withColumn("is_new", F.lit(True))
        )
        stored = semi_join_with_pushdown(
            table.read(batch_id, touching=spans), spans, "user_id"
        )
        all_spans = union_all(
            [spans, stored.withColumn("stored_start", F.col("start_ms"))]
        )
        sessions = merge_spans(
            number_sessions(all_spans),
            *sum_columns("n_reviews", "total_ms"),
            F.bool_or("is_new").alias("changed"),
            F.collect_list("stored_start").alias("stored_starts"),
        )
        start_times = F.explode(F.array_union(F.array("start_ms"), "stored_starts"))
        updates = sessions.filter("changed").withColumn("key", start_times)
        deleted = F.col("key") != F.col("start_ms")
        table.upsert(
            batch_id,
            updates.withColumns({"deleted": deleted, "start_ms": F.col("key")}),
        )

    return start_batches(valid_reviews(entries), merge_sessions, root, every)


def stream_study_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw reviews into a table of study sessions, and return it."""
    root = scratch_path(spark, "sessions")
    stream_study_sessions(
        replay_table(spark, data_dir, "raw_reviews"), root
    ).awaitTermination()
    return sessions_table(spark, root).read()


def profile_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the output table of `stream_profile`."""
    schema = "column_name string, n_values long, mean double, std double, min_value long, max_value long"
    return UpsertTable(spark, root, schema, ("column_name",))


def stream_profile(
    revlogs: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each column's count, mean, sample stddev, min and max in a single state row."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.avg(name).alias("mean"),
            F.stddev_samp(name).alias("std"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in REVLOG_COLUMNS
    ]
    profile = (
        revlogs.agg(F.array(*column_stats).alias("summaries"))
        .select(F.inline("summaries"))
        .filter(F.col("n_values") > 0)
    )
    return _start_upserts(profile, profile_table(revlogs.sparkSession, root), every)


def stream_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the published reviews into a running profile, and return it."""
    root = scratch_path(spark, "profile")
    stream_profile(
        replay_table(spark, data_dir, "pub_revlogs"), root
    ).awaitTermination()
    return profile_table(spark, root).read()

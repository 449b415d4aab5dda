"""Sessionisation: grouping a user's answers into study sessions separated by inactivity gaps.

Sessions are built from a user's *spans*, rows with a ``start_ms`` and an ``end_ms``. A span may be
one answer, a stored session, or a *slot*: all answers in a tumbling window whose length is the
maximum gap within a session. A slot never contains two sessions, and the number of slots is bounded
by the time range, regardless of how many answers a user has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylog.functions.arithmetic import floor_divide
from studylog.functions.entries import SESSION_GAP_MS


def aggregate_slot_spans(answers: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate answers into one span per user and ``slot``, with any additional aggregates."""
    return answers.groupBy("user_id", _slot()).agg(
        F.min("id").alias("start_ms"), F.max("id").alias("end_ms"), *aggregates
    )


def number_sessions(spans: DataFrame) -> DataFrame:
    """Add a 1-based ``session_no`` per user. Spans may overlap or be entire sessions."""
    window = Window.partitionBy("user_id").orderBy("start_ms")
    max_previous_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause",
            F.col("start_ms") > F.try_add(max_previous_end, F.lit(SESSION_GAP_MS)),
        )
        .withColumn("session_no", F.count_if("after_pause").over(window) + 1)
        .drop("after_pause")
    )


def sessionise_answers(answers: DataFrame, *, by_slot: bool) -> DataFrame:
    """Add an enclosing span and a ``session_no`` to each answer.

    Setting ``by_slot`` adds a join, but avoids processing a skewed user in a single task.
    """
    if by_slot:
        slots = number_sessions(aggregate_slot_spans(answers))
        return answers.select("*", _slot()).join(slots, ["user_id", "slot"])
    return number_sessions(
        answers.withColumns({"start_ms": F.col("id"), "end_ms": F.col("id")})
    )


def merge_spans(numbered_spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge spans into one per user and ``session_no``, with any additional aggregates."""
    return numbered_spans.groupBy("user_id", "session_no").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        *aggregates
    )


def _slot() -> Column:
    return floor_divide(F.col("id"), SESSION_GAP_MS).alias("slot")

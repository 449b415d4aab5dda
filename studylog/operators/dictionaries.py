"""Append-only id dictionaries: add entries from new exports and encode id columns.

A dictionary has one row per ``user_id``, ``id_kind`` and ``raw_id``, with its ``code``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylog.operators.keys import IdColumn
from studylog.operators.lookups import join_aggregate
from studylog.operators.measures import position
from studylog.operators.windows import add_windows
from studylog.scratch import stage

NAMESPACE_KEY = ["user_id", "id_kind"]
RAW_ID_KEY = [*NAMESPACE_KEY, "raw_id"]


def find_new_entries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new dictionary entries, each with the first export containing it as ``first_path``.

    ``incoming`` holds each export's own dictionary, with its ``file_path``. New ids are assigned
    codes after the existing ones, ordered by export path and then by code within the export.
    Neither side is explicitly broadcast or requires a user's rows to fit in one task.
    """
    first_seen = incoming.groupBy(*RAW_ID_KEY).agg(
        F.min(F.struct("file_path", "code")).alias("first")
    )
    next_codes = existing.groupBy(*NAMESPACE_KEY).agg(
        (F.max("code") + 1).alias("next_code")
    )
    new_ids = join_aggregate(
        first_seen.join(existing, RAW_ID_KEY, "left_anti"),
        next_codes,
        NAMESPACE_KEY,
        "left",
    )
    new_ids = stage(new_ids.select(*RAW_ID_KEY, "first.*", "next_code"))
    numbered = add_windows(
        new_ids, NAMESPACE_KEY, ["file_path", "code"], place=position()
    )
    return numbered.select(
        *RAW_ID_KEY,
        (F.zeroifnull("next_code") + F.col("place") - 1).alias("code"),
        F.col("file_path").alias("first_path"),
    )


def look_up_codes(
    rows: DataFrame, columns: Sequence[IdColumn], dictionary: DataFrame
) -> DataFrame:
    """Replace the given raw id columns with their codes, using the published column names."""
    for column in columns:
        codes = dictionary.filter(F.col("id_kind") == column.id_kind).select(
            "user_id", F.col("raw_id").alias(column.raw_name), "code"
        )
        missing_code_error = F.raise_error(
            f"The dictionary lacks a {column.id_kind} of these rows."
        )
        rows = (
            rows.join(codes, ["user_id", column.raw_name], "left")
            .drop(column.raw_name)
            .withColumn(column.published_name, F.coalesce("code", missing_code_error))
            .drop("code")
        )
    return rows

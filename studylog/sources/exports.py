"""Validate export files and extract their raw tables.

A *files* DataFrame has the columns ``file_path``, ``modified_at`` and ``payload``, and is read
from either a folder or a table that archives a landing area.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog import folders
from studylog.functions.paths import parent_folder, has_export_suffix, user_id_from_path
from studylog.schemas import TABLES
from studylog.scratch import stage
from studylog.sources.files import MAX_PAYLOAD_BYTES, list_folder, list_tree, read_files
from studylog.sources.wire import LIST_SIZE_COLUMNS, decode_payloads

OK = "ok"
IGNORED = "ignored"
EMPTY = "empty"
BAD_NAME = "bad_name"
DUPLICATE_USER = "duplicate_user"
UNREADABLE = "unreadable"
CORRUPT = "corrupt"

# Statuses that mean a user's data may be missing. An empty file is a valid export with no records.
ERROR_STATUSES = (BAD_NAME, DUPLICATE_USER, UNREADABLE, CORRUPT)


class RawTables(NamedTuple):
    """Raw records from at most one export per user."""

    reviews: DataFrame
    cards: DataFrame
    decks: DataFrame


def list_exports(
    spark: SparkSession, root: str, subfolder: str = "", *, recursive: bool = False
) -> DataFrame:
    """List the ``*.revlog`` entries in a folder, with paths relative to ``root``."""
    if not folders.exists(spark, f"{root}/{subfolder}"):
        raise FileNotFoundError(f"There is no folder {root}/{subfolder}.")
    listing = (list_tree if recursive else list_folder)(spark, root, [subfolder])
    return listing.filter(has_export_suffix())


def read_export_folder(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """Read the ``*.revlog`` files in a folder, including empty and unreadable ones."""
    return read_files(stage(list_exports(spark, folder, recursive=recursive)), folder)


def decode_pages(files_df: DataFrame, lists: Sequence[str] = TABLES) -> DataFrame:
    """Decode each file with a valid name into pages of entries. Other files get one empty page.

    ``is_head`` is true for exactly one page per file. If ``lists`` is empty, payloads are parsed
    but no entries are extracted.
    """
    return decode_payloads(_select_file_metadata(files_df), lists).withColumn(
        "is_head", F.col("first_pos") == 0
    )


def is_usable() -> Column:
    """Return a predicate for pages from non-empty, parseable files with valid names."""
    return _is_parsed() & (F.col("n_bytes") > 0)


def decode_exports(files_df: DataFrame) -> DataFrame:
    """Decode each usable export into one nested record, with its three lists in payload order.

    Each record is as large as its file. Jobs use `decode_pages`, which bounds the row size.
    """
    decoded_df = decode_payloads(
        _select_file_metadata(files_df), page_entries=MAX_PAYLOAD_BYTES
    )
    return decoded_df.filter(is_usable()).select(
        "file_path", "user_id", "next_day_at", *TABLES
    )


def check_files(files_df: DataFrame) -> DataFrame:
    """Validate files with `build_file_report`, parsing payloads without extracting entries."""
    return build_file_report(decode_pages(files_df, lists=()), reject_duplicates=True)


def build_file_report(pages_df: DataFrame, *, reject_duplicates: bool) -> DataFrame:
    """Return one row per decoded file with its ``status``, user, size and, if OK, list sizes.

    With ``reject_duplicates``, files in the same folder with the same user ID, such as ``7.revlog``
    and ``007.revlog``, are all rejected, since there is no way to tell which is correct.
    """
    # Fall back to the file path so that files without a user ID do not share one window partition.
    user_or_file = F.coalesce(
        F.col("user_id").cast("string"), F.concat(F.lit("/"), "file_path")
    )
    files_per_user = F.count("*").over(
        Window.partitionBy(parent_folder(), user_or_file)
    )
    status = (
        F.when(~has_export_suffix(), IGNORED)
        .when(F.col("user_id").isNull(), BAD_NAME)
        .when(files_per_user > 1 if reject_duplicates else F.lit(False), DUPLICATE_USER)
        .when(F.col("n_bytes").isNull(), UNREADABLE)
        .when(F.col("n_bytes") == 0, EMPTY)
        .when(~_is_parsed(), CORRUPT)
        .otherwise(OK)
    )
    list_sizes = [
        F.when(F.col("status") == OK, F.col(c)).alias(c)
        for c in LIST_SIZE_COLUMNS.values()
    ]
    return (
        pages_df.filter("is_head")
        .withColumn("status", status)
        .select("file_path", "status", "user_id", "n_bytes", *list_sizes)
    )


def get_rejected_files(report_df: DataFrame) -> DataFrame:
    """Return the path and status of each ``*.revlog`` file in a report that yields no data."""
    return report_df.filter(~F.col("status").isin(OK, IGNORED)).select(
        "file_path", "status"
    )


def unnest(pages_df: DataFrame, list_name: str, *extra_cols: str) -> DataFrame:
    """Explode a list into one row per entry, with its file path, user ID and 0-based ``pos``.

    Reviews also get their file's ``next_day_at``. ``extra_cols`` names other page columns to keep.
    """
    page_cols = [
        "file_path",
        "user_id",
        *extra_cols,
        *(["next_day_at"] if list_name == "revlogs" else []),
    ]
    exploded_df = pages_df.select(
        *page_cols, "first_pos", F.posexplode(list_name).alias("place", "entry")
    )
    return exploded_df.select(
        *page_cols, (F.col("first_pos") + F.col("place")).alias("pos"), "entry.*"
    )


def explode_raw_tables(pages_df: DataFrame) -> RawTables:
    """Explode the review, card and deck lists into separate DataFrames."""
    return RawTables(*(unnest(pages_df, list_name) for list_name in TABLES))


def _select_file_metadata(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        "file_path",
        "modified_at",
        user_id_from_path().alias("user_id"),
        F.length("payload").cast("long").alias("n_bytes"),
        F.when(user_id_from_path().isNotNull(), F.col("payload")).alias("payload"),
    )


def _is_parsed() -> Column:
    return F.col("next_day_at").isNotNull()

"""Jobs that process export files in the landing area, either before a build or standalone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from studylog import folders
from studylog.functions.paths import (
    INITIAL_LOAD_FOLDER,
    is_first_delivery,
    is_update,
    user_id_from_path,
)
from studylog.operators.stacking import stack_tables
from studylog.schemas import FLAT_TABLE_SCHEMAS
from studylog.scratch import checkpoint, scratch_path, scratch_scope, stage
from studylog.session import run_concurrently
from studylog.sources.batch_log import BatchLog
from studylog.sources.export_pieces import decode_in_pieces
from studylog.sources.export_source import list_user_exports, scan_exports
from studylog.sources.exports import (
    check_files,
    decode_exports,
    decode_pages,
    is_usable,
    list_exports,
    get_rejected_files,
    unnest,
)
from studylog.sources.files import read_files, write_files
from studylog.sources.tables import SUPERSEDED_FILES, read_export_files, read_table

RAW_TABLE_BY_LIST = {
    "revlogs": "raw_reviews",
    "cards": "raw_cards",
    "decks": "raw_decks",
}


def quarantine(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of rejected files at ``path``, with one batch per run that had rejections."""
    return BatchLog(spark, path, "file_path string, status string")


def validate_exports(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Assign each file a validation status, and append rejected files to the quarantine log.

    Invalid files do not fail the job. The first matching status applies, in this order: ignored,
    bad_name, duplicate_user, unreadable, empty, corrupt, ok.
    """
    report = checkpoint(check_files(files))
    quarantine(files.sparkSession, quarantine_path).append(get_rejected_files(report))
    return report


@scratch_scope()
def unnest_exports(files: DataFrame, data_dir: str) -> dict[str, DataFrame]:
    """Flatten all usable exports into the three raw tables and write them to a new data folder.

    Payloads are decoded once for all three tables. All but each user's latest export are recorded
    as superseded alongside the tables. `read_table` filters them out so that no job mixes versions.

    Returns:
        The written tables keyed by list name, including entries from superseded exports.
    """
    spark = files.sparkSession
    pages = stage(decode_pages(files.filter(user_id_from_path().isNotNull())))
    latest_first = Window.partitionBy("user_id").orderBy(
        F.desc("modified_at"), F.desc("file_path")
    )
    exports = pages.filter(is_usable() & F.col("is_head"))
    superseded = exports.withColumn("age", F.row_number().over(latest_first)).filter(
        "age > 1"
    )
    superseded.select("user_id", "file_path").write.parquet(
        f"{data_dir}/{SUPERSEDED_FILES}"
    )

    def write_raw_table(list_name: str) -> DataFrame:
        table = RAW_TABLE_BY_LIST[list_name]
        schema = StructType(
            [StructField("file_path", StringType()), *FLAT_TABLE_SCHEMAS[table]]
        )
        path = f"{data_dir}/{table}.parquet"
        unnest(pages, list_name).to(schema).write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    return dict(
        zip(
            RAW_TABLE_BY_LIST,
            run_concurrently(spark, write_raw_table, RAW_TABLE_BY_LIST),
        )
    )


def restore_first_delivery(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived initial load to a scratch folder, and return the folder's path."""
    landing_dir = scratch_path(spark, "landing")
    folder = f"{landing_dir}/{INITIAL_LOAD_FOLDER}"
    folders.create(spark, folder)
    in_folder = F.col("file_path").startswith(f"{INITIAL_LOAD_FOLDER}/")
    write_files(read_export_files(spark, data_dir).filter(in_folder), landing_dir)
    return folder


def _compute_checksums(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("file_path").alias("file_name"),
        F.length("payload").cast("long").alias("n_bytes"),
        F.sha2("payload", 256).alias("sha256"),
    )


def scan_export_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the initial load's files, and return each export's size and checksum."""
    return _compute_checksums(
        scan_exports(spark, restore_first_delivery(spark, data_dir))
    )


def scan_user_exports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the initial exports of users who have updates, and return their checksums."""
    folder = restore_first_delivery(spark, data_dir)
    files = read_export_files(spark, data_dir)
    updated_users = files.filter(is_update()).select(
        user_id_from_path().alias("user_id")
    )
    return _compute_checksums(
        read_files(stage(list_user_exports(folder, updated_users)), folder)
    )


def decode_export_pieces_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the initial load in 4 KiB chunks, and return reviews with their original positions."""
    landing_dir, folder = folders.split(spark, restore_first_delivery(spark, data_dir))
    pages = decode_in_pieces(
        stage(list_exports(spark, landing_dir, folder)), landing_dir, 4 << 10
    )
    return unnest(pages, "revlogs").select(
        "file_path", *FLAT_TABLE_SCHEMAS["raw_reviews"].names
    )


def user_id_from_path_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user ID from each landed file's path, and flag files from the initial load."""
    return read_table(spark, data_dir, "export_files").select(
        "file_path",
        user_id_from_path().alias("user_id"),
        is_first_delivery().alias("is_first_delivery"),
    )


def attach_user_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source file's user ID to each decoded entry, and count entries per user and list."""
    pages = stage(decode_pages(read_export_files(spark, data_dir)))
    entries = stack_tables(
        {name: unnest(pages, name) for name in RAW_TABLE_BY_LIST}, "list_name"
    )
    return entries.groupBy("user_id", "list_name").agg(F.count("*").alias("n_entries"))


def validate_exports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's validation status, to catch invalid exports before a build."""
    return validate_exports(
        read_export_files(spark, data_dir), scratch_path(spark, "quarantine")
    )


def decode_exports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each usable payload into a record, for inspecting exports as they were delivered."""
    return decode_exports(read_export_files(spark, data_dir))


def unnest_exports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the exports into raw review, card and deck tables, and return the written rows."""
    tables = unnest_exports(
        read_export_files(spark, data_dir), scratch_path(spark, "raw")
    )
    entries = stack_tables(tables, label="list_name")
    leading_columns = ["file_path", "list_name", "pos", "user_id"]
    return entries.select(*leading_columns, *entries.drop(*leading_columns).columns)

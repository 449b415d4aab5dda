"""Read input tables by name from a data directory.

A data directory stores each table as ``<name>.parquet``, either a file or a directory of files. A
release root is also accepted: its tables are then read as ``pub_revlogs``, ``pub_cards`` and
``pub_decks``, so every report on published data runs directly on a build's output.
"""

from pyspark.sql import DataFrame, SparkSession

from studylog import folders
from studylog.schemas import FLAT_TABLE_SCHEMAS, TABLES
from studylog.scratch import scratch_path
from studylog.session import get_core_count
from studylog.sources.exports import RawTables
from studylog.sources.footers import count_from_footers
from studylog.sources.release import DATA_SUFFIX, Release

# Lists the files superseded by a newer export. Stored next to raw tables unnested from exports.
SUPERSEDED_FILES = "superseded_files.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema declared in `studylog.schemas.FLAT_TABLE_SCHEMAS`."""
    schema = FLAT_TABLE_SCHEMAS[name]
    if name.startswith("pub_") and _is_release(spark, data_dir):
        rows = Release(spark, data_dir).read(name.removeprefix("pub_"))
        return rows.withColumnRenamed("review_th", "row_pos").select(*schema.names)
    path = _flat_path(spark, data_dir, name)
    if name.startswith("raw_") and folders.exists(
        spark, f"{data_dir}/{SUPERSEDED_FILES}"
    ):
        superseded_files = spark.read.parquet(f"{data_dir}/{SUPERSEDED_FILES}")
        entries = spark.read.schema(f"{schema.toDDL()}, file_path string").parquet(path)
        return entries.join(superseded_files, "file_path", "left_anti").select(
            *schema.names
        )
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the three raw tables."""
    return RawTables(
        *read_tables(spark, data_dir, "raw_reviews", "raw_cards", "raw_decks")
    )


def read_published(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three published tables, keyed as ``revlogs``, ``cards`` and ``decks``."""
    return {table: read_table(spark, data_dir, f"pub_{table}") for table in TABLES}


def count_published(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Count a published table's rows from Parquet footers, returning one row with ``n_rows``."""
    if _is_release(spark, data_dir):
        path = Release(spark, data_dir).path(table)
        return count_from_footers(spark, path, pathGlobFilter=f"*{DATA_SUFFIX}")
    return count_from_footers(spark, _flat_path(spark, data_dir, f"pub_{table}"))


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived landing area, repartitioning if it has fewer input files than cores."""
    files = read_table(spark, data_dir, "export_files")
    n_cores = get_core_count(spark)
    return (
        files
        if len(files.inputFiles()) >= n_cores
        else files.repartition(n_cores, "file_path")
    )


def create_scratch_release(
    spark: SparkSession, order: str | None = "review_th"
) -> Release:
    """Create an empty temporary release that lasts for the lifetime of the application."""
    return Release(spark, scratch_path(spark, "release"), order)


def import_release(spark: SparkSession, data_dir: str, *tables: str) -> Release:
    """Write a data directory's published tables, all three by default, to a scratch release."""
    release = create_scratch_release(spark, order="row_pos")
    release.write_tables(
        {t: read_table(spark, data_dir, f"pub_{t}") for t in tables or TABLES}
    )
    return release


def open_release(spark: SparkSession, data_dir: str, *tables: str) -> Release:
    """Open the data directory as a release if it is one, otherwise use `import_release`."""
    if _is_release(spark, data_dir):
        return Release(spark, data_dir)
    return import_release(spark, data_dir, *tables)


def _flat_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    return path


def _is_release(spark: SparkSession, data_dir: str) -> bool:
    is_flat = folders.exists(spark, f"{data_dir}/pub_revlogs.parquet")
    return not is_flat and Release(spark, data_dir).exists()

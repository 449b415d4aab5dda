"""Register stored tables in the Spark catalog so that SQL can query them in place.

All registered tables are external: replacing or dropping one never modifies its data files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylog import folders
from studylog.operators.lookups import is_in_values
from studylog.schemas import PUBLISHED_COLUMNS, TABLES, long_schema
from studylog.session import temporary_defaults
from studylog.sources.release import DATA_SUFFIX, Release


def qualified_table_name(database: str, table: str) -> str:
    """Return the quoted, database-qualified table name for use in SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )


def register_external_table(
    spark: SparkSession, name: str, schema: StructType, path: str, layout: str
) -> None:
    """Register or replace an external Parquet table. ``layout`` holds CREATE TABLE clauses."""
    drop_external_table(spark, name)
    location = _quote_literal("/".join(folders.split(spark, path)))
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {layout} LOCATION {location}"
    )


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists. Raise if it is not external, to avoid deleting managed data."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is taken by a table that is not external.")
        spark.sql(f"DROP TABLE {name}")


def register_release(release: Release, database: str) -> None:
    """Register a release's stored tables, with one catalog partition per user directory.

    Filters on ``user_id`` then prune partitions in the catalog, so only matching directories are
    listed. A join to a filtered users table prunes files at runtime. Register the release again
    after adding users.
    """
    spark = release.spark
    create_database(spark, database)
    for table in TABLES:
        if folders.exists(spark, release.path(table)):
            order_columns = [release.order_column()] if table == "revlogs" else []
            schema = long_schema(
                *PUBLISHED_COLUMNS[table], *filter(None, order_columns), "user_id"
            )
            layout = (
                f"OPTIONS (pathGlobFilter '*{DATA_SUFFIX}') PARTITIONED BY (user_id)"
            )
            register_external_table(
                spark,
                qualified_table_name(database, table),
                schema,
                release.path(table),
                layout,
            )
            # Disable statistics collection, which would list every user's directory.
            with temporary_defaults(spark, {"spark.sql.hive.gatherFastStats": "false"}):
                spark.catalog.recoverPartitions(qualified_table_name(database, table))


def read_registered(
    database: str, table: str, users: DataFrame, *, eager: bool = False
) -> DataFrame:
    """Read the given users' rows from a registered table, ignoring null, duplicate and unknown ids.

    By default this is a single lazy plan with dynamic partition pruning, which lists every
    directory and prunes only if ``users`` is small enough to broadcast. With ``eager``, a job first
    matches the users against the catalog's partitions, and only their directories are listed,
    regardless of their number. That job collects one id per matched user, which is less than the
    partition metadata the catalog returns for a scan.
    """
    spark = users.sparkSession
    name = qualified_table_name(database, table)
    # Dynamic partition pruning requires a comparison on the users side. This one only drops nulls.
    requested_users = users.select(F.col("user_id").cast("long")).filter(
        F.col("user_id") >= -(2**63)
    )
    if not eager:
        return spark.table(name).join(requested_users, "user_id", "left_semi")
    partition_user_id = (
        F.substring_index("partition", "=", -1).try_cast("long").alias("user_id")
    )
    stored_users = spark.sql(f"SHOW PARTITIONS {name}").select(partition_user_id)
    matched_ids = stored_users.join(
        requested_users.distinct(), "user_id", "left_semi"
    ).toArrow()["user_id"]
    rows = spark.table(name).filter(is_in_values("user_id", matched_ids.to_pylist()))
    return rows.select("user_id", *rows.drop("user_id").columns)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Process withdrawals by copying all tables without the withdrawn users, with an audit receipt.

Rebuilds never drop a user, and no job here deletes stored data. Instead, the tables are copied to
new storage roots, so that the data owner can switch over and decommission the old ones.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog import folders
from studylog.functions.arithmetic import sum_columns
from studylog.operators.stacking import stack_tables, union_all
from studylog.plans.landing import RAW_TABLE_BY_LIST
from studylog.plans.transfer import copy_dataset
from studylog.scratch import scratch_path, stage
from studylog.session import run_concurrently
from studylog.sources.release import Release
from studylog.sources.tables import (
    SUPERSEDED_FILES,
    import_release,
    read_table,
    create_scratch_release,
)

RECEIPT_FILE = "withdrawal_receipt.parquet"


class UserDataStores(NamedTuple):
    """All locations that store user data: the raw tables' folder and a release."""

    data_dir: str
    release: Release

    def rows_by_user(self, name: str) -> DataFrame:
        """Count stored rows per ``table_name`` and ``user_id``, aliasing the count as ``name``."""
        read_user_ids = self.release.spark.read.schema("user_id long").parquet
        raw = {
            t: read_user_ids(f"{self.data_dir}/{t}.parquet")
            for t in RAW_TABLE_BY_LIST.values()
        }
        published = {f"pub_{t}": df for t, df in self.release.read_tables().items()}
        by_user = stack_tables(raw | published).groupBy("table_name", "user_id")
        return by_user.agg(F.count("*").alias(name))


class WithdrawalReport(NamedTuple):
    """Before and after row counts per table and user, and the requested users found in no table."""

    receipt: DataFrame
    unknown_users: DataFrame


def copy_without_users(
    source: UserDataStores, target: UserDataStores, users: DataFrame, receipt_dir: str
) -> WithdrawalReport:
    """Copy the raw tables and the release to new roots, excluding each ``user_id`` in ``users``.

    The remaining users' release files are copied byte for byte. Null, duplicate and unknown user
    IDs are allowed. The receipt's row counts are computed from the stored data. It identifies the
    withdrawn users, so it is written to a separate folder.
    """
    spark = source.release.spark
    users = stage(users.select(F.col("user_id").cast("long")).dropna().distinct())

    def copy_raw_table(name: str) -> None:
        if folders.exists(spark, f"{source.data_dir}/{name}"):
            df = spark.read.parquet(f"{source.data_dir}/{name}")
            retained_df = df.join(users, "user_id", "left_anti").select(*df.columns)
            retained_df.write.parquet(f"{target.data_dir}/{name}")

    copy_dataset(source.release, target.release, exact=True, without=users)
    raw_tables = [f"{table}.parquet" for table in RAW_TABLE_BY_LIST.values()]
    run_concurrently(spark, copy_raw_table, [*raw_tables, SUPERSEDED_FILES])

    receipt = (
        union_all([source.rows_by_user("n_before"), target.rows_by_user("n_after")])
        .join(users.withColumn("listed", F.lit(True)), "user_id", "left")
        .groupBy("table_name", "user_id", F.isnotnull("listed").alias("withdrawn"))
        .agg(*sum_columns("n_before", "n_after"))
    )
    receipt.write.parquet(f"{receipt_dir}/{RECEIPT_FILE}")
    receipt = spark.read.schema(receipt.schema).parquet(f"{receipt_dir}/{RECEIPT_FILE}")
    return WithdrawalReport(receipt, users.join(receipt, "user_id", "left_anti"))


def copy_without_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw tables and the release without the requested users, and return the receipt."""
    source = UserDataStores(data_dir, import_release(spark, data_dir))
    target = UserDataStores(
        scratch_path(spark, "raw"), create_scratch_release(spark, source.release.order)
    )
    users = read_table(spark, data_dir, "subset_requests")
    return copy_without_users(
        source, target, users, scratch_path(spark, "receipts")
    ).receipt

"""Read and write per-user CSV files with headers. The user id appears only in the partition path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.folders import TemporaryFolder
from studylog.operators.windows import Windows
from studylog.schemas import long_schema
from studylog.scratch import scratch_scope, stage
from studylog.session import run_concurrently, num_partitions_for_shuffle
from studylog.sources.commits import SHARD_COLUMN, join_text_parts
from studylog.sources.files import arrow_can_open
from studylog.sources.partitions import (
    create_partitioned_writer,
    sort_for_write,
    read_user_partitions,
    write_user_partitions,
)


@scratch_scope()
def write_user_csv(
    rows: DataFrame, path: str, order: str, windows: Windows | None = None
) -> None:
    """Write one file per user, sorted by ``order`` and then all columns. Nulls become empty fields.

    Users that ``windows`` identifies as hot keys are sorted and encoded across multiple tasks, and
    the part files are concatenated. The output is byte-identical to that of a single task.
    """
    if not (windows and windows.has_hot_groups):
        _write_single_files(rows, path, order)
        return
    rows = stage(rows)
    writer_filters = {
        _write_single_files: ~windows.maybe_hot,
        _write_in_parts: windows.maybe_hot,
    }
    run_concurrently(
        rows.sparkSession,
        lambda write: write(rows.filter(writer_filters[write]), path, order),
        writer_filters,
    )


def _write_single_files(rows: DataFrame, path: str, order: str) -> None:
    write_user_partitions(rows, path, order, "csv", then_by=rows.columns, header=True)


def _write_in_parts(rows: DataFrame, path: str, order: str) -> None:
    spark = rows.sparkSession
    partition_cols = ["user_id", SHARD_COLUMN]
    sort_cols = [order, *rows.columns]
    with TemporaryFolder(spark, path, prefix="_staging") as folder:
        if not arrow_can_open(spark, folder.path):
            # Executors cannot concatenate part files on this filesystem.
            _write_single_files(rows, path, order)
            return
        partitioned_df = rows.repartitionByRange(
            num_partitions_for_shuffle(rows), "user_id", *sort_cols
        )
        sorted_df = sort_for_write(partitioned_df, partition_cols, sort_cols)
        create_partitioned_writer(sorted_df, partition_cols, "csv", header=True).save(
            f"{folder.path}/parts"
        )
        join_text_parts(spark, path, f"{folder.name}/parts", "data.csv")


def read_user_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read per-user CSV files of integer columns, adding a 1-based ``line_no`` for each user.

    Spark reads a large file in blocks. Lines are numbered within each block and then offset by the
    line count of the user's preceding blocks, so no task has to read a whole file.
    """
    block_key = ["user_id", "file_name", "file_block_start"]
    lines_df = read_user_partitions(
        spark,
        path,
        [path],
        long_schema(*columns, "user_id"),
        format="csv",
        header=True,
        mode="FAILFAST",
    ).select("*", "_metadata.file_name", "_metadata.file_block_start")
    running_count = F.sum("count").over(
        Window.partitionBy("user_id").orderBy(*block_key[1:])
    )
    offsets_df = (
        lines_df.groupBy(*block_key)
        .count()
        .withColumn("offset", running_count - F.col("count"))
    )
    offset = F.coalesce(
        "offset", F.raise_error(f"The blocks of {path} changed while it was read.")
    )

    # A single task reads each block sequentially, so this id follows line order within a block.
    block_line_no = F.row_number().over(
        Window.partitionBy(*block_key).orderBy("read_order")
    )
    return (
        lines_df.withColumn("read_order", F.monotonically_increasing_id())
        .withColumn("in_block", block_line_no)
        .join(offsets_df, block_key, "left")
        .select("user_id", (offset + F.col("in_block")).alias("line_no"), *columns)
    )

"""Read and write tables partitioned as ``user_id=N``, with one sorted ``data.<format>`` per user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylog.folders import TemporaryFolder
from studylog.session import (
    UNION_PARTITIONING_SETTING,
    get_core_count,
    get_shuffle_partitions,
    num_partitions_for_sort,
    temporary_defaults,
)
from studylog.sources.commits import SHARD_COLUMN, move_partitions
from studylog.sources.disk_files import (
    can_concat_slices,
    stage_sliced_user_files,
    stage_user_files,
    suits_arrow_writer,
)

_WRITE_OPTIONS = {
    # On a local or mounted disk Hadoop would write a hidden checksum file next to every data file,
    # doubling the file count. Parquet has its own checksums.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "maxRecordsPerFile": "0",
    "partitionOverwriteMode": "dynamic",
}


def read_user_partitions(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    schema: StructType,
    **options: object,
) -> DataFrame:
    """Read selected partition directories, or the table root, with the given reader options.

    Declaring ``user_id`` in the schema keeps it a 64-bit integer regardless of the ids present.
    """
    with temporary_defaults(spark, get_listing_settings(spark)):
        return spark.read.load(list(paths), schema=schema, basePath=root, **options)


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap partition discovery parallelism to avoid one task per user."""
    n_tasks = max(get_core_count(spark), get_shuffle_partitions(spark))
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}


def write_user_partitions(
    rows: DataFrame,
    root: str,
    order: str | None,
    file_format: str,
    *,
    store_order: bool = True,
    then_by: Sequence[str] = (),
    hot: bool = False,
    **options: object,
) -> None:
    """Overwrite only the partitions of the users in ``rows``, writing one file per user.

    All files are first written to a hidden staging directory. Once that succeeds, each is moved
    into place atomically, so a partition holds either its old rows or its new ones. Every user gets
    one file regardless of size, from a task that only sorts and writes.

    Args:
        rows: The rows to write, with a ``user_id`` column.
        root: The table directory, on any storage that Spark can write to.
        order: The column to sort each user's rows by, if any.
        file_format: ``parquet`` or ``csv``. Format-specific settings go in ``options``.
        store_order: Whether to include the order column in the output files.
        then_by: Secondary sort columns that break ties.
        hot: Whether the users are too large for one task to sort. For plain Parquet on storage that
            Arrow can open, slices are then sorted in parallel and the final task only concatenates
            them.
    """
    spark = rows.sparkSession
    file_name = f"data.{file_format}"
    n_partitions = num_partitions_for_sort(rows)
    sort_only_columns = [order] if order and not store_order else []
    sort_columns = [*filter(None, [order]), *then_by]
    is_plain_parquet = file_format == "parquet" and not options

    def repartition_and_sort(df: DataFrame, *partition_columns: str) -> DataFrame:
        repartitioned_df = df.repartition(n_partitions, "user_id")
        return sort_for_write(repartitioned_df, partition_columns, sort_columns).drop(
            *sort_only_columns
        )

    def create_writer(df: DataFrame, *partition_columns: str) -> DataFrameWriter:
        sorted_df = repartition_and_sort(df, *partition_columns)
        return create_partitioned_writer(
            sorted_df, partition_columns, file_format, **options
        )

    with (
        temporary_defaults(spark, {UNION_PARTITIONING_SETTING: "false"}),
        TemporaryFolder(spark, root, prefix="_staging") as temp_dir,
    ):
        staging_path = f"{temp_dir.path}/table"
        relative_staging_path = f"{temp_dir.name}/table"
        if is_plain_parquet and hot and can_concat_slices(spark, root):
            slices = rows.repartitionByRange(n_partitions, "user_id", *sort_columns)
            slices = sort_for_write(slices, ["user_id"], sort_columns).drop(
                *sort_only_columns
            )
            stage_sliced_user_files(slices, f"{temp_dir.path}/slices", staging_path)
        elif is_plain_parquet and suits_arrow_writer(spark, root):
            stage_user_files(repartition_and_sort(rows, "user_id"), staging_path)
        else:
            create_writer(rows, SHARD_COLUMN, "user_id").save(staging_path)
        if move_partitions(spark, root, relative_staging_path, file_name):
            # Fall back to Spark's partition overwrite for partitions with another writer's layout.
            schema = rows.drop(*sort_only_columns).schema
            pending_df = read_user_partitions(
                spark,
                staging_path,
                [staging_path],
                schema,
                format=file_format,
                **options,
            ).withColumns(
                dict.fromkeys(sort_only_columns, F.col("_metadata.row_index"))
            )
            create_writer(pending_df.drop(SHARD_COLUMN), "user_id").save(
                root, mode="overwrite"
            )
            move_partitions(
                spark, root, relative_staging_path, file_name, already_written=True
            )


def sort_for_write(
    df: DataFrame, partition_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort rows within each Spark partition by ``partition_columns``, then by ``order``.

    If `SHARD_COLUMN` is one of the partition columns, it is set to the Spark partition id.
    """
    if SHARD_COLUMN in partition_columns:
        df = df.withColumn(SHARD_COLUMN, F.spark_partition_id())
    return df.sortWithinPartitions(*partition_columns, *order)


def create_partitioned_writer(
    rows: DataFrame,
    partition_columns: Sequence[str],
    file_format: str,
    **options: object,
) -> DataFrameWriter:
    """Create a writer that emits one file per task and partition, and no checksums or markers."""
    writer = rows.write.partitionBy(*partition_columns).format(file_format)
    return writer.options(**_WRITE_OPTIONS, **options)

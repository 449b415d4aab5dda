"""Stage many small Parquet files on a local or mounted disk.

Without its native library, as in a plain PySpark install, Hadoop spawns a ``chmod`` process for
every file and directory that it creates on such a disk. With one file per user, that overhead
exceeds the cost of writing the data, so tasks write their sorted rows with Arrow instead.

Arrow is also used to concatenate a hot user's sorted slices into one file, on any filesystem that
it supports.
"""

from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.folders import qualify_path
from studylog.session import pickle_module_by_value, get_shuffle_partitions
from studylog.sources.commits import SHARD_COLUMN
from studylog.sources.files import Batches, arrow_can_open, connect, replacing

pickle_module_by_value(__name__)

CODEC_SETTING = "spark.sql.parquet.compression.codec"

# Codecs with the same name in Spark and Arrow, and Spark's partition value for a null key.
_COMMON_CODECS = ("none", "snappy", "gzip", "zstd")
_NULL_KEY = "__HIVE_DEFAULT_PARTITION__"

# A task buffers one row group at a time: a million rows at Spark's default Arrow batch size.
_BATCHES_PER_ROW_GROUP = 100
_ROWS_PER_BATCH = 10_000


def suits_arrow_writer(spark: SparkSession, root: str) -> bool:
    """Return whether Hadoop would spawn processes to write here and Arrow supports the codec."""
    loader = getattr(spark._jvm, "org.apache.hadoop.util.NativeCodeLoader")
    is_local_fs = qualify_path(spark, root).startswith("file:")
    return (
        is_local_fs
        and not loader.isNativeCodeLoaded()
        and _get_codec(spark) in _COMMON_CODECS
    )


def stage_user_files(sorted_df: DataFrame, staging_dir: str) -> None:
    """Write ``<staging>/share=<task>/user_id=<user>/data.parquet``, as Spark's writer lays it out.

    All rows of a user must be consecutive in one task. Each file appears whole under a fixed name,
    so a task that is lost or runs twice leaves the same files.
    """
    _write_task_files(sorted_df, staging_dir).write.format("noop").mode(
        "overwrite"
    ).save()


def can_concat_slices(spark: SparkSession, root: str) -> bool:
    """Return whether `stage_sliced_user_files` supports the codec and the root's filesystem."""
    return _get_codec(spark) in _COMMON_CODECS and arrow_can_open(spark, root)


def stage_sliced_user_files(
    sorted_df: DataFrame, slices_dir: str, staging_dir: str
) -> None:
    """Like `stage_user_files`, but for users whose rows span consecutive partitions.

    Each task writes its rows under ``slices_dir``. A user's slices are then concatenated one row
    group at a time, so no task has to sort or buffer all of that user's rows.
    """
    spark = sorted_df.sparkSession
    source_uri = qualify_path(spark, slices_dir)
    target_uri = qualify_path(spark, staging_dir)
    codec = _get_codec(spark)

    def concat_slices(batches: Batches) -> Batches:
        source_fs = connect(source_uri)
        target_fs = connect(target_uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            slice_paths = [
                _file_path(shard_id, row["user_id"]) for shard_id in row["shares"]
            ]
            target_path = _file_path(TaskContext.get().partitionId(), row["user_id"])
            _write_file(
                target_fs, target_path, _read_files(source_fs, slice_paths), codec
            )
        yield from ()

    files_df = _write_task_files(sorted_df, slices_dir).repartition(
        get_shuffle_partitions(spark), "user_id"
    )
    user_shards_df = files_df.groupBy("user_id").agg(
        F.sort_array(F.collect_list("share")).alias("shares")
    )
    user_shards_df.mapInArrow(concat_slices, "nothing long").collect()


def _write_task_files(sorted_df: DataFrame, output_dir: str) -> DataFrame:
    """Lazily write one file per user per task, returning each file's ``user_id`` and ``share``."""
    uri = qualify_path(sorted_df.sparkSession, output_dir)
    codec = _get_codec(sorted_df.sparkSession)

    def write_partition(batches: Batches) -> Batches:
        filesystem = connect(uri)
        shard_id = TaskContext.get().partitionId()
        user_ids = []
        for user_id, runs in groupby(_split_batches_by_user(batches), itemgetter(0)):
            _write_file(
                filesystem,
                _file_path(shard_id, user_id),
                map(itemgetter(1), runs),
                codec,
            )
            user_ids.append(user_id)
        columns = [
            pa.array(values, pa.int64())
            for values in (user_ids, [shard_id] * len(user_ids))
        ]
        yield pa.record_batch(columns, ["user_id", "share"])

    return sorted_df.mapInArrow(write_partition, "user_id long, share long")


def _file_path(shard_id: int, user_id: int | None) -> str:
    return f"{SHARD_COLUMN}={shard_id}/user_id={_NULL_KEY if user_id is None else user_id}/data.parquet"


def _write_file(
    filesystem: FileSystem, path: str, batches: Batches, codec: str
) -> None:
    options = {"compression": codec, "store_schema": False, "write_page_checksum": True}
    row_groups = map(pa.Table.from_batches, batched(batches, _BATCHES_PER_ROW_GROUP))
    row_group = next(row_groups)
    with replacing(filesystem, path) as sink, pq.ParquetWriter(
        sink, row_group.schema, **options
    ) as writer:
        writer.write_table(row_group)
        for row_group in row_groups:
            writer.write_table(row_group)


def _read_files(filesystem: FileSystem, paths: list[str]) -> Batches:
    for path in paths:
        with filesystem.open_input_file(path) as file:
            yield from pq.ParquetFile(file).iter_batches(
                _ROWS_PER_BATCH, use_threads=False
            )


def _split_batches_by_user(
    batches: Batches,
) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Split batches into contiguous per-user slices, yielding each id and its other columns."""
    for batch in batches:
        runs = pc.run_end_encode(batch["user_id"])
        data = batch.drop_columns("user_id")
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for user_id, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield user_id, data.slice(start, end - start)


def _get_codec(spark: SparkSession) -> str:
    return spark.conf.get(CODEC_SETTING).lower()

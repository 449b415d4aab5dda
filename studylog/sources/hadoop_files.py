"""List and read files under a root that only Hadoop can open.

Python tasks cannot access such a root, so the application lists it, as it does for Spark's built-in
scans, and Spark's ``binaryFile`` source reads the selected files on the executors. That source
skips empty files and folders, so their rows are built from the listing. Hadoop timestamps have
millisecond precision.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylog import folders
from studylog.functions.paths import file_name
from studylog.operators.stacking import create_small_df
from studylog.scratch import scratch_path
from studylog.session import get_core_count, temporary_defaults

_LISTING_SCHEMA = (
    StructType()
    .add("file_path", "string")
    .add("is_file", "boolean")
    .add("n_bytes", "long")
    .add("modified_at", "timestamp")
)
_ENTRIES_PER_WRITE = 100_000
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# File names that Spark's sources skip as hidden or still being written.
_HIDDEN_FILE_PATTERN = r"\A[._]|\._COPYING_\z"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def list_with_hadoop(
    spark: SparkSession, root: str, subfolders: Sequence[str], *, recursive: bool
) -> DataFrame:
    """Build the `studylog.sources.files.list_folder` listing via Hadoop, staged in batches."""
    tree = folders.HadoopTree(spark, root)
    staging_path = scratch_path(spark, "listing")

    def iter_entries() -> Iterator[tuple]:
        pending = list(subfolders)
        while pending:
            for file_path, is_file, *metadata in tree.entries(pending.pop()):
                yield file_path, is_file, *metadata
                if recursive and not is_file:
                    pending.append(file_path)

    folders.create(spark, staging_path)
    for batch in batched(iter_entries(), _ENTRIES_PER_WRITE):
        create_small_df(spark, _LISTING_SCHEMA, batch).write.parquet(
            staging_path, mode="append"
        )
    return spark.read.schema(_LISTING_SCHEMA).parquet(staging_path)


def read_with_hadoop(listing: DataFrame, root: str) -> DataFrame:
    """Read only the listed files, returning ``file_path``, ``modified_at`` and ``payload``.

    The payload is null for folders and for files that Spark treats as hidden. The job fails if a
    file was deleted after listing or access is denied. Payloads are never shuffled.
    """
    spark = listing.sparkSession
    is_non_empty = F.zeroifnull("n_bytes") > 0
    is_scannable = is_non_empty & ~file_name().rlike(_HIDDEN_FILE_PATTERN)
    skipped_df = listing.filter(~is_scannable).select(
        "file_path",
        "modified_at",
        F.when(F.col("n_bytes") == 0, F.lit(b"")).alias("payload"),
    )
    prefix = (
        "/".join(part.rstrip("/") for part in folders.split(spark, root)).rstrip("/")
        + "/"
    )
    paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", prefix + path)
        for (path,) in listing.filter(is_scannable)
        .select("file_path")
        .toLocalIterator()
    ]
    if not paths:
        return skipped_df
    with temporary_defaults(spark, {_LISTING_TASKS_SETTING: get_core_count(spark)}):
        files_df = spark.read.load(paths, "binaryFile")
    scanned_df = files_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").alias("payload"),
    )
    return scanned_df.unionByName(skipped_df)

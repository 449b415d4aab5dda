"""Map codes in releases built from older exports to codes in the release built from the latest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.functions.paths import is_delivery
from studylog.operators.keys import id_dictionary
from studylog.operators.lookups import join_aggregate
from studylog.scratch import scratch_path, scratch_scope, stage
from studylog.sources.exports import decode_pages, is_usable, explode_raw_tables
from studylog.sources.tables import read_export_files


def build_per_export_dictionaries(pages: DataFrame, exports: DataFrame) -> DataFrame:
    """Build and stage a separate `id_dictionary` per export, joined to its row in ``exports``."""
    versions = stage(exports.withColumn("version", F.monotonically_increasing_id()))
    # Use the version as a surrogate user_id so that each export is encoded independently.
    export_ids = versions.select("file_path", F.col("version").alias("user_id"))
    dictionary = id_dictionary(
        *explode_raw_tables(pages.drop("user_id").join(export_ids, "file_path"))
    )
    return stage(
        dictionary.withColumnRenamed("user_id", "version").join(versions, "version")
    )


@scratch_scope()
def map_release_codes(files: DataFrame, path: str) -> DataFrame:
    """Write a mapping from the codes in each user's older exports to those in their latest export.

    Codes are assigned in order of first appearance, so the same card, note, deck or preset can have
    a different code in each export. ``new_code`` is null for IDs missing from the latest export.
    ``path`` must not exist yet. The output contains no raw IDs and can be shared with a release.
    """
    pages = stage(
        decode_pages(files.filter(is_delivery())).filter(is_usable()), large_rows=True
    )
    exports = pages.filter("is_head")
    user_stats = exports.groupBy("user_id").agg(
        F.max(F.struct("modified_at", "file_path"))["file_path"].alias("newest_path"),
        F.count("*").alias("n_exports"),
    )
    versions = join_aggregate(exports, user_stats.filter("n_exports > 1"), "user_id")
    codes = build_per_export_dictionaries(
        pages, versions.select("file_path", "user_id", "newest_path")
    )
    join_keys = ["user_id", "id_kind", "raw_id"]
    latest_codes = codes.filter("file_path = newest_path").select(
        *join_keys, F.col("code").alias("new_code")
    )
    mapping = (
        codes.filter("file_path != newest_path")
        .withColumnRenamed("code", "old_code")
        .join(latest_codes, join_keys, "left")
        .select(
            "file_path", "id_kind", "old_code", "user_id", "newest_path", "new_code"
        )
    )
    mapping.write.parquet(path)
    return files.sparkSession.read.schema(mapping.schema).parquet(path)


def map_release_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the codes in each user's older exports to those in their latest export."""
    return map_release_codes(
        read_export_files(spark, data_dir), scratch_path(spark, "codes")
    )

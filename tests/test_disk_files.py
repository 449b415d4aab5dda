"""Test the Arrow writer's per-user Parquet files against Spark's native writer."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from studylog.sources import partitions
from studylog.sources.disk_files import (
    CODEC_SETTING,
    stage_user_files,
    suits_arrow_writer,
)
from tests.support.storage import data_files


@pytest.fixture
def rows(spark):
    """Return skewed data: one user has half the rows; other ids include negative, 64-bit and null."""
    user_ids = F.lit([7, -5, 7, 2**40, 7, None, 7, 0]).cast("array<long>")
    return spark.range(1_000).select(
        F.get(user_ids, (F.col("id") % 8).cast("int")).alias("user_id"),
        (F.col("id") * 37 % 1_000).alias("place"),
        F.nullif(F.col("id") % 11, F.lit(3)).alias("value"),
    )


@pytest.fixture
def write(monkeypatch):
    def write_partitions(df, root, by_arrow=True, **options):
        monkeypatch.setattr(partitions, "suits_arrow_writer", lambda *_: by_arrow)
        partitions.write_user_partitions(df, str(root), "place", "parquet", **options)

    return write_partitions


def read_parquet_files(root):
    return {
        name: pq.ParquetFile(root / name).read().to_pylist()
        for name in data_files(str(root))
    }


@pytest.mark.parametrize("store_order", [True, False])
def test_arrow_and_spark_write_same_rows_to_same_files(
    rows, write, tmp_path, set_option, store_order
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    write(rows, tmp_path / "by arrow", store_order=store_order)
    write(rows, tmp_path / "by spark", by_arrow=False, store_order=store_order)
    assert read_parquet_files(tmp_path / "by arrow") == read_parquet_files(
        tmp_path / "by spark"
    )
    assert len(read_parquet_files(tmp_path / "by arrow")) == 5
    assert (
        pq.ParquetFile(tmp_path / "by arrow/user_id=7/data.parquet").num_row_groups == 3
    )


def test_arrow_writer_uses_session_codec_or_falls_back_to_spark(
    spark, rows, write, tmp_path, set_option
):
    set_option(CODEC_SETTING, "zstd")
    write(rows, tmp_path)
    footer = pq.read_metadata(tmp_path / "user_id=0/data.parquet")
    assert footer.row_group(0).column(0).compression == "ZSTD"
    set_option(CODEC_SETTING, "lz4")
    assert not suits_arrow_writer(spark, str(tmp_path))


def test_staging_user_files_is_idempotent(rows, tmp_path):
    sorted_df = rows.repartition(3, "user_id").sortWithinPartitions("user_id", "place")
    stage_user_files(sorted_df, str(tmp_path))
    first_output = read_parquet_files(tmp_path)
    stage_user_files(sorted_df, str(tmp_path))
    assert (
        read_parquet_files(tmp_path) == first_output
        and sum(map(len, first_output.values())) == 1_000
    )


def test_failed_or_empty_write_leaves_files_unchanged(rows, write, tmp_path):
    write(rows, tmp_path)
    files_before = data_files(str(tmp_path))
    with pytest.raises(PySparkException):
        write(rows.withColumn("value", F.lit(1) / (F.col("place") - 999)), tmp_path)
    write(rows.limit(0), tmp_path)
    assert data_files(str(tmp_path)) == files_before and len(os.listdir(tmp_path)) == 5

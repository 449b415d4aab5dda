"""Read row counts from Parquet footers without decoding data pages."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog import folders
from studylog.operators.stacking import create_empty_df
from studylog.schemas import long_schema
from studylog.session import (
    set_conf_default,
    pickle_module_by_value,
    get_shuffle_partitions,
)
from studylog.sources.files import Batches, connect
from studylog.sources.partitions import get_listing_settings

pickle_module_by_value(__name__)


def count_from_footers(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Return one row with ``n_rows`` for the Parquet table at ``path`` (0 if it does not exist).

    Aggregate pushdown requires the DataSource V2 Parquet reader, which is selected by a session
    config. The table is loaded in a cloned session so that other reads are unaffected.
    """
    schema = long_schema("user_id")
    n_rows = F.count("*").alias("n_rows")
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema).agg(n_rows)
    set_conf_default(spark, "spark.sql.parquet.aggregatePushdown", "true")
    cloned_session = spark._jsparkSession.cloneSession()
    for key, value in {
        "spark.sql.sources.useV1SourceList": "",
        **get_listing_settings(spark),
    }.items():
        cloned_session.conf().set(key, str(value))
    reader = cloned_session.read().format("parquet").schema(schema.toDDL())
    for key, value in options.items():
        reader = reader.option(key, str(value))
    count_df = DataFrame(reader.load(path), spark).agg(n_rows)
    # A union uses its left input's session, which binds the result to the original session.
    return create_empty_df(spark, count_df.schema).union(count_df)


def count_listed_files(listing: DataFrame, root: str) -> DataFrame:
    """Return ``file_path`` and ``n_rows`` for each listed Parquet file.

    ``root`` must be accessible to Arrow. Footers are read directly because, for small files,
    setting up Spark's reader costs far more than reading the footer.
    """
    spark = listing.sparkSession
    uri = folders.qualify_path(spark, root)

    def add_row_counts(batches: Batches) -> Batches:
        store = connect(uri)
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            row_counts = [
                pq.read_metadata(path, filesystem=store).num_rows for path in paths
            ]
            yield batch.append_column("n_rows", pa.array(row_counts, pa.int64()))

    # Skip zero-byte files, as Spark's scans do.
    files_df = listing.filter(F.col("n_bytes") > 0).select("file_path")
    repartitioned_df = files_df.repartition(get_shuffle_partitions(spark), "file_path")
    return repartitioned_df.mapInArrow(add_row_counts, "file_path string, n_rows long")

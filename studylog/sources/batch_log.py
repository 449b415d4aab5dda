"""Parquet tables partitioned by batch id, so that retrying a batch is idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylog import folders
from studylog.operators.stacking import create_empty_df


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one ``batch=N`` partition per non-empty batch.

    Attributes:
        columns: The schema as a DDL string.
    """

    spark: SparkSession
    root: str
    columns: str

    def batches(self) -> list[int]:
        """Return the stored batch ids in ascending order."""
        names = folders.iter_child_names(self.spark, self.root)
        return sorted(
            int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")
        )

    def next_batch(self) -> int:
        """Return the next batch id, for writers that do not supply their own."""
        return max(self.batches(), default=-1) + 1

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write a complete batch, overwriting any previous attempt."""
        (
            rows.select(
                *StructType.fromDDL(self.columns).names, F.lit(batch_id).alias("batch")
            )
            .write.partitionBy("batch")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.root)
        )

    def append(self, rows: DataFrame) -> DataFrame:
        """Write rows as the next batch and read them back."""
        batch_id = self.next_batch()
        self.write(batch_id, rows)
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self._scan(f"{self.root}/batch={batch_id}").drop("batch")

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read batches ``first`` to ``last`` inclusive, with the ``batch`` column."""
        df = self._scan(self.root).filter(F.col("batch") >= first)
        return df if last is None else df.filter(F.col("batch") <= last)

    def _scan(self, path: str) -> DataFrame:
        schema = StructType.fromDDL(f"{self.columns}, batch long")
        if not folders.exists(self.spark, path):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(path)
        )

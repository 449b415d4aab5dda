"""Hash-bucketed tables written in batches, whose lookup cost scales with the keys requested.

Rows are hashed into *buckets*. Each batch writes a directory with one *part* per bucket that it has
rows for, followed by a small manifest listing the current parts of each bucket::

    <root>/data/<batch>-<attempt>/bucket=<n>/*.parquet
    <root>/manifests/<batch>.json

A bucket with too many parts is compacted into one part, and the table is rebucketed as it grows.
Parts are immutable, so a retried batch starts from exactly the state that preceded it. Parts not
referenced by either of the two latest manifests are no longer read and can be expired.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylog import folders
from studylog.operators.stacking import create_empty_df
from studylog.session import estimate_input_bytes

BUCKET_BYTES_SETTING = "spark.studylog.stateBucketBytes"
DEFAULT_BUCKET_BYTES = 16 << 20

# These limits bound the manifest size and the data collected to the driver. Once MAX_BUCKETS is
# reached, buckets grow in size instead of in number.
MAX_BUCKETS = 1 << 16
MAX_PARTS = 8

_GROWTH_FACTOR = 4


@dataclass
class _Manifest:
    n_buckets: int = 1
    n_bytes: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    batch_folder: str | None = None


@dataclass(frozen=True)
class BucketedLog:
    """An append-only table that records each row's batch id in a ``batch`` column.

    Attributes:
        columns: The schema as a DDL string.
        bucket_by: The key columns used for bucketing and lookups.
        condense: The transformation applied to the rows of whole buckets during compaction.
    """

    spark: SparkSession
    root: str
    columns: str
    bucket_by: Sequence[str]
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def next_batch(self) -> int:
        """Return the next batch id, for writers that do not supply their own."""
        return max(self._batches(), default=-1) + 1

    def read(
        self, before: int | None = None, touching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        If ``touching`` is given, the scan is pruned to the buckets of its keys. The result contains
        all rows for those keys, plus rows for other keys in the same buckets.
        """
        manifest = self._manifest_before(before)
        buckets = manifest.parts.keys()
        if touching is not None and manifest.n_buckets > 1:
            lookup_buckets = (
                touching.select(self._bucket(manifest)).distinct().collect()
            )
            buckets &= {f"bucket={bucket_id}" for (bucket_id,) in lookup_buckets}
        return self._read_buckets(manifest, buckets)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows added by a committed batch."""
        return self._read_folders(
            [self._manifest_before(batch_id + 1).batch_folder]
        ).drop("batch")

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write the latest batch in full, replacing any previous attempt."""
        manifest = self._manifest_before(batch_id)
        batch_df = rows.withColumn("batch", F.lit(batch_id).cast("long"))
        manifest.batch_folder = self._add_parts(manifest, batch_id, batch_df)
        manifest.n_bytes += folders.total_bytes(
            self.spark, self._path(manifest.batch_folder)
        )

        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, None) or DEFAULT_BUCKET_BYTES
        )
        if manifest.n_buckets < min(MAX_BUCKETS, manifest.n_bytes / bucket_bytes):
            existing_df = self._read_buckets(manifest, manifest.parts)
            manifest.n_bytes, manifest.parts = estimate_input_bytes(existing_df), {}
            manifest.n_buckets = min(
                MAX_BUCKETS, _GROWTH_FACTOR * manifest.n_bytes // bucket_bytes + 1
            )
            self._add_parts(manifest, batch_id, self.condense(existing_df))
        elif buckets_to_compact := [
            b for b, parts in manifest.parts.items() if len(parts) > MAX_PARTS
        ]:
            existing_df = self._read_buckets(manifest, buckets_to_compact)
            manifest.parts |= {bucket: [] for bucket in buckets_to_compact}
            self._add_parts(manifest, batch_id, self.condense(existing_df))
        folders.write_text(
            self.spark, self._manifest_path(batch_id), json.dumps(asdict(manifest))
        )

    def _add_parts(self, manifest: _Manifest, batch_id: int, rows: DataFrame) -> str:
        """Write rows to a new directory and register it in the manifest for each bucket written."""
        folder = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        bucketed_df = rows.select(*self._schema().names, self._bucket(manifest))
        if manifest.n_buckets > 1:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        sorted_df = bucketed_df.sortWithinPartitions("bucket", *self.bucket_by)
        sorted_df.write.partitionBy("bucket").parquet(self._path(folder))
        for name in folders.iter_child_names(self.spark, self._path(folder)):
            if name.startswith("bucket="):
                manifest.parts.setdefault(name, []).append(folder)
        return folder

    def _read_buckets(self, manifest: _Manifest, buckets: Iterable[str]) -> DataFrame:
        return self._read_folders(
            [f"{part}/{b}" for b in buckets for part in manifest.parts[b]]
        )

    def _read_folders(self, names: list[str]) -> DataFrame:
        if not names:
            return create_empty_df(self.spark, self._schema())
        reader = self.spark.read.schema(self._schema())
        return reader.parquet(*map(self._path, names), recursiveFileLookup=True)

    def _manifest_before(self, batch_id: int | None) -> _Manifest:
        """Load the preceding manifest. Consecutive ids, as in streaming, avoid a directory listing."""
        if batch_id is None or not folders.exists(
            self.spark, self._manifest_path(batch_id - 1)
        ):
            earlier_ids = [
                n for n in self._batches() if batch_id is None or n < batch_id
            ]
            if not earlier_ids:
                return _Manifest()
            batch_id = max(earlier_ids) + 1
        return _Manifest(
            **json.loads(
                folders.read_text(self.spark, self._manifest_path(batch_id - 1))
            )
        )

    def _batches(self) -> list[int]:
        names = folders.iter_child_names(self.spark, f"{self.root}/manifests")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _bucket(self, manifest: _Manifest) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(manifest.n_buckets)).alias(
            "bucket"
        )

    def _schema(self) -> StructType:
        return StructType.fromDDL(f"{self.columns}, batch long")

    def _path(self, folder: str) -> str:
        return f"{self.root}/data/{folder}"

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self.root}/manifests/{batch_id}.json"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table over a `BucketedLog` of changes. Reads return the latest row per key.

    Attributes:
        columns: The schema as a DDL string.
        keys: The primary key columns. The first is used for bucketing and lookups.
    """

    spark: SparkSession
    root: str
    columns: str
    keys: Sequence[str]

    @property
    def changes(self) -> BucketedLog:
        """The change log. A row marked ``deleted`` is a tombstone for its key."""
        columns = f"{self.columns}, deleted boolean"
        return BucketedLog(self.spark, self.root, columns, self.keys[:1], self._latest)

    def upsert(self, batch_id: int | None, rows: DataFrame) -> None:
        """Write changes as the given batch, or as the next batch if ``batch_id`` is None.

        ``rows`` must have at most one row per key. ``deleted`` is optional and defaults to false.
        """
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", F.lit(False))
        self.changes.write(
            self.changes.next_batch() if batch_id is None else batch_id, rows
        )

    def read(
        self, before: int | None = None, touching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row for each non-deleted key. See `BucketedLog.read` for the arguments."""
        return self._latest(self.changes.read(before, touching)).drop(
            "batch", "deleted"
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        ranked_df = changes.withColumn("age", F.row_number().over(key_window))
        return ranked_df.filter((F.col("age") == 1) & ~F.col("deleted")).drop("age")

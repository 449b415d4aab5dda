"""Helpers for running vectorised text processing in Spark tasks, in bounded-size chunks."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.llm.arrays import bounded_slices
from studylog.session import num_partitions_for_shuffle

# Vectorised code uses tens of bytes per byte of text, and is fastest when that fits in CPU cache.
CHUNK_BYTES = 512 << 10
CHUNK_ROWS = 1024

_SUM_BLOCK_SIZES = (1 << 8, 1 << 14)
_SUM_FAN_IN = 32


class WorkerLocal[Value]:
    """A bounded-size object that each Python worker builds once and reuses across its tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Value]) -> None:
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Value:
        """Return this worker's instance, building it on first access."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
            del cache["recipe"]
        return cache["built"]


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices within `CHUNK_BYTES` and `CHUNK_ROWS`. An oversized text gets its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    return bounded_slices(np.maximum(sizes, CHUNK_BYTES // CHUNK_ROWS), CHUNK_BYTES)


def text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield chunks of texts in order, replacing nulls with empty strings."""
    for texts in batches:
        for rows in chunk_slices(texts):
            yield pc.fill_null(texts[rows], "")


def map_texts(func: Callable[[pa.Array], dict[str, pa.Array]], schema: str) -> Column:
    """Build a struct column from ``text``, where ``func`` maps a chunk to one array per field."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            result = func(texts)
            yield pa.StructArray.from_arrays(list(result.values()), list(result))

    return F.arrow_udf(apply, schema)(F.col("text"))


def sum_over_tasks(
    rows: DataFrame,
    partial_sum: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``partial_sum`` returns for each task.

    The arrays are split into blocks, which are assigned to reducers round-robin. When there are
    more tasks than blocks, each block is summed by tree aggregation over groups of tasks. This
    bounds each reducer's fan-in, and the driver receives the total only once, regardless of the
    number of tasks.
    """
    schema = "block int, dtype string, values binary"
    total = np.zeros(math.prod(shape))
    n_partitions = num_partitions_for_shuffle(rows)
    block_size = int(np.clip(total.size // n_partitions, *_SUM_BLOCK_SIZES))
    n_blocks = max(1, math.ceil(total.size / block_size))

    def encode_block(block_id: int, values: np.ndarray) -> pa.RecordBatch:
        columns = [
            pa.array([block_id], pa.int32()),
            [values.dtype.str],
            [values.tobytes()],
        ]
        return pa.record_batch(columns, ["block", "dtype", "values"])

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partial_sum(batches).ravel()
        for block_id in range(n_blocks):
            if (
                block := values[block_id * block_size : (block_id + 1) * block_size]
            ).any():
                yield encode_block(block_id, _downcast_integers(block))

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block_id, dtype, values in zip(*batch.columns, strict=True):
                block = np.frombuffer(values.as_buffer(), dtype.as_py()).astype(
                    np.float64
                )
                totals[block_id.as_py()] = totals.get(block_id.as_py(), 0) + block
        yield from (encode_block(block_id, total) for block_id, total in totals.items())

    block_sums = rows.mapInArrow(emit_blocks, schema)
    n_groups = max(1, n_partitions // n_blocks)
    while n_groups:
        reducer_id = F.spark_partition_id() % n_groups * n_blocks + F.col("block")
        partitioned = block_sums.withColumn("reducer", reducer_id).repartitionById(
            min(n_groups * n_blocks, n_partitions), "reducer"
        )
        block_sums = partitioned.drop("reducer").mapInArrow(sum_blocks, schema)
        n_groups = math.ceil(n_groups / _SUM_FAN_IN) if n_groups > 1 else 0
    for block_id, _, data in block_sums.collect():
        total[block_id * block_size : (block_id + 1) * block_size] = np.frombuffer(data)
    return total.reshape(shape)


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast signed integers to the smallest dtype that fits, to reduce shuffle size."""
    if values.dtype.kind != "i":
        return values
    return values.astype(np.min_scalar_type(-int(np.abs(values).max()) - 1))

"""Hard negative mining: find rows with a different label that score close to a true positive.

Anchors are sorted by label and direction, and split into blocks of bounded size. Each block is
broadcast as an `anchor_tree`. A first pass searches the vectors with the block's labels for each
anchor's positives. A second pass searches all vectors for negatives in the score window below each
positive. Tasks emit only their local top-k hits, so a search shuffles no vectors, and even a large
label stays distributed across all tasks. Scores are integers, and results are exact.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylog.llm.anchor_tree import (
    FULL_SCORE_RANGE,
    NO_SCORE,
    AnchorTree,
    Vectors,
    WindowSearch,
)
from studylog.llm.arrays import bounded_slices
from studylog.llm.corpus import run_staged_job
from studylog.operators.lookups import is_in_values
from studylog.operators.stacking import create_empty_df
from studylog.schemas import long_schema
from studylog.scratch import scratch_path, stage, stage_and_aggregate
from studylog.session import num_partitions_for_shuffle

TRIPLES_SCHEMA = (
    long_schema("anchor_id", "positive_id")
    .add("rank", "integer")
    .add("negative_id", "long")
    .add("positive_score", "long")
    .add("negative_score", "long")
)

# Maximum total number of vector components per anchor block and per candidate batch.
_BLOCK_VALUES = 1 << 22
_BATCH_VALUES = 1 << 17

# Use several blocks per task, since each task that sorts anchors leaves one partially filled.
_BLOCKS_PER_TASK = 16

# An inner product cannot overflow 64 bits if both squared norms are below this limit.
_MAX_SQUARED_NORM = 2.0**62

_EMPTY_WINDOW = (1, 0)
_HITS_SCHEMA = long_schema(
    "anchor_id", "positive_id", "positive_score", "vec_id", "score"
)


@dataclass(frozen=True)
class MiningSettings:
    """Example counts and score thresholds for hard negative mining."""

    n_positives: int = 5
    n_negatives: int = 5
    """Number of negatives per anchor-positive pair."""
    min_percent: int = 80
    """Minimum score of a negative, as a percentage of its positive's score."""
    max_percent: int = 100
    """Maximum for the same percentage. A higher-scoring negative is likely to be mislabelled."""
    scale: int = 256
    """Each component x is quantised to ``floor(scale * x)`` before scoring."""
    anchors_per_block: int = 4096
    """Limits memory use and broadcast size. Does not affect the result."""


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return each anchor's top positives and their top negatives as `TRIPLES_SCHEMA` rows.

    ``embeddings`` has an integer ``vec_id`` and ``label``, and an ``embedding``. Other columns
    matter only if ``is_anchor`` uses them. A row's score is its inner product with the anchor;
    higher is better, and ties go to the smaller id. Positives are other rows with the anchor's
    label. ``rank`` numbers a positive's negatives from 1; positives without negatives are omitted.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the minimum by label and vector. Shorter vectors, including empty
    ones, are zero-padded. Empty input returns no rows, and a 64-bit score overflow fails the job.
    """
    spark = embeddings.sparkSession

    def compute() -> DataFrame:
        vectors, stats = stage_and_aggregate(
            _quantise_embeddings(embeddings, is_anchor, settings.scale),
            n_anchors=F.count_if("is_anchor"),
            width=F.greatest(F.max(F.size("vector")), F.lit(1)),
        )
        if not stats.n_anchors:
            return create_empty_df(spark, TRIPLES_SCHEMA)
        per_block = max(
            1, min(settings.anchors_per_block, _BLOCK_VALUES // stats.width)
        )
        path = scratch_path(spark, "triples")
        for block in _iter_anchor_blocks(
            vectors.filter("is_anchor"), stats.n_anchors, per_block
        ):
            _mine_block(
                vectors, AnchorTree(_as_vectors(block, stats.width)), settings, path
            )
        return spark.read.schema(TRIPLES_SCHEMA).parquet(path)

    return run_staged_job(embeddings, compute)


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Quantise valid embeddings to integers, deduplicate by id and sort by label for data skipping."""
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    row = F.struct(
        F.col("label").cast("long").alias("label"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
    )
    return (
        embeddings.filter(F.isnotnull("vec_id") & F.isnotnull("label") & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(row).alias("row"), F.bool_or(is_anchor).alias("is_anchor"))
        .repartition(num_partitions_for_shuffle(embeddings), "vec_id")
        .select("vec_id", "row.*", "is_anchor")
        .sortWithinPartitions("label")
    )


def _iter_anchor_blocks(
    anchors: DataFrame, n_anchors: int, per_block: int
) -> Iterator[pa.Table]:
    """Yield blocks of at most ``per_block`` anchors, each read from consecutive staged files.

    Sorting groups anchors by label and by the signs of their leading components. Each block then
    has few labels to search for positives, and short tree edges, which give tight bounds.
    """
    spark = anchors.sparkSession
    path = scratch_path(anchors.sparkSession, "anchors")
    sort_keys = ["label", F.transform("vector", lambda x: x >= 0), "vec_id"]
    n_tasks = -(-n_anchors // (per_block * _BLOCKS_PER_TASK))
    sorted_anchors = anchors.repartitionByRange(
        n_tasks, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_anchors.write.option("maxRecordsPerFile", per_block).parquet(path)
    reader = spark.read.schema(anchors.schema)
    rows_per_file = reader.parquet(path).groupBy("_metadata.file_name").count()
    file_names, row_counts = zip(*sorted(rows_per_file.collect()))
    for file_slice in bounded_slices(np.array(row_counts), per_block):
        yield reader.parquet(
            *(f"{path}/{name}" for name in file_names[file_slice])
        ).toArrow()


def _as_vectors(rows: pa.Table | pa.RecordBatch, width: int) -> Vectors:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    values = np.zeros((len(rows), width), np.int64)
    values[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    vectors = Vectors(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), values)
    if len(overflow_ids := vectors.ids[vectors.norms() ** 2 >= _MAX_SQUARED_NORM]):
        raise OverflowError(
            f"Vector {overflow_ids[0]} is too long for 64-bit scores; lower the scale."
        )
    return vectors


def _mine_block(
    vectors: DataFrame, tree: AnchorTree, settings: MiningSettings, path: str
) -> None:
    """Mine the triples for one anchor block and append them to the Parquet table at ``path``."""
    shape = (len(tree.anchors.ids), settings.n_positives)

    def broadcast_block(*payload: object) -> Broadcast:
        # Default broadcast pickling would require this package on the executors.
        return vectors.sparkSession.sparkContext.broadcast(cloudpickle.dumps(payload))

    unbounded_windows = np.tile(FULL_SCORE_RANGE, (shape[0], 1, 1))
    block = broadcast_block(tree, unbounded_windows, np.zeros_like(unbounded_windows))
    candidates = vectors.filter(
        is_in_values("label", np.unique(tree.anchors.labels).tolist())
    )
    positive_hits = _find_top_hits(
        candidates, block, settings.n_positives, same_label=True
    ).collect()
    block.destroy()

    anchor_index = {
        anchor_id: i for i, anchor_id in enumerate(tree.anchors.ids.tolist())
    }
    windows = np.tile(_EMPTY_WINDOW, (*shape, 1))
    positives = np.zeros((*shape, 2), np.int64)
    for hit in positive_hits:
        min_score = -(-hit.score * settings.min_percent // 100)
        max_score = hit.score * settings.max_percent // 100
        windows[anchor_index[hit.anchor_id], hit.rank - 1] = min_score, max_score
        positives[anchor_index[hit.anchor_id], hit.rank - 1] = hit.vec_id, hit.score

    block = broadcast_block(tree, windows, positives)
    negatives = _find_top_hits(vectors, block, settings.n_negatives, same_label=False)
    triples = negatives.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    triples.select(*TRIPLES_SCHEMA.names).write.parquet(path, mode="append")
    block.destroy()


def _find_top_hits(
    vectors: DataFrame, block: Broadcast, top_k: int, same_label: bool
) -> DataFrame:
    """Return the ``top_k`` highest-scoring rows in each score window, with their ``rank``.

    ``block`` holds the anchor tree, the score windows, and the id and score of each window's positive.
    """
    column_names = _HITS_SCHEMA.names

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, windows, positives = pickle.loads(block.value)
        search = WindowSearch(tree, windows, top_k, same_label)
        width = tree.anchors.values.shape[1]
        chunk_size = max(1, _BATCH_VALUES // width)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                search.offer(_as_vectors(batch.slice(start, chunk_size), width))
        anchor_idx, window_idx, _ = hit_idx = np.nonzero(search.scores != NO_SCORE)
        pair_columns = [
            tree.anchors.ids[anchor_idx],
            *positives[anchor_idx, window_idx].T,
        ]
        yield pa.record_batch(
            [*pair_columns, search.ids[hit_idx], search.scores[hit_idx]], column_names
        )

    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("score"), "vec_id"
    )
    hits = vectors.select("vec_id", "label", "vector").mapInArrow(
        search_partition, _HITS_SCHEMA
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_k
    )

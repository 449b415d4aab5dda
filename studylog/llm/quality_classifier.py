"""Train a quality classifier on labelled documents and use it to score the corpus.

Word vectors are learned from the whole corpus (`random_indexing`). A small network (`network`) is
fitted to the pooled vectors of a bounded sample of labelled documents. Scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.llm.arrays import to_list_array
from studylog.llm.columns import with_struct_fields
from studylog.llm.corpus import is_held_out, read_corpus_table, read_documents
from studylog.llm.network import Network, fit_network
from studylog.llm.random_indexing import (
    N_FEATURES,
    TokenIndexer,
    learn_word_vectors,
    pool_word_vectors,
)
from studylog.llm.tasks import WorkerLocal, map_texts
from studylog.scratch import scratch_scope, stage

# Oversampling margin, so a very small sample does not fall short by chance.
_SAMPLE_MARGIN = 100


@dataclass(frozen=True)
class QualityModel:
    """The word vectors and network used for scoring: 16 MB regardless of corpus size."""

    word_vectors: np.ndarray
    network: Network


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_training_rows: int = 10_000
) -> QualityModel:
    """Train a model on the ``quality`` column (0 or 1) of ``labels``, joined on ``doc_id``.

    The network is trained on at most ``max_training_rows`` documents, sampled by id hash and
    excluding the holdout set (`is_held_out`). Null labels, labels without a document, and ids with
    conflicting labels are ignored. Duplicate ids are reduced to the row whose features sort first.
    Unless both classes remain, all texts get the same score: 0.5 if there are no examples.
    """
    word_vectors = learn_word_vectors(docs)
    worker_state = WorkerLocal(
        docs.sparkSession, lambda: (TokenIndexer(), word_vectors)
    )

    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        indexer, vectors = worker_state.get()
        features = pool_word_vectors(*indexer(texts), vectors)
        return {
            "features": to_list_array(
                features.ravel(), np.arange(len(texts) + 1) * N_FEATURES
            )
        }

    with scratch_scope():
        sampled_labels = F.broadcast(
            _sample_training_labels(docs, labels, max_training_rows)
        )
        examples = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .withColumn("x", map_texts(extract_features, "features array<float>"))
            .groupBy("draw", "doc_id", "quality")
            .agg(F.min("x").alias("x"))
            .toArrow()
            .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
        )
    features = (
        examples["x"]
        .combine_chunks()
        .field(0)
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    return QualityModel(
        word_vectors, fit_network(features, examples["quality"].to_numpy() == 1)
    )


def _sample_training_labels(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return up to ``sample_size`` valid labels with the smallest ``draw``, a hash of the id."""
    valid_labels = stage(
        labels.filter(F.col("quality").cast("int").isin(0, 1) & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("int")).alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id") / 2.0**64 + 0.5)
    )
    # A top-k sends k rows from every partition to one task, so downsample to about 2k rows first.
    sample_fraction = (2 * sample_size + _SAMPLE_MARGIN) / max(valid_labels.count(), 1)
    return (
        valid_labels.filter(F.col("draw") <= sample_fraction)
        .orderBy("draw", "doc_id")
        .limit(sample_size)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if score >= threshold).

    The score depends only on the full text, so duplicate texts get the same score. Null, empty
    and space-only texts score 0.
    """
    worker_state = WorkerLocal(docs.sparkSession, lambda: (TokenIndexer(), model))

    def score_batch(texts: pa.Array) -> dict[str, pa.Array]:
        indexer, local_model = worker_state.get()
        token_indices, offsets = indexer(texts)
        probabilities = local_model.network.probabilities(
            pool_word_vectors(token_indices, offsets, local_model.word_vectors).astype(
                float
            )
        )
        scores = np.where(np.diff(offsets) > 0, probabilities.round(6), 0.0)
        return {
            "score": pa.array(scores),
            "predicted": pa.array(np.int32(scores >= threshold)),
        }

    return with_struct_fields(
        docs, map_texts(score_batch, "score double, predicted int")
    )


def quality_classifier_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the holdout set, then score every document's quality."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )

"""Language identification using one-vs-rest kernel ridge regression.

The kernel from `string_kernel` is approximated with a fixed number of Nystrom landmarks. Tasks
accumulate the normal equations, which the application solves. Prediction needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.llm.columns import with_struct_fields
from studylog.llm.corpus import is_held_out, deterministic_uniform, read_documents
from studylog.llm.string_kernel import COLUMN_BITS, PASSAGE_CHARS, SpectrumFeaturizer
from studylog.llm.tasks import WorkerLocal, chunk_slices, map_texts, sum_over_tasks
from studylog.scratch import scratch_scope, stage

UNDETERMINED = "und"

_EXCERPT_CHARS = 32
_DOCUMENTS_PER_TASK = 1_250


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, each with a column of n-gram weights (landmark basis times coefficients)."""

    languages: list[str]
    weights: np.ndarray


@scratch_scope()
def train_language_model(
    docs: DataFrame,
    *,
    n_landmarks: int = 256,
    training_documents: int = 10_000,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train on the documents that have a ``lang``, contain a letter and are not `is_held_out`.

    Landmarks are split evenly across languages, so at most ``n_landmarks`` languages are supported.
    About ``training_documents`` full texts are sampled by hash, also split evenly, with at least
    one per language. Duplicate rows count once. The sample is augmented with a short excerpt of
    each text, so that the model performs as well on a few words as on a full page.
    """
    labelled = docs.filter(
        ~is_held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", deterministic_uniform().alias("share"))
    stats_df = labelled.groupBy("lang").agg(
        F.struct(F.count_distinct("share"), F.min("share"))
    )
    lang_stats = dict(sorted(stats_df.take(n_landmarks + 1)))
    if len(lang_stats) > n_landmarks:
        raise ValueError(
            f"There are more than {n_landmarks} languages; raise n_landmarks."
        )
    if not lang_stats:
        return LanguageModel(
            [UNDETERMINED], np.zeros((1 << COLUMN_BITS, 1), np.float32)
        )

    docs_per_lang = training_documents / len(lang_stats)
    sample_rates = F.lit(
        [
            max(docs_per_lang / count, min_rate)
            for count, min_rate in lang_stats.values()
        ]
    )
    lang_index = (F.array_position(F.lit(list(lang_stats)), F.col("lang")) - 1).cast(
        "int"
    )
    selected = labelled.withColumn("lang", lang_index).filter(
        F.col("share") <= sample_rates[F.col("lang")]
    )
    sample = stage(
        selected.distinct().repartition(-(-training_documents // _DOCUMENTS_PER_TASK))
    )
    landmarks = _landmarks(sample, n_landmarks // len(lang_stats))
    basis = SpectrumFeaturizer().nystrom_basis(landmarks)

    examples = sample.select(
        "lang", F.explode(F.array("text", _sample_excerpt(_EXCERPT_CHARS)))
    )
    gram, moments = np.hsplit(
        _build_normal_equations(examples, landmarks, len(lang_stats)), [len(landmarks)]
    )
    coefficients = np.linalg.solve(gram + ridge * np.eye(len(landmarks)), moments)
    return LanguageModel(list(lang_stats), basis @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, that language's fraction of all positive model outputs.

    Predictions depend only on the text, with every passage weighted by its letter count. A text
    that is null or has no letters gets ``und`` with score 0, as do all texts if the model learned
    no languages. Ties go to the language that sorts first.
    """
    worker_state = WorkerLocal(docs.sparkSession, lambda: (SpectrumFeaturizer(), model))

    def predict_batch(texts: pa.Array) -> dict[str, pa.Array]:
        featurizer, local_model = worker_state.get()
        outputs = np.zeros((len(texts), len(local_model.languages)))
        n_letters = np.zeros(len(texts))
        for batch in featurizer.passages(texts):
            np.add.at(
                outputs,
                batch.owners,
                batch.times(local_model.weights) * batch.n_letters[:, None],
            )
            np.add.at(n_letters, batch.owners, batch.n_letters)
        label_indices = np.where(
            n_letters > 0, outputs.argmax(axis=1), len(local_model.languages)
        )
        positive_outputs = np.maximum(outputs, 0)
        scores = positive_outputs.max(axis=1) / np.maximum(
            positive_outputs.sum(axis=1), 1e-12
        )
        labels = pa.array([*local_model.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(label_indices),
            "score": pa.array(scores.round(3)),
        }

    return with_struct_fields(
        docs, map_texts(predict_batch, "lang_pred string, score double")
    )


def _sample_excerpt(n_chars: int) -> Column:
    """Return up to ``n_chars`` characters of the text, at an offset derived from its hash."""
    n_offsets = F.greatest(F.length("text") - n_chars, F.lit(0)) + 1
    return F.substr(
        "text", (F.pmod(F.xxhash64("text"), n_offsets) + 1).cast("int"), F.lit(n_chars)
    )


def _landmarks(sample: DataFrame, per_language: int) -> list[str]:
    """Sample one landmark passage from each of a language's ``per_language`` hash buckets."""
    candidate = F.struct("share", _sample_excerpt(PASSAGE_CHARS - 2).alias("passage"))
    buckets = sample.groupBy("lang", F.pmod(F.hash("text"), F.lit(per_language)))
    return [
        passage
        for *_, passage in sorted(buckets.agg(F.min(candidate)["passage"]).collect())
    ]


def _build_normal_equations(
    examples: DataFrame, landmarks: list[str], n_languages: int
) -> np.ndarray:
    """Compute [X'X | X'Y] over all passages, for features X and one-hot language targets Y."""
    shape = (len(landmarks), len(landmarks) + n_languages)

    def init_worker_state() -> tuple[SpectrumFeaturizer, np.ndarray]:
        featurizer = SpectrumFeaturizer()
        return featurizer, featurizer.nystrom_basis(landmarks)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        (featurizer, basis), sums = worker_state.get(), np.zeros(shape)
        for languages, texts in (batch.columns for batch in batches):
            for rows in chunk_slices(texts):
                targets = np.eye(n_languages)[languages[rows].to_numpy()]
                for batch in featurizer.passages(texts[rows]):
                    features = batch.times(basis).astype(np.float64)
                    sums += features.T @ np.hstack([features, targets[batch.owners]])
        return sums

    worker_state = WorkerLocal(examples.sparkSession, init_worker_state)
    return sum_over_tasks(examples, sum_products, shape)


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents that are not held out, then predict every document's language."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )

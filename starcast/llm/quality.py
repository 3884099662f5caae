"""Document quality scoring with co-training (Blum and Mitchell, COLT 1998).

Two classifiers are trained on different views of a document. The content view covers word counts,
word repetition and character classes. The metadata view covers source, language, size, line
lengths and compression ratio. In each round, both classifiers score every unlabelled document, and
each is retrained with the other's high-confidence pseudo-labels. Finally, each classifier is
calibrated on held-out labels, and the two are combined.
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, exp, lit, pmod, sign, when

from starcast.llm.arrays import Words, to_bytes_and_offsets, slices, to_binary_array
from starcast.llm.frames import DOCUMENT_KEY, text_hash, text_or_empty
from starcast.llm.learning import Logistic, deterministic_uniform, resolve_labels
from starcast.storage import stage, stage_result

VIEWS = ("content", "metadata")

# ASCII character classes. Two extra classes cover the remaining ASCII bytes and non-ASCII bytes.
_CHAR_CLASSES = (
    b"\n",
    b" \t\r",
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_NUM_HASH_BUCKETS = 64
_VIEW_DIMENSIONS = {
    "content": _NUM_CHAR_CLASSES**2 + _NUM_HASH_BUCKETS + 3,
    "metadata": _NUM_HASH_BUCKETS + 12,
}
_CALIBRATION_FRACTION = 0.25


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training parameters.

    ``catalogue`` lists the categorical metadata columns. A prediction becomes a pseudo-label if its
    probability reaches ``confidence``, unless the other view reaches that threshold for the
    opposite class. Each fit uses up to about ``sample_rows`` labelled rows, and as many
    pseudo-labelled rows sampled from the whole corpus.
    """

    catalogue: Sequence[str] = ("lang", "source")
    rounds: int = 3
    confidence: float = 0.95
    sample_rows: int = 20_000


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score`` and the combined ``score`` per row.

    Scores are probabilities of label 1 in ``labels(doc_id, quality)``. Null labels are ignored and
    conflicting labels resolve to 1; with no labels, every score is 0.5. Null metadata is its own
    category, and null text is treated as empty. Rows with null or duplicate ids are still scored.
    """

    def compute_scores() -> DataFrame:
        views = stage(_extract_view_features(documents, config.catalogue), "views")
        return QualityModel._fit_views(views, labels, config)._score_views(views)

    return stage_result(documents.sparkSession, "quality", compute_scores)


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers and calibration models, plus the model that combines their outputs."""

    catalogue: Sequence[str]
    classifiers: dict[str, Logistic]
    calibrations: dict[str, Logistic]
    combination: Logistic
    # Number of pseudo-labels available to each view in each round, before sampling.
    exchanged: list[dict[str, int]]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: CoTrainingConfig = CoTrainingConfig(),
    ) -> Self:
        """Fit the model used by ``score_quality`` so it can be reused on other documents."""
        views = stage(_extract_view_features(documents, config.catalogue), "views")
        return cls._fit_views(views, labels, config)

    def score(self, documents: DataFrame) -> DataFrame:
        return self._score_views(_extract_view_features(documents, self.catalogue))

    @classmethod
    def _fit_views(
        cls, views: DataFrame, labels: DataFrame, config: CoTrainingConfig
    ) -> Self:
        views = stage(
            views.join(resolve_labels(labels, "quality"), "doc_id", "left"), "labelled"
        )
        labelled = views.filter("label IS NOT NULL")
        unlabelled = views.filter("label IS NULL")
        fraction = config.sample_rows / max(labelled.count(), 1)
        sample = _collect_sample(
            labelled.withColumn("lot", deterministic_uniform("text_hash")).filter(
                _sampling_key(0) < fraction
            )
        )
        is_holdout = sample["lot"].to_numpy() < _CALIBRATION_FRACTION
        training = sample.filter(~is_holdout)
        holdout = sample.filter(is_holdout)

        pseudo_labelled, counts_by_round = dict.fromkeys(VIEWS, training[:0]), []
        classifiers = {
            view: _fit_view(view, training, pseudo_labelled[view]) for view in VIEWS
        }
        for round_no in range(1, config.rounds + 1):
            counts, pseudo_labelled = _sample_pseudo_labels(
                unlabelled, classifiers, config, _sampling_key(round_no)
            )
            classifiers = {
                view: _fit_view(view, training, pseudo_labelled[view]) for view in VIEWS
            }
            counts_by_round.append(counts)

        holdout_labels = holdout["label"].to_numpy()
        logits = {
            v: classifiers[v].log_odds(_to_feature_matrix(holdout[v], v))[:, None]
            for v in VIEWS
        }
        calibrations = {
            view: Logistic.fit(logits[view], holdout_labels) for view in VIEWS
        }
        calibrated = np.column_stack(
            [calibrations[view].log_odds(logits[view]) for view in VIEWS]
        )
        combination = Logistic.fit(calibrated, holdout_labels)
        # Labels are scarce, so refit on the full sample, including the calibration holdout.
        classifiers = {
            view: _fit_view(view, sample, pseudo_labelled[view]) for view in VIEWS
        }
        return cls(
            config.catalogue, classifiers, calibrations, combination, counts_by_round
        )

    def _score_views(self, views: DataFrame) -> DataFrame:
        logits = views.select(
            "doc_id", *[_log_odds(self.classifiers[v], v).alias(v) for v in VIEWS]
        )
        calibrated = [
            _linear_predictor(self.calibrations[view], col(view)) for view in VIEWS
        ]
        return logits.select(
            "doc_id",
            *[
                _to_probability(logit).alias(f"{view}_score")
                for view, logit in zip(VIEWS, calibrated)
            ],
            _to_probability(_linear_predictor(self.combination, *calibrated)).alias(
                "score"
            ),
        )


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: dict[str, Logistic],
    config: CoTrainingConfig,
    sampling_key: Column,
) -> tuple[dict[str, int], dict[str, pa.Table]]:
    """Return the count and a sample of the pseudo-labels that each view gets from the other."""
    logit_threshold = math.log(config.confidence / (1 - config.confidence))
    scored = unlabelled.withColumns(
        {f"by_{v}": _log_odds(classifiers[v], v) for v in VIEWS}
    )
    for student, teacher in zip(VIEWS, reversed(VIEWS)):
        teacher_logit = col(f"by_{teacher}")
        student_logit = col(f"by_{student}")
        is_accepted = (F.abs(teacher_logit) >= logit_threshold) & (
            sign(teacher_logit) * student_logit > -logit_threshold
        )
        scored = scored.withColumn(
            f"for_{student}", when(is_accepted, (teacher_logit > 0).cast("int"))
        )
    counts = (
        scored.agg(*[count(f"for_{view}").alias(view) for view in VIEWS])
        .first()
        .asDict()
    )
    samples = {
        view: _collect_sample(
            scored.filter(sampling_key < config.sample_rows / max(counts[view], 1))
            .select("doc_id", "text_hash", view, col(f"for_{view}").alias("label"))
            .filter("label IS NOT NULL")
        )
        for view in VIEWS
    }
    return counts, samples


def _fit_view(view: str, labelled: pa.Table, pseudo_labelled: pa.Table) -> Logistic:
    """Fit a view's classifier, capping the total pseudo-label weight at that of the true labels."""
    tables = [labelled, pseudo_labelled]
    pseudo_label_weight = min(1.0, labelled.num_rows / max(pseudo_labelled.num_rows, 1))
    return Logistic.fit(
        np.concatenate([_to_feature_matrix(table[view], view) for table in tables]),
        np.concatenate([table["label"].to_numpy() for table in tables]),
        np.repeat([1.0, pseudo_label_weight], [table.num_rows for table in tables]),
    )


def _sampling_key(round_no: int) -> Column:
    return deterministic_uniform(lit(round_no), "doc_id", "text_hash")


def _collect_sample(sample: DataFrame) -> pa.Table:
    return (
        sample.distinct()
        .toArrow()
        .sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    )


def _log_odds(model: Logistic, view: str) -> Column:
    @arrow_udf("double")
    def log_odds(vectors: pa.Array) -> pa.Array:
        return pa.array(model.log_odds(_to_feature_matrix(vectors, view)))

    return log_odds(view)


def _linear_predictor(model: Logistic, *inputs: Column) -> Column:
    return sum(
        (x * weight for x, weight in zip(inputs, model.weights.tolist())),
        lit(model.bias),
    )


def _to_probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _to_feature_matrix(vectors: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    data, _ = to_bytes_and_offsets(
        pa.chunked_array([vectors], vectors.type).combine_chunks()
    )
    return data.view(np.float16).reshape(-1, _VIEW_DIMENSIONS[view]).astype(np.float64)


def _extract_view_features(
    documents: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Extract each row's content and metadata features as packed float16 vectors."""

    @arrow_udf("struct<content: binary, metadata: binary>")
    def extract_features(texts: pa.Array, *buckets: pa.Array) -> pa.Array:
        chunk_vectors = [
            _build_view_vectors(texts[chunk], [b[chunk] for b in buckets])
            for chunk in slices(texts)
        ]
        packed = [
            to_binary_array(np.concatenate(view).astype(np.float16))
            for view in zip(*chunk_vectors)
        ]
        return pa.StructArray.from_arrays(packed, VIEWS)

    buckets = [
        pmod(F.hash(lit(name), name), lit(_NUM_HASH_BUCKETS))
        for name in categorical_cols
    ]
    return documents.select(
        "doc_id",
        text_hash().alias("text_hash"),
        extract_features(text_or_empty(), *buckets).alias("views"),
    ).select("doc_id", "text_hash", "views.*")


def _build_view_vectors(
    texts: pa.Array, buckets: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return _build_content_vectors(texts, words), _build_metadata_vectors(words, buckets)


def _build_content_vectors(texts: pa.Array, words: Words) -> np.ndarray:
    """Build features from character-class bigrams, hashed word counts and word repetition."""
    class_lookup = np.where(
        np.arange(256) < 128, _NUM_CHAR_CLASSES - 2, _NUM_CHAR_CLASSES - 1
    ).astype(np.uint8)
    for class_id, members in enumerate(_CHAR_CLASSES):
        class_lookup[list(members)] = class_id
    char_classes = class_lookup.take(to_bytes_and_offsets(texts)[0])
    prev_classes = np.concatenate([[0], char_classes])
    prev_classes[words.text_starts] = 0
    bigram_freqs = _shares(
        prev_classes[:-1] * _NUM_CHAR_CLASSES + char_classes,
        np.diff(words.text_starts),
        _NUM_CHAR_CLASSES**2,
    )

    hashes = words.hashes()
    doc_indices = np.repeat(np.arange(len(texts)), words.counts)
    term_freqs = _shares(
        (hashes % _NUM_HASH_BUCKETS).astype(np.int64), words.counts, _NUM_HASH_BUCKETS
    )
    doc_word_keys = hashes + doc_indices.astype(np.uint64)
    _, first_indices, term_counts = np.unique(
        doc_word_keys, return_index=True, return_counts=True
    )
    repetition = np.zeros((len(texts), 3))
    np.add.at(repetition[:, 0], doc_indices[first_indices], term_counts - 1.0)
    np.maximum.at(repetition[:, 1], doc_indices[first_indices], term_counts - 1.0)
    np.add.at(
        repetition[:, 2], doc_indices[1:][doc_word_keys[1:] == doc_word_keys[:-1]], 1.0
    )
    repetition /= words.counts.clip(1)[:, None]
    # Square roots of relative frequencies lie in [0, 1]; scale them to suit a unit ridge penalty.
    return 10 * np.sqrt(np.hstack([bigram_freqs, term_freqs, repetition]))


def _build_metadata_vectors(words: Words, buckets: list[pa.Array]) -> np.ndarray:
    """Build features from hashed categories, log-scaled document statistics and their squares."""
    sizes = np.diff(words.text_starts) + 1
    category_counts = np.zeros((len(sizes), _NUM_HASH_BUCKETS))
    for bucket in buckets:
        category_counts[np.arange(len(sizes)), bucket.to_numpy()] += 1
    n_lines = (
        np.diff(np.searchsorted(np.flatnonzero(words.data == 10), words.text_starts))
        + 1
    )
    documents = np.split(words.data, words.text_starts[1:-1])
    compressed_sizes = np.array([len(zlib.compress(doc, 1)) for doc in documents])
    n_words = words.counts + 1
    # Normalise each statistic by a typical value for prose.
    length_stats = [
        sizes / 2000,
        n_lines / 10,
        sizes / n_lines / 200,
        n_words / n_lines / 30,
    ]
    density_stats = [sizes / n_words / 6, sizes / compressed_sizes / 2]
    log_stats = np.hstack([np.log(length_stats).T, 4 * np.log(density_stats).T])
    return np.hstack([category_counts, log_stats, log_stats**2 / 2])


def _shares(
    categories: np.ndarray, lengths: np.ndarray, n_categories: int
) -> np.ndarray:
    """Return each category's relative frequency in consecutive segments of the given lengths."""
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * n_categories, lengths) + categories
    )
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_categories).reshape(
        -1, n_categories
    )
    return counts / lengths.clip(1)[:, None]

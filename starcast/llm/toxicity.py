"""Toxicity scoring with multiple-instance learning: a sentence model trained on document labels.

Each sentence's toxicity probability is a logistic function of its words. A document is toxic if any
of its sentences is, so its probability is their noisy-or, ``1 - prod(1 - p)``. Maximising the
likelihood of the document labels makes the model attribute toxicity to individual sentences, which
it can then flag.

On a small sample, the model could overfit to a few words that explain every toxic document and
ignore the rest of the vocabulary. To prevent this, features share one weight, scaled by each
feature's posterior probability of being informative, and per-feature deviations are regularised.

The model is fitted on a bounded sample. Every document is then scored in full, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, when

from starcast.llm.arrays import (
    Words,
    build_byte_lookup,
    mix64,
    counts_to_offsets,
    slices,
)
from starcast.llm.frames import broadcast_if_few_rows, select_keyed_text
from starcast.llm.learning import deterministic_uniform, resolve_labels, sigmoid
from starcast.storage import scratch_scope, stage

TRAINING_BYTES = 24 * 2**20
THRESHOLD = 0.5

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SENTENCE_ENDS = b".!?\n"
# Use byte prefixes as features alongside the full word, so related word forms share evidence.
_STEM_LENGTHS = (None, 4, 6)
_ROW_OVERHEAD_BYTES = 100

# Prior: one feature in a thousand is informative, i.e. 50 times more frequent in toxic text.
_INFORMATIVE_PRIOR_ODDS = 1e-3
_INFORMATIVE_LIFT = 50
_MIN_POSTERIOR = 0.02
_MAX_FEATURES = 20_000
# Distance to a word's context words; large enough to reach outside a boilerplate phrase.
_CONTEXT_WORDS = 20

_OWN_WEIGHT_RIDGE = 1.0
_SHARED_WEIGHT_RIDGE = 0.05
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.2

_SENTENCE_SCHEMA = "struct<start: long, end: long, score: double>"


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, training_bytes: int = TRAINING_BYTES
) -> "ToxicityModel":
    """Fit a model to ``labels(doc_id, toxic)`` on full texts totalling about ``training_bytes``.

    Each class gets half of the budget, and identical texts are deduplicated. Null labels and ids
    are ignored, and conflicting labels resolve to toxic. With no toxic examples, the model flags
    nothing.
    """
    with scratch_scope(documents.sparkSession):
        sample = (
            _sample_training_texts(documents, labels, training_bytes)
            .toArrow()
            .sort_by("order")
        )
    texts = sample["text"].combine_chunks()
    pa.default_memory_pool().release_unused()
    return _fit_noisy_or(
        texts, sample["label"].to_numpy() == 1, sample["importance"].to_numpy()
    )


def score_toxicity(documents: DataFrame, model: "ToxicityModel") -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and flagged ``sentences(start, end, score)`` per row.

    A sentence is flagged if its score reaches ``THRESHOLD``. If only the document score does, the
    highest-scoring sentence is flagged. Offsets are in code points, end exclusive. The score depends
    only on the text, so null and duplicate ids pass through. Null text or text with no words
    scores 0.
    """
    scored = documents.select("doc_id", model.assess(col("text")).alias("toxicity"))
    return scored.select("doc_id", "toxicity.*")


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level model holding sorted feature hashes and their non-negative weights.

    A sentence's log-odds are the sum of its feature weights, ``bias``, and ``length_weight`` times
    the log of its document's word count. The length term stops small probabilities from
    accumulating over a long text.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    length_weight: float

    def assess(self, text: Column) -> Column:
        """Return a struct column with the text's ``score`` and flagged ``sentences``."""

        @arrow_udf(f"struct<score: double, sentences: array<{_SENTENCE_SCHEMA}>>")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._assessments(texts[chunk]) for chunk in slices(texts)]
            )

        return score_texts(text)

    def _assessments(self, texts: pa.Array) -> pa.StructArray:
        bags = _Bags.of(texts)
        log_odds = self.log_odds(bags.log_lengths, *bags.occurrences(self.features))
        doc_scores = -np.expm1(
            -np.bincount(bags.owners, np.logaddexp(0, log_odds), len(texts))
        )
        sentence_scores = sigmoid(log_odds)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, bags.owners, sentence_scores)
        thresholds = np.where(
            doc_scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), np.inf
        )
        flagged = np.flatnonzero(sentence_scores >= thresholds[bags.owners])
        sentences = pa.StructArray.from_arrays(
            [*bags.spans(flagged), sentence_scores[flagged]], ["start", "end", "score"]
        )
        offsets = counts_to_offsets(
            np.bincount(bags.owners[flagged], minlength=len(texts))
        )
        sentences_by_doc = pa.ListArray.from_arrays(offsets.astype(np.int32), sentences)
        return pa.StructArray.from_arrays(
            [doc_scores + 0.0, sentences_by_doc], ["score", "sentences"]
        )

    def log_odds(
        self,
        log_lengths: np.ndarray,
        sentence_indices: np.ndarray,
        feature_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute each sentence's log-odds from (sentence, feature) occurrence pairs."""
        weight_sums = np.bincount(
            sentence_indices, self.weights.take(feature_indices), len(log_lengths)
        )
        return weight_sums + self.bias + self.length_weight * log_lengths


@dataclass(frozen=True)
class _Bags:
    """Texts as bags of sentences. Sentence ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    words: Words
    bounds: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        words = Words.of(texts, _SEPARATORS)
        sentence_ends = np.flatnonzero(
            build_byte_lookup(_SENTENCE_ENDS).take(words.data)
        )
        bounds = np.union1d(np.searchsorted(words.starts, sentence_ends), words.offsets)
        return cls(
            words, bounds, np.searchsorted(words.offsets, bounds[:-1], "right") - 1
        )

    @property
    def log_lengths(self) -> np.ndarray:
        return np.log(self.words.counts[self.owners])

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature index of each occurrence of a ``vocabulary`` feature."""
        sentence_indices = np.repeat(np.arange(len(self.owners)), np.diff(self.bounds))
        sentence_indices = np.tile(sentence_indices, len(_STEM_LENGTHS))
        hashes = _hash_features(self.words).ravel()
        prefix_filter = np.zeros(2**20, bool)
        prefix_filter[vocabulary >> np.uint64(44)] = True
        candidates = np.flatnonzero(prefix_filter[hashes >> np.uint64(44)])
        feature_indices = np.searchsorted(vocabulary, hashes[candidates]).clip(
            max=len(vocabulary) - 1
        )
        is_match = vocabulary[feature_indices] == hashes[candidates]
        return sentence_indices[candidates][is_match], feature_indices[is_match]

    def spans(self, sentence_indices: np.ndarray) -> np.ndarray:
        """Return the start and end code point offsets of the given sentences within their texts."""
        first_words = self.bounds[sentence_indices]
        last_words = self.bounds[sentence_indices + 1] - 1
        spans = np.stack([self.words.starts[first_words], self.words.ends[last_words]])
        for doc_index in np.unique(self.owners[sentence_indices]):
            in_doc = self.owners[sentence_indices] == doc_index
            spans[:, in_doc] = self.words.code_points(doc_index, spans[:, in_doc])
        return spans


def _hash_features(words: Words) -> np.ndarray:
    """Return feature hashes with one column per word: the full word first, then its stems."""
    return np.stack(
        [mix64(words.hashes(size) + np.uint64(size or 0)) for size in _STEM_LENGTHS]
    )


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, training_bytes: int
) -> DataFrame:
    """Sample labelled texts using only their keys and sizes, to avoid shuffling unsampled text."""
    texts = select_keyed_text(documents)
    size = (octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size")
    labelled = (
        texts.select("doc_id", "text_hash", size)
        .join(resolve_labels(labels, "toxic"), "doc_id")
        .groupBy("text_hash", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    labelled = stage(labelled, "labelled")
    bytes_by_label = dict(labelled.groupBy("label").sum("size").collect())
    clean_fraction, toxic_fraction = (
        min(1.0, training_bytes / 2 / bytes_by_label.get(label, 1)) for label in (0, 1)
    )
    fraction = when(col("label") == 1, toxic_fraction).otherwise(clean_fraction)
    sampled = labelled.filter(deterministic_uniform("text_hash") < fraction)
    return (
        texts.join(broadcast_if_few_rows(sampled), ["doc_id", "text_hash"])
        .select(
            col("text_hash").alias("order"),
            "text",
            "label",
            (max(clean_fraction, toxic_fraction) / fraction).alias("importance"),
        )
        .distinct()
    )


@dataclass(frozen=True)
class _Examples:
    """A batch of training examples, stored as sparse occurrences of the selected features."""

    toxic: np.ndarray
    importance: np.ndarray
    owners: np.ndarray
    log_lengths: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray

    @classmethod
    def of(
        cls, bags: _Bags, features: np.ndarray, *labels_and_weights: np.ndarray
    ) -> "_Examples":
        occurrences = (column.astype(np.int32) for column in bags.occurrences(features))
        return cls(*labels_and_weights, bags.owners, bags.log_lengths, *occurrences)

    def gradient(self, model: ToxicityModel) -> np.ndarray:
        """Return the negative log-likelihood gradient w.r.t. weights, bias and length weight."""
        sentence_hazards = np.logaddexp(
            0, model.log_odds(self.log_lengths, self.sentence, self.feature)
        )
        doc_hazards = np.bincount(self.owners, sentence_hazards, len(self.toxic)).clip(
            1e-12, 50
        )
        doc_grad = self.importance * np.where(self.toxic, -1 / np.expm1(doc_hazards), 1)
        sentence_grad = doc_grad[self.owners] * -np.expm1(-sentence_hazards)
        feature_grad = np.bincount(
            self.feature, sentence_grad.take(self.sentence), len(model.weights)
        )
        length_grad = (sentence_grad * self.log_lengths).sum()
        return np.concatenate([feature_grad, [sentence_grad.sum(), length_grad]])


def _find_feature_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hash and document index of each deduplicated occurrence, sorted by hash.

    A word counts once per document, so a stem counts once per word form. Occurrences with the same
    context words are also deduplicated across documents, so near-duplicates contribute little.
    """
    feature_chunks = []
    context_chunks = []
    doc_index_chunks = []
    for chunk in slices(texts):
        words = Words.of(texts[chunk], _SEPARATORS)
        hashes = _hash_features(words)
        doc_indices = np.repeat(np.arange(len(words.counts)), words.counts)
        _, first_indices = np.unique(
            hashes[0] + doc_indices.astype(np.uint64), return_index=True
        )
        doc_indices = doc_indices[first_indices]
        left_context = hashes[
            0, np.maximum(first_indices - _CONTEXT_WORDS, words.offsets[doc_indices])
        ]
        right_context = hashes[
            0,
            np.minimum(
                first_indices + _CONTEXT_WORDS, words.offsets[doc_indices + 1] - 1
            ),
        ]
        feature_chunks.append(hashes[:, first_indices])
        context_chunks.append(
            mix64(mix64(left_context) + right_context) + hashes[0, first_indices]
        )
        doc_index_chunks.append((doc_indices + chunk.start).astype(np.int32))
    _, unique_indices = np.unique(np.concatenate(context_chunks), return_index=True)
    features = np.hstack(feature_chunks)[:, unique_indices].ravel()
    order = np.argsort(features)
    return (
        features[order],
        np.tile(np.concatenate(doc_index_chunks)[unique_indices], len(_STEM_LENGTHS))[
            order
        ],
    )


def _select_informative_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted informative features seen in multiple toxic texts, with their posteriors."""
    toxic_hashes, doc_indices = _find_feature_occurrences(
        texts.filter(pa.array(is_toxic))
    )
    clean_hashes, _ = _find_feature_occurrences(texts.filter(pa.array(~is_toxic)))
    if len(toxic_hashes) == 0 or len(clean_hashes) == 0:
        return toxic_hashes[:0], np.zeros(0)
    features = np.unique(
        toxic_hashes[1:][(np.diff(toxic_hashes) == 0) & (np.diff(doc_indices) != 0)]
    )
    n_toxic, n_clean = (
        np.searchsorted(hashes, features, "right") - np.searchsorted(hashes, features)
        for hashes in (toxic_hashes, clean_hashes)
    )
    toxic_fraction = len(toxic_hashes) / (len(toxic_hashes) + len(clean_hashes))
    posterior = sigmoid(
        np.log(_INFORMATIVE_PRIOR_ODDS)
        + n_toxic * np.log(_INFORMATIVE_LIFT)
        - (n_toxic + n_clean) * np.log1p(toxic_fraction * (_INFORMATIVE_LIFT - 1))
    )
    top_indices = np.argsort(-posterior, kind="stable")[:_MAX_FEATURES]
    selected = np.sort(top_indices[posterior[top_indices] >= _MIN_POSTERIOR])
    return features[selected], posterior[selected]


def _fit_noisy_or(
    texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> ToxicityModel:
    """Maximise the ridge-penalised noisy-or likelihood with projected Adam.

    The parameter vector holds the per-feature weights, shared weight, bias and length weight.
    """
    features, posterior = _select_informative_features(texts, is_toxic)
    batches = [
        _Examples.of(
            _Bags.of(texts[chunk]), features, is_toxic[chunk], sample_weights[chunk]
        )
        for chunk in slices(texts)
    ]

    def build_model(theta: np.ndarray) -> ToxicityModel:
        return ToxicityModel(
            features, posterior * (theta[:-3] + theta[-3]), *theta[-2:].tolist()
        )

    def compute_gradient(theta: np.ndarray) -> np.ndarray:
        model = build_model(theta)
        model_grad = sum(batch.gradient(model) for batch in batches)
        weight_grad = posterior * model_grad[:-2]
        per_feature_grad = weight_grad + _OWN_WEIGHT_RIDGE * theta[:-3]
        shared_grad = weight_grad.sum() + _SHARED_WEIGHT_RIDGE * theta[-3]
        return np.concatenate([per_feature_grad, [shared_grad], model_grad[-2:]])

    theta = np.concatenate([np.zeros(len(features)), [1.0, -2.0, -1.0]])
    first_moment = np.zeros_like(theta)
    second_moment = np.zeros_like(theta)
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = compute_gradient(theta)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9
        theta = (
            theta
            - _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (1 - 0.9**step)
            / scale
        )
        theta[-3], theta[-1] = theta[-3].clip(0), theta[-1].clip(-2, 0)
        theta[:-3] = theta[:-3].clip(-theta[-3])
    return build_model(theta)

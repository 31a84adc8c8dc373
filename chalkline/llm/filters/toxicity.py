"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

A document is represented as a bag of hashed words, bigrams and skip-grams. Learning rates are
per-coordinate, and the L1 penalty keeps most weights at exactly zero, so the model is sparse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.arrays import lengths_to_offsets, parent_indices, find_runs
from chalkline.llm.filters.training import Arrays, fit_on_sample, score_column, sigmoid
from chalkline.llm.hashing import SpanHasher, buckets, combine_hashes, mix_hashes
from chalkline.llm.tasks import WorkerSingleton

TABLE_BITS = 22
# Word distances for pair features: bigrams, then skip-grams that skip one and two words.
PAIR_DISTANCES = (1, 2, 3)
# Each word's stem is also a feature, so the model generalizes to unseen inflections.
STEM_LENGTH = 5
# Feature values are 1 + log2(count), capped at this value so that long texts stay comparable.
MAX_FEATURE_VALUE = 4
MAX_ROWS, MAX_BYTES = 20_000, 64 << 20

_BIAS_INDEX = 1 << TABLE_BITS


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. Each weight's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Toxic examples are rare, so they are upweighted by ``toxic_weight``; a word seen in only a few can then
    exceed the ``l1`` threshold.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 16.0
    l2: float = 0.1
    epochs: int = 4
    toxic_weight: float = 3.0


def ngram_features(
    words_and_stems: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and document index of every word, stem and within-document word pair."""
    words, stems = words_and_stems.astype(np.uint64)
    hashes = [mix_hashes(words), mix_hashes(stems)]
    feature_docs = [doc_indices, doc_indices]
    for distance in PAIR_DISTANCES:
        same_doc = doc_indices[:-distance] == doc_indices[distance:]
        hashes.append(
            combine_hashes(words[:-distance], words[distance:], salt=min(distance, 2))[
                same_doc
            ]
        )
        feature_docs.append(doc_indices[distance:][same_doc])
    return buckets(np.concatenate(hashes), TABLE_BITS), np.concatenate(feature_docs)


def feature_values(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features in ``occurrences`` and their capped, log-scaled counts."""
    sorted_features = np.sort(occurrences)
    starts, counts = find_runs(sorted_features)
    return sorted_features[starts], np.minimum(
        1 + np.log2(counts.astype(np.float32)), MAX_FEATURE_VALUE
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero ``weights`` and their feature indices (``rows``). The bias is stored at ``_BIAS_INDEX``."""

    rows: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Set ``column`` to the probability that the full ``text`` is toxic.

        Texts with no words are scored on the bias alone. Feature counts are log-scaled and are not
        normalized by text length.
        """
        shared_weights = WorkerSingleton(
            docs.sparkSession, _to_dense_weights, (self.rows, self.weights)
        )
        hasher = SpanHasher()

        def compute_logits(texts: pa.Array) -> np.ndarray:
            weights, (words, n_words) = shared_weights.get(), _hash_words(hasher, texts)
            indices, doc_indices = ngram_features(words, parent_indices(n_words))
            nonzero = np.flatnonzero(weights[indices])
            keys, values = feature_values(
                doc_indices[nonzero] << TABLE_BITS | indices[nonzero]
            )
            return (
                np.bincount(
                    keys >> TABLE_BITS,
                    weights[keys & (_BIAS_INDEX - 1)] * values,
                    len(texts),
                )
                + weights[_BIAS_INDEX]
            )

        return docs.withColumn(column, score_column(compute_logits, "text"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
    settings: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on labelled documents, up to ``max_rows`` and ``max_bytes`` in total. With no data, every score is 0.5."""
    return ToxicityModel(
        **fit_on_sample(
            docs, labels, partial(follow_the_leader, settings), max_rows, max_bytes
        )
    )


def follow_the_leader(settings: FtrlConfig, sample: Iterator[pa.RecordBatch]) -> Arrays:
    """Run FTRL-Proximal, one document per step. Only token hashes are cached; features are recomputed each epoch."""
    hasher, examples = SpanHasher(), []
    for batch in sample:
        words, n_words = _hash_words(hasher, batch["text"])
        examples += zip(
            np.split(words, lengths_to_offsets(n_words)[1:-1], axis=1),
            batch["label"].to_pylist(),
        )

    def solve_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -settings.l1, settings.l1) - z
        # Exempt the bias (last element) from L1: if a small sample left it at zero, every text would be flagged.
        thresholded[-1] = -z[-1]
        return thresholded / ((settings.beta + sqrt_n) / settings.alpha + settings.l2)

    # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
    all_z, all_sqrt_n = np.zeros((2, _BIAS_INDEX + 1), np.float32)
    for words, label in examples * settings.epochs:
        indices, values = feature_values(
            np.append(
                ngram_features(words, np.zeros(words.shape[1], np.int8))[0], _BIAS_INDEX
            )
        )
        z, sqrt_n = all_z[indices], all_sqrt_n[indices]
        weights = solve_weights(z, sqrt_n)
        gradient = (
            (sigmoid((weights * values).sum()) - label)
            * (settings.toxic_weight if label else 1)
            * values
        )
        all_sqrt_n[indices] = new_sqrt_n = np.sqrt(
            sqrt_n * sqrt_n + gradient * gradient
        )
        all_z[indices] = z + gradient - (new_sqrt_n - sqrt_n) / settings.alpha * weights
    indices = np.append(
        np.flatnonzero(np.abs(all_z[:_BIAS_INDEX]) > settings.l1), _BIAS_INDEX
    )
    return {
        "rows": indices,
        "weights": solve_weights(all_z[indices], all_sqrt_n[indices]),
    }


def _hash_words(hasher: SpanHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, n_words = hasher.words(texts, STEM_LENGTH)
    return buckets(hashes, 32).astype(np.uint32), n_words


def _to_dense_weights(sparse: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    dense = np.zeros(_BIAS_INDEX + 1, np.float32)
    np.put(dense, *sparse)
    return dense

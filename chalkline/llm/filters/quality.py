"""A quality classifier based on supervised subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented
by the mean of its embeddings, and a softmax layer maps that to label probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.arrays import find_runs
from chalkline.llm.filters.training import Arrays, fit_on_sample, score_column
from chalkline.llm.hashing import BASE, SpanHasher, buckets, code_points, combine_hashes

TABLE_BITS, DIMENSIONS = 19, 8
CHARACTER_GRAMS = (2, 3, 4)
MAX_ROWS, MAX_BYTES = 4096, 12 << 20
EPOCHS, MIN_STEPS, RATE = 3, 6000, 0.1
# Mean pooling over thousands of features shrinks each embedding's gradient, so embeddings use a higher learning rate.
EMBEDDING_LR_MULTIPLIER = 300


def subword_features(
    hasher: SpanHasher, texts: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the embedding indices of all occurrences and the per-text offsets into them.

    Words keep their case and punctuation, which are strong quality signals, and their n-grams include the
    leading and trailing spaces. All bigrams of a repeated word share one index, regardless of the word.
    """
    codes, offsets = code_points(["", *texts])
    codes = np.maximum(codes, ord(" ")).astype(np.uint64)
    offsets = offsets[1:] - 1
    in_word = codes != ord(" ")
    bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    words = hasher.spans(codes, bounds[::2], bounds[1::2])
    word_offsets = np.searchsorted(bounds[::2], offsets)
    yield buckets(words, TABLE_BITS), word_offsets

    previous = np.append(np.uint64(0), words)
    previous[word_offsets] = 0
    yield buckets(
        combine_hashes(previous[:-1], words) * (previous[:-1] != words), TABLE_BITS
    ), word_offsets

    ngrams = codes * BASE
    is_valid = in_word[:-1] | in_word[1:]
    for size in range(2, max(CHARACTER_GRAMS) + 1):
        ngrams = (ngrams[:-1] + codes[size - 1 :]) * BASE
        if size > 2:
            is_valid = is_valid[:-1] & in_word[size - 2 : -1]
        if size in CHARACTER_GRAMS:
            starts = np.flatnonzero(is_valid)
            yield buckets(ngrams[starts], TABLE_BITS), np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature embeddings (``vectors``) and the softmax ``weights`` and ``biases`` for labels 0 and 1."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Set ``column`` to the probability that the full ``text`` has label 1.

        Texts with no words are scored on the biases alone. Both layers are linear, so the embeddings are
        projected onto the output once and only 2 MB is broadcast.
        """
        projected = docs.sparkSession.sparkContext.broadcast(
            self.vectors @ (self.weights[1] - self.weights[0])
        )
        bias = float(self.biases[1] - self.biases[0])
        hasher = SpanHasher()

        def compute_logits(texts: pa.Array) -> np.ndarray:
            sums, counts = np.zeros((2, len(texts)))
            for indices, offsets in subword_features(hasher, texts.to_pylist()):
                non_empty = np.flatnonzero(np.diff(offsets))
                sums[non_empty] += np.add.reduceat(
                    projected.value[indices], offsets[non_empty], dtype=np.float64
                )
                counts += np.diff(offsets)
            return sums / np.maximum(counts, 1) + bias

        return docs.withColumn(column, score_column(compute_logits, "text"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> QualityModel:
    """Train on labelled documents, up to ``max_rows`` and ``max_bytes`` in total. With no data, every score is 0.5."""
    return QualityModel(**fit_on_sample(docs, labels, descend, max_rows, max_bytes))


def descend(sample: Iterator[pa.RecordBatch]) -> Arrays:
    """Minimize cross-entropy with SGD, one document per step, decaying the learning rate linearly to zero."""
    hasher, examples = SpanHasher(), []
    for batch in sample:
        feature_groups = list(subword_features(hasher, batch["text"].to_pylist()))
        for i, label in enumerate(batch["label"].to_pylist()):
            doc_features = [
                indices[offsets[i] : offsets[i + 1]]
                for indices, offsets in feature_groups
            ]
            indices = np.sort(np.concatenate(doc_features, dtype=np.int32))
            starts, counts = find_runs(indices)
            examples.append(
                (
                    indices[starts],
                    (counts / max(len(indices), 1)).astype(np.float32),
                    label,
                )
            )

    rng = np.random.default_rng(0)
    vectors = np.zeros((1 << TABLE_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (2, DIMENSIONS)).astype(np.float32)
    biases = np.zeros(2, np.float32)
    # Viewing each vector as a single element makes the write-back several times faster.
    packed_vectors = vectors.view(f"V{vectors.strides[0]}").ravel()
    n_epochs = max(EPOCHS, -(-MIN_STEPS // max(len(examples), 1)))
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(n_epochs)]
    )
    for step, i in enumerate(example_order):
        indices, frequencies, label = examples[i]
        doc_vectors = vectors.take(indices, axis=0)
        hidden = frequencies @ doc_vectors
        logits = weights @ hidden + biases
        errors = np.exp(logits - logits.max())
        errors /= errors.sum()
        errors[label] -= 1
        errors *= RATE * (1 - step / len(example_order))
        doc_vectors -= np.outer(frequencies, EMBEDDING_LR_MULTIPLIER * errors @ weights)
        packed_vectors[indices] = doc_vectors.view(packed_vectors.dtype).ravel()
        weights -= np.outer(errors, hidden)
        biases -= errors
    return {"vectors": vectors, "weights": weights, "biases": biases}

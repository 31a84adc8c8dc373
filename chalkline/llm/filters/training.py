"""Shared sampling and scoring helpers for the online-learning classifiers."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from chalkline.llm.sampling import hash_sample
from chalkline.llm.tasks import clean_text, slice_batches, select_clean_texts

Arrays = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[Iterator[pa.RecordBatch]], Arrays],
    max_rows: int,
    max_bytes: int,
) -> Arrays:
    """Run ``fit`` in a single task on a bounded sample of labelled documents, and return the fitted arrays.

    ``labels`` contains ``doc_id`` and a ``label`` of 0 or 1. Other values are ignored, and conflicting labels
    for a document resolve to 1. Documents are sampled without truncation in ``doc_id`` hash order, up to
    ``max_rows`` rows and ``max_bytes`` bytes in total.
    """
    texts = select_clean_texts(docs)
    label = col("label").cast("int")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sampled_labels = hash_sample(
        doc_labels.join(texts, "doc_id", "left_semi"), "doc_id", max_rows
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.savez(
            buffer := io.BytesIO(),
            **fit(_limit_batches(slice_batches(batches, "text"), max_rows, max_bytes)),
        )
        yield pa.record_batch({"model": [buffer.getvalue()]})

    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("lot", "label", "text")
        .distinct()
    )
    fitted = (
        sample.repartition(1)
        .sortWithinPartitions("lot", "text")
        .mapInArrow(fit_partition, "model binary")
        .collect()
    )
    return dict(np.load(io.BytesIO(fitted[0].model))) if fitted else fit(iter(()))


def score_column(
    compute_logits: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """Return the probability of label 1 for ``text``, given a batch logit function. Null texts are scored as empty."""

    def score(texts: pa.Array) -> pa.Array:
        logits = [
            compute_logits(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})], "text")
        ]
        return pa.array(sigmoid(np.concatenate([[], *logits])))

    # Mark the UDF nondeterministic so that filtering on the score does not make Spark evaluate it twice.
    return arrow_udf(score, "double").asNondeterministic()(clean_text(text))


def _limit_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        selected_rows = []
        for row, size in enumerate(pc.binary_length(batch["text"]).to_pylist()):
            if max_rows and size <= max_bytes:
                selected_rows.append(row)
                max_rows = max_rows - 1
                max_bytes = max_bytes - size
        if selected_rows:
            yield batch.take(selected_rows)

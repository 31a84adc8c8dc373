"""Tests for the quality and toxicity classifiers: held-out accuracy, data leakage and edge cases."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from chalkline.llm.filters import jobs
from chalkline.llm.filters.quality import subword_features, train_quality_model
from chalkline.llm.filters.toxicity import train_toxicity_model
from chalkline.llm.filters.training import fit_on_sample
from chalkline.llm.hashing import SpanHasher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)

JOBS = [(jobs.quality_scores, "quality", 3, 1), (jobs.toxicity_scores, "toxic", 5, 0)]
TRAINERS = [train_quality_model, train_toxicity_model]


def make_labelled_df(spark, labels):
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(labels)), "label": labels})
    )


def is_held_out(ids, n_folds, fold):
    return np.array([zlib.crc32(str(id_).encode()) % n_folds == fold for id_ in ids])


@pytest.mark.parametrize(("job", "label", "n_folds", "fold"), JOBS)
def test_predicts_held_out_labels_without_leakage(
    spark, larger_sample, tmp_path, job, label, n_folds, fold
):
    docs, labels = (
        pd.read_parquet(f"{larger_sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scores = job(spark, larger_sample).toPandas().sort_values("doc_id")
    assert scores.doc_id.tolist() == sorted(docs.doc_id)
    assert (scores.held_out == is_held_out(scores.doc_id, n_folds, fold)).all()
    assert (scores.predicted == (scores.score >= 0.5)).all()
    holdout = scores[scores.held_out].merge(labels)
    assert (holdout.predicted == holdout[label]).mean() > 0.94
    assert (
        np.greater.outer(
            *[holdout.score[holdout[label] == value].to_numpy() for value in (1, 0)]
        ).mean()
        > 0.9
    )

    labels[label] ^= is_held_out(labels.doc_id, n_folds, fold)
    labels.to_parquet(tmp_path / "labels.parquet")
    docs[::-1].assign(lang="other", source=None).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    assert (
        job(spark, str(tmp_path)).toPandas().sort_values("doc_id").score.tolist()
        == scores.score.tolist()
    )


@pytest.mark.parametrize("train", TRAINERS)
def test_edge_case_scores_depend_only_on_untruncated_text(spark, train):
    # "grumph" is a made-up word that marks the positive class.
    texts = [generate_text(seed, 20) + " grumph" * (seed % 2) for seed in range(200)]
    model = train(
        make_documents(spark, [*texts, None, ""]),
        make_labelled_df(spark, [n % 2 for n in range(200)] + [None, 0]),
    )
    long_text = generate_text(0, 300_000)
    edge_cases = [*EDGE_CASE_TEXTS, long_text, f"{long_text} grumph"]
    scored = model.score(
        make_documents(
            spark, edge_cases * 2, [*range(len(edge_cases)), *[None] * len(edge_cases)]
        )
    ).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == 2 * len(edge_cases)
    assert all(
        0 <= row.score <= 1 and row.score == pytest.approx(scores[row.text])
        for row in scored
    )
    assert (
        scores[None] == scores[""] and scores[f"{long_text} grumph"] > scores[long_text]
    )
    assert model.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("train", TRAINERS)
def test_score_defaults_to_half_without_training_data(spark, train):
    model = train(make_documents(spark, []), make_labelled_df(spark, [1]))
    assert model.score(make_documents(spark, ["any text"])).first().score == 0.5


def test_quality_score_is_softmax_of_mean_embedding(spark, sample):
    model = jobs.quality_model(spark, sample)
    text = "Ab c | c"
    feature_ids = np.concatenate(
        [ids for ids, _ in subword_features(SpanHasher(), [text])]
    )
    assert len(feature_ids) == 4 + 4 + (3 + 3 * 2) + (2 + 3 * 1) + 1
    exp_logits = np.exp(
        model.weights @ model.vectors[feature_ids].mean(axis=0) + model.biases
    )
    assert model.score(make_documents(spark, [text])).first().score == pytest.approx(
        exp_logits[1] / exp_logits.sum(), 1e-3, 1e-12
    )


def test_skip_grams_detect_toxic_word_pair_with_sparse_weights(spark):
    # Synthetic rule: "blue" and "goat" are toxic only when separated by one or two words.
    def make_text(seed, gap):
        return f"{generate_text(seed, 9)} blue {generate_text(-seed, gap)} goat {generate_text(seed + 9000, 9)}"

    gaps = [(1, 7, 2, 9)[seed % 4] for seed in range(700)]
    docs = make_documents(
        spark, [make_text(seed, gap) for seed, gap in enumerate(gaps)]
    )
    model = train_toxicity_model(
        docs, make_labelled_df(spark, [int(gap < 3) for gap in gaps[:600]])
    )
    assert len(model.rows) < 100
    scored = collect_by_id(model.score(docs.where(col("doc_id") >= 600)))
    assert all((row.score > 0.5) == (gaps[id_] < 3) for id_, row in scored.items())


def test_small_all_negative_training_set_predicts_non_toxic(spark):
    model = train_toxicity_model(
        make_documents(spark, [generate_text(seed, 20) for seed in range(3)]),
        make_labelled_df(spark, [0] * 3),
    )
    assert all(
        row.score < 0.5
        for row in model.score(
            make_documents(spark, ["never seen", "", None])
        ).collect()
    )


def test_detects_toxicity_from_term_frequency(spark):
    # Synthetic rule: "grumph" appears once in non-toxic texts and six times in toxic ones.
    def make_text(seed):
        return " grumph ".join(
            generate_text(seed * 10 + part, 4 if seed % 2 else 14)
            for part in range(7 if seed % 2 else 2)
        )

    docs = make_documents(spark, [make_text(seed) for seed in range(400)])
    model = train_toxicity_model(
        docs, make_labelled_df(spark, [seed % 2 for seed in range(300)])
    )
    scored = collect_by_id(model.score(docs.where(col("doc_id") >= 300)))
    assert np.mean([(row.score > 0.5) == id_ % 2 for id_, row in scored.items()]) > 0.95


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "taken"), [(7, 10**6, 7), (100, 45, 4), (100, 10**6, 30)]
)
def test_training_sample_respects_row_and_byte_limits(
    spark, max_rows, max_bytes, taken
):
    def count_rows(batches):
        return {"rows": np.array(sum(map(len, batches)))}

    docs = make_documents(spark, ["ten bytes."] * 60, [*range(30)] * 2)
    assert (
        fit_on_sample(
            docs, make_labelled_df(spark, [1] * 500), count_rows, max_rows, max_bytes
        )["rows"]
        == taken
    )

"""End-to-end tests for the corpus pipeline on sample data with injected synthetic documents."""

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


def test_stages_remove_injected_defects_and_keep_clean_documents(
    spark, larger_sample, tmp_path, library_ids
):
    docs, labels = (
        pd.read_parquet(f"{larger_sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    clean_docs = docs.merge(labels).query(
        "quality == 1 and toxic == 0 and lang == 'en'"
    )
    words = " ".join(clean_docs.text).split()
    rng = np.random.default_rng(0)
    clean_text, duplicate_text, passage, *fillers = (
        " ".join(rng.choice(words, n)) for n in (300, 3000, 51, 200, 200, 200)
    )
    injected = {
        5000: clean_text,
        5001: " | ".join(rng.choice(words, 300)),
        5002: f"{fillers[0]} you stupid worthless idiot, pathetic loser scum",
        5003: duplicate_text,
        5004: duplicate_text,
        5005: f"{duplicate_text} more",
        5006: f"{fillers[1]}\n{passage}",
        5007: f"{passage}\n{fillers[2]}",
    }
    injected_docs = pd.DataFrame(
        {
            "doc_id": injected.keys(),
            "text": injected.values(),
            "n_chars": map(len, injected.values()),
        }
    )
    pd.concat([docs, injected_docs]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    labels.to_parquet(tmp_path / "labels.parquet")

    pieces = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .toPandas()
        .sort_values("start")
    )
    stage_outputs = [
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.dtypes.equals(docs.dtypes) for output in stage_outputs)
    dropped_ids = [set(injected) - set(output.doc_id) for output in stage_outputs]
    assert dropped_ids == [
        {5001},
        {5001, 5002},
        {5001, 5002, 5004, 5005},
        {5001, 5002, 5004, 5005},
    ]
    assert clean_docs.doc_id.isin(stage_outputs[1].doc_id).mean() > 0.98
    texts = stage_outputs[-1].set_index("doc_id").text
    assert texts[[5000, 5003, 5006, 5007]].str.strip().tolist() == [
        clean_text,
        duplicate_text,
        fillers[1],
        fillers[2],
    ]
    assert stage_outputs[-1].n_chars.tolist() == texts.str.len().tolist()
    packed_tokens = {
        id_: np.frombuffer(b"".join(group.ids), "<u4").tolist()
        for id_, group in pieces.groupby("doc_id")
    }
    assert packed_tokens == {
        id_: [*library_ids(text), 2] for id_, text in texts.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample, name, stage):
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, "twice", "twice", "no id"],
        [*range(len(EDGE_CASE_TEXTS)), 50, 50, None],
    )
    result_df = stage(spark, docs, sample)
    rows = result_df.collect()
    if name != "packing":
        assert result_df.dtypes == docs.dtypes
        assert {row.score for row in rows} == {"extra"}
    assert stage(spark, make_documents(spark, []), sample).collect() == []

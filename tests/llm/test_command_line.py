"""Tests for running the corpus jobs from the command line."""

import pandas as pd

from chalkline.cli import main
from chalkline.llm.__main__ import PARSER
from tests.support import read_rows


def test_writes_output_to_directory_named_after_job(spark, sample, tmp_path):
    main(["simhash_duplicates", "--source", sample, "--output", str(tmp_path)], PARSER)
    assert len(pd.read_parquet(tmp_path / "simhash_duplicates")) == len(
        read_rows(sample, "documents")
    )

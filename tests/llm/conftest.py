"""Shared fixtures for the corpus tests. ``TOKENIZER_DIR`` points to the directory of tokenizer files."""

import pytest
from tokenizers import Tokenizer

from chalkline.llm.tables import tokenizer_path


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids

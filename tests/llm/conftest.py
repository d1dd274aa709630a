"""Shared corpus and tokenizer fixtures."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, edge_case_rows


@pytest.fixture
def odd_documents(spark):
    return make_documents_df(spark, edge_case_rows())


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def published_tokenizer():
    """Return a function that loads a vocabulary with the reference `tokenizers` library."""
    return lambda name: Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )

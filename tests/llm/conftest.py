"""Shared tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer

from caudal.llm.encoders import TOKENIZER_DIR_ENV_VAR, load_encoder
from caudal.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def encoder(spark):
    return load_encoder(spark, TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encode():
    """Return a reference function that encodes text to token ids directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

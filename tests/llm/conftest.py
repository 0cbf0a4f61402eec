"""Shared fixtures that load the same tokenizer with this library and with the `tokenizers` library."""

import os

import pytest
from tokenizers import Tokenizer

from cardmart.llm.bpe import Vocabulary
from cardmart.llm.queries import VOCABULARY_FILE, load_production_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_production_vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )

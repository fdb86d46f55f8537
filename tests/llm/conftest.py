import os
from pathlib import Path

import pytest
import tokenizers

from chartstats.llm.bpe import Tokenizer


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def library_tokenizer():
    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    return tokenizers.Tokenizer.from_file(str(path))

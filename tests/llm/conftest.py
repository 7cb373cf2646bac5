import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from orderlake.llm.tokenizing import DEFAULT_FILE, Encoder


@pytest.fixture(scope="session")
def encoder():
    return Encoder()


@pytest.fixture(scope="session")
def tokenizer(encoder):
    """Reference tokenizer with the encoder's vocabulary, loaded directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")

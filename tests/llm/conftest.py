import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_folder):
    """Load the realistic document corpus as a list of dicts."""
    return pq.read_table(f"{corpus_folder}/documents.parquet").to_pylist()

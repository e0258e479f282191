import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) or longer rows."""

    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema).repartition(3)

    return make

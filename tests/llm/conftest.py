import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (id, text) pairs, with columns whose names the operators use inside."""
    def make(rows):
        full = [(i, t, "en", f"s{n % 3}", len(t or ""), n) for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, content long")

    return make

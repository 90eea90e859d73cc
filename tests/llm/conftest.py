import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def odd_texts(spark):
    """Documents made up for the tests: NULL, empty, blank, repeated and long texts, and columns named like results."""
    texts = [None, "", "   \n", "Word", "a b", "a b", "é ñ ü", "x " * 30_000, "same line\nsame line\nother", None]
    rows = [(i, t, "en" if i % 2 else None, 7, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score long, piece string")

"""Small tables for the text operators, with odd rows among them."""

import pytest
from support import spark

__all__ = ["docs_of", "spark"]

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, root string"


@pytest.fixture
def docs_of(spark):
    """Documents from (doc_id, text) pairs; ``root`` clashes with a name used inside an operator."""
    def make(rows, lang="en"):
        return spark.createDataFrame([(i, t, lang, None, len(t or ""), "x") for i, t in rows], SCHEMA)

    return make

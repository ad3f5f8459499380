"""Small frames of documents for the tests of the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs_of(spark):
    """Make a documents frame from (doc_id, text) pairs or from texts numbered from 0."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id long, text string")

    return make

"""Fixtures that provide realistic documents for the text job tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(larger_dir) -> dict[int, str]:
    """Return the larger dataset's document texts, keyed by doc_id."""
    table = pq.read_table(f"{larger_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))

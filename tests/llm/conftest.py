from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tablelab.operators import lookup
from tests.llm.corpora import CLASHING_NAMES, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def documents(sample) -> list[dict]:
    """Return the sample documents as a list of dicts."""
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd(table):
    """Return edge-case documents with extra columns that collide with operator column names."""
    extra_cols = [f"'extra' AS `{name}`" for name in CLASHING_NAMES]
    return table(DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS).selectExpr("*", *extra_cols)


@pytest.fixture(scope="session")
def texts(table):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda values: table("doc_id long, text string", enumerate(values))


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Disable broadcasts so that every lookup uses the large-corpus code path."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from rekindle.session import create_local_df


@pytest.fixture(scope="session")
def docs(spark):
    """Build a documents DataFrame from texts (assigned IDs from 0) or (doc_id, text) pairs."""

    def create_documents_df(*entries):
        rows = [
            entry if isinstance(entry, tuple) else (doc_id, entry)
            for doc_id, entry in enumerate(entries)
        ]
        # The shuffle prevents Spark from evaluating the operator during query planning.
        return create_local_df(spark, rows, "doc_id long, text string").repartition(2)

    return create_documents_df


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

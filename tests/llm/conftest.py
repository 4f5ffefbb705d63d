from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the size limits so that even a small corpus spans many blocks and buckets."""
    monkeypatch.setattr("keyflow.llm.blocks.BLOCK_BYTES", 40_000)
    monkeypatch.setattr("keyflow.llm.blocks.BUCKET_ENTRIES", 3_000)
    monkeypatch.setattr("keyflow.llm.blocks.SMALLEST_TASK_ENTRIES", 1_000)


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> list[str]:
    return pq.read_table(data_dir / "sf0.001" / "documents.parquet")["text"].to_pylist()

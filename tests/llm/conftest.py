"""Fixtures for the corpus operators."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def make_corpus(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes DataFrames, keyed by table name, to a corpus directory."""

    def write_corpus(**tables: DataFrame) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / "corpus" / f"{name}.parquet"))
        return str(tmp_path / "corpus")

    return write_corpus

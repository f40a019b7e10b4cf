"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import made_up


@pytest.fixture(scope="session")
def awkward():
    return made_up.make_edge_case_documents()


@pytest.fixture(scope="session")
def awkward_corpus(awkward, tmp_path_factory):
    labels = [{"doc_id": doc_id, "quality": 1, "toxic": 0} for doc_id in range(100)]
    labels += [
        labels[0],
        {"doc_id": None, "quality": 1, "toxic": 0},
        {"doc_id": 101, "quality": None, "toxic": None},
    ]
    return made_up.write_corpus(tmp_path_factory.mktemp("corpus"), awkward, labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return made_up.write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="session")
def given(medium_tables):
    return pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def cluttered(spark, awkward):
    """Return a few documents with extra columns whose names collide with operator columns or need quoting."""
    extra_columns = (
        F.lit("extra").alias(name)
        for name in (*made_up.CONFLICTING_COLUMN_NAMES, "with.dot", "with space")
    )
    return made_up.frame(spark, awkward[:30]).select("*", *extra_columns)

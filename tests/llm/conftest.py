"""Shared fixtures for building small test corpora."""

import pytest

from riskloom.session import setting
from tests.llm.samples import DOCUMENTS_SCHEMA, add_conflicting_columns


@pytest.fixture(autouse=True, scope="module")
def several_ranges(spark):
    """Keep even tiny DataFrames in multiple partitions to exercise cross-partition logic."""
    with (
        setting(spark, "spark.sql.shuffle.partitions", "3"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@pytest.fixture
def corpus(table):
    """Factory for documents with conflicting extra columns. Rows may omit both lang and source."""

    def create_corpus(rows):
        padded_rows = [
            (*row, "en", "web")[:4] if len(row) == 2 else row for row in rows
        ]
        return add_conflicting_columns(table(padded_rows, DOCUMENTS_SCHEMA))

    return create_corpus

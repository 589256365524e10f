"""Test that jobs which assign IDs or offsets, or write rows, return the same results after executor data loss."""

import pytest

from tests.compare import data_dir
from tests.faults import losing_executor_data
from tests.llm.corpus import sorted_rows
from tickloom.llm import queries


@pytest.mark.parametrize(
    "job",
    [
        queries.packed_pieces,
        queries.token_file_contents,
        queries.chat_perspectives,
        queries.jaccard_components,
    ],
)
def test_results_are_unchanged_after_shuffle_and_cache_loss(spark, job):
    sf_dir = data_dir("sf0.001")
    expected = sorted_rows(job(spark, sf_dir))
    with losing_executor_data(spark):
        assert sorted_rows(job(spark, sf_dir)) == expected != []

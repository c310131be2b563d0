"""Test that operators that iterate, rank or write files from tasks tolerate shuffle output loss."""

import pytest

from cuadre.llm import queries
from tests.comparison import assert_same_rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.language_model_scores,
        queries.archived_pages,
        queries.stored_token_records,
        queries.packed_pieces,
        queries.ranked_documents,
    ],
)
def test_results_are_unchanged_when_shuffle_outputs_are_lost(
    spark, small_sample_dir, request, query
):
    expected = query(spark, small_sample_dir).collect()
    request.getfixturevalue("losing_outputs")
    assert_same_rows(query(spark, small_sample_dir), expected)

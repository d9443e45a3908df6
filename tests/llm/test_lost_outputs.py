"""Test that results are unchanged when shuffle outputs are lost mid-job, as on executor failure."""

import pytest

from gatebook.llm import queries


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.stored_tokens])
def test_positions_are_stable_after_shuffle_output_loss(
    spark, data_root, request, query
):
    data_dir = str(data_root / "sf0.001")
    expected = sorted(query(spark, data_dir).collect())
    for fixture in ("many_partitions", "vanishing_outputs"):
        request.getfixturevalue(fixture)
    assert sorted(query(spark, data_dir).collect()) == expected

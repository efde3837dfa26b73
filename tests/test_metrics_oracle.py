"""Metric queries agree with their reference SQL on the sample tables."""

import pytest
from stockflow.plans import warehouse as w
from tests.compare import assert_same


@pytest.mark.parametrize("root_fixture", ["sf01", "odd_dir"])
@pytest.mark.parametrize("chunk_seconds", [600, 3600, 10**9])
def test_stock_out_spells_match_reference_sql(spark, request, root_fixture, chunk_seconds):
    from stockflow.operators import spells

    root = request.getfixturevalue(root_fixture)
    assert_same(spells.stock_out_spells(w.event_log(spark, root), chunk_seconds), root, spells.STOCK_OUT_SPELLS_SQL)

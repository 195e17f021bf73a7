"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from tests.support import assert_same_rows, run_reference_query
from tillflow.plans import sql

# These queries return one row per record field or per baseline, even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "csv_infer_schema": 30,
    "missing_value_profile": 30,
    "regression_metrics": 2,
}


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(result, data_dir, name):
    assert_same_rows(result, run_reference_query(name, data_dir))


@pytest.mark.parametrize("name", sql.names())
def test_empty_input_returns_expected_columns_and_row_count(result, empty_dir, name):
    assert result.columns == run_reference_query(name, empty_dir).column_names
    assert result.count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

"""Tests that every job handles empty input feeds."""

import pytest

from tests.support import collect_sorted_rows
from tillhouse.jobs import JOBS

# Reports whose row count does not depend on the input data.
FIXED_ROW_COUNTS = {
    "lakehouse_full_build": 37,
    "lakehouse_incremental_run": 18,
    "rebuild_after_failed_write": 57,
    "inventory_summary": 1,
    "contract_rule_report": 73,
    "audit_orphan_references": 10,
    "infer_column_types": 36,
    "calendar_coverage": 4018,
}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("archive", ["empty"])
def test_empty_input_returns_expected_row_count(job, archive, result):
    assert result.num_rows == FIXED_ROW_COUNTS.get(job, 0)


@pytest.mark.parametrize(("job", "archive"), [("inventory_summary", "empty")])
def test_inventory_totals_are_null_for_empty_input(job, archive, result):
    assert collect_sorted_rows(result) == [(0, None, None, None)]

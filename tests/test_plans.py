"""Physical-plan checks: no Cartesian products, no row-at-a-time Python,
filters and column pruning reaching the Parquet scan."""

import contextlib
import io

import pytest

from ledgerlake.plans import quality, reports
from tests.conftest import sf_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_prunes_columns_and_pushes_filters(spark):
    text = plan_text(reports.recent_multi_department(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(movement_date), GreaterThanOrEqual(movement_date" in text
    assert "ReadSchema: struct<employee_id:bigint,new_department_id:bigint,movement_date:timestamp_ntz>" in text

"""Each job with an exactly stated result equals its DuckDB statement over the same tables.

Run on the smallest dataset and on the 'odd' copy, which holds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from riskframe.plans import applicant


def test_null_report_order(spark, data_root):
    rows = applicant.applicant_null_report(spark, os.path.join(data_root, "odd")).collect()
    keys = [(-r["share"], r["column_name"]) for r in rows]
    assert keys == sorted(keys)

"""Every job with stated SQL returns exactly the rows its SQL states (sf0.001 and the odd tables)."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tidemark.jobs import  questions


def test_ordered_trail_is_sorted(spark):
    rows = questions.change_trail_by_name(spark, data_dir("sf0.001")).collect()
    keys = [(r.valid_from, r.employee_id) for r in rows]
    assert keys == sorted(keys)

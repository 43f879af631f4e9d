"""With hot keys split aggressively, results on the real tables still equal the stated SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, rows_of
from tidemark.jobs import marts, questions
from tidemark.jobs.common import raw_log
from tidemark.operators import scd, staging, temporal
from tidemark.operators.timeline import SkewPolicy, hot_keys

SPLIT = SkewPolicy(rows_per_segment=40)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def test_test_account_is_split(spark, base):
    staged = staging.stage_events(raw_log(spark, base))
    hot = hot_keys(staged, ["employee_id"], "event_ts", SPLIT)
    assert hot is not None and 1000 in [r.employee_id for r in hot.collect()]


def test_split_history(spark, base):
    staged = staging.stage_events(raw_log(spark, base))
    assert_same_rows(scd.history(staged, policy=SPLIT), marts.HISTORY_FULL_SQL, base)
    assert_same_rows(
        scd.forward_fill(staged, policy=SPLIT), marts.FORWARD_FILLED_LOG_SQL, base
    )


def test_split_history_with_previous_values(spark, base):
    staged = staging.stage_events(raw_log(spark, base))
    trail = temporal.with_previous(staged, "salary", policy=SPLIT)
    apart = temporal.with_previous(scd.history(staged, policy=None), "salary", policy=None)
    assert trail.columns == apart.columns
    assert rows_of(trail.collect()) == rows_of(apart.collect())


def test_trail_of_a_name_is_read_from_stored_rows(spark, base):
    read = questions.change_trail_by_name(spark, base).inputFiles()
    assert read and not any("employee_events" in file for file in read)

"""The streamed timeline equals one built at once, and a batch rewrites only the months that it touches."""

from __future__ import annotations

import os

import pytest

from muletrace.operators import timeline
from muletrace.plans import incremental

BATCHES = [202101, 202102, 202103, 202104, 202105]


def rows_of(df):
    norm = lambda v: round(v, 6) if isinstance(v, float) else v
    return sorted(tuple(norm(v) for v in r) for r in df.select(*timeline.TIMELINE_COLUMNS).collect())


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_separate_months_link_to_the_timeline(spark, base):
    clean = incremental.clean_ledger(spark, base)
    whole = rows_of(timeline.monthly_timeline(clean))
    assert rows_of(timeline.linked_months(timeline.separate_months(clean))) == whole

"""Test that writes neither lose nor duplicate rows when tasks fail midway and are retried."""

import pytest
from stockcast.queries.common import load_kpis
from stockcast.sources.scratch import materialize
from stockcast.sources.tables import Table
from stockcast.streaming.runner import await_termination
from tests.support import assert_same_rows, fail_first_task_attempt


@pytest.fixture(scope="module")
def kpis(spark, awkward_dir):
    return materialize(load_kpis(spark, awkward_dir).repartition(2))


def test_overwrite_tolerates_task_retries(spark, tmp_path, kpis):
    table = Table(spark, f"{tmp_path}/t", ["tier"])
    table.overwrite(fail_first_task_attempt(kpis))
    assert_same_rows(table.read(), kpis)

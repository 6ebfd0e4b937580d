"""Each job that SQL can state matches its DuckDB statement exactly."""

from __future__ import annotations

import pytest

from loadlens import oracle
from loadlens.plans import jobs
from tests.oracle import assert_same

STATEMENTS = oracle.available()


@pytest.mark.parametrize("name", STATEMENTS)
def test_tiny_tables(spark, tiny_dir, name):
    assert_same(getattr(jobs, name)(spark, tiny_dir), tiny_dir, oracle.statement(name))


@pytest.mark.parametrize("name", STATEMENTS)
def test_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, oracle.statement(name))

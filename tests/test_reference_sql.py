"""Each deterministic job equals its DuckDB statement on the shared tables."""

import os

import pytest

from fleetlens.plans import jobs, operations
from fleetlens.plans.reference_sql import OPERATIONS_SQL, REFERENCE_SQL
from tests.compare import duckdb_result, mismatches


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("folder", _folders(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_sql(spark, name, folder):
    result = getattr(jobs, name)(spark, folder).toPandas()
    expected = duckdb_result(folder, REFERENCE_SQL[name])
    assert mismatches(result, expected) == []


@pytest.mark.parametrize("folder", _folders(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("name", sorted(OPERATIONS_SQL))
def test_operations_match_sql(spark, name, folder):
    result = getattr(operations, name)(spark, folder).toPandas()
    assert mismatches(result, duckdb_result(folder, OPERATIONS_SQL[name])) == []

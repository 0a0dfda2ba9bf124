"""Every query with reference SQL matches DuckDB on the small and the irregular samples."""

import pytest

from papergraph.operators.reference_sql import REFERENCE_SQL
from papergraph.plans import catalog
from tests.compare import assert_same, data_dir, duck

SAMPLES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def cons():
    return {s: duck(data_dir(s)) for s in SAMPLES}


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, cons, sample, name):
    df = getattr(catalog, name)(spark, data_dir(sample))
    assert_same(df, cons[sample], REFERENCE_SQL[name])

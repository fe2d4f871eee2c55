"""Each job with a DuckDB statement of the same result must return exactly its rows,
on the small landed tables and on the copy with nulls, repeated rows and keys."""

import os

import pytest

from ringlake.plans import features, features_sql
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no landed tables in {path}")
    return path


def test_vital_deviations_match_statement(spark, folder):
    # means of values with three decimals often end in a 5 at the seventh digit, so more digits count
    assert_same(features.vital_deviations(spark, folder), duck(folder), features_sql.VITAL_DEVIATIONS_SQL, digits=10)

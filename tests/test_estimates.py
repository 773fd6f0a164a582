"""Approximate jobs stay within their stated error of the exact figures."""

from __future__ import annotations

import pytest
from folderflow.plans.publish import APPROX_DISTINCT_CONTENT_EXACT_SQL, approx_distinct_content
from helpers import duckdb_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_checksums_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    exact = {row[0]: row for row in duckdb_rows(APPROX_DISTINCT_CONTENT_EXACT_SQL, folder)}
    got = {r.profile: r for r in approx_distinct_content(spark, folder).collect()}
    assert set(got) == set(exact)
    for profile, r in got.items():
        assert r.n_rows == exact[profile][2]
        assert abs(r.distinct_sha256 - exact[profile][1]) <= 0.05 * exact[profile][1]

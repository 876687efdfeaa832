"""Every job against its expected-result SQL, on the tiny table set and on the odd one.

The odd set holds NULLs, repeated rows and repeated keys everywhere.
"""

from __future__ import annotations

import pytest

from shelfmark.plans import catalog
from shelfmark.plans.expected_sql import BY_QUERY
from tests.compare import assert_same_rows


def job(name):
    return getattr(catalog, f"{name}_job", None) or getattr(catalog, name)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_expected_on_tiny(spark, tiny_dir, name):
    assert_same_rows(job(name)(spark, tiny_dir), tiny_dir, BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_expected_on_odd(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir), odd_dir, BY_QUERY[name])

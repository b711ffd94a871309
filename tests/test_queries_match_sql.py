"""Every named query that plain SQL can state is compared with its statement, run in DuckDB over the
same Parquet files, on the smallest scale and on the tables with odd rows."""

import pytest

from chronoseq.plans import episode_queries, lookback_queries
from oracle import assert_same


def _pairs():
    out = []
    for mod in (episode_queries, lookback_queries):
        for name in dir(mod):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if callable(getattr(mod, name)) and not name.startswith("_") and isinstance(sql, str):
                out.append(pytest.param(getattr(mod, name), sql, id=name))
    return out


PAIRS = _pairs()


def test_there_are_statements():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_on_odd_rows(spark, odd, query, sql):
    # No lab component there has numbers only, so lab bins and moments are empty.
    assert_same(query(spark, odd), odd, sql, may_be_empty=query.__name__.startswith("lab_"))


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_on_smallest_scale(spark, sf0001, query, sql):
    assert_same(query(spark, sf0001), sf0001, sql)

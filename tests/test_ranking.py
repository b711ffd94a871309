"""Exact ranks, tiles and gap-free ids against brute force, including the split-group path."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chronoseq.operators.joins import asof_bin_lookup
from chronoseq.operators.ranking import dense_ids, exact_rank, find_id_gaps, key_ids, quantile_tiles
from chronoseq.operators.sequences import dense_sequences, monthly_sequences, period_token_bags


def _ntile(n: int, k: int) -> list[int]:
    """Brute-force ntile: the first n % k tiles get one row more."""
    q, m = divmod(n, k)
    out = []
    for t in range(1, k + 1):
        out += [t] * (q + (1 if t <= m else 0))
    return out[:n]


@pytest.fixture(params=["false", "true"])
def ranges(spark, request):
    """Both many small ranges and ranges merged to fit."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param)
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(5)
    rows = []
    # One group holds most rows and many ties; NULL values and a one-row group are included.
    for i in range(900):
        v = rnd.choice([1, 1, 1, 2, 3, None])
        rows.append(("hot", None if v is None else float(v), i))
    for i in range(40):
        rows.append(("cold", float(rnd.randint(0, 9)), i))
    rows.append(("single", 7.0, 0))
    rows += [(None, float(i % 4), i) for i in range(100)]
    return spark.createDataFrame(rows, "g string, v double, t int")


def test_exact_rank_matches_sorted_position(skewed, ranges):
    got = exact_rank(skewed, ["g"], ["v", "t"], nulls_last={"v"}).toPandas()
    assert len(got) == skewed.count() and got.g.isna().sum() == 100
    for g, part in got.groupby("g", dropna=False):
        part = part.assign(_null=part.v.isna()).sort_values(["_null", "v", "t"])
        assert list(part["_rank"]) == list(range(1, len(part) + 1)), g
        assert set(part["_size"]) == {len(part)}


@pytest.mark.parametrize("k", [1, 3, 10, 2000])
def test_quantile_tiles_equal_brute_force_ntile(skewed, ranges, k):
    got = quantile_tiles(skewed, ["g"], "v", k, ["t"]).toPandas()
    for g, part in got.groupby("g", dropna=False):
        part = part.assign(_null=part.v.isna()).sort_values(["_null", "v", "t"])
        assert list(part["tile"]) == _ntile(len(part), k), g


def test_tiles_do_not_depend_on_how_values_are_looked_up(skewed, ranges):
    tiles = [sorted(map(str, quantile_tiles(skewed, ["g"], "v", 10, ["t"], lookup_values=n).collect())) for n in (0, 10 ** 6)]
    assert tiles[0] == tiles[1] and len(tiles[0]) == skewed.count()


def test_tile_count_may_differ_per_group(spark):
    df = spark.createDataFrame([("a", float(i), i, 4) for i in range(10)] + [("b", float(i), i, 3) for i in range(7)],
                               "g string, v double, t int, k int")
    got = quantile_tiles(df, ["g"], "v", "k", ["t"]).orderBy("g", "v").toPandas()
    assert list(got[got.g == "a"].tile) == _ntile(10, 4)
    assert list(got[got.g == "b"].tile) == _ntile(7, 3)


def test_dense_ids_have_no_gaps_with_split_ranges(spark, ranges):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    got = dense_ids(df, ["a", "b"])
    pdf = got.toPandas().sort_values(["a", "b"])
    assert list(pdf["id"]) == list(range(1, 1001))
    assert find_id_gaps(got).count() == 0


def test_key_ids_number_wide_rows_by_their_keys(spark, ranges):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("k"), F.array_repeat("id", 50).alias("wide"))
    got = key_ids(df, ["k"])
    assert [r.idx for r in got.orderBy("k").collect()] == list(range(1, 501))
    assert got.where(F.col("wide")[0] * 7 % 500 != F.col("k")).count() == 0


def test_find_id_gaps_reports_missing_ids(spark):
    df = spark.createDataFrame(pd.DataFrame({"id": [1, 2, 4, 5, 9]}))
    assert sorted(r.id for r in find_id_gaps(df).collect()) == [4, 9]


def test_bin_lookup_compares_inside_the_join(spark):
    """The highest tile of equal lower bounds wins; values below every bin and NULLs drop out."""
    bins = spark.createDataFrame([("a", 1.0, 1), ("a", 1.0, 2), ("a", 5.0, 3), ("b", 0.0, 1)], "code string, lo double, t int")
    rows = spark.createDataFrame([("a", 0.5), ("a", 1.0), ("a", 4.9), ("a", 5.0), ("a", float("nan")), ("b", None), ("b", 9.0), ("c", 1.0)],
                                 "code string, v double")
    hit = asof_bin_lookup(rows, bins, keys=["code"], value="v", lower="lo", tile="t", out_col="t")
    assert sorted((r.code, str(r.v), r.t) for r in hit.collect()) == [
        ("a", "1.0", 2), ("a", "4.9", 2), ("a", "5.0", 3), ("a", "nan", 3), ("b", "9.0", 1)]
    assert "lambda" not in hit._jdf.queryExecution().executedPlan().toString()  # no function call per row and bin


def test_monthly_sequences_gather_each_entity_once(spark):
    rows = [("p", 3, 2, 0.5), ("p", 1, 7, 1.0), ("p", 1, 2, 1.0), ("p", 1, 2, -1.0), ("p", 9, 4, 1.0), ("q", 2, 1, 1.0)]
    tokens = spark.createDataFrame(rows, "k string, month int, id int, value double")
    out = monthly_sequences(tokens, ["k"], month="month", token="id", value="value", n=4)
    assert {r.k: (r.dynamic_data, r.dynamic_values, r.months) for r in out.collect()} == {
        "p": ([[2, 2, 7], [], [2], []], [[-1.0, 1.0, 1.0], [], [0.5], []], [1, 2, 3, 4]),
        "q": ([[], [1], [], []], [[], [1.0], [], []], [1, 2, 3, 4])}
    bags = period_token_bags(tokens, ["k", "month"], token="id", value="value")
    old = dense_sequences(bags, ["k"], month="month", ids="ids", values="values", n=4)
    shuffles = lambda df: df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert old.select(*out.columns).exceptAll(out).isEmpty() and shuffles(out) == 1 < shuffles(old)

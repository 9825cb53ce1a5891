"""Percentiles of columns with few and with many distinct values."""

import numpy as np
import pytest

from cohortwise.operators import selection, summarize
from cohortwise.operators.selection import percentiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("most_values", [200, 10**6])
def test_percentiles_match_numpy(spark, most_values):
    """Skewed values that all differ, many equal ones, two values, one, and none."""
    rng = np.random.default_rng(8)
    groups = {"wide": np.exp(rng.normal(size=20_000) * 20), "ties": np.append(np.zeros(900), rng.normal(size=1000)), "two": [1.0, 2.0], "one": [5.0], None: rng.normal(size=500)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r["g"]: (r["n"], r["q"]) for r in percentiles(df, "v", PROBS, ["g"], most_values).collect()}
    assert got.pop("none") == (0, None) and got.keys() == groups.keys()
    for g, (n, q) in got.items():
        assert n == len(groups[g]) and np.allclose(q, np.quantile(groups[g], PROBS), rtol=1e-9), g
    (one,) = percentiles(df, "v", [0.5], most_values=most_values).collect()
    assert np.isclose(one["q"][0], np.median([v for _, v in rows if v is not None]), rtol=1e-9)


def test_summaries_use_the_search(spark, monkeypatch):
    monkeypatch.setattr(selection.percentiles, "__defaults__", ((), 50))
    values = np.random.default_rng(1).normal(size=3000)
    df = spark.createDataFrame([(i % 2, float(v)) for i, v in enumerate(values)], "g int, x double")
    for r in summarize.describe_by(df, ["x"], ["g"]).collect():
        own = values[r["g"] :: 2]
        assert r["count"] == 1500 and np.allclose([r["q25"], r["q50"], r["q75"], r["max"]], np.quantile(own, [0.25, 0.5, 0.75, 1]))


def test_no_rows(spark):
    none = spark.createDataFrame([], "g int, x double")
    assert percentiles(none, "x", [0.5], ["g"]).collect() == []
    assert [tuple(r) for r in percentiles(none, "x", [0.5]).collect()] == [(0, None)]

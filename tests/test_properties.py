"""Properties on made-up inputs: histogram and confusion counts add up, quantiles interpolate."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tabflow.operators import profile


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-5, 40), min_size=1, max_size=80))
def test_histogram_counts_sum_to_values(spark, values):
    wv = spark.createDataFrame([("c", float(v)) for v in values], "column_name string, x double") \
        .groupBy("column_name", "x").count().withColumnRenamed("count", "w")
    bins = profile.histogram(wv).orderBy("bin").collect()
    assert sum(b["count"] for b in bins) == len(values)
    assert bins[0].lower <= min(values) and bins[-1].upper >= max(values)
    # a constant column gets one bin of width one around its value
    if len(set(values)) == 1:
        assert len(bins) == 1 and bins[0].upper - bins[0].lower == 1.0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-100, 100, allow_nan=False), min_size=1, max_size=60))
def test_weighted_quantiles_match_numpy(spark, values):
    wv = spark.createDataFrame([("c", float(v)) for v in values], "column_name string, x double") \
        .groupBy("column_name", "x").count().withColumnRenamed("count", "w")
    q = profile.weighted_quantiles(wv, ["column_name"], {"q25": 0.25, "q50": 0.5, "q75": 0.75}).first()
    want = np.quantile(np.array(values), [0.25, 0.5, 0.75])
    assert np.allclose([q.q25, q.q50, q.q75], want, atol=1e-9)

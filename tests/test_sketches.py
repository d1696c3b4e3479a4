from collections import Counter

import numpy as np

from tallyframe.operators import sketches


def test_heavy_hitters_guarantees(spark):
    rng = np.random.default_rng(5)
    keys = rng.zipf(1.3, 60000) % 5000
    keys = np.concatenate([keys, np.full(20000, 123456)])
    rng.shuffle(keys)
    df = spark.createDataFrame([(str(int(k)),) for k in keys], "k string").repartition(7)
    true = Counter(str(int(k)) for k in keys)
    n = len(keys)
    got = {r.key: r.estimate for r in sketches.heavy_hitters(df, "k", share=0.005, k=400).collect()}
    err = n / 401
    for key, c in true.items():
        if c >= 0.005 * n:
            assert key in got
    for key, est in got.items():
        assert abs(est - true[key]) <= err
        assert true[key] >= 0.005 * n - 2 * err


def test_approx_distinct_within_two_percent(spark):
    df = spark.range(0, 30000).selectExpr("cast(id % 20011 as string) as k")
    est = sketches.approx_distinct(df, "k").first()[0]
    assert abs(est - 20011) <= 0.02 * 20011
    assert sketches.approx_distinct(df.limit(0), "k").first()[0] == 0

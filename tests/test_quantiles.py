"""Radix selection of ranks against sorted values."""

import math
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.operators.quantiles import interpolated_percentiles, ordered_bits, values_at_ranks


def test_ordered_bits_are_those_of_the_number(spark):
    rng = random.Random(1)
    values = [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(5000)]
    values += [s * f(2.0 ** e) for e in range(-1074, 1024) for s in (1, -1) for f in (float, lambda x: math.nextafter(x, 0))]
    values += [0.0, -0.0, math.inf, -math.inf]
    df = spark.createDataFrame([(v,) for v in values if v == v], "v DOUBLE")
    for r in df.select("v", ordered_bits(F.col("v")).alias("bits")).collect():
        assert r["bits"] == struct.unpack("q", struct.pack("d", abs(r["v"])))[0] * (-1 if r["v"] < 0 else 1)
    assert spark.range(1).select(ordered_bits(F.lit(math.nan))).first()[0] == (1 << 63) - 1


def test_every_rank_with_ties_and_near_values(spark):
    rng = random.Random(2)
    data = {"near": [1 + k * 2.0 ** -52 for k in range(300)], "tied": [rng.choice([-3.0, 0.0, 7.5]) for _ in range(300)],
            "mixed": [rng.gauss(0, 1) * 10 ** rng.randint(-6, 9) for _ in range(299)], "one": [4.0]}
    df = spark.createDataFrame([(m, v) for m, vs in data.items() for v in vs], "measure STRING, v DOUBLE")
    counts, found = values_at_ranks(df, lambda n: range(-1, n + 1))
    assert counts == {m: len(vs) for m, vs in data.items()}
    assert {m: [at[r] for r in sorted(at)] for m, at in found.items()} == {m: sorted(vs) for m, vs in data.items()}
    assert values_at_ranks(df.limit(0), lambda n: [0]) == ({}, {})


def test_percentiles_are_interpolated(spark):
    found = np.random.default_rng(3).normal(size=500)
    values = spark.createDataFrame([("a", float(v)) for v in found], "measure STRING, v DOUBLE")
    got = interpolated_percentiles(values, [0.0, 0.01, 0.5, 1.0])["a"]
    assert list(got.values()) == pytest.approx(list(np.quantile(found, [0.0, 0.01, 0.5, 1.0])))

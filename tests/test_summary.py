"""Quartiles of many values, against a plain sort."""

from __future__ import annotations

import math

from weftgraph.operators.summary import describe_exact


def test_exact_quartiles_do_not_number_every_value(spark):
    values = [float(k * k % 10007) for k in range(40_000)] + [3.0] * 15_000
    table = spark.createDataFrame([(v,) for v in values], "v double")
    described = describe_exact(table, ["v"], accuracy=100)
    assert "row_number" not in described._jdf.queryExecution().optimizedPlan().toString()
    ordered, got = sorted(values), described.first()
    assert (got.q1, got.median, got.q3) == tuple(ordered[math.ceil(q * len(values)) - 1] for q in (0.25, 0.5, 0.75))

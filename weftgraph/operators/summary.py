"""Descriptive statistics of numeric columns, one typed row per column.

``DataFrame.summary()`` returns strings and approximate quartiles; these
functions return doubles, with exact or bounded-error quartiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.session import written

STAT_COLUMNS = ["column", "n", "mean", "stddev", "min", "q1", "median", "q3", "max"]
QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stack the columns into ``column, value`` rows, nulls dropped."""
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]
    # One pass over the input, whatever it cost to build.
    return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where(F.col("value").isNotNull())


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def describe_exact(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of each column.

    A quartile q is the smallest value with at least q*n values at or below
    it.  Approximate percentiles just below and above each quartile enclose it,
    so only the values between the two, a few in ``accuracy``, are told apart and
    put in order; all others are merely counted.
    """
    long = _long(written(df.select(*columns), None, "described"), columns)
    # Twice the error of the approximation on either side.
    ends = [q + side * 2 / accuracy for _, q in QUARTILES for side in (-1, 1)]
    near = long.groupBy("column").agg(F.min("value").alias("least"), F.percentile_approx("value", ends, accuracy).alias("ends"))
    moments = _moments(long)
    value, ends_at = F.col("value"), [F.col("ends")[i] for i in range(len(ends))]
    brackets = list(zip(ends_at[::2], ends_at[1::2]))
    enclosed = reduce(Column.__or__, [value.between(low, high) for low, high in brackets])
    # Other values count with the end of the bracket below them, where the quartile has been reached.
    below = F.greatest("least", *[F.when(high < value, high) for _, high in brackets])
    # One row per summarised column: a proven bound, so it is broadcast.
    counted = long.join(F.broadcast(near), "column").groupBy("column", F.when(enclosed, value).otherwise(below).alias("value")).agg(F.count(F.lit(1)).alias("k"))
    reached = counted.select("column", "value", F.sum("k").over(Window.partitionBy("column").orderBy("value")).alias("rank"))
    picks = [F.min(F.when(F.col("rank") >= F.greatest(F.ceil(F.col("n") * F.lit(q)), F.lit(1)), value)).alias(name) for name, q in QUARTILES]
    quartiles = reached.join(F.broadcast(moments.select("column", "n")), "column").groupBy("column").agg(*picks)
    return moments.join(quartiles, "column").select(*STAT_COLUMNS)


def describe_approx(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """As :func:`describe_exact`, but quartiles from ``percentile_approx``.

    Each quartile is a value of the column whose rank is within
    ``n / accuracy`` of the exact one; one pass, bounded memory per task.
    """
    long = _long(df, columns)
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", [q for _, q in QUARTILES], accuracy).alias("qs"),
    )
    return stats.select(
        "column",
        "n",
        "mean",
        "stddev",
        "min",
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"),
        "max",
    )

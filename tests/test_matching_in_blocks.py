"""Topics and papers matched block by block, on small made-up tables."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.operators import similarity


def made_up_topics(spark, topics: int, periods: int = 2) -> tuple[list[tuple], DataFrame]:
    chosen = random.Random(5)
    rows = [(f"200{t % periods}", f"{w}", t, chosen.random()) for t in range(topics) for w in chosen.sample(range(12), 4)]
    return rows, spark.createDataFrame(rows, "period string, term_id string, topic_id long, weight double")


def test_matched_terms_of_topics_stay_in_their_task(spark):
    rows, terms = made_up_topics(spark, 9)
    sums = similarity.pair_sums(terms, similarity.numbered_topics(terms), ["cosine_full"], split_rows=2)
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    vectors = {t: {w: x for _, w, topic, x in rows if topic == t} for t in range(9)}
    dots = {(a, b): sum(vectors[a][w] * vectors[b][w] for w in vectors[a].keys() & vectors[b].keys()) for a in vectors for b in vectors}
    got = sums.collect()
    assert {(r.a_no, r.b_no): round(r.dot, 12) for r in got} == {k: round(v, 12) for k, v in dots.items() if v} and len(got) == len({(r.a_no, r.b_no) for r in got})


@pytest.mark.parametrize("measure, lists", [("cosine", "n:array<bigint>,w:array<double>,w2:array<double>")])
def test_cells_of_a_term_travel_as_the_lists_that_a_measure_needs(spark, measure, lists):
    _, terms = made_up_topics(spark, 9)
    plan = similarity.pair_sums(terms, similarity.numbered_topics(terms), [measure])._jdf.queryExecution().executedPlan().toString()
    assert f"struct<own:int,no:array<int>,{lists}>" in plan and "term" not in plan


def test_cells_without_a_partner_stay_behind(spark):
    terms = spark.createDataFrame([("2001", f"{t}", t, 1.0) for t in range(6)], "period string, term_id string, topic_id long, weight double")
    cells = similarity.topic_cells(terms).select(F.col("topic_id").alias("no"), "term_id", "w")
    matched = similarity._matched_topics(similarity._cells_by_term(cells, 6, 3, ["w"]), 3, ["w"])
    assert sorted((r.block, r.a_no, r.b_no) for r in matched.collect()) == [(0, 0, 0), (0, 1, 1), (2, 2, 2), (2, 3, 3), (5, 4, 4), (5, 5, 5)]

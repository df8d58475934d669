"""Topic similarity and evolution on a small hand-worked set of topics.

Seven topics over years 2000 to 2004; topic 3 follows a gap year and so
has no predecessor.  Expected values were worked out by hand.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from weftgraph.operators import evolution, similarity
from weftgraph.operators.summary import describe_approx, describe_exact

ROWS = [
    # (topic_id, period, term, weight)
    (0, "2000", "x", 3.0), (0, "2000", "y", 4.0),
    (0, "2001", "x", 3.0), (0, "2001", "y", 4.0), (0, "2001", "w", 12.0),
    (0, "2002", "w", 1.0),
    (0, "2004", "x", 1.0),
    (1, "2000", "z", 2.0),
    (1, "2001", "y", 1.0), (1, "2001", "z", 1.0),
    (1, "2002", "z", 5.0),
]


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame(
        [(p, t, tid, w) for tid, p, t, w in ROWS],
        "period string, term_id string, topic_id bigint, weight double",
    )


def pairs(df, col):
    return {
        (r.topic_id, r.period, r.topic_id2, r.period2): None if r[col] is None else round(r[col], 6)
        for r in df.collect()
    }


def test_matrix_has_rows_only_for_pairs_sharing_a_term(terms):
    m = similarity.similarity_matrix(terms, ["cosine"])
    assert m.count() == 25


def test_next_year_measures(terms):
    m = pairs(similarity.similarity_matrix(terms, ["cosine"], period_gap=1), "cosine")
    full = pairs(similarity.similarity_matrix(terms, ["cosine_full"], period_gap=1), "cosine_full")
    bh = pairs(similarity.similarity_matrix(terms, ["bhattacharyya"], period_gap=1), "bhattacharyya")
    kl = pairs(similarity.similarity_matrix(terms, ["kl"], period_gap=1), "kl")
    expected = {
        (0, "2000", 0, "2001"): (1.0, 0.384615, 0.606977, 0.0),
        (0, "2000", 1, "2001"): (1.0, 0.565685, 0.534522, 5.545177),
        (1, "2000", 1, "2001"): (1.0, 0.707107, 0.707107, 1.386294),
        (0, "2001", 0, "2002"): (1.0, 0.923077, 0.794719, 29.81888),
        (1, "2001", 1, "2002"): (1.0, 0.707107, 0.707107, -1.609438),
    }
    assert set(m) == set(expected)
    for key, (c, cf, b, k) in expected.items():
        assert (m[key], full[key], bh[key], kl[key]) == (c, cf, b, k)


def test_shared_term_cosine_below_one(spark):
    df = spark.createDataFrame(
        [("2000", "x", 0, 3.0), ("2000", "y", 0, 4.0), ("2001", "x", 1, 4.0), ("2001", "y", 1, 3.0)],
        "period string, term_id string, topic_id bigint, weight double",
    )
    m = pairs(similarity.similarity_matrix(df, ["cosine"]), "cosine")
    assert m[(0, "2000", 1, "2001")] == 0.96


def test_similar_pairs_threshold(terms):
    m = similarity.similarity_matrix(terms, ["bhattacharyya"])
    assert m.where(F.round("bhattacharyya", 9) >= 0.9).count() == 9


def test_repeated_rows_multiply(spark):
    df = spark.createDataFrame(
        [("2000", "x", 0, 1.0), ("2000", "x", 0, 1.0), ("2001", "x", 1, 2.0)],
        "period string, term_id string, topic_id bigint, weight double",
    )
    shared = similarity.shared_terms(df)
    assert shared.where((F.col("topic_id") == 0) & (F.col("topic_id2") == 0)).count() == 4
    m = pairs(similarity.similarity_matrix(df, ["cosine", "kl"]), "kl")
    # Four matched pairs of 1 * ln(1/1) on the diagonal; two of 1 * ln(1/2).
    assert m[(0, "2000", 0, "2000")] == 0.0
    assert m[(0, "2000", 1, "2001")] == round(2 * -0.6931471805599453, 6)


def test_zero_weights_give_null(spark):
    df = spark.createDataFrame(
        [("2000", "x", 0, 0.0), ("2001", "x", 1, 2.0)],
        "period string, term_id string, topic_id bigint, weight double",
    )
    m = similarity.similarity_matrix(df, ["cosine", "bhattacharyya", "kl"])
    row = m.where((F.col("topic_id") == 0) & (F.col("topic_id2") == 1)).first()
    assert row.cosine is None and row.bhattacharyya is None and row.kl is None


def test_successors_ids_and_families(terms):
    succ = evolution.best_successors(terms, "bhattacharyya")
    got = {(r.topic_id, r.period): (r.topic_id2, r.period2) for r in succ.collect()}
    assert got == {
        (0, "2000"): (0, "2001"),
        (0, "2001"): (0, "2002"),
        (1, "2000"): (1, "2001"),
        (1, "2001"): (1, "2002"),
    }
    ids = {(r.topic_id, r.period): r.id for r in evolution.topic_ids(terms).collect()}
    assert ids == {
        (0, "2000"): 0, (0, "2001"): 1, (0, "2002"): 2, (0, "2004"): 3,
        (1, "2000"): 4, (1, "2001"): 5, (1, "2002"): 6,
    }
    edges = evolution.evolution_edges(succ, evolution.topic_ids(terms))
    labels = {r.id: r.component for r in evolution.topic_families(edges).collect()}
    assert labels == {0: 0, 1: 0, 2: 0, 4: 4, 5: 4, 6: 4}


def test_cosine_successor_breaks_ties_by_smaller_topic(terms):
    succ = evolution.best_successors(terms, "cosine")
    got = {(r.topic_id, r.period): (r.topic_id2, r.period2) for r in succ.collect()}
    assert got[(0, "2000")] == (0, "2001")


def test_periods_without_a_year_get_no_successor(spark):
    df = spark.createDataFrame(
        [("2011.0", "x", 0, 1.0), ("2012", "x", 1, 1.0), (" 2011", "x", 2, 1.0)],
        "period string, term_id string, topic_id bigint, weight double",
    )
    assert evolution.best_successors(df).count() == 0


def test_probabilities_sum_to_one(terms):
    p = similarity.normalize(terms).groupBy("topic_id", "period").agg(F.sum("p").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-12 for r in p.collect())


def test_summary_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 4, 2, 3, 6, 7, 8]], "v double")
    exact = describe_exact(df, ["v"]).first()
    assert (exact.n, exact.min, exact.q1, exact.median, exact.q3, exact.max) == (8, 1, 2, 4, 6, 8)
    assert exact.mean == 4.5
    approx = describe_approx(df, ["v"]).first()
    assert approx.median in (4.0, 5.0)


def test_salting_hot_terms_keeps_every_pair(terms):
    plain = similarity.similarity_matrix(terms, ["cosine", "bhattacharyya", "kl"])
    salted = similarity.similarity_matrix(terms, ["cosine", "bhattacharyya", "kl"], split_rows=1)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))
    a = similarity.shared_terms(terms)
    b = similarity.shared_terms(terms, split_rows=1)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    gap = similarity.similarity_matrix(terms, ["bhattacharyya"], period_gap=1, split_rows=1)
    assert gap.count() == 5


def test_summary_splits_repeated_values(spark):
    df = spark.createDataFrame([(1.0,)] * 50 + [(2.0,)] * 30 + [(3.0,)] * 20, "v double")
    exact = describe_exact(df, ["v"]).first()
    assert (exact.q1, exact.median, exact.q3) == (1.0, 1.0, 2.0)


def test_a_hot_term_is_dealt_to_blocks_of_bounded_size(spark):
    cells = spark.range(400).select(F.lit("w").alias("term"), "id")
    others = cells.select(F.col("term").alias("term2"), F.col("id").alias("id2"))
    left, right = similarity.term_blocks(cells, others, "term", "term2", split_rows=40)
    for side, own, other in ((left, "_a_part", "_in_b_part"), (right, "_b_part", "_in_a_part")):
        sizes = [r["count"] for r in side.groupBy(own, other).count().collect()]
        assert len(sizes) == 100 and max(sizes) < 80
    assert similarity.salted_term_join(cells, others, "term", "term2", split_rows=40).distinct().count() == 400 * 400

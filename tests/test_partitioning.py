"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from weftgraph.plans import links, social, topics

QUERIES = [links.pagerank_9, links.hits_scores, topics.topic_successor_cosine, topics.topic_components, social.graph_neighbor_mean]


def rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_with_other_partition_counts(spark, sf0001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rounded(query(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        eleven = rounded(query(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == eleven

"""Topic evolution: each topic's best successor in the next year, dense
topic ids, the successor graph and its families (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.functions.numeric import order_key
from weftgraph.functions.time import four_digit_year
from weftgraph.operators.components import connected_components
from weftgraph.operators.ordering import dense_number
from weftgraph.operators.similarity import PAIR, TOPIC, similarity_matrix
from weftgraph.session import cut_lineage


def best_successors(
    topic_terms: DataFrame, measure: str = "bhattacharyya", period_gap: int = 1
) -> DataFrame:
    """For each topic, the topic ``period_gap`` years later most similar to it.

    Candidates share a term with the topic; gaps between years are not
    bridged.  The winner has the highest similarity rounded to 9 places,
    ties going to the smaller ``topic_id2``; its similarity is reported
    unrounded.  One aggregation picks it, with no join back on a floating
    point maximum.
    """
    matrix = similarity_matrix(topic_terms, [measure], period_gap=period_gap)
    best = (
        matrix.where(F.col(measure).isNotNull())
        .groupBy(*TOPIC)
        .agg(
            F.min_by(
                F.struct("topic_id2", "period2", F.col(measure).alias("similarity")),
                F.struct((-order_key(measure)).alias("k"), F.col("topic_id2")),
            ).alias("best")
        )
    )
    return best.select(*TOPIC, "best.topic_id2", "best.period2", "best.similarity")


def evolution_patterns(topic_terms: DataFrame) -> DataFrame:
    """``topic_id, period, merged_from, split_into, continued_in`` of every topic with a year.

    ``merged_from`` counts the topics of the year before whose best successor the
    topic is, and ``split_into`` those of the next year whose best predecessor it
    is: 0 marks a topic that appears or ends, 2 or more a merger or a split.
    ``continued_in`` is the next year's topic with which it is best in both
    directions, if any.  Best pairs are chosen as in :func:`best_successors`.
    """
    matrix = similarity_matrix(topic_terms, ["bhattacharyya"], period_gap=1).where("bhattacharyya is not null")
    similar = cut_lineage(matrix.select(*PAIR, (-order_key("bhattacharyya")).alias("k")))
    onward = similar.groupBy(*TOPIC).agg(F.min_by(F.struct("topic_id2", "period2"), F.struct("k", "topic_id2")).alias("best"))
    onward = onward.select(*TOPIC, "best.topic_id2", "best.period2")
    back = similar.groupBy("topic_id2", "period2").agg(F.min_by(F.struct(*TOPIC), F.struct("k", "topic_id")).alias("best"))
    back = back.select("best.topic_id", "best.period", "topic_id2", "period2")

    def counted(topics: DataFrame, merged: int = 0, split: int = 0, into: str = "null") -> DataFrame:
        return topics.selectExpr(*TOPIC, f"{merged} AS merged", f"{split} AS split", f"CAST({into} AS bigint) AS into")

    found = (
        counted(topic_list(topic_terms).where(four_digit_year("period").isNotNull()))
        .unionByName(counted(onward.selectExpr("topic_id2 AS topic_id", "period2 AS period"), merged=1))
        .unionByName(counted(back, split=1))
        .unionByName(counted(onward.intersect(back), into="topic_id2"))
    )
    return found.groupBy(*TOPIC).agg(
        F.sum("merged").alias("merged_from"), F.sum("split").alias("split_into"), F.max("into").alias("continued_in")
    )


def patterns_by_year(patterns: DataFrame) -> DataFrame:
    """How many topics of each year continue, merge, split, appear and end."""
    return patterns.groupBy("period").agg(
        F.count(F.lit(1)).alias("topics"),
        F.count("continued_in").alias("continue"),
        F.count_if(F.col("merged_from") >= 2).alias("merge"),
        F.count_if(F.col("split_into") >= 2).alias("split"),
        F.count_if(F.col("merged_from") == 0).alias("appear"),
        F.count_if(F.col("split_into") == 0).alias("end"),
    )


def topic_list(topic_terms: DataFrame) -> DataFrame:
    """Distinct ``(topic_id, period)`` pairs over all rows, period as text."""
    return topic_terms.select(*TOPIC).distinct()


def topic_ids(topic_terms: DataFrame) -> DataFrame:
    """``topic_id, period, id``: ids 0..n-1 in (topic_id, period) order."""
    return dense_number(topic_list(topic_terms), TOPIC, "id").select(*TOPIC, "id")


def evolution_edges(successors: DataFrame, ids: DataFrame) -> DataFrame:
    """Successor links rewritten with dense ids: ``src, dst, similarity``."""
    src = ids.select(*TOPIC, F.col("id").alias("src"))
    dst = ids.select(
        F.col("topic_id").alias("topic_id2"), F.col("period").alias("period2"), F.col("id").alias("dst")
    )
    return successors.join(src, TOPIC).join(dst, ["topic_id2", "period2"]).select(
        "src", "dst", "similarity"
    )


def topic_families(edges: DataFrame) -> DataFrame:
    """``id, component`` of every topic on a successor edge."""
    return connected_components(edges, "src", "dst")


def family_summary(edges: DataFrame, labels: DataFrame, ids: DataFrame) -> DataFrame:
    """Per family: topics, edges and the first and last year of its topics."""
    years = ids.select("id", four_digit_year("period").alias("year"))
    per_topic = labels.join(years, "id", "left").groupBy("component").agg(
        F.count(F.lit(1)).alias("n_topics"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    per_edge = (
        edges.join(labels.select(F.col("id").alias("src"), "component"), "src")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )
    return per_topic.join(per_edge, "component", "left").select(
        "component",
        "n_topics",
        F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges"),
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
    )


__all__ = [
    "PAIR",
    "best_successors",
    "evolution_edges",
    "evolution_patterns",
    "family_summary",
    "patterns_by_year",
    "topic_families",
    "topic_ids",
    "topic_list",
]

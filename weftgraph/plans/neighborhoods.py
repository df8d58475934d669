"""How members are knit together through their ties: clustering, and new friends to suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.operators import neighborhoods
from weftgraph.operators.ordering import top_k_per_group
from weftgraph.sources.tables import read_table

SUGGESTIONS = 10


def member_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member with a neighbour: neighbours, triangles, and the share of neighbour pairs that are neighbours.

    Ties of any kind count, in either direction.
    """
    return neighborhoods.clustering(neighborhoods.neighbor_pairs(read_table(spark, data_dir, "ties"), read_table(spark, data_dir, "members")))


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = SUGGESTIONS) -> DataFrame:
    """Up to ``k`` members for each member who share the most friends with them, at least two, without being one."""
    ties = read_table(spark, data_dir, "ties").where(F.col("kind") == "friend")
    shared = neighborhoods.common_neighbors(neighborhoods.neighbor_pairs(ties, read_table(spark, data_dir, "members")))
    seen_by_each = shared.select(
        F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("suggested_id")), F.struct(F.col("b").alias("id"), F.col("a").alias("suggested_id")))).alias("s"), "common"
    ).select("s.*", "common")
    best = top_k_per_group(seen_by_each, ["id"], k, [F.desc("common"), "suggested_id"])
    return best.select("id", "rank", "suggested_id", "common")


# ---------------------------------------------------------------- reference SQL
# The same results in plain SQL over tables named members and ties.

_PAIRS = """pairs AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ties
          WHERE src <> dst AND src IN (SELECT id FROM members) AND dst IN (SELECT id FROM members) AND {kind}),
around AS (SELECT a AS id, b AS n FROM pairs UNION ALL SELECT b, a FROM pairs)"""

MEMBER_CLUSTERING_SQL = f"""WITH {_PAIRS.format(kind="true")},
tri AS (SELECT x.id, count(*) AS k FROM around x JOIN around y ON x.id = y.id AND x.n < y.n JOIN pairs p ON p.a = x.n AND p.b = y.n GROUP BY x.id),
deg AS (SELECT id, count(*) AS d FROM around GROUP BY id)
SELECT id, d AS neighbors, coalesce(k, 0) AS triangles, CASE WHEN d > 1 THEN coalesce(k, 0) / (d * (d - 1) / 2) END AS clustering
FROM deg LEFT JOIN tri USING (id)"""

FRIEND_SUGGESTIONS_SQL = f"""WITH {_PAIRS.format(kind="kind = 'friend'")},
shared AS (SELECT x.id, y.id AS suggested_id, count(*) AS common FROM around x JOIN around y ON x.n = y.n AND x.id <> y.id GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY common DESC, suggested_id) AS INTEGER) AS rank
           FROM shared WHERE common >= 2 AND (id, suggested_id) NOT IN (SELECT (id, n) FROM around))
SELECT id, rank, suggested_id, common FROM ranked WHERE rank <= 10"""

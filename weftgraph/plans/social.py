"""Social-graph jobs over members (vertices) and ties (directed edges).

Members are resolved to one row per id (smallest attribute tuple) and ties
to distinct rows; ties to ids that are no member keep null attributes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.operators.property_graph import PropertyGraph
from weftgraph.session import scratch_path, written
from weftgraph.sources.loaders import load_members as _load_members
from weftgraph.sources.loaders import load_ties as _load_ties
from weftgraph.sources.tables import read_table

NAME = "Ilsabet"
KIND = "friend"
ADULT_AGE = 18

# Members older than a given age, as SQL over a registered view.
MEMBERS_OLDER_THAN_SQL = "SELECT id, first_name, age FROM {view} WHERE age > :min_age"


def members_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    """Resolved members and distinct ties of ``data_dir``."""
    vertices = _load_members(members_table(spark, data_dir)).rows
    edges = read_table(spark, data_dir, "ties").select("src", "dst", "kind", "strength").distinct()
    return PropertyGraph(vertices, edges)


def load_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One vertex per member id; ids that had conflicting rows are written beside them."""
    return _load_members(members_table(spark, data_dir)).save(out_dir, "members").rows


def load_ties(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct ties with the number of ends that are members; those with an
    unknown end are also written on their own."""
    loaded = _load_ties(read_table(spark, data_dir, "ties"), members_table(spark, data_dir))
    return loaded.save(out_dir, "ties").rows


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tie with both endpoints' attributes."""
    return graph(spark, data_dir).triplets()


def graph_find_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member with the smallest id whose first name is Ilsabet."""
    return graph(spark, data_dir).find_vertices(F.col("first_name") == NAME, 1)


def graph_incident_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct ties with an Ilsabet at either end."""
    return graph(spark, data_dir).incident_count("first_name", NAME)


def graph_typed_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other-end first names of friend ties touching an Ilsabet."""
    return graph(spark, data_dir).neighbors(
        "first_name", NAME, "first_name", F.col("kind") == KIND
    )


def _mean_age(g: PropertyGraph, exact: bool) -> DataFrame:
    return g.neighbor_mean("age", exact).select(
        "id", F.col("mean_age"), "first_name", "last_name", "age"
    )


def graph_neighbor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean neighbour age per member, truncated to an integer."""
    return _mean_age(graph(spark, data_dir), exact=False)


def graph_neighbor_mean_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean neighbour age per member."""
    return _mean_age(graph(spark, data_dir), exact=True)


def members_older_than(
    spark: SparkSession, members: DataFrame, min_age: int, view: str | None = None
) -> DataFrame:
    """Register ``members`` as temporary view ``view`` (by default under a
    name of its own) and select members older than ``min_age`` with SQL; raw
    rows, repeats kept."""
    view = view or f"members_{uuid.uuid4().hex}"
    members.createOrReplaceTempView(view)
    return spark.sql(MEMBERS_OLDER_THAN_SQL.format(view=view), args={"min_age": min_age})


def member_age_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members older than 18, by SQL over a view of the raw member rows."""
    return members_older_than(spark, members_table(spark, data_dir), ADULT_AGE)


@dataclass
class SocialReport:
    table: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def social_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> SocialReport:
    """Build the member graph, look up Ilsabets and their friend ties, and
    compute every member's mean neighbour age (the main table).

    The table and the reports are written to ``out_dir`` or a fresh folder.
    """
    out_dir = out_dir or scratch_path(spark, "social-report")
    g = graph(spark, data_dir)
    members = _load_members(members_table(spark, data_dir))
    table = written(_mean_age(g, exact=False), out_dir, "mean_neighbor_age")
    reports = {
        "first_ilsabet": g.find_vertices(F.col("first_name") == NAME, 1),
        "ilsabet_ties": g.incident_count("first_name", NAME),
        "ilsabet_friends": g.neighbors("first_name", NAME, "first_name", F.col("kind") == KIND),
        "conflicting_members": members.rejected,
    }
    return SocialReport(table, {name: written(df, out_dir, name) for name, df in reports.items()})


def social_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: truncated mean neighbour age and attributes."""
    return social_report(spark, data_dir).table


# ---------------------------------------------------------------- reference SQL
# The same results in plain SQL over tables named members and ties.

_GRAPH_CTES = """mem AS (
  SELECT id, first_name, last_name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY first_name ASC NULLS FIRST,
                                 last_name ASC NULLS FIRST, age ASC NULLS FIRST) AS rn
    FROM members) AS ranked_members
  WHERE rn = 1),
tie AS (SELECT DISTINCT src, dst, kind, strength FROM ties),
trip AS (
  SELECT t.src, t.dst, t.kind, t.strength,
         a.first_name AS src_first_name, a.last_name AS src_last_name, a.age AS src_age,
         b.first_name AS dst_first_name, b.last_name AS dst_last_name, b.age AS dst_age
  FROM tie AS t LEFT JOIN mem AS a ON a.id = t.src LEFT JOIN mem AS b ON b.id = t.dst)"""

RESOLVED_MEMBERS_SQL = f"WITH {_GRAPH_CTES}\nSELECT id, first_name, last_name, age FROM mem"

TIES_WITH_KNOWN_ENDS_SQL = f"""WITH {_GRAPH_CTES},
ids AS (SELECT DISTINCT id FROM members)
SELECT src, dst, kind, strength,
       CAST((src IN (SELECT id FROM ids)) AS INTEGER) + CAST((dst IN (SELECT id FROM ids)) AS INTEGER) AS known_ends
FROM tie"""

TRIPLETS_SQL = f"WITH {_GRAPH_CTES}\nSELECT * FROM trip"

FIRST_ILSABET_SQL = f"""WITH {_GRAPH_CTES}
SELECT id, first_name, last_name, age FROM mem WHERE first_name = 'Ilsabet' ORDER BY id LIMIT 1"""

ILSABET_TIE_COUNT_SQL = f"""WITH {_GRAPH_CTES}
SELECT count(*) AS n FROM trip WHERE src_first_name = 'Ilsabet' OR dst_first_name = 'Ilsabet'"""

ILSABET_FRIEND_NAMES_SQL = f"""WITH {_GRAPH_CTES}
SELECT CASE WHEN src_first_name = 'Ilsabet' THEN dst_first_name ELSE src_first_name END AS first_name
FROM trip WHERE kind = 'friend' AND (src_first_name = 'Ilsabet' OR dst_first_name = 'Ilsabet')"""

_RECEIVED_AGES = f"""WITH {_GRAPH_CTES},
msg AS (SELECT dst AS id, src_age AS v FROM trip UNION ALL SELECT src, dst_age FROM trip),
got AS (SELECT id, sum(v) AS s, count(*) AS n FROM msg WHERE v IS NOT NULL GROUP BY id)"""

MEAN_NEIGHBOR_AGE_TRUNCATED_SQL = f"""{_RECEIVED_AGES}
SELECT id, CAST(trunc(CAST(s AS DOUBLE) / n) AS DOUBLE) AS mean_age, first_name, last_name, age
FROM got JOIN mem USING (id)"""

MEAN_NEIGHBOR_AGE_EXACT_SQL = f"""{_RECEIVED_AGES}
SELECT id, CAST(s AS DOUBLE) / n AS mean_age, first_name, last_name, age
FROM got JOIN mem USING (id)"""

ADULT_MEMBERS_SQL = "SELECT id, first_name, age FROM members WHERE age > 18"

"""Knowledge-graph jobs over tab-separated ``s, p, o`` statements.

Terms keep their angle brackets and match as exact text.  Statements with
no object are malformed: they count as loaded rows but match nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.operators import triples
from weftgraph.plans import links as _links_sql
from weftgraph.operators.ranking import analysed
from weftgraph.session import cut_lineage, written
from weftgraph.sources.loaders import load_facts as _load_facts
from weftgraph.sources.tables import read_table

CITY = "<Velmora>"
COUNTRY = "<Kaldoria>"

# The fixed questions of the triple report, as (name, patterns, answer columns).
REPORT_QUERIES = [
    ("q1", [("?x", "<hasCapital>", CITY)], ["x", None]),
    ("q2", [(CITY, "?p", "?o")], ["p", "o"]),
    ("q3", [("?x", "<livesIn>", CITY), ("?x", "<isLeaderOf>", "?z")], ["x", "z"]),
    ("q4", [("?x", "<playsFor>", "?y"), ("?y", "<isLocatedIn>", COUNTRY)], ["y", "x"]),
]


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """All statement rows of ``data_dir``, malformed ones included."""
    return read_table(spark, data_dir, "facts")


def load_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statements with all three terms, duplicates kept, written for reuse beside the short rows."""
    return _load_facts(statements(spark, data_dir)).save(out_dir, "statements").rows


def triples_subject_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects ``x`` of (?x <hasCapital> <Velmora>)."""
    return triples.match(statements(spark, data_dir), [("?x", "<hasCapital>", CITY)])


def triples_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """All (p, o) stated about <Velmora>."""
    return triples.match(statements(spark, data_dir), [(CITY, "?p", "?o")])


def triples_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """People living in Velmora who lead something, with what they lead."""
    return triples.match(
        statements(spark, data_dir),
        [("?x", "<livesIn>", CITY), ("?x", "<isLeaderOf>", "?z")],
        ["x", "z"],
    )


def triples_chain_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs located in Kaldoria and their players: ``y, x``."""
    return triples.match(
        statements(spark, data_dir),
        [("?x", "<playsFor>", "?y"), ("?y", "<isLocatedIn>", COUNTRY)],
        ["y", "x"],
    )


def triples_pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """People living in a city of Kaldoria, with the city and their employer."""
    return triples.match(
        statements(spark, data_dir),
        [("?x", "<livesIn>", "?c"), ("?c", "<isLocatedIn>", COUNTRY), ("?x", "<worksAt>", "?g")],
        ["x", "c", "g"],
    )


def triples_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of statement rows, malformed ones included."""
    return statements(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


@dataclass
class TripleReport:
    """Tagged answers and the statement count."""

    table: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def query_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> TripleReport:
    """Load the statements once, count them, answer the four fixed queries.

    One scan keeps the statements that can match some pattern of the four
    queries, and only those are written to the checkpoint folder, where the
    queries share them; the count covers every row.  The answers come back
    as one table tagged by query; the count is written as a table to
    ``out_dir`` or a fresh folder.
    """
    facts = statements(spark, data_dir)
    patterns = [p for _, pats, _ in REPORT_QUERIES for p in pats]
    rows = cut_lineage(facts.where(triples.relevant(patterns)))
    answers = None
    for name, patterns, cols in REPORT_QUERIES:
        res = triples.match(rows, patterns)
        a = F.col(cols[0]) if cols[0] else F.lit(None).cast("string")
        b = F.col(cols[1]) if cols[1] else F.lit(None).cast("string")
        part = res.select(F.lit(name).alias("query"), a.alias("a"), b.alias("b"))
        answers = part if answers is None else answers.unionByName(part)
    count = written(facts.agg(F.count(F.lit(1)).alias("n")), out_dir, "statement_count")
    return TripleReport(answers, {"count": count})


def triple_query_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of the four fixed pattern queries, tagged q1 to q4."""
    return query_report(spark, data_dir).table


def entity_links(facts: DataFrame) -> DataFrame:
    """Distinct subject-to-entity links: objects written in angle brackets."""
    o = F.col("o")
    return (
        facts.where(o.isNotNull() & o.startswith("<") & o.endswith(">"))
        .select(F.col("s").alias("src"), o.alias("dst"))
        .distinct()
    )


def fact_entity_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of entities over subject-to-object links, 9 updates."""
    return analysed(entity_links(statements(spark, data_dir)), lambda graph: graph.pagerank(9))


# ---------------------------------------------------------------- reference SQL
# The same results in plain SQL over a table named facts.

LOADED_FACTS_SQL = "SELECT s, p, o FROM facts WHERE o IS NOT NULL"

SUBJECT_LOOKUP_SQL = (
    "SELECT s AS x FROM facts WHERE p = '<hasCapital>' AND o = '<Velmora>' AND s IS NOT NULL"
)

DESCRIBE_SUBJECT_SQL = (
    "SELECT p, o FROM facts WHERE s = '<Velmora>' AND p IS NOT NULL AND o IS NOT NULL"
)

STAR_JOIN_SQL = """SELECT a.s AS x, b.o AS z
FROM facts a JOIN facts b ON a.s = b.s
WHERE a.p = '<livesIn>' AND a.o = '<Velmora>' AND b.p = '<isLeaderOf>' AND b.o IS NOT NULL"""

CHAIN_JOIN_SQL = """SELECT a.o AS y, a.s AS x
FROM facts a JOIN facts b ON a.o = b.s
WHERE a.p = '<playsFor>' AND b.p = '<isLocatedIn>' AND b.o = '<Kaldoria>' AND a.s IS NOT NULL"""

PATTERN_MATCH_SQL = """SELECT l.s AS x, l.o AS c, w.o AS g
FROM facts l JOIN facts k ON l.o = k.s JOIN facts w ON w.s = l.s
WHERE l.p = '<livesIn>' AND k.p = '<isLocatedIn>' AND k.o = '<Kaldoria>'
  AND w.p = '<worksAt>' AND w.o IS NOT NULL"""

STATEMENT_COUNT_SQL = "SELECT count(*) AS n FROM facts"

TRIPLE_REPORT_SQL = f"""SELECT 'q1' AS query, x AS a, CAST(NULL AS VARCHAR) AS b FROM ({SUBJECT_LOOKUP_SQL})
UNION ALL SELECT 'q2', p, o FROM ({DESCRIBE_SUBJECT_SQL})
UNION ALL SELECT 'q3', x, z FROM ({STAR_JOIN_SQL})
UNION ALL SELECT 'q4', y, x FROM ({CHAIN_JOIN_SQL})"""

_ENTITY_LINK_CTES = """lc AS (SELECT DISTINCT s AS src, o AS dst FROM facts
        WHERE o IS NOT NULL AND starts_with(o, '<') AND ends_with(o, '>')),
deg AS (SELECT src, count(*) AS d FROM lc GROUP BY src),
e AS (SELECT lc.src, lc.dst, CAST(1.0 AS DOUBLE) / deg.d AS w FROM lc JOIN deg USING (src)),
v AS (SELECT src AS id FROM lc UNION SELECT dst FROM lc)"""

ENTITY_PAGERANK_9_SQL = _links_sql._pagerank_sql(9, links_ctes=_ENTITY_LINK_CTES)

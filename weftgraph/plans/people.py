"""People in the knowledge graph: one typed record each, and how many live in every place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.operators.reachability import members_within
from weftgraph.plans.knowledge import statements


def person_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``person, name, born, homes, employers`` of everyone who lives somewhere.

    ``name`` is the first English label and ``born`` the earliest valid birth date;
    both can be null.  One aggregation gathers all fields, without a join for each.
    """
    facts = statements(spark, data_dir).where(F.col("p").isin("<livesIn>", "<hasLabel>", "<wasBornOnDate>", "<worksAt>") & F.col("o").isNotNull())

    def stated(predicate: str, value: Column | None = None) -> Column:
        return F.when(F.col("p") == predicate, F.col("o") if value is None else value)

    name = F.nullif(F.regexp_extract("o", r'(?s)\A("(.*)"@en)\z', 1), F.lit(""))
    day = F.regexp_extract("o", r'\A"([0-9]{4}-[0-9]{2}-[0-9]{2})"\^\^xsd:date\z', 1)
    people = facts.groupBy(F.col("s").alias("person")).agg(
        F.min(stated("<hasLabel>", F.substring(name, F.lit(2), F.length(name) - 5))).alias("name"),
        F.min(stated("<wasBornOnDate>", F.nullif(day, F.lit("")).try_cast("date"))).alias("born"),
        F.array_sort(F.collect_set(stated("<livesIn>"))).alias("homes"),
        F.array_sort(F.collect_set(stated("<worksAt>"))).alias("employers"),
    )
    return people.where(F.size("homes") > 0)


def region_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``place, direct, residents``: who lives in each place itself, and who in it or in any place inside it."""
    facts = statements(spark, data_dir).where(F.col("p").isin("<livesIn>", "<isLocatedIn>") & F.col("o").isNotNull())
    homes = facts.where("p = '<livesIn>'").select(F.col("s").alias("member"), F.col("o").alias("id")).distinct()
    inside = facts.where("p = '<isLocatedIn>'").select(F.col("s").alias("src"), F.col("o").alias("dst")).distinct()
    direct = homes.groupBy("id").agg(F.count("member").alias("direct"))
    places = facts.select(F.col("o").alias("id")).distinct()
    counted = places.join(direct, "id", "left").join(members_within(inside, homes), "id", "left")
    return counted.select(F.col("id").alias("place"), F.coalesce("direct", F.lit(0)).alias("direct"), F.coalesce("members", F.lit(0)).alias("residents"))


# ---------------------------------------------------------------- reference SQL
# The same results in plain SQL over a table named facts.

PERSON_TABLE_SQL = r"""SELECT s AS person,
       min(CASE WHEN p = '<hasLabel>' AND length(o) >= 5 AND starts_with(o, '"') AND ends_with(o, '"@en') THEN substr(o, 2, length(o) - 5) END) AS name,
       min(CASE WHEN p = '<wasBornOnDate>' AND regexp_full_match(o, '"[0-9]{4}-[0-9]{2}-[0-9]{2}"\^\^xsd:date') THEN TRY_CAST(substr(o, 2, 10) AS DATE) END) AS born,
       list_sort(list(DISTINCT o) FILTER (p = '<livesIn>')) AS homes,
       coalesce(list_sort(list(DISTINCT o) FILTER (p = '<worksAt>')), []) AS employers
FROM facts WHERE o IS NOT NULL GROUP BY s HAVING count(*) FILTER (p = '<livesIn>') > 0"""

REGION_RESIDENTS_SQL = """WITH RECURSIVE home AS (SELECT DISTINCT s, o FROM facts WHERE p = '<livesIn>' AND o IS NOT NULL),
step AS (SELECT DISTINCT s, o FROM facts WHERE p = '<isLocatedIn>' AND o IS NOT NULL),
within AS (SELECT s, o FROM step UNION SELECT w.s, t.o FROM within w JOIN step t ON w.o = t.s),
lives AS (SELECT s, o FROM home UNION SELECT h.s, w.o FROM home h JOIN within w ON h.o = w.s)
SELECT place, (SELECT count(*) FROM home WHERE o = place) AS direct, (SELECT count(*) FROM lives WHERE o = place) AS residents
FROM (SELECT o AS place FROM home UNION SELECT o FROM step)"""

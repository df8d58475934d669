"""A profile of the predicates in a raw file of tab-separated statements."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.session import cut_lineage
from weftgraph.sources.loaders import Loaded
from weftgraph.sources.text import facts_from_lines, read_lines_ending_at_line_feeds


@dataclass
class FactFileProfile:
    table: DataFrame
    statements: Loaded


def predicate_profile(facts: DataFrame) -> DataFrame:
    """Per predicate: statements, distinct ones, distinct subjects, objects and literals, and the most objects of one subject.

    Statements are first folded to distinct ones with a count.  The distinct
    subjects and objects are then groups of these, so no row is copied for each
    count, and a predicate that most statements share is spread over all tasks.
    """
    statements = cut_lineage(facts.groupBy("p", "s", "o").agg(F.count(F.lit(1)).alias("n")))
    subjects = statements.groupBy("p", "s").agg(F.sum("n").alias("n"), F.count("o").alias("objects"))
    by_subject = subjects.groupBy("p").agg(
        F.sum("n").alias("statements"), F.sum("objects").alias("distinct_statements"), F.count("s").alias("subjects"), F.max("objects").alias("max_objects")
    )
    objects = statements.groupBy("p", "o").agg(F.first(F.col("o").startswith('"')).alias("literal"))
    by_object = objects.groupBy("p").agg(F.count("o").alias("objects"), F.count_if("literal").alias("literals"))
    return by_subject.join(by_object, "p").select("p", "statements", "distinct_statements", "subjects", "objects", "literals", "max_objects")


def profile_fact_file(spark: SparkSession, path: str, out_dir: str | None = None) -> FactFileProfile:
    """Read the text file at ``path`` and profile its predicates.

    Lines end at line feeds only and are split at every tab.  Those with fewer
    than three fields are set aside; both parts are written to ``out_dir`` or a
    fresh folder.
    """
    facts = facts_from_lines(read_lines_ending_at_line_feeds(spark, path))
    loaded = Loaded(facts.where("o is not null"), facts.where("o is null")).save(out_dir, "statements")
    return FactFileProfile(predicate_profile(loaded.rows), loaded)

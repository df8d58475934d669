"""Loaders that turn raw rows into clean tables plus a quarantine.

Each loader returns :class:`Loaded`: ``rows`` holds what the jobs use and
``rejected`` holds the rows set aside, so that nothing disappears silently
(for most loaders, ``rows`` plus ``rejected`` equals the input).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.functions.text import delimited_fields, field_or_null, is_int32_text
from weftgraph.session import scratch_path, written


@dataclass(frozen=True)
class Loaded:
    """A loaded table and the rows set aside while loading it."""

    rows: DataFrame
    rejected: DataFrame

    def save(self, out_dir: str | None, name: str) -> "Loaded":
        """Write rows to ``out_dir/name`` and set-aside rows to
        ``out_dir/name_quarantine``; return both read back from there.

        Neither may exist yet.  Without ``out_dir`` they go to a fresh folder
        under the session's checkpoint folder.
        """
        base = out_dir or scratch_path(self.rows.sparkSession, name)
        return Loaded(written(self.rows, base, name), written(self.rejected, base, f"{name}_quarantine"))


# ---------------------------------------------------------------- view counts

HIT_RECORD_COLUMNS = ["file_name", "line_no", "arrived_at", "code", "title", "hits", "extra"]


def parse_hit_lines(hit_lines: DataFrame) -> DataFrame:
    """Add the split fields and a reason column (null for a valid line).

    A line splits at every single space with empty fields kept: code, title,
    hits, extra, then anything further, which is ignored.  It is valid when
    it has at least four fields and hits is a sign plus ASCII digits within
    the 32-bit signed range.
    """
    fields = delimited_fields(F.col("line"), " ")
    hits_text = field_or_null(fields, 2)
    reason = (
        F.when(F.col("line").isNull(), F.lit("null line"))
        .when(F.size(fields) < 4, F.lit("fewer than 4 fields"))
        .when(~is_int32_text(hits_text), F.lit("hits not a 32-bit integer"))
    )
    return hit_lines.select(
        "file_name",
        "line_no",
        "arrived_at",
        "line",
        field_or_null(fields, 0).alias("code"),
        field_or_null(fields, 1).alias("title"),
        hits_text.try_cast("int").alias("hits"),
        field_or_null(fields, 3).alias("extra"),
        reason.alias("reason"),
    )


def load_count_lines(lines: DataFrame, col: str = "value") -> Loaded:
    """Count records ``code, title, hits, extra`` from raw text lines.

    The same rules as :func:`load_hit_lines`, for files read with
    ``spark.read.text``: invalid lines are set aside with a reason.
    """
    parsed = parse_hit_lines(
        lines.select(
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("int").alias("line_no"),
            F.lit(None).cast("timestamp").alias("arrived_at"),
            F.col(col).alias("line"),
        )
    )
    rows = parsed.where(F.col("reason").isNull()).select("code", "title", "hits", "extra")
    return Loaded(rows, parsed.where(F.col("reason").isNotNull()).select("line", "reason"))


def load_hit_lines(hit_lines: DataFrame) -> Loaded:
    """Typed view-count records; invalid lines quarantined with a reason."""
    parsed = parse_hit_lines(hit_lines)
    rows = parsed.where(F.col("reason").isNull()).select(*HIT_RECORD_COLUMNS)
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    return Loaded(rows, rejected)


# ---------------------------------------------------------------- knowledge graph


def load_facts(facts: DataFrame) -> Loaded:
    """Statements with all three terms; rows missing ``o`` are quarantined.

    Terms are kept exactly as written and duplicates are kept: the pattern
    queries return bags.
    """
    cols = facts.select("s", "p", "o")
    return Loaded(cols.where(F.col("o").isNotNull()), cols.where(F.col("o").isNull()))


# ---------------------------------------------------------------- link graph


def load_links(links: DataFrame) -> Loaded:
    """Distinct directed ``(src, dst)`` text pairs; empty ends quarantined.

    Ids are exact text: a leading zero or space makes a different page.
    Self-links stay.
    """
    cols = links.select("src", "dst")
    empty = (F.col("src") == "") | (F.col("dst") == "") | F.col("src").isNull() | F.col("dst").isNull()
    return Loaded(cols.where(~empty).distinct(), cols.where(empty))


# ---------------------------------------------------------------- social graph


def load_members(members: DataFrame) -> Loaded:
    """One vertex per id; ``rejected`` lists ids that had conflicting rows.

    The attributes kept are the smallest ``(first_name, last_name, age)``
    tuple among the id's rows, nulls first and text in binary order, so the
    choice does not depend on file order.  Built as one aggregation with
    partial aggregation, so a repeated id never gathers its rows in one task.
    """
    tuple_ = F.struct("first_name", "last_name", "age")
    agg = members.groupBy("id").agg(F.min(tuple_).alias("m"), F.max(tuple_).alias("x"))
    rows = agg.select("id", "m.first_name", "m.last_name", "m.age")
    # An id has conflicting rows exactly when its smallest and largest
    # tuples differ; both aggregate partially, unlike a distinct count.
    rejected = agg.where(~F.col("m").eqNullSafe(F.col("x"))).select(
        "id", F.col("m").alias("kept"), F.col("x").alias("largest")
    )
    return Loaded(rows, rejected)


def load_ties(ties: DataFrame, members: DataFrame) -> Loaded:
    """Distinct ties (nulls equal) with the number of ends that are members.

    ``rejected`` holds the ties with at least one unknown endpoint; they stay
    in ``rows`` too, flagged by ``known_ends`` below 2.
    """
    distinct = ties.select("src", "dst", "kind", "strength").distinct()
    ids = members.select(F.col("id")).distinct()
    src_known = ids.select(F.col("id").alias("src"), F.lit(1).alias("src_known"))
    dst_known = ids.select(F.col("id").alias("dst"), F.lit(1).alias("dst_known"))
    rows = (
        distinct.join(src_known, "src", "left")
        .join(dst_known, "dst", "left")
        .select(
            "src",
            "dst",
            "kind",
            "strength",
            (F.coalesce("src_known", F.lit(0)) + F.coalesce("dst_known", F.lit(0)))
            .cast("int")
            .alias("known_ends"),
        )
    )
    return Loaded(rows, rows.where(F.col("known_ends") < 2))


# ---------------------------------------------------------------- topics


def load_topic_terms(topic_terms: DataFrame) -> Loaded:
    """Topic-term rows with a weight; rows without one are quarantined.

    Values are unchanged: periods such as ``' 2012'`` stay as written.
    """
    cols = topic_terms.select("period", "term_id", "topic_id", "weight")
    return Loaded(
        cols.where(F.col("weight").isNotNull()), cols.where(F.col("weight").isNull())
    )


def load_papers(papers: DataFrame) -> Loaded:
    """One row per paper id; repeated records are exact copies, dropped."""
    cols = papers.select("paper_id", "period", "title", "categories", "abstract", "updated_at")
    return Loaded(cols.dropDuplicates(["paper_id"]), cols.where(F.col("paper_id").isNull()))

"""Raw text and JSON readers: exact round trips through files Spark writes."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from weftgraph.sources import (
    load_count_lines,
    members_from_lines,
    read_lines,
    read_table,
    ties_from_lines,
    topic_terms_from_json,
)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_count_lines_from_text(spark):
    folder = tempfile.mkdtemp(prefix="counts-")
    lines = ["en Main 10 500", "en.b Book 2 40", "en.b Other 3 60", "fr.m.d Mot 7 90", "fr Accueil 1 20", "en Short", "en Bad x 1"]
    with open(os.path.join(folder, "counts.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    loaded = load_count_lines(read_lines(spark, folder))
    assert loaded.rows.count() == 5 and loaded.rejected.count() == 2
    totals = {r.code: r.t for r in loaded.rows.groupBy("code").agg(F.sum("hits").alias("t")).collect()}
    assert totals == {"en": 10, "en.b": 5, "fr.m.d": 7, "fr": 1}


def test_members_and_ties_round_trip(spark, odd):
    for name, parse in (("members", members_from_lines), ("ties", ties_from_lines)):
        table = read_table(spark, odd, name).where(
            F.col("first_name").isNull() | ~F.col("first_name").contains(",")
            if name == "members"
            else F.col("kind").isNull() | ~F.col("kind").contains(",")
        )
        folder = tempfile.mkdtemp(prefix=f"{name}-")
        text = table.select(
            F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in table.columns]).alias("value")
        )
        text.write.mode("overwrite").text(folder)
        back = parse(read_lines(spark, folder))
        # Empty text reads back as an empty string, not null.
        fixed = table.select(
            *[
                F.coalesce(F.col(c), F.lit("")).alias(c) if dict(table.dtypes)[c] == "string" else F.col(c)
                for c in table.columns
            ]
        )
        assert rows(back) == rows(fixed)


def test_topic_terms_json_round_trip(spark, odd):
    table = read_table(spark, odd, "topic_terms")
    folder = tempfile.mkdtemp(prefix="topics-json-")
    table.select(
        "period", F.col("term_id").alias("termId"), F.col("topic_id").alias("topicId"), "weight"
    ).write.mode("overwrite").json(folder)
    assert rows(topic_terms_from_json(spark, folder)) == rows(table)

"""Loaders keep good rows, set bad rows aside, and lose nothing."""

from __future__ import annotations

import datetime as dt

from weftgraph.sources.loaders import (
    load_facts,
    load_hit_lines,
    load_links,
    load_members,
    load_ties,
    load_topic_terms,
)
from weftgraph.sources.text import facts_from_lines, links_from_lines

T = dt.datetime(2016, 3, 1, 1, 5)

# Made-up view-count lines covering the malformed shapes the loader must catch.
LINES = [
    "en Main_Page 10 500",
    "en.b Book 2 40",
    "fr.m.d Mot 7 90\r",
    "fr Accueil +1 20 extra fields",
    "de Title 12a 5",
    "de Title 1,204 5",
    "de Title 4294967296 5",
    "de Title 2147483647 5",
    "de Title -2147483648 5",
    "en  Double_space 3 4",
    " en Leading 3 4",
    "short line",
    "",
    'ja "Quoted title" 5 6',
]


def test_hit_lines(spark):
    df = spark.createDataFrame(
        [("views-20160301-000000-00.txt", T, i + 1, line) for i, line in enumerate(LINES)],
        "file_name string, arrived_at timestamp, line_no int, line string",
    )
    loaded = load_hit_lines(df)
    rows = {r.line_no: r for r in loaded.rows.collect()}
    rejected = {r.line_no: r.reason for r in loaded.rejected.collect()}
    assert len(rows) + len(rejected) == len(LINES)
    assert rows[1].code == "en" and rows[1].hits == 10 and rows[1].extra == "500"
    assert rows[3].extra == "90\r"
    assert rows[4].hits == 1
    assert rows[8].hits == 2147483647 and rows[9].hits == -2147483648
    assert set(rejected) == {5, 6, 7, 10, 11, 12, 13, 14}
    assert rejected[12] == "fewer than 4 fields"


def test_facts_keep_duplicates_and_quarantine_short_lines(spark):
    lines = spark.createDataFrame(
        [("<a>\t<p>\t<b>",), ("<a>\t<p>\t<b>",), ("<a>\t<p>",), ("<a>\t<p>\t<b>\textra",)], "value string"
    )
    loaded = load_facts(facts_from_lines(lines))
    assert loaded.rows.count() == 3
    assert loaded.rejected.count() == 1


def test_links_are_distinct_text_pairs(spark):
    lines = spark.createDataFrame(
        [("1,2",), ("1,2",), ("01,2",), (" 1,2",), ("3,",), ("4,4",)], "value string"
    )
    loaded = load_links(links_from_lines(lines))
    assert sorted(tuple(r) for r in loaded.rows.collect()) == [
        (" 1", "2"),
        ("01", "2"),
        ("1", "2"),
        ("4", "4"),
    ]
    assert loaded.rejected.count() == 1


def test_members_keep_smallest_tuple_nulls_first(spark):
    df = spark.createDataFrame(
        [(1, "Bo", "B", 30), (1, None, "Z", 1), (2, "Al", "A", 20), (2, "Al", "A", 20), (3, "Cy", "C", None)],
        "id bigint, first_name string, last_name string, age int",
    )
    loaded = load_members(df)
    got = {r.id: (r.first_name, r.last_name, r.age) for r in loaded.rows.collect()}
    assert got == {1: (None, "Z", 1), 2: ("Al", "A", 20), 3: ("Cy", "C", None)}
    assert [r.id for r in loaded.rejected.collect()] == [1]


def test_ties_count_known_ends(spark):
    members = spark.createDataFrame([(1, "A", "a", 1), (2, "B", "b", 2)], "id bigint, first_name string, last_name string, age int")
    ties = spark.createDataFrame(
        [(1, 2, "friend", 1), (1, 2, "friend", 1), (1, 9, None, None), (1, 9, None, None), (1, 1, "family", 2), (8, 9, "x", 3)],
        "src bigint, dst bigint, kind string, strength int",
    )
    got = sorted((r.src, r.dst, r.known_ends) for r in load_ties(ties, members).rows.collect())
    assert got == [(1, 1, 2), (1, 2, 2), (1, 9, 1), (8, 9, 0)]


def test_topic_terms_quarantine_null_weights(spark):
    df = spark.createDataFrame(
        [("2012", "1", 0, 1.0), (" 2012", "1", 0, None), ("2012.0", "2", 1, 0.0)],
        "period string, term_id string, topic_id bigint, weight double",
    )
    loaded = load_topic_terms(df)
    assert loaded.rows.count() == 2 and loaded.rejected.count() == 1

"""Trending pages and the ways in which topics evolve, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from weftgraph.operators import evolution
from weftgraph.plans import page_views


def test_trending_pages_stand_out_from_the_week_before(spark, tmp_path):
    arrived = dt.datetime(2020, 1, 20)
    views = {  # made-up views per day of January
        "steady": dict.fromkeys(range(1, 11), 70), "new": {9: 30}, "rising": {2: 70, 9: 40}, "falling": {8: 90, 9: 5}, "tie": {9: 30}, "early": {3: 500},
    }
    lines = [
        (f"views-202001{day:02}-050000-00.txt", arrived, k, f"en {title} {n} 0")
        for k, (title, days) in enumerate(views.items()) for day, n in days.items()
    ]
    lines += [("views-20200109-060000-00.txt", arrived, 1, "en  broken x"), ("views-20191201-060000-00.txt", arrived, 1, "en old -")]
    # The second delivery of every file arrives later.
    lines += [(name, arrived + dt.timedelta(1), k, line) for name, _, k, line in lines]
    spark.createDataFrame(lines, "file_name string, arrived_at timestamp, line_no int, line string").write.parquet(f"{tmp_path}/hit_lines.parquet")
    report = page_views.trending_report(spark, str(tmp_path), str(tmp_path / "out"))
    got = [(r.day.day, r["rank"], r.title, r.total, r.usual) for r in report.table.orderBy("day", "rank").collect()]
    # On day 8 "steady" has its usual views, and "falling" is new.
    # "new" and "tie" gain 30 each, as does "rising" over its usual 10.
    assert got == [(8, 1, "falling", 90, 0.0), (9, 1, "new", 30, 0.0), (9, 2, "rising", 40, 10.0), (9, 3, "tie", 30, 0.0)]
    assert report.reports["quarantine"].count() == 2
    assert spark.read.parquet(f"{tmp_path}/out/trending_pages/day=2020-01-08").count() == 1
    assert page_views.trending(report.reports["daily_views"].limit(0)).count() == 0


def test_topics_merge_split_continue_appear_and_end(spark):
    def topic(number: int, year: str, **weights: float) -> list[tuple]:
        return [(year, term, number, weight) for term, weight in weights.items()]

    rows = topic(1, "2001", a=1.0) + topic(2, "2001", a=1.0, b=0.2) + topic(3, "2001", c=1.0, d=1.0) + topic(4, "2001", z=1.0)
    rows += topic(1, "2002", a=1.0) + topic(2, "2002", c=1.0) + topic(3, "2002", d=1.0) + topic(9, " 2002", a=1.0) + topic(7, "2004", a=1.0)
    terms = spark.createDataFrame(rows, "period string, term_id string, topic_id long, weight double")
    patterns = evolution.evolution_patterns(terms)
    got = {(r.topic_id, r.period): (r.merged_from, r.split_into, r.continued_in) for r in patterns.collect()}
    assert got == {
        (1, "2001"): (0, 1, 1), (2, "2001"): (0, 0, None), (3, "2001"): (0, 2, 2), (4, "2001"): (0, 0, None),
        (1, "2002"): (2, 0, None), (2, "2002"): (1, 0, None), (3, "2002"): (0, 0, None), (7, "2004"): (0, 0, None),
    }
    by_year = {r["period"]: tuple(r)[1:] for r in evolution.patterns_by_year(patterns).collect()}
    assert by_year == {"2001": (4, 2, 0, 1, 4, 2), "2002": (3, 0, 1, 0, 1, 3), "2004": (1, 0, 0, 0, 1, 1)}

"""Raw statement files, topic-model releases, daily views and terms in running text, on small made-up input."""

from __future__ import annotations

import datetime as dt
import json

from weftgraph.plans import fact_profile, page_views, topic_release


def test_fact_files_end_lines_at_line_feeds_only(spark, tmp_path):
    lines = ["<a>\t<p>\tx\r", "<a>\t<p>\tx\r", "<a>\t<p>\t\"y\"", "<b>\t<p>\t", "<b>\t<q>\tx\tmore", "short\tline", ""]
    (tmp_path / "facts.txt").write_bytes("\n".join(lines).encode() + b"\n")
    profile = fact_profile.profile_fact_file(spark, str(tmp_path / "facts.txt"), str(tmp_path / "out"))
    assert sorted(map(tuple, profile.table.collect())) == [("<p>", 4, 3, 2, 3, 1, 2), ("<q>", 1, 1, 1, 1, 0, 1)]
    assert profile.statements.rejected.count() == 2


def test_release_records_that_do_not_fit_are_set_aside(spark, tmp_path):
    terms = [{"period": "2012", "termId": "7", "topicId": 1, "weight": 0.5}, {"period": "2012", "termId": "8", "topicId": 1}, {"period": "x", "termId": "7", "topicId": 2, "weight": 1}]
    bad = ['{"period": "2012", "termId": "7", "topicId": "one"}', "{broken"]  # deliberately corrupted
    papers = [{"paper_id": "p", "period": "2012", "updated_at": "2016-03-01T10:00:00.123456Z"}] * 2
    (tmp_path / "topic_terms.json").write_text("\n".join([*map(json.dumps, terms), *bad]))
    (tmp_path / "vocab.json").write_text(json.dumps({"id": "7", "term": "word"}))
    (tmp_path / "papers.json").write_text("\n".join(map(json.dumps, papers)))
    release = topic_release.read_release(spark, str(tmp_path))
    assert release.topic_terms.rows.columns == ["period", "term_id", "topic_id", "weight"]
    assert [r.updated_at.microsecond for r in release.papers.rows.collect()] == [123456] * 2
    folder = topic_release.import_release(spark, str(tmp_path))
    assert spark.read.parquet(f"{folder}/topic_terms_quarantine").count() == 2
    assert sorted(map(tuple, topic_release.release_check(spark, folder).collect())) == [("2012", True, 2, 1, 1, 0, 1, 1, 1), ("x", False, 1, 1, 0, 0, 0, 0, 0)]


def test_delivering_a_file_again_changes_no_daily_total(spark, tmp_path):
    def lines(day: int) -> list[tuple]:
        name = f"views-201603{day:02}-050000-00.txt"
        return [(name, dt.datetime(2016, 3, day, 6), k, line) for k, line in enumerate(["en Page 3 9", "en Page 4 9", "en Page x 9", "fr P 1"])]

    schema = "file_name string, arrived_at timestamp, line_no int, line string"
    again = [(name, at + dt.timedelta(days=1), k, line) for name, at, k, line in lines(1)]
    spark.createDataFrame(lines(1) + lines(2) + again, schema).write.parquet(f"{tmp_path}/hit_lines.parquet")
    report = page_views.daily_report(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(map(tuple, report.table.collect())) == [(dt.date(2016, 3, d), "en", "Page", 7, 1) for d in (1, 2)]
    assert spark.read.parquet(f"{tmp_path}/out/daily_views/day=2016-03-02").count() == 1
    assert report.reports["quarantine"].count() == 4 and report.reports["top_pages"].count() == 2

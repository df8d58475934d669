"""Whole jobs run end to end and write their tables when given a folder."""

from __future__ import annotations

import os
import tempfile

from weftgraph.plans import knowledge, links, social, topics, viewcounts


def test_jobs_write_their_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="jobs-")
    evo = topics.evolution_report(spark, sf0001, out_dir=f"{out}/evolution")
    assert evo.table.count() == topics.topic_ids(spark, sf0001).count()
    assert sorted(os.listdir(f"{out}/evolution")) == ["components", "edges", "ids", "summary"]
    sim = topics.similarity_report(spark, sf0001, out_dir=f"{out}/similarity")
    assert sim.report("summary").count() == 3
    assert set(os.listdir(f"{out}/similarity")) == {"similarity_matrix", *sim.report_names}
    rank = links.rank_report(spark, sf0001, out_dir=f"{out}/links")
    assert rank.converged_updates >= 1
    assert rank.reports["top_hubs"].count() == 5
    assert set(os.listdir(f"{out}/links")) == {"page_ranks", *rank.reports}
    assert spark.read.parquet(f"{out}/links/page_ranks").count() == links.graph_vertex_count(spark, sf0001).first()[0]
    soc = social.social_report(spark, sf0001, out_dir=f"{out}/social")
    assert soc.reports["ilsabet_ties"].first()["n"] == social.graph_incident_count(spark, sf0001).first()["n"]
    roll = viewcounts.rollup(spark, sf0001, out_dir=f"{out}/views")
    totals = {r.level: r.t for r in roll.table.groupBy("level").sum("total").withColumnRenamed("sum(total)", "t").collect()}
    assert totals["code"] == totals["prefix"]
    rep = knowledge.query_report(spark, sf0001)
    assert rep.reports["count"].first()["n"] == knowledge.statements(spark, sf0001).count()
    assert {r["query"] for r in rep.table.select("query").distinct().collect()} <= {"q1", "q2", "q3", "q4"}


def test_loaders_write_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="loaded-")
    direct = viewcounts.load_hit_lines(spark, sf0001).count()
    assert viewcounts.load_hit_lines(spark, sf0001, out_dir=out).count() == direct
    assert topics.load_topic_terms(spark, sf0001, out_dir=out).count() == topics.load_topic_terms(spark, sf0001).count()
    assert topics.load_papers(spark, sf0001, out_dir=out).count() == topics.load_papers(spark, sf0001).count()
    assert set(os.listdir(out)) >= {"hit_records", "hit_records_quarantine", "topic_terms", "papers"}

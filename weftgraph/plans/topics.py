"""Topic jobs: compare per-year topic models and trace how topics evolve.

Every function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` with declared schemas, and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over tables named
``topic_terms``, ``vocab`` and ``papers``; the test suite runs them in DuckDB
to check the Spark plans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.functions.numeric import order_key
from weftgraph.operators import evolution, similarity, summary
from weftgraph.operators.ordering import top_k_per_group
from weftgraph.operators.similarity import PAIR, TOPIC, Condition
from weftgraph.session import cut_lineage, scratch_path, written
from weftgraph.sources.loaders import load_papers as _load_papers
from weftgraph.sources.loaders import load_topic_terms as _load_topic_terms
from weftgraph.sources.tables import read_table

SIMILAR_THRESHOLD = 0.9


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_terms")


# ------------------------------------------------------------------ loading


def load_topic_terms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Topic-term rows with a weight; rows without one are set aside.

    Both are written as tables to ``out_dir`` or a fresh folder, and the
    written rows are returned.
    """
    return _load_topic_terms(_terms(spark, data_dir)).save(out_dir, "topic_terms").rows


def load_papers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The paper catalogue, one row per paper id, values unchanged.

    The catalogue is written as a table to ``out_dir`` or a fresh folder and
    returned from there.
    """
    return _load_papers(read_table(spark, data_dir, "papers")).save(out_dir, "papers").rows


def papers_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers per main category (the first listed) and year.

    Each paper counts once; papers without a category are left out.  Puts
    the topic families beside the catalogue the topics were fitted on.
    """
    papers = _load_papers(read_table(spark, data_dir, "papers")).rows
    main = F.get(F.col("categories"), 0)
    return (
        papers.where(main.isNotNull())
        .groupBy(main.alias("category"), "period")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


# ------------------------------------------------------------------ row views


def topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-term rows reordered to topic, term, weight, period."""
    return _terms(spark, data_dir).select("topic_id", "term_id", "weight", "period")


def topic_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct topics, ordered by topic number then year text."""
    return evolution.topic_list(_terms(spark, data_dir)).orderBy(*TOPIC)


def topic_term_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-term rows with the vocabulary word instead of the term id."""
    terms = _terms(spark, data_dir)
    vocab = read_table(spark, data_dir, "vocab")
    return terms.join(vocab, terms["term_id"] == vocab["id"]).select(
        "period", "topic_id", "weight", "term"
    )


def topic_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term weights as probabilities within each topic."""
    return similarity.normalize(_terms(spark, data_dir))


def topic_top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` heaviest terms of every topic, with their words."""
    terms = similarity.counted_rows(_terms(spark, data_dir))
    per_term = terms.groupBy(*TOPIC, "term_id").agg(F.sum("weight").alias("weight"))
    top = top_k_per_group(
        per_term,
        TOPIC,
        k,
        [F.col("weight").desc(), F.col("term_id").asc()],
        salt_by="term_id",
    )
    return top.join(_words(spark, data_dir), "term_id", "left").select(
        "topic_id", "period", "rank", "term_id", "weight", "term"
    )


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term_id, term``: one word per vocabulary id, the smallest."""
    vocab = read_table(spark, data_dir, "vocab")
    return vocab.groupBy(F.col("id").alias("term_id")).agg(F.min("term").alias("term"))


# ------------------------------------------------------------------ matrices


def topic_shared_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both weights for every pair of topic rows that share a term."""
    return similarity.shared_terms(_terms(spark, data_dir))


def _matrix(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    m = similarity.similarity_matrix(_terms(spark, data_dir), [measure])
    return m.withColumnRenamed(measure, "similarity")


def topic_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-term cosine similarity of every topic pair sharing a term."""
    return _matrix(spark, data_dir, "cosine")


def topic_cosine_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity with whole-vector norms."""
    return _matrix(spark, data_dir, "cosine_full")


def topic_bhattacharyya(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bhattacharyya coefficient of every topic pair sharing a term."""
    return _matrix(spark, data_dir, "bhattacharyya")


def topic_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    """KL-style score on raw weights over shared terms; can be negative."""
    return similarity.similarity_matrix(_terms(spark, data_dir), ["kl"]).withColumnRenamed(
        "kl", "score"
    )


def topic_cosine_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shared-term cosine over all pairs with a row, diagonal included."""
    return topic_cosine(spark, data_dir).agg(F.avg("similarity").alias("mean"))


def _similar(matrix: DataFrame, threshold: float) -> DataFrame:
    return matrix.where(F.round("similarity", 9) >= threshold)


def topic_similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = SIMILAR_THRESHOLD
) -> DataFrame:
    """Topic pairs whose Bhattacharyya coefficient is at least ``threshold``."""
    return _similar(topic_bhattacharyya(spark, data_dir), threshold)


def topic_same_id_or_period(
    spark: SparkSession, data_dir: str, threshold: float = SIMILAR_THRESHOLD
) -> DataFrame:
    """Similar pairs that share the topic number or the year text.

    What they share is part of the join key, so other pairs are never built.
    """
    terms = _terms(spark, data_dir)

    def similar(condition: Condition) -> DataFrame:
        matrix = similarity.similarity_matrix(terms, ["bhattacharyya"], condition=condition)
        return _similar(matrix.withColumnRenamed("bhattacharyya", "similarity"), threshold)

    same_year = similar(lambda a, b: a["period"] == b["period2"])
    same_number = similar(lambda a, b: (a["topic_id"] == b["topic_id2"]) & (a["period"] != b["period2"]))
    return same_year.unionByName(same_number)


def topic_similarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the Bhattacharyya matrix columns, exact quartiles."""
    matrix = topic_bhattacharyya(spark, data_dir)
    return summary.describe_exact(matrix, ["topic_id", "topic_id2", "similarity"])


def topic_similarity_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the Bhattacharyya matrix, approximate quartiles."""
    matrix = topic_bhattacharyya(spark, data_dir)
    return summary.describe_approx(matrix, ["topic_id", "topic_id2", "similarity"])


# ------------------------------------------------------------------ evolution


def topic_adjacent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bhattacharyya similarity from each topic to topics one year later."""
    m = similarity.similarity_matrix(_terms(spark, data_dir), ["bhattacharyya"], period_gap=1)
    return m.withColumnRenamed("bhattacharyya", "similarity")


def topic_successor_bhattacharyya(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's most similar next-year topic by Bhattacharyya coefficient."""
    return evolution.best_successors(_terms(spark, data_dir), "bhattacharyya")


def topic_successor_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's most similar next-year topic by shared-term cosine."""
    return evolution.best_successors(_terms(spark, data_dir), "cosine")


def topic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense topic ids in (topic_id, period) order."""
    return evolution.topic_ids(_terms(spark, data_dir))


@dataclass
class Evolution:
    """The pieces of the evolution job, each materialised once."""

    ids: DataFrame
    successors: DataFrame
    edges: DataFrame
    labels: DataFrame
    extras: dict[str, DataFrame] = field(default_factory=dict)


def evolve(topic_terms: DataFrame) -> Evolution:
    """Ids, best successors, successor edges and families, computed once.

    Ids and edges are checkpointed: both are reused several times, and the
    id numbering must not be recomputed differently.
    """
    ids = cut_lineage(evolution.topic_ids(topic_terms))
    successors = evolution.best_successors(topic_terms, "bhattacharyya")
    edges = cut_lineage(evolution.evolution_edges(successors, ids))
    labels = evolution.topic_families(edges)
    return Evolution(ids, successors, edges, labels)


def topic_evolution_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-successor links as ``src, dst`` dense ids with their similarity."""
    terms = _terms(spark, data_dir)
    ids = evolution.topic_ids(terms)
    return evolution.evolution_edges(evolution.best_successors(terms), ids)


def topic_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic families: components of the successor graph, smallest-id labels."""
    return evolve(_terms(spark, data_dir)).labels


def topic_component_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successor edges tagged with their family label."""
    ev = evolve(_terms(spark, data_dir))
    return ev.edges.join(
        ev.labels.select(F.col("id").alias("src"), "component"), "src"
    ).select("src", "dst", "similarity", "component")


def topic_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: topic and edge counts and the years it spans."""
    ev = evolve(_terms(spark, data_dir))
    return evolution.family_summary(ev.edges, ev.labels, ev.ids)


def topic_family_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` heaviest words of each topic family across its years, to name it."""
    terms = _terms(spark, data_dir)
    ev = evolve(terms)
    members = ev.ids.join(ev.labels, "id").select(*TOPIC, "component")
    per_term = similarity.counted_rows(terms).join(members, TOPIC).groupBy("component", "term_id").agg(
        F.sum("weight").alias("weight")
    )
    heaviest = [order_key("weight").desc(), F.col("term_id").asc()]
    top = top_k_per_group(per_term, ["component"], k, heaviest, salt_by="term_id")
    return top.join(_words(spark, data_dir), "term_id", "left").select("component", "rank", "term_id", "weight", "term")


# ------------------------------------------------------------------ whole jobs


@dataclass
class JobResult:
    """A job's main table plus the side reports it can produce.

    Reports are built on demand with :meth:`report`, so a caller that only
    needs the table does not pay for summaries that checkpoint a matrix.
    """

    table: DataFrame
    builders: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)

    def report(self, name: str) -> DataFrame:
        return self.builders[name]()

    @property
    def report_names(self) -> list[str]:
        return list(self.builders)


def similarity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> JobResult:
    """Load topics, vocabulary and papers; build both similarity matrices.

    Reports: labelled topic terms, mean cosine, pairs with Bhattacharyya at
    least 0.9, those sharing topic number or year, and the matrix summary.
    The matrix and the reports are written as tables to ``out_dir`` or a
    fresh folder.
    """
    out_dir = out_dir or scratch_path(spark, "topic-similarity")
    loaded = _load_topic_terms(_terms(spark, data_dir))
    terms = loaded.rows
    vocab = read_table(spark, data_dir, "vocab")
    papers = _load_papers(read_table(spark, data_dir, "papers")).rows
    matrix = similarity.similarity_matrix(terms, ["cosine", "bhattacharyya"])
    matrix = written(matrix, out_dir, "similarity_matrix")
    bh = matrix.select(*PAIR, F.col("bhattacharyya").alias("similarity"))
    similar = _similar(bh, SIMILAR_THRESHOLD)
    builders: dict[str, Callable[[], DataFrame]] = {
        "labelled_terms": lambda: terms.join(vocab, terms["term_id"] == vocab["id"]).select(
            "period", "topic_id", "weight", "term"
        ),
        "mean_cosine": lambda: matrix.agg(F.avg("cosine").alias("mean")),
        "similar_pairs": lambda: similar,
        "same_id_or_period": lambda: similar.where(
            (F.col("topic_id") == F.col("topic_id2")) | (F.col("period") == F.col("period2"))
        ),
        "summary": lambda: summary.describe_exact(bh, ["topic_id", "topic_id2", "similarity"]),
        "papers": lambda: papers,
        "quarantine": lambda: loaded.rejected,
    }
    result = JobResult(matrix.select(*PAIR, "cosine", "bhattacharyya"), builders)
    for name in result.report_names:
        written(result.report(name), out_dir, name)
    return result


def topic_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine and Bhattacharyya of every topic pair sharing a term."""
    return similarity_report(spark, data_dir).table


def evolution_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> JobResult:
    """Per topic: dense id, best next-year successor and family label.

    Reports the similarity matrix summary; writes it, the ids, the successor
    edges and the family labels as tables to ``out_dir`` or a fresh folder.
    """
    out_dir = out_dir or scratch_path(spark, "topic-evolution")
    terms = _load_topic_terms(_terms(spark, data_dir)).rows
    ev = evolve(_terms(spark, data_dir))
    succ = ev.edges.select(
        F.col("src").alias("id"), F.col("dst").alias("successor_id"), "similarity"
    )
    table = (
        ev.ids.join(succ, "id", "left")
        .join(ev.labels, "id", "left")
        .select("topic_id", "period", "id", "successor_id", "similarity", "component")
    )
    matrix = similarity.similarity_matrix(terms, ["bhattacharyya"]).withColumnRenamed(
        "bhattacharyya", "similarity"
    )
    builders: dict[str, Callable[[], DataFrame]] = {
        "summary": lambda: summary.describe_exact(matrix, ["topic_id", "topic_id2", "similarity"]),
        "top_terms": lambda: topic_top_terms(spark, data_dir),
        "papers_by_category_year": lambda: papers_by_category_year(spark, data_dir),
        "ids": lambda: ev.ids,
        "edges": lambda: ev.edges,
        "components": lambda: ev.labels,
    }
    result = JobResult(table, builders)
    for name in ("ids", "edges", "components", "summary"):
        written(result.report(name), out_dir, name)
    return result


def topic_evolution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: id, best successor, similarity and family."""
    return evolution_report(spark, data_dir).table


def patterns_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Which topics continue, merge, split, appear or end.

    The table and a report that counts these topics per year are written to
    ``out_dir`` or a fresh folder.
    """
    out_dir = out_dir or scratch_path(spark, "topic-patterns")
    table = written(evolution.evolution_patterns(_terms(spark, data_dir)), out_dir, "patterns")
    by_year = written(evolution.patterns_by_year(table), out_dir, "by_year")
    return JobResult(table, {"by_year": lambda: by_year})


def topic_evolution_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: how many merge into it, how many it splits into, and the one that continues it."""
    return patterns_report(spark, data_dir).table


# ---------------------------------------------------------------- reference SQL
# The same results in plain SQL over tables named topic_terms, vocab and
# papers, computed over raw matched row pairs (no per-term folding).

_COUNTED = """c AS (SELECT * FROM topic_terms WHERE weight IS NOT NULL),
tot AS (SELECT topic_id, period, sum(weight) AS s, sum(weight * weight) AS s2 FROM c GROUP BY ALL),
p AS (SELECT c.topic_id, c.period, c.term_id, c.weight,
             CASE WHEN tot.s <> 0 THEN c.weight / tot.s END AS p,
             CASE WHEN regexp_full_match(c.period, '[0-9]{4}') THEN CAST(c.period AS INTEGER) END AS y
      FROM c JOIN tot USING (topic_id, period))"""

_PAIR_SUMS = f"""{_COUNTED},
m AS (SELECT a.topic_id, a.period, b.topic_id AS topic_id2, b.period AS period2,
             sum(a.weight * b.weight) AS dot, sum(a.weight * a.weight) AS sa, sum(b.weight * b.weight) AS sb,
             CASE WHEN bool_and(a.p IS NOT NULL AND b.p IS NOT NULL) THEN sum(sqrt(a.p * b.p)) END AS bh,
             CASE WHEN bool_or(a.weight = 0 OR b.weight = 0) THEN NULL
                  ELSE sum(CASE WHEN a.weight <> 0 AND b.weight <> 0 THEN a.weight * ln(a.weight / b.weight) END)
             END AS kl
      FROM p AS a JOIN p AS b ON a.term_id = b.term_id
      GROUP BY ALL)"""

_PAIR_COLS = "topic_id, period, topic_id2, period2"

TOPIC_ROWS_SQL = "SELECT topic_id, term_id, weight, period FROM topic_terms"
TOPIC_LIST_SQL = "SELECT DISTINCT topic_id, period FROM topic_terms ORDER BY topic_id, period"
TOPIC_TERM_LABELS_SQL = (
    "SELECT t.period, t.topic_id, t.weight, v.term FROM topic_terms AS t JOIN vocab AS v ON v.id = t.term_id"
)
WEIGHTED_TOPIC_TERMS_SQL = (
    "SELECT period, term_id, topic_id, weight FROM topic_terms WHERE weight IS NOT NULL"
)
DISTINCT_PAPERS_SQL = """SELECT paper_id, period, title, categories, abstract,
       timezone('UTC', updated_at) AS updated_at
FROM papers QUALIFY row_number() OVER (PARTITION BY paper_id) = 1"""
PAPERS_BY_CATEGORY_YEAR_SQL = f"""SELECT categories[1] AS category, period, count(*) AS papers
FROM ({DISTINCT_PAPERS_SQL}) AS p WHERE categories[1] IS NOT NULL GROUP BY 1, 2"""
TOPIC_PROBABILITIES_SQL = f"WITH {_COUNTED}\nSELECT period, term_id, topic_id, p FROM p"
TOPIC_TOP_TERMS_SQL = f"""WITH {_COUNTED},
w AS (SELECT topic_id, period, term_id, sum(weight) AS weight FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic_id, period ORDER BY weight DESC, term_id) AS rank FROM w),
words AS (SELECT id, min(term) AS term FROM vocab GROUP BY id)
SELECT topic_id, period, CAST(rank AS INTEGER) AS rank, term_id, weight, words.term
FROM r LEFT JOIN words ON words.id = r.term_id WHERE rank <= 10"""
SHARED_TERMS_SQL = f"""WITH {_COUNTED}
SELECT a.topic_id, a.period, b.topic_id AS topic_id2, b.period AS period2, a.term_id,
       a.weight, b.weight AS weight2
FROM c AS a JOIN c AS b ON a.term_id = b.term_id"""
SHARED_TERM_COSINE_SQL = f"""WITH {_PAIR_SUMS}
SELECT {_PAIR_COLS}, CASE WHEN sqrt(sa * sb) <> 0 THEN dot / sqrt(sa * sb) END AS similarity FROM m"""
FULL_COSINE_SQL = f"""WITH {_PAIR_SUMS}
SELECT m.topic_id, m.period, m.topic_id2, m.period2,
       CASE WHEN sqrt(ta.s2 * tb.s2) <> 0 THEN dot / sqrt(ta.s2 * tb.s2) END AS similarity
FROM m JOIN tot AS ta ON ta.topic_id = m.topic_id AND ta.period = m.period
       JOIN tot AS tb ON tb.topic_id = m.topic_id2 AND tb.period = m.period2"""
MEAN_SHARED_TERM_COSINE_SQL = f"SELECT avg(similarity) AS mean FROM ({SHARED_TERM_COSINE_SQL}) AS t"
BHATTACHARYYA_SQL = f"WITH {_PAIR_SUMS}\nSELECT {_PAIR_COLS}, bh AS similarity FROM m"
KL_SCORE_SQL = f"WITH {_PAIR_SUMS}\nSELECT {_PAIR_COLS}, kl AS score FROM m"
SIMILAR_PAIRS_SQL = f"SELECT * FROM ({BHATTACHARYYA_SQL}) AS t WHERE round(similarity, 9) >= 0.9"
SIMILAR_SAME_ID_OR_PERIOD_SQL = (
    f"SELECT * FROM ({SIMILAR_PAIRS_SQL}) AS t WHERE topic_id = topic_id2 OR period = period2"
)
COSINE_AND_BHATTACHARYYA_SQL = f"""WITH {_PAIR_SUMS}
SELECT {_PAIR_COLS}, CASE WHEN sqrt(sa * sb) <> 0 THEN dot / sqrt(sa * sb) END AS cosine, bh AS bhattacharyya
FROM m"""
BHATTACHARYYA_SUMMARY_SQL = f"""WITH mat AS ({BHATTACHARYYA_SQL}),
long AS (SELECT 'topic_id' AS col, CAST(topic_id AS DOUBLE) AS v FROM mat
         UNION ALL SELECT 'topic_id2', CAST(topic_id2 AS DOUBLE) FROM mat
         UNION ALL SELECT 'similarity', similarity FROM mat),
r AS (SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY v) AS rk,
             count(*) OVER (PARTITION BY col) AS n
      FROM long WHERE v IS NOT NULL)
SELECT col AS "column", count(*) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       min(CASE WHEN rk = greatest(ceil(0.25 * n), 1) THEN v END) AS q1,
       min(CASE WHEN rk = greatest(ceil(0.5 * n), 1) THEN v END) AS median,
       min(CASE WHEN rk = greatest(ceil(0.75 * n), 1) THEN v END) AS q3,
       max(v) AS max
FROM r GROUP BY col"""

_NEXT_YEAR = f"""{_COUNTED},
adj AS (SELECT a.topic_id, a.period, b.topic_id AS topic_id2, b.period AS period2,
               CASE WHEN bool_and(a.p IS NOT NULL AND b.p IS NOT NULL) THEN sum(sqrt(a.p * b.p)) END AS bh,
               sum(a.weight * b.weight) AS dot, sum(a.weight * a.weight) AS sa, sum(b.weight * b.weight) AS sb
        FROM p AS a JOIN p AS b ON a.term_id = b.term_id AND b.y = a.y + 1
        GROUP BY ALL)"""


def _successor_sql(measure: str) -> str:
    sim = "bh" if measure == "bhattacharyya" else "CASE WHEN sqrt(sa * sb) <> 0 THEN dot / sqrt(sa * sb) END"
    return f"""WITH {_NEXT_YEAR},
cand AS (SELECT {_PAIR_COLS}, {sim} AS similarity FROM adj)
SELECT topic_id, period, topic_id2, period2, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY topic_id, period
                               ORDER BY round(similarity, 9) DESC, topic_id2) AS rn
  FROM cand WHERE similarity IS NOT NULL) AS ranked_candidates
WHERE rn = 1"""


NEXT_YEAR_BHATTACHARYYA_SQL = f"WITH {_NEXT_YEAR}\nSELECT {_PAIR_COLS}, bh AS similarity FROM adj"
SUCCESSOR_BHATTACHARYYA_SQL = _successor_sql("bhattacharyya")
SUCCESSOR_COSINE_SQL = _successor_sql("cosine")
EVOLUTION_PATTERNS_SQL = f"""WITH {_NEXT_YEAR},
cand AS (SELECT *, round(bh, 9) AS r FROM adj WHERE bh IS NOT NULL),
onward AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY topic_id, period ORDER BY r DESC, topic_id2) = 1),
back AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY topic_id2, period2 ORDER BY r DESC, topic_id) = 1)
SELECT t.topic_id, t.period,
       (SELECT count(*) FROM onward o WHERE o.topic_id2 = t.topic_id AND o.period2 = t.period) AS merged_from,
       (SELECT count(*) FROM back b WHERE b.topic_id = t.topic_id AND b.period = t.period) AS split_into,
       (SELECT max(o.topic_id2) FROM onward o JOIN back b USING (topic_id, period, topic_id2, period2)
        WHERE o.topic_id = t.topic_id AND o.period = t.period) AS continued_in
FROM (SELECT DISTINCT topic_id, period FROM topic_terms WHERE regexp_full_match(period, '[0-9]{{4}}')) AS t"""
DENSE_TOPIC_IDS_SQL = """SELECT topic_id, period, row_number() OVER (ORDER BY topic_id, period) - 1 AS id
FROM (SELECT DISTINCT topic_id, period FROM topic_terms) AS t"""

_EVOLUTION = f"""ids AS ({DENSE_TOPIC_IDS_SQL}),
succ AS ({SUCCESSOR_BHATTACHARYYA_SQL}),
edges AS (SELECT a.id AS src, b.id AS dst, succ.similarity
          FROM succ JOIN ids AS a ON a.topic_id = succ.topic_id AND a.period = succ.period
                    JOIN ids AS b ON b.topic_id = succ.topic_id2 AND b.period = succ.period2),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(v, r) AS (SELECT a, a FROM und UNION SELECT und.b, reach.r FROM reach JOIN und ON und.a = reach.v),
labels AS (SELECT v AS id, min(r) AS component FROM reach GROUP BY v)"""

EVOLUTION_EDGES_SQL = f"WITH RECURSIVE {_EVOLUTION}\nSELECT src, dst, similarity FROM edges"
TOPIC_COMPONENTS_SQL = f"WITH RECURSIVE {_EVOLUTION}\nSELECT id, component FROM labels"
COMPONENT_EDGES_SQL = f"""WITH RECURSIVE {_EVOLUTION}
SELECT src, dst, similarity, component FROM edges JOIN labels ON labels.id = edges.src"""
FAMILY_SUMMARY_SQL = f"""WITH RECURSIVE {_EVOLUTION},
fam AS (SELECT component, count(*) AS n_topics,
               CAST(min(CASE WHEN regexp_full_match(period, '[0-9]{{4}}') THEN CAST(period AS INTEGER) END) AS INTEGER) AS first_year,
               CAST(max(CASE WHEN regexp_full_match(period, '[0-9]{{4}}') THEN CAST(period AS INTEGER) END) AS INTEGER) AS last_year
        FROM labels JOIN ids USING (id) GROUP BY component),
fe AS (SELECT component, count(*) AS n_edges FROM edges JOIN labels ON labels.id = edges.src GROUP BY component)
SELECT component, n_topics, CAST(coalesce(n_edges, 0) AS BIGINT) AS n_edges, first_year, last_year
FROM fam LEFT JOIN fe USING (component)"""
EVOLUTION_REPORT_SQL = f"""WITH RECURSIVE {_EVOLUTION}
SELECT ids.topic_id, ids.period, ids.id, edges.dst AS successor_id, edges.similarity, labels.component
FROM ids LEFT JOIN edges ON edges.src = ids.id LEFT JOIN labels ON labels.id = ids.id"""
FAMILY_TOP_TERMS_SQL = f"""WITH RECURSIVE {_EVOLUTION},
w AS (SELECT component, term_id, sum(weight) AS weight
      FROM topic_terms JOIN ids USING (topic_id, period) JOIN labels USING (id)
      WHERE weight IS NOT NULL GROUP BY component, term_id),
r AS (SELECT *, row_number() OVER (PARTITION BY component ORDER BY round(weight, 9) DESC, term_id) AS rank FROM w),
words AS (SELECT id, min(term) AS term FROM vocab GROUP BY id)
SELECT component, CAST(rank AS INTEGER) AS rank, term_id, weight, words.term
FROM r LEFT JOIN words ON words.id = r.term_id WHERE rank <= 10"""

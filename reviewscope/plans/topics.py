"""Themes in low-score reviews: TF-IDF, NMF, assignment and theme scorecards.

Plan: candidate low-score reviews -> word/bigram TF-IDF with a bounded
vocabulary -> distributed NMF into k themes -> each review to its strongest
theme -> per-theme size, rating, breadth, 7/30-day growth, priority,
representative review and top titles/categories, all as grouped aggregates
(no per-theme loop).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.functions import labels
from reviewscope.functions.labels import round_even
from reviewscope.operators import nmf
from reviewscope.operators.ngrams import with_terms
from reviewscope.operators.tfidf import tfidf_vectors, vocabulary
from reviewscope.operators.themes import with_best_theme
from reviewscope.plans.base import DEDUPE_KEY, load_base
from reviewscope.plans.common import days_before, job
from reviewscope.sources.sinks import shared_dir
from reviewscope.sources.tables import read_table

MIN_CLEAN_CHARS = 8
MIN_THEME_ROWS = 20
TFIDF_MIN_DF = 5
TFIDF_MIN_DF_SHARE = 0.001
TFIDF_MAX_FEATURES = 5000
NMF_SEED = 42
NMF_MAX_ITER = 400
TERMS_PER_THEME = 8
NAME_TERMS = 3
CORE_TERMS = 6
REPRESENTATIVE_CHARS = 260
TOP_VALUES = 3
# Name of a theme none of whose top terms is known.
FALLBACK_THEME_NAME = "other issues"

CANDIDATE_COLUMNS = DEDUPE_KEY + ["title", "primary_category", "helpful_count"]


def candidates_of(base: DataFrame) -> DataFrame:
    """Low-score, non-empty, normal-length reviews with at least 8 normalised characters."""
    return base.where(F.col("is_low_score") & ~F.col("is_empty_review") & ~F.col("is_abnormal_text")
                      & (F.length("review_text_clean") >= MIN_CLEAN_CHARS))


def topic_count_for(n: int) -> int:
    if n < 200:
        return min(4, max(2, n // 40))
    return int(min(12, max(6, math.floor(math.sqrt(n / 300)))))


def topic_count_expr(n: Column) -> Column:
    small = F.least(F.lit(4), F.greatest(F.lit(2), F.floor(n / 40)))
    large = F.least(F.lit(12), F.greatest(F.lit(6), F.floor(F.sqrt(n / 300))))
    return F.when(n < 200, small).otherwise(large).cast("int")


def tfidf_of(cands: DataFrame, stop_words: DataFrame, carry=()):
    """(one row per candidate holding a vocabulary term: review_id, ``carry``, 'vec'; stored vocabulary)."""
    n_docs = cands.agg(F.count(F.lit(1))).scalar()
    vocab = _checkpointed(vocabulary(cands, "review_text_clean", n_docs, TFIDF_MIN_DF, TFIDF_MIN_DF_SHARE, TFIDF_MAX_FEATURES, stop_words))
    docs = with_terms(cands, "review_text_clean", stop_words)
    return tfidf_vectors(docs, "review_id", "terms", vocab, carry), vocab


# ---------------------------------------------------------------- theme scorecards

def window_counts(dated: DataFrame, days: int, anchor: Column):
    recent_start = days_before(anchor, days - 1)
    prev_start = days_before(anchor, 2 * days - 1)
    recent = F.col("review_date") >= recent_start
    previous = (F.col("review_date") >= prev_start) & (F.col("review_date") < recent_start)
    return F.count_if(F.coalesce(recent, F.lit(False))), F.count_if(F.coalesce(previous, F.lit(False)))


def theme_growth(recent: Column, previous: Column) -> Column:
    return F.when((previous == 0) & (recent > 0), F.lit(1.0)).otherwise(
        (recent - previous).cast("double") / F.greatest(previous, F.lit(1)))


def top_values(rows: DataFrame, theme: str, col: str, out: str, n: int = TOP_VALUES) -> DataFrame:
    """The n most frequent values of ``col`` per theme (ties by value) joined with ' | '."""
    counts = rows.groupBy(theme, col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(theme).orderBy(F.desc("_c"), F.asc(col))
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return top.groupBy(theme).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("_r", col))), lambda s: s[col]), " | ").alias(out))


def theme_scorecard(rows: DataFrame, theme: str, population: DataFrame | None = None) -> DataFrame:
    """Size, rating, breadth, growth and priority per theme (themes under 20 rows dropped).

    Totals (all candidates N, their distinct titles T, the latest date) come
    from ``population`` when given, else from ``rows``.
    """
    pop = rows if population is None else population
    anchor = pop.agg(F.max("review_date")).scalar()
    n_all = pop.agg(F.count(F.lit(1))).scalar()
    titles_all = pop.agg(F.count_distinct("title")).scalar()
    r7, p7 = window_counts(rows, 7, anchor)
    r30, p30 = window_counts(rows, 30, anchor)
    agg = rows.groupBy(theme).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("review_score").alias("average_rating"),
        F.count_distinct("title").alias("unique_titles"),
        r7.alias("recent_7d_count"), p7.alias("_p7"), r30.alias("recent_30d_count"), p30.alias("_p30"))
    agg = agg.where(F.col("review_count") >= MIN_THEME_ROWS)
    g7 = theme_growth(F.col("recent_7d_count"), F.col("_p7"))
    g30 = theme_growth(F.col("recent_30d_count"), F.col("_p30"))
    priority = 100 * (0.40 * F.col("review_count") / n_all
                      + 0.25 * labels.clamp01((5 - F.col("average_rating")) / 4)
                      + 0.20 * labels.clamp01((g30 + 1) / 2)
                      + 0.15 * F.col("unique_titles") / F.greatest(titles_all, F.lit(1)))
    scored = agg.select(
        theme, "review_count", "average_rating", "unique_titles", "recent_7d_count",
        round_even(g7, 4).alias("recent_7d_growth_rate"), "recent_30d_count",
        round_even(g30, 4).alias("recent_30d_growth_rate"), round_even(priority, 2).alias("priority_score"),
        labels.growth_label(g30).alias("trend_label"))
    titles = top_values(rows, theme, "title", "top_titles")
    return scored.join(titles, theme, "left").withColumn(
        "priority_level", labels.priority_level(F.col("priority_score")))


def representatives(rows: DataFrame, theme: str, strength: str) -> DataFrame:
    """Representative row per theme: greatest strength, most helpful, latest, then smallest text and keys."""
    key = F.struct(
        (-F.col(strength).cast("double")).alias("a"), (-F.col("helpful_count")).alias("b"),
        F.col("review_date").isNull().alias("c0"),
        (-F.coalesce(F.unix_micros("review_date"), F.lit(0))).alias("c"),
        F.col("review_text_clean").alias("d"), F.col("source_key").alias("e"), F.col("item_id").alias("f"),
        F.col("review_score").alias("g"))
    kept = rows.groupBy(theme).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct("review_text", "title"), key).alias("_best"))
    return kept.where(F.col("_n") >= MIN_THEME_ROWS).select(
        theme, F.substring("_best.review_text", 1, REPRESENTATIVE_CHARS).alias("representative_review"),
        F.col("_best.title").alias("representative_title"))


def filter_themes(themes: DataFrame, categories=(), titles=()) -> DataFrame:
    """Themes whose name, top titles or representative title contain any given text (case ignored)."""
    needles = [v.lower() for v in list(categories) + list(titles)]
    if not needles:
        return themes

    def hit(text: Column) -> Column:
        low = F.lower(F.coalesce(text, F.lit("")))
        return reduce_or([low.contains(F.lit(n)) for n in needles])

    parts = F.split(F.coalesce(F.col("top_titles"), F.lit("")), r" \| ")
    cond = (hit(F.col("theme")) | F.exists(parts, hit) | hit(F.col("representative_title")))
    return themes.where(cond)


def reduce_or(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


# ---------------------------------------------------------------- model run

def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def weighted_candidates(base: DataFrame, stop_words: DataFrame):
    """(Candidates of ``base``; their TF-IDF rows as review_id, idx, w; the vocabulary).

    The rows and the vocabulary are kept in the shared folder, as every pass reads them.
    """
    cands = candidates_of(base).select(*CANDIDATE_COLUMNS, "review_text", "review_id")
    vecs, vocab = tfidf_of(cands.select("review_id", "review_text_clean"), stop_words)
    vecs = vecs.select("review_id", F.transform("vec", lambda e: e["idx"]).alias("idx"),
                       F.transform("vec", lambda e: e["weight"]).alias("w"))
    return cands, _checkpointed(vecs), vocab


def discover(spark: SparkSession, base: DataFrame, stop_words: DataFrame, seed: int = NMF_SEED,
             max_iter: int = NMF_MAX_ITER):
    """Run TF-IDF + NMF over the candidates of ``base``.

    Returns (assigned candidates, vocabulary, model) where assigned rows carry
    topic_id and topic_strength; the assigned rows are checkpointed to the
    shared folder so later aggregations do not re-run the model.
    """
    cands, vecs, vocab = weighted_candidates(base, stop_words)
    n = cands.count()
    n_terms = vocab.count()
    model = None
    if n_terms > 0 and vecs.count() > 0:
        k = min(topic_count_for(n), n_terms)
        model = nmf.fit(vecs, "idx", "w", n_terms, k, seed=seed, max_iter=max_iter)
        topics = nmf.assign(vecs, "idx", "w", model).select("review_id", "topic_id", "topic_strength")
    else:
        topics = vecs.select("review_id", F.lit(None).cast("int").alias("topic_id"),
                             F.lit(0.0).alias("topic_strength"))
    assigned = cands.join(topics, "review_id", "left").withColumn(
        "topic_strength", F.coalesce(F.col("topic_strength"), F.lit(0.0)))
    return _checkpointed(assigned), vocab, model


def terms_of(spark: SparkSession, vocab: DataFrame, model) -> DataFrame:
    """Top eight terms per theme by weight; the first three name the theme."""
    if model is None:
        return spark.createDataFrame([], "topic_id int, rank int, term string, weight double")
    H = model.components
    rows = []
    for t in range(H.shape[0]):
        order = sorted(range(H.shape[1]), key=lambda j: (-H[t, j], j))[:TERMS_PER_THEME]
        rows += [(t, r + 1, int(j), float(H[t, j])) for r, j in enumerate(order)]
    top = spark.createDataFrame(rows, "topic_id int, rank int, idx int, weight double")
    # k x 8 rows: a bounded broadcast side.
    return vocab.join(F.broadcast(top), "idx").select("topic_id", "rank", "term", "weight")


def summary_of(assigned: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per theme: name, keywords, representative, size, rating, breadth, growth, priority."""
    rows = assigned.where(F.col("topic_id").isNotNull())
    score = theme_scorecard(rows, "topic_id", population=assigned)
    reps = representatives(rows, "topic_id", "topic_strength")
    cats = top_values(rows, "topic_id", "primary_category", "top_categories")
    names = terms.groupBy("topic_id").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("_t"))
    names = names.select(
        "topic_id",
        F.array_join(F.transform(F.slice("_t", 1, NAME_TERMS), lambda s: s["term"]), " / ").alias("topic_name"),
        F.array_join(F.transform(F.slice("_t", 1, CORE_TERMS), lambda s: s["term"]), " | ").alias("core_keywords"))
    out = (score.join(reps, "topic_id", "left").join(cats, "topic_id", "left").join(names, "topic_id", "left"))
    return out.select(
        "topic_id", F.coalesce(F.nullif(F.col("topic_name"), F.lit("")), F.lit(FALLBACK_THEME_NAME))
        .alias("topic_name"), "core_keywords", "representative_review", "representative_title",
        "review_count", round_even(F.col("average_rating"), 4).alias("average_rating"), "unique_titles",
        "top_categories", "top_titles", "recent_7d_count",
        "recent_7d_growth_rate", "recent_30d_count", "recent_30d_growth_rate", "priority_score",
        "priority_level", "trend_label", F.lit("tfidf_nmf").alias("analysis_method"))


# ---------------------------------------------------------------- fixed complaint themes

def themed_of(cands: DataFrame, stop_words: DataFrame, theme_terms: DataFrame) -> DataFrame:
    """The candidates that hold a listed term, with their strongest theme and its strength."""
    return with_best_theme(with_terms(cands, "review_text_clean", stop_words), "terms", theme_terms).drop("terms")


def theme_summary_of(cands: DataFrame, stop_words: DataFrame, theme_terms: DataFrame) -> DataFrame:
    """One row per complaint theme of ``theme_terms`` with at least 20 reviews, laid out like discovered themes."""
    rows = _checkpointed(themed_of(cands, stop_words, theme_terms))
    listed = theme_terms.groupBy("theme").agg(
        F.transform(F.sort_array(F.collect_list(F.struct((-F.col("weight")).alias("w"), "term"))), lambda t: t["term"]).alias("terms"))
    names = listed.select("theme", F.array_join(F.slice("terms", 1, NAME_TERMS), " / ").alias("topic_name"),
                          F.array_join(F.slice("terms", 1, CORE_TERMS), " | ").alias("core_keywords"))
    return (theme_scorecard(rows, "theme", population=cands).join(names, "theme")
            .join(representatives(rows, "theme", "strength"), "theme")
            .join(top_values(rows, "theme", "primary_category", "top_categories"), "theme", "left")
            .select("theme", "topic_name", "core_keywords", "representative_review", "representative_title", "review_count",
                    round_even(F.col("average_rating"), 4).alias("average_rating"), "unique_titles", "top_categories", "top_titles",
                    "recent_7d_count", "recent_7d_growth_rate", "recent_30d_count", "recent_30d_growth_rate",
                    "priority_score", "priority_level", "trend_label"))


# ---------------------------------------------------------------- queries

@job
def topic_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-score reviews that feed theme discovery (every qualifying row, no cap)."""
    return candidates_of(load_base(spark, data_dir)).select(*CANDIDATE_COLUMNS)


@job
def topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of themes to extract from the number of candidates."""
    n = candidates_of(load_base(spark, data_dir)).agg(F.count(F.lit(1)).alias("candidate_rows"))
    return n.select("candidate_rows", topic_count_expr(F.col("candidate_rows")).alias("topic_count"))


@job
def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weight of every vocabulary term in every candidate review."""
    cands = candidates_of(load_base(spark, data_dir)).select("review_id", *DEDUPE_KEY)
    vecs, _ = tfidf_of(cands, read_table(spark, data_dir, "stop_words"), carry=DEDUPE_KEY)
    return vecs.select(*DEDUPE_KEY, F.inline("vec")).select(*DEDUPE_KEY, "term", "weight")


@job
def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theme-term weights of the fitted factorisation, with passes run and final loss."""
    _, vocab, model = discover(spark, load_base(spark, data_dir), read_table(spark, data_dir, "stop_words"))
    if model is None:
        return spark.createDataFrame([], "topic_id int, term string, weight double, n_iter int, loss double")
    H = model.components
    rows = [(t, int(j), float(H[t, j])) for t in range(H.shape[0]) for j in range(H.shape[1]) if H[t, j] > 1e-12]
    weights = spark.createDataFrame(rows, "topic_id int, idx int, weight double")
    return weights.join(vocab, "idx").select(
        "topic_id", "term", "weight", F.lit(model.n_iter).alias("n_iter"), F.lit(model.loss).alias("loss"))


@job
def topic_start_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main directions of the candidates, as the term weights that the factorisation starts from."""
    cands, vecs, vocab = weighted_candidates(load_base(spark, data_dir), read_table(spark, data_dir, "stop_words"))
    n, n_terms = cands.count(), vocab.count()
    weights, sizes = [], []
    if n_terms and not vecs.isEmpty():
        start = nmf.start_of(vecs, "idx", "w", n_terms, min(topic_count_for(n), n_terms), n_rows=n, seed=NMF_SEED)
        weights, sizes = list(enumerate(start.components.T.tolist())), start.singular_values.tolist()
    # One row per vocabulary term, of which there are at most a few thousand.
    weights = spark.createDataFrame(weights, "idx int, weights array<double>")
    return (vocab.join(weights, "idx").select("term", F.posexplode("weights").alias("place", "weight"))
            .select((F.col("place") + 1).alias("component"), "term",
                    F.get(F.lit(sizes).cast("array<double>"), "place").alias("singular_value"), "weight"))


@job
def topic_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate review with its strongest theme and that strength (null theme: no known term)."""
    assigned, _, _ = discover(spark, load_base(spark, data_dir), read_table(spark, data_dir, "stop_words"))
    return assigned.select(*DEDUPE_KEY, "review_id", "topic_id", "topic_strength")


@job
def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top eight keywords per theme by weight."""
    _, vocab, model = discover(spark, load_base(spark, data_dir), read_table(spark, data_dir, "stop_words"))
    return terms_of(spark, vocab, model)


@job
def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theme table: name, keywords, representative, size, rating, breadth, growth and priority."""
    assigned, vocab, model = discover(spark, load_base(spark, data_dir),
                                      read_table(spark, data_dir, "stop_words"))
    return summary_of(assigned, terms_of(spark, vocab, model))


@job
def theme_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-score reviews by the complaint themes that the table ``theme_terms`` lists."""
    cands = candidates_of(load_base(spark, data_dir)).select(*CANDIDATE_COLUMNS, "review_text", "review_id")
    return theme_summary_of(cands, read_table(spark, data_dir, "stop_words"), read_table(spark, data_dir, "theme_terms"))


@job
def topic_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theme scorecard with primary category standing in for the theme."""
    rows = candidates_of(load_base(spark, data_dir)).withColumn("theme", F.col("primary_category"))
    return theme_scorecard(rows, "theme").select(
        "theme", "review_count", round_even(F.col("average_rating"), 4).alias("average_rating"), "unique_titles", "top_titles", "recent_7d_count",
        "recent_7d_growth_rate", "recent_30d_count", "recent_30d_growth_rate", "priority_score",
        "priority_level", "trend_label")


@job
def topic_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representative review per stand-in theme (primary category), strength = word count."""
    rows = candidates_of(load_base(spark, data_dir)).withColumn("theme", F.col("primary_category"))
    return representatives(rows, "theme", "review_word_count")


@job
def filter_topics(spark: SparkSession, data_dir: str, categories=("puzzle",), titles=("pixel",)) -> DataFrame:
    """Themes matching any selected category or title text (case ignored, literal)."""
    rows = candidates_of(load_base(spark, data_dir)).withColumn("theme", F.col("primary_category"))
    themes = theme_scorecard(rows, "theme").join(representatives(rows, "theme", "review_word_count"),
                                                 "theme", "left")
    return filter_themes(themes, categories, titles).select("theme", "priority_score")

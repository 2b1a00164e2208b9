"""Question answering over the analysis results.

* Passages: item description paragraphs, and a corpus rendered from the
  theme table, the aggregate tables and the digest.
* Routing: keyword families send a question to fixed result tables.
* Similarity: character n-gram TF-IDF cosine, top 8 per question, for all
  questions at once (in blocks, not a loop over questions).
* Answers: the question plus its first four passages and their sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.functions import text as text_fn
from reviewscope.functions.parse import strip_edges
from reviewscope.operators.char_ngrams import retrieve
from reviewscope.operators.numbering import numbered
from reviewscope.plans import aggregates as agg
from reviewscope.plans.common import job, materialize
from reviewscope.plans.digest import context_tables, context_of, digest_of
from reviewscope.plans.ingest import latest_items, paired_sources
from reviewscope.sources.tables import read_table

TOP_K = 8
ANSWER_PASSAGES = 4
PASSAGE_CHARS = 500

# Keyword families that route a question to saved result tables, in route order.
ROUTES = [
    ("topics", ["主题", "问题", "差评", "低分"]),
    ("rating_drops", ["下降", "下滑", "恶化", "变差"]),
    ("categories", ["分类", "品类", "category"]),
    ("titles", ["标题", "app", "game", "应用", "游戏"]),
    ("insight_cards", ["建议", "周报", "预警", "风险"]),
]


def paragraphs(col: Column, sep: str = "\n\n") -> Column:
    """Trimmed non-empty pieces of ``col`` split at ``sep`` (null gives none)."""
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), sep, -1), strip_edges)
    return F.filter(pieces, lambda p: p != F.lit(""))


def description_chunks_of(items: DataFrame) -> DataFrame:
    return items.select("source_key", "item_id", F.posexplode(paragraphs(F.col("description"))).alias("pos", "text")) \
                .select("source_key", "item_id", (F.col("pos") + 1).cast("int").alias("paragraph_no"), "text")


def question_text(col: Column) -> Column:
    return F.lower(text_fn.clean_text(col))


def routes_of(questions: DataFrame) -> DataFrame:
    """(question_id, route, route_order) for every keyword family a question hits."""
    table = F.array(*[F.struct(F.lit(name).alias("route"), F.lit(i + 1).alias("route_order"),
                               F.array(*[F.lit(k) for k in kws]).alias("kws"))
                      for i, (name, kws) in enumerate(ROUTES)])
    q = questions.select("question_id", question_text(F.col("question")).alias("_q"), F.explode(table).alias("r"))
    hit = F.exists(F.col("r.kws"), lambda k: F.col("_q").contains(k))
    return q.where(hit).select("question_id", "r.route", F.col("r.route_order").cast("int").alias("route_order"))


# ---------------------------------------------------------------- corpus rendering

def _kv_text(df: DataFrame) -> Column:
    parts = [F.when(F.col(c).isNotNull() & (F.col(c).cast("string") != ""),
                    F.concat(F.lit(f"{c}="), F.col(c).cast("string"))) for c in df.columns]
    return F.concat_ws("; ", *parts)


def _meta(df: DataFrame) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(c) for c in df.columns]),
                             F.array(*[F.col(c).cast("string") for c in df.columns]))


def _render(df: DataFrame, source: str, order: list[Column], n: int | None = None, by_title: bool = False) -> DataFrame:
    """The rows of a result table (its first ``n``) as passages. Tables with a row for each
    title may be large and are numbered in ranges."""
    rows = df if n is None else df.orderBy(*order).limit(n)
    ranked = numbered(rows, order, "_row") if by_title else rows.withColumn("_row", F.row_number().over(Window.orderBy(*order)))
    body = df.columns
    view = ranked.select(*body, "_row")
    return view.select(F.lit(source).alias("source"), F.col("_row").cast("int").alias("row_no"),
                       _kv_text(df).alias("text"), _meta(df).alias("metadata"))


def corpus_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    from reviewscope.plans.base import load_base
    t = context_tables(spark, data_dir)
    base = load_base(spark, data_dir)
    extra = {
        "trend_weekly": agg.trend_of(base, "week"), "trend_monthly": agg.trend_of(base, "month"),
        "category_sentiment": agg.category_sentiment_of(base),
        "title_sentiment": agg.title_sentiment_of(base),
        "text_length_by_bucket": agg.text_length_by_bucket_of(base),
    }
    t.update({name: materialize(df) for name, df in extra.items()})
    t["digest"] = materialize(digest_of(context_of(t)))
    return t


def corpus_of(t: dict[str, DataFrame]) -> DataFrame:
    """(chunk_id, source, row_no, text, metadata) passages; chunk_id is stable across runs."""
    parts = [
        _render(t["themes"], "themes", [F.desc("priority_score"), F.desc("review_count"), F.asc("topic_id")]),
        _render(t["rating_drops"], "recent_rating_drop",
                [F.desc("rating_drop"), F.desc("recent_review_count"), F.asc("title")], by_title=True),
        _render(t["categories"], "category_summary", [F.desc("review_count"), F.asc("primary_category")]),
        _render(t["titles"], "title_summary", [F.desc("review_count"), F.asc("title")], by_title=True),
        _render(t["keywords"], "low_score_keywords", [F.asc("rank")]),
        _render(t["sentiment"], "sentiment_distribution", [F.desc("review_count")]),
        _render(t["trend_weekly"], "trend_weekly", [F.desc("period_start")]),
        _render(t["trend_monthly"], "trend_monthly", [F.desc("period_start")]),
        _render(t["category_sentiment"], "category_sentiment", [F.desc("review_count"), F.asc("primary_category")]),
        _render(t["title_sentiment"], "title_sentiment", [F.desc("review_count"), F.asc("title")], by_title=True),
        _render(t["text_length_by_bucket"], "text_length_by_bucket", [F.asc("rating_bucket")]),
        t["digest"].select(F.lit("weekly_digest").alias("source"),
                           F.row_number().over(Window.orderBy("section", "ordinal")).cast("int").alias("row_no"),
                           "text", F.create_map(F.lit("section"), F.col("section")).alias("metadata")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("chunk_id", F.xxhash64("source", "text")).select(
        "chunk_id", "source", "row_no", "text", "metadata")


# Result table each route returns, and its columns ranked descending.
ROUTE_TABLES = {
    "topics": ("themes", ["recent_30d_count", "priority_score", "review_count"]),
    "rating_drops": ("recent_rating_drop", ["rating_drop", "recent_review_count"]),
    "categories": ("category_summary", ["low_score_ratio", "review_count"]),
    "titles": ("title_summary", ["low_score_ratio", "review_count"]),
}


# What settles ties in those orders.
KEYS = {"topics": "topic_id", "rating_drops": "title", "categories": "primary_category", "titles": "title"}


def route_chunks_of(t: dict[str, DataFrame]) -> DataFrame:
    """(route, row_no, source, text): the fixed passages each route returns (bounded, <= 8 per table)."""
    keys = {"topics": "themes", "rating_drops": "rating_drops", "categories": "categories", "titles": "titles"}
    parts = []
    for route, (source, order) in ROUTE_TABLES.items():
        r = _render(t[keys[route]], source, [F.desc(c) for c in order] + [F.asc(KEYS[route])], TOP_K)
        parts.append(r.select(F.lit(route).alias("route"), "row_no", "source", "text"))
    parts.append(t["digest"].select(
        F.lit("insight_cards").alias("route"),
        F.row_number().over(Window.orderBy("section", "ordinal")).cast("int").alias("row_no"),
        F.lit("weekly_digest").alias("source"), F.concat("section", F.lit(": "), "text").alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def routed_passages(questions: DataFrame, route_chunks: DataFrame) -> DataFrame:
    """First 8 distinct (source, text) passages over the routes a question hits, score 1.0."""
    routes = routes_of(questions)
    # Route passages are at most 8 per table plus the digest lines: a bounded broadcast side.
    hits = routes.join(F.broadcast(route_chunks), "route")
    first = hits.groupBy("question_id", "source", "text").agg(
        F.min(F.struct("route_order", "row_no")).alias("_o"))
    w = Window.partitionBy("question_id").orderBy("_o")
    return (first.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_K)
            .select("question_id", F.col("rank").cast("int"), "source",
                    F.substring(text_fn.clean_text(F.col("text")), 1, PASSAGE_CHARS).alias("text"),
                    F.lit(1.0).alias("score")))


def similar_passages(questions: DataFrame, corpus: DataFrame) -> DataFrame:
    chunks = corpus.select("chunk_id", "source", "text").dropDuplicates(["chunk_id"])
    top = retrieve(chunks, ["chunk_id"], "text", questions.select("question_id", "question"),
                   "question_id", "question", TOP_K)
    return top.join(chunks, "chunk_id").select(
        "question_id", "rank", "source", F.substring(text_fn.clean_text(F.col("text")), 1, PASSAGE_CHARS)
        .alias("text"), F.bround("score", 4).alias("score"))


def answers_of(questions: DataFrame, passages: DataFrame) -> DataFrame:
    """One answer for each question: its best passages in order, each with its source."""
    best = passages.where(F.col("rank") <= ANSWER_PASSAGES).groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "source", "text"))).alias("found"))
    joined = questions.select("question_id", F.coalesce("question", F.lit("")).alias("question")).join(best, "question_id", "left")
    lines = F.transform("found", lambda p: F.concat(p["rank"].cast("string"), F.lit(". "), p["text"], F.lit(" ["), p["source"], F.lit("]")))
    return joined.select("question_id", "question",
                         F.concat_ws("\n", "question", F.coalesce(lines, F.array(F.lit("No saved result speaks to this.")))).alias("answer"),
                         F.coalesce(F.transform(F.slice("found", 1, 3), lambda p: p["source"]), F.array().cast("array<string>")).alias("cited_sources"))


# ---------------------------------------------------------------- queries

@job
def description_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item description paragraphs, numbered, as retrieval passages."""
    items, _ = paired_sources(spark, data_dir)
    return description_chunks_of(latest_items(items))


@job
def char_ngram_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 8 description paragraphs per question by character n-gram TF-IDF cosine."""
    items, _ = paired_sources(spark, data_dir)
    chunks = description_chunks_of(latest_items(items))
    questions = read_table(spark, data_dir, "questions")
    keys = ["source_key", "item_id", "paragraph_no"]
    top = retrieve(chunks, keys, "text", questions, "question_id", "question", TOP_K)
    return top.join(chunks, keys).select(
        "question_id", "rank", *keys, F.bround("score", 4).alias("score"),
        F.substring("text", 1, PASSAGE_CHARS).alias("text"))


@job
def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword routes each question fires."""
    return routes_of(read_table(spark, data_dir, "questions"))


@job
def build_retrieval_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages rendered from themes, aggregate rows and the digest, with source and metadata."""
    return corpus_of(corpus_tables(spark, data_dir))


@job
def extractive_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question answered from its four most similar corpus passages."""
    questions = read_table(spark, data_dir, "questions")
    corpus = materialize(corpus_of(corpus_tables(spark, data_dir)))
    return answers_of(questions, similar_passages(questions, corpus))


@job
def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route by keywords, else retrieve by similarity, then answer from the top passages."""
    questions = read_table(spark, data_dir, "questions")
    t = corpus_tables(spark, data_dir)
    routed = routed_passages(questions, route_chunks_of(t))
    unrouted = questions.join(routed.select("question_id").distinct(), "question_id", "left_anti")
    similar = similar_passages(unrouted, materialize(corpus_of(t)))
    passages = routed.unionByName(similar)
    return answers_of(questions, passages).join(
        passages.groupBy("question_id").agg(F.max("score").alias("top_score")), "question_id", "left")

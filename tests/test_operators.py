"""Operators checked against brute-force Python on small rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reviewscope.functions.text import clean_text, normalize_text, text_length, word_count
from reviewscope.operators import nmf
from reviewscope.operators.dedupe import asc_key, desc_number_key, desc_time_key, keep_first
from reviewscope.operators.lexicon import NEGATORS, with_lexicon_sentiment
from reviewscope.operators.ngrams import term_stats, top_terms, with_terms
from reviewscope.operators.numbering import numbered
from reviewscope.operators.quantiles import exact_quantile
from reviewscope.operators.review_texts import parse_texts
from reviewscope.operators.tfidf import term_frequencies, tfidf_vectors, vocabulary
from reviewscope.plans.base import DEDUPE_KEY, dedupe_stored
from reviewscope.plans.ingest import with_parsed_text
from reviewscope.plans.topics import tfidf_of


def brute_sentiment(text, lex):
    # maximal runs of letters, digits and straight apostrophes
    toks = re.findall(r"(?:[^\W_]|')+", text.lower())
    s = 0.0
    for i, t in enumerate(toks):
        if t in lex:
            neg = any(x in NEGATORS for x in toks[max(0, i - 3):i])
            s += -lex[t] if neg else lex[t]
    if text == "":
        return 0.0, "unknown"
    score = s / math.sqrt(s * s + 15)
    return score, "positive" if score >= 0.2 else "negative" if score <= -0.2 else "neutral"


def test_lexicon_sentiment_matches_brute_force(spark):
    # made-up lexicon and texts for the test
    lex = {"good": 1.9, "bad": -2.5, "love": 3.2, "crash": -1.4}
    texts = ["", "good", "not good", "I don't love it, it is bad", "never ever really good", "good good bad",
             "no crash here but not really bad", "bad no", "Good GOOD", "nothing"]
    lex_df = spark.createDataFrame(list(lex.items()), "word string, valence double")
    df = spark.createDataFrame([(t,) for t in texts], "review_text string")
    rows = with_lexicon_sentiment(df, "review_text", lex_df).collect()
    for r in rows:
        score, label = brute_sentiment(r.review_text, lex)
        assert abs(r.text_sentiment_score - score) < 1e-12, r.review_text
        assert r.text_sentiment_label == label


def test_exact_quantile_matches_numpy(spark):
    rng = random.Random(7)
    rows = [(g, rng.randint(0, 50)) for g in ("a", "b", "c") for _ in range(rng.randint(1, 40))]
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v int")
    for q in (0.5, 0.995, 0.0, 1.0):
        got = {r.g: r.quantile for r in exact_quantile(df, "v", q, ["g"]).collect()}
        for g in ("a", "b", "c"):
            vals = [v for gg, v in rows if gg == g and v is not None]
            assert abs(got[g] - float(np.quantile(vals, q))) < 1e-9


def test_keep_first_order_and_counts(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("k", None, t1, 5, "b"), ("k", None, t2, 1, "c"), ("k", None, t2, 3, "z"), ("k", None, t2, 3, "a"),
            ("j", 1, None, None, "x"), ("j", 1, t1, None, "y")]
    df = spark.createDataFrame(rows, "k string, n int, ts timestamp, h int, t string")
    order = [desc_time_key(F.col("ts")), desc_number_key(F.col("h")), asc_key(F.col("t"))]
    got = {(r.k, r.n): (r.t, r.c) for r in keep_first(df, ["k", "n"], order, "c").collect()}
    assert got == {("k", None): ("a", 4), ("j", 1): ("y", 2)}


def brute_grams(text):
    out = []
    for w in (text or "").lower().split():
        p = f" {w} "
        for n in (2, 3, 4):
            if n <= len(p):
                out += [p[i:i + n] for i in range(len(p) - n + 1)]
    return out


def test_top_terms_matches_counter(spark):
    # made-up reviews for the test
    docs = ["app crashes on start", "the app crashes again", "great app", "app crashes", "crashes crashes app",
            "don't like it", "app app app"]
    stops = spark.createDataFrame([("the",), ("on",), ("it",), ("don",)], "word string")
    df = with_terms(spark.createDataFrame([(d,) for d in docs], "review_text_clean string"), "review_text_clean", stops)
    got = [(r.rank, r.keyword, r["count"]) for r in top_terms(df, "terms", 3, 2, 0.0, 3000).collect()]
    occ, dfreq = Counter(), Counter()
    for d in docs:
        w = [t for t in re.findall(r"\w{2,}", d) if t not in {"the", "on", "it", "don"}]
        terms = w + [f"{a} {b}" for a, b in zip(w, w[1:])]
        occ.update(terms)
        dfreq.update(set(terms))
    ranked = sorted((t for t in occ if dfreq[t] >= 2), key=lambda t: (-occ[t], t))[:3]
    assert got == [(i + 1, t, occ[t]) for i, t in enumerate(ranked)]


def test_stop_words_are_not_searched_one_by_one(spark):
    stops = spark.createDataFrame([("The",), ("on",)], "word string")
    df = with_terms(spark.createDataFrame([("the app on phone",), ("on the",), (None,)], "t string"), "t", stops)
    assert [r.terms for r in df.collect()] == [["app", "phone", "app phone"], [], None]
    assert "array_contains" not in df._jdf.queryExecution().toString()


def test_review_texts_are_parsed_by_the_batch_like_short_fields(spark):
    # made-up texts with all kinds of white space, letters that change in lower case, and addresses
    spaces = "\t\n\x0b\x0c\r\x1c\x1f \x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\u200b\ufeff"
    texts = [None, "", "  ", "http", "https://a.b/c?d e", "Don't  STOP\u00e9t\u00e9 http:// now", "\u0130stanbul 5\u212a", "\U0001f600 ok \U0001f600",
             *(f"{space}A{space}{space} b{space}" for space in spaces)]
    rows = spark.createDataFrame([(text,) for text in texts], "raw string")
    parsed = with_parsed_text(rows.withColumn("review_text", F.col("raw")))
    short = clean_text(F.col("raw"))
    wanted = parsed.select(short, normalize_text(short), text_length(short), word_count(normalize_text(short)), normalize_text(short) == "")
    got = parsed.select("review_text", "review_text_clean", "review_text_length", "review_word_count", "is_empty_review")
    assert list(map(tuple, got.collect())) == list(map(tuple, wanted.collect()))
    plan = parsed.where("not is_empty_review")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "regexp_replace" not in plan


def test_terms_are_counted_before_they_are_spread_over_rows(spark):
    docs = [("a", ["x", "y", "x"]), ("a", ["x"]), (None, ["x"]), ("a", []), ("a", None)]
    stats = term_stats(spark.createDataFrame(docs, "g string, terms array<string>"), "terms", ["g"])
    assert {tuple(row) for row in stats.collect()} == {("a", "x", 3, 2), ("a", "y", 1, 1), (None, "x", 1, 1)}
    assert "Generate" not in stats._jdf.queryExecution().executedPlan().toString()


def test_documents_are_weighted_without_a_shuffle(spark):
    vocab = spark.createDataFrame([(0, "a", 3, 1.0), (1, "b", 1, 2.0)], "idx int, term string, doc_freq long, idf double")
    docs = spark.createDataFrame([(1, "m", ["b", "a", "c", "a"]), (2, "n", ["c"]), (3, None, None)], "id int, kept string, terms array<string>")
    vectors = tfidf_vectors(docs, "id", "terms", vocab, ["kept"])
    (row,) = vectors.collect()
    assert (row.id, row.kept, [(e.idx, e.term, round(e.weight, 9)) for e in row.vec]) == (1, "m", [(0, "a", round(0.5 ** 0.5, 9)), (1, "b", round(0.5 ** 0.5, 9))])
    assert "Exchange" not in vectors._jdf.queryExecution().executedPlan().toString()


def test_nmf_recovers_planted_topics(spark):
    rng = np.random.RandomState(0)
    k, v = 3, 30
    truth = np.zeros((k, v))
    for j in range(k):
        truth[j, j * 10:(j + 1) * 10] = rng.uniform(0.5, 1.0, 10)
    rows, labels_ = [], []
    for d in range(300):
        t = d % k
        w = np.zeros(k)
        w[t] = rng.uniform(1, 2)
        x = w @ truth
        idx = [int(i) for i in np.nonzero(x)[0]]
        rows.append((d, idx, [float(x[i]) for i in idx]))
        labels_.append(t)
    df = spark.createDataFrame(rows, "doc int, idx array<int>, w array<double>")
    model = nmf.fit(df, "idx", "w", v, k, seed=42, max_iter=200, tol=1e-6)
    assert (model.components >= 0).all()
    assigned = {r.doc: r.topic_id for r in nmf.assign(df, "idx", "w", model).collect()}
    # each planted topic maps to one fitted theme, and no two planted topics share one
    mapping = {}
    for d, t in enumerate(labels_):
        mapping.setdefault(t, set()).add(assigned[d])
    assert all(len(s) == 1 for s in mapping.values())
    assert len({next(iter(s)) for s in mapping.values()}) == k
    assert model.loss < 1e-3 * sum(sum(x * x for x in r[2]) for r in rows)


def _sparse_rows(spark, x):
    rows = [([int(j) for j in np.flatnonzero(row)], [float(value) for value in row[row > 0]]) for row in x]
    return spark.createDataFrame(rows, "idx array<int>, w array<double>").repartition(3)


def _themes_with_noise(n, v, k, seed):
    """Rows that mix k overlapping themes, with some noise; some rows are empty."""
    rng = np.random.RandomState(seed)
    themes = np.where(rng.rand(k, v) < 0.25, rng.rand(k, v), 0) * np.linspace(2, 1, k)[:, None]
    x = np.where(rng.rand(n, k) < 0.3, rng.rand(n, k), 0) @ themes + np.where(rng.rand(n, v) < 0.02, rng.rand(n, v), 0)
    x[::50] = 0
    return x


def test_start_factors_match_dense_decomposition(spark):
    x, k = _themes_with_noise(400, 60, 5, 1), 5
    start = nmf.start_of(_sparse_rows(spark, x), "idx", "w", 60, k, n_rows=400)
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    assert np.allclose(start.singular_values, s[:k], rtol=1e-6)
    for j in range(k):
        pairs = [(np.abs(u[:, j]), np.abs(vt[j]))] if j == 0 else [(np.maximum(sign * u[:, j], 0), np.maximum(sign * vt[j], 0)) for sign in (1, -1)]
        a, b = max(pairs, key=lambda pair: np.linalg.norm(pair[0]) * np.linalg.norm(pair[1]))
        size = np.sqrt(s[j] * np.linalg.norm(a) * np.linalg.norm(b))
        weight = size * b / np.linalg.norm(b)
        assert np.allclose(start.components[j], np.where(weight > 0, weight, x.mean()), atol=1e-4)
        block = (np.arange(401) * 60, np.tile(np.arange(60), 400), x.ravel())
        share = size * a / np.linalg.norm(a)
        assert np.allclose(start.rows(block)[:, j][share > 1e-3], share[share > 1e-3], atol=1e-4)


def test_start_factors_of_low_rank(spark):
    x = np.outer(np.arange(1, 9), [1.0, 2.0, 0.0, 3.0])
    start = nmf.start_of(_sparse_rows(spark, x), "idx", "w", 4, 3, n_rows=8)
    assert np.allclose(start.singular_values, [np.linalg.norm(x)])
    assert len(nmf.fit(_sparse_rows(spark, x), "idx", "w", 4, 3).components) == 1


def _planted_texts(n, v, k, seed):
    """Unit rows of 20 words each, most of them from one of k themes."""
    rng = np.random.RandomState(seed)
    chances = rng.dirichlet(np.full(v, 0.05), k)[rng.randint(k, size=n)] * 0.85 + 0.15 / v
    x = np.stack([rng.multinomial(20, chance) for chance in chances]).astype(float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_directions_need_fewer_passes_than_a_random_start(spark):
    passes = np.zeros(2)
    for seed in range(4):
        rows = _sparse_rows(spark, _planted_texts(2000, 200, 8, seed)).cache()
        informed, drawn = (nmf.fit(rows, "idx", "w", 200, 8, seed=1, random_start=start) for start in (False, True))
        assert informed.loss <= 1.001 * drawn.loss
        passes += informed.n_iter, drawn.n_iter
    assert passes[0] < passes[1]


def test_tfidf_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [rng.choices("abcdefg", weights=[9, 7, 5, 3, 2, 1, 1], k=rng.randrange(12)) for _ in range(60)] + [[], None, ["a"] * 500, ["unknown"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, terms array<string>")
    assert {r.id: {e.term: e.tf for e in r.tf or []} for r in docs.select("id", term_frequencies("terms").alias("tf")).collect()} == {
        i: dict(Counter(terms or [])) for i, terms in enumerate(texts)}
    held = Counter(term for terms in texts for term in set(terms or []))
    idf = {term: math.log((1 + len(texts)) / (1 + n)) + 1 for term, n in held.items() if n >= 2}
    got = {r.id: {e.term: round(e.weight, 9) for e in r.vec} for r in tfidf_vectors(
        docs, "id", "terms", vocabulary(docs, "terms", F.lit(len(texts)), 2, 0.0, 100)).collect()}
    want = {}
    for i, terms in enumerate(texts):
        weights = {term: n * idf[term] for term, n in Counter(terms or []).items() if term in idf}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        if weights:
            want[i] = {term: round(w / norm, 9) for term, w in weights.items()}
    assert got == want


def test_rows_are_numbered_in_order(spark):
    values = [(v,) for v in random.Random(5).sample(range(9000), 5000)] + [(None,)]
    rows = spark.createDataFrame(values, "v int").repartition(7)
    got = {r.v: r.number for r in numbered(rows, [F.desc("v")], "number").collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted((v for v, in values if v is not None), reverse=True))} | {None: len(values)}
    assert numbered(rows.limit(0), [F.desc("v")], "number").count() == 0


def test_texts_of_a_batch_keep_apart():
    texts = ["see http://a.b", " x ", None, "! ", "Don\u2019t  STOP\n\u0130n", "http", "2 - b !"]
    parsed = parse_texts(pa.array(texts))
    assert parsed.field("clean").to_pylist() == ["see", "x", "", "", "don t stop i n", "http", "2 b"]
    assert parsed.field("words").to_pylist() == [1, 1, 0, 0, 5, 1, 2]
    assert parse_texts(pa.array([], pa.string())).to_pylist() == []


def test_reviews_that_are_there_once_are_not_sorted(spark):
    key = "source_key string, item_id long, review_date timestamp, review_score double, review_text_clean string"
    rows = [("app", 1, None, None, "a", 1, "x"), ("app", 1, None, None, "a", 3, "y"), ("app", 1, None, 2.0, "a", 1, "z"), ("game", None, None, None, None, 2, None)]
    parsed = spark.createDataFrame(rows, f"{key}, helpful_count long, review_text string").withColumn("crawled_at", F.lit(None).cast("timestamp"))
    found = dedupe_stored(parsed.withColumn("key_hash", F.xxhash64(*DEDUPE_KEY)))
    assert sorted((r.review_text or "", r.helpful_count, r.copies) for r in found.collect()) == [("", 2, 1), ("y", 3, 2), ("z", 1, 1)]


def test_keywords_are_counted_where_they_are_found(spark):
    docs = spark.createDataFrame([("low", "slow app slow app"), ("low", "slow"), ("high", "the app")], "g string, text string")
    stops = spark.createDataFrame([("the",)], "word string")
    top = top_terms(docs, "text", 2, 1, 0.0, 3000, ["g"], stop_words=stops)
    assert sorted(map(tuple, top.collect())) == [("high", 1, "app", 1), ("low", 1, "slow", 3), ("low", 2, "app", 2)]
    # Lists of terms would go through a column of their own.
    assert "ArrowEvalPython" not in top._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_is_counted_once(spark):
    docs = spark.createDataFrame([(i, "slow app") for i in range(6)], "review_id long, review_text_clean string")
    vectors, words = tfidf_of(docs, spark.createDataFrame([("the",)], "word string"))
    assert [tuple(r)[:3] for r in words.orderBy("idx").collect()] == [(0, "app", 6), (1, "slow", 6), (2, "slow app", 6)]
    assert vectors.count() == 6
    # A stored table has no steps left.
    assert "MapInArrow" not in words._jdf.queryExecution().executedPlan().toString()

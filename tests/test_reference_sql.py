"""Each query against its DuckDB reference SQL over the same tables."""

import os

import pytest

from compare import diff, duckdb_rows
from reviewscope.plans import aggregates as agg
from reviewscope.plans import base, dashboard, ingest, profile
from reviewscope.plans.common import with_base

CASES = {
    "parse_review_scores": (ingest.parse_review_scores, ingest.PARSE_REVIEW_SCORES_SQL),
    "parse_review_dates": (ingest.parse_review_dates, ingest.PARSE_REVIEW_DATES_SQL),
    "score_flags": (ingest.score_flags, ingest.SCORE_FLAGS_SQL),
    "period_labels": (ingest.period_labels, ingest.PERIOD_LABELS_SQL),
    "clean_review_text": (ingest.clean_review_text, ingest.CLEAN_REVIEW_TEXT_SQL),
    "merge_sources": (ingest.merge_sources, ingest.MERGE_SOURCES_SQL),
    "primary_category": (ingest.primary_category_query, ingest.PRIMARY_CATEGORY_SQL),
    "dedupe_reviews": (base.dedupe_reviews, ingest.DEDUPE_REVIEWS_SQL),
    "abnormal_text_threshold": (base.abnormal_text_threshold, ingest.ABNORMAL_TEXT_THRESHOLD_SQL),
    "data_profile": (base.data_profile, base.DATA_PROFILE_SQL),
    "value_distributions": (profile.value_distributions, profile.VALUE_DISTRIBUTIONS_SQL),
    "trend_daily": (agg.trend_daily, agg.TREND_DAILY_SQL),
    "trend_weekly": (agg.trend_weekly, agg.TREND_WEEKLY_SQL),
    "trend_monthly": (agg.trend_monthly, agg.TREND_MONTHLY_SQL),
    "low_high_trend_weekly": (agg.low_high_trend_weekly, agg.LOW_HIGH_TREND_WEEKLY_SQL),
    "category_summary": (agg.category_summary, agg.CATEGORY_SUMMARY_SQL),
    "title_summary": (agg.title_summary, agg.TITLE_SUMMARY_SQL),
    "version_rating_change": (agg.version_rating_change, agg.VERSION_RATING_CHANGE_SQL),
    "text_length_by_bucket": (agg.text_length_by_bucket, agg.TEXT_LENGTH_BY_BUCKET_SQL),
    "sentiment_distribution": (agg.sentiment_distribution, agg.SENTIMENT_DISTRIBUTION_SQL),
    "sentiment_mismatch": (agg.sentiment_mismatch, agg.SENTIMENT_MISMATCH_SQL),
    "sentiment_trend_weekly": (agg.sentiment_trend_weekly, agg.SENTIMENT_TREND_WEEKLY_SQL),
    "category_sentiment": (agg.category_sentiment, agg.CATEGORY_SENTIMENT_SQL),
    "title_sentiment": (agg.title_sentiment, agg.TITLE_SENTIMENT_SQL),
    "recent_rating_drop": (agg.recent_rating_drop, agg.RECENT_RATING_DROP_SQL),
    "aggregate_snapshot": (agg.aggregate_snapshot, agg.AGGREGATE_SNAPSHOT_SQL),
    "title_rating_zscore": (agg.title_rating_zscore, agg.TITLE_RATING_ZSCORE_SQL),
    "downloads_by_entity_type": (agg.downloads_by_entity_type, agg.DOWNLOADS_BY_ENTITY_TYPE_SQL),
    "build_dashboard_cube": (dashboard.build_dashboard_cube, dashboard.BUILD_DASHBOARD_CUBE_SQL),
    "slice_reviews": (dashboard.slice_reviews, dashboard.SLICE_REVIEWS_SQL),
    "slicer_options": (dashboard.slicer_options, dashboard.SLICER_OPTIONS_SQL),
    "dashboard_kpis": (dashboard.dashboard_kpis, dashboard.DASHBOARD_KPIS_SQL),
    "dashboard_daily_trend": (dashboard.dashboard_daily_trend, dashboard.DASHBOARD_DAILY_TREND_SQL),
    "dashboard_category_frame": (dashboard.dashboard_category_frame, dashboard.DASHBOARD_CATEGORY_FRAME_SQL),
    "dashboard_title_frame": (dashboard.dashboard_title_frame, dashboard.DASHBOARD_TITLE_FRAME_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    fn, sql = CASES[name]
    df = fn(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    ref = duckdb_rows(data_dir, sql, df.columns)
    problem = diff(got, ref, digits=6)
    assert problem is None, f"{name} on {folder}: {problem}"


def test_base_matches_reference_sql(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    cols = [c for c in base.BASE_COLUMNS + base.EXTRA_COLUMNS if c != "review_id"]
    got = [tuple(r) for r in base.load_base(spark, data_dir).select(*cols).collect()]
    ref = duckdb_rows(data_dir, with_base(" select * from base_flagged"), cols)
    assert diff(got, ref, digits=9) is None

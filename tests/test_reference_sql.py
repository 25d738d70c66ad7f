"""Each query against its DuckDB reference SQL, on the small and the odd tables."""

import os

import pytest

from delaylens.plans import advice, changes, delay_analytics, drift, ingest, monitoring, quality, review_model, reviews
from tests.compare import compare

PAIRS = [
    (delay_analytics.prepare_flights, delay_analytics.PREPARE_FLIGHTS_SQL),
    (delay_analytics.available_years, delay_analytics.AVAILABLE_YEARS_SQL),
    (delay_analytics.delay_kpis, delay_analytics.DELAY_KPIS_SQL),
    (delay_analytics.airline_reliability, delay_analytics.AIRLINE_RELIABILITY_SQL),
    (delay_analytics.delay_by_hour, delay_analytics.DELAY_BY_HOUR_SQL),
    (delay_analytics.delay_by_weekday, delay_analytics.DELAY_BY_WEEKDAY_SQL),
    (delay_analytics.delay_by_month, delay_analytics.DELAY_BY_MONTH_SQL),
    (delay_analytics.delay_by_season, delay_analytics.DELAY_BY_SEASON_SQL),
    (delay_analytics.delay_cause_totals, delay_analytics.DELAY_CAUSE_TOTALS_SQL),
    (delay_analytics.busiest_routes, delay_analytics.BUSIEST_ROUTES_SQL),
    (delay_analytics.worst_routes, delay_analytics.WORST_ROUTES_SQL),
    (delay_analytics.airline_delay_causes, delay_analytics.AIRLINE_DELAY_CAUSES_SQL),
    (delay_analytics.route_reliability_trend, delay_analytics.ROUTE_RELIABILITY_TREND_SQL),
    (changes.delay_change_drivers, changes.DELAY_CHANGE_DRIVERS_SQL),
    (changes.airport_disruption_days, changes.AIRPORT_DISRUPTION_DAYS_SQL),
    (monitoring.prediction_log_stats, monitoring.PREDICTION_LOG_STATS_SQL),
    (monitoring.predictions_by_model, monitoring.PREDICTIONS_BY_MODEL_SQL),
    (monitoring.daily_prediction_counts, monitoring.DAILY_PREDICTION_COUNTS_SQL),
    (monitoring.delay_prediction_stats, monitoring.DELAY_PREDICTION_STATS_SQL),
    (monitoring.delay_prediction_histogram, monitoring.DELAY_PREDICTION_HISTOGRAM_SQL),
    (monitoring.sentiment_prediction_mix, monitoring.SENTIMENT_PREDICTION_MIX_SQL),
    (monitoring.recent_predictions, monitoring.RECENT_PREDICTIONS_SQL),
    (monitoring.log_payload_check, monitoring.LOG_PAYLOAD_CHECK_SQL),
    (reviews.admit_review_texts, reviews.ADMIT_REVIEW_TEXTS_SQL),
    (reviews.prepare_review_text, reviews.PREPARE_REVIEW_TEXT_SQL),
    (reviews.score_reviews, reviews.SCORE_REVIEWS_SQL),
    (reviews.sentiment_distribution, reviews.SENTIMENT_DISTRIBUTION_SQL),
    (reviews.airline_sentiment, reviews.AIRLINE_SENTIMENT_SQL),
    (reviews.sentiment_extremes, reviews.SENTIMENT_EXTREMES_SQL),
    (reviews.reviews_by_confidence, reviews.REVIEWS_BY_CONFIDENCE_SQL),
    (reviews.airline_sentiment_tier, reviews.AIRLINE_SENTIMENT_TIER_SQL),
    (reviews.review_sentiment_batch, reviews.REVIEW_SENTIMENT_BATCH_SQL),
    (advice.admit_delay_requests, advice.ADMIT_DELAY_REQUESTS_SQL),
    (advice.request_features, advice.REQUEST_FEATURES_SQL),
    (advice.delay_status_bands, advice.DELAY_STATUS_BANDS_SQL),
    (advice.attach_airline_sentiment, advice.ATTACH_AIRLINE_SENTIMENT_SQL),
    (advice.flight_recommendation, advice.FLIGHT_RECOMMENDATION_SQL),
    (advice.airport_dimension, advice.AIRPORT_DIMENSION_SQL),
    (advice.enrich_request_names, advice.ENRICH_REQUEST_NAMES_SQL),
    (advice.request_delay_history, advice.REQUEST_DELAY_HISTORY_SQL),
    (review_model.sentiment_accuracy_check, review_model.SENTIMENT_ACCURACY_SQL),
    (review_model.airline_review_words, review_model.AIRLINE_REVIEW_WORDS_SQL),
    (quality.quarantine_flights, quality.QUARANTINE_FLIGHTS_SQL),
    (ingest.typed_flight_scan, ingest.TYPED_FLIGHT_SCAN_SQL),
    (ingest.existing_flight_months, ingest.EXISTING_FLIGHT_MONTHS_SQL),
    (ingest.missing_flight_months, ingest.MISSING_FLIGHT_MONTHS_SQL),
    (ingest.flight_ingest_audit, ingest.FLIGHT_INGEST_AUDIT_SQL),
    (ingest.ingest_flight_months, ingest.INGEST_FLIGHT_MONTHS_SQL),
    (ingest.split_flight_periods, ingest.SPLIT_FLIGHT_PERIODS_SQL),
] + [(getattr(drift, name), sql) for name, sql in getattr(drift, "REFERENCE_SQL", {}).items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, query, sql, folder):
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    compare(query(spark, data_dir), data_dir, sql)

"""Each job against the plain SQL that states what it returns, run in DuckDB
over the same Parquet files."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck
from wayfare.plans import feature_jobs as feat
from wayfare.plans import session_reports as sess
from wayfare.plans import signup_reports as rep
from wayfare.plans import signup_tables as tabs
from wayfare.streaming import jobs as stream

CASES = {
    "class_counts_raw": (rep.class_counts_raw, rep.CLASS_COUNTS_RAW_SQL),
    "class_counts_clean": (rep.class_counts_clean, rep.CLASS_COUNTS_CLEAN_SQL),
    "class_counts_capped": (rep.class_counts_capped, rep.CLASS_COUNTS_CAPPED_SQL),
    "booking_rate_by_channel": (rep.booking_rate_by_channel, rep.BOOKING_RATE_BY_CHANNEL_SQL),
    "signup_funnel_by_app_device": (rep.signup_funnel_by_app_device, rep.SIGNUP_FUNNEL_BY_APP_DEVICE_SQL),
    "destination_share_by_month": (rep.destination_share_by_month, rep.DESTINATION_SHARE_BY_MONTH_SQL),
    "booking_lag_by_destination": (rep.booking_lag_by_destination, rep.BOOKING_LAG_BY_DESTINATION_SQL),
    "age_band_by_destination": (rep.age_band_by_destination, rep.AGE_BAND_BY_DESTINATION_SQL),
    "top_destination_by_language": (rep.top_destination_by_language, rep.TOP_DESTINATION_BY_LANGUAGE_SQL),
    "destination_facts_bookings": (rep.destination_facts_bookings, rep.DESTINATION_FACTS_BOOKINGS_SQL),
    "category_drift_prospects": (rep.category_drift_prospects, rep.CATEGORY_DRIFT_PROSPECTS_SQL),
    "preview_signups": (rep.preview_signups, rep.PREVIEW_SIGNUPS_SQL),
    "column_profile_signups": (rep.column_profile_signups, rep.COLUMN_PROFILE_SIGNUPS_SQL),
    "describe_signups_raw": (rep.describe_signups_raw, rep.DESCRIBE_SIGNUPS_RAW_SQL),
    "describe_signups_clean": (rep.describe_signups_clean, rep.DESCRIBE_SIGNUPS_CLEAN_SQL),
    "signup_quality_report": (rep.signup_quality_report, rep.SIGNUP_QUALITY_REPORT_SQL),
    "category_dictionary": (feat.category_dictionary, feat.CATEGORY_DICTIONARY_SQL),
    "encode_prospects": (feat.encode_prospects, feat.ENCODE_PROSPECTS_SQL),
    "date_features": (feat.date_features, feat.DATE_FEATURES_SQL),
    "feature_table_a": (feat.feature_table_a, feat.FEATURE_TABLE_A_SQL),
    "feature_table_b": (feat.feature_table_b, feat.FEATURE_TABLE_B_SQL),
    "feature_bounds": (feat.feature_bounds, feat.FEATURE_BOUNDS_SQL),
    "min_max_scaled_features": (feat.min_max_scaled_features, feat.MIN_MAX_SCALED_FEATURES_SQL),
    "assemble_examples": (feat.assemble_examples, feat.ASSEMBLE_EXAMPLES_SQL),
    "one_vs_rest_labels": (feat.one_vs_rest_labels, feat.ONE_VS_REST_LABELS_SQL),
    "keyed_split": (feat.keyed_split, feat.KEYED_SPLIT_SQL),
    "rule_confusion_long": (feat.rule_confusion_long, feat.RULE_CONFUSION_LONG_SQL),
    "rule_confusion_wide": (feat.rule_confusion_wide, feat.RULE_CONFUSION_WIDE_SQL),
    "rule_metrics": (feat.rule_metrics, feat.RULE_METRICS_SQL),
    "rule_accuracy_by_app": (feat.rule_accuracy_by_app, feat.RULE_ACCURACY_BY_APP_SQL),
    "ingest_signups": (tabs.ingest_signups, tabs.INGEST_SIGNUPS_SQL),
    "clean_signups": (tabs.clean_signups, tabs.CLEAN_SIGNUPS_TABLE_SQL),
    "dedupe_signups": (tabs.dedupe_signups, tabs.DEDUPE_SIGNUPS_SQL),
    "quarantine_signups": (tabs.quarantine_signups, tabs.QUARANTINE_SIGNUPS_SQL),
    "cleaning_funnel": (tabs.cleaning_funnel, tabs.CLEANING_FUNNEL_SQL),
    "bind_signup_schema": (tabs.bind_signup_schema, tabs.BIND_SIGNUP_SCHEMA_SQL),
    "cap_per_class": (tabs.cap_per_class, tabs.CAP_PER_CLASS_SQL),
    "merge_signup_batch": (tabs.merge_signup_batch, tabs.MERGE_SIGNUP_BATCH_SQL),
    "sessions_per_user": (sess.sessions_per_user, sess.SESSIONS_PER_USER_SQL),
    "top_session_actions": (sess.top_session_actions, sess.TOP_SESSION_ACTIONS_SQL),
    "session_secs_by_device": (sess.session_secs_by_device, sess.SESSION_SECS_BY_DEVICE_SQL),
    "dedupe_sessions": (sess.dedupe_sessions, sess.DEDUPE_SESSIONS_SQL),
    "orphan_session_users": (sess.orphan_session_users, sess.ORPHAN_SESSION_USERS_SQL),
    "session_activity_by_destination": (sess.session_activity_by_destination, sess.SESSION_ACTIVITY_BY_DESTINATION_SQL),
    "actions_before_booking_request": (sess.actions_before_booking_request, sess.ACTIONS_BEFORE_BOOKING_REQUEST_SQL),
    "hourly_session_counts": (sess.hourly_session_counts, sess.HOURLY_SESSION_COUNTS_SQL),
    "session_windows": (sess.session_windows, sess.SESSION_WINDOWS_SQL),
    "column_profile_sessions": (sess.column_profile_sessions, sess.COLUMN_PROFILE_SESSIONS_SQL),
    "stream_clean_signups": (stream.stream_clean_signups, tabs.CLEAN_SIGNUPS_TABLE_SQL),
    "stream_class_counts": (stream.stream_class_counts, stream.STREAM_CLASS_COUNTS_SQL),
    "stream_hourly_session_counts": (stream.stream_hourly_session_counts, stream.STREAM_HOURLY_SESSION_COUNTS_SQL),
    "stream_dedupe_sessions": (stream.stream_dedupe_sessions, stream.STREAM_DEDUPE_SESSIONS_SQL),
    "stream_sessions_per_user": (stream.stream_sessions_per_user, stream.STREAM_SESSIONS_PER_USER_SQL),
    "stream_session_windows": (stream.stream_session_windows, stream.STREAM_SESSION_WINDOWS_SQL),
}


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, con01, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), con01, sql)


# The odd tables hold nulls, repeated rows and repeated keys in every column.
ODD_CASES = [
    "class_counts_raw", "class_counts_clean", "booking_rate_by_channel", "booking_lag_by_destination",
    "top_destination_by_language", "category_drift_prospects", "category_dictionary", "encode_prospects",
    "feature_table_a", "min_max_scaled_features", "quarantine_signups", "cleaning_funnel",
    "signup_quality_report", "column_profile_signups", "ingest_signups", "cap_per_class", "merge_signup_batch",
    "sessions_per_user", "orphan_session_users", "session_windows", "hourly_session_counts",
    "column_profile_sessions", "session_activity_by_destination", "destination_facts_bookings",
    "stream_clean_signups", "stream_class_counts", "stream_hourly_session_counts", "stream_dedupe_sessions",
    "stream_sessions_per_user", "stream_session_windows", "rule_confusion_wide", "assemble_examples",
]


@pytest.fixture(scope="module")
def con_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd, con_odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), con_odd, sql)

"""Physical plans of the batch jobs: no Python evaluation, no cartesian or
nested-loop joins, filters and column pruning at the scan."""

from __future__ import annotations

import pytest

from wayfare.plans import feature_jobs as feat
from wayfare.plans import session_reports as sess
from wayfare.plans import signup_reports as rep
from wayfare.plans import signup_tables as tabs

JOBS = {
    "feature_table_b": feat.feature_table_b,
    "encode_prospects": feat.encode_prospects,
    "rule_confusion_wide": feat.rule_confusion_wide,
    "one_vs_rest_labels": feat.one_vs_rest_labels,
    "category_drift_prospects": rep.category_drift_prospects,
    "destination_facts_bookings": rep.destination_facts_bookings,
    "signup_funnel_by_app_device": rep.signup_funnel_by_app_device,
    "top_destination_by_language": rep.top_destination_by_language,
    "cleaning_funnel": tabs.cleaning_funnel,
    "sessions_per_user": sess.sessions_per_user,
    "session_windows": sess.session_windows,
    "orphan_session_users": sess.orphan_session_users,
    "session_activity_by_destination": sess.session_activity_by_destination,
    "hourly_session_counts": sess.hourly_session_counts,
    "column_profile_sessions": sess.column_profile_sessions,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm_without_cross_joins(spark, sf01, name):
    plan = plan_of(JOBS[name](spark, sf01))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_session_reports_read_only_the_columns_they_use(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = plan_of(sess.session_secs_by_device(spark, sf01))
    assert "ReadSchema: struct<device_type:string,secs_elapsed:double>" in plan


def test_orphans_aggregate_the_log_before_the_anti_join(spark, sf01):
    plan = plan_of(sess.orphan_session_users(spark, sf01))
    join = plan.index("Join")
    # The log side reaches the join through a (partial then final) aggregation.
    assert "HashAggregate" in plan[join:]


def test_feature_encoding_broadcasts_small_dictionaries(spark, sf01):
    plan = plan_of(feat.rule_metrics(spark, sf01)) + plan_of(feat.encode_prospects(spark, sf01))
    assert "SortMergeJoin" not in plan


def test_results_outlive_the_next_run(spark, sf001):
    first = tabs.clean_signups(spark, sf001)
    n = first.count()
    assert tabs.clean_signups(spark, sf001).count() == n
    assert len(first.collect()) == n

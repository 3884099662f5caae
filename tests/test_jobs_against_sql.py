"""Tests comparing jobs with their reference SQL on typical, edge-case and empty tables."""

import pytest

from starcast.plans import (
    feature_tables,
    feature_tables_sql,
    filtering_sql,
    loading,
    loading_sql,
    profiling,
    profiling_sql,
    rating_tables,
    rating_tables_sql,
    updates,
    updates_sql,
)
from starcast.session import run_concurrently
from starcast.storage import stage
from tests.support import assert_matches_sql, final_plan, recorded_plans

SQL_OF_JOB = {
    loading.load_training_ratings: loading_sql.LOADED_TRAINING_RATINGS,
    loading.load_candidate_pairs: loading_sql.LOADED_CANDIDATE_PAIRS,
    loading.load_user_profiles: loading_sql.LOADED_USER_PROFILES,
    loading.load_business_profiles: loading_sql.LOADED_BUSINESS_PROFILES,
    loading.load_reviews: loading_sql.LOADED_REVIEWS,
    loading.load_tips: loading_sql.LOADED_TIPS,
    loading.input_file_validation: loading_sql.INPUT_FILE_VALIDATION,
    loading.delivery_quarantine: loading_sql.REJECTED_LINES,
    rating_tables.rating_table_audit: rating_tables_sql.RATING_TABLE_AUDIT,
    rating_tables.rating_means: rating_tables_sql.RATING_MEANS,
    rating_tables.user_rating_index: rating_tables_sql.USER_RATING_INDEX,
    rating_tables.business_rating_index: rating_tables_sql.BUSINESS_RATING_INDEX,
    rating_tables.pair_routes: rating_tables_sql.PAIR_ROUTES,
    rating_tables.sorted_pairs_export: rating_tables_sql.SORTED_PAIRS,
    feature_tables.user_features: feature_tables_sql.USER_FEATURE_TABLE,
    feature_tables.business_features: feature_tables_sql.BUSINESS_FEATURE_TABLE,
    feature_tables.last_review_per_user: feature_tables_sql.LATEST_REVIEWS,
    feature_tables.last_tip_per_user: feature_tables_sql.LATEST_TIPS,
    feature_tables.previous_review_features: feature_tables_sql.PREVIOUS_REVIEW_FEATURES,
    feature_tables.business_category_counts: feature_tables_sql.CATEGORY_COUNTS,
    feature_tables.business_opening_hours: feature_tables_sql.OPENING_HOURS,
    feature_tables.business_parking_options: feature_tables_sql.PARKING_OPTIONS,
    feature_tables.pair_profile_features: feature_tables_sql.PAIR_PROFILE_FEATURES,
    feature_tables.extra_pair_features: feature_tables_sql.EXTRA_PAIR_FEATURES,
    feature_tables.training_feature_table: feature_tables_sql.TRAINING_FEATURE_TABLE,
    feature_tables.scoring_feature_table: feature_tables_sql.SCORING_FEATURE_TABLE,
    feature_tables.point_in_time_training_table: feature_tables_sql.POINT_IN_TIME_TABLE,
    profiling.feature_coverage_report: profiling_sql.FEATURE_COVERAGE,
    profiling.review_leakage_report: profiling_sql.REVIEW_LEAKAGE,
    profiling.feature_statistics: profiling_sql.FEATURE_STATISTICS,
    profiling.feature_shift_report: profiling_sql.FEATURE_SHIFT,
    profiling.approx_feature_cut_points: profiling_sql.FEATURE_CUT_POINTS,
    profiling.attribute_census: profiling_sql.ATTRIBUTE_CENSUS,
    updates.upsert_ratings: updates_sql.CURRENT_RATINGS,
    updates.upsert_business_features: updates_sql.CURRENT_BUSINESS_FEATURES,
    updates.stream_rating_file_ingest: updates_sql.INGESTED_RATINGS,
    updates.stream_rating_means: updates_sql.CURRENT_MEANS,
    updates.stream_user_feature_refresh: updates_sql.CURRENT_USER_FEATURES,
    updates.stream_cf_scoring: filtering_sql.ITEM_CF_PREDICTIONS,
    updates.stream_error_monitor: updates_sql.DAILY_ERRORS,
}
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_job_correct_and_scalable(spark, job, data_dir):
    with recorded_plans() as plans:
        result_df = job(spark, data_dir)
    assert_matches_sql(result_df, data_dir, SQL_OF_JOB[job])
    plans.append(final_plan(result_df))
    assert [
        operator for operator in UNSCALABLE_STEPS for plan in plans if operator in plan
    ] == []


def test_records_plans_of_concurrently_staged_tables(spark):
    with recorded_plans() as plans:
        run_concurrently(
            spark,
            lambda: stage(spark.range(2).crossJoin(spark.range(2).toDF("b")), "t"),
        )
    assert "BroadcastNestedLoopJoin" in plans[0]

"""Report jobs against the same reports stated in SQL, run on DuckDB, over the
smallest tables and over the copy with NULLs, repeated rows and repeated keys."""

import pytest

from helpers import assert_same_rows, duck
from tessera.plans import data_jobs as dj
from tessera.plans import education_jobs as edj
from tessera.plans import energy_jobs as enj
from tessera.plans import model_jobs as mj
from tessera.plans import text_jobs as tj

CASES = {
    "high_scores": (edj.high_scores_job, edj.HIGH_SCORES_SQL),
    "academic_records": (edj.academic_records_job, edj.ACADEMIC_RECORDS_SQL),
    "academic_placements": (edj.academic_placements_job, edj.ACADEMIC_PLACEMENTS_SQL),
    "student_totals": (edj.student_totals_job, edj.STUDENT_TOTALS_SQL),
    "student_avg_score": (edj.student_avg_score_job, edj.STUDENT_AVG_SCORE_SQL),
    "major_performance": (edj.major_performance_job, edj.MAJOR_PERFORMANCE_SQL),
    "major_performance_by_student": (edj.major_performance_by_student_job, edj.MAJOR_PERFORMANCE_BY_STUDENT_SQL),
    "attendance_by_major": (edj.attendance_by_major_job, edj.ATTENDANCE_BY_MAJOR_SQL),
    "subject_performance": (edj.subject_performance_job, edj.SUBJECT_PERFORMANCE_SQL),
    "placement_trends": (edj.placement_trends_job, edj.PLACEMENT_TRENDS_SQL),
    "semester_report": (edj.semester_report_job, edj.SEMESTER_REPORT_SQL),
    "top_students": (edj.top_students_job, edj.TOP_STUDENTS_SQL),
    "student_profile": (edj.student_profile_job, edj.STUDENT_PROFILE_SQL),
    "strength_row_errors": (mj.strength_row_errors_job, mj.STRENGTH_ROW_ERRORS_SQL),
    "high_consumption": (enj.high_consumption_job, enj.HIGH_CONSUMPTION_SQL),
    "enrich_readings": (enj.enrich_readings_job, enj.ENRICH_READINGS_SQL),
    "category_readings": (enj.category_readings_job, enj.CATEGORY_READINGS_SQL),
    "consumer_totals": (enj.consumer_totals_job, enj.CONSUMER_TOTALS_SQL),
    "region_energy": (enj.region_energy_job, enj.REGION_ENERGY_SQL),
    "region_usage": (enj.region_usage_job, enj.REGION_USAGE_SQL),
    "category_usage": (enj.category_usage_job, enj.CATEGORY_USAGE_SQL),
    "hourly_consumption": (enj.hourly_consumption_job, enj.HOURLY_CONSUMPTION_SQL),
    "monthly_consumption": (enj.monthly_consumption_job, enj.MONTHLY_CONSUMPTION_SQL),
    "year_month_consumption": (enj.year_month_consumption_job, enj.YEAR_MONTH_CONSUMPTION_SQL),
    "peak_hours": (enj.peak_hours_job, enj.PEAK_HOURS_SQL),
    "consumer_load_profile": (enj.consumer_load_profile_job, enj.CONSUMER_LOAD_PROFILE_SQL),
    "top_consumers_per_region": (enj.top_consumers_per_region_job, enj.TOP_CONSUMERS_PER_REGION_SQL),
    "hourly_region_load": (enj.hourly_region_load_job, enj.HOURLY_REGION_LOAD_SQL),
    "late_readings_report": (enj.late_readings_report_job, enj.LATE_READINGS_REPORT_SQL),
    "align_weather_hourly": (enj.align_weather_hourly_job, enj.ALIGN_WEATHER_HOURLY_SQL),
    "dedup_readings": (enj.dedup_readings_job, enj.DEDUP_READINGS_SQL),
    "daily_consumer_usage": (enj.daily_consumer_usage_job, enj.DAILY_CONSUMER_USAGE_SQL),
    "distinct_labels": (dj.distinct_labels_job, dj.DISTINCT_LABELS_SQL),
    "describe_numeric": (dj.describe_numeric_job, dj.DESCRIBE_NUMERIC_SQL),
    "filter_classes": (dj.filter_classes_job, dj.FILTER_CLASSES_SQL),
    "first_rows": (dj.first_rows_job, dj.FIRST_ROWS_SQL),
    "index_category": (dj.index_category_job, dj.INDEX_CATEGORY_SQL),
    "percent_slice": (dj.percent_slice_job, dj.PERCENT_SLICE_SQL),
    "read_labeled_corpus": (dj.read_labeled_corpus_job, dj.READ_LABELED_CORPUS_SQL),
    "roc_auc": (dj.roc_auc_job, dj.ROC_AUC_SQL),
    "regression_metrics": (mj.regression_metrics_job, mj.REGRESSION_METRICS_SQL),
    "classification_metrics": (mj.classification_metrics_job, mj.CLASSIFICATION_METRICS_SQL),
    "confusion_matrix": (mj.confusion_matrix_job, mj.CONFUSION_MATRIX_SQL),
    "actual_vs_predicted": (mj.actual_vs_predicted_job, mj.ACTUAL_VS_PREDICTED_SQL),
    "tokenize_words": (tj.tokenize_words_job, tj.TOKENIZE_WORDS_SQL),
    "build_vocabulary": (tj.build_vocabulary_job, tj.BUILD_VOCABULARY_SQL),
    "encode_sequences": (tj.encode_sequences_job, tj.ENCODE_SEQUENCES_SQL),
    "decode_sequences": (tj.decode_sequences_job, tj.DECODE_SEQUENCES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, tables_dir).collect()]
    want = duck(tables_dir).execute(sql).fetchall()
    assert_same_rows(got, want)


def test_records_are_joined_without_sending_a_table_to_every_task(spark, small):
    for job in (edj.placement_trends_job, edj.student_profile_job):
        assert "Broadcast" not in job(spark, small)._jdf.queryExecution().executedPlan().toString()

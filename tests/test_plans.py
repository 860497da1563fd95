"""Physical plans stay in the JVM, push filters to the scan and read only the columns they use."""

from __future__ import annotations

import pytest

from tabml.plans import failure, jobs

PREPARATION = [
    jobs.union_job_sources, jobs.job_category_index, jobs.encode_jobs_one_hot, jobs.encode_jobs_indexed,
    jobs.index_export_with_records_vocab, jobs.job_split_counts, jobs.category_cardinality,
    jobs.baseline_error_by_label, jobs.tokenize_remarks, jobs.hashing_tf_remarks, jobs.numeric_bin_edges,
    jobs.validate_job_lines, jobs.split_job_fields, jobs.parse_job_lines, jobs.job_train_test_split,
    failure.failure_training_table, failure.encode_failure_features, failure.failure_rule_metrics,
    failure.validate_reading_lines, failure.reading_train_test_split, failure.cv_fold_assignment,
    failure.fill_reading_nulls, failure.failure_class_counts,
]


def plan_text(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def read_schema(plan: str) -> str:
    return plan.split("ReadSchema: ")[1].split("\n")[0]


@pytest.mark.parametrize("query", PREPARATION, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, data_root, query):
    plan = plan_text(query(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_failure_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(failure.pre_failure_readings(spark, f"{data_root}/sf0.01"))
    pushed = plan.split("PushedFilters: ")[1].split(", ReadSchema")[0]
    assert "In(component, [label1,label3,label6])" in pushed
    assert "EqualTo(failed,1)" in pushed


def test_scans_read_only_used_columns(spark, data_root):
    schema = read_schema(plan_text(jobs.baseline_error_by_prediction(spark, f"{data_root}/sf0.01")))
    assert "remarks" not in schema and "supervisor" not in schema and "site_code" not in schema
    schema = read_schema(plan_text(failure.failure_rule_confusion(spark, f"{data_root}/sf0.01")))
    assert schema == ("struct<record_id:bigint,failed:int,acq_time:bigint,event_type:string,"
                      "component:string,fail_time:double>")

"""Every library job with reference SQL returns exactly what the SQL returns (DuckDB over the same Parquet)."""

import pytest

from lakeml.plans import click, click_models, feature_versions, landing, republishing, taxi
from lakeml.plans.click_sql import ORACLES

from helpers import duck, rows_of

JOBS = {
    "training_class_summary": click.training_class_summary,
    "row_count": click.row_count,
    "null_loss_audit": click.null_loss_audit,
    "null_rate_profile": click.null_rate_profile,
    "cardinality_profile": click.cardinality_profile,
    "drop_list_discovery": click.drop_list_discovery,
    "feature_key_coverage": click.feature_key_coverage,
    "first_per_key": click.first_per_key,
    "sum_of_firsts": click.sum_of_firsts,
    "feature_lookup": click.feature_lookup,
    "training_set": click.training_set,
    "cast_leading_columns": click.cast_leading_columns,
    "prune_columns": click.prune_columns,
    "drop_incomplete_rows": click.drop_incomplete_rows,
    "filter_by_label": click.filter_by_label,
    "cast_failure_report": click.cast_failure_report,
    "label_distribution": click.label_distribution,
    "lookup_key_skew": click.lookup_key_skew,
    "limit_rows": click.limit_rows,
    "class_capped_sample": click.class_capped_sample,
    "category_vocabulary": click_models.category_vocabulary,
    "max_bins_requirement": click_models.max_bins_requirement,
    "index_categories": click_models.index_categories,
    "taxi_column_profile": click.taxi_column_profile,
    "build_click_feature_tables": landing.build_click_feature_tables,
    "assemble_click_train_test_sets": landing.assemble_click_train_test_sets,
    "publish_typed_click_logs": landing.publish_typed_click_logs,
    "write_table": landing.write_table_modes,
    "scan_table": landing.scan_saved_table,
    "create_feature_table": landing.create_click_feature_table,
    "upsert_feature_tables": click.upsert_feature_tables,
    "feature_table_versions": feature_versions.feature_table_versions,
    "rebalance": click.rebalance,
    "known_features_per_key": click.known_features_per_key,
    "click_history_features": click.click_history_features,
    "input_drift_report": click.input_drift_report,
    "publish_clean_taxi_trips": taxi.publish_clean_taxi_trips,
    "republish_late_log_days": republishing.republish_late_log_days,
}


def test_every_reference_sql_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, data_dir)
    cols, expected = duck(ORACLES[name], data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert rows_of(df) == expected

"""Physical plans: filters reach the scan, no Python UDF, and class caps never funnel rows into one partition."""

from pyspark.sql import functions as F

from lakeml.plans import click


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_completeness_filters_reach_the_scan_and_lookups_become_inner_joins(spark, data_root):
    df = click.training_class_summary(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" not in text
    physical = _plan(df)
    assert "PushedFilters: [IsNotNull(line_id), IsNotNull(_c17)" in physical
    assert "PythonUDF" not in physical and "BatchEvalPython" not in physical


def test_feature_scan_reads_only_the_columns_it_needs(spark, data_root):
    physical = _plan(click.first_per_key(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<line_id:bigint,_c17:string,_c19:string>" in physical


def test_class_cap_has_no_single_partition_exchange(spark, data_root):
    physical = _plan(click.class_capped_sample(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in physical
    assert "GlobalLimit" not in physical


def test_a_hot_lookup_key_is_split_over_several_tasks(spark, data_root, scratch):
    # Only a join of many input files can be split. All lines are of one day here, since history is joined by key and day.
    for log in ("ad_train", "ad_test"):
        lines = spark.read.parquet(f"{data_root}/sf0.01/{log}.parquet").withColumn("log_date", F.lit("2026-03-20").cast("date"))
        lines.repartition(24).write.parquet(f"{scratch}/{log}.parquet")
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.openCostInBytes": "64m",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        for job in (click.training_set, click.complete_training_set, click.click_history_features):
            df = job(spark, scratch)
            df.collect()
            assert "skew=true" in _plan(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

"""Groupings with about as many keys as rows run in all shuffle partitions."""

from pyspark.sql import functions as F

from carelog import schemas
from carelog.operators import quality, reports
from carelog.operators.spread import spread


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_stay_in_all_partitions(spark):
    dealt = spread(spark.range(1000), "id").select(F.spark_partition_id()).distinct()
    assert dealt.count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_keys_are_dealt_before_they_are_counted(spark):
    log = spark.createDataFrame([], schemas.ACTIVITY_LOG)
    assert "REPARTITION_BY_NUM" in plan_of(quality.key_counts(log, "log_id"))


def test_quality_report_deals_keys_before_it_counts_them(spark):
    tables = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in schemas.FLAT_TABLES}
    plan = plan_of(quality.validate_clinic_tables(tables))
    assert plan.count("REPARTITION_BY_NUM") >= len(schemas.FLAT_TABLES)


def test_visits_are_dealt_before_they_are_added_up(spark):
    log = spark.createDataFrame([(1, 1, 1, None, "a")], schemas.ACTIVITY_LOG)
    assert "REPARTITION_BY_NUM" in plan_of(reports.patient_activity_summary(log))

"""Tests for the physical plan properties that keep jobs fast on large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, greatest, lit, spark_partition_id

from tests.builders import bronze, make_record
from wardlake.audit.queries import silver_as_of
from wardlake.indicators.queries import (
    care_episodes,
    kpi_rollup,
    top_readmission_departments,
)
from wardlake.operators.joins import with_group_aggregates
from wardlake.quality.queries import standardize_diagnoses
from wardlake.registry import discover_queries
from wardlake.session import defaults
from wardlake.sources.datasets import read_stays


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with defaults(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan: str) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle, in reverse execution order."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def test_silver_partially_deduplicates_before_its_single_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(read_stays(spark, small_data))
    assert shuffle_keys(plan) == [["patient_id", "admission_date"]]
    assert re.search("WindowGroupLimit .* Partial", plan.partition("Exchange")[2])
    assert (
        "IsNotNull(patient_id), IsNotNull(admission_date), IsNotNull(department)"
        in plan
    )
    assert "first_name" not in plan.partition("ReadSchema")[2]


def test_as_of_filter_is_pushed_down_to_scan(spark, small_data, plan_of):
    assert "LessThanOrEqual(ingestion_timestamp" in plan_of(
        silver_as_of(spark, small_data)
    )


def test_top_n_query_prunes_columns_and_avoids_hashing_and_full_sort(
    spark, small_data, plan_of
):
    plan = plan_of(top_readmission_departments(spark, small_data))
    assert "TakeOrderedAndProject" in plan
    assert "sha2" not in plan and "diagnosis_desc" not in plan


def test_lookups_on_skewed_keys_use_broadcast_joins(spark, small_data, plan_of):
    for query in (standardize_diagnoses, kpi_rollup):
        plan = plan_of(query(spark, small_data))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_patient_timeline_steps_share_one_shuffle(spark, small_data, plan_of):
    assert shuffle_keys(plan_of(care_episodes(spark, small_data))) == [
        ["patient_id"],
        ["patient_id", "admission_date"],
    ]
    assert (
        shuffle_keys(plan_of(kpi_rollup(spark, small_data))).count(["patient_id"]) == 1
    )


def test_indicators_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_data, plan_of
):
    for name, query in discover_queries("indicators").items():
        assert not re.search(
            "Python|Cartesian|NestedLoop", plan_of(query(spark, small_data))
        ), name


def test_filter_on_partition_column_prunes_partitions(spark, lake, plan_of):
    lake.bronze.append(bronze(spark, make_record(), make_record(hospital_id="H2")))
    for df in (lake.bronze.read(), spark.sql(f"SELECT * FROM {lake.bronze.name}")):
        assert re.search(
            r"PartitionFilters: \[[^]]*hospital_id#\d+ = H2",
            plan_of(df.filter("hospital_id = 'H2'")),
        )


def test_group_aggregate_join_balances_skewed_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).withColumn("key", greatest("id", lit(20_000)))
    result_df = with_group_aggregates(
        skewed_df, ["key"], count("*").alias("size"), spread_by="id"
    )
    rows_per_task = [
        row["count"]
        for row in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(rows_per_task) > 1 and max(rows_per_task) < 1.5 * min(rows_per_task)


def test_job_defaults_respect_user_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("wardlake.chosen", "by the user")
    with defaults(
        session, {"wardlake.chosen": "by the job", "wardlake.unset": "by the job"}
    ):
        assert session.conf.get("wardlake.chosen") == "by the user"
        assert session.conf.get("wardlake.unset") == "by the job"
    assert (
        session.conf.get("wardlake.chosen"),
        session.conf.get("wardlake.unset", None),
    ) == ("by the user", None)

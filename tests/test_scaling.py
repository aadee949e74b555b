"""Tests that query plans scale to large and skewed datasets."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import (
    configured,
    hl7_file,
    make_hl7_segment,
    values,
    make_encounter,
)
from wardlake.operators import pairs
from wardlake.operators.copies import expand_copies
from wardlake.operators.lookup import lookup
from wardlake.operators.substrings import find_candidate_terms
from wardlake.operators.timeline import attach_next
from wardlake.plans import allergies, ccda_feed, followup, med_errors, readmission
from wardlake.queries.common import create_run
from wardlake.queries.warehouse import kpi_scorecard_monthly
from wardlake.sources.scratch import Scratch

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def sum_copies(df: DataFrame) -> int:
    return df.agg(F.sum("copies")).first()[0]


def test_lookup_against_aggregate_splits_skewed_partition(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 60_000, numPartitions=8).withColumn("key", key)
    with configured(spark, NO_BROADCASTS | skew_conf):
        joined = lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined)


def test_asof_join_reuses_shuffle_for_blocks_and_block_totals(spark, scratch):
    df = scratch.hold(spark.range(1000).withColumn("key", F.col("id") % 7))
    with configured(spark, NO_BROADCASTS):
        time_cols = {"probe_time": F.col("id") + 1, "event_time": F.col("id")}
        joined = attach_next(df, df, ["key"], **time_cols, values={"next": F.col("id")})
        joined.collect()
        assert get_physical_plan(joined).count("FileScan") == 3


def test_expand_copies_distributes_large_count_across_partitions(spark):
    expanded = expand_copies(
        spark.createDataFrame([("a", 100_000)], "value string, copies long"),
        rows_per_chunk=100,
    )
    partition_sizes = values(expanded.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 100_000
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_measures_avoid_unscalable_operators_and_parse_each_feed_once(
    spark, sample_dir, monkeypatch
):
    plans, original_hold = [], Scratch.hold
    monkeypatch.setattr(
        Scratch,
        "hold",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_hold(scratch, df),
    )
    with configured(spark, NO_BROADCASTS):
        plans.append(get_physical_plan(kpi_scorecard_monthly(spark, sample_dir)))
    all_plans = "\n".join(plans)
    assert not re.findall(
        "CartesianProduct|Broadcast|SinglePartition|EvalPython|collect_list", all_plans
    )
    assert all_plans.count("MapInArrow") == 1
    assert (
        len(
            re.findall(
                r"FileScan parquet \[filename#\d+,file_row_number#\d+L,line#", all_plans
            )
        )
        == 1
    )


def test_scans_prune_unused_columns(spark, sample_dir):
    plan = get_physical_plan(
        followup.post_discharge_contacts(create_run(spark, sample_dir)).select("mpi_id")
    )
    assert "ReadSchema: struct<patient:string>" in plan


def test_top_agents_are_limited_before_the_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        allergies.ade_patient_top_agents(create_run(spark, sample_dir))
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_skew_join_distributes_hot_key_across_partitions(spark, scratch, monkeypatch):
    monkeypatch.setattr(pairs, "ROWS_PER_SLICE", 100)
    key = (
        F.when(F.col("id") < 1000, "hot").when(F.col("id") < 1003, "rare").alias("key")
    )
    left = spark.range(1005).select(key, "id")
    right = spark.range(1001).select(key, F.col("id").alias("other"))
    joined = pairs.skew_join(left, right, ["key"], scratch, "left")
    partition_sizes = values(joined.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == joined.distinct().count() == 1000**2 + 3 + 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("keys", [[], ["id"]])
def test_shared_prefix_does_not_inflate_candidate_count(spark, keys):
    def make_strings_df(column: str, pattern: str) -> DataFrame:
        return spark.range(10_000).withColumn(
            column, F.format_string(pattern, F.md5(F.col("id").cast("string")))
        )

    texts = make_strings_df("text", "COMPOUNDED MIXTURE %s 5 MG")
    terms = make_strings_df("term", "COMPOUNDED MIXTURE %s")
    assert find_candidate_terms(texts, "text", terms, "term", keys).count() == 10_000


def test_candidate_search_without_join_keys_scans_texts_once(spark, scratch):
    texts = scratch.hold(
        spark.createDataFrame(
            [("aspirin 81",), ("aspirin 81",), ("",), (None,)], "text string"
        )
    )
    terms = scratch.hold(
        spark.createDataFrame(
            [("aspirin",), ("aspirin",), ("",), (None,)], "term string"
        )
    )
    candidates = find_candidate_terms(texts, "text", terms, "term")
    assert candidates.collect() == [("aspirin 81", "aspirin")]
    assert get_physical_plan(candidates).count("FileScan parquet [text") == 1


def test_raw_xml_is_not_sorted_or_grouped(spark, sample_dir):
    plan = get_physical_plan(
        ccda_feed.get_domain_table(create_run(spark, sample_dir), "vitals")
    )
    upstream_plan = plan.partition("MapInArrow")[2]
    assert "FileScan" in upstream_plan and not re.search(
        "Sort|Aggregate|hashpartitioning", upstream_plan
    )


def run_with_skewed_patient(run_over, count: int, seconds_apart: int):
    times = [
        datetime(2024, 1, 1) + timedelta(seconds=i * seconds_apart)
        for i in range(count)
    ]
    encounters = [
        make_encounter("hot", f"{time + timedelta(seconds=1)}", f"{time}")
        for time in times
    ]
    obr_segments = [make_hl7_segment("OBR", {2: "same", 25: "X"})] * count
    orc_segments = [
        make_hl7_segment("ORC", {2: "same", 9: f"{time:%Y%m%d%H%M%S}"})
        for time in times
    ]
    return run_over(
        encounters=encounters,
        hl7_lines=hl7_file("MSH", "PID|1||hot", *obr_segments, *orc_segments),
    )


@pytest.mark.parametrize(("count", "seconds_apart"), [(60_000, 0), (1500, 7)])
def test_publishes_all_pairs_for_skewed_patient(run_over, count, seconds_apart):
    run = run_with_skewed_patient(run_over, count, seconds_apart)
    run.for_each(
        [followup.publish_followup, med_errors.publish_med_errors], lambda job: job(run)
    )

    readmissions = followup.readmit_pairs(run).filter("readmit_enc_id IS NOT NULL")
    assert sum_copies(readmissions) == (
        count * (count + 1) // 2 if seconds_apart else count**2
    )
    assert (
        sum_copies(
            med_errors.med_errors_detected(run).filter("incident_datetime IS NOT NULL")
        )
        == count**2
    )
    assert (
        sum_copies(
            med_errors.med_errors_linked(run).filter("encounter_key IS NOT NULL")
        )
        == count
    )


def test_measures_handle_skew_without_materializing_pairs(run_over):
    count, seconds_apart = 60_000, 7
    run = run_with_skewed_patient(run_over, count, seconds_apart)
    assert (
        readmission.readmission_fact(run)
        .filter("readmitted_in_30days_flag = 1")
        .count()
        == count
    )
    assert (
        sum(values(followup.readmitted_discharges(run), "readmissions"))
        == count * (count + 1) // 2
    )
    assert values(med_errors.med_errors_per_1000_members(run), "med_error_events") == [
        48 * 3600 // seconds_apart + 1
    ]

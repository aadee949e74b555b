"""Queries for the CSV and HL7 feeds in the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.feeds.hl7_messages import (
    LINE_KEY,
    MESSAGE_KEY,
    PATIENT_COMPONENTS,
    assign_lines_to_messages,
)
from wardlake.plans import csv_feed, hl7_feed, inputs
from wardlake.queries.common import create_run, run_and_read_table


def csv_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each of the 18 extracts into a table of string columns, and return every parsed line with its lineage."""
    return run_and_read_table(
        spark, data_dir, csv_feed.csv_bronze_load, csv_feed.load_csv
    )


def hl7_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eleven segment tables, and return the message and patient identifiers for every line."""
    bronze_df = run_and_read_table(
        spark, data_dir, hl7_feed.hl7_bronze_load, hl7_feed.load_hl7
    )
    return bronze_df.select(
        *LINE_KEY, "segment_type", "message_id", *PATIENT_COMPONENTS
    )


def hl7_message_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message with its resolved patient ID, which is null if there is no PID segment."""
    headers = assign_lines_to_messages(
        inputs.hl7_lines(create_run(spark, data_dir)), ["MSH"]
    )
    return headers.select(
        *MESSAGE_KEY, *PATIENT_COMPONENTS, "patient_id_list"
    ).distinct()


def hl7_pid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient IDs, names, birth dates and addresses, one row per PID segment."""
    return _read_segment(spark, data_dir, "PID")


def hl7_evn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admit, update and discharge events with their timestamps, one row per EVN segment."""
    return _read_segment(spark, data_dir, "EVN")


def hl7_al1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allergies with severity, sorted reactions and date, one row per AL1 segment."""
    return _read_segment(spark, data_dir, "AL1")


def hl7_pv1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with their location, doctors and timestamps, one row per PV1 segment."""
    return _read_segment(spark, data_dir, "PV1")


def hl7_in1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insurance plans, companies and insured persons, one row per IN1 segment."""
    return _read_segment(spark, data_dir, "IN1")


def hl7_gt1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guarantors with their addresses and phone numbers, one row per GT1 segment."""
    return _read_segment(spark, data_dir, "GT1")


def hl7_dg1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnoses with code, timestamp and type, one row per DG1 segment."""
    return _read_segment(spark, data_dir, "DG1")


def hl7_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order control, status and ordering provider, one row per ORC segment."""
    return _read_segment(spark, data_dir, "ORC")


def hl7_obr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested tests with timestamp and result status, one row per OBR segment."""
    return _read_segment(spark, data_dir, "OBR")


def hl7_obx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observation values with units, reference range and flags, one row per OBX segment."""
    return _read_segment(spark, data_dir, "OBX")


def hl7_nte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return untruncated free-text notes, one row per NTE segment."""
    return _read_segment(spark, data_dir, "NTE")


def hl7_order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's lifecycle from placement to results, for monitoring lab turnaround time."""
    return hl7_feed.hl7_order_results(create_run(spark, data_dir))


def _read_segment(spark: SparkSession, data_dir: str, segment_type: str) -> DataFrame:
    return hl7_feed.get_segment_table(create_run(spark, data_dir), segment_type).drop(
        "load_ts"
    )

"""Encounter linkage, monthly rates and data quality metrics for medication errors.

An error within the windows of several encounter rows is counted once per row. ``errors`` is always the output of
``error_detection.get_latest_errors``, and ``encounters`` is the silver encounter table.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import safe_ratio
from wardlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    month_of,
    wall_clock_literal,
    wall_seconds,
)
from wardlake.gold.error_detection import ERROR_COLUMNS
from wardlake.operators import quality
from wardlake.operators.copies import count_copies
from wardlake.operators.frames import align_by_keys, union_by_name
from wardlake.operators.intervals import (
    sum_covering_weights,
    join_covering_intervals,
    min_covering_value,
)
from wardlake.operators.lookup import drop_null_keys
from wardlake.operators.picks import keep_min_by, nulls_last
from wardlake.sources.scratch import Scratch

LINK_HOURS = 48
HORIZON_START = datetime(2008, 1, 1)
UNKNOWN = "UNKNOWN"

_LINKED_COLUMNS = ("error_id", "encounter_key", *ERROR_COLUMNS[1:])

# Nullable context columns, keyed by the quality metric that counts their missing values.
_CONTEXT_COLUMNS = {
    "sev_unknown": "severity",
    "reaction_unknown": "reaction",
    "provider_unknown": "ordering_provider_id",
}

# Range join bin widths for typical stays, long stays, and stays with a mistyped year.
_BIN_WIDTHS = (8 * SECONDS_PER_DAY, 128 * SECONDS_PER_DAY, 8192 * SECONDS_PER_DAY)
_CHECKED_MONTHS = 12


def flag_in_horizon(
    errors: DataFrame, as_of: datetime, start: datetime = HORIZON_START
) -> DataFrame:
    """Add an ``in_horizon`` flag for errors dated between ``start`` and ``as_of``, inclusive."""
    in_range = F.col("incident_datetime").between(
        wall_clock_literal(start), wall_clock_literal(as_of)
    )
    return errors.withColumn("in_horizon", F.coalesce(in_range, F.lit(False)))


def build_encounter_windows(
    encounters: DataFrame, hours: int = LINK_HOURS
) -> DataFrame:
    """Build each encounter's time window in epoch seconds, padded by ``hours`` on both sides.

    A missing discharge time defaults to the admission time.
    """
    admit_seconds = wall_seconds("admit_ts")
    return encounters.select(
        F.md5("patient_id").alias("patient_key"),
        F.col("encounter_id").alias("encounter_key"),
        admit_seconds.alias("admitted"),
        (admit_seconds - hours * SECONDS_PER_HOUR).alias("opens"),
        (
            wall_seconds(F.coalesce("discharge_ts", "admit_ts"))
            + hours * SECONDS_PER_HOUR
        ).alias("closes"),
    )


def link_errors(
    link_counts: DataFrame, windows: DataFrame, scratch: Scratch
) -> DataFrame:
    """Range join errors from ``count_links`` to the same patient's windows from ``build_encounter_windows``.

    Rows carry a ``copies`` duplicate count, and unmatched errors are kept with a null ``encounter_key``. The link
    counts already identify the null-key rows, which avoids joining the matches back to the errors.
    """
    errors = link_counts.filter("keyed_rows > 0").select(*ERROR_COLUMNS)
    window_counts = count_copies(drop_null_keys(windows, ["encounter_key"]))
    keyed_links = join_covering_intervals(
        errors,
        window_counts,
        ["patient_key"],
        scratch,
        **_range_join_bounds(),
        cell_widths=_BIN_WIDTHS
    )
    null_key_links = link_counts.withColumn(
        "copies", F.col("linked_rows") - F.col("keyed_rows")
    ).filter("copies > 0")
    return union_by_name(keyed_links, null_key_links).select(*_LINKED_COLUMNS, "copies")


def link_nearest_encounter(errors: DataFrame, windows: DataFrame) -> DataFrame:
    """Link each error to the covering encounter with the nearest admission time, breaking ties by lowest key.

    Returns one row per error. Each window is split at its admission time: the nearest admission is the earliest
    among the pre-admission halves and the latest among the post-admission halves.
    """
    side = F.col("side")
    admit_seconds = F.col("admitted")
    both_sides = F.explode(F.lit([1, -1]))
    half_windows = windows.withColumn("side", both_sides).withColumns(
        {
            "opens": F.when(side == 1, F.col("opens")).otherwise(admit_seconds),
            "closes": F.when(side == 1, F.least(admit_seconds, "closes")).otherwise(
                F.col("closes")
            ),
        }
    )
    sort_key = F.struct(
        (side * admit_seconds).alias("rank"), *nulls_last("encounter_key")
    )
    incidents = errors.select(
        "error_id", "patient_key", "incident_datetime"
    ).withColumn("side", both_sides)
    nearest_per_side = min_covering_value(
        incidents,
        half_windows,
        ["patient_key", "side"],
        **_range_join_bounds(),
        value=sort_key
    )
    distance = F.col("least.rank") - side * wall_seconds("incident_datetime")
    candidates = nearest_per_side.select(
        "error_id", "least.encounter_key", distance.alias("distance")
    )
    nearest = keep_min_by(
        candidates, ["error_id"], nulls_last("distance", "encounter_key")
    )
    return errors.join(nearest, "error_id", "left").select(*_LINKED_COLUMNS)


def count_links(errors: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``linked_rows``, each error's row count in ``link_errors``, without materializing the links.

    Also adds ``keyed_rows``, the number of those rows with a non-null ``encounter_key``.
    """
    weights = {
        "linked_rows": F.lit(1),
        "keyed_rows": F.isnotnull("encounter_key").cast("int"),
    }
    link_counts = sum_covering_weights(
        errors, windows, ["patient_key"], **_range_join_bounds(), weights=weights
    )
    return link_counts.withColumn("linked_rows", F.greatest("linked_rows", F.lit(1)))


def fill_missing_context(errors: DataFrame) -> DataFrame:
    """Fill null severity, reaction and provider values with ``UNKNOWN``."""
    return errors.fillna(UNKNOWN, list(_CONTEXT_COLUMNS.values()))


def monthly_errors(link_counts: DataFrame) -> DataFrame:
    """Sum the linked rows from ``count_links`` per month. Undated errors are grouped under a null month."""
    by_month = link_counts.groupBy(month_of("incident_datetime").alias("month_start"))
    return by_month.agg(F.sum("linked_rows").alias("med_error_events"))


def compute_rate_per_1000_members(
    errors_by_month: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Compute monthly errors per 1,000 admitted patients, using ``volumes.compute_monthly_volumes`` output."""
    return _compute_rate_per_1000(
        errors_by_month, volumes, "members", "med_errors_per_1000"
    )


def compute_rate_per_1000_encounters(
    errors_by_month: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Compute monthly errors per 1,000 admissions, using ``volumes.compute_monthly_volumes`` output."""
    return _compute_rate_per_1000(
        errors_by_month, volumes, "admissions", "med_errors_per_1000_encounters"
    )


def compute_quality_metrics(link_counts: DataFrame) -> DataFrame:
    """Compute one row of data quality metrics for the error marts.

    Covers ID uniqueness, time bounds, linkage coverage, missing context and error counts for the latest months.
    """
    linked_rows = F.col("linked_rows")
    linkage = quality.linkage_coverage(
        link_counts, linked=F.col("keyed_rows"), weight=linked_rows
    )
    monthly_totals = monthly_errors(link_counts).filter(F.isnotnull("month_start"))
    latest_months = quality.get_latest_rows(
        monthly_totals, "month_start", _CHECKED_MONTHS
    )
    months_desc = F.sort_array(
        F.collect_list(F.struct("month_start", "med_error_events")), asc=False
    )
    return align_by_keys(
        [
            quality.key_uniqueness(link_counts, "error_id").toDF(
                "error_rows", "distinct_error_ids"
            ),
            quality.time_bounds(link_counts.filter("in_horizon"), "incident_datetime"),
            linkage.toDF("linked_rows", "enc_null", "enc_present"),
            quality.count_sentinels(
                fill_missing_context(link_counts),
                _CONTEXT_COLUMNS,
                UNKNOWN,
                weight=linked_rows,
            ),
            latest_months.agg(months_desc.alias("latest_months")),
        ]
    )


def _range_join_bounds() -> dict[str, Column]:
    return {
        "at": wall_seconds("incident_datetime"),
        "start": F.col("opens"),
        "end": F.col("closes"),
    }


def _compute_rate_per_1000(
    errors_by_month: DataFrame, volumes: DataFrame, denominator: str, alias: str
) -> DataFrame:
    """Add the monthly error rate per 1,000 as ``alias``. The rate is 0 if the denominator is missing or zero."""
    joined = errors_by_month.join(
        volumes.select("month_start", denominator), "month_start", "left"
    )
    return joined.withColumn(
        alias,
        F.zeroifnull(
            safe_ratio(F.col("med_error_events"), F.col(denominator), per=1000)
        ),
    )

"""Track HL7 orders from placement to results across messages and files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.feeds.hl7_messages import MESSAGE_KEY
from wardlake.functions.text import clean_columns, trim
from wardlake.operators.frames import union_by_name
from wardlake.operators.lookup import drop_null_keys
from wardlake.operators.running import LINES_PER_BLOCK, forward_fill

ORDER_KEY = "placer_order_number"

# HL7 codes: a new order (ORC-1), a cancelled request (OBR-25) and a normal result (OBX-8).
NEW_ORDER = "NW"
CANCELLED_STATUSES = ("X", "x")
NORMAL_FLAG = "N"


def summarize_order_results(
    hl7_orc: DataFrame, hl7_obr: DataFrame, hl7_obx: DataFrame
) -> DataFrame:
    """Return one row per order with its order time, cancellation status, result counts and turnaround time."""
    ordered_ts = F.when(trim("order_control") == NEW_ORDER, F.col("transaction_dt_tz"))
    is_cancelled = trim("result_status").isin(*CANCELLED_STATUSES)
    order_events = union_by_name(
        hl7_orc.select(*clean_columns(ORDER_KEY), ordered_ts.alias("ordered_ts")),
        hl7_obr.select(*clean_columns(ORDER_KEY), is_cancelled.alias("cancelled")),
        _deduplicate_results(hl7_obr, hl7_obx),
    )
    orders = (
        drop_null_keys(order_events, [ORDER_KEY])
        .groupBy(ORDER_KEY)
        .agg(
            F.min("ordered_ts").alias("ordered_ts"),
            (F.count_if("cancelled") > 0).alias("cancelled"),
            F.count("result").alias("result_count"),
            F.count_if(F.col("result.abnormal_flags") != NORMAL_FLAG).alias(
                "abnormal_count"
            ),
            F.min("result.observation_dt_tz").alias("first_result_ts"),
        )
    )
    return orders.withColumn(
        "turnaround_seconds",
        F.unix_seconds("first_result_ts") - F.unix_seconds("ordered_ts"),
    )


def _deduplicate_results(obr: DataFrame, obx: DataFrame) -> DataFrame:
    """Return the distinct results per order. Each OBX belongs to the nearest preceding OBR in its message."""
    position_columns = (*MESSAGE_KEY, "file_row_number")
    result = F.struct(
        *clean_columns("observation_id_code", "observation_value", "abnormal_flags"),
        "observation_dt_tz",
    )
    # The struct is never null, so an OBR without an order number still stops the previous request's forward fill.
    segments = union_by_name(
        obr.select(
            *position_columns, F.struct(*clean_columns(ORDER_KEY)).alias("request")
        ),
        obx.select(*position_columns, result.alias("result")),
    )
    message_segments = drop_null_keys(segments, MESSAGE_KEY)
    with_requests = forward_fill(
        message_segments,
        MESSAGE_KEY,
        F.col("file_row_number"),
        "request",
        LINES_PER_BLOCK,
    )
    return (
        with_requests.filter(F.isnotnull("result"))
        .select(f"request.{ORDER_KEY}", "result")
        .distinct()
    )

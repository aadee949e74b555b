WITH orders AS (
    SELECT clean(placer_order_number) AS number FROM hl7_orc UNION SELECT clean(placer_order_number) FROM hl7_obr
), results AS (
    SELECT DISTINCT clean(r.placer_order_number) AS number, clean(x.observation_id_code) AS code,
        clean(x.observation_value) AS seen, clean(x.abnormal_flags) AS flags, x.observation_dt_tz AS seen_at
    FROM hl7_obx x
    ASOF JOIN hl7_obr r
        ON x.filename = r.filename AND x.message_id = r.message_id AND x.file_row_number > r.file_row_number
)
SELECT o.number AS placer_order_number,
    (SELECT min(c.transaction_dt_tz) FROM hl7_orc c
        WHERE clean(c.placer_order_number) = o.number AND clean(c.order_control) = 'NW') AS ordered_ts,
    EXISTS (SELECT 1 FROM hl7_obr r
        WHERE clean(r.placer_order_number) = o.number AND clean(r.result_status) IN ('X', 'x')) AS cancelled,
    (SELECT count(*) FROM results WHERE number = o.number) AS result_count,
    (SELECT count(*) FROM results WHERE number = o.number AND flags <> 'N') AS abnormal_count,
    (SELECT min(seen_at) FROM results WHERE number = o.number) AS first_result_ts,
    date_diff('second',
        (SELECT min(c.transaction_dt_tz) FROM hl7_orc c
            WHERE clean(c.placer_order_number) = o.number AND clean(c.order_control) = 'NW'),
        (SELECT min(seen_at) FROM results WHERE number = o.number)) AS turnaround_seconds
FROM orders o
WHERE o.number IS NOT NULL

SELECT count(*) FILTER (status = 'parsed') AS files_processed, count(*) FILTER (status <> 'parsed') AS files_failed,
    coalesce(sum(COLUMNS('count_(.*)')), 0)::BIGINT AS "rows_\1"
FROM ccda_silver_load

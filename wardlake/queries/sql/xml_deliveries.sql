SELECT row_number() OVER (ORDER BY file_name, load_ts) AS delivery, *,
    load_ts = max(load_ts) OVER (PARTITION BY file_name) AS is_current,
    load_ts = min(load_ts) OVER (PARTITION BY file_name) AS is_first
FROM (SELECT DISTINCT file_name, load_ts, doc FROM ccda_docs)

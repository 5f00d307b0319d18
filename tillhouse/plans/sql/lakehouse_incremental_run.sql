-- Run 1 offers what landed before 1 March, run 2 what landed from 22 February on.
WITH raw AS (
    SELECT feed,
        count(*) FILTER (in_first) AS offered_1,
        count(*) FILTER (in_second) AS offered_2,
        count(*) FILTER (in_first AND NOT has_key) AS keyless_1,
        count(*) FILTER (in_second AND NOT has_key) AS keyless_2,
        count(DISTINCT key) FILTER (in_first AND has_key) AS keys_1,
        count(DISTINCT key) FILTER (has_key) AS keys_2
    FROM (
        SELECT *, [record_id, store_id, snapshot_date] AS key,
            landed_at < '2026-03-01' AS in_first, landed_at >= '2026-02-22' AS in_second
        FROM delivered_copies
    )
    GROUP BY feed
), feeds AS (
    SELECT raw.*,
        count(*) FILTER (_ingested_at < '2026-03-01') AS silver_1, count(_ingested_at) AS silver_2
    FROM raw
    LEFT JOIN silver_arrivals USING (feed)
    GROUP BY ALL
)
SELECT 1 AS run_number, feed, offered_1 AS offered_rows, keys_1 + keyless_1 AS inserted_rows,
    keys_1 + keyless_1 AS bronze_rows, silver_1 AS silver_rows
FROM feeds
UNION ALL
SELECT 2, feed, offered_2, keys_2 - keys_1 + keyless_2, keys_2 + keyless_1 + keyless_2, silver_2
FROM feeds

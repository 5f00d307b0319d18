SELECT *, (sum(entries - exits) OVER since_midnight)::BIGINT AS occupancy
FROM (
    SELECT store_id, time_bucket(INTERVAL 15 MINUTES, occurred_at) AS window_start,
        count(*) FILTER (event_type = 'STORE_ENTRY') AS entries,
        count(*) FILTER (event_type = 'STORE_EXIT') AS exits
    FROM silver_footfall
    WHERE event_type IN ('STORE_ENTRY', 'STORE_EXIT') AND occurred_at IS NOT NULL
    GROUP BY ALL
)
WINDOW since_midnight AS (PARTITION BY store_id, window_start::DATE ORDER BY window_start)

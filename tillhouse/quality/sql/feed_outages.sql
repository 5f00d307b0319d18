WITH evidence AS (
    SELECT feed, read_utc(scheduled_at) AS moment, coalesce(status = 'succeeded', false) AS made
    FROM delivery_log
    UNION ALL SELECT feed, landed_at, true FROM delivered_copies
), timed AS (
    SELECT *,
        CASE
            WHEN feed IN ('order_events', 'clickstream', 'footfall') THEN INTERVAL 15 MINUTE
            WHEN feed IN ('ecommerce_orders', 'campaigns') THEN INTERVAL 1 HOUR
            ELSE INTERVAL 24 HOUR
        END AS cadence,
        time_bucket(cadence, moment, TIMESTAMP '2000-01-01 06:00:00') AS due
    FROM evidence
), known AS (
    SELECT feed, due, bool_or(made) AS made FROM timed GROUP BY ALL
), log_end AS (
    SELECT max(read_utc(scheduled_at)) AS moment FROM delivery_log
), schedule AS (
    SELECT feed, unnest(generate_series(min(due), (SELECT moment FROM log_end), cadence)) AS due
    FROM timed GROUP BY feed, cadence
), judged AS (
    SELECT *, count(CASE WHEN made THEN 1 END) OVER (PARTITION BY feed ORDER BY due) AS stretch,
        due = max(due) OVER (PARTITION BY feed) AS is_last
    FROM schedule LEFT JOIN known USING (feed, due)
)
SELECT feed, min(due) AS first_missed_at, max(due) AS last_missed_at,
    count(*) AS missed_deliveries, count(made) AS failed_deliveries,
    CASE count(made) WHEN count(*) THEN 'source_down' WHEN 0 THEN 'scheduler_halted' ELSE 'mixed' END
        AS cause,
    bool_or(is_last) AS is_ongoing
FROM judged WHERE made IS NOT TRUE GROUP BY feed, stretch

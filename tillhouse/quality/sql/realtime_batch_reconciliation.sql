WITH sightings (feed, path, event_id, occurred_at) AS (
    SELECT feed, 'pushed', event_id, occurred_at FROM decode_event_messages
    UNION ALL SELECT 'order_events', 'polled', event_id, occurred_at FROM order_events
    UNION ALL SELECT 'clickstream', 'polled', event_id, occurred_at FROM clickstream
    UNION ALL SELECT 'footfall', 'polled', event_id, occurred_at FROM footfall
), seen AS (
    SELECT feed, min(read_date(occurred_at)) AS event_date,
        string_agg(DISTINCT path, ' and ' ORDER BY path) AS paths
    FROM sightings
    WHERE event_id IS NOT NULL
    GROUP BY feed, event_id
)
SELECT feed, event_date,
    count(*) FILTER (paths = 'polled and pushed') AS both_paths,
    count(*) FILTER (paths = 'polled') AS polled_only,
    count(*) FILTER (paths = 'pushed') AS pushed_only
FROM seen
GROUP BY ALL

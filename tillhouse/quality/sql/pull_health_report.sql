WITH pulls AS (
    SELECT feed, pull_id, min(read_utc(fetched_at))::DATE AS pull_date,
        CASE WHEN feed IN ('ecommerce_orders', 'campaigns') THEN 10 ELSE 1 END AS page_limit
    FROM api_responses
    GROUP BY feed, pull_id
), walks AS (
    SELECT feed, pull_id, pull_date,
        min(page_number) FILTER (records IS NULL) AS first_missing,
        coalesce(min(page_number) FILTER (len(records) = 0), 11) AS first_empty
    FROM (SELECT *, unnest(generate_series(1, page_limit)) AS page_number FROM pulls)
    LEFT JOIN usable_responses USING (feed, pull_id, page_number)
    GROUP BY ALL
), landed AS (
    SELECT feed, pull_id, count(*) AS records, max(page) AS last_page
    FROM pulled_records
    GROUP BY ALL
)
SELECT feed, pull_date, count(*) AS pulls,
    count(*) FILTER (first_missing < first_empty) AS failed_pulls,
    count(*) FILTER (last_page = 10) AS cut_short_pulls,
    coalesce(sum(records), 0)::BIGINT AS landed_records
FROM walks
LEFT JOIN landed USING (feed, pull_id)
GROUP BY ALL

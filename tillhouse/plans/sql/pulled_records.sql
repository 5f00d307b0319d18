-- The records of the pulls that have every page up to their first empty one or the limit.
WITH pages AS (
    SELECT *,
        CASE WHEN feed IN ('ecommerce_orders', 'campaigns') THEN 10 ELSE 1 END AS page_limit,
        coalesce(min(page_number) FILTER (len(records) = 0) OVER pull, page_limit) AS last_page,
        min(fetched_on) FILTER (page_number = 1) OVER pull AS landing_date
    FROM usable_responses
    WHERE page_number BETWEEN 1 AND 10
    WINDOW pull AS (PARTITION BY feed, pull_id)
), walked AS (
    SELECT * FROM pages
    WHERE page_number <= last_page
    QUALIFY count(*) OVER (PARTITION BY feed, pull_id) = last_page
)
SELECT feed, pull_id, page_number AS page, generate_subscripts(records, 1)::INT AS position,
    landing_date, unnest(records) AS record
FROM walked

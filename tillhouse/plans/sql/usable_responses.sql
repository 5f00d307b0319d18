-- The first usable response for each page of each pull.
WITH parsed AS (
    SELECT *, TRY_CAST(body AS JSON) -> '$.data' AS data FROM api_responses WHERE http_status = 200
)
SELECT feed, pull_id, read_utc(fetched_at)::DATE AS fetched_on,
    CASE WHEN feed IN ('ecommerce_orders', 'campaigns') THEN page ELSE 1 END AS page_number,
    json_extract(data, '$[*]') AS records
FROM parsed
WHERE json_type(data) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(data, '$[*]'))
QUALIFY row_number() OVER (PARTITION BY feed, pull_id, page_number ORDER BY response_id) = 1

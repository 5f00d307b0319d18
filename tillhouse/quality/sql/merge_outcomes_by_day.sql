WITH classed AS (
    SELECT feed, landed_at::DATE AS landing_date, CASE
        WHEN NOT has_key THEN 'keyless'
        WHEN row_number() OVER copies = 1 THEN 'inserted'
        WHEN fields IS NOT DISTINCT FROM first_value(fields) OVER copies THEN 'repeated'
        ELSE 'changed'
    END AS outcome
    FROM delivered_copies
    -- Lists sort their nulls last, so each field is prefixed to make them sort first.
    WINDOW copies AS (
        PARTITION BY feed, has_key, record_id, store_id, snapshot_date
        ORDER BY landed_at, [coalesce('+' || field, '') FOR field IN fields]
    )
)
SELECT feed, landing_date, count(*) AS offered_rows,
    count(*) FILTER (outcome = 'inserted') AS inserted_rows,
    count(*) FILTER (outcome = 'keyless') AS keyless_rows,
    count(*) FILTER (outcome = 'repeated') AS repeated_rows,
    count(*) FILTER (outcome = 'changed') AS changed_rows
FROM classed
GROUP BY ALL

SELECT feed, record_id, store_id, snapshot_date,
    count(*) AS copies, count(DISTINCT landed_at) AS deliveries, count(DISTINCT fields) AS versions,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM delivered_copies
WHERE has_key
GROUP BY ALL
HAVING count(*) > 1

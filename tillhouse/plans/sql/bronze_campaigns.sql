-- The first copy of each key, and every row without a whole key.
SELECT * EXCLUDE (landed_at),
    read_utc(landed_at) AS _ingested_at,
    CAST(read_utc(landed_at) AS DATE) AS _ingestion_date
FROM campaigns
QUALIFY campaign_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY campaign_id
    ORDER BY
        landed_at, campaign_name NULLS FIRST, channel NULLS FIRST, start_date NULLS FIRST,
        end_date NULLS FIRST, budget NULLS FIRST, target_audience NULLS FIRST,
        status NULLS FIRST
)

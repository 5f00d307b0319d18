SELECT row_number() OVER (ORDER BY campaign_id) AS campaign_key,
    * EXCLUDE (_ingested_at, _ingestion_date)
FROM silver_campaigns

SELECT
    campaign_id,
    campaign_name,
    read_lower(channel) AS channel,
    read_date(start_date) AS start_date,
    read_date(end_date) AS end_date,
    read_double(budget) AS budget,
    target_audience,
    read_upper(status) AS status,
    _ingested_at,
    _ingestion_date
FROM bronze_campaigns AS raw
WHERE
    raw.campaign_id IS NOT NULL AND raw.campaign_name IS NOT NULL AND raw.channel IS NOT NULL
    AND raw.start_date IS NOT NULL AND raw.status IS NOT NULL

SELECT * REPLACE (read_double(budget) AS budget)
FROM (
    SELECT pull_id, page, position, landing_date,
        record ->> 'campaign_id' AS campaign_id,
        record ->> 'campaign_name' AS campaign_name,
        record ->> 'channel' AS channel,
        record ->> 'start_date' AS start_date,
        record ->> 'end_date' AS end_date,
        record ->> 'budget' AS budget,
        record ->> 'target_audience' AS target_audience,
        record ->> 'status' AS status
    FROM pulled_records
    WHERE feed = 'campaigns'
)

WITH judged AS (
    SELECT *, CASE
        WHEN feed NOT IN ('order_events', 'clickstream', 'footfall') THEN 'unknown_feed'
        WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN 'decoded'
        ELSE 'malformed'
    END AS outcome
    FROM event_messages
), routed AS (
    SELECT *,
        CASE WHEN outcome = 'decoded' THEN TRY_CAST(body AS JSON) END AS event,
        CASE WHEN feed = 'order_events' THEN event END AS step,
        CASE WHEN feed = 'clickstream' THEN event END AS click,
        CASE WHEN feed = 'footfall' THEN event END AS door
    FROM judged
)
SELECT message_id, feed, outcome,
    event ->> 'event_id' AS event_id,
    event ->> 'event_type' AS event_type,
    event ->> 'occurred_at' AS occurred_at,
    step ->> 'order_id' AS order_id,
    coalesce(step, door) ->> 'customer_id' AS customer_id,
    step ->> 'status' AS status,
    step ->> 'warehouse_id' AS warehouse_id,
    step ->> 'carrier' AS carrier,
    click ->> 'user_id' AS user_id,
    click ->> 'session_id' AS session_id,
    click ->> 'page_url' AS page_url,
    click ->> 'product_id' AS product_id,
    click ->> 'device_type' AS device_type,
    click ->> 'geo_location' AS geo_location,
    door ->> 'store_id' AS store_id,
    door ->> 'customer_type' AS customer_type,
    door ->> 'sensor_id' AS sensor_id
FROM routed

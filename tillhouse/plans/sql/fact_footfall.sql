SELECT event_id, store_key, strftime(occurred_at, '%Y%m%d')::INT AS date_key,
    event_type, customer_type, sensor_id,
    year(occurred_at)::INT AS event_year, month(occurred_at)::INT AS event_month
FROM silver_footfall
LEFT JOIN dim_store USING (store_id)

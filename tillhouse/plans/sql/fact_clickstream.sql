SELECT event_id, session_id, product_key, strftime(occurred_at, '%Y%m%d')::INT AS date_key,
    event_type, page_url, device_type, geo_location,
    year(occurred_at)::INT AS event_year, month(occurred_at)::INT AS event_month
FROM silver_clickstream
LEFT JOIN dim_product USING (product_id)

WITH slots AS (
    SELECT DISTINCT feed,
        CASE
            WHEN feed IN ('order_events', 'clickstream', 'footfall') THEN 15
            WHEN feed IN ('ecommerce_orders', 'campaigns') THEN 60
            ELSE 24 * 60
        END AS cadence,
        time_bucket(to_minutes(cadence), landed_at) AS slot,
        time_bucket(to_minutes(cadence), max(landed_at) OVER ()) AS last_slot
    FROM delivered_copies
)
SELECT feed, slot + to_minutes(cadence) AS gap_start,
    coalesce(lead(slot) OVER in_order, last_slot) AS gap_end,
    date_diff('minute', gap_start, gap_end) // cadence AS empty_slots,
    lead(slot) OVER in_order IS NULL AS is_ongoing
FROM slots
WINDOW in_order AS (PARTITION BY feed ORDER BY slot)
QUALIFY gap_start < gap_end

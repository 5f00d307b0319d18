WITH shipped AS (
    SELECT * FROM silver_order_events
    WHERE event_type = 'ORDER_SHIPPED' AND occurred_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY occurred_at, event_id) = 1
), transits AS (
    SELECT s.order_id, s.carrier, date_trunc('month', s.occurred_at)::DATE AS ship_month,
        floor(min(epoch(d.occurred_at - s.occurred_at)))::BIGINT AS transit
    FROM shipped AS s
    LEFT JOIN silver_order_events AS d ON d.order_id = s.order_id
        AND d.event_type = 'ORDER_DELIVERED' AND d.occurred_at >= s.occurred_at
    GROUP BY ALL
)
SELECT carrier, ship_month, count(*) AS shipments, count(transit) AS delivered,
    list(transit ORDER BY transit NULLS LAST)[(delivered + 1) // 2] AS median_seconds,
    list(transit ORDER BY transit NULLS LAST)[(9 * delivered + 9) // 10] AS p90_seconds
FROM transits
GROUP BY carrier, ship_month

-- Every raw row of every feed, with whether it fails each rule of the feed's contract.
SELECT 'sales_transactions' AS feed, transaction_id AS record_id, landed_at, MAP {
    'missing:transaction_id': transaction_id IS NULL,
    'missing:order_id': order_id IS NULL,
    'missing:product_id': product_id IS NULL,
    'missing:quantity': quantity IS NULL,
    'unreadable:quantity': quantity IS NOT NULL AND read_int(quantity) IS NULL,
    'missing:unit_price': unit_price IS NULL,
    'unreadable:unit_price': unit_price IS NOT NULL AND read_double(unit_price) IS NULL,
    'missing:total_price': total_price IS NULL,
    'unreadable:total_price': total_price IS NOT NULL AND read_double(total_price) IS NULL,
    'missing:transaction_date': transaction_date IS NULL,
    'unreadable:transaction_date':
        transaction_date IS NOT NULL AND read_timestamp(transaction_date) IS NULL,
    'missing:channel': channel IS NULL
} AS fails
FROM sales_transactions
UNION ALL
SELECT 'customer_master' AS feed, customer_id AS record_id, landed_at, MAP {
    'missing:customer_id': customer_id IS NULL,
    'missing:first_name': first_name IS NULL,
    'missing:last_name': last_name IS NULL,
    'unreadable:birth_date': birth_date IS NOT NULL AND read_date(birth_date) IS NULL,
    'missing:registration_date': registration_date IS NULL,
    'unreadable:registration_date':
        registration_date IS NOT NULL AND read_date(registration_date) IS NULL
} AS fails
FROM customer_master
UNION ALL
SELECT 'product_catalog' AS feed, product_id AS record_id, landed_at, MAP {
    'missing:product_id': product_id IS NULL,
    'missing:product_name': product_name IS NULL,
    'missing:category': category IS NULL,
    'missing:price': price IS NULL,
    'unreadable:price': price IS NOT NULL AND read_double(price) IS NULL,
    'unreadable:cost': cost IS NOT NULL AND read_double(cost) IS NULL,
    'unreadable:launch_date': launch_date IS NOT NULL AND read_date(launch_date) IS NULL,
    'missing:is_active': is_active IS NULL,
    'unreadable:is_active': is_active IS NOT NULL AND read_boolean(is_active) IS NULL
} AS fails
FROM product_catalog
UNION ALL
SELECT 'inventory_snapshot' AS feed, product_id AS record_id, landed_at, MAP {
    'missing:snapshot_date': snapshot_date IS NULL,
    'unreadable:snapshot_date': snapshot_date IS NOT NULL AND read_date(snapshot_date) IS NULL,
    'missing:product_id': product_id IS NULL,
    'missing:store_id': store_id IS NULL,
    'missing:stock_on_hand': stock_on_hand IS NULL,
    'unreadable:stock_on_hand': stock_on_hand IS NOT NULL AND read_int(stock_on_hand) IS NULL,
    'unreadable:stock_reserved': stock_reserved IS NOT NULL AND read_int(stock_reserved) IS NULL,
    'unreadable:reorder_level': reorder_level IS NOT NULL AND read_int(reorder_level) IS NULL
} AS fails
FROM inventory_snapshot
UNION ALL
SELECT 'ecommerce_orders' AS feed, order_id AS record_id, landed_at, MAP {
    'missing:order_id': order_id IS NULL,
    'missing:customer_id': customer_id IS NULL,
    'missing:order_status': order_status IS NULL,
    'missing:order_date': order_date IS NULL,
    'unreadable:order_date': order_date IS NOT NULL AND read_timestamp(order_date) IS NULL,
    'missing:channel': channel IS NULL,
    'missing:total_amount': total_amount IS NULL,
    'unreadable:total_amount': total_amount IS NOT NULL AND read_double(total_amount) IS NULL,
    'missing:currency': currency IS NULL,
    'unreadable:discount_amount':
        discount_amount IS NOT NULL AND read_double(discount_amount) IS NULL,
    'unreadable:shipping_cost': shipping_cost IS NOT NULL AND read_double(shipping_cost) IS NULL,
    'missing:payment_method': payment_method IS NULL
} AS fails
FROM ecommerce_orders
UNION ALL
SELECT 'campaigns' AS feed, campaign_id AS record_id, landed_at, MAP {
    'missing:campaign_id': campaign_id IS NULL,
    'missing:campaign_name': campaign_name IS NULL,
    'missing:channel': channel IS NULL,
    'missing:start_date': start_date IS NULL,
    'unreadable:start_date': start_date IS NOT NULL AND read_date(start_date) IS NULL,
    'unreadable:end_date': end_date IS NOT NULL AND read_date(end_date) IS NULL,
    'unreadable:budget': budget IS NOT NULL AND read_double(budget) IS NULL,
    'missing:status': status IS NULL
} AS fails
FROM campaigns
UNION ALL
SELECT 'order_events' AS feed, event_id AS record_id, landed_at, MAP {
    'missing:event_id': event_id IS NULL,
    'missing:event_type': event_type IS NULL,
    'missing:occurred_at': occurred_at IS NULL,
    'unreadable:occurred_at': occurred_at IS NOT NULL AND read_timestamp(occurred_at) IS NULL,
    'missing:order_id': order_id IS NULL,
    'missing:customer_id': customer_id IS NULL,
    'missing:status': status IS NULL
} AS fails
FROM order_events
UNION ALL
SELECT 'clickstream' AS feed, event_id AS record_id, landed_at, MAP {
    'missing:event_id': event_id IS NULL,
    'missing:event_type': event_type IS NULL,
    'missing:occurred_at': occurred_at IS NULL,
    'unreadable:occurred_at': occurred_at IS NOT NULL AND read_timestamp(occurred_at) IS NULL,
    'missing:session_id': session_id IS NULL,
    'missing:page_url': page_url IS NULL
} AS fails
FROM clickstream
UNION ALL
SELECT 'footfall' AS feed, event_id AS record_id, landed_at, MAP {
    'missing:event_id': event_id IS NULL,
    'missing:event_type': event_type IS NULL,
    'missing:occurred_at': occurred_at IS NULL,
    'unreadable:occurred_at': occurred_at IS NOT NULL AND read_timestamp(occurred_at) IS NULL,
    'missing:store_id': store_id IS NULL
} AS fails
FROM footfall

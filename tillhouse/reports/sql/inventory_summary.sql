SELECT count(*) AS total_snapshots, sum(stock_on_hand)::BIGINT AS total_stock,
    sum(stock_available)::BIGINT AS total_available,
    sum(needs_reorder::INT)::BIGINT AS items_needing_reorder
FROM fact_inventory

"""Registry of built-in jobs. Each takes a SparkSession and data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.models import (
    attribution,
    audiences,
    forecast,
    propensity,
    recommendations,
    segments,
)
from tillhouse.plans import (
    bronze,
    changes,
    dimensions,
    drills,
    facts,
    lakehouse,
    messages,
    pulls,
    refresh,
    serving,
    silver,
    uploads,
)
from tillhouse.quality import (
    coverage,
    deliveries,
    drift,
    keys,
    outages,
    profiles,
    reconciliation,
    validation,
)
from tillhouse.reports import customers, inventory, orders, products, sales, stores, web
from tillhouse.streaming import dashboard, ingest
from tillhouse.streaming import facts as live_facts
from tillhouse.streaming import orders as live_orders
from tillhouse.streaming import stores as live_stores
from tillhouse.streaming import web as live_web

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        lakehouse.lakehouse_full_build,
        lakehouse.lakehouse_incremental_run,
        drills.rebuild_after_failed_write,
        drills.load_damaged_files,
        uploads.land_batch_files,
        uploads.read_csv_by_header,
        pulls.land_order_pages,
        pulls.land_campaign_pages,
        pulls.land_event_pulls,
        messages.encode_event_messages,
        messages.decode_event_messages,
        bronze.bronze_sales_transactions,
        bronze.bronze_customer_master,
        bronze.bronze_product_catalog,
        bronze.bronze_inventory_snapshot,
        bronze.bronze_orders,
        bronze.bronze_campaigns,
        bronze.bronze_order_events,
        bronze.bronze_clickstream,
        bronze.bronze_footfall,
        bronze.backfill_feed_day,
        silver.silver_sales_transactions,
        silver.silver_customer_master,
        silver.silver_product_catalog,
        silver.silver_inventory_snapshot,
        silver.silver_orders,
        silver.silver_campaigns,
        silver.silver_order_events,
        silver.silver_clickstream,
        silver.silver_footfall,
        dimensions.dim_customer,
        dimensions.dim_product,
        dimensions.dim_store,
        dimensions.dim_campaign,
        dimensions.stable_customer_keys,
        facts.fact_sales,
        facts.fact_orders,
        facts.fact_inventory,
        facts.fact_clickstream,
        facts.fact_footfall,
        serving.gold_sql_month_report,
        refresh.refresh_sales_partitions,
        changes.orders_latest_upsert,
        changes.customer_history_scd2,
        changes.product_history_merge,
        validation.quarantine_contract_violations,
        validation.contract_rule_report,
        keys.audit_duplicate_keys,
        keys.audit_orphan_references,
        keys.merge_outcomes_by_day,
        profiles.infer_column_types,
        coverage.calendar_coverage,
        reconciliation.realtime_batch_reconciliation,
        reconciliation.order_sales_reconciliation,
        deliveries.feed_latency_report,
        deliveries.feed_delivery_gaps,
        outages.feed_outages,
        drift.audit_schema_drift,
        deliveries.pull_health_report,
        sales.sales_by_channel,
        sales.sales_rollup,
        sales.daily_sales_trend,
        sales.sales_profit_as_of,
        sales.approx_sale_value_quantiles,
        products.top_products_by_category,
        products.product_abc_classes,
        products.product_engagement,
        products.frequent_product_sets,
        customers.customer_360,
        customers.customer_rfm_scores,
        customers.cohort_retention,
        customers.customer_identity_clusters,
        orders.order_revenue_summary,
        orders.campaign_period_revenue,
        orders.order_fulfilment_timeline,
        orders.carrier_delivery_times,
        inventory.inventory_summary,
        inventory.reorder_list,
        inventory.stockout_spells,
        inventory.inventory_month_end_value,
        stores.store_daily_conversion,
        stores.store_visit_dwell,
        web.click_sessions,
        web.click_funnel,
        web.page_importance,
        web.approx_rolling_visitors,
        web.approx_heavy_pages,
        ingest.stream_ingest_events,
        live_facts.stream_fact_clickstream,
        live_facts.stream_fact_footfall,
        dashboard.stream_event_counts,
        live_web.stream_trending_products,
        live_web.stream_user_visits,
        live_orders.stream_order_status,
        live_orders.stream_unshipped_orders,
        live_stores.stream_store_occupancy,
        segments.customer_segments,
        propensity.repeat_purchase_model,
        propensity.order_cancellation_model,
        forecast.demand_forecast,
        recommendations.product_recommendations,
        attribution.campaign_attribution,
        audiences.campaign_audience_lift,
    )
}

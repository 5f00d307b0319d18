"""Registry of streams by name, wired to the lake's sources. The ingest streams feed all others."""

from __future__ import annotations

from tillhouse.feeds import EVENT_FEEDS, Feed
from tillhouse.plans import facts
from tillhouse.streaming import dashboard, orders, stores, web
from tillhouse.streaming.facts import make_fact_starter
from tillhouse.streaming.ingest import start_ingest
from tillhouse.streaming.runner import StreamStarter


def _make_ingest_starter(feed: Feed) -> StreamStarter:
    return lambda lake, interval: start_ingest(
        lake, feed, lake.raw.read_stream(feed), interval
    )


STREAMS: dict[str, StreamStarter] = {
    **{f"ingest_{feed.table}": _make_ingest_starter(feed) for feed in EVENT_FEEDS},
    facts.CLICKS.name: make_fact_starter(facts.CLICKS),
    facts.FOOTFALL.name: make_fact_starter(facts.FOOTFALL),
    "trending_products": web.start_trending_products,
    "user_visits": web.start_user_visits,
    "order_status": orders.start_order_status,
    "shipping_alerts": orders.start_shipping_alerts,
    "store_occupancy": stores.start_store_occupancy,
    "event_counts": dashboard.start_event_counts,
    "uncounted_messages": dashboard.start_uncounted_messages,
}

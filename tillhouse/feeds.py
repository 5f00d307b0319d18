"""Data contracts for the nine source feeds.

Each feed's definition drives its landing, merging, cleaning and validation. All fields remain
strings through bronze; a field's ``FieldType`` determines how it is parsed in silver.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

LANDED_AT = "landed_at"


class FieldType(Enum):
    """Logical data type of a source field."""

    TEXT = auto()
    LOWER_LABEL = auto()
    UPPER_LABEL = auto()
    INT = auto()
    DOUBLE = auto()
    BOOLEAN = auto()
    DATE = auto()
    TIMESTAMP = auto()

    @property
    def is_typed(self) -> bool:
        """Whether this is a non-string type, for which parsing can fail."""
        return self not in (
            FieldType.TEXT,
            FieldType.LOWER_LABEL,
            FieldType.UPPER_LABEL,
        )


class Nullability(Enum):
    """Null-handling policy for a field.

    Validation reports nulls in ``EXPECTED`` and ``REQUIRED`` fields; silver drops a row only when
    the null is in a ``REQUIRED`` field.
    """

    OPTIONAL = auto()
    EXPECTED = auto()
    REQUIRED = auto()


class IngestionRoute(Enum):
    """How a feed is ingested. The value is its top-level directory in the raw zone."""

    BATCH = "batch"
    API = "api"
    EVENTS = "events"


@dataclass(frozen=True)
class Field:
    """Name, type and nullability of a source field."""

    name: str
    kind: FieldType = FieldType.TEXT
    need: Nullability = Nullability.OPTIONAL


@dataclass(frozen=True)
class Feed:
    """Data contract for a feed.

    ``name`` is the feed's name in the source system and ``table`` is its table name in the lake.
    ``fields`` are in source order, which is also the tie-break order for duplicate keys.
    ``silver_last`` lists the fields moved to the end of the silver schema.
    """

    name: str
    table: str
    route: IngestionRoute
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    silver_last: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """Column names in source order."""
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """Columns that must be non-null for a row to be loaded into silver."""
        return [
            field.name for field in self.fields if field.need is Nullability.REQUIRED
        ]

    @property
    def silver_fields(self) -> list[Field]:
        """Source fields in silver column order."""
        leading_fields = [
            field for field in self.fields if field.name not in self.silver_last
        ]
        return leading_fields + [self.field(name) for name in self.silver_last]

    @property
    def record_schema(self) -> StructType:
        """Schema with every source field typed as a string."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def delivery_schema(self) -> StructType:
        """``record_schema`` with the ``landed_at`` timestamp appended."""
        return self.record_schema.add(LANDED_AT, TimestampType())

    def field(self, name: str) -> Field:
        """Look up a field by name."""
        return self.fields[self.columns.index(name)]


SALES = Feed(
    name="sales_transactions",
    table="sales_transactions",
    route=IngestionRoute.BATCH,
    key=("transaction_id",),
    fields=(
        Field("transaction_id", need=Nullability.REQUIRED),
        Field("order_id", need=Nullability.EXPECTED),
        Field("customer_id"),
        Field("product_id", need=Nullability.REQUIRED),
        Field("quantity", FieldType.INT, Nullability.REQUIRED),
        Field("unit_price", FieldType.DOUBLE, Nullability.REQUIRED),
        Field("total_price", FieldType.DOUBLE, Nullability.EXPECTED),
        Field("transaction_date", FieldType.TIMESTAMP, Nullability.EXPECTED),
        Field("store_id"),
        Field("channel", FieldType.LOWER_LABEL, Nullability.REQUIRED),
    ),
    silver_last=("store_id", "transaction_date"),
)

CUSTOMERS = Feed(
    name="customer_master",
    table="customer_master",
    route=IngestionRoute.BATCH,
    key=("customer_id",),
    fields=(
        Field("customer_id", need=Nullability.REQUIRED),
        Field("first_name", need=Nullability.REQUIRED),
        Field("last_name", need=Nullability.REQUIRED),
        Field("email"),
        Field("phone_number"),
        Field("gender"),
        Field("birth_date", FieldType.DATE),
        Field("registration_date", FieldType.DATE, Nullability.REQUIRED),
        Field("loyalty_tier", FieldType.LOWER_LABEL),
        Field("country", FieldType.LOWER_LABEL),
    ),
    silver_last=("loyalty_tier",),
)

PRODUCTS = Feed(
    name="product_catalog",
    table="product_catalog",
    route=IngestionRoute.BATCH,
    key=("product_id",),
    fields=(
        Field("product_id", need=Nullability.REQUIRED),
        Field("product_name", need=Nullability.REQUIRED),
        Field("category", FieldType.LOWER_LABEL, Nullability.REQUIRED),
        Field("subcategory", FieldType.LOWER_LABEL),
        Field("brand"),
        Field("price", FieldType.DOUBLE, Nullability.REQUIRED),
        Field("cost", FieldType.DOUBLE),
        Field("launch_date", FieldType.DATE),
        Field("is_active", FieldType.BOOLEAN, Nullability.REQUIRED),
    ),
)

INVENTORY = Feed(
    name="inventory_snapshot",
    table="inventory_snapshot",
    route=IngestionRoute.BATCH,
    key=("product_id", "store_id", "snapshot_date"),
    fields=(
        Field("snapshot_date", FieldType.DATE, Nullability.REQUIRED),
        Field("product_id", need=Nullability.REQUIRED),
        Field("store_id", need=Nullability.REQUIRED),
        Field("warehouse_id"),
        Field("stock_on_hand", FieldType.INT, Nullability.REQUIRED),
        Field("stock_reserved", FieldType.INT),
        Field("reorder_level", FieldType.INT),
    ),
)

ORDERS = Feed(
    name="ecommerce_orders",
    table="orders",
    route=IngestionRoute.API,
    key=("order_id",),
    fields=(
        Field("order_id", need=Nullability.REQUIRED),
        Field("customer_id", need=Nullability.REQUIRED),
        Field("order_status", FieldType.UPPER_LABEL, Nullability.REQUIRED),
        Field("order_date", FieldType.TIMESTAMP, Nullability.REQUIRED),
        Field("channel", FieldType.LOWER_LABEL, Nullability.REQUIRED),
        Field("total_amount", FieldType.DOUBLE, Nullability.REQUIRED),
        Field("currency", need=Nullability.EXPECTED),
        Field("discount_amount", FieldType.DOUBLE),
        Field("shipping_cost", FieldType.DOUBLE),
        Field("payment_method", need=Nullability.EXPECTED),
        Field("shipping_address"),
    ),
)

CAMPAIGNS = Feed(
    name="campaigns",
    table="campaigns",
    route=IngestionRoute.API,
    key=("campaign_id",),
    fields=(
        Field("campaign_id", need=Nullability.REQUIRED),
        Field("campaign_name", need=Nullability.REQUIRED),
        Field("channel", FieldType.LOWER_LABEL, Nullability.REQUIRED),
        Field("start_date", FieldType.DATE, Nullability.REQUIRED),
        Field("end_date", FieldType.DATE),
        Field("budget", FieldType.DOUBLE),
        Field("target_audience"),
        Field("status", FieldType.UPPER_LABEL, Nullability.REQUIRED),
    ),
)

_EVENT_HEADER = (
    Field("event_id", need=Nullability.REQUIRED),
    Field("event_type", FieldType.UPPER_LABEL, Nullability.REQUIRED),
    Field("occurred_at", FieldType.TIMESTAMP, Nullability.REQUIRED),
)

ORDER_EVENTS = Feed(
    name="order_events",
    table="order_events",
    route=IngestionRoute.EVENTS,
    key=("event_id",),
    fields=(
        *_EVENT_HEADER,
        Field("order_id", need=Nullability.REQUIRED),
        Field("customer_id", need=Nullability.REQUIRED),
        Field("status", FieldType.UPPER_LABEL, Nullability.EXPECTED),
        Field("warehouse_id"),
        Field("carrier"),
    ),
)

CLICKS = Feed(
    name="clickstream",
    table="clickstream",
    route=IngestionRoute.EVENTS,
    key=("event_id",),
    fields=(
        *_EVENT_HEADER,
        Field("user_id"),
        Field("session_id", need=Nullability.REQUIRED),
        Field("page_url", need=Nullability.REQUIRED),
        Field("product_id"),
        Field("device_type", FieldType.LOWER_LABEL),
        Field("geo_location"),
    ),
)

FOOTFALL = Feed(
    name="footfall",
    table="footfall",
    route=IngestionRoute.EVENTS,
    key=("event_id",),
    fields=(
        *_EVENT_HEADER,
        Field("store_id", need=Nullability.REQUIRED),
        Field("customer_id"),
        Field("customer_type"),
        Field("sensor_id"),
    ),
)

BATCH_FEEDS = (SALES, CUSTOMERS, PRODUCTS, INVENTORY)
API_FEEDS = (ORDERS, CAMPAIGNS)
EVENT_FEEDS = (ORDER_EVENTS, CLICKS, FOOTFALL)
FEEDS = BATCH_FEEDS + API_FEEDS + EVENT_FEEDS

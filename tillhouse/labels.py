"""Categorical values used by jobs, as normalized in silver. Feeds may also contain other values."""

IN_STORE = "in_store"

CANCELLED = "CANCELLED"
DRAFT = "DRAFT"

ORDER_PLACED = "ORDER_PLACED"
ORDER_CONFIRMED = "ORDER_CONFIRMED"
ORDER_SHIPPED = "ORDER_SHIPPED"
ORDER_DELIVERED = "ORDER_DELIVERED"
ORDER_CANCELLED = "ORDER_CANCELLED"
# Order lifecycle stages, sorted from initial to terminal.
ORDER_STEPS = (
    ORDER_PLACED,
    ORDER_CONFIRMED,
    ORDER_SHIPPED,
    ORDER_DELIVERED,
    ORDER_CANCELLED,
)

PAGE_VIEW = "PAGE_VIEW"
PRODUCT_CLICK = "PRODUCT_CLICK"
ADD_TO_CART = "ADD_TO_CART"

STORE_ENTRY = "STORE_ENTRY"
STORE_EXIT = "STORE_EXIT"

"""Cleaning and weighting of raw event fields.

Every raw field arrives as nullable text. These helpers turn it into typed
values without ever failing a task: malformed text becomes null (times) or
0.0 (prices), so one bad line cannot stop a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are written as 'yyyy-MM-dd HH:mm:ss UTC', whole seconds.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"
_EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
# Parsing with a zone-name pattern reads the trailing 'UTC' as the zone, so the
# instant does not depend on the session time zone.
_ZONED_PATTERN = "yyyy-MM-dd HH:mm:ss z"

_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

CART = "cart"
PURCHASE = "purchase"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_event_time(col) -> Column:
    """Timestamp of 'yyyy-MM-dd HH:mm:ss UTC' text; any other text gives null.

    ISO text, fractional seconds, 'nan', empty text and impossible dates all
    give null instead of an error.
    """
    c = _c(col)
    return F.when(c.rlike(_EVENT_TIME_SHAPE), F.try_to_timestamp(c, F.lit(_ZONED_PATTERN)))


def clean_price(col) -> Column:
    """Price text as a 32-bit float; anything but a decimal number gives 0.0.

    Surrounding white space is ignored and negative prices are kept. Null,
    'NaN', 'Infinity', '12d' and numbers too large for the type count as 0.0.
    """
    c = _c(col)
    f = F.when(c.cast("string").rlike(_DECIMAL), c.try_cast("float"))
    zero = F.lit(0.0).cast("float")
    return F.when(F.abs(f) < float("inf"), f).otherwise(zero)


def is_cart(event_type="event_type") -> Column:
    """True only for the exact text 'cart' (case and space sensitive)."""
    return F.coalesce(_c(event_type) == F.lit(CART), F.lit(False))


def is_purchase(event_type="event_type") -> Column:
    """True only for the exact text 'purchase'."""
    return F.coalesce(_c(event_type) == F.lit(PURCHASE), F.lit(False))


def action_weight(event_type="event_type", cart_weight: float = 5.0, other_weight: float = 1.0) -> Column:
    """Interaction weight: ``cart_weight`` for 'cart', ``other_weight`` for all else.

    Purchases, removals, null types and case variants such as 'CART' all get
    the other weight.
    """
    return F.when(is_cart(event_type), F.lit(float(cart_weight))).otherwise(F.lit(float(other_weight)))


def cart_price(event_type="event_type", price_val="price_val") -> Column:
    """The price widened to double on cart events, 0.0 elsewhere."""
    return F.when(is_cart(event_type), _c(price_val).cast("double")).otherwise(F.lit(0.0))

"""Column -> Column functions; all are built-in Spark expressions (no UDFs)."""

from clickscore.functions.events import (
    EVENT_TIME_FORMAT,
    action_weight,
    cart_price,
    clean_price,
    is_cart,
    is_purchase,
    parse_event_time,
)
from clickscore.functions.scoring import (
    intent_bucket,
    intent_logit,
    intent_score,
    next_best_action,
)
from clickscore.functions.vectors import l1_norm, vector_as_array

__all__ = [
    "EVENT_TIME_FORMAT",
    "action_weight",
    "cart_price",
    "clean_price",
    "intent_bucket",
    "intent_logit",
    "intent_score",
    "is_cart",
    "is_purchase",
    "l1_norm",
    "next_best_action",
    "parse_event_time",
    "vector_as_array",
]

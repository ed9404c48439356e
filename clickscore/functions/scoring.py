"""The intent score and the decision rules that route it.

score = round(sigmoid(intercept + cart_price_w * cart_value + energy_w * energy), 4)

Buckets apply to the rounded score with inclusive bounds; each bucket maps to
one next action. The action only labels the row; nothing is sent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"
# Next action per bucket, in bucket order HIGH, MEDIUM, LOW.
PUSH_DISCOUNT, EMAIL_NUDGE, LOG_ONLY = "PUSH_DISCOUNT", "EMAIL_NUDGE", "LOG_ONLY"

DEFAULT_HIGH = 0.7
DEFAULT_MEDIUM = 0.4


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _v(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x) if x is not None else None).cast("double")


def intent_logit(cart_value, energy, intercept, cart_price_w, energy_w) -> Column:
    """Linear logit of cart value and weighted energy; session depth plays no part."""
    return _v(intercept) + _c(cart_value) * _v(cart_price_w) + _c(energy) * _v(energy_w)


def intent_score(logit, digits: int = 4) -> Column:
    """Sigmoid of the logit rounded half up to ``digits`` decimals.

    Extreme logits give exactly 0.0 or 1.0; exp overflow yields infinity, not
    an error, so the division stays defined.
    """
    return F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(logit))), digits)


def intent_bucket(score, high: float = DEFAULT_HIGH, medium: float = DEFAULT_MEDIUM) -> Column:
    """HIGH if score >= high, MEDIUM if score >= medium, else LOW (null included)."""
    s = _c(score)
    return F.when(s >= F.lit(high), F.lit(HIGH)).when(s >= F.lit(medium), F.lit(MEDIUM)).otherwise(F.lit(LOW))


def next_best_action(bucket) -> Column:
    """PUSH_DISCOUNT for HIGH, EMAIL_NUDGE for MEDIUM, LOG_ONLY for anything else."""
    b = _c(bucket)
    return (
        F.when(b == F.lit(HIGH), F.lit(PUSH_DISCOUNT))
        .when(b == F.lit(MEDIUM), F.lit(EMAIL_NUDGE))
        .otherwise(F.lit(LOG_ONLY))
    )

"""Joins of events to the product-vector lookup.

The lookup has one row per product and grows with the catalogue, not with the
event volume, so it is broadcast when a row count proves it small; beyond the
bound the join falls back to a shuffle join, where adaptive execution splits
skewed (popular) products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (word, l1_norm) rows are about 40 bytes; five million stay near 200 MB.
NORM_LOOKUP_MAX_ROWS = 5_000_000
# (word, prod_vec) rows carry 32 doubles, about 300 bytes each.
VECTOR_LOOKUP_MAX_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` as is.

    The count is an action over the (small) lookup table only.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def attach_vectors(events: DataFrame, lookup: DataFrame, product_col: str = "product_id", how: str = "inner",
                   max_broadcast_rows: int | None = NORM_LOOKUP_MAX_ROWS) -> DataFrame:
    """Join events to a (word, ...) lookup on the exact product id text.

    No trimming or number parsing: '2000123.0' and ' 2000123' do not match
    '2000123'. ``how='inner'`` drops unknown and null products; ``'left'``
    keeps them with null lookup columns. ``word`` is dropped.
    """
    side = bounded_broadcast(lookup, max_broadcast_rows) if max_broadcast_rows else lookup
    return events.join(side, events[product_col] == side["word"], how).drop(side["word"])

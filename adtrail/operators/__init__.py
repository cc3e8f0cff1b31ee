"""Operators Spark has no single built-in for, composed from DataFrame ops.

* ``pick_first``: one row per key by a multi-column order (PostgreSQL's
  ``DISTINCT ON``), as a partial aggregate that is safe under key skew.
* ``discrete_percentiles``: exact ``percentile_disc`` per group by two-level
  bucket selection, with no group ever gathered into one task.
* ``count_pairs_at_or_after``: counts (earlier row, later row) pairs per key
  without forming them.
"""

from adtrail.operators.pairs import count_pairs_at_or_after
from adtrail.operators.ranking import Order, pick_first

__all__ = ["Order", "count_pairs_at_or_after", "pick_first"]

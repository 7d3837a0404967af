"""Reject code helpers and SQL predicates shared across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.model import BROWSING, DELIVERED, IN_TRANSIT, SUBSCRIBED

# Predicates on a `status` column. Matching is case-insensitive but does not trim whitespace.
IS_SUBSCRIBED = f"lower(status) = '{SUBSCRIBED}'"
IS_BROWSING = f"lower(status) = '{BROWSING}'"
IS_IN_TRANSIT = f"lower(status) = '{IN_TRANSIT}'"
IS_DELIVERED = f"lower(status) = '{DELIVERED}'"

HAS_PORTIONS = "portions >= 1"
ACCEPTED = "reject_code is null"


def first_matching_label(**conditions: str) -> Column:
    """Return the label of the first SQL condition that is true, or null if none match."""
    when_clauses = " ".join(
        f"when {condition} then '{label}'" for label, condition in conditions.items()
    )
    return F.expr(f"case {when_clauses} end")


def nullify_if_rejected(*columns: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that sets `columns` to null on rows with a `reject_code`."""
    return {column: F.expr(f"if({ACCEPTED}, {column}, null)") for column in columns}

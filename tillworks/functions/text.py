"""String collation that matches how the shop compares keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collate


def fold_case_and_accents(text: Column | str) -> Column:
    """Collate text so comparisons, grouping and joins ignore case and accents, not whitespace."""
    return collate(text, "UNICODE_CI_AI")

"""Brazilian number rendering for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def localized_number(c: Column | str, casas: int = 0, missing: str = "n/d") -> Column:
    """Render a number as '1.234.567,2': '.' groups thousands, ',' marks decimals.

    Rounds to `casas` decimals with ties to even, keeps a leading '-' for
    negatives and shows NULL as `missing`.
    """
    col = F.col(c) if isinstance(c, str) else c
    # format_number groups with ',' and uses '.' for decimals; swap them.
    text = F.translate(F.format_number(col, casas), ",.", ".,")
    return F.coalesce(text, F.lit(missing))

"""Zone label formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zone_label(
    borough: Column | str = "borough", zone: Column | str = "zone"
) -> Column:
    """Return ``borough | zone``. Null names are treated as empty, so the label is never null."""
    return F.concat_ws("", borough, F.lit(" | "), zone)

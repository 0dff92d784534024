"""Key patterns of the document-style lookups on payment keys.

A payment key is ``{physician_id}_{MM/dd/yyyy}_{record_id}``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_prefix(key, prefix: str) -> Column:
    """Keys starting with ``prefix``; also longer ids that begin with it.
    Pushed to Parquet as a ``StringStartsWith`` filter."""
    return _col(key).startswith(prefix)


def month_wildcard(key, month: str = "02") -> Column:
    """The LIKE pattern ``%_<month>/%``: any one character, the month and a
    slash. Besides dates in that month it matches day ``<month>`` of any
    month, as the legacy lookups did."""
    escaped = month.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return _col(key).like("%_" + escaped + "/%")


def month_literal(key, month: str = "02") -> Column:
    """Keys containing ``_<month>/``: the date part starts with that month."""
    return _col(key).contains("_" + month + "/")

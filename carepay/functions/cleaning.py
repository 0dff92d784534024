"""Text and number cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020, which the legacy parser's trim removed.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A plain decimal number: optional sign, digits, optional fraction.
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

# A decimal floating literal as Java's Double.parseDouble reads it:
# sign, digits, optional point and fraction, exponent, type suffix.
_FLOAT_LITERAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Removes characters up to U+0020 from both ends (Spark's trim keeps tabs)."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def nullif_empty(c) -> Column:
    """Null where the text is empty."""
    c = _col(c)
    return F.when(c != "", c)


def _read_decimal(text: Column, default: float) -> Column:
    t = java_trim(text)
    return F.when(t.rlike(_DECIMAL), t.cast("double")).otherwise(F.lit(default))


def parse_money(c, default: float = 0.0) -> Column:
    """Dollar text such as ``$1,234.50`` to a double; unreadable gives ``default``."""
    return _read_decimal(F.translate(_col(c), "$,", ""), default)


def parse_amount(c, default: float = 0.0) -> Column:
    """Amount text with grouping commas to a double; unreadable gives ``default``."""
    return _read_decimal(F.translate(_col(c), ",", ""), default)


def parse_legacy_double(c, default: float = 0.0) -> Column:
    """The legacy money parser: drop every ``$``, trim, read a decimal
    floating literal (a trailing d or f allowed); anything else gives ``default``."""
    t = java_trim(F.translate(_col(c), "$", ""))
    number = F.regexp_replace(t, r"[dDfF]\z", "")
    return F.when(t.rlike(_FLOAT_LITERAL), number.cast("double")).otherwise(F.lit(default))


# What a money value holds exactly: under 10^15, with six decimals. The sum's 38 digits leave room for 10^17 of them.
_EXACT = "decimal(21,6)"


def partial_sum(c) -> Column:
    """Sum of a money column in two parts, which ``add_partial_sums`` rolls up and ``total`` reads.

    ``exact`` sums every value as a decimal; ``rest`` sums as doubles what a
    value has beyond that: magnitudes of 10^15 and more, and a seventh decimal.
    """
    value = _col(c)
    held = F.coalesce(value.try_cast(_EXACT), F.when(value.isNotNull(), F.lit(0).cast(_EXACT)))
    rest = value.cast("double") - held.cast("double")
    return F.struct(F.sum(held.cast("decimal(28,6)")).alias("exact"), F.sum(rest).alias("rest"))


def add_partial_sums(c) -> Column:
    """The sum of partial sums, itself a partial sum."""
    c = _col(c)
    return F.struct(F.sum(c["exact"]).alias("exact"), F.sum(c["rest"]).alias("rest"))


def total(c) -> Column:
    """A partial sum as a double; null where nothing was summed."""
    c = _col(c)
    return c["exact"].cast("double") + c["rest"]


def exact_sum(c) -> Column:
    """Sum of a money column that does not depend on row order.

    Double addition is not associative, so a plain sum can differ in its
    last bits between runs with different partitioning. Values are summed
    as decimals and the total is returned as a double; only what a decimal
    of six places cannot hold is added up as doubles.
    """
    return total(partial_sum(c))

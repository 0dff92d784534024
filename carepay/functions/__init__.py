"""Column expressions: CSV field splitting, text cleaning, numbers, keys.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so the work stays inside whole-stage code generation and
no Python runs per row.
"""

from carepay.functions.cleaning import (
    java_trim,
    nullif_empty,
    parse_amount,
    parse_legacy_double,
    parse_money,
    exact_sum,
    add_partial_sums,
    partial_sum,
    total,
)
from carepay.functions.csv_fields import (
    csv_fields,
    is_well_quoted,
    legacy_split,
    unquote,
    field,
)
from carepay.functions.keys import join_key
from carepay.functions.patterns import (
    key_prefix,
    month_literal,
    month_wildcard,
)

__all__ = [
    "csv_fields",
    "add_partial_sums",
    "partial_sum",
    "total",
    "exact_sum",
    "field",
    "is_well_quoted",
    "java_trim",
    "join_key",
    "key_prefix",
    "legacy_split",
    "month_literal",
    "month_wildcard",
    "nullif_empty",
    "parse_amount",
    "parse_legacy_double",
    "parse_money",
    "unquote",
]

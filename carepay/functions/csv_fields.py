"""Splitting one CSV record held in a string column into its fields.

A record is comma-separated. A quote is special only at the start of a
field: the field is then quoted, a doubled quote inside it stands for one
quote, and a single quote closes it; any text after the closing quote, up
to the next comma, is kept as it is. A quoted field that never closes makes
the record malformed. The patterns use possessive quantifiers so that
Java's regex engine neither backtracks nor recurses per character on very
long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: quoted (with an optional tail after the closing quote), or
# unquoted and not starting with a quote, or empty.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"(?:[^,"][^,]*+)?|(?:[^,"][^,]*+)?'

# A whole record made only of such fields; failing it means a quoted field
# was left open.
_RECORD = r"^(?:" + _FIELD + r")(?:,(?:" + _FIELD + r"))*+\z"

# Extracts each field as group 1 when run over the record with a comma appended.
_FIELD_THEN_COMMA = r"(" + _FIELD + r"),"

# The quoted part and the tail of a quoted field.
_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)\z'

# A field of the legacy splitter when quotes pair up from the start of the
# text: commas inside a pair of quotes do not separate.
_PAIRED_FIELD_THEN_COMMA = r'([^,"]*+(?:"[^"]*+"[^,"]*+)*+),'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_quoted(value) -> Column:
    """True when every quoted field of the record is closed properly."""
    return _col(value).rlike(_RECORD)


def csv_fields(value) -> Column:
    """Array of the record's raw fields, quotes still in place.

    Only meaningful where ``is_well_quoted`` holds; then the extraction
    walks the record field by field.
    """
    v = _col(value)
    return F.regexp_extract_all(F.concat(v, F.lit(",")), F.lit(_FIELD_THEN_COMMA), 1)


def field(fields, i: int) -> Column:
    """Field ``i`` (zero-based) of a field array, or null past the end."""
    return F.get(_col(fields), i)


def unquote(raw) -> Column:
    """The value of a raw field: a quoted field loses its enclosing quotes,
    doubled quotes become single, and its tail is appended unchanged.

    The common case, a quoted field ending at its closing quote, is handled
    with plain string functions; only fields with text after the closing
    quote go through the regular expression.
    """
    r = _col(raw)
    inner = F.substring(r, F.lit(2), F.length(r) - F.lit(2))
    simple = (F.length(r) >= 2) & r.endswith('"') & ~F.replace(inner, F.lit('""'), F.lit("")).contains('"')
    head = F.regexp_extract(r, _QUOTED, 1)
    tail = F.regexp_extract(r, _QUOTED, 2)
    return (
        F.when(~r.startswith('"'), r)
        .when(simple, F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(F.concat(F.replace(head, F.lit('""'), F.lit('"')), tail))
    )


def _paired_fields(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_PAIRED_FIELD_THEN_COMMA), 1)


def legacy_split(value) -> Column:
    """Fields as the legacy parser cut them: at every comma followed by an
    even number of quotes up to the end of the line, quotes kept, trailing
    empty fields dropped.

    Computed in linear time. A comma is followed by an even number of
    quotes exactly when the number of quotes before it has the parity of
    the line's total. With an even total the separators are the commas
    outside quote pairs counted from the start; with an odd total the text
    up to the first quote belongs to the first field and the rest of the
    line splits the even way.
    """
    # Every trailing comma is followed by no quote, so it is a separator and
    # the empty fields it leaves would be dropped; strip them up front.
    v = F.regexp_replace(_col(value), r",+\z", "")
    quotes = F.length(v) - F.length(F.replace(v, F.lit('"'), F.lit("")))
    head = F.substring_index(v, '"', 1)
    rest = _paired_fields(F.substring(v, F.length(head) + 2, 1 << 30))
    odd = F.concat(F.array(F.concat(head, F.lit('"'), F.get(rest, 0))), F.slice(rest, 2, F.size(rest)))
    return F.when(quotes % 2 == 0, _paired_fields(v)).otherwise(odd)


def once_per_row(df, name: str, **columns):
    """Adds struct column ``name`` holding ``columns``, each evaluated once per row.

    The struct comes from exploding a one-element array, so each input row
    yields exactly one output row. Filters that read its fields (such as
    ``reason IS NULL`` after parsing) cannot be pushed below the generator
    that produces them; without it Catalyst would inline an expensive
    expression such as a regex split into every predicate that reads a
    value derived from it, and evaluate it many times per row.
    """
    return df.withColumn(name, F.explode(F.array(F.struct(*[c.alias(k) for k, c in columns.items()]))))


def with_split_record(df, value, ok_name: str = "_quoted_ok", fields_name: str = "_f"):
    """Adds ``ok_name`` (record well quoted) and ``fields_name`` (its raw
    fields) to ``df``, splitting each record once.

    The split walks the record field by field and skips a character only
    where a quoted field is left open, so the record is well quoted exactly
    when its fields joined by commas give the record back; that check
    replaces a second regular-expression pass over the line.
    """
    v = _col(value)
    staged = once_per_row(df, "_split", fields=csv_fields(v))
    checked = once_per_row(
        staged, "_checked", ok=F.array_join(F.col("_split.fields"), ",") == v, fields=F.col("_split.fields")
    )
    return (
        checked.withColumn(ok_name, F.col("_checked.ok"))
        .withColumn(fields_name, F.col("_checked.fields"))
        .drop("_split", "_checked")
    )


def with_legacy_split(df, value, fields_name: str = "_f"):
    """Adds the legacy split of ``value`` as ``fields_name``, computed once
    per row (see ``with_split_record``)."""
    return df.withColumn(fields_name, F.explode(F.array(legacy_split(_col(value)))))

"""Landed charge CSV files: publishing their lines and the batch load.

Each file starts with a header line; some files begin with a byte-order
mark, end lines in a carriage return or end with an empty line. The batch
load keeps the legacy batch shape: the DRG text unsplit, the referral
region named ``hospital_description`` and the key
``{provider_id}_{hospital_description}_{drg_definition}``. A later file
(by name) wins over an earlier one, then a later line of the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepay.functions import csv_fields, field, is_well_quoted, join_key, nullif_empty, parse_money, unquote
from carepay.functions.csv_fields import once_per_row, with_split_record
from carepay.operators import latest_per_key
from carepay.schemas import CHARGE_BATCH_COLUMNS, CHARGE_FIELD_COUNT, CHARGE_FILE_HEADER, CHARGE_MEASURES


def clean_line(line) -> F.Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, r"^\x{FEFF}", ""), r"\r\z", "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line but each file's header (line 1) and empty lines, as
    ``value`` with a trailing carriage return removed and nothing repaired."""
    value = F.regexp_replace(F.col("line"), r"\r\z", "")
    return (
        lines.where(F.col("line_no") != 1)
        .select("file_name", "line_no", value.alias("value"))
        .where(F.col("value") != "")
    )


def conform_csv_columns(df: DataFrame) -> DataFrame:
    """Renames the columns of a charge CSV read with ``spark.read.csv(...,
    header=True)`` to stored names: header names are stripped of padding
    spaces and mapped to snake case. Raises on an unexpected header."""
    names = [c.strip() for c in df.columns]
    expected = [name for name, _ in CHARGE_FILE_HEADER]
    if names != expected:
        raise ValueError("unexpected charge file header: {!r}".format(df.columns))
    return df.toDF(*[stored for _, stored in CHARGE_FILE_HEADER])


def header_problems(lines: DataFrame) -> DataFrame:
    """Files whose header names, stripped of padding, are not the expected ones."""
    expected = F.array(*[F.lit(name) for name, _ in CHARGE_FILE_HEADER])
    header = clean_line("line")
    names = F.transform(csv_fields(header), lambda x: F.trim(unquote(x)))
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_name", header.alias("header"), names.alias("_names"))
        .where(~is_well_quoted("header") | (F.col("_names") != expected))
        .select("file_name", "header")
    )


def parse_charge_lines(lines: DataFrame) -> DataFrame:
    """Parses data lines into the batch shape with ``reason`` and ``_version``.

    A line is rejected (``quotes``, ``field_count``, ``provider_id``) when
    it is not a well-formed 12-field CSV record or has no provider id.
    Empty text fields become null; measures drop ``$`` and grouping commas.
    """
    value = clean_line("line")
    staged = lines.where((F.col("line_no") != 1)).select(
        "file_name",
        "line_no",
        value.alias("value"),
    ).where(F.col("value") != "")
    staged = with_split_record(staged, "value", "_ok")
    names = [stored for _, stored in CHARGE_FILE_HEADER]
    staged = once_per_row(
        staged,
        "_u",
        ok=F.col("_ok"),
        n=F.size("_f"),
        **{n: unquote(field("_f", i)) for i, n in enumerate(names)},
    )
    text = [n for n in names if n not in CHARGE_MEASURES]

    def u(name: str) -> F.Column:
        return F.col("_u." + name)

    provider_id = nullif_empty(u("provider_id"))
    reason = (
        F.when(~u("ok"), F.lit("quotes"))
        .when(u("n") != CHARGE_FIELD_COUNT, F.lit("field_count"))
        .when(provider_id.isNull(), F.lit("provider_id"))
    )
    key = join_key(
        provider_id,
        F.coalesce(nullif_empty(u("hospital_description")), F.lit("")),
        F.coalesce(nullif_empty(u("drg_definition")), F.lit("")),
    )
    return staged.select(
        "file_name",
        "line_no",
        "value",
        reason.alias("reason"),
        key.alias("_id"),
        *[nullif_empty(u(n)).alias(n) for n in text],
        *[parse_money(u(n)).alias(n) for n in CHARGE_MEASURES],
        F.struct("file_name", "line_no").alias("_version"),
    )


def line_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected file lines in the quarantine's columns: the file name stands
    in for the topic and the line number for the offset."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.col("file_name").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("line_no").cast("long").alias("offset"),
        "value",
        "reason",
    )


def file_outcomes(lines: DataFrame, held: DataFrame) -> DataFrame:
    """What every landed file does to a table that holds ``held`` (with ``_version``) and the files before it.

    Per file, by name: its data ``lines``, those ``rejected``, the keys that it
    ``added``, ``changed`` and left ``unchanged``, and the ``table_rows`` after it.
    A row that is older than the table's own changes nothing, so a file loaded
    again leaves all as it is.
    """
    parsed = parse_charge_lines(lines)
    row = F.struct(*CHARGE_BATCH_COLUMNS[1:]).alias("row")
    sent = latest_per_key(parsed.where(F.col("reason").isNull()), ["file_name", "_id"]).select("file_name", "_id", "_version", row)
    present = held.select(F.lit(None).cast("string").alias("file_name"), "_id", "_version", row)
    # A key has one row for each file that holds it, and one for the table.
    earlier = Window.partitionBy("_id").orderBy(F.col("file_name").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    merged = present.unionByName(sent).withColumn("kept", F.max(F.struct("_version", "row")).over(earlier))
    added = F.col("kept").isNull()
    changed = ~added & (F.col("_version") > F.col("kept._version")) & ~F.col("row").eqNullSafe(F.col("kept.row"))
    outcomes = merged.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.count_if(added).alias("added"), F.count_if(changed).alias("changed"), F.count_if(~added & ~changed).alias("unchanged")
    )
    read = parsed.groupBy("file_name").agg(F.count("*").alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    files = lines.select("file_name").distinct().join(read, "file_name", "left").join(outcomes, "file_name", "left")
    counts = ["lines", "rejected", "added", "changed", "unchanged"]
    files = files.select("file_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    # One row for each file is left here, so one task can add them up.
    so_far = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return files.withColumn("table_rows", F.sum("added").over(so_far) + F.lit(held.count()))

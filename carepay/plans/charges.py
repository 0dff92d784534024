"""Inpatient charges: parsing topic messages and the queries on the keyed table.

A charge line has twelve CSV fields: DRG definition (``NNN - TEXT``),
provider id, name, street address, city, state, ZIP, referral region,
total discharges and three dollar measures. The key is
``{provider_id}_{drg_code}`` and the current row of a key comes from its
accepted message with the greatest (published_at, topic, partition, offset).

Two parsers are offered. ``parse_charge_messages`` is the clean parser:
standard CSV quoting, strict field count, every field unquoted.
``parse_charge_messages_legacy`` reproduces the values of the legacy
line parser byte for byte, quirks included, for comparison with tables it
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepay.functions import (
    exact_sum,
    field,
    java_trim,
    join_key,
    nullif_empty,
    parse_legacy_double,
    parse_money,
    unquote,
)
from carepay.functions.csv_fields import once_per_row, with_legacy_split, with_split_record
from carepay.operators import latest_per_key, median_per_group, top_k
from carepay.operators.sequence import changed, with_previous
from carepay.operators.ranking import asc, desc
from carepay.schemas import CHARGE_COLUMNS, CHARGE_FIELD_COUNT, CHARGE_MEASURES, CHARGE_TEXT_COLUMNS

MESSAGE_COLUMNS = ["topic", "partition", "offset", "published_at", "value"]
_PROVIDER_FIELDS = [
    "provider_id",
    "provider_name",
    "provider_address",
    "provider_city",
    "provider_state",
    "provider_zip",
    "provider_region",
]


def charge_version() -> F.Column:
    """The ordering of charge messages: later published wins, then topic,
    partition and offset."""
    return F.struct("published_at", "topic", "partition", "offset")


def parse_charge_messages(messages: DataFrame) -> DataFrame:
    """Parses every message; keeps the message columns, adds ``reason``
    (null when accepted), the fourteen charge columns and ``_version``.

    Rejection rules, first failing one wins: ``quotes`` (an unclosed quote),
    ``field_count`` (not exactly 12 fields; blank lines included), ``drg``
    (field 0 without a hyphen, or an empty code or description) and
    ``provider_id`` (empty provider id).
    """
    value = F.coalesce(F.col("value"), F.lit(""))
    staged = with_split_record(messages.select(*MESSAGE_COLUMNS), value)
    f0 = unquote(field("_f", 0))
    staged = once_per_row(
        staged,
        "_u",
        ok=F.col("_quoted_ok"),
        n=F.size("_f"),
        hyphen=F.instr(f0, "-"),
        drg_code=java_trim(F.substring_index(f0, "-", 1)),
        drg_definition=java_trim(F.substring(f0, F.instr(f0, "-") + 1, 1 << 30)),
        **{name: nullif_empty(unquote(field("_f", i + 1))) for i, name in enumerate(_PROVIDER_FIELDS)},
        **{name: unquote(field("_f", 8 + i)) for i, name in enumerate(CHARGE_MEASURES)},
    )
    u = _parsed
    reason = (
        F.when(~u("ok"), F.lit("quotes"))
        .when(u("n") != CHARGE_FIELD_COUNT, F.lit("field_count"))
        .when((u("hyphen") == 0) | (u("drg_code") == "") | (u("drg_definition") == ""), F.lit("drg"))
        .when(u("provider_id").isNull(), F.lit("provider_id"))
    )
    return staged.select(
        *MESSAGE_COLUMNS,
        reason.alias("reason"),
        join_key(u("provider_id"), u("drg_code")).alias("_id"),
        u("drg_code").alias("drg_code"),
        u("drg_definition").alias("drg_definition"),
        *[u(name).alias(name) for name in _PROVIDER_FIELDS],
        *[parse_money(u(name)).alias(name) for name in CHARGE_MEASURES],
        charge_version().alias("_version"),
    )


def _parsed(name: str) -> F.Column:
    return F.col("_u." + name)


def parse_charge_messages_legacy(messages: DataFrame) -> DataFrame:
    """The legacy parser's values, quirks included.

    Fields are cut at every comma followed by an even number of quotes up
    to the end of the line, trailing empty fields dropped; fewer than 12
    fields is rejected (``field_count``) and extra fields are ignored. Field
    0 is cut at every hyphen, trailing empty pieces dropped; fewer than two
    pieces is rejected (``drg``). Only the provider name loses its quotes;
    the other text fields stay exactly as cut. Measures drop every ``$``
    and read a decimal floating literal, anything else giving 0.0.
    """
    value = F.coalesce(F.col("value"), F.lit(""))
    staged = with_legacy_split(messages.select(*MESSAGE_COLUMNS), value)
    drg = F.split(F.regexp_replace(field("_f", 0), r"-+\z", ""), "-", -1)
    staged = once_per_row(
        staged,
        "_u",
        n=F.size("_f"),
        pieces=F.size(drg),
        drg_code=java_trim(F.get(drg, 0)),
        drg_definition=java_trim(F.get(drg, 1)),
        provider_id=field("_f", 1),
        provider_name=F.translate(field("_f", 2), '"', ""),
        **{name: field("_f", 3 + i) for i, name in enumerate(_PROVIDER_FIELDS[2:])},
        **{name: field("_f", 8 + i) for i, name in enumerate(CHARGE_MEASURES)},
    )
    u = _parsed
    reason = F.when(u("n") < CHARGE_FIELD_COUNT, F.lit("field_count")).when(u("pieces") < 2, F.lit("drg"))
    return staged.select(
        *MESSAGE_COLUMNS,
        reason.alias("reason"),
        join_key(u("provider_id"), u("drg_code")).alias("_id"),
        u("drg_code").alias("drg_code"),
        u("drg_definition").alias("drg_definition"),
        *[u(name).alias(name) for name in _PROVIDER_FIELDS],
        *[parse_legacy_double(u(name)).alias(name) for name in CHARGE_MEASURES],
        charge_version().alias("_version"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted messages as charge rows with their ``_version``."""
    return parsed.where(F.col("reason").isNull()).select(*CHARGE_COLUMNS, "_version")


def rejects(parsed: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected message with its reason."""
    return parsed.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason")


def current_charges(parsed: DataFrame, keep_version: bool = False) -> DataFrame:
    """One current row per ``_id`` from the accepted messages."""
    latest = latest_per_key(accepted(parsed), "_id")
    return latest if keep_version else latest.select(*CHARGE_COLUMNS)


# Queries over the keyed charges table ------------------------------------


def charges_over_threshold(charges: DataFrame, threshold: float = 2000.0) -> DataFrame:
    """Charge rows whose average total payment is strictly above ``threshold``."""
    return charges.where(F.col("avg_total_payments") > threshold).select(*CHARGE_COLUMNS)


def provider_payments(charges: DataFrame) -> DataFrame:
    """Key, hospital name and average total payment of every charge row."""
    return charges.select("_id", "provider_name", "avg_total_payments")


def top_drg_by_count(charges: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` DRG codes billed by the most hospitals (rows), ties by code."""
    counts = charges.groupBy("drg_code").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [desc("count"), asc("drg_code")], k)


def charge_measure_defaults(charges: DataFrame) -> DataFrame:
    """The report source's default measures in one row: non-null count per
    text column, sum per measure and the number of records."""
    return charges.agg(
        *[F.count(c).alias("cnt_" + c) for c in CHARGE_TEXT_COLUMNS],
        *[exact_sum(c).alias("sum_" + c) for c in CHARGE_MEASURES],
        F.count(F.lit(1)).alias("number_of_records"),
    )


def drg_hospital_counts(charges: DataFrame) -> DataFrame:
    """Per DRG description: distinct hospitals billing it and total discharges.

    The distinct count is planned as a two-level aggregation (by DRG and
    hospital, then by DRG), so no DRG's hospital list is gathered in one place.
    """
    return charges.groupBy("drg_definition").agg(
        F.count_distinct("provider_id").alias("hospitals"),
        exact_sum("total_discharges").alias("discharges"),
    )


def state_charge_totals(charges: DataFrame) -> DataFrame:
    """Per state: hospitals, rows, discharges and covered charges."""
    return charges.groupBy("provider_state").agg(
        F.count_distinct("provider_id").alias("hospitals"),
        F.count(F.lit(1)).alias("rows"),
        exact_sum("total_discharges").alias("discharges"),
        exact_sum("avg_covered_charges").alias("covered"),
    )


def drg_price_spread(charges: DataFrame) -> DataFrame:
    """Per DRG description, how covered charges vary across hospitals:
    hospitals billing it, lowest, median and highest average covered
    charge, and the ratio of highest to lowest.

    A charge of 0.0 stands for one that could not be read and is left out of
    the prices. The median is exact for a DRG of any size.
    """
    covered = F.col("avg_covered_charges")
    rows = charges.select("drg_definition", "provider_id", F.when(covered != 0, covered).alias("price"))
    spread = median_per_group(
        rows,
        ["drg_definition"],
        "price",
        "median_covered",
        F.count_distinct("provider_id").alias("hospitals"),
        F.min("price").alias("min_covered"),
        F.max("price").alias("max_covered"),
    )
    return spread.select(
        "drg_definition",
        "hospitals",
        "min_covered",
        "median_covered",
        "max_covered",
        (F.col("max_covered") / F.nullif("min_covered", F.lit(0.0))).alias("spread_ratio"),
    )


def _readable(measure: str) -> F.Column:
    return (F.col(measure) != 0) & (F.col("prev_" + measure) != 0)


def charge_release_changes(parsed: DataFrame) -> DataFrame:
    """Per charge key, each accepted message whose measures differ from the
    key's previous accepted message (in publication order): when, the
    previous publication time, and how each measure moved (new minus old).
    A measure of 0.0 stands for text that could not be read: a change from or
    to it is no change of price, and its movement is null.

    The previous message comes from ``with_previous``, so a key sent
    millions of times is still spread over many tasks.
    """
    ok = parsed.where(F.col("reason").isNull()).select(
        "_id", "_version", F.col("published_at"), *CHARGE_MEASURES
    )
    paired = with_previous(ok, "_id", ["_version"], ["published_at", *CHARGE_MEASURES])
    moved = F.lit(False)
    for m in CHARGE_MEASURES:
        moved = moved | (_readable(m) & changed(F.col(m), F.col("prev_" + m)))
    return paired.where(F.col("prev_published_at").isNotNull() & moved).select(
        "_id",
        "published_at",
        F.col("prev_published_at").alias("previous_published_at"),
        *[F.when(_readable(m), F.col(m) - F.col("prev_" + m)).alias(m + "_change") for m in CHARGE_MEASURES],
    )


def charge_key_versions(parsed: DataFrame) -> DataFrame:
    """Per key: accepted messages, distinct parsed versions, first and last
    publication time.

    Rows are compared as a struct of all parsed columns, so rows that
    differ only in a null field still count as distinct versions.
    """
    ok = parsed.where(F.col("reason").isNull())
    return ok.groupBy("_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.struct(*CHARGE_COLUMNS[1:])).alias("versions"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    )


def hospital_price_index(charges: DataFrame) -> DataFrame:
    """Per hospital, its charges against what all hospitals charge for the same diagnoses.

    The usual price of a DRG is what all hospitals charge for it, divided by
    their discharges. ``price_index`` is the hospital's charges divided by its
    discharges at usual prices: 1.1 is ten percent dearer for its own mix. Rows
    whose discharges or charge aren't above 0 (unreadable ones are 0) are left out.
    """
    covered, discharges = F.col("avg_covered_charges"), F.col("total_discharges")
    rows = charges.where((covered > 0) & (discharges > 0)).select(
        "provider_id", "drg_code", discharges.alias("discharges"), (covered * discharges).alias("charges")
    )
    # Hospitals and DRGs meet in one row each, so a DRG that all bill is no larger than the number of hospitals.
    cells = rows.groupBy("provider_id", "drg_code").agg(exact_sum("discharges").alias("discharges"), exact_sum("charges").alias("charges"))
    prices = cells.groupBy("drg_code").agg((exact_sum("charges") / exact_sum("discharges")).alias("usual_price"))
    expected = cells.join(prices, "drg_code").withColumn("expected", F.col("discharges") * F.col("usual_price"))
    return expected.groupBy("provider_id").agg(
        exact_sum("discharges").alias("discharges"),
        exact_sum("charges").alias("charges"),
        exact_sum("expected").alias("expected_charges"),
    ).withColumn("price_index", F.col("charges") / F.col("expected_charges"))


def charge_table_differences(clean: DataFrame, legacy: DataFrame) -> DataFrame:
    """Keys that only one of two charges tables holds, or with other values in each.

    ``differing_columns`` names the columns in the tables' order. A null and an
    empty text are equal, since the legacy table writes empty fields as text.
    """
    columns = CHARGE_COLUMNS[1:]
    sides = [t.select("_id", F.struct(*columns).alias(name)) for t, name in ((clean, "clean"), (legacy, "legacy"))]
    both = sides[0].join(sides[1], "_id", "full")

    def value(side: str, column: str) -> F.Column:
        found = F.col(side)[column]
        return found if column in CHARGE_MEASURES else F.coalesce(found, F.lit(""))

    differing = F.array_compact(F.array(*[F.when(changed(value("clean", c), value("legacy", c)), F.lit(c)) for c in columns]))
    status = F.when(F.col("legacy").isNull(), "clean_only").when(F.col("clean").isNull(), "legacy_only")
    found = both.select("_id", status.alias("status"), differing.alias("differing_columns"))
    return found.where(F.col("status").isNotNull() | (F.size("differing_columns") > 0)).select(
        "_id",
        F.coalesce("status", F.lit("different")).alias("status"),
        F.when(F.col("status").isNull(), F.col("differing_columns")).alias("differing_columns"),
    )

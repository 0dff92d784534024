"""Physician payments: parsing topic messages and the queries on the keyed table.

A payment line has 49 CSV fields; seven are kept, by zero-based position:
physician id (5), specialty (19), payer (27), amount (30), payment date
(31), nature of payment (34) and record id (45). The key is
``{physician_id}_{date_payment}_{record_id}``; the current row of a key is
its accepted message with the greatest (published_at, partition, offset),
so a correction replaces the earlier amount and an exact re-send changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepay.functions import (
    add_partial_sums,
    exact_sum,
    field,
    join_key,
    key_prefix,
    month_literal,
    month_wildcard,
    parse_amount,
    total,
    unquote,
)
from carepay.functions.csv_fields import once_per_row, with_split_record
from carepay.operators import count_matches, find_documents, latest_per_key, rank_all, top_k, top_k_per_group
from carepay.operators.ranking import asc, desc
from carepay.schemas import (
    PAYMENT_COLUMNS,
    PAYMENT_FIELD_COUNT,
    PAYMENT_FIELD_POSITIONS,
    PAYMENT_HEADER_FIRST_FIELD,
)

MESSAGE_COLUMNS = ["topic", "partition", "offset", "published_at", "value"]


def payment_version() -> F.Column:
    """The ordering of payment messages: later published wins, then
    partition and offset (topic last, for feeds with several topics)."""
    return F.struct("published_at", "partition", "offset", "topic")


def _csv_value(raw: F.Column) -> F.Column:
    """An unquoted empty field is null; a quoted one is unquoted, so ``""``
    is the empty string."""
    return F.when(raw != "", unquote(raw))


def _empty(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit("")) == ""


def parse_payment_messages(messages: DataFrame) -> DataFrame:
    """Parses every message; keeps the message columns, adds ``reason``
    (null when accepted), the seven payment columns, the paying
    manufacturer's id (``payer_id``, field 26), the physician's full name
    (``physician_name``, the filled ones of fields 6 to 9), the record id, the
    certification number of a paid hospital (``hospital_id``, field 2), the recipient's
    state (``recipient_state``, field 13, null where empty) and ``_version``.

    Rejection rules, first failing one wins: ``quotes``, ``field_count``
    (not exactly 49 fields, blank lines included), ``header`` (field 0 is
    the header's first name), ``physician_id`` and ``record_id`` (empty).
    """
    value = F.coalesce(F.col("value"), F.lit(""))
    staged = with_split_record(messages.select(*MESSAGE_COLUMNS), value)
    pos = PAYMENT_FIELD_POSITIONS
    staged = once_per_row(
        staged,
        "_u",
        ok=F.col("_quoted_ok"),
        n=F.size("_f"),
        change_type=_csv_value(field("_f", 0)),
        hospital_id=_csv_value(field("_f", 2)),
        physician_name=F.nullif(F.array_join(F.array_remove(F.array(*[unquote(field("_f", i)) for i in range(6, 10)]), ""), " "), F.lit("")),
        **{name: _csv_value(field("_f", i)) for name, i in pos.items()},
    )
    u = _parsed
    reason = (
        F.when(~u("ok"), F.lit("quotes"))
        .when(u("n") != PAYMENT_FIELD_COUNT, F.lit("field_count"))
        .when(u("change_type").eqNullSafe(PAYMENT_HEADER_FIRST_FIELD), F.lit("header"))
        .when(_empty(u("physician_id")), F.lit("physician_id"))
        .when(_empty(u("record_id")), F.lit("record_id"))
    )
    key = join_key(u("physician_id"), F.coalesce(u("date_payment"), F.lit("")), u("record_id"))
    return staged.select(
        *MESSAGE_COLUMNS,
        reason.alias("reason"),
        key.alias("_id"),
        *[u(name).alias(name) for name in ("physician_id", "date_payment", "payer")],
        parse_amount(u("amount")).alias("amount"),
        *[u(name).alias(name) for name in ("physician_specialty", "nature_of_payment", "payer_id", "physician_name", "record_id", "hospital_id")],
        F.nullif(u("recipient_state"), F.lit("")).alias("recipient_state"),
        payment_version().alias("_version"),
    )


def _parsed(name: str) -> F.Column:
    return F.col("_u." + name)


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*PAYMENT_COLUMNS, "_version")


def rejects(parsed: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected message with its reason."""
    return parsed.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason")


def current_payments(parsed: DataFrame, keep_version: bool = False) -> DataFrame:
    """One current row per payment key from the accepted messages."""
    latest = latest_per_key(accepted(parsed), "_id")
    return latest if keep_version else latest.select(*PAYMENT_COLUMNS)


# Filters and projections --------------------------------------------------


def payments_over(payments: DataFrame, threshold: float) -> DataFrame:
    """All payments with amount strictly above ``threshold``."""
    return payments.where(F.col("amount") > threshold).select(*PAYMENT_COLUMNS)


def physician_amounts(payments: DataFrame) -> DataFrame:
    return payments.select("_id", "physician_id", "amount")


def physician_ids(payments: DataFrame) -> DataFrame:
    return payments.select("_id", "physician_id")


def physician_exact(payments: DataFrame, physician_id: str = "48213") -> DataFrame:
    """Payments to exactly this physician id; longer ids with the same
    prefix do not match."""
    return payments.where(F.col("physician_id") == physician_id).select(*PAYMENT_COLUMNS)


def by_key_prefix(payments: DataFrame, prefix: str, fields: list[str]) -> DataFrame:
    """Payments whose key starts with ``prefix``."""
    return find_documents(payments, key_prefix("_id", prefix), fields)


def by_month_wildcard(payments: DataFrame, month: str, fields: list[str]) -> DataFrame:
    """Payments whose key matches ``%_<month>/%``."""
    return find_documents(payments, month_wildcard("_id", month), fields)


def by_month_literal(payments: DataFrame, month: str, fields: list[str]) -> DataFrame:
    """Payments whose key contains ``_<month>/``."""
    return find_documents(payments, month_literal("_id", month), fields)


def payer_exact(payments: DataFrame, payer: str, fields: list[str]) -> DataFrame:
    """Payments by exactly this payer name (case and spaces matter)."""
    return find_documents(payments, F.col("payer") == payer, fields)


def payer_contains(payments: DataFrame, text: str = "Biologics") -> DataFrame:
    """Payments whose payer contains ``text``, case-sensitive."""
    return find_documents(payments, F.col("payer").contains(text), ["_id", "amount", "payer"])


def find_large_payments(payments: DataFrame, threshold: float = 10000.0) -> DataFrame:
    """Payments of at least ``threshold`` dollars."""
    return find_documents(payments, F.col("amount") >= threshold, ["_id", "nature_of_payment", "amount"])


def find_first(payments: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` payments with the smallest keys in code-point order."""
    return find_documents(payments, None, PAYMENT_COLUMNS, limit=n)


def lookup_match_counts(payments: DataFrame, threshold: float = 10000.0, month: str = "02") -> DataFrame:
    """Row counts of the large-payment and literal-month lookups, in one scan."""
    return count_matches(
        payments,
        large_payments=F.col("amount") >= threshold,
        month_literal=month_literal("_id", month),
    )


def distinct_payers(payments: DataFrame) -> DataFrame:
    return payments.select("payer").distinct()


# Aggregations and rankings ------------------------------------------------


def _counts(payments: DataFrame, key: str) -> DataFrame:
    return payments.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def top_nature_by_count(payments: DataFrame, k: int = 5) -> DataFrame:
    return top_k(_counts(payments, "nature_of_payment"), [desc("count"), asc("nature_of_payment")], k)


def nature_counts(payments: DataFrame) -> DataFrame:
    """Payments per nature, all natures, ranked by count."""
    return rank_all(_counts(payments, "nature_of_payment"), [desc("count"), asc("nature_of_payment")]).withColumn("rank", F.col("rank").cast("int"))


def large_payments_by_nature(payments: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Payments above ``threshold`` per nature, all natures, ranked by count."""
    big = payments.where(F.col("amount") > threshold)
    return rank_all(_counts(big, "nature_of_payment"), [desc("count"), asc("nature_of_payment")]).withColumn("rank", F.col("rank").cast("int"))


def _rounded_total(c: str = "amount") -> F.Column:
    # Each amount is rounded to a whole number, halves to even, then summed.
    return exact_sum(F.bround(F.col(c), 0))


def top_nature_rounded(payments: DataFrame, k: int = 5) -> DataFrame:
    totals = payments.groupBy("nature_of_payment").agg(_rounded_total().alias("total"))
    return top_k(totals, [desc("total"), asc("nature_of_payment")], k)


def top_specialty_with_count(payments: DataFrame, k: int = 5) -> DataFrame:
    """Specialties (null dropped, empty kept) by rounded total, with counts."""
    totals = (
        payments.where(F.col("physician_specialty").isNotNull())
        .groupBy("physician_specialty")
        .agg(F.count(F.lit(1)).alias("cnt"), _rounded_total().alias("total"))
    )
    return top_k(totals, [desc("total"), asc("physician_specialty")], k)


def top_specialty_rounded(payments: DataFrame, k: int = 5) -> DataFrame:
    return top_specialty_with_count(payments, k).select("physician_specialty", "total", "rank")


def top_totals(totals: DataFrame, key: str, k: int, name: str = "total") -> DataFrame:
    """The k greatest totals, ties by key."""
    return top_k(totals, [desc(name), asc(key)], k)


def _total_top(payments: DataFrame, key: str, k: int, name: str = "total") -> DataFrame:
    return top_totals(payments.groupBy(key).agg(exact_sum("amount").alias(name)), key, k, name)


def top_specialty_total(payments: DataFrame, k: int = 10) -> DataFrame:
    """Specialties by total amount; the missing specialty is a group."""
    return _total_top(payments, "physician_specialty", k)


def top_physician_revenue(payments: DataFrame, k: int = 5) -> DataFrame:
    return _total_top(payments, "physician_id", k, "revenue")


def top_nature_total(payments: DataFrame, k: int = 5) -> DataFrame:
    return _total_top(payments, "nature_of_payment", k)


def specialty_summary(payments: DataFrame) -> DataFrame:
    """Count and total per specialty, all specialties, ranked by total."""
    totals = payments.groupBy("physician_specialty").agg(
        F.count(F.lit(1)).alias("cnt"), exact_sum("amount").alias("total")
    )
    return rank_all(totals, [desc("total"), asc("physician_specialty")]).withColumn("rank", F.col("rank").cast("int"))


def payment_map(paid: DataFrame) -> DataFrame:
    """Per recipient's state and payer: payments, physicians and total, from the payments and
    the partial sum of their amounts for each physician (``rows``, ``amount``)."""
    return paid.groupBy("recipient_state", "payer").agg(
        F.sum("rows").alias("payments"), F.count("physician_id").alias("physicians"), total(add_partial_sums("amount")).alias("total")
    )


def payer_summary(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payer").agg(
        F.count(F.lit(1)).alias("cnt"),
        exact_sum("amount").alias("total"),
        F.max("amount").alias("max_amount"),
    )


def payer_nature_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payer", "nature_of_payment").agg(
        F.count(F.lit(1)).alias("cnt"), exact_sum("amount").alias("total")
    )


def top_physicians_per_payer(payments: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` physicians each payer paid the most, ranked within the payer.

    Totals are aggregated per (payer, physician) first, with map-side
    partial aggregation; the per-payer limit then runs partially before its
    shuffle, so the hot payer sends at most k rows per task.
    """
    totals = payments.groupBy("payer", "physician_id").agg(exact_sum("amount").alias("total"))
    ranked = top_k_per_group(totals, ["payer"], [desc("total"), asc("physician_id")], k)
    return ranked.select("payer", "physician_id", "total", "rank")


_MM_DD_YYYY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def payment_month(date_text: F.Column) -> F.Column:
    """``yyyy-MM`` of a valid ``MM/dd/yyyy`` date, else null."""
    parsed = F.try_to_timestamp(date_text, F.lit("MM/dd/yyyy"))
    return F.when(date_text.rlike(_MM_DD_YYYY) & parsed.isNotNull(), F.date_format(parsed, "yyyy-MM"))


def monthly_payment_totals(payments: DataFrame) -> DataFrame:
    return (
        payments.withColumn("month", payment_month(F.col("date_payment")))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("cnt"), exact_sum("amount").alias("total"))
    )


def payer_monthly_trend(payments: DataFrame) -> DataFrame:
    """Count and total per payer and calendar month of the payment date
    (null month for dates not written MM/dd/yyyy)."""
    return (
        payments.withColumn("month", payment_month(F.col("date_payment")))
        .groupBy("payer", "month")
        .agg(F.count(F.lit(1)).alias("cnt"), exact_sum("amount").alias("total"))
    )


def approx_distinct_physicians(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct physicians overall (scope ``all``) and per nature.

    One pass with ``rollup``: HyperLogLog++ sketches are merged map-side, and
    ``grouping()`` tells the grand total apart from a real null nature.
    """
    rolled = payments.rollup("nature_of_payment").agg(
        F.approx_count_distinct("physician_id", rsd).cast("double").alias("estimate"),
        F.grouping("nature_of_payment").alias("_all"),
    )
    return rolled.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.lit("nature")).alias("scope"),
        "nature_of_payment",
        "estimate",
    )


def approx_distinct_payers(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct payers per specialty (null and empty separate)."""
    return payments.groupBy("physician_specialty").agg(
        F.approx_count_distinct("payer", rsd).cast("double").alias("estimate")
    )


def payer_name_variants(parsed: DataFrame) -> DataFrame:
    """Manufacturer ids paying under more than one spelling of their name,
    and names used by more than one id, from accepted messages. A missing id
    or name is no spelling and is left out.

    One row per (payer_id, payer) pair involved, with its message count,
    the number of names its id uses and the number of ids its name has.
    Pairs are aggregated first (partially, map-side), so the windows that
    count names per id and ids per name see one row per pair, however many
    messages the largest manufacturer sends.
    """
    pairs = (
        parsed.where(F.col("reason").isNull() & F.col("payer_id").isNotNull() & F.col("payer").isNotNull())
        .groupBy("payer_id", "payer")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    by_id = Window.partitionBy("payer_id")
    by_name = Window.partitionBy("payer")
    counted = pairs.select(
        "payer_id",
        "payer",
        "messages",
        F.count(F.lit(1)).over(by_id).alias("names_for_id"),
        F.count(F.lit(1)).over(by_name).alias("ids_for_name"),
    )
    return counted.where((F.col("names_for_id") > 1) | (F.col("ids_for_name") > 1))


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Quarantined messages per topic and reason."""
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy("topic", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def payment_corrections(parsed: DataFrame) -> DataFrame:
    """Keys whose accepted messages carry more than one distinct amount,
    with the first and final amount and the number of messages.

    Amounts are never null (unreadable ones are 0.0), so "more than one
    distinct amount" is the smallest differing from the largest: a plain
    aggregate with map-side partial results, with no distinct-count rewrite
    that would double the rows.
    """
    ok = parsed.where(F.col("reason").isNull())
    per_key = ok.groupBy("_id").agg(
        F.min_by("amount", "_version").alias("first_amount"),
        F.max_by("amount", "_version").alias("final_amount"),
        F.count(F.lit(1)).alias("messages"),
        F.min("amount").alias("_low"),
        F.max("amount").alias("_high"),
    )
    return per_key.where(F.col("_low") != F.col("_high")).drop("_low", "_high")


def physician_profiles(parsed: DataFrame, physician_id: str | None = None) -> DataFrame:
    """Per physician: payments, paying manufacturers and total received, with
    the name and specialty of the payment published last.

    Totals count the current row of every payment, so re-sends and corrected
    amounts count once.
    """
    ok = parsed.where(F.col("reason").isNull())
    if physician_id is not None:
        ok = ok.where(F.col("physician_id") == physician_id)
    current = latest_per_key(ok.select("_id", "physician_id", "payer", "amount", "physician_name", "physician_specialty", "_version"), "_id")
    profiles = current.groupBy("physician_id").agg(
        F.max_by(F.struct("physician_name", "physician_specialty"), "_version").alias("last"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("payer").alias("payers"),
        exact_sum("amount").alias("total"),
    )
    last = F.col("last")
    return profiles.select(
        "physician_id",
        last["physician_name"].alias("name"),
        last["physician_specialty"].alias("physician_specialty"),
        "payments",
        "payers",
        "total",
    )

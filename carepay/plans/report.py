"""The hospital-by-diagnosis report and its building blocks.

The report sums the four measures per (state, hospital id, hospital name,
DRG description); averages are summed unweighted, as the legacy report
did. Rows are ordered by state, then hospitals by their table-wide
covered-charge total descending, then DRGs by their table-wide total
descending. The table-wide totals are the report's sort keys
(``member_totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepay.functions import add_partial_sums, exact_sum, partial_sum, total
from carepay.operators import rank_all
from carepay.session import checkpoint_folder
from carepay.operators.ranking import asc, desc

REPORT_DIMENSIONS = ["provider_state", "provider_id", "provider_name", "drg_definition"]
REPORT_SUMS = [
    ("sum_avg_covered_charges", "avg_covered_charges"),
    ("sum_avg_medicare_payments", "avg_medicare_payments"),
    ("sum_avg_total_payments", "avg_total_payments"),
    ("sum_total_discharges", "total_discharges"),
]


def report_order() -> list:
    """State, hospitals by total descending (then id and name), DRGs by
    total descending (then description); nulls last in every key."""
    return [
        asc("provider_state"),
        desc("provider_total"),
        asc("provider_id"),
        asc("provider_name"),
        desc("drg_total"),
        asc("drg_definition"),
    ]


def _cell_sums(charges: DataFrame) -> DataFrame:
    # Partial sums per cell; the totals below are rolled up from them.
    return charges.groupBy(*REPORT_DIMENSIONS).agg(*[partial_sum(src).alias(name) for name, src in REPORT_SUMS])


def _as_double(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[total(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def report_cells(charges: DataFrame) -> DataFrame:
    """The four measures summed per report cell."""
    return _as_double(_cell_sums(charges), [n for n, _ in REPORT_SUMS])


def member_totals(charges: DataFrame) -> DataFrame:
    """Table-wide covered-charge total and row count of every hospital id
    and every DRG description, a null member being a row of its own.

    One aggregation with two grouping sets: each row is counted once per
    dimension, partial sums are merged map-side, and ``grouping()`` tells
    the dimensions apart even where a member is null.
    """
    sets = charges.groupingSets([["provider_id"], ["drg_definition"]], "provider_id", "drg_definition")
    agg = sets.agg(
        exact_sum("avg_covered_charges").alias("total"),
        F.count(F.lit(1)).alias("row_count"),
        F.grouping("provider_id").alias("_by_drg"),
    )
    by_drg = F.col("_by_drg") == 1
    return agg.select(
        F.when(by_drg, F.lit("drg_definition")).otherwise(F.lit("provider_id")).alias("dimension"),
        F.when(by_drg, F.col("drg_definition")).otherwise(F.col("provider_id")).alias("member"),
        "total",
        "row_count",
    )


def _attach_total(report: DataFrame, cells: DataFrame, dimension: str, name: str) -> DataFrame:
    # Totals have one row per member. No broadcast hint: adaptive execution
    # switches to a broadcast join when the measured totals are small and
    # keeps the sort-merge join (with skew splitting) when they are not.
    totals = cells.groupBy(dimension).agg(add_partial_sums("sum_avg_covered_charges").alias(name))
    t = totals.select(F.col(dimension).alias("_member"), name)
    return report.join(t, report[dimension].eqNullSafe(t["_member"]), "left").drop("_member")


def provider_report(charges: DataFrame, with_order: bool = True) -> DataFrame:
    """The report rows with their sort keys and ``report_order`` (1..n).

    The rows are aggregated into cells once, with exact decimal sums, and
    the cells are checkpointed: the hospital and DRG totals are rolled up
    from the stored cells and joined back to them, so the keyed table is
    parsed, shuffled and aggregated a single time (three branches reading
    it would otherwise each recompute it, since their column pruning
    differs and Spark cannot reuse the shuffle).
    """
    return report_of_cells(_cell_sums(charges), with_order)


def report_of_cells(cells: DataFrame, with_order: bool = True) -> DataFrame:
    """The report of cells whose measures are partial sums, under the names of the report."""
    checkpoint_folder(cells.sparkSession)
    cells = cells.select(*REPORT_DIMENSIONS, *[n for n, _ in REPORT_SUMS]).checkpoint(eager=True)
    report = _attach_total(cells, cells, "provider_id", "provider_total")
    report = _attach_total(report, cells, "drg_definition", "drg_total")
    sums = [n for n, _ in REPORT_SUMS] + ["provider_total", "drg_total"]
    report = _as_double(report.select(*REPORT_DIMENSIONS, *sums), sums)
    if not with_order:
        return report
    ranked = rank_all(report, report_order(), "report_order")
    return ranked.select(*REPORT_DIMENSIONS, *sums, "report_order")


def provider_report_cell(
    charges: DataFrame, state: str, provider_id: str, provider_name: str, drg_definition: str
) -> DataFrame:
    """One cell of the report, selected by exact values of its four
    dimensions; zero or one row. The equality filters are applied before
    aggregating and reach the scan of a stored table."""
    sel = charges.where(
        (F.col("provider_state") == state)
        & (F.col("provider_id") == provider_id)
        & (F.col("provider_name") == provider_name)
        & (F.col("drg_definition") == drg_definition)
    )
    return report_cells(sel)


def charge_table_counts(charges: DataFrame, charges_batch: DataFrame) -> DataFrame:
    """Row counts of the streaming-shape and batch-shape keyed tables."""
    a = charges.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("charges").alias("table"), "rows")
    b = charges_batch.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("charges_batch").alias("table"), "rows")
    return a.unionByName(b)

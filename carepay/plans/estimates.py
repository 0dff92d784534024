"""What a hospital's charge should be, judging by all other charges.

Hospitals charge a multiple of what they are paid. A row's charge is estimated as its
payment times the usual multiple of the hospital's other rows, drawn towards that of all
rows where the hospital has few. A row without a readable payment gets the usual charge
for its diagnosis.

A row's own charge is always taken out of the sums. They hold logarithms in whole
millionths, so this leaves nothing behind, and no row has a say in its own estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARGE = "avg_covered_charges"
#: What a charge is compared with, in order of preference, and whose rows are averaged.
GUIDES = (("avg_total_payments", "provider_id"), ("avg_medicare_payments", "provider_id"), (None, "drg_code"))
#: The average of all rows counts as much as this many rows of a group.
PRIOR = 5


def _log(amount: str | None) -> Column:
    """In millionths; 0 without an amount to compare with, null for one that isn't above 0."""
    return F.lit(0).cast("long") if amount is None else F.when(F.col(amount) > 0, F.round(F.log(amount) * 1e6).cast("long"))


def charge_estimates(charges: DataFrame) -> DataFrame:
    """The charges with ``estimate``: above 0, and null only if no other row has a readable charge.

    A charge is readable if it is above 0.
    """
    factors = {f"_f{i}": _log(CHARGE) - _log(guide) for i, (guide, _) in enumerate(GUIDES)}
    rows = charges.withColumns(factors)
    overall = rows.agg(*[f(c).alias(c + n) for c in factors for f, n in ((F.sum, "_sum"), (F.count, "_n"))]).first()
    estimates = []
    for i, (guide, group) in enumerate(GUIDES):
        own = f"_f{i}"
        sums = rows.groupBy(F.col(group).alias(f"_g{i}")).agg(F.sum(own).alias(f"_s{i}"), F.count(own).alias(f"_n{i}"))
        rows = rows.join(sums, F.col(group).eqNullSafe(F.col(f"_g{i}")), "left")
        mine, counted = F.coalesce(own, F.lit(0)), F.col(own).isNotNull().cast("long")
        others = F.lit(overall[own + "_n"]) - counted
        usual = F.when(others > 0, (F.lit(overall[own + "_sum"] or 0) - mine) / others)
        factor = (F.coalesce(f"_s{i}", F.lit(0)) - mine + PRIOR * usual) / (F.col(f"_n{i}") - counted + PRIOR)
        estimates.append(F.exp((_log(guide) + factor) / 1e6))
    return rows.select(*charges.columns, F.coalesce(*estimates).alias("estimate"))


def with_estimated_charges(estimated: DataFrame) -> DataFrame:
    """The charges table with its unreadable charges filled in; ``charge_estimated`` marks them."""
    unread = ~F.coalesce(F.col(CHARGE) > 0, F.lit(False)) & F.col("estimate").isNotNull()
    return estimated.withColumns({CHARGE: F.when(unread, F.col("estimate")).otherwise(F.col(CHARGE)), "charge_estimated": unread}).drop("estimate")


def typical_error(estimated: DataFrame) -> float | None:
    """The median of how far estimates are off readable charges, as a share of the charge."""
    off = F.abs(F.col("estimate") / F.col(CHARGE) - 1)
    return estimated.where(F.col(CHARGE) > 0).agg(F.percentile_approx(off, 0.5)).first()[0]

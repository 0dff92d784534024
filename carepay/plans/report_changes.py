"""The hospital report as a feed of changes: which cells differ from one day's report to the next.

The report of a day is made of what had been published by the end of it. So all it takes
from a charge is its last message of each day, and a message that arrives late replaces
one of those and corrects the days after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepay.functions import partial_sum, total
from carepay.plans.charges import parse_charge_messages
from carepay.plans.report import REPORT_DIMENSIONS, REPORT_SUMS

#: One row per charge and day: what the report takes from the day's last message.
DAILY_KEY = ["_id", "day"]
_MEASURES = [source for _, source in REPORT_SUMS]
DAILY_SCHEMA = T.StructType(
    [T.StructField("_id", T.StringType()), T.StructField("day", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in REPORT_DIMENSIONS]
    + [T.StructField(c, T.DoubleType()) for c in _MEASURES]
)


def parse_daily_charges(messages: DataFrame) -> DataFrame:
    """Charge messages with the ``day`` (UTC) they were published; 1970-01-01 for those without a time."""
    day = F.expr("date_from_unix_date(cast(floor(unix_micros(published_at) / 86400000000) as int))")
    return parse_charge_messages(messages).withColumn("day", F.coalesce(day, F.date_from_unix_date(F.lit(0))))


def report_changes(daily: DataFrame) -> DataFrame:
    """One row per day and report cell that differs from the day before: ``added``, ``changed`` or ``removed``.

    ``daily`` has a row per charge and day. The sums are those of the day, null for a
    removed cell. A charge adds its new values to its cell and takes the old ones out of
    the cell that had them; added up over the days, that is the report of each day. A
    charge or cell has one row for each day at most, so no window grows beyond that.
    """
    values = [*REPORT_DIMENSIONS, *_MEASURES]
    row = F.struct(*values)
    before = F.lag(row).over(Window.partitionBy("_id").orderBy("day"))
    sides = F.array(F.struct(F.lit(1).alias("sign"), row.alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("row")))
    signed = daily.withColumn("_old", before).select("day", F.inline(sides)).where("row is not null").select("day", "sign", "row.*")
    moved = signed.groupBy("day", *REPORT_DIMENSIONS).agg(
        F.sum("sign").alias("_rows"), *[partial_sum(F.col(source) * F.col("sign")).alias(name) for name, source in REPORT_SUMS]
    )
    so_far = Window.partitionBy(*REPORT_DIMENSIONS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    summed = lambda name: F.struct(F.sum(f"{name}.exact").over(so_far).alias("exact"), F.sum(f"{name}.rest").over(so_far).alias("rest"))
    differs = F.lit(False)
    for name, _ in REPORT_SUMS:
        differs = differs | (F.col(name)["exact"] != 0) | (F.abs(F.col(name)["rest"]) > 1e-6)
    days = moved.withColumns({"_now": F.sum("_rows").over(so_far), "_differs": differs, **{f"_{name}": summed(name) for name, _ in REPORT_SUMS}})
    change = (
        F.when((F.col("_now") == 0) & (F.col("_rows") < 0), "removed")
        .when((F.col("_now") > 0) & (F.col("_now") == F.col("_rows")), "added")
        .when((F.col("_now") > 0) & F.col("_differs"), "changed")
    )
    sums = [F.when(F.col("_now") > 0, total(f"_{name}")).alias(name) for name, _ in REPORT_SUMS]
    return days.select("day", *REPORT_DIMENSIONS, change.alias("change"), *sums).where("change is not null")

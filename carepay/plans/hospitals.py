"""What manufacturers pay to teaching hospitals, beside the hospitals' inpatient charges.

The payments table is keyed by physician, so a payment to a hospital, which
names no physician, is quarantined there. These queries read it from the parsed
messages instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepay.functions import exact_sum
from carepay.operators import latest_per_key


def hospital_payments(parsed: DataFrame) -> DataFrame:
    """(``record_id``, ``hospital_id``, ``amount``): the last message of every payment to a hospital.

    A hospital is known by its certification number. Messages that name a
    physician, or lack the number or the record id, are none of these.
    """
    to_hospitals = parsed.where((F.col("reason") == "physician_id") & (F.col("record_id") != "") & (F.col("hospital_id") != ""))
    return latest_per_key(to_hospitals, "record_id").select("record_id", "hospital_id", "amount")


def hospital_industry_payments(payments: DataFrame, charges: DataFrame) -> DataFrame:
    """Per hospital: payments received, and diagnoses, discharges and Medicare payments.

    Hospitals that only one side has get 0 in the columns of the other. Ids are
    compared as text, so leading zeros count. Each side is reduced to a row for
    each hospital before they are joined.
    """
    received = payments.groupBy("hospital_id").agg(F.count("*").alias("payments"), exact_sum("amount").alias("payment_total"))
    treated = charges.select(
        F.col("provider_id").alias("hospital_id"),
        "total_discharges",
        (F.col("avg_medicare_payments") * F.col("total_discharges")).alias("medicare"),
    )
    treated = treated.groupBy("hospital_id").agg(
        F.count("*").alias("drgs"), exact_sum("total_discharges").alias("discharges"), exact_sum("medicare").alias("medicare_total")
    )
    measures = ["payments", "payment_total", "drgs", "discharges", "medicare_total"]
    return received.join(treated, "hospital_id", "full").select("hospital_id", *[F.coalesce(m, F.lit(0)).alias(m) for m in measures])

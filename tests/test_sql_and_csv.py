"""SQL over session views agrees with the DataFrame jobs; CSV headers are
renamed; records conform to a schema."""

from __future__ import annotations

import os

import pytest

from carepay import jobs
from carepay.operators.lookup import conform
from carepay.plans import charge_files as CF
from carepay.plans import payments as P
from carepay.plans.sql_views import run_sql
from carepay.schemas import PAYMENTS_SCHEMA
from carepay.sources import read_csv_with_header
from tests.compare import normalized
from tests.rows import HEADER_LINE, charge_line


def test_sql_and_dataframe_forms_agree(spark, sf0001):
    pay = jobs.payments(spark, sf0001)
    sql = run_sql(
        spark,
        {"payments": pay},
        "SELECT nature_of_payment, CAST(SUM(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total "
        "FROM payments WHERE amount > :threshold GROUP BY nature_of_payment",
        {"threshold": 1000},
    )
    frame = P.payments_over(pay, 1000).groupBy("nature_of_payment").agg(
        P.exact_sum("amount").alias("total")
    )
    assert normalized([tuple(r) for r in sql.collect()]) == normalized([tuple(r) for r in frame.collect()])


def test_csv_header_is_renamed(spark, workdir):
    path = os.path.join(workdir, "charges.csv")
    with open(path, "w") as f:
        f.write(HEADER_LINE + "\n" + charge_line(f2='"ACME, INC"') + "\n")
    df = CF.conform_csv_columns(read_csv_with_header(spark, path))
    row = df.collect()[0]
    assert df.columns[0] == "drg_definition" and df.columns[7] == "hospital_description"
    assert row.provider_name == "ACME, INC" and row.avg_covered_charges == "$32963.07"


def test_unexpected_header_raises(spark, workdir):
    path = os.path.join(workdir, "other.csv")
    with open(path, "w") as f:
        f.write("a,b\n1,2\n")
    with pytest.raises(ValueError):
        CF.conform_csv_columns(read_csv_with_header(spark, path))


def test_conform_casts_and_fills(spark):
    df = spark.createDataFrame([("k", "12.5")], "_id string, amount string")
    out = conform(df, PAYMENTS_SCHEMA)
    assert out.columns == PAYMENTS_SCHEMA.fieldNames()
    assert out.collect()[0].amount == 12.5 and out.collect()[0].payer is None

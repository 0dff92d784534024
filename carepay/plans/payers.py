"""Who the paying manufacturers are: which ids and names belong together, and whom they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepay.functions import add_partial_sums, partial_sum, total
from carepay.operators import connected_groups, latest_per_key, stored


def plain_name(name: str) -> F.Column:
    """A name without white space and in one case; null if nothing is left.

    Upper case comes first, as it writes some letters as two. Spark drops it where both
    conversions follow each other directly.
    """
    return F.nullif(F.lower(F.regexp_replace(F.upper(name), r"(?U)\s+", "")), F.lit(""))


def payer_organisations(parsed: DataFrame) -> DataFrame:
    """One row per organisation: the manufacturer ids and names that belong together, and what they paid.

    Ids that paid under the same name, whatever its case and white space, are one
    organisation, also by way of further ids and names. A payment without an id
    counts for the organisation that has its name; if none has, it is left out.
    An organisation is called by its least id.

    Payments are first added up per id and name as written, so the search for
    connected ids works on spellings, not on payments.
    """
    ok = parsed.where(F.col("reason").isNull()).select("_id", "payer_id", "payer", "amount", "_version")
    spellings = latest_per_key(ok, "_id").groupBy(F.nullif("payer_id", F.lit("")).alias("payer_id"), "payer").agg(
        F.count("*").alias("payments"), partial_sum("amount").alias("amount")
    )
    by_id, by_name = F.concat(F.lit("id "), "payer_id"), F.concat(F.lit("name "), plain_name("payer"))
    spellings = stored(spellings.withColumns({"by_id": by_id, "by_name": by_name}))
    groups = connected_groups(spellings, "by_id", "by_name").withColumnRenamed("node", "part")
    placed = spellings.withColumn("part", F.coalesce("by_id", "by_name")).where("part is not null").join(groups, "part", "left")
    return (
        placed.groupBy(F.coalesce("root", "part").alias("root"))
        .agg(
            F.min("payer_id").alias("organisation_id"),
            F.sort_array(F.collect_set("payer_id")).alias("payer_ids"),
            F.sort_array(F.collect_set("payer")).alias("payer_names"),
            F.sum("payments").alias("payments"),
            add_partial_sums("amount").alias("amount"),
        )
        .where("organisation_id is not null")
        .select("organisation_id", "payer_ids", "payer_names", "payments", total("amount").alias("total"))
    )


def payer_overlap(payments: DataFrame) -> DataFrame:
    """Pairs of payers that pay the same physicians, each pair once, with the share of physicians in common.

    ``overlap`` is the number of physicians that both pay, divided by the number that
    at least one of them pays. Payments are reduced to a row per payer and physician
    first, so a physician joins as many rows as there are payers, however often paid.
    """
    reach = stored(payments.where("payer is not null").select("payer", "physician_id").distinct())
    side = lambda name: reach.select("physician_id", F.col("payer").alias(name))
    shared = side("payer_a").join(side("payer_b"), "physician_id").where("payer_a < payer_b")
    pairs = shared.groupBy("payer_a", "payer_b").agg(F.count("*").alias("shared"))
    sizes = reach.groupBy("payer").agg(F.count("*").alias("n"))
    for letter in "ab":
        pairs = pairs.join(sizes.toDF(f"payer_{letter}", f"physicians_{letter}"), f"payer_{letter}")
    either = F.col("physicians_a") + F.col("physicians_b") - F.col("shared")
    return pairs.select("payer_a", "payer_b", "shared", "physicians_a", "physicians_b", (F.col("shared") / either).alias("overlap"))

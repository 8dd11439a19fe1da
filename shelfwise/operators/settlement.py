"""Settling what members owe with everything they have paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import label_is, utc_date

STRETCH = 10_000   # cents of a member's account that are matched together


def _line_up(rows: DataFrame, key: str, day: str, *order: str) -> DataFrame:
    """Lay the ``cents`` of each key end to end, by day and then by ``order``:
    every row gets the stretch from ``low`` to ``high``.

    Days are summed before they are lined up, so a key with very many rows is
    spread over its days."""
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, day).agg(F.sum("cents").alias("_sum")).select(
        key, day, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, day).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(days, [key, day]).withColumn("high", F.col("_start") + F.sum("cents").over(within))
            .withColumn("low", F.col("high") - F.col("cents")).drop("_start"))


def _stretches(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / STRETCH), F.floor((high - 1) / STRETCH)))


def settle_payments(fines: DataFrame, payments: DataFrame) -> DataFrame:
    """Which payment settles which fine, with how many cents.

    Payments count in order of ``received_at`` and ``payment_id``.  Each first
    goes to the fine it names, up to what that fine still owes; waived fines owe
    nothing.  What is left then goes to the member's fines marked unpaid, oldest
    first.  Returns ``payment_id``, ``fine_id`` and ``cents``, a row per payment
    and fine; the rest of a payment that no fine takes has a NULL ``fine_id``,
    the member's credit.  The cents of a payment add up to its amount; payments
    of zero or less give no row.

    Payments and open fines of a member are both laid end to end; where two
    stretches overlap, the payment settles the fine.  No account is walked row
    by row, and busy accounts are matched in stretches of limited length.
    """
    paid = payments.filter("amount_cents > 0").select(
        "payment_id", "member_id", "fine_id", "received_at", utc_date("received_at").alias("day"),
        F.col("amount_cents").cast("bigint").alias("cents"))
    waived = F.coalesce(label_is("status", "waived"), F.lit(False))
    owed = fines.filter("amount > 0").filter(~waived).select(
        "fine_id", "member_id", "fine_date", F.coalesce(label_is("status", "unpaid"), F.lit(False)).alias("unpaid"),
        (F.col("amount") * 100).cast("bigint").alias("owes"))

    named = _line_up(paid.filter("fine_id is not null"), "fine_id", "day", "received_at", "payment_id")
    direct = named.join(owed.select("fine_id", "owes"), "fine_id").filter("low < owes").select(
        "payment_id", "fine_id", (F.least("high", "owes") - F.col("low")).alias("cents"))

    used = direct.select("payment_id", F.col("cents").alias("used"))
    left = paid.drop("fine_id").join(used, "payment_id", "left").withColumn(
        "cents", F.col("cents") - F.coalesce("used", F.lit(0))).drop("used").filter("cents > 0")
    settled = direct.groupBy("fine_id").agg(F.sum("cents").alias("settled"))
    still = owed.filter("unpaid").join(settled, "fine_id", "left").select(
        "fine_id", "member_id", "fine_date", (F.col("owes") - F.coalesce("settled", F.lit(0))).alias("cents")).filter(
        "cents > 0")
    money = _line_up(left, "member_id", "day", "received_at", "payment_id")
    debts = _line_up(still, "member_id", "fine_date", "fine_id")

    # Only as far as a member has both money and debts is there anything to match.
    shared = left.groupBy("member_id").agg(F.sum("cents").alias("money")).join(
        still.groupBy("member_id").agg(F.sum("cents").alias("debt")), "member_id").select(
        "member_id", F.least("money", "debt").alias("end"))
    money = money.join(shared, "member_id", "left").withColumn("end", F.coalesce("end", F.lit(0))).select(
        "payment_id", "member_id", "low", "high", "end")
    p = money.filter("low < end").select(
        "payment_id", "member_id", F.col("low").alias("p_low"), F.least("high", "end").alias("p_high")).withColumn(
        "stretch", _stretches(F.col("p_low"), F.col("p_high")))
    f = debts.join(shared, "member_id").filter("low < end").select(
        "fine_id", "member_id", F.col("low").alias("f_low"), F.least("high", "end").alias("f_high")).withColumn(
        "stretch", _stretches(F.col("f_low"), F.col("f_high")))
    begin = F.greatest("p_low", "f_low")
    # Two rows may meet in several stretches; the one where their overlap begins counts.
    further = p.join(f, ["member_id", "stretch"]).filter("p_low < f_high and f_low < p_high").filter(
        F.floor(begin / STRETCH) == F.col("stretch")).select(
        "payment_id", "fine_id", (F.least("p_high", "f_high") - begin).alias("cents"))
    credit = money.filter("high > end").select(
        "payment_id", F.lit(None).cast("bigint").alias("fine_id"), (F.col("high") - F.greatest("low", "end")).alias("cents"))
    return direct.unionByName(further).unionByName(credit)

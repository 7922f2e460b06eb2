"""Rings of customers who registered the same phone, email, device or payout account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.sources import storage


def shared_details(details: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between customers who share a detail of the same kind.

    Each customer is linked to the smallest one with the detail, so a value shared by many gives as
    many links, not all their pairs, and its group is never held in one task.
    """
    named = details.where("user_id is not null and value <> ''").select("kind", "value", "user_id").distinct()
    first = named.groupBy("kind", "value").agg(F.min("user_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(first, ["kind", "value"]).select(F.col("user_id").alias("a"), "b").where("a <> b").distinct()


def rings(links: DataFrame) -> DataFrame:
    """``(user_id, ring_id)`` of every linked customer; ``ring_id`` is the smallest that links reach.

    In turns, each customer's larger neighbours and then its smaller ones are linked to the smallest
    of all.  What is reachable stays the same while paths get shorter by half or more, so long chains take
    few turns.  The links of each turn are stored; it ends when every customer points to its ring's first.
    """
    edges = storage.checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        smaller = larger.where("a <> b").distinct()
        least = smaller.groupBy("a").agg(F.min("b").alias("root"))
        hooked = smaller.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b") \
            .union(least.select("a", F.col("root").alias("b"))).distinct()
        new = storage.checkpoint(hooked)
        # Done once nobody points to a customer who points on, and each points to one only.
        roots = new.select(F.col("b").alias("a")).distinct()
        if new.join(roots, "a", "left_semi").isEmpty() and new.count() == new.select("a").distinct().count():
            members = new.select(F.col("a").alias("user_id"), F.col("b").alias("ring_id"))
            return members.union(new.select("b", "b").distinct())
        edges = new


def ring_report(members: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers, transactions and fraud of each ring; rings without transactions stay."""
    size = members.groupBy("ring_id").agg(F.count(F.lit(1)).alias("customers"))
    fraud = F.when(F.col("is_fraud"), F.col("amount"))
    # One row per customer is enough to be joined, so a busy one weighs no more than others.
    spent = transactions.where("user_id is not null").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if("is_fraud").alias("fraud_transactions"), F.sum(fraud).alias("fraud_amount"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("transactions", "fraud_transactions", "fraud_amount")]
    totals = members.join(spent, "user_id", "left").groupBy("ring_id").agg(*sums)
    return size.join(totals, "ring_id").withColumn("fraud_amount", F.col("fraud_amount").cast("decimal(25,2)"))

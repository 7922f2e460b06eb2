"""Mergeable summaries: answers for any run of days from one small row per day.

Distinct customers are kept as theta sketches, which can be united and intersected, and amounts as
KLL sketches, which give quantiles.  A day's summary has the same size limit whatever its number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.times import date_lit

USER_BITS = 15      # up to 2^15 hashes: a standard error of 0.6%
AMOUNT_ITEMS = 800  # a rank error of about 0.4%


def daily_summaries(silver: DataFrame) -> DataFrame:
    """One row per event date: ``transactions`` and the sketches ``users`` and ``amounts``."""
    user = F.concat(F.lit("u"), F.col("user_id"))  # a sketch takes no empty text
    return silver.where("timestamp is not null").groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.theta_sketch_agg(user, USER_BITS).alias("users"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), AMOUNT_ITEMS).alias("amounts"))


def rolling_report(summaries: DataFrame, first, last, days: int = 7) -> DataFrame:
    """For each date from ``first`` to ``last``: the run of ``days`` that ends with it.

    ``returning_users`` were also active in the run before.  Only the summaries are read.
    """
    reach = summaries.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("ago")) \
        .withColumn("week_end", F.date_add("day", F.col("ago"))).where(F.col("week_end").between(date_lit(first), date_lit(last)))
    now = F.col("ago") < days
    runs = reach.groupBy("week_end").agg(
        F.sum(F.when(now, F.col("transactions"))).alias("transactions"),
        F.theta_union_agg(F.when(now, F.col("users")), USER_BITS).alias("users"),
        F.theta_union_agg(F.when(~now, F.col("users")), USER_BITS).alias("users_before"),
        F.kll_merge_agg_double(F.when(now, F.col("amounts"))).alias("amounts")).where("transactions > 0")
    quantile = {name: F.kll_sketch_get_quantile_double("amounts", F.lit(q)) for name, q in (("median_amount", 0.5), ("p95_amount", 0.95))}
    return runs.select(
        "week_end", "transactions", F.theta_sketch_estimate("users").alias("active_users"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("users", "users_before")), F.lit(0)).alias("returning_users"),
        *[q.alias(name) for name, q in quantile.items()])


def busiest(rows: DataFrame, fields: Sequence[str], share: float = 0.001, floor: float = 0.0005) -> DataFrame:
    """Values found in more than ``share`` of all rows, and none found in less than ``floor``.

    Each field is followed by a frequent-items sketch that holds a fixed number of values.  Its counts
    are too high by at most half the gap between both shares, so the middle between them separates
    what must be reported from what must not.
    """
    error = min((share - floor) / 2, floor)
    tracked = math.ceil(0.75 * 3.5 / error)  # the sketch errs by 3.5 / size and fills three quarters of its table
    middle = (share + floor) / 2
    most = min(math.ceil(1 / floor) + 1, tracked)
    top = rows.agg(F.count(F.lit(1)).alias("n"), *[F.call_function("approx_top_k", F.col(f), F.lit(most), F.lit(tracked)).alias(f) for f in fields])
    each = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("found")) for f in fields])
    found = top.select("n", F.inline(each)).select("n", "field", F.inline("found"))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= F.col("n") * middle)) \
        .select("field", F.col("item").alias("value"), F.col("count").alias("estimated_rows"))

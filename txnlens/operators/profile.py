"""Profiling of the raw (bronze) table: volume, completeness, amounts, locations, flags.

Members are read from the parsed payload, so a JSON ``null`` member is present
while an absent one is not.  Single-row results come from one aggregate each;
several measures share one scan rather than one scan per measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions import payload as P
from txnlens.functions import rules as R
from txnlens.functions.times import as_of_time, micros_between, ntz
from txnlens.operators import stats
from txnlens.operators.ingest import bronze_payload

PROFILE_FIELDS = ("transaction_id", "user_id", "amount", "location")
SNAPSHOT_NULL_FIELDS = ("transaction_id", "user_id", "amount")
AMOUNT_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
AMOUNT_QUANTILE_NAMES = ("p25", "median", "p75", "p90", "p95", "p99")
SNAPSHOT_QUALITY_SCORE = 95
MAX_INGEST_DELAY_SECONDS = 2
SNAPSHOT_SCHEMA = (
    "profile_date date, total_records bigint, "
    "null_percentage struct<transaction_id:double,user_id:double,amount:double>, "
    "amount_stats struct<min:double,max:double,avg:double,p95:double>, "
    "top_locations array<struct<location:string,count:bigint>>, quality_score decimal(5,2), profile_timestamp timestamp_ntz"
)

PAYLOAD = "payload"


def _amount() -> Column:
    return P.amount_number(F.col(PAYLOAD))


def _location() -> Column:
    """Location text; absent, null and non-text locations read as null."""
    return F.when(P.member_kind(F.col(PAYLOAD), "location") == F.lit("STRING"), P.text_member(F.col(PAYLOAD), "location"))


def basic_stats(bronze: DataFrame) -> DataFrame:
    b = bronze_payload(bronze)
    return b.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct(P.text_member(F.col(PAYLOAD), "transaction_id", F.col("raw_payload"))).alias("unique_transactions"),
        F.count_distinct(P.text_member(F.col(PAYLOAD), "user_id", F.col("raw_payload"))).alias("unique_users"),
        F.min("ingestion_timestamp").alias("first_ingestion"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
    )


def _null_pct(field: str) -> Column:
    absent = P.member(F.col(PAYLOAD), field).isNull()
    return F.try_divide(F.count_if(absent) * F.lit(100.0), F.count(F.lit(1))).cast("double")


def null_percentages(bronze: DataFrame, fields=PROFILE_FIELDS) -> DataFrame:
    """One row per field: percentage of rows where the member is absent (JSON null counts as present)."""
    b = bronze_payload(bronze)
    wide = b.agg(*[_null_pct(f).alias(f) for f in fields])
    return wide.unpivot([], list(fields), "field", "null_pct")


def amount_values(bronze: DataFrame) -> DataFrame:
    """Amounts that are JSON numbers or numeric text, as double (others dropped)."""
    return bronze_payload(bronze).select(_amount().alias("amount")).filter(F.col("amount").isNotNull())


def amount_distribution(bronze: DataFrame) -> DataFrame:
    """One row: interpolated quantiles, mean, sample stddev, min and max of the amount."""
    vals = amount_values(bronze)
    spark = bronze.sparkSession
    qs = stats.exact_quantiles(vals, "amount", AMOUNT_QUANTILES).get((), [None] * len(AMOUNT_QUANTILES))
    moments = vals.agg(F.avg("amount").alias("mean"), F.stddev_samp("amount").alias("stddev"),
                       F.min("amount").alias("min"), F.max("amount").alias("max"))
    qrow = spark.createDataFrame([tuple(qs)], ", ".join(f"{n} double" for n in AMOUNT_QUANTILE_NAMES))
    return _one_row_concat(qrow, moments)


def _one_row_concat(left: DataFrame, right: DataFrame) -> DataFrame:
    """Side-by-side concatenation of two one-row frames."""
    l_ = left.withColumn("_k", F.lit(1))
    r_ = right.withColumn("_k", F.lit(1))
    return l_.join(F.broadcast(r_), "_k").drop("_k")


def approx_amount_quantiles(bronze: DataFrame, accuracy: int = 10000) -> DataFrame:
    vals = amount_values(bronze)
    q = stats.approx_quantiles(vals, "amount", AMOUNT_QUANTILES, accuracy)
    return q.select(*[F.col("_q")[i].alias(n) for i, n in enumerate(AMOUNT_QUANTILE_NAMES)])


def location_totals(bronze: DataFrame) -> DataFrame:
    b = bronze_payload(bronze)
    return (b.select(_location().alias("location"), _amount().alias("amount"))
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("amount").alias("total_amount"), F.avg("amount").alias("avg_amount")))


def top_locations(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest locations, ties by location ascending with null last."""
    return (location_totals(bronze)
            .orderBy(F.col("transaction_count").desc(), F.col("location").asc_nulls_last())
            .limit(k))


def top_locations_column(totals: DataFrame, k: int = 10) -> DataFrame:
    """One row with the ``k`` busiest locations as an ordered ``array<struct<location, count>>``."""
    key = F.struct((-F.col("transaction_count")).alias("n"), F.col("location").isNull().alias("z"),
                   F.col("location").alias("location"), F.col("transaction_count").alias("count"))
    top = totals.orderBy(F.col("transaction_count").desc(), F.col("location").asc_nulls_last()).limit(k)
    arr = F.sort_array(F.collect_list(key))
    return top.agg(F.transform(arr, lambda e: F.struct(e["location"].alias("location"),
                                                       e["count"].alias("count"))).alias("top_locations"))


def top_locations_array(bronze: DataFrame, k: int = 10) -> DataFrame:
    return top_locations_column(location_totals(bronze), k)


def flag_summary(bronze: DataFrame) -> DataFrame:
    """Row counts per (amount issue, timestamp issue) over rows with a flags map."""
    flags = F.col("data_quality_flags")
    return (bronze.filter(flags.isNotNull())
            .groupBy(F.try_element_at(flags, F.lit("amount")).alias("amount_issue"),
                     F.try_element_at(flags, F.lit("timestamp")).alias("timestamp_issue"))
            .agg(F.count(F.lit(1)).alias("record_count")))


def profile_members(bronze: DataFrame) -> DataFrame:
    """What a profile reads of each raw row, so that a written copy saves parsing the JSON again."""
    absent = [P.member(F.col(PAYLOAD), f).isNull().alias(f"no_{f}") for f in SNAPSHOT_NULL_FIELDS]
    return bronze_payload(bronze).select(
        "ingestion_timestamp", *absent, _amount().alias("amount"), _location().alias("location"))


def profile_snapshot(members: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    """One profile row for the date of ``as_of`` over the rows of :func:`profile_members`."""
    t = as_of_time(as_of)
    p95 = stats.exact_quantiles(members, "amount", [0.95]).get((), [None])[0]
    total = F.count(F.lit(1))
    main = members.agg(
        total.alias("total_records"),
        F.struct(*[F.try_divide(F.count_if(f"no_{f}") * F.lit(100.0), total).cast("double").alias(f)
                   for f in SNAPSHOT_NULL_FIELDS]).alias("null_percentage"),
        F.min("amount").alias("_min"), F.max("amount").alias("_max"), F.avg("amount").alias("_avg"),
    )
    tops = top_locations_column(members.groupBy("location").agg(total.alias("transaction_count")), k)
    row = _one_row_concat(main, tops)
    return row.select(
        F.lit(t.date()).alias("profile_date"),
        "total_records", "null_percentage",
        F.struct(F.col("_min").alias("min"), F.col("_max").alias("max"), F.col("_avg").alias("avg"),
                 F.lit(p95).cast("double").alias("p95")).alias("amount_stats"),
        "top_locations",
        F.lit(SNAPSHOT_QUALITY_SCORE).cast("decimal(5,2)").alias("quality_score"),
        ntz(t).alias("profile_timestamp"),
    )


def _card_digits(card: Column) -> Column:
    return F.regexp_replace(card, r"[ \-]", "")


def valid_card(card: Column) -> Column:
    """12-19 digits after removing spaces and dashes, passing the Luhn check."""
    digits = _card_digits(card)
    return F.coalesce(digits.rlike(r"^[0-9]{12,19}\z") & F.call_function("luhn_check", digits), F.lit(False))


def quality_expectations(bronze: DataFrame) -> DataFrame:
    """Pass and fail counts for completeness, accuracy, card validity, timeliness and location."""
    b = bronze_payload(bronze)
    complete = None
    for f in P.REQUIRED_FIELDS:
        c = ~P.is_missing(F.col(PAYLOAD), f)
        complete = c if complete is None else complete & c
    kind = P.member_kind(F.col(PAYLOAD), "amount")
    accurate = P.is_number(kind) & F.coalesce(F.try_variant_get(F.col(PAYLOAD), "$.amount", "double") > 0, F.lit(False))
    card = F.when(P.member_kind(F.col(PAYLOAD), "credit_card") == F.lit("STRING"), P.text_member(F.col(PAYLOAD), "credit_card"))
    delay = micros_between(P.event_time(F.col(PAYLOAD)), F.col("ingestion_timestamp"))
    timely = F.coalesce((delay >= 0) & (delay <= MAX_INGEST_DELAY_SECONDS * 1_000_000), F.lit(False))
    known = F.coalesce(_location().isin(*R.KNOWN_CITIES), F.lit(False))
    rules = {"completeness": complete, "accuracy": accurate, "valid_card": valid_card(card),
             "timeliness": timely, "known_location": known}
    total = F.count(F.lit(1))
    wide = b.agg(total.alias("_n"), *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()])
    long = wide.unpivot(["_n"], list(rules), "rule", "passed")
    return long.select("rule", F.col("passed").cast("bigint"), (F.col("_n") - F.col("passed")).cast("bigint").alias("failed"))


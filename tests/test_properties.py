"""Conservation properties over the sample tables: every message is accounted for once,
and the marts add up to the enriched table."""

import pytest
from pyspark.sql import functions as F

from txnlens.operators import enrich, marts
from txnlens.plans.lake import Lake


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_message_is_accepted_or_rejected_once(spark, data_dir, scale):
    lake = Lake(spark, f"{data_dir}/{scale}")
    messages = lake.messages().count()
    outcomes = lake.outcomes().groupBy("outcome").count().collect()
    assert sum(r["count"] for r in outcomes) == messages
    enriched = lake.enriched().groupBy("outcome").count().collect()
    by = {r["outcome"]: r["count"] for r in enriched}
    assert sum(by.values()) == lake.bronze().count()
    assert by[enrich.SILVER_OUTCOME] == lake.silver().count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_marts_add_up_to_silver(spark, data_dir, scale):
    lake = Lake(spark, f"{data_dir}/{scale}")
    silver = lake.silver()
    daily = marts.backfill_daily_summary(silver, "2000-01-01", "2100-01-01")
    totals = daily.agg(F.sum("total_transactions"), F.sum("fraud_transactions"), F.sum("total_amount")).first()
    want = silver.filter(F.col("timestamp").isNotNull()).agg(
        F.count(F.lit(1)), F.count_if("is_fraud"), F.sum("amount")).first()
    assert tuple(totals) == tuple(want)
    loc = marts.location_risk(silver, "2100-01-01", days=365 * 200).agg(F.sum("total_transactions")).first()[0]
    assert loc == want[0]

"""Scoring rules applied to typed transactions.

Every threshold is a strict ``>`` and the first matching tier wins.  Amount
rules compare the amount rounded to a whole unit (half away from zero), except
:func:`amount_only_fraud` / :func:`amount_only_risk`, which use it unrounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount above which a transaction is fraud by amount alone (IDR).
FRAUD_AMOUNT = 50_000_000
HIGH_AMOUNT_REASON = "High amount (>50M)"
SIMULATED_REASON = "Simulated fraud pattern"

# Risk-score tiers: (amount strictly above, score), highest first; the fallback score.
RISK_TIERS = ((50_000_000, 95), (10_000_000, 70), (5_000_000, 40))
BASE_RISK_SCORE = 10

# Fixed location risk: exact, case-sensitive city names.
HIGH_RISK_CITIES = ("Jakarta", "Surabaya")
MEDIUM_RISK_CITIES = ("Bandung", "Medan")

# Fraud-rate tiers (percent, strictly above) for a location's risk level.
RATE_TIERS = ((10, "CRITICAL"), (5, "HIGH"), (2, "MEDIUM"))
BASE_RATE_LEVEL = "LOW"

# The ten cities the sender draws locations from.
KNOWN_CITIES = (
    "Jakarta", "Surabaya", "Bandung", "Medan", "Semarang",
    "Denpasar", "Makassar", "Palembang", "Batam", "Manado",
)

CLEAN_QUALITY = 100
FLAGGED_QUALITY = 90


def whole_units(raw_amount: Column) -> Column:
    """The amount rounded to a whole unit, half away from zero (0.495 -> 0)."""
    return F.round(raw_amount, 0)


def risk_score(amount: Column, tiers: Sequence[tuple[float, float]] = RISK_TIERS,
               base: float = BASE_RISK_SCORE) -> Column:
    """Score from amount tiers, as ``decimal(5,2)``."""
    expr = None
    for bound, score in tiers:
        cond = amount > F.lit(bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    expr = F.lit(base) if expr is None else expr.otherwise(F.lit(base))
    return expr.cast("decimal(5,2)")


def fraud_label(amount: Column, simulated: Column, threshold: float = FRAUD_AMOUNT) -> tuple[Column, Column]:
    """``(is_fraud, fraud_reason)``: high amount first, then the sender's label."""
    high = F.coalesce(amount > F.lit(threshold), F.lit(False))
    sim = F.coalesce(simulated, F.lit(False))
    is_fraud = high | sim
    reason = F.when(high, F.lit(HIGH_AMOUNT_REASON)).when(sim, F.lit(SIMULATED_REASON))
    return is_fraud, reason


def amount_only_fraud(amount: Column, threshold: float = FRAUD_AMOUNT) -> Column:
    """Fraud by the unrounded amount alone."""
    return amount > F.lit(threshold)


def location_risk_level(location: Column, high: Sequence[str] = HIGH_RISK_CITIES,
                        medium: Sequence[str] = MEDIUM_RISK_CITIES) -> Column:
    """``HIGH`` / ``MEDIUM`` for the listed cities (exact match), ``LOW`` for anything else."""
    return (F.when(location.isin(*high), F.lit("HIGH"))
            .when(location.isin(*medium), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def day_of_week(ts: Column) -> Column:
    """0-6 with Sunday = 0."""
    return (F.dayofweek(ts) - 1).cast("int")


def quality_score(flags: Column) -> Column:
    """100 for a row without flags, 90 when it has at least one."""
    return (F.when(F.coalesce(F.size(flags), F.lit(0)) > 0, F.lit(FLAGGED_QUALITY))
            .otherwise(F.lit(CLEAN_QUALITY)).cast("decimal(5,2)"))


def rate_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as an exact decimal, null when ``whole`` is 0."""
    return F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))


def rounded_rate(part: Column, whole: Column) -> Column:
    """The percentage rounded half up to two places, as ``decimal(5,2)``."""
    return F.round(rate_pct(part, whole), 2).cast("decimal(5,2)")


def rate_level(part: Column, whole: Column, tiers: Sequence[tuple[float, str]] = RATE_TIERS,
               base: str = BASE_RATE_LEVEL) -> Column:
    """Risk level from the unrounded fraud rate, compared exactly in integers."""
    expr = None
    for bound, level in tiers:
        # 100 * part / whole > bound  <=>  100 * part > bound * whole  (whole > 0)
        cond = part * F.lit(100) > whole * F.lit(bound)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return F.lit(base) if expr is None else expr.otherwise(F.lit(base))

"""Role-dependent views of the enriched table, with personal data masked."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions.masking import DEFAULT_POLICIES, EXEMPT_ROLES

EXPORT_ROLES = ("FRAUD_ANALYST", "DATA_AUDITOR", "FRAUD_ADMIN")
SAMPLE_COLUMNS = ("source_partition", "source_offset", "transaction_id", "name", "credit_card", "ip_address",
                  "location")


def sees_clear(role: str | None, exempt: Sequence[str] = EXEMPT_ROLES) -> bool:
    """Exact, case-sensitive role match; a null or unknown role is masked."""
    return role is not None and role in exempt


def role_masked_view(silver: DataFrame, role: str | None, exempt: Sequence[str] = EXEMPT_ROLES,
                     policies: Mapping[str, Callable[[Column], Column]] = DEFAULT_POLICIES) -> DataFrame:
    """All columns; the policy columns are masked unless ``role`` is exempt."""
    if sees_clear(role, exempt):
        return silver
    return silver.withColumns({c: fn(F.col(c)) for c, fn in policies.items() if c in silver.columns})


def masking_sample(silver: DataFrame, role: str | None, n: int = 10,
                   exempt: Sequence[str] = EXEMPT_ROLES) -> DataFrame:
    """The ``n`` rows with the smallest transaction id, as ``role`` sees them (a top-k)."""
    view = role_masked_view(silver, role, exempt)
    return (view.orderBy(F.col("transaction_id").asc_nulls_last(), "source_partition", "source_offset")
            .limit(n).select(*SAMPLE_COLUMNS))


def masked_exports(silver: DataFrame, roles: Sequence[str] = EXPORT_ROLES,
                   exempt: Sequence[str] = EXEMPT_ROLES,
                   policies: Mapping[str, Callable[[Column], Column]] = DEFAULT_POLICIES) -> DataFrame:
    """One copy of the personal columns per role, masked as that role sees them.

    A single scan: each row is repeated once per role by a generator and the
    masks are chosen per row from the role, so the work does not grow with
    one scan per role.
    """
    cols = ["source_partition", "source_offset", "transaction_id", "name", "credit_card", "ip_address", "location"]
    tagged = silver.select(*cols, F.explode(F.array(*[F.lit(r).cast("string") for r in roles])).alias("role"))
    clear = F.coalesce(F.col("role").isin(*exempt), F.lit(False))
    masked = {c: F.when(clear, F.col(c)).otherwise(fn(F.col(c))) for c, fn in policies.items() if c in cols}
    return tagged.withColumns(masked).select("role", *cols)


def exposure_audit(silver: DataFrame, roles: Sequence[str] = EXPORT_ROLES, exempt: Sequence[str] = EXEMPT_ROLES,
                   policies: Mapping[str, Callable[[Column], Column]] = DEFAULT_POLICIES) -> DataFrame:
    """Per role and masked column, how many values the role can still read in full.

    Masks depend on the role only through ``exempt``, so one pass over the table serves all roles.
    """
    filled = {c: F.coalesce(F.col(c) != "", F.lit(False)) for c in policies}
    counts = silver.agg(*[x for c, mask in policies.items() for x in (
        F.count_if(filled[c]).alias(f"{c}_filled"),
        F.count_if(filled[c] & F.coalesce(F.contains(mask(F.col(c)), F.col(c)), F.lit(False))).alias(f"{c}_exposed"))])
    rows = [F.struct(F.lit(role).alias("role"), F.lit(c).alias("column_name"), F.lit(sees_clear(role, exempt)).alias("exempt"),
                     F.col(f"{c}_filled").alias("filled"),
                     F.col(f"{c}_{'filled' if sees_clear(role, exempt) else 'exposed'}").alias("exposed"))
            for role in roles for c in policies]
    return counts.select(F.inline(F.array(*rows))).withColumn("passed", F.col("exempt") | (F.col("exposed") == 0))

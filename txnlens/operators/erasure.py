"""Erasing a customer's rows on request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions import payload as P


def is_listed(user: Column, user_ids: Sequence[str]) -> Column:
    """Whether ``user`` is one of ``user_ids``, ignoring case; false for null."""
    return F.coalesce(F.lower(user).isin(*[F.lower(F.lit(u)) for u in user_ids]), F.lit(False))


def messages_of(parsed: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """Partition and offset of every message that belongs to one of the users.

    A message belongs to the user in its payload, or to its key where the payload
    was rejected or names no user.
    """
    named = F.when(F.col("reject_reason").isNull(), P.text_member(F.col("payload"), "user_id", F.col("msg_text")))
    owner = F.coalesce(named, F.col("msg_key"))
    return parsed.where(is_listed(owner, user_ids)).select("topic_partition", "msg_offset")


def without_messages(table: DataFrame, erased: DataFrame, partition: str = "source_partition",
                     offset: str = "source_offset") -> DataFrame:
    """The rows of ``table`` that come from other messages than the ``erased`` ones."""
    gone = erased.select(F.col("topic_partition").alias(partition), F.col("msg_offset").alias(offset))
    return table.join(gone, [partition, offset], "left_anti").select(*table.columns)

"""Masks for personal data, one ``Column -> Column`` function per column class.

Null stays null except in :func:`mask_card_strict`.  Characters are counted as
Unicode code points, never bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

CARD_PREFIX = "****-****-****-"
NAME_STARS = "****"
IP_SUFFIX = ".***.***.***"
IP_FULL_MASK = "***.***.***.***"
INVALID_CARD = "INVALID"

# Roles that read personal data in clear; every other role, unknown or null, sees masks.
EXEMPT_ROLES = ("DATA_AUDITOR", "ACCOUNTADMIN")


def mask_card(card: Column) -> Column:
    """Fixed prefix plus the last four characters ('12' keeps both)."""
    return F.concat(F.lit(CARD_PREFIX), F.right(card, F.lit(4)))


def mask_card_strict(card: Column) -> Column:
    """As :func:`mask_card`, but ``INVALID`` for null or fewer than four characters."""
    return F.when(card.isNull() | (F.char_length(card) < 4), F.lit(INVALID_CARD)).otherwise(mask_card(card))


def mask_name(name: Column) -> Column:
    """First character, four stars, last character ('A' -> 'A****A', '' -> '****')."""
    return F.concat(F.left(name, F.lit(1)), F.lit(NAME_STARS), F.right(name, F.lit(1)))


def mask_ip(ip: Column) -> Column:
    """Keep the first IPv4 octet; a value without a dot is hidden completely."""
    return (F.when(ip.contains("."), F.concat(F.split_part(ip, F.lit("."), F.lit(1)), F.lit(IP_SUFFIX)))
            .when(ip.isNotNull(), F.lit(IP_FULL_MASK)))


# Column name -> mask applied for non-exempt readers.
DEFAULT_POLICIES: Mapping[str, Callable[[Column], Column]] = {
    "name": mask_name,
    "credit_card": mask_card,
    "ip_address": mask_ip,
}

"""Reading members of a parsed JSON payload (a ``variant`` column).

A message is *accepted* when its bytes are present, valid UTF-8 and exactly one
JSON object with no NaN/Infinity literals and no repeated member name.  Member
names are case-sensitive.  Absent members and JSON ``null`` both read as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlens.functions.times import parse_iso_naive

# Reasons a message is rejected, in the order they are checked.
NULL_VALUE = "NULL_VALUE"
INVALID_UTF8 = "INVALID_UTF8"
INVALID_JSON = "INVALID_JSON"
NOT_OBJECT = "NOT_OBJECT"
# Reasons an accepted message cannot be typed.
UNCASTABLE_AMOUNT = "UNCASTABLE_AMOUNT"
UNCASTABLE_TIMESTAMP = "UNCASTABLE_TIMESTAMP"

# Payload members in the order the sender writes them.
PAYLOAD_FIELDS = (
    "transaction_id", "user_id", "name", "credit_card", "amount", "location",
    "timestamp", "device_id", "ip_address", "merchant", "category", "is_fraud_simulated",
)
STRING_FIELDS = (
    "transaction_id", "user_id", "name", "credit_card", "location",
    "device_id", "ip_address", "merchant", "category",
)
REQUIRED_FIELDS = ("transaction_id", "user_id", "amount", "timestamp")

# Decimal numbers only: no NaN, Infinity, hexadecimal digits or type suffixes.
_NUMERIC_TEXT = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# A text that is one JSON value is an object if it starts like this.
_OBJECT_START = r"\A[ \t\r\n]*\{"
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# The parts of a JSON text that show which object a member belongs to: brackets, and strings
# together with the number that follows a name.
_JSON_PART = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\s*+:\s*+-?[0-9][0-9.eE+-]*+)?|[{}\[\]]'


def parsed_once(text: Column, name: str) -> Column:
    """A generator of one row with ``name``: the ``variant`` of a text that is exactly one JSON value.

    Null for malformed JSON, NaN/Infinity, repeated names, or more text before or after the value.
    The parser stops after the first complete value, so the text is parsed as the first element
    of an array that ends with the text's own hash: only a single value leaves the hash second.
    (Looking for a third element would add a fifth to the time, as Spark is slow at absent members.)
    Being a generator, it is evaluated once per row whatever reads the result.
    """
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.inline(F.transform(F.array(wrapped), lambda v: F.struct(F.when(
        F.try_variant_get(v, "$[1]", "bigint") == mark, F.variant_get(v, "$[0]", "variant")).alias(name))))


def parsed_again(text: Column, name: str) -> Column:
    """Like :func:`parsed_once`, for a text that is known to be one JSON value, so nothing has to be checked."""
    return evaluated_once(**{name: F.try_parse_json(text)})


def evaluated_once(**columns: Column) -> Column:
    """A generator of one row with these columns, for values that several later expressions read.

    Unlike a projection, Spark doesn't copy it into the expressions that read it, and unlike those
    inside a condition it isn't evaluated again for each of them.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def decode_status(value: Column, text: Column, parsed: Column) -> Column:
    """Null for an accepted message, else the reason it is rejected.

    ``value`` is the raw binary, ``text`` the same bytes as a string and ``parsed`` the result
    of :func:`parsed_once` on ``text``.
    """
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(text), F.lit(INVALID_UTF8))
        .when(parsed.isNull(), F.lit(INVALID_JSON))
        .when(~(text.startswith("{") | text.rlike(_OBJECT_START)), F.lit(NOT_OBJECT))
    )


def member(payload: Column, name: str) -> Column:
    """The member as a ``variant``; SQL null when absent, variant null for JSON null."""
    return F.variant_get(payload, f"$.{name}", "variant")


def member_kind(payload: Column, name: str) -> Column:
    """Type name of a member (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``VOID`` ...), null if absent."""
    return F.schema_of_variant(member(payload, name))


def is_missing(payload: Column, name: str) -> Column:
    """True when the member is absent or JSON null; every other value has a text."""
    return F.try_variant_get(payload, f"$.{name}", "string").isNull()


def is_number(kind: Column) -> Column:
    return F.coalesce(kind.rlike(_NUMBER_KIND), F.lit(False))


def member_texts(payload: Column, names: Sequence[str]) -> Column:
    """A struct of the members' texts as :func:`text_member` reads them without a source, in one pass."""
    return F.try_variant_get(payload, "$", f"struct<{', '.join(f'{n}: string' for n in names)}>")


def text_member(payload: Column, name: str, source: Column | None = None, text: Column | None = None) -> Column:
    """Member as text: strings verbatim, booleans as their JSON text, numbers as the parser prints them.

    With ``source``, the JSON text that ``payload`` was parsed from, numbers keep the digits they
    were sent with (1.50, 1e3).  Identifiers must be read this way everywhere, or the same one
    gets two texts.  Only such members look at the source again: the text of a number starts with
    a digit or a minus, which sort before a colon; of all other kinds only strings can do so.
    ``text`` is the member's text if already read.
    """
    text = F.try_variant_get(payload, f"$.{name}", "string") if text is None else text
    if source is None:
        return text
    number = (text < F.lit(":")) & (member_kind(payload, name) != F.lit("STRING"))
    return F.when(number, F.coalesce(_number_as_sent(source, name), text)).otherwise(text)


def _number_as_sent(source: Column, name: str) -> Column:
    """The digits of an outermost member that is a number; namesakes inside other members don't count."""
    named = f'"{name}"'

    def follow(state: Column, part: Column) -> Column:
        depth = state["depth"] + F.when(part.isin("{", "["), 1).when(part.isin("}", "]"), -1).otherwise(0)
        own = (state["depth"] == 1) & part.startswith(named) & (F.length(part) > len(named))
        return F.struct(depth.alias("depth"), F.when(own, part).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("found"))
    parts = F.regexp_extract_all(source, F.lit(_JSON_PART), F.lit(0))
    member_text = F.aggregate(parts, start, follow, lambda state: state["found"])
    return F.regexp_extract(member_text, r":\s*(.*)$", 1)


def amount_raw(payload: Column) -> Column:
    """The amount with its full precision (numbers, numeric text, booleans as 1/0)."""
    return F.try_variant_get(payload, "$.amount", "decimal(38,20)")


def amount_money(payload: Column) -> Column:
    """The amount as ``decimal(15,2)``, rounded half away from zero; null if not castable."""
    return F.try_variant_get(payload, "$.amount", "decimal(15,2)")


def amount_number(payload: Column) -> Column:
    """The amount as double when it is a JSON number or numeric text, else null."""
    kind = member_kind(payload, "amount")
    as_double = F.try_variant_get(payload, "$.amount", "double")
    numeric = (kind == F.lit("STRING")) & text_member(payload, "amount").rlike(_NUMERIC_TEXT)
    return F.when(is_number(kind) | numeric, as_double)


def event_time(payload: Column) -> Column:
    """The parsed event time, or null when absent, non-text or malformed.

    Only JSON text can look like a date, so the member's kind needs no check of its own.
    """
    return parse_iso_naive(text_member(payload, "timestamp"))


def simulated_flag(payload: Column) -> Column:
    """The sender's fraud label: JSON true or the text 'true' in any case."""
    return F.coalesce(F.lower(text_member(payload, "is_fraud_simulated")) == F.lit("true"), F.lit(False))

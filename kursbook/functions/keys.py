"""Identity and content keys of ledger rows.

Keys are the first 32 hex digits of SHA-256 over the UTF-8 text of the
key parts joined by ``||``.  Money is written with exactly two decimals,
and a NULL part is written as the text ``null`` so that a NULL amount
still gives a stable key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"
NULL_TEXT = "null"


def money_text(c: Column, scale: int = 2) -> Column:
    """Plain decimal text with exactly ``scale`` places, rounded half away from zero."""
    return F.round(c, scale).cast(f"decimal(38,{scale})").cast("string")


def key_part(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def hash_key(*parts: Column) -> Column:
    text = F.concat_ws(KEY_SEPARATOR, *[key_part(p) for p in parts])
    return F.substring(F.sha2(text, 256), 1, 32)


def natural_key(taxpayer_id: Column, date_id: Column, lot_order: Column) -> Column:
    """Identity of a receipt: taxpayer, receipt day and position within the day."""
    return hash_key(taxpayer_id, date_id, lot_order)


def version_key(
    taxpayer_id: Column,
    date_id: Column,
    lot_order: Column,
    income_usd: Column,
    exchange_date_id: Column,
    exchange_value: Column,
    exchange_rate: Column,
    money_scale: int = 2,
) -> Column:
    """Content of a receipt: identity plus the four tracked values."""
    return hash_key(
        taxpayer_id,
        date_id,
        lot_order,
        money_text(income_usd, money_scale),
        exchange_date_id,
        money_text(exchange_value, money_scale),
        money_text(exchange_rate, money_scale),
    )

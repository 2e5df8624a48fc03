"""Synthetic contact values and a shareable, pseudonymised customer table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.draws import padded_digits, pick_literal
from ledgerline.functions.text import trim_lower

# Area codes for replaced phone numbers.
AREA_CODES = ("415", "650", "510", "408", "925", "707", "831", "209")

MASKED_EMAIL_DOMAIN = "masked.invalid"


def synthetic_phone(seed: int, tag: str, keys: str | Sequence[str],
                    area_codes: Sequence[str] = AREA_CODES) -> Column:
    """area code + '-' + three digits + '-' + four digits, uniform and zero-padded, per row."""
    return F.concat(pick_literal(seed, f"{tag}:area", keys, list(area_codes)), F.lit("-"),
                    padded_digits(seed, f"{tag}:mid", keys, 3), F.lit("-"),
                    padded_digits(seed, f"{tag}:last", keys, 4))


def pseudonymous_email(col: str = "email_address") -> Column:
    """Hex SHA-256 of the trimmed, lower-cased address at a reserved domain; null stays null."""
    key = trim_lower(col)
    return F.when(F.col(col).isNull(), F.lit(None)).otherwise(
        F.concat(F.sha2(key, 256), F.lit("@" + MASKED_EMAIL_DOMAIN)))


def mask_contacts(buyers: DataFrame, seed: int, key: str = "customer_id") -> DataFrame:
    """Phones replaced, e-mails pseudonymised, password fields dropped; other columns kept."""
    keep = [c for c in buyers.columns if c not in ("password_hash", "password_salt")]
    return buyers.select(*[
        synthetic_phone(seed, "mask_phone", [key]).alias(c) if c == "phone"
        else pseudonymous_email(c).alias(c) if c == "email_address"
        else F.col(c)
        for c in keep
    ])

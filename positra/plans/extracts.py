"""Extracts of the governed positions for readers with limited clearance."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from positra.operators.identity import resolve_key
from positra.plans.tags import SENSITIVITY

# Lowest first; each level may read the ones before.
CLEARANCES = ("public", "internal", "confidential", "restricted")
EXTRACT_COLUMNS = (
    "account_token",
    "security_id",
    "cusip",
    "isin",
    "ticker",
    "currency",
    "position_date",
    "quantity",
    "market_price",
    "market_value",
    "unrealized_gain_loss",
    "cost_basis",
)
_BLOCK = 64  # bytes that SHA-256 takes at once


def keyed_token(value: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA-256 of ``value`` as hexadecimal text, from the two padded keys."""
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def padded_keys(secret: bytes) -> tuple[bytearray, bytearray]:
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    return bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key)


def deidentified_positions(
    positions: DataFrame, dim_security: DataFrame, clearance: str = "internal", secret: bytes | None = None
) -> DataFrame:
    """``positions`` with a token for each account, and without the figures above ``clearance``. An account has the same token wherever the
    ``secret`` is the same. Without one, a new secret is drawn and forgotten, so tokens can't be followed from one extract to the next."""
    allowed = CLEARANCES[: CLEARANCES.index(clearance.lower()) + 1]
    # The keys come from a row of their own, since a literal would show in logged plans.
    keys = positions.sparkSession.createDataFrame([padded_keys(secret or secrets.token_bytes(32))], "inner binary, outer binary")
    inner, outer = (keys.select(side).scalar() for side in ("inner", "outer"))
    rows = positions.withColumn("account_token", keyed_token(F.col("account_id"), inner, outer))
    rows = resolve_key(rows, dim_security, "security_id", "security_id", {"cusip": "cusip", "isin": "isin", "ticker": "ticker"}, how="left")
    types = dict(rows.dtypes)
    hidden = {c for c in EXTRACT_COLUMNS if SENSITIVITY.get(c, "public") not in allowed}
    return rows.select(*[F.lit(None).cast(types[c]).alias(c) if c in hidden else F.col(c) for c in EXTRACT_COLUMNS])

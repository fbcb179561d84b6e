"""Harmonise a typed feed into the integrated column layout.

Each source names and keys its columns differently; a ``HarmonizeSpec`` says
which feed column plays which integrated role. The result is a pure projection,
so Catalyst prunes the unused feed columns at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.functions.keys import composite_key

INTEGRATED_COLUMNS = (
    "record_id",
    "source_system",
    "account_ref",
    "security_ref",
    "security_ref_type",
    "position_date",
    "quantity",
    "price",
    "market_value",
    "cost_basis",
    "unrealized_gl",
    "currency",
    "etl_loaded_at",
)


@dataclass(frozen=True)
class HarmonizeSpec:
    source_system: str
    record_prefix: str | None  # None: the record id is ``record_column`` itself
    record_column: str | None
    account_ref: str
    security_ref: str
    security_ref_type: str
    position_date: str
    quantity: str
    price: str
    market_value: str
    cost_basis: str
    unrealized_gl: str | None  # None: the source reports no gain/loss
    currency: str
    loaded_at: str  # the fixed load stamp of this source, 'yyyy-MM-dd HH:mm:ss'


def harmonize(df: DataFrame, spec: HarmonizeSpec) -> DataFrame:
    if spec.record_prefix is not None:
        record_id = composite_key(spec.record_prefix, F.col(spec.account_ref), F.col(spec.security_ref))
    else:
        record_id = F.col(spec.record_column)
    gl = (
        F.col(spec.unrealized_gl).cast("decimal(18,2)")
        if spec.unrealized_gl
        else F.lit(None).cast("decimal(18,2)")
    )
    return df.select(
        record_id.alias("record_id"),
        F.lit(spec.source_system).alias("source_system"),
        F.col(spec.account_ref).alias("account_ref"),
        F.col(spec.security_ref).alias("security_ref"),
        F.lit(spec.security_ref_type).alias("security_ref_type"),
        F.col(spec.position_date).alias("position_date"),
        F.col(spec.quantity).cast("decimal(18,4)").alias("quantity"),
        F.col(spec.price).cast("decimal(18,4)").alias("price"),
        F.col(spec.market_value).cast("decimal(18,2)").alias("market_value"),
        F.col(spec.cost_basis).cast("decimal(18,2)").alias("cost_basis"),
        gl.alias("unrealized_gl"),
        F.col(spec.currency).alias("currency"),
        F.lit(spec.loaded_at).cast("timestamp_ntz").alias("etl_loaded_at"),
    )

"""Sensitivity and personal-data labels on the governed columns, kept as column metadata.

Labels travel with the DataFrame schema and survive a Parquet round trip; a
column derived from a tagged column does not inherit them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How sensitive each column's figures are. What was paid is more sensitive than what a holding is worth.
SENSITIVITY = {
    "cusip": "public",
    "isin": "public",
    "ticker": "public",
    "currency": "public",
    "quantity": "internal",
    "remaining_quantity": "internal",
    "position_date": "internal",
    "acquisition_date": "internal",
    "market_price": "confidential",
    "market_value": "confidential",
    "unrealized_gain_loss": "confidential",
    "acquisition_price": "restricted",
    "cost_basis": "restricted",
}
# Columns that name a client, by themselves or together with a source system; all others are "none".
PERSONAL_DATA = {
    "account_id": "direct_identifier",
    "account_name": "direct_identifier",
    "custodian_account_num": "quasi_identifier",
    "portfolio_code": "quasi_identifier",
    "fund_code": "quasi_identifier",
}


def tag_columns(df: DataFrame) -> DataFrame:
    """``df`` with a ``personal_data`` label, and ``sensitivity`` where one is set, on every
    column that either table names."""
    for column in df.columns:
        if column in SENSITIVITY or column in PERSONAL_DATA:
            labels = {"personal_data": PERSONAL_DATA.get(column, "none")}
            if column in SENSITIVITY:
                labels["sensitivity"] = SENSITIVITY[column]
            df = df.withMetadata(column, labels)
    return df


def column_tags(df: DataFrame) -> dict[str, dict]:
    """The labels carried by each column of ``df`` (schema metadata, read on the driver)."""
    return {f.name: dict(f.metadata) for f in df.schema.fields if f.metadata}


def labelled_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per labelled column of ``tables``: its labels and how many values they protect."""
    reports = []
    for name, df in tables.items():
        labels = column_tags(tag_columns(df))
        rows = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(tags.get("sensitivity")).cast("string").alias("sensitivity"),
                F.lit(tags["personal_data"]).alias("personal_data"),
                F.col(column).alias("n_values"),
            )
            for column, tags in labels.items()
        ]
        reports.append(df.agg(*[F.count(c).alias(c) for c in labels]).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, reports)

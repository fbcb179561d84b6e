"""Small hand-built inputs shared by the tests. All values are made up for the tests."""

import datetime as dt

from positra.sources import feeds

LANDED = dt.datetime(2025, 1, 1, 6, 0)
RAW_SCHEMA = "source_file string, landed_at timestamp"


def raw_feed(spark, spec, rows, source_file="feed/2024-12-31/f.csv", landed=LANDED):
    cols = ", ".join(f"{c.name} string" for c in spec.columns)
    return spark.createDataFrame([tuple(r) + (source_file, landed) for r in rows], f"{cols}, {RAW_SCHEMA}")


def load(spark, spec, rows):
    return feeds.valid_rows(raw_feed(spark, spec, rows), spec)


def custodian_row(acct, cusip, units="10.0000", price="2.0000", value="20.00", cost="15.00", gl="5.00", date="2024-12-31"):
    return [acct, cusip, date, units, price, value, cost, gl, "USD"]


def oms_row(lot, portfolio, ticker, qty="10.0000", price="2.0000", value="20.00", cost="15.00", pnl="5.00", date="2024-12-31", ccy="USD"):
    return [lot, portfolio, ticker, date, qty, price, value, cost, pnl, ccy]


def fund_row(fund, isin, shares="10.0000", nav="2.0000", value="20.00", cost="15.00", date="2024-12-31"):
    return [fund, isin, date, shares, nav, value, cost, "USD"]


def accounts(spark, rows):
    """rows: (account_id, custodian_account_num, portfolio_code, fund_code[, strategy_type[, client_id]])."""
    full = []
    for r in rows:
        r = tuple(r) + ("Equities", "CLT-1")[len(r) - 4:]
        acct, cust, port, fund, strategy, client = r
        full.append((acct, f"name {acct}", "Individual", "USD", cust, port, fund, True, client, strategy))
    return spark.createDataFrame(
        full,
        "account_id string, account_name string, account_type string, base_currency string, "
        "custodian_account_num string, portfolio_code string, fund_code string, is_active boolean, "
        "client_id string, strategy_type string",
    )


def securities(spark, rows):
    """rows: (security_id, cusip, isin, ticker, asset_class)."""
    return spark.createDataFrame(
        [(s, f"name {s}", c, i, t, a, "Common", "USD") for s, c, i, t, a in rows],
        "security_id string, security_name string, cusip string, isin string, ticker string, "
        "asset_class string, security_type string, currency string",
    )


def stub(spark, rows):
    """rows: (cusip, isin, ticker, security_master_id, asset_class)."""
    return spark.createDataFrame(
        rows, "cusip string, isin string, ticker string, security_master_id string, asset_class string"
    )


def empty_load(spark, spec):
    return load(spark, spec, [])

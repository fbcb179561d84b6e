"""Lot and price reconciliations and position changes against brute-force Python over
small built inputs.

All keys, quantities and prices are made up for the tests. The inputs carry the odd
cases: repeated feed rows, an invalid feed row, a lot id with stray blanks, a
ticker two securities share, a lot reported before it was acquired, a book lot the
order system leaves out, a repeated close and a security with no close.
"""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from builders import accounts, custodian_row, fund_row, load, oms_row, securities
from positra.plans import reconcile
from positra.sources import feeds

D = dt.date.fromisoformat

ACCOUNTS = [("A1", "C1", "P1", "F1"), ("A2", "C2", "P2", "F2")]
SECURITIES = [
    ("S1", "CU1", "IS1", "T1", "Equity"),
    ("S2", "CU2", "IS2", "T2", "Equity"),
    ("S3", "CU3", "IS3", "T2", "Fixed Income"),
    ("S4", "CU4", "IS4", "T4", "Cash"),
]
PRICES = [
    ("S1", "2024-11-30", "2.0000"),
    ("S1", "2024-12-31", "2.5000"),
    ("S1", "2024-12-31", "2.5000"),
    ("S2", "2024-12-31", "4.0000"),
    ("S3", "2024-12-31", "8.0000"),
]
BOOK = [
    ("L1", "A1", "S1", "2024-01-01", "10.0000", "15.00"),
    ("L2", "A1", "S2", "2024-12-15", "5.0000", "7.00"),
    ("L3", "A2", "S3", "2024-12-31", "3.0000", "3.00"),
    ("L4", "A2", "S1", "2025-01-15", "1.0000", "1.00"),
    ("L5", "A2", "S1", "2024-06-01", "2.0000", "4.00"),
]
OMS = [
    oms_row("L1", "P1", "T1", qty="10.0000", cost="15.00", date="2024-11-30"),
    oms_row("L1", "P1", "T1", qty="10.0000", cost="15.00", date="2024-12-31"),
    oms_row("L1", "P1", "T1", qty="10.0000", cost="15.00", date="2024-12-31"),
    oms_row("L2", "P1", "T2", qty="6.0000", cost="7.00", date="2024-12-31"),
    oms_row("L2", "P1", "T2", qty="5.0000", cost="7.00", date="2024-11-30"),
    oms_row("L3", "P2", "T2", qty="3.0000", cost="3.00", date="2024-12-31"),
    oms_row("L9", "P2", "T4", qty="1.0000", cost="1.00", date="2024-12-31"),
    oms_row(" L1", "P1", "T1", qty="10.0000", cost="15.00", date="2024-12-31"),
    oms_row("L3", "P2", "T2", qty="x", cost="3.00", date="2024-12-31"),
]


def book_frame(spark):
    return spark.createDataFrame(
        [(l, a, s, D(d), Decimal(q), Decimal(q), Decimal(c), "TOPAZ") for l, a, s, d, q, c in BOOK],
        "lot_id string, account_id string, security_id string, acquisition_date date, "
        "original_quantity decimal(18,4), remaining_quantity decimal(18,4), cost_basis decimal(18,2), "
        "source_system string",
    )


def price_frame(spark):
    return spark.createDataFrame(
        [(s, D(d), Decimal(p)) for s, d, p in PRICES], "security_id string, price_date date, close_price decimal(18,4)"
    )


def valid_number(text):
    try:
        Decimal(text)
    except Exception:
        return False
    return True


def brute_lots():
    closes = {(s, D(d)) for s, d, _ in PRICES}
    oms = {
        (r[0], D(r[3]), r[1], r[2], Decimal(r[4]), Decimal(r[7]))
        for r in OMS
        if valid_number(r[4]) and valid_number(r[7])
    }
    delivered = {o[1] for o in oms}
    acct = {a: p for a, _, p, _ in ACCOUNTS}
    tick = {s: t for s, _, _, t, _ in SECURITIES}
    held = {}
    for lot, a, s, acq, q, c in BOOK:
        for d in delivered:
            if D(acq) <= d and (s, d) in closes:
                held[(lot, d)] = (acct[a], tick[s], Decimal(q), Decimal(c))
    out = Counter()
    reported = set()
    for lot, d, port, ticker, q, c in oms:
        reported.add((lot, d))
        book = held.get((lot, d))
        if book is None:
            out[(lot, d, "not_in_book")] += 1
        else:
            out[(lot, d, "matched" if book == (port, ticker, q, c) else "mismatch")] += 1
    for key in held:
        if key not in reported:
            out[key + ("not_reported",)] += 1
    return out


def test_lot_reconciliation_matches_brute_force(spark):
    result = reconcile.lot_reconciliation(
        load(spark, feeds.OMS, OMS),
        book_frame(spark),
        accounts(spark, ACCOUNTS),
        securities(spark, SECURITIES),
        price_frame(spark),
    )
    got = Counter((r["lot_id"], r["position_date"], r["status"]) for r in result.collect())
    assert got == brute_lots()
    assert set(s for _, _, s in got) == set(reconcile.LOT_STATUSES)
    gap = result.filter("lot_id = 'L2' AND position_date = DATE'2024-12-31'").first()
    assert (gap["quantity_gap"], gap["cost_gap"], gap["book_security_id"]) == (Decimal("1.0000"), Decimal("0.00"), "S2")


CUSTODIAN = [
    custodian_row("C1", "CU1", price="2.1000", date="2024-12-31"),
    custodian_row("C1", "CU1", price="2.1000", date="2024-12-31"),
    custodian_row("C2", "CU1", price="2.4000", date="2024-12-31"),
    custodian_row("C2", "CU4", price="9.0000", date="2024-12-31"),
    custodian_row("C2", "CUX", price="9.0000", date="2024-12-31"),
    custodian_row("C1", "CU1", price="nan", date="2024-12-31"),
]
OMS_PRICED = [
    oms_row("L1", "P1", "T2", price="4.4000", date="2024-12-31"),
    oms_row("L2", "P1", "T1", price="1.9000", date="2024-11-30"),
]
FUND = [
    fund_row("F1", "IS3", nav="7.6000", date="2024-12-31"),
    fund_row("F1", "IS3", nav="8.8000", date="2024-12-31"),
]


def brute_prices():
    closes = {(s, D(d)): Decimal(p) for s, d, p in PRICES}
    keys = {"TOPAZ": 1, "EMERALD": 3, "RUBY": 2}
    rows = defaultdict(list)
    for source, feed, key_at, date_at, price_at in (
        ("TOPAZ", CUSTODIAN, 1, 2, 4),
        ("EMERALD", OMS_PRICED, 2, 3, 5),
        ("RUBY", FUND, 1, 2, 4),
    ):
        for r in feed:
            if not valid_number(r[price_at]) or r[price_at] == "nan":
                continue
            for sec in SECURITIES:
                if sec[keys[source]] == r[key_at]:
                    rows[(source, sec[0], D(r[date_at]))].append(Decimal(r[price_at]))
    out = {}
    for (source, sec, d), prices in rows.items():
        close = closes.get((sec, d))
        avg = sum(prices) / len(prices)

        def bps(p):
            return None if close is None else round(float((p - close) * 10000 / close), 4)

        worst = None if close is None else max(abs(bps(min(prices))), abs(bps(max(prices))))
        out[(source, sec, d)] = (len(prices), bps(avg), worst)
    return out


def test_price_reconciliation_matches_brute_force(spark):
    result = reconcile.price_reconciliation(
        load(spark, feeds.CUSTODIAN, CUSTODIAN),
        load(spark, feeds.OMS, OMS_PRICED),
        load(spark, feeds.FUND, FUND),
        securities(spark, SECURITIES),
        price_frame(spark),
    )
    got = {
        (r["source_system"], r["security_id"], r["price_date"]): (r["rows"], r["avg_gap_bps"], r["max_abs_gap_bps"])
        for r in result.collect()
    }
    expected = brute_prices()
    assert got.keys() == expected.keys()
    for key, (n, avg, worst) in expected.items():
        assert got[key][0] == n
        for a, b in ((got[key][1], avg), (got[key][2], worst)):
            assert (a is None and b is None) or abs(a - b) < 1e-3, key


def test_position_changes_match_brute_force(spark):
    from positra.plans import history

    # made-up holdings: a repeated report on one date, a gap between snapshots, a new holding
    rows = [
        ("A1", "S1", "2024-10-31", "10.0000", "20.00"),
        ("A1", "S1", "2024-11-30", "10.0000", "20.00"),
        ("A1", "S1", "2024-12-31", "12.0000", "30.00"),
        ("A1", "S1", "2024-12-31", "1.0000", "2.00"),
        ("A1", "S2", "2024-10-31", "5.0000", "5.00"),
        ("A1", "S2", "2024-12-31", "5.0000", "6.00"),
        ("A2", "S1", "2024-12-31", "3.0000", "6.00"),
    ]
    frame = spark.createDataFrame(
        [(a, s, D(d), Decimal(q), Decimal(v)) for a, s, d, q, v in rows],
        "account_id string, security_id string, position_date date, quantity decimal(18,4), market_value decimal(18,2)",
    )
    got = {
        (r["account_id"], r["security_id"], r["position_date"]): (
            r["previous_date"], r["report_rows"], r["quantity_change"], r["value_change"], r["status"]
        )
        for r in history.position_changes(frame).collect()
    }
    totals = defaultdict(lambda: [Decimal(0), Decimal(0), 0])
    for a, s, d, q, v in rows:
        t = totals[(a, s, D(d))]
        t[0] += Decimal(q)
        t[1] += Decimal(v)
        t[2] += 1
    expected = {}
    for (a, s, d), (q, v, n) in totals.items():
        earlier = sorted(k for k in totals if k[:2] == (a, s) and k[2] < d)
        if not earlier:
            expected[(a, s, d)] = (None, n, None, None, "opened")
            continue
        pq, pv, _ = totals[earlier[-1]]
        status = "unchanged" if (q, v) == (pq, pv) else "changed"
        expected[(a, s, d)] = (earlier[-1][2], n, q - pq, v - pv, status)
    assert got == expected

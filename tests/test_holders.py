"""Holder counts from merged states. All holdings are made up for the tests."""

import datetime as dt

from positra.plans import holders

HOLDINGS = "security_id string, position_date date, account_id string"


def test_counts_are_exact_or_close_and_merge_over_dates(spark, scratch):
    path = f"{scratch}/states"
    counts = {("few", 1): range(99), ("few", 2): range(50, 120), ("many", 1): range(5000), ("many", 2): range(4000, 9000), ("one", 2): [7]}
    for day in (1, 2):
        rows = [(s, dt.date(2024, 1, d), f"A{k}") for (s, d), accounts in counts.items() if d == day for k in accounts]
        facts = [spark.createDataFrame(rows, HOLDINGS), spark.createDataFrame(rows[::3], HOLDINGS)]
        holders.store_states(facts, path, f"{scratch}/holdings-{day}")
    states = holders.stored_states(spark, path)
    found = {(r["security_id"], r["position_date"].day): r["holders"] for r in holders.holders(states).collect()}
    assert found.keys() == counts.keys()
    for key, accounts in counts.items():
        assert found[key] == len(accounts) if len(accounts) < 100 else abs(found[key] - len(accounts)) <= 0.05 * len(accounts)
    both = {r["security_id"]: r["holders"] for r in holders.holders(states, by=("security_id",)).collect()}
    assert both["few"] == 120 and both["one"] == 1 and abs(both["many"] - 9000) <= 450
    assert states.filter("security_id = 'many' AND accounts IS NOT NULL").count() == 0

"""Pools against a plain search, and extracts against the standard library. All rows are made up for the tests."""

import hashlib
import hmac
import random

import pytest

from positra.operators.pools import pools
from positra.plans.extracts import EXTRACT_COLUMNS, deidentified_positions


def expected_pools(ties):
    near = {}
    for a, b in ties:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [] if start in out else [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return out


def test_pools_equal_a_plain_search(spark):
    rng = random.Random(6)
    chain = [(f"c{k:03}", f"c{k + 1:03}") for k in range(60)]
    hub = [("hub", f"h{k}") for k in range(50)]
    loose = [(f"x{rng.randrange(80)}", f"x{rng.randrange(80)}") for _ in range(50)]
    ties = chain[::-1] + hub + hub + loose + [("self", "self")]
    found = pools(spark.createDataFrame(ties, "a string, b string"), "a", "b").collect()
    assert dict(map(tuple, found)) == expected_pools(ties) and len(found) == len(expected_pools(ties))
    assert pools(spark.createDataFrame([], "a string, b string"), "a", "b").collect() == []


@pytest.fixture()
def positions(spark):
    schema = "position_id string, account_id string, security_id string, position_date string, quantity int, market_price int, market_value int, cost_basis int, unrealized_gain_loss int, currency string"
    held = spark.createDataFrame([("P1", "A1", "S1", "d1", 1, 2, 3, 4, 5, "USD"), ("P2", "A2", "S9", "d1", 1, 2, 3, 4, 5, "USD")], schema)
    return held, spark.createDataFrame([("S1", "C1", "I1", "T1")], "security_id string, cusip string, isin string, ticker string")


@pytest.mark.parametrize("secret", [b"made up", b"long" * 40])
def test_tokens_are_standard_and_figures_withheld(positions, secret):
    rows = {r["security_id"]: r for r in deidentified_positions(*positions, secret=secret).collect()}
    assert rows["S1"]["account_token"] == hmac.new(secret, b"A1", hashlib.sha256).hexdigest()
    assert tuple(rows["S1"])[1:] == ("S1", "C1", "I1", "T1", "USD", "d1", 1, None, None, None, None)
    assert len(rows) == 2 and rows["S9"]["cusip"] is None
    assert tuple(deidentified_positions(*positions, "RESTRICTED", secret).filter("security_id = 'S1'").first())[6:] == ("d1", 1, 2, 3, 5, 4)
    assert tuple(deidentified_positions(*positions, "public", secret).columns) == EXTRACT_COLUMNS


def test_a_drawn_secret_is_not_repeated(positions):
    first, second = (deidentified_positions(*positions).select("account_token").collect() for _ in range(2))
    assert not {r[0] for r in first} & {r[0] for r in second}

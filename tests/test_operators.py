"""Generic operators against brute-force results on small made-up inputs."""

import pytest
from pyspark.sql import functions as F

from builders import accounts
from positra.functions.isin import derive_isin
from positra.operators import sequence
from positra.operators.links import NoPartnerAccounts, round_robin_links
from positra.operators.sequence import sequence_numbers
from positra.plans import audits, exports


def test_sequence_numbers_are_gap_free_and_in_key_order(spark):
    keys = [(f"A{i % 7}", i % 13, i) for i in range(500)]
    df = spark.createDataFrame(keys, "a string, b int, c int").repartition(5)
    got = sequence_numbers(df, ["a", "b", "c"], "n", partitions=6).orderBy("n").collect()
    expected = sorted(keys)
    assert [r["n"] for r in got] == list(range(1, 501))
    assert [(r["a"], r["b"], r["c"]) for r in got] == expected


def test_sequence_numbers_on_empty_input(spark):
    df = spark.createDataFrame([], "a string")
    assert sequence_numbers(df, ["a"], "n").count() == 0


def test_sequence_ids_pad_and_widen(spark):
    from pyspark.sql import Row

    positions = spark.createDataFrame(
        [Row(account_id=f"ACC-{i:02d}", security_id="S", position_date=None) for i in range(12)],
        "account_id string, security_id string, position_date date",
    )
    ids = [r["seq_id"] for r in exports.sequence_position_ids(positions).orderBy("seq_id").collect()]
    assert ids[0] == "POS-0000001" and ids[-1] == "POS-0000012"
    from positra.functions.keys import padded_id

    assert spark.range(1).select(padded_id("POS-", F.lit(123456789), 7)).first()[0] == "POS-123456789"


def test_round_robin_links(spark):
    acc = accounts(
        spark,
        [("D3", "c", "p", "f", "Derivatives"), ("D1", "c", "p", "f", "Derivatives"), ("D2", "c", "p", "f", "Derivatives"),
         ("K2", "c", "p", "f", "Cash"), ("K1", "c", "p", "f", "Cash"), ("E1", "c", "p", "f", "Equities")],
    )
    links = {r["account_id"]: r["linked_account_id"] for r in round_robin_links(acc).collect()}
    assert links == {"D1": "K1", "D2": "K2", "D3": "K1"}


def test_round_robin_without_partners(spark):
    no_cash = accounts(spark, [("D1", "c", "p", "f", "Derivatives")])
    with pytest.raises(NoPartnerAccounts):
        round_robin_links(no_cash)
    none_at_all = accounts(spark, [("E1", "c", "p", "f", "Equities")])
    assert round_robin_links(none_at_all).count() == 0


def base36_digit(text):
    return sum(int(ch, 36) for ch in text.upper()) % 10


@pytest.mark.parametrize("cusip", ["Z00000005", "a1b2c3d4e", "037833100"])
def test_derive_isin_matches_brute_force(spark, cusip):
    got = spark.range(1).select(derive_isin(F.lit(cusip))).first()[0]
    assert got == f"US{cusip}{base36_digit('US' + cusip)}"


def test_derive_isin_rejects_other_characters(spark):
    assert spark.range(1).select(derive_isin(F.lit("Z0000-005"))).first()[0] is None


def test_isin_audit_lists_mismatches_and_null_cusips(spark):
    sec = spark.createDataFrame(
        [("S1", "Z00000005", "USZ000000058"), ("S2", "Z00000005", "USZ000000050"), ("S3", None, "US1")],
        "security_id string, cusip string, isin string",
    )
    assert sorted(r["security_id"] for r in audits.isin_check_audit(sec).collect()) == ["S2", "S3"]


def test_key_set_compare(spark):
    a = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "k string")
    b = spark.createDataFrame([("y",), ("z",)], "k string")
    got = {r["key_value"]: r["side"] for r in audits.key_set_compare(a, "k", b, "k").collect()}
    assert got == {"x": "a_only", "y": "both", "z": "b_only"}


def test_crosswalk_keeps_shared_values_and_skips_nulls(spark):
    acc = spark.createDataFrame(
        [("A1", "C1", "P1", None), ("A2", "C1", "P2", "F2")],
        "account_id string, custodian_account_num string, portfolio_code string, fund_code string",
    )
    sec = spark.createDataFrame([("S1", "CU", "TK", "IS")], "security_id string, cusip string, ticker string, isin string")
    rows = audits.identifier_crosswalk(acc, sec).collect()
    assert len(rows) == 8
    assert sorted(r["canonical_id"] for r in rows if r["key_value"] == "C1") == ["A1", "A2"]


def test_security_holders_exact_counts(spark):
    from positra.plans import holders

    f1 = spark.createDataFrame([("S", "2024-12-31", f"A{i}") for i in range(150)] + [("S", "2024-12-31", "A1")],
                               "security_id string, position_date string, account_id string")
    f2 = spark.createDataFrame([("S", "2024-12-31", "B1"), ("T", "2024-12-31", "A1")],
                               "security_id string, position_date string, account_id string")
    got = {r["security_id"]: r["holders"] for r in holders.holders(holders.holder_states(f1.unionByName(f2))).collect()}
    assert got == {"S": 151, "T": 1}


def test_a_hot_key_is_numbered_in_several_partitions(spark):
    rows = [("hot" if k % 3 == 0 else f"k{k}", k, {"a": k}) for k in range(3000)]
    df = spark.createDataFrame(rows, "key string, value int, other map<string,int>")
    placed = sequence._placed(df, [F.col("key")], 8).withColumn("part", F.spark_partition_id())
    assert placed.filter("key = 'hot'").select("part").distinct().count() > 1
    first, again = (
        sorted((r["seq"], r["key"], r["value"]) for r in sequence.sequence_numbers(d, ["key"], partitions=8).collect())
        for d in (df, df.orderBy(F.desc("value")))
    )
    assert [r[0] for r in first] == list(range(1, 3001)) and [r[1] for r in first] == sorted(r[0] for r in rows)
    assert first == again

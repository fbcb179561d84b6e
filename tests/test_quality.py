"""Each check passes on clean input and fails on a planted fault."""

from decimal import Decimal

from pyspark.sql import functions as F

from builders import accounts, custodian_row, load, securities
from positra.quality import checks as C
from positra.sources import feeds


def passed(df):
    return {r["check_id"]: r["passed"] for r in df.collect()}


def test_not_null_unique_accepted(spark):
    df = spark.createDataFrame([("a", "Equity"), ("b", "Cash"), ("b", None)], "k string, c string")
    assert passed(C.check_not_null(df, "t", ["k"])) == {"not_null:t.k": True}
    assert passed(C.check_not_null(df, "t", ["c"])) == {"not_null:t.c": False}
    assert passed(C.check_unique(df.filter("c is not null"), "t", "k")) == {"unique:t.k": True}
    unique = C.check_unique(df, "t", "k").first()
    assert (unique["observed"], unique["passed"]) == (1.0, False)
    assert passed(C.check_accepted_values(df, "t", {"c": C.ASSET_CLASSES})) == {"accepted:t.c": True}
    bad = df.union(spark.createDataFrame([("c", "equity")], df.schema))
    assert passed(C.check_accepted_values(bad, "t", {"c": C.ASSET_CLASSES})) == {"accepted:t.c": False}


def test_exact_domain_conditional_null_and_row_count(spark):
    df = spark.createDataFrame(
        [("TOPAZ", Decimal("1.00")), ("TOPAZ", None), ("EMERALD", Decimal("2.00")), ("RUBY", None), (None, None)],
        "source_system string, gl decimal(18,2)",
    )
    domain = C.check_exact_domain(df, "t", "source_system", C.SOURCES).first()
    assert (domain["observed"], domain["passed"]) == (0.0, True)
    # one listed value missing and one unlisted value present count as two
    short = df.filter("source_system <> 'RUBY'").union(spark.createDataFrame([("ruby", None)], df.schema))
    assert C.check_exact_domain(short, "t", "source_system", C.SOURCES).first()["observed"] == 2.0
    assert passed(C.check_conditional_null(df, "t", "source_system = 'RUBY'", "gl")) == {"conditional_null:t.gl": True}
    bad = df.union(spark.createDataFrame([("RUBY", Decimal("3.00"))], df.schema))
    assert passed(C.check_conditional_null(bad, "t", "source_system = 'RUBY'", "gl")) == {"conditional_null:t.gl": False}
    assert passed(C.check_row_count(df, "t", 5)) == {"row_count:t": True}
    assert passed(C.check_row_count(df.limit(0), "t", 5)) == {"row_count:t": False}


def test_foreign_key_counts_null_and_absent_keys(spark):
    parent = spark.createDataFrame([("A",)], "id string")
    child = spark.createDataFrame([("A",), ("B",), (None,), ("B",)], "id string")
    row = C.check_foreign_key(child, "c", "id", parent, "id").first()
    assert (row["check_id"], row["observed"], row["passed"]) == ("fk:c.id", 3.0, False)
    assert C.check_foreign_key(child.filter("id = 'A'"), "c", "id", parent, "id").first()["passed"]


def test_key_subset_counts_distinct_unknown_keys(spark):
    parent = spark.createDataFrame([("A",)], "id string")
    child = spark.createDataFrame([("A",), ("B",), ("B",), ("C",)], "id string")
    assert C.check_key_subset(child, "c", "id", parent, "id", "subset:x").first()["observed"] == 2.0


def test_row_formula_tolerance_is_inclusive(spark):
    ok = custodian_row("C1", "X", units="10.0000", price="2.0000", value="20.02")
    off = custodian_row("C1", "X", units="10.0000", price="2.0000", value="20.03")
    loads = {s.feed: load(spark, s, []) for s in feeds.FEEDS}
    loads["custodian"] = load(spark, feeds.CUSTODIAN, [ok])
    assert passed(C.check_row_formula(loads))["formula:custodian"]
    loads["custodian"] = load(spark, feeds.CUSTODIAN, [ok, off, off])
    row = [r for r in C.check_row_formula(loads).collect() if r["check_id"] == "formula:custodian"][0]
    assert (row["observed"], row["passed"]) == (2.0, False)


def silver_rows(spark, rows):
    return spark.createDataFrame(
        rows, "record_id string, source_system string, security_master_id string, asset_class string, unrealized_gl decimal(18,2)"
    )


def test_prefix_parity_and_null_rates(spark):
    clean = silver_rows(
        spark,
        [("POS-1", "TOPAZ", "S", "Equity", Decimal(1)), ("LT1", "EMERALD", "S", "Equity", Decimal(1)), ("NAV-1", "RUBY", "S", "Cash", None)],
    )
    assert all(passed(C.check_id_prefix(clean)).values())
    assert all(passed(C.check_null_parity(clean)).values())
    swapped = clean.union(silver_rows(spark, [("LOT-9", "TOPAZ", None, "Cash", Decimal(1))]))
    assert passed(C.check_id_prefix(swapped))["prefix:TOPAZ"] is False
    assert passed(C.check_null_parity(swapped))["parity:security_master_id=asset_class"] is False
    rates = passed(C.check_null_rates(clean))
    assert rates["null:RUBY.unrealized_gl"] and rates["null:TOPAZ.unrealized_gl"]
    assert rates["null:TOPAZ.security_master_id"] is False  # 0 against a 0.15 target is outside 0.05


def test_null_rate_bound_is_inclusive(spark):
    rows = [("POS-%d" % i, "TOPAZ", None if i < 1 else "S", None if i < 1 else "E", Decimal(1)) for i in range(10)]
    rate = [r for r in C.check_null_rates(silver_rows(spark, rows)).collect() if r["check_id"] == "null:TOPAZ.security_master_id"][0]
    assert rate["observed"] == 0.1 and rate["passed"]


def test_rollup_within_one_unit(spark):
    gold = spark.createDataFrame(
        [("A", "S", "2024-12-31", Decimal("10")), ("A", "T", "2024-12-31", Decimal("10")), ("B", "S", "2024-12-31", Decimal("5"))],
        "account_id string, security_id string, position_date string, quantity decimal(18,4)",
    ).withColumn("position_date", F.to_date("position_date"))
    lots = spark.createDataFrame(
        [("A", "S", "2024-12-31", Decimal("9")), ("A", "T", "2024-12-31", Decimal("8.5"))],
        "account_id string, security_id string, acquisition_date string, remaining_quantity decimal(18,4)",
    ).withColumn("acquisition_date", F.to_date("acquisition_date"))
    got = {(r["account_id"], r["security_id"]): (r["lot_quantity"], r["passed"]) for r in C.check_rollup(gold, lots).collect()}
    assert got[("A", "S")] == (Decimal("9.0000"), True)
    assert got[("A", "T")][1] is False
    assert got[("B", "S")] == (None, True)


def test_parent_coverage(spark):
    clients = spark.createDataFrame([("CLT-1",), ("CLT-2",)], "client_id string")
    acc = accounts(spark, [("D1", "c", "p", "f", "Derivatives", "CLT-1"), ("K1", "c", "p", "f", "Cash", "CLT-1")])
    links = spark.createDataFrame([("D1", "K1", "margin_offset")], "account_id string, linked_account_id string, link_type string")
    stub = spark.createDataFrame([("S1",), ("S2",)], "security_master_id string")
    silver = spark.createDataFrame([("S1",)], "security_master_id string")
    got = {r["check_id"]: r["observed"] for r in C.check_parent_coverage(clients, acc, links, stub, silver).collect()}
    assert got == {"coverage:client_accounts": 1.0, "coverage:stub_used": 1.0, "coverage:derivatives_links": 1.0}


def test_fanout_expectation_matches_silver(spark):
    from builders import stub

    from positra.plans import tiers

    st = stub(spark, [("CUS1", "I1", "T1", "S1", "Equity"), ("CUS1", "I1", "T1", "S1", "Equity")])
    loads = {s.feed: load(spark, s, []) for s in feeds.FEEDS}
    loads["custodian"] = load(spark, feeds.CUSTODIAN, [custodian_row("C1", "CUS1"), custodian_row("C1", "NOPE")])
    silver = tiers.silver_positions(loads["custodian"], loads["oms"], loads["fund"], st)
    got = passed(C.check_group_counts(silver, loads, tiers.stub_lookup(st)))
    assert got == {"group:TOPAZ": True, "group:EMERALD": True, "group:RUBY": True}
    expected = C.expected_silver_rows(loads, tiers.stub_lookup(st))["TOPAZ"].first()["n"]
    assert expected == 3 == silver.count()


def test_report_over_written_tiers_equals_report_over_rebuilt_tiers(spark):
    from collections import Counter

    from compare import data_dir
    from positra import jobs
    from positra.plans.warehouse import Warehouse
    from positra.quality.report import quality_report

    folder = data_dir("odd")
    stored = jobs.quality_report(spark, folder).collect()
    rebuilt = quality_report(Warehouse(spark, folder)).collect()
    assert Counter(tuple(r) for r in stored) == Counter(tuple(r) for r in rebuilt)
    assert len(stored) > 40

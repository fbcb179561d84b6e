"""Snapshot profiles against plain Python. All profiles and rows are made up for the tests."""

import datetime as dt

import pytest

from positra.quality import checks, drift

ROWS = "source_system string, position_date date, security_master_id string, asset_class string, unrealized_gl int"


def day(n):
    return dt.date(2024, 1, n)


def snapshot(source, n, rows, nulls=0):
    return [(source, day(n), None if k < nulls else "S", "Cash", 1) for k in range(rows)]


def expected_report(profiles):
    """Walks through each source's dates; profiles: {source: {date: measures}}."""
    dates, out = sorted({d for days in profiles.values() for d in days}), []
    for source, days in profiles.items():
        good = None
        for date in dates:
            if date < min(days):
                continue
            now = days.get(date, [0.0] * 4)
            limits = [0.05 * good[0] if good else 0, 0.05, 0.05, 0.05]
            passed = [good is None or abs(v - g) <= limit + 1e-9 for v, g, limit in zip(now, good or now, limits)]
            out += [(source, date, m, v, good and good[i], passed[i]) for i, (m, v) in enumerate(zip(drift.MEASURES, now))]
            good = now if all(passed) else good
    return sorted(out, key=str)


def test_drift_equals_a_walk_through_the_dates(spark):
    profiles = {
        "A": {day(1): [100.0, 0.1, 0, 0], day(2): [105.0, 0.15, 0, 0], day(3): [90.0, 0.15, 0, 0], day(4): [101.0, 0.2, 0, 0], day(6): [99.0, 0.3, 0, 0]},
        "B": {day(2): [0.0, 0, 0, 0], day(3): [1.0, 0, 0, 0]},
        "C": {day(5): [7.0, 1.0, 1.0, 1.0]},
    }
    rows = [(s, d, [float(v) for v in m]) for s, days in profiles.items() for d, m in days.items()]
    found = drift.drift(spark.createDataFrame(rows, drift.PROFILE)).collect()
    assert sorted(map(tuple, found), key=str) == expected_report(profiles)


def test_a_build_is_judged_by_stored_profiles(spark, scratch):
    path = f"{scratch}/profiles"

    def build(rows):
        return drift.profile_drift(spark.createDataFrame(rows, ROWS), path, fail=True)

    build(snapshot("A", 1, 100, 10))
    # A later build holds the new snapshot only. Fewer rows or more NULLs fail it, and are no expectation for the next one.
    for bad in (snapshot("A", 2, 90, 9), snapshot("A", 2, 100, 20)):
        with pytest.raises(drift.ProfileDrift, match="A "):
            build(bad)
    report = build(snapshot("A", 3, 104, 12)).filter("position_date = DATE'2024-01-03' AND measure = 'rows'").first()
    assert (report["observed"], report["expected"], report["passed"]) == (104.0, 100.0, True)


def test_checks_on_one_table_are_one_scan(spark, scratch):
    rows = [("POS-1", "TOPAZ", "A", "S", "S1", "Cash", 1), ("LT1", "RUBY", None, "S", None, "Cash", None)]
    names = "record_id string, source_system string, account_ref string, security_ref string, security_master_id string, asset_class string, unrealized_gl int"
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/silver")
    declared = [*checks.id_prefix(), *checks.null_rates(), checks.null_parity(), *checks.not_null("silver_positions", ["account_ref"])]
    report = checks.measured(spark.read.parquet(f"{scratch}/silver"), declared)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    failed = {r["check_id"]: r["observed"] for r in report.collect() if not r["passed"]}
    assert failed["prefix:RUBY"] == failed["not_null:silver_positions.account_ref"] == failed["null:RUBY.security_master_id"] == 1
    assert failed["parity:security_master_id=asset_class"] == 1 and "prefix:TOPAZ" not in failed


def test_declared_checks_share_an_aggregate(spark):
    df = spark.createDataFrame([(None, "x"), ("a", None), ("b", None)], "a string, b string")
    found = checks.measured(df, [*checks.not_null("t", ["a", "b"]), checks.row_count("t", 3)]).collect()
    assert [(r["check_id"], r["observed"], r["passed"]) for r in found] == [("not_null:t.a", 1, False), ("not_null:t.b", 2, False), ("row_count:t", 3, True)]

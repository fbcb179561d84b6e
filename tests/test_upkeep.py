"""The stored position fact against one built from all rows at once. All rows are made up for the tests."""

import datetime as dt
import glob
import random

from pyspark.sql import functions as F

from builders import accounts, custodian_row, load, securities
from positra.plans import upkeep
from positra.sources import feeds

DAYS = ["2024-10-31", "2024-11-30", "2024-12-31"]


def delivered(spark, rows):
    """rows: (account, cusip, date, value, day of January on which it landed)."""
    made = load(spark, feeds.CUSTODIAN, [custodian_row(a, c, date=d, value=f"{v}.00", gl=str(n)) for a, c, d, v, n in rows])
    # The landing day travels in the gain/loss, since the helper stamps all rows alike.
    landed = F.make_timestamp(F.lit(2025), F.lit(1), F.col("UNRLZD_GL").cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return made.withColumn("landed_at", landed)


def masters(spark):
    return accounts(spark, [("A1", "C1", "P1", "F1"), ("A2", "C2", "P2", "F2")]), securities(spark, [("S1", "U1", "I1", "T1", "Cash"), ("S2", "U2", "I2", "T2", "Cash")])


def files(root):
    return {f for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def rows_of(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_late_rows_give_the_same_fact_as_a_full_build(spark, scratch):
    rng = random.Random(4)
    rows = [(rng.choice(["C1", "C2", "C9"]), rng.choice(["U1", "U2", "U9"]), rng.choice(DAYS), rng.randint(1, 5), rng.randint(1, 28)) for _ in range(200)]
    found = upkeep.resolved_rows(delivered(spark, rows), *masters(spark))
    for first, last in [(1, 10), (10, 15), (15, 16), (16, 29)]:
        part = F.col("landed_at").between(F.lit(dt.datetime(2025, 1, first)), F.lit(dt.datetime(2025, 1, last)))
        upkeep.apply_rows(spark, scratch, found.filter(part))
    assert rows_of(upkeep.read_fact(spark, scratch)) == rows_of(upkeep.current_positions(found))


def test_only_changed_dates_are_rewritten(spark, scratch):
    master = masters(spark)
    day = dt.date.fromisoformat
    old = [("C1", "U1", d, 5, 10) for d in DAYS]
    assert upkeep.apply_rows(spark, scratch, upkeep.resolved_rows(delivered(spark, old), *master)) == [day(d) for d in DAYS]
    before = files(scratch)
    # Better, worse and equal rows, and one whose security no master knows.
    news = [("C1", "U1", DAYS[1], 7, 11), ("C1", "U1", DAYS[0], 9, 9), ("C1", "U1", DAYS[2], 5, 10), ("C1", "U9", DAYS[2], 5, 12)]
    late = upkeep.resolved_rows(delivered(spark, news), *master)
    assert upkeep.apply_rows(spark, scratch, late) == [day(DAYS[1])]
    after = files(scratch)
    assert before < after and all(f"position_date={DAYS[1]}" in f for f in after - before)
    assert upkeep.apply_rows(spark, scratch, late) == [] and files(scratch) == after


def test_report_of_a_rebuild(spark, scratch):
    rows = [("C1", "U1", DAYS[0], 5, 1), ("C1", "U1", DAYS[1], 5, 1), ("C1", "U1", DAYS[1], 6, 20), ("C1", "U1", DAYS[1], 6, 20), ("C2", "U1", DAYS[2], 3, 20)]
    given = delivered(spark, rows)
    cutoff = F.lit(dt.datetime(2025, 1, 20))
    report = upkeep.rebuild_late_snapshots(spark, scratch, given, *masters(spark), cutoff)
    found = sorted(tuple(map(str, r)) for r in report.collect())
    assert found == [(DAYS[0], "1", "1", "5.00", "5.00", "0"), (DAYS[1], "1", "1", "5.00", "6.00", "2"), (DAYS[2], "0", "1", "0.00", "3.00", "1")]

"""Stale closes, worked out by hand, and the layouts in which tables arrive."""

import datetime as dt
import os

from positra import jobs
from positra.quality.prices import stale_prices
from positra.sources.feeds import ISO_DATE_SQL, PLAIN_DECIMAL_SQL
from positra.sources.tables import TableSet

OCT, NOV, DEC = dt.date(2024, 10, 31), dt.date(2024, 11, 30), dt.date(2024, 12, 31)


def test_missing_and_unchanged_closes(spark):
    closes = spark.createDataFrame(
        [("A", OCT, 1.0), ("A", NOV, None), ("A", DEC, 1.0), ("B", OCT, 2.0), ("B", NOV, 3.0), ("B", DEC, 4.0), ("B", DEC, 4.0)],
        "security_id string, price_date date, close_price double",
    ).selectExpr("security_id", "price_date", "CAST(close_price AS decimal(18,4)) AS close_price")
    securities = spark.createDataFrame([("A",), ("C",)], "security_id string")
    rows = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in stale_prices(closes, securities).collect()}
    assert rows == {
        ("A", NOV): ("missing", None, 1, OCT),
        ("A", DEC): ("unchanged", 1, 1, OCT),
        **{("C", d): ("missing", None, None, None) for d in (OCT, NOV, DEC)},
    }
    assert stale_prices(closes.limit(0), securities).count() == 0


def test_cells_with_a_final_line_break_are_invalid(spark):
    cells = spark.createDataFrame([("12.5",), ("12.5\n",), ("2024-12-31",), ("2024-12-31\n",)], "cell string")
    found = cells.selectExpr(f"cell RLIKE '{PLAIN_DECIMAL_SQL}'", f"cell RLIKE '{ISO_DATE_SQL}'").collect()
    assert [tuple(r) for r in found] == [(True, False), (False, False), (False, True), (False, False)]


def test_streams_read_tables_that_are_folders_of_part_files(spark, scratch, data_root):
    source = os.path.join(data_root, "sf0.001")
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            os.symlink(os.path.join(source, name), os.path.join(scratch, name)) if name != "tier_answers.parquet" else (
                spark.read.parquet(os.path.join(source, name)).repartition(3).write.parquet(os.path.join(scratch, name))
            )
    assert TableSet(spark, scratch).stream_source("tier_answers") == (f"{scratch}/tier_answers.parquet", "*.parquet")
    both = [sorted(map(tuple, jobs.streaming_answer_scoring(spark, d).collect())) for d in (source, scratch)]
    assert both[0] and both[0] == both[1]

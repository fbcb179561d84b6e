"""Feeds landed as CSV and loaded from the files. All cells are made up for the tests."""

import datetime as dt

import pytest

from builders import raw_feed
from positra.sources import feeds, landing

ODD = ["plain", " spaces ", "a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "cr\rcr", "\ttab\t", "#note", "héllo 日本", "\\", "\\\"", "''", "a;b|c", "None", "0012"]
LANDED = dt.datetime(2025, 2, 3, 4, 5, 6, 789012)


def test_every_cell_comes_back_from_the_files(spark, scratch):
    rows = [[odd] * len(feeds.FUND.columns) for odd in ODD] + [[None] * 8, [""] * 8]
    raw = raw_feed(spark, feeds.FUND, rows, "fund/2024-12-31/a, b.csv", LANDED)
    assert landing.land_feed(raw, scratch, feeds.FUND) == len(rows)
    back = landing.read_landed_feed(spark, scratch, feeds.FUND).collect()
    assert sorted((r[0] or "") for r in back) == sorted([*ODD, "", ""])
    assert all(set(r[:8]) in ({r[0]}, {None, ""}) for r in back)
    assert {(r["source_file"], r["landed_at"]) for r in back} == {("fund/2024-12-31/a, b.csv", LANDED)}


def test_a_lost_row_fails_the_load(spark, scratch):
    good = ["F1", "US0000000001", "2024-12-31", "1.0000", "2.0000", "2.00", "1.00", "USD"]
    raw = raw_feed(spark, feeds.FUND, [good, good, ["bad\nrow"] * 8])
    landed = landing.land_feed(raw, scratch, feeds.FUND)
    report = landing.load_landed_feed(spark, scratch, feeds.FUND, f"{scratch}/table", landed).first()
    assert (report["rows_landed"], report["rows_loaded"], report["market_value"]) == (3, 2, 4)
    for wrong in (landed - 1, landed + 1):
        with pytest.raises(landing.RowsLost, match="fund"):
            landing.load_landed_feed(spark, scratch, feeds.FUND, f"{scratch}/table", wrong)

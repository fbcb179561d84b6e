"""Strict feed loading: validity rules, per-cell errors, CSV binding and safe reloads."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from positra.sources import feeds, gate
from positra.sources.commit import read_current
from positra.sources.csv_io import read_feed_csv

CUSTODIAN_RAW = "ACCT_NUM SEC_CUSIP AS_OF_DT UNITS MKT_PRC MKT_VAL COST_BASIS UNRLZD_GL CCY source_file landed_at".split()
LANDED = dt.datetime(2025, 1, 1, 6, 0)
GOOD = ["C100000001", "Z00000005", "2024-12-31", "10.5000", "2.0000", "21.00", "20.00", "1.00", "USD"]


def custodian(spark, rows):
    full = [tuple(r) + ("topaz/2024-12-31/f.csv", LANDED) for r in rows]
    return spark.createDataFrame(full, "ACCT_NUM string, SEC_CUSIP string, AS_OF_DT string, UNITS string, "
                                 "MKT_PRC string, MKT_VAL string, COST_BASIS string, UNRLZD_GL string, CCY string, "
                                 "source_file string, landed_at timestamp")


def with_cell(column, value):
    row = list(GOOD)
    row[CUSTODIAN_RAW.index(column)] = value
    return row


def test_valid_row_is_typed_and_text_kept_exactly(spark):
    padded = with_cell("ACCT_NUM", " C1 ")
    out = feeds.valid_rows(custodian(spark, [GOOD, padded]), feeds.CUSTODIAN).collect()
    assert len(out) == 2
    assert {r["ACCT_NUM"] for r in out} == {"C100000001", " C1 "}
    assert out[0]["AS_OF_DT"] == dt.date(2024, 12, 31)
    assert str(out[0]["UNITS"]) == "10.5000"


@pytest.mark.parametrize(
    "column,value,reason",
    [
        ("ACCT_NUM", "", "null"),
        ("ACCT_NUM", "None", "null"),
        ("UNITS", "nan", "null"),
        ("MKT_VAL", None, "null"),
        ("SEC_CUSIP", "Z000000051", "too_long"),
        ("CCY", "USDX", "too_long"),
        ("AS_OF_DT", "2024/12/31", "bad_date"),
        ("AS_OF_DT", "2024-13-01", "bad_date"),
        ("AS_OF_DT", "2024-02-30", "bad_date"),
        ("UNITS", "1,234.00", "bad_number"),
        ("UNITS", "1.2.3", "bad_number"),
        ("UNITS", "N/A", "bad_number"),
        ("UNITS", " 12.5", "bad_number"),
        ("UNITS", "+12.5", "bad_number"),
        ("UNITS", "5.", "bad_number"),
        ("UNITS", "123456789012345.0", "bad_number"),
    ],
)
def test_invalid_cell_drops_row_and_reports_reason(spark, column, value, reason):
    raw = custodian(spark, [GOOD, with_cell(column, value)])
    assert feeds.valid_rows(raw, feeds.CUSTODIAN).count() == 1
    errors = feeds.cell_errors(raw, feeds.CUSTODIAN).collect()
    assert [(e["column"], e["cell"], e["reason"]) for e in errors] == [(column, value, reason)]


def test_two_bad_cells_give_two_error_rows_and_repeats_each_report(spark):
    bad = with_cell("UNITS", "x")
    bad[CUSTODIAN_RAW.index("CCY")] = "DOLLARS"
    errors = feeds.cell_errors(custodian(spark, [bad, bad]), feeds.CUSTODIAN)
    assert errors.count() == 4
    assert sorted(r["reason"] for r in errors.collect()) == ["bad_number", "bad_number", "too_long", "too_long"]


def test_binding_is_by_position_not_header(spark):
    renamed = custodian(spark, [GOOD]).toDF(*[f"c{i}" for i in range(9)], "source_file", "landed_at")
    out = feeds.valid_rows(renamed, feeds.CUSTODIAN)
    assert out.columns[:9] == feeds.CUSTODIAN.names
    assert out.first()["SEC_CUSIP"] == "Z00000005"


def test_negative_and_integer_numbers_are_plain_decimals(spark):
    row = with_cell("UNRLZD_GL", "-12")
    out = feeds.valid_rows(custodian(spark, [row]), feeds.CUSTODIAN).first()
    assert str(out["UNRLZD_GL"]) == "-12.00"


def test_csv_quoted_comma_doubled_quote_renamed_header_and_gzip(spark, scratch):
    folder = os.path.join(scratch, "topaz", "2024-12-31")
    os.makedirs(folder)
    # Made-up feed lines for the test.
    header = "account,cusip,date,u,p,v,c,g,ccy\n"
    plain = '"C1,A",Z00000005,2024-12-31,1.0000,2.0000,2.00,1.00,1.00,USD\n'
    quoted = '"C""2",Z00000005,2024-12-31,1.0000,2.0000,2.00,1.00,1.00,USD\n'
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(header + plain)
    with gzip.open(os.path.join(folder, "b.csv.gz"), "wt") as f:
        f.write(header + quoted)
    raw = read_feed_csv(spark, os.path.join(scratch, "topaz"), feeds.CUSTODIAN)
    out = feeds.valid_rows(raw, feeds.CUSTODIAN).collect()
    assert sorted(r["ACCT_NUM"] for r in out) == ['C"2', "C1,A"]
    assert {r["source_file"].split("/")[-1] for r in out} == {"a.csv", "b.csv.gz"}


def test_short_csv_row_fails_validation(spark, scratch):
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("h1,h2,h3,h4,h5,h6,h7,h8,h9\nC1,Z00000005,2024-12-31\n")
    raw = read_feed_csv(spark, folder, feeds.CUSTODIAN)
    assert feeds.valid_rows(raw, feeds.CUSTODIAN).count() == 0
    assert {r["reason"] for r in feeds.cell_errors(raw, feeds.CUSTODIAN).collect()} == {"null"}


def test_load_replaces_table_and_reports_counts(spark, scratch):
    raw = custodian(spark, [GOOD, GOOD, with_cell("UNITS", "bad")])
    table = os.path.join(scratch, "t")
    first = feeds.load_feed(raw, feeds.CUSTODIAN, table)
    again = feeds.load_feed(raw, feeds.CUSTODIAN, table)
    assert (first.rows_loaded, first.rows_quarantined) == (2, 1)
    assert (again.rows_loaded, again.rows_quarantined) == (2, 1)
    loaded = feeds.loaded_rows(spark, table, feeds.CUSTODIAN)
    assert loaded.count() == 2  # a rerun does not duplicate rows
    assert sorted(map(str, loaded.collect())) == sorted(map(str, feeds.valid_rows(raw, feeds.CUSTODIAN).collect()))
    bad = feeds.quarantined_rows(spark, table, feeds.CUSTODIAN).first()
    assert bad["reasons"] == ["UNITS:bad_number"] and bad["UNITS"] == "bad"


def test_load_tells_every_reason_that_the_error_list_tells(spark, scratch):
    bad = ["", "x" * 10, "2024-13-01", "1.2.3", "nan", "1,000", "1e5", None, "dollars"]
    columns = feeds.CUSTODIAN.names
    rows = [with_cell(c, v) for c in columns for v in bad] + [bad]
    raw = custodian(spark, rows)
    result = feeds.load_feed(raw, feeds.CUSTODIAN, os.path.join(scratch, "t"))
    quarantined = feeds.quarantined_rows(spark, os.path.join(scratch, "t"), feeds.CUSTODIAN).collect()
    told = sorted(reason for r in quarantined for reason in r["reasons"])
    assert told == sorted(f"{r['column']}:{r['reason']}" for r in feeds.cell_errors(raw, feeds.CUSTODIAN).collect())
    assert result.rows_quarantined == len(quarantined) and result.rows_loaded == feeds.valid_rows(raw, feeds.CUSTODIAN).count()


def test_strict_gate_keeps_previous_table_on_failure(spark, scratch):
    root = os.path.join(scratch, "raw_custodian")
    gate.strict_load(spark, custodian(spark, [GOOD]), feeds.CUSTODIAN, root)
    assert read_current(spark, root).count() == 1
    with pytest.raises(gate.FeedRejected, match="custodian"):
        gate.strict_load(spark, custodian(spark, [GOOD, GOOD, with_cell("AS_OF_DT", "")]), feeds.CUSTODIAN, root)
    assert read_current(spark, root).count() == 1
    gate.strict_load(spark, custodian(spark, [GOOD, GOOD]), feeds.CUSTODIAN, root)
    assert read_current(spark, root).count() == 2


def test_gate_report(spark):
    report = gate.gate_report(custodian(spark, [GOOD, with_cell("CCY", "")]), feeds.CUSTODIAN).first()
    assert (report["rows_read"], report["rows_invalid"], report["passed"], report["rows_loaded"]) == (2, 1, False, 0)
    ok = gate.gate_report(custodian(spark, [GOOD]), feeds.CUSTODIAN).first()
    assert (ok["passed"], ok["rows_loaded"]) == (True, 1)


def test_validation_stays_in_the_jvm(spark):
    plan = feeds.valid_rows(custodian(spark, [GOOD]), feeds.CUSTODIAN)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan

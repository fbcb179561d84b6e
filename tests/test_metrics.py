"""Declared metrics served by name agree with the saved reports."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff_multisets
from positra.metrics import model, positions
from positra.plans import reports
from positra.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def gold(wh):
    return positions.gold_frames(wh.gold_positions, wh.gold_trade_lots, wh.dim_account, wh.dim_security)


def test_value_by_class_equals_asset_allocation(wh, gold):
    got = model.metric_query(
        positions.GOLD, gold, "positions",
        measures=["market_value_sum", "total_aum", "portfolio_allocation_percentage"],
        by=["asset_class"], where={"position_date": "2024-12-31"},
    )
    expected = reports.asset_allocation(wh.gold_positions, wh.dim_account, wh.dim_security)
    assert diff_multisets(got.collect(), expected.collect()) == []


def test_synonyms_and_named_filters(wh, gold):
    got = model.metric_query(
        positions.GOLD, gold, "positions", measures=["COST_BASIS"], filters=["fixed_income"],
        where={"as of date": "2024-12-31"},
    ).first()[0]
    expected = reports.sleeve_cost_basis(wh.gold_positions, wh.dim_account, wh.dim_security).first()[0]
    assert got == expected


def test_quantity_by_security_and_account_value(wh, gold):
    got = model.metric_query(
        positions.GOLD, gold, "positions", measures=["total_quantity"], by=["security_id", "security name", "ticker"],
        where={"position_date": "2024-12-31"},
    )
    expected = reports.quantity_by_security(wh.gold_positions, wh.dim_account, wh.dim_security)
    assert diff_multisets(got.collect(), expected.collect()) == []
    value = model.metric_query(positions.GOLD, gold, "positions", measures=["market_value"], filters=["focus_account"])
    assert value.first()[0] == reports.account_market_value(wh.gold_positions, wh.dim_account, wh.dim_security).first()["market_value"]


def test_prices_average_by_default(wh, gold):
    got = model.metric_query(positions.GOLD, gold, "positions", measures=["price"]).first()[0]
    assert float(got) == pytest.approx(float(wh.gold_positions.agg(F.avg("market_price")).first()[0]))


def test_only_requested_dimensions_are_joined(gold):
    def joins(df):
        return df._jdf.queryExecution().analyzed().toString().count("Join ")

    base = joins(gold["positions"])
    assert joins(model.metric_query(positions.GOLD, gold, "positions", measures=["market_value"])) == base
    by_class = model.metric_query(positions.GOLD, gold, "positions", measures=["market_value"], by=["asset_class"])
    assert joins(by_class) == base + 1


def test_mixing_grains_is_rejected(gold):
    with pytest.raises(model.MetricError, match="grain"):
        model.metric_query(positions.GOLD, gold, "positions", measures=["market_value", "lot_count"])


def test_unknown_and_ambiguous_names(gold):
    with pytest.raises(model.MetricError, match="unknown"):
        model.metric_query(positions.GOLD, gold, "positions", measures=["no_such_metric"])
    duplicated = model.SemanticModel(
        "m",
        (
            model.LogicalTable("f", fields=(model.Field("v", "v", "fact"), model.Field("k", "k"))),
            model.LogicalTable("a", fields=(model.Field("name", "name"),)),
            model.LogicalTable("b", fields=(model.Field("name", "name"),)),
        ),
        (model.Relationship("f", "a", (("k", "k"),)), model.Relationship("f", "b", (("k", "k"),))),
    )
    with pytest.raises(model.MetricError, match="ambiguous"):
        model.metric_query(duplicated, {}, "f", measures=["v"], by=["name"])


def test_naive_silver_and_bronze_models(spark, wh):
    naive = model.metric_query(
        positions.NAIVE, positions.naive_frames(wh.naive_gold_positions, wh.dim_account, wh.dim_security),
        "positions", measures=["market_value"], by=["asset_class"],
    )
    assert naive.count() >= 1
    silver = model.metric_query(positions.SILVER, {"positions": wh.silver}, "positions", measures=["row_count"], by=["source"])
    assert {r["source"] for r in silver.collect()} == {"TOPAZ", "EMERALD", "RUBY"}
    from positra.sources import feeds

    bronze = positions.bronze_model(feeds.CUSTODIAN)
    total = model.metric_query(bronze, {"custodian": wh.custodian_load}, "custodian", measures=["MKT_VAL"]).first()[0]
    assert total == wh.custodian_load.agg(F.sum("MKT_VAL")).first()[0]
    with pytest.raises(model.MetricError):
        model.metric_query(bronze, {"custodian": wh.custodian_load}, "custodian", measures=["asset_class"])


def test_a_related_column_is_not_taken_from_the_fact(spark):
    facts = spark.createDataFrame([("S1", "USD", 5), ("S2", "USD", 7)], "security_id string, currency string, market_value int")
    securities = spark.createDataFrame([("S1", "EUR"), ("S2", "USD")], "security_id string, currency string")
    frames = {"positions": facts, "securities": securities}
    got = model.metric_query(
        positions.GOLD, frames, "positions", measures=["market_value"], by=["security currency", "position_currency"]
    )
    assert sorted(tuple(r) for r in got.collect()) == [("EUR", "USD", 5), ("USD", "USD", 7)]


def test_totals_come_from_the_groups(spark, scratch):
    rows = [("a", 1.0), ("a", 2.0), ("b", 6.0), (None, None), (None, 3.0)]
    spark.createDataFrame(rows, "kind string, price double").write.parquet(f"{scratch}/prices")
    mean = {"total": model.State("SUM(price)"), "n": model.State("COUNT(price)")}
    table = model.LogicalTable(
        "prices",
        fields=(model.Field("kind", "kind"),),
        metrics=(
            model.Metric("mean_price", "{total} / {n}", states=mean),
            model.Metric("mean_of_all", "{total} / {n}", states=mean, grand_total=True),
            model.Metric("highest", "{top}", states={"top": model.State("MAX(price)", "MAX")}, grand_total=True),
            model.Metric("rows", "COUNT(*)"),
            model.Metric("rows_of_all", "COUNT(*)", grand_total=True),
        ),
    )
    made = model.SemanticModel("m", (table,))

    def ask(*measures):
        return model.metric_query(made, {"prices": spark.read.parquet(f"{scratch}/prices")}, "prices", list(measures), by=["kind"])

    found = sorted(map(tuple, ask("mean_price", "mean_of_all", "highest", "rows", "rows_of_all").collect()), key=str)
    assert found == [("a", 1.5, 3.0, 6.0, 2, 5), ("b", 6.0, 3.0, 6.0, 1, 5), (None, 3.0, 3.0, 6.0, 2, 5)]
    once = ask("mean_price", "mean_of_all", "rows")
    once.collect()
    # The total reads what the groups were made from, not the files.
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    assert "ReusedExchange" in once._jdf.queryExecution().explainString(mode)

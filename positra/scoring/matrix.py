"""Answering every benchmark question on every tier.

Each tier is exposed as one view with the same column names -- account_id,
security_id, position_date, quantity, market_value, cost_basis,
unrealized_gain_loss, asset_class -- taken from whatever that tier holds. The
same SQL per question then runs on every tier, so each tier's defects (raw
keys in bronze, unmastered rows in silver, fund-only rows in naive gold) show
up as wrong answers rather than as different queries.

Results are kept in a long form: one header row per (tier, question) with the
SQL, the error and the row count, plus one row per answer row with its cells.
Nothing is collected, so even a listing answer of millions of rows stays
distributed; ``pack_answers`` nests small answer sets into the stored form.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from pyspark.errors import PySparkException

from positra.functions.cells import parse_number_text
from positra.plans.warehouse import Warehouse
from positra.scoring.answers import answer_value, score_columns

SNAPSHOT = "2024-12-31"
FOCUS_ACCOUNT = "ACC-0000007"

# SQL per question over a tier view named {t}.
QUESTION_SQL = {
    "Q01": "SELECT SUM(market_value) AS total FROM {t} WHERE position_date = DATE'{d}' AND account_id = '{a}'",
    "Q02": (
        "SELECT qty FROM (SELECT security_id, COUNT(DISTINCT account_id) AS holders, SUM(quantity) AS qty "
        "FROM {t} WHERE position_date = DATE'{d}' GROUP BY security_id) ORDER BY holders DESC, security_id ASC LIMIT 1"
    ),
    "Q03": "SELECT SUM(market_value) AS total FROM {t} WHERE position_date = DATE'{d}'",
    "Q04": "SELECT SUM(unrealized_gain_loss) AS total FROM {t} WHERE position_date = DATE'{d}' AND unrealized_gain_loss < -10000",
    "Q05": "SELECT SUM(quantity) AS total FROM {t} WHERE position_date = DATE'{d}' AND asset_class = 'Fixed Income'",
    "Q06": "SELECT COUNT(*) AS positions FROM {t} WHERE position_date = DATE'{d}'",
    "Q07": "SELECT SUM(market_value) AS total FROM {t} WHERE position_date = DATE'{d}' AND asset_class = 'Fixed Income'",
    "Q08": "SELECT SUM(unrealized_gain_loss) AS total FROM {t} WHERE position_date = DATE'{d}' AND asset_class = 'Equity'",
    "Q09": (
        "SELECT try_divide(100 * SUM(CASE WHEN asset_class = 'Fixed Income' THEN market_value ELSE 0 END), "
        "SUM(market_value)) AS pct FROM {t} WHERE position_date = DATE'{d}'"
    ),
    "Q10": "SELECT COUNT(*) AS positions FROM {t} WHERE position_date = DATE'{d}' AND unrealized_gain_loss < -10000",
    "Q11": "SELECT SUM(cost_basis) AS total FROM {t} WHERE position_date = DATE'{d}' AND asset_class = 'Fixed Income'",
    "Q12": (
        "SELECT account_id, security_id, market_value FROM {t} WHERE position_date = DATE'{d}' "
        "AND account_id = '{a}' ORDER BY security_id"
    ),
}

TIER_VIEW_COLUMNS = (
    "account_id",
    "security_id",
    "position_date",
    "quantity",
    "market_value",
    "cost_basis",
    "unrealized_gain_loss",
    "asset_class",
)

CELL = StructType([StructField("name", StringType()), StructField("value", StringType())])
ANSWER_SCHEMA = "tier string, question_id string, row_order long, cells array<struct<name:string,value:string>>"
ANSWERS_AT_ONCE = 4


def tier_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Every tier under the common question-view columns."""
    bronze = reduce(
        DataFrame.unionByName,
        [
            wh.custodian_load.select(
                F.col("ACCT_NUM").alias("account_id"), F.col("SEC_CUSIP").alias("security_id"),
                F.col("AS_OF_DT").alias("position_date"), F.col("UNITS").alias("quantity"),
                F.col("MKT_VAL").alias("market_value"), F.col("COST_BASIS").alias("cost_basis"),
                F.col("UNRLZD_GL").alias("unrealized_gain_loss"), F.lit(None).cast("string").alias("asset_class"),
            ),
            wh.oms_load.select(
                F.col("PORTFOLIO_ID").alias("account_id"), F.col("SECURITY_TICKER").alias("security_id"),
                F.col("POSITION_DATE").alias("position_date"), F.col("QUANTITY").alias("quantity"),
                F.col("MARKET_VALUE").alias("market_value"), F.col("LOT_COST_BASIS").alias("cost_basis"),
                F.col("UNREALIZED_PNL").alias("unrealized_gain_loss"), F.lit(None).cast("string").alias("asset_class"),
            ),
            wh.fund_load.select(
                F.col("FUND_CODE").alias("account_id"), F.col("ISIN_IDENTIFIER").alias("security_id"),
                F.col("NAV_DATE").alias("position_date"), F.col("SHARES_HELD").alias("quantity"),
                F.col("TOTAL_NAV_VALUE").alias("market_value"), F.col("BOOK_COST").alias("cost_basis"),
                F.lit(None).cast("decimal(18,2)").alias("unrealized_gain_loss"), F.lit(None).cast("string").alias("asset_class"),
            ),
        ],
    )
    silver = wh.silver.select(
        F.col("account_ref").alias("account_id"), F.col("security_master_id").alias("security_id"), "position_date",
        "quantity", "market_value", "cost_basis", F.col("unrealized_gl").alias("unrealized_gain_loss"), "asset_class",
    )
    naive = wh.naive_gold_positions.select(
        "account_id", F.col("security_master_id").alias("security_id"), "position_date",
        F.col("total_quantity").alias("quantity"), F.col("total_market_value").alias("market_value"),
        F.col("total_cost_basis").alias("cost_basis"), F.col("total_unrealized_gl").alias("unrealized_gain_loss"),
        "asset_class",
    )
    gold = wh.gold_positions.join(wh.dim_security.select("security_id", "asset_class"), "security_id").select(
        *TIER_VIEW_COLUMNS
    )
    return {"bronze": bronze, "silver": silver, "gold_naive": naive, "gold": gold}


def question_sql(
    question_id: str, view: str, snapshot: str = SNAPSHOT, account: str = FOCUS_ACCOUNT,
    statements: dict[str, str] = QUESTION_SQL,
) -> str:
    return statements[question_id].format(t=view, d=snapshot, a=account)


INDEX_SCHEMA = StructType(
    [
        StructField("tier", StringType()),
        StructField("question_id", StringType()),
        StructField("sql_text", StringType()),
        StructField("error", StringType()),
    ]
)


def _store_answer(spark: SparkSession, tier: str, qid: str, sql: str | None, path: str) -> str | None:
    """Runs one question on one tier and writes its answer rows to ``path``. Returns the full
    error if it has no statement, or if that can't be planned or fails while it runs."""
    if sql is None:
        return f"no statement answers question {qid}"
    try:
        result = spark.sql(sql)
        cells = [F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("string").alias("value")) for c in result.columns]
        result.select(
            F.lit(tier).alias("tier"),
            F.lit(qid).alias("question_id"),
            F.monotonically_increasing_id().alias("row_order"),
            F.array(*cells).alias("cells"),
        ).write.parquet(path)
    except (PySparkException, Py4JJavaError) as exc:
        return str(exc)
    return None


def answer_matrix(
    wh: Warehouse,
    out_root: str,
    tiers: list[str] | None = None,
    question_ids: list[str] | None = None,
    statements: dict[str, str] = QUESTION_SQL,
) -> DataFrame:
    """Header and answer rows for every chosen tier and question, by default all of the
    questions table. The loop runs over that short list on the driver; every answer is a
    distributed query of its own, so one that fails costs no other.

    Each tier view is written under ``out_root`` once (partitioned by date) and the questions
    read the stored view, instead of each re-deriving the tier. The answers are written there too."""
    spark, root = wh.spark, out_root.rstrip("/")
    views = tier_views(wh)
    if question_ids is None:
        question_ids = [r[0] for r in wh.questions.select("question_id").distinct().orderBy("question_id").collect()]
    asked_of = []
    for tier in tiers or list(views):
        path = f"{root}/views/{tier}"
        views[tier].write.partitionBy("position_date").parquet(path)
        view = f"tier_{tier}_positions"
        spark.read.schema(views[tier].schema).parquet(path).select(*TIER_VIEW_COLUMNS).createOrReplaceTempView(view)
        for qid in question_ids:
            sql = question_sql(qid, view, statements=statements) if qid in statements else None
            asked_of.append((tier, qid, sql, f"{root}/answers/{tier}-{len(asked_of)}"))
    with ThreadPoolExecutor(ANSWERS_AT_ONCE) as pool:
        errors = list(pool.map(lambda asked: _store_answer(spark, *asked), asked_of))
    index = [(tier, qid, sql, error) for (tier, qid, sql, _), error in zip(asked_of, errors)]
    paths = [path for (*_, path), error in zip(asked_of, errors) if error is None]
    answered = spark.read.schema(ANSWER_SCHEMA).parquet(*paths) if paths else None
    # The index is one row per (tier, question) asked: metadata, not data.
    asked = spark.createDataFrame(index, INDEX_SCHEMA)
    if answered is None:
        counts = asked.select("tier", "question_id", F.lit(None).cast("long").alias("n")).limit(0)
    else:
        counts = answered.groupBy("tier", "question_id").agg(F.count(F.lit(1)).alias("n"))
    headers = asked.join(counts, ["tier", "question_id"], "left").select(
        "tier", "question_id", "sql_text", "error",
        F.when(F.col("error").isNull(), F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("row_count"),
        F.lit(None).cast("long").alias("row_order"),
        F.lit(None).cast(ArrayType(CELL)).alias("cells"),
    )
    if answered is None:
        return headers
    body = answered.select(
        "tier", "question_id",
        F.lit(None).cast("string").alias("sql_text"), F.lit(None).cast("string").alias("error"),
        F.lit(None).cast("long").alias("row_count"), "row_order", "cells",
    )
    return headers.unionByName(body)


def score_matrix(matrix: DataFrame, questions: DataFrame, truth: DataFrame) -> DataFrame:
    """Score the long-form answers with the stored-answer rules: one row per (tier, question)
    with status, value, ground truth and variance. The first answer row is found with a
    min over row_order, not by collecting the answer."""
    headers = matrix.filter(F.col("row_order").isNull()).select("tier", "question_id", "sql_text", "error", "row_count")
    first = (
        matrix.filter(F.col("row_order").isNotNull())
        .groupBy("tier", "question_id")
        .agg(F.min_by("cells", "row_order").alias("first_cells"))
    )
    joined = (
        headers.join(first, ["tier", "question_id"], "left")
        .join(questions.select("question_id", "result_type"), "question_id", "left")
        .join(truth.select("question_id", "ground_truth"), "question_id", "left")
    )
    first_number = F.get(F.array_compact(F.transform("first_cells", lambda c: parse_number_text(c["value"]))), 0)
    value = F.when(F.col("result_type") == "row_count", F.col("row_count").cast("double")).otherwise(first_number)
    # A stand-in for the answer rows: NULL on error, empty when the query returned nothing, else one element.
    rows = F.when(F.col("error").isNull(), F.array_repeat(F.lit(1), F.least(F.coalesce(F.col("row_count"), F.lit(0)), F.lit(1)).cast("int")))
    status, graded, variance = score_columns(value, F.col("ground_truth"), F.col("result_type"), F.col("error"), rows)
    return joined.select(
        "tier", "question_id", status.alias("status"), graded.alias("value"), "ground_truth", variance.alias("variance")
    )


def pack_answers(matrix: DataFrame) -> DataFrame:
    """Nest answer rows into the stored form (sql_text, answer_rows, error) per tier and
    question. Collects each answer set into one array, so use it for bounded answers."""
    headers = matrix.filter(F.col("row_order").isNull()).select("tier", "question_id", "sql_text", "error", "row_count")
    rows = (
        matrix.filter(F.col("row_order").isNotNull())
        .groupBy("tier", "question_id")
        .agg(F.sort_array(F.collect_list(F.struct("row_order", "cells"))).alias("_rows"))
        .select("tier", "question_id", F.transform("_rows", lambda r: r["cells"]).alias("answer_rows"))
    )
    packed = headers.join(rows, ["tier", "question_id"], "left")
    empty = F.when(F.col("error").isNull(), F.coalesce(F.col("answer_rows"), F.array().cast(ArrayType(ArrayType(CELL)))))
    return packed.select("tier", "question_id", "sql_text", empty.alias("answer_rows"), "error")


def benchmark_run(matrix: DataFrame, questions: DataFrame, truth: DataFrame, run_id: str) -> DataFrame:
    """The answers of one run in the stored form, scored: one row per tier and question."""
    asked = questions.dropDuplicates(["question_id"]).select(
        "question_id", F.col("question_text").alias("question"), F.col("defect_codes").alias("ambiguity_codes"), "result_type"
    )
    known = truth.dropDuplicates(["question_id"]).select("question_id", "ground_truth")
    joined = pack_answers(matrix).join(asked, "question_id").join(known, "question_id", "left")
    rows = F.col("answer_rows")
    value = F.when(rows.isNotNull(), answer_value(rows, F.col("result_type")))
    status, graded, variance = score_columns(value, F.col("ground_truth"), F.col("result_type"), F.col("error"), rows)
    return joined.select(
        F.lit(run_id).alias("run_id"), "tier", "question_id", "question", "ambiguity_codes", "result_type", "ground_truth",
        F.col("sql_text").alias("sql"), rows.alias("rows"), "error",
        status.alias("status"), variance.alias("variance"), graded.alias("value"),
    )

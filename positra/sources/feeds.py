"""Strict, typed loading of the three raw position feeds.

Feed cells arrive as text exactly as delivered. Columns bind **by position** to
the warehouse names, because the headers differ between deliveries. A row is
valid when, after the exact missing-value tokens are read as NULL, every feed
column is present, every date is an ISO calendar date, every number is a plain
decimal that fits its type and every text fits its width. Text is kept exactly.

Validation is one projection per row (no shuffle); the valid rows, the
per-cell error list and the all-or-nothing gate are all derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from positra.functions.cells import NULL_TOKENS

LINEAGE_COLUMNS = ("source_file", "landed_at")


@dataclass(frozen=True)
class FeedColumn:
    """One feed column: its warehouse name and its type ('text', 'date' or 'decimal')."""

    name: str
    kind: str
    width: int | None = None
    precision: int | None = None
    scale: int | None = None

    @property
    def spark_type(self) -> str:
        if self.kind == "text":
            return "string"
        if self.kind == "date":
            return "date"
        return f"decimal({self.precision},{self.scale})"


def text(name: str, width: int) -> FeedColumn:
    return FeedColumn(name, "text", width=width)


def date(name: str) -> FeedColumn:
    return FeedColumn(name, "date")


def quantity(name: str) -> FeedColumn:
    return FeedColumn(name, "decimal", precision=18, scale=4)


def money(name: str) -> FeedColumn:
    return FeedColumn(name, "decimal", precision=18, scale=2)


@dataclass(frozen=True)
class FeedSpec:
    """A feed's contract: its short name, raw table and columns in delivery order."""

    feed: str
    table: str
    columns: tuple[FeedColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


CUSTODIAN = FeedSpec(
    "custodian",
    "custodian_positions",
    (
        text("ACCT_NUM", 20),
        text("SEC_CUSIP", 9),
        date("AS_OF_DT"),
        quantity("UNITS"),
        quantity("MKT_PRC"),
        money("MKT_VAL"),
        money("COST_BASIS"),
        money("UNRLZD_GL"),
        text("CCY", 3),
    ),
)

OMS = FeedSpec(
    "oms",
    "oms_lots",
    (
        text("LOT_ID", 20),
        text("PORTFOLIO_ID", 20),
        text("SECURITY_TICKER", 10),
        date("POSITION_DATE"),
        quantity("QUANTITY"),
        quantity("UNIT_PRICE"),
        money("MARKET_VALUE"),
        money("LOT_COST_BASIS"),
        money("UNREALIZED_PNL"),
        text("CCY", 3),
    ),
)

FUND = FeedSpec(
    "fund",
    "fund_positions",
    (
        text("FUND_CODE", 20),
        text("ISIN_IDENTIFIER", 12),
        date("NAV_DATE"),
        quantity("SHARES_HELD"),
        quantity("NAV_PER_SHARE"),
        money("TOTAL_NAV_VALUE"),
        money("BOOK_COST"),
        text("CURRENCY_CODE", 3),
    ),
)

FEEDS = (CUSTODIAN, OMS, FUND)


def feed_spec(feed: str) -> FeedSpec:
    for spec in FEEDS:
        if spec.feed == feed:
            return spec
    raise KeyError(f"unknown feed {feed!r}")


# Validation rules as Spark SQL expressions over a normalised cell ``{n}``. Building
# them as text keeps DataFrame construction to a few calls per feed, whatever its width.
NULL_TOKEN_SQL = ", ".join(f"'{t}'" for t in NULL_TOKENS)
# They end in "no further character" because $ would also match before a final line break.
PLAIN_DECIMAL_SQL = "(?s)^-?[0-9]+([.][0-9]+)?(?!.)"
ISO_DATE_SQL = "(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(?!.)"


def _typed_sql(n: str, col: FeedColumn) -> str:
    if col.kind == "text":
        return n
    if col.kind == "date":
        return f"CASE WHEN {n} RLIKE '{ISO_DATE_SQL}' THEN try_to_date({n}, 'yyyy-MM-dd') END"
    return f"CASE WHEN {n} RLIKE '{PLAIN_DECIMAL_SQL}' THEN try_cast({n} AS DECIMAL({col.precision},{col.scale})) END"


def _reason_sql(n: str, t: str, col: FeedColumn) -> str:
    """Why a cell is invalid ('null', 'too_long', 'bad_date', 'bad_number'), or NULL."""
    if col.kind == "text":
        bad = f"WHEN length({n}) > {col.width} THEN 'too_long'"
    elif col.kind == "date":
        bad = f"WHEN {t} IS NULL THEN 'bad_date'"
    else:
        bad = f"WHEN {t} IS NULL THEN 'bad_number'"
    return f"CASE WHEN {n} IS NULL THEN 'null' {bad} END"


def bind_by_position(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rename the first len(spec.columns) raw columns to the warehouse names, by position,
    keeping the lineage columns; the raw headers are ignored."""
    raw_names = raw.columns
    feed_cols = [F.col(f"`{raw_names[i]}`").alias(c.name) for i, c in enumerate(spec.columns)]
    lineage = [F.col(c) for c in LINEAGE_COLUMNS if c in raw_names]
    return raw.select(*feed_cols, *lineage)


def _reason_name(i: int) -> str:
    return f"_reason_{i}"


def validate(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every raw row with its typed feed columns, lineage, the raw cell texts as stored
    (``_cell_<i>``), one failure-reason column per feed column (``_reason_<i>``, NULL when
    the cell is valid) and a validity flag (``_valid``).

    Validity is a plain AND of the reason columns, so the whole check compiles into one
    generated projection and filter, with no arrays or lambdas on the valid-row path."""
    raw_names = raw.columns
    lineage = [c for c in LINEAGE_COLUMNS if c in raw_names]
    k = range(len(spec.columns))
    cells = raw.selectExpr(
        *[f"`{raw_names[i]}` AS _cell_{i}" for i in k],
        *[f"CASE WHEN `{raw_names[i]}` IN ({NULL_TOKEN_SQL}) THEN NULL ELSE `{raw_names[i]}` END AS _n{i}" for i in k],
        *lineage,
    )
    typed = cells.selectExpr("*", *[f"{_typed_sql(f'_n{i}', c)} AS _t{i}" for i, c in enumerate(spec.columns)])
    reasons = typed.selectExpr(
        "*", *[f"{_reason_sql(f'_n{i}', f'_t{i}', c)} AS {_reason_name(i)}" for i, c in enumerate(spec.columns)]
    )
    valid = " AND ".join(f"{_reason_name(i)} IS NULL" for i in k)
    return reasons.selectExpr(
        *[f"CAST(_t{i} AS {c.spark_type}) AS `{c.name}`" for i, c in enumerate(spec.columns)],
        *lineage,
        *[f"_cell_{i}" for i in k],
        *[_reason_name(i) for i in k],
        f"{valid} AS _valid",
    )


def _valid_cell_sql(c: str, col: FeedColumn) -> str:
    """TRUE exactly when raw cell ``c`` has no failure reason (never NULL)."""
    if col.kind == "text":
        return f"({c} IS NOT NULL AND {c} NOT IN ({NULL_TOKEN_SQL}) AND length({c}) <= {col.width})"
    if col.kind == "date":
        return f"coalesce({c} RLIKE '{ISO_DATE_SQL}' AND try_to_date({c}, 'yyyy-MM-dd') IS NOT NULL, false)"
    return (
        f"coalesce({c} RLIKE '{PLAIN_DECIMAL_SQL}' "
        f"AND try_cast({c} AS DECIMAL({col.precision},{col.scale})) IS NOT NULL, false)"
    )


def valid_row_sql(raw: DataFrame, spec: FeedSpec) -> str:
    """SQL that is TRUE exactly when every feed cell of a raw row is valid (never NULL)."""
    raw_names = raw.columns
    return " AND ".join(_valid_cell_sql(f"`{raw_names[i]}`", c) for i, c in enumerate(spec.columns))


def rejected_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """The raw rows with at least one invalid cell, found with the flat test alone, so
    failure reasons are worked out only for these (usually few) rows."""
    return raw.filter(f"NOT ({valid_row_sql(raw, spec)})")


def _checked_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """The raw rows whose every feed cell is valid.

    The same rule as ``validate``, written as one flat conjunction over the raw cells.
    Catalyst pushes a filter below the projections it reads from and inlines their
    expressions, so filtering on ``validate``'s flag would evaluate the nested
    reason expressions a second time in one oversized generated method; this filter
    runs each cell test once, straight after the scan."""
    return raw.filter(valid_row_sql(raw, spec))


def valid_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """The typed raw table: one row per valid input row (repeats kept), feed columns
    under their warehouse names followed by the lineage columns."""
    raw_names = raw.columns
    lineage = [c for c in LINEAGE_COLUMNS if c in raw_names]
    typed = {"text": "{c}", "date": "try_to_date({c}, 'yyyy-MM-dd')"}
    return _checked_rows(raw, spec).selectExpr(
        *[
            f"CAST({typed.get(c.kind, 'try_cast({c} AS ' + c.spark_type + ')').format(c=f'`{raw_names[i]}`')}"
            f" AS {c.spark_type}) AS `{c.name}`"
            for i, c in enumerate(spec.columns)
        ],
        *lineage,
    )


def valid_cell_texts(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Valid rows with their feed cells as the exact delivered texts (no typing), under
    the warehouse names, plus lineage."""
    raw_names = raw.columns
    lineage = [c for c in LINEAGE_COLUMNS if c in raw_names]
    return _checked_rows(raw, spec).select(
        *[F.col(f"`{raw_names[i]}`").alias(c.name) for i, c in enumerate(spec.columns)], *lineage
    )


def cell_errors(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per invalid cell: feed, source_file, column (the feed's own column name),
    cell text as stored and reason. A row with two bad cells gives two rows."""
    raw_names = raw.columns
    checked = validate(rejected_rows(raw, spec), spec)
    entries = F.array(
        *[
            F.struct(
                F.lit(raw_names[i]).alias("column"),
                F.col(f"_cell_{i}").alias("cell"),
                F.col(_reason_name(i)).alias("reason"),
            )
            for i, _ in enumerate(spec.columns)
        ]
    )
    return (
        checked.filter(~F.col("_valid"))
        .select(F.col("source_file"), F.explode(F.filter(entries, lambda e: e["reason"].isNotNull())).alias("e"))
        .select(
            F.lit(spec.feed).alias("feed"),
            "source_file",
            F.col("e.column").alias("column"),
            F.col("e.cell").alias("cell"),
            F.col("e.reason").alias("reason"),
        )
    )


def quarantined(checked: DataFrame, spec: FeedSpec, raw_names: list[str]) -> DataFrame:
    """Invalid rows of an already validated frame (``validate``'s output) with their delivered cells,
    lineage and the list of failure reasons."""
    reasons = F.filter(
        F.array(
            *[
                F.when(
                    F.col(_reason_name(i)).isNotNull(),
                    F.concat_ws(":", F.lit(raw_names[i]), F.col(_reason_name(i))),
                )
                for i, _ in enumerate(spec.columns)
            ]
        ),
        lambda r: r.isNotNull(),
    )
    return checked.filter(~F.col("_valid")).select(
        F.lit(spec.feed).alias("feed"),
        *[F.col(f"_cell_{i}").alias(raw_names[i]) for i, _ in enumerate(spec.columns)],
        "source_file",
        "landed_at",
        reasons.alias("reasons"),
    )


def accepted(checked: DataFrame, spec: FeedSpec) -> DataFrame:
    """``valid_rows`` from an already validated frame (``validate``'s output). Meant for
    a persisted frame, where the flag is read back rather than recomputed."""
    lineage = [c for c in LINEAGE_COLUMNS if c in checked.columns]
    return checked.filter(F.col("_valid")).select(*spec.names, *lineage)


@dataclass(frozen=True)
class LoadResult:
    feed: str
    table_path: str
    rows_loaded: int
    rows_quarantined: int


LOADED, REJECTED = "loaded", "rejected"


def routed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every raw row with its ``status``: a loaded one has its typed columns, a rejected one its delivered ``cells`` and
    the ``reasons`` as ``column:reason``, which are worked out for rejected rows only."""
    names = raw.columns
    cells = [f"`{names[i]}`" for i in range(len(spec.columns))]
    checked = raw.selectExpr("*", f"{valid_row_sql(raw, spec)} AS _ok")
    reasons = []
    for name, cell, column in zip(names, cells, spec.columns):
        known = f"(CASE WHEN {cell} NOT IN ({NULL_TOKEN_SQL}) THEN {cell} END)"
        reasons.append(f"concat('{name}:', {_reason_sql(known, _typed_sql(known, column), column)})")
    return checked.selectExpr(
        *[f"CAST(CASE WHEN _ok THEN {_typed_sql(cell, c)} END AS {c.spark_type}) AS `{c.name}`" for cell, c in zip(cells, spec.columns)],
        *[c for c in LINEAGE_COLUMNS if c in names],
        f"CASE WHEN NOT _ok THEN array({', '.join(cells)}) END AS cells",
        f"CASE WHEN NOT _ok THEN array_compact(array({', '.join(reasons)})) END AS reasons",
        f"CASE WHEN _ok THEN '{LOADED}' ELSE '{REJECTED}' END AS status",
    )


def load_feed(raw: DataFrame, spec: FeedSpec, path: str) -> LoadResult:
    """Replace the raw table at ``path`` with the rows of ``raw``, valid and invalid ones in folders of their own, and report
    both counts. One pass over the feed does all of it."""
    seen = Observation(f"loaded_{spec.feed}")
    counts = [F.count_if(F.col("status") == s).alias(s) for s in (LOADED, REJECTED)]
    routed(raw, spec).observe(seen, *counts).write.mode("overwrite").partitionBy("status").parquet(path)
    return LoadResult(spec.feed, path, seen.get[LOADED], seen.get[REJECTED])


def stored_feed(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """Everything that :func:`load_feed` wrote to ``path``."""
    typed = ", ".join(f"`{c.name}` {c.spark_type}" for c in spec.columns)
    schema = f"{typed}, source_file string, landed_at timestamp, cells array<string>, reasons array<string>, status string"
    return spark.read.schema(schema).parquet(path)


def loaded_rows(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """The valid rows at ``path``, typed. Only their files are read."""
    return stored_feed(spark, path, spec).filter(F.col("status") == LOADED).select(*spec.names, *LINEAGE_COLUMNS)


def quarantined_rows(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """The rejected rows at ``path`` with their cells as delivered and the reasons."""
    rows = stored_feed(spark, path, spec).filter(F.col("status") == REJECTED)
    cells = [F.get("cells", F.lit(i)).alias(name) for i, name in enumerate(spec.names)]
    return rows.select(F.lit(spec.feed).alias("feed"), *cells, *LINEAGE_COLUMNS, "reasons")

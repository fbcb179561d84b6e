"""Scoring stored tier answers against ground truth.

The answers table can be of any size: scoring is a join of answers to the
(tiny) truth and question tables followed by one projection, and the summaries
are grouped counts. Status is decided in this order:

1. a non-empty error gives ERROR;
2. NULL or empty answer rows give NO_DATA;
3. no numeric value gives ERROR;
4. otherwise the value is compared with the truth: CORRECT or WRONG.

For ``row_count`` questions the value is the number of rows; otherwise it is
the first cell of the first row whose text, with ',', '$' and '%' removed and
outer white space trimmed, is a decimal or exponent number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from positra.functions.cells import parse_number_text
from positra.operators.previous import with_previous

TIERS = ("bronze", "silver", "gold_naive", "gold")
STATUSES = ("CORRECT", "WRONG", "ERROR", "NO_DATA")

# Tolerances of the scorer.
SCALAR_RELATIVE_TOLERANCE = 0.0001
PERCENT_POINT_TOLERANCE = 0.1


def first_number(rows: Column) -> Column:
    """The first parseable cell of the first answer row, as a double (NULL if none)."""
    first_row = F.get(rows, 0)
    numbers = F.transform(first_row, lambda cell: parse_number_text(cell["value"]))
    return F.get(F.array_compact(numbers), 0)


def answer_value(rows: Column, result_type: Column) -> Column:
    """The number the scorer reads from an answer."""
    return F.when(result_type == "row_count", F.size(rows).cast("double")).when(
        rows.isNotNull(), first_number(rows)
    )


def extract_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """answer_id and the value read from each stored answer."""
    typed = answers.join(questions.select("question_id", "result_type"), "question_id", "left")
    value = F.when(F.col("answer_rows").isNotNull(), answer_value(F.col("answer_rows"), F.col("result_type")))
    return typed.select("answer_id", value.alias("value"))


def score_columns(value: Column, truth: Column, result_type: Column, error: Column, rows: Column):
    has_error = error.isNotNull() & (F.length(error) > 0)
    no_data = rows.isNull() | (F.size(rows) == 0)
    pct_value = F.when((truth > 1) & (value < 1), value * F.lit(100.0)).otherwise(value)
    scalar_ok = F.when(truth == 0, value == 0).otherwise(
        F.abs(value - truth) <= F.lit(SCALAR_RELATIVE_TOLERANCE) * F.abs(truth)
    )
    scalar_var = F.when(truth == 0, F.when(value == 0, F.lit(0.0))).otherwise(
        F.round((value - truth) / F.abs(truth) * F.lit(100.0), 4)
    )
    is_pct = result_type == "percentage"
    is_count = result_type == "row_count"
    compared = F.when(is_pct, pct_value).otherwise(value)
    ok = (
        F.when(is_pct, F.abs(pct_value - truth) <= F.lit(PERCENT_POINT_TOLERANCE))
        .when(is_count, value == truth)
        .otherwise(scalar_ok)
    )
    variance = F.when(is_pct | is_count, compared - truth).otherwise(scalar_var)
    status = (
        F.when(has_error, F.lit("ERROR"))
        .when(no_data, F.lit("NO_DATA"))
        .when(value.isNull(), F.lit("ERROR"))
        .when(F.coalesce(ok, F.lit(False)), F.lit("CORRECT"))
        .otherwise(F.lit("WRONG"))
    )
    graded = status.isin("CORRECT", "WRONG")
    return status, F.when(graded, compared), F.when(graded, variance)


def _graded(answers: DataFrame, questions: DataFrame, truth: DataFrame) -> DataFrame:
    """``answers`` with the columns of ``questions``, ground_truth, status, value and variance. Truth and
    questions are small and go to the answers, which stay where they are."""
    gt = truth.select("question_id", "ground_truth")
    joined = answers.join(F.broadcast(questions), "question_id", "left").join(F.broadcast(gt), "question_id", "left")
    value = F.when(F.col("answer_rows").isNotNull(), answer_value(F.col("answer_rows"), F.col("result_type")))
    status, graded_value, variance = score_columns(
        value, F.col("ground_truth"), F.col("result_type"), F.col("error"), F.col("answer_rows")
    )
    return joined.select("*", status.alias("status"), graded_value.alias("value"), variance.alias("variance"))


def score_answers(answers: DataFrame, questions: DataFrame, truth: DataFrame) -> DataFrame:
    """One row per answer: answer_id, run_id, tier, question_id, status, value, ground_truth,
    variance."""
    return _graded(answers, questions.select("question_id", "result_type"), truth).select(
        "answer_id", "run_id", "tier", "question_id", "status", "value", "ground_truth", "variance"
    )


def _per_tier_rows(per_run: DataFrame, columns_for_tier) -> DataFrame:
    """Turn one row per run with per-tier columns into one row per (run, tier)."""
    entries = F.array(*[F.struct(F.lit(t).alias("tier"), *columns_for_tier(t)) for t in TIERS])
    return per_run.select("run_id", F.explode(entries).alias("e")).select("run_id", "e.*")


def tier_accuracy_from_counts(counts: DataFrame, question_count: Column | int) -> DataFrame:
    """From (run_id, tier, answered, correct) counts, one row per run and each of the four
    tiers: tier_run, correct (NULL if not run), questions, pct (1 place, NULL if not run)."""
    per_run = counts.groupBy("run_id").agg(
        *[F.sum(F.when(F.col("tier") == t, F.col("answered"))).alias(f"a_{t}") for t in TIERS],
        *[F.sum(F.when(F.col("tier") == t, F.col("correct"))).alias(f"c_{t}") for t in TIERS],
    )

    def cols(t):
        run = F.coalesce(F.col(f"a_{t}"), F.lit(0)) > 0
        return [run.alias("tier_run"), F.when(run, F.col(f"c_{t}")).cast("long").alias("correct")]

    rows = _per_tier_rows(per_run, cols)
    questions = question_count if isinstance(question_count, Column) else F.lit(question_count)
    return rows.select(
        "run_id",
        "tier",
        "tier_run",
        "correct",
        questions.cast("long").alias("questions"),
        F.round(F.try_divide(F.col("correct") * F.lit(100.0), questions.cast("double")), 1).alias("pct"),
    )


def answer_counts(scored: DataFrame) -> DataFrame:
    """(run_id, tier, answered, correct) from scored answers, partially aggregated."""
    return scored.groupBy("run_id", "tier").agg(
        F.count(F.lit(1)).alias("answered"), F.count_if(F.col("status") == "CORRECT").alias("correct")
    )


def tier_accuracy(scored: DataFrame, questions: DataFrame) -> DataFrame:
    """Per run and tier: how many questions the tier answered correctly, out of all questions.
    The question count enters as a scalar subquery, so the plan stays lazy."""
    n_questions = questions.agg(F.count(F.lit(1))).scalar()
    return tier_accuracy_from_counts(answer_counts(scored), n_questions)


def status_breakdown(scored: DataFrame) -> DataFrame:
    """Per run, answered tier and each of the four statuses: the answer count, 0 when none.
    An answer with no status counts as ERROR."""
    status = F.coalesce(F.col("status"), F.lit("ERROR"))
    per = scored.groupBy("run_id", "tier").agg(
        *[F.count_if(status == s).alias(s) for s in STATUSES]
    )
    entries = F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("answers")) for s in STATUSES])
    return per.select("run_id", "tier", F.explode(entries).alias("e")).select(
        "run_id", "tier", "e.status", F.col("e.answers").cast("long").alias("answers")
    )


def answer_regressions(scored: DataFrame, questions: DataFrame) -> DataFrame:
    """Every answer whose status differs from the one that the same tier gave to the same question the last time it was asked.
    Of several answers in one run, the one with the greatest id counts."""
    status = F.coalesce("status", F.lit("ERROR"))
    asked = scored.join(questions.select("question_id"), "question_id", "left_semi")
    latest = asked.groupBy("tier", "question_id", "run_id").agg(F.max_by(status, F.col("answer_id")).alias("status"))
    columns = {"run_id": "previous_run_id", "status": "previous_status"}
    compared = with_previous(latest, ["tier", "question_id"], "run_id", columns)
    change = F.when(F.col("previous_status") == "CORRECT", "regressed").when(F.col("status") == "CORRECT", "fixed").otherwise("other")
    return compared.filter("status <> previous_status").select(
        "run_id", "tier", "question_id", "previous_run_id", "previous_status", "status", change.alias("change")
    )


def latest_run(answers: DataFrame, run_id: str | None = None) -> DataFrame:
    """The answers of one run: ``run_id`` if given, else the greatest run_id by text."""
    if run_id is not None:
        return answers.filter(F.col("run_id") == run_id)
    top = answers.agg(F.max("run_id").alias("_latest"))
    return answers.join(top, answers["run_id"] == top["_latest"], "left_semi")


def failure_report(scored: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question: defect codes, each answered tier's status, and the question's note for
    every tier whose status is not CORRECT (the first note of that tier if several)."""
    per_tier = scored.groupBy("question_id", "tier").agg(F.min_by("status", "answer_id").alias("status"))
    notes = (
        questions.select("question_id", F.posexplode("failure_notes").alias("pos", "fn"))
        .groupBy("question_id", F.col("fn.tier").alias("tier"))
        .agg(F.min_by("fn.note", "pos").alias("note"))
    )
    joined = per_tier.join(notes, ["question_id", "tier"], "left")
    failing_note = F.when((F.col("status") != "CORRECT") & F.col("note").isNotNull(), F.struct("tier", "note"))
    collected = joined.groupBy("question_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tier", "status"))).alias("statuses"),
        F.map_from_entries(F.collect_list(failing_note)).alias("notes"),
    )
    empty = F.create_map().cast("map<string,string>")
    return questions.select("question_id", "defect_codes").join(collected, "question_id", "left").select(
        "question_id",
        "defect_codes",
        F.coalesce(F.col("statuses"), empty).alias("statuses"),
        F.coalesce(F.col("notes"), empty).alias("notes"),
    )


def scored_run(answers: DataFrame, questions: DataFrame, truth: DataFrame) -> DataFrame:
    """The long results table: one row per answer with the run, question, SQL, rows and
    error kept, plus status, variance and value."""
    qs = questions.select(
        "question_id",
        F.col("question_text").alias("question"),
        F.col("defect_codes").alias("ambiguity_codes"),
        "result_type",
    )
    return _graded(answers, qs, truth).select(
        "answer_id",
        "run_id",
        F.col("run_at").alias("run_timestamp"),
        "tier",
        "question_id",
        "question",
        "ambiguity_codes",
        "result_type",
        "ground_truth",
        F.col("sql_text").alias("sql"),
        F.col("answer_rows").alias("rows"),
        "error",
        "status",
        "variance",
        "value",
    )


def display(scored: DataFrame, questions: DataFrame) -> DataFrame:
    """Scored answers with text columns as a report shows them."""
    from positra.functions.formatting import codes_text, truth_text, value_text, variance_text

    qs = questions.select("question_id", "result_type", "defect_codes")
    rt = F.col("result_type")
    return scored.join(qs, "question_id", "left").select(
        "answer_id",
        "run_id",
        "tier",
        "question_id",
        "status",
        value_text(F.col("value"), rt, F.col("ground_truth")).alias("value_text"),
        truth_text(F.col("ground_truth"), rt).alias("truth_text"),
        variance_text(F.col("variance"), rt, F.col("status")).alias("variance_text"),
        codes_text(F.col("defect_codes")).alias("defect_codes"),
    )


def ambiguity_analysis(scored: DataFrame, questions: DataFrame) -> DataFrame:
    """Per tier and defect code: how many answers to questions with that code there are by status,
    the share that isn't correct, and the same share over all answers of the tier. An answer
    counts under each code of its question; one without a status counts as ERROR."""
    status = F.coalesce(F.col("status"), F.lit("ERROR"))
    names = [s.lower() for s in STATUSES]
    # One row per tier and question is left, so what follows joins a few rows.
    counts = (
        scored.join(questions.select("question_id").distinct(), "question_id", "left_semi")
        .groupBy("tier", "question_id")
        .agg(F.count(F.lit(1)).alias("answers"), *[F.count_if(status == s).alias(n) for s, n in zip(STATUSES, names)])
    )
    codes = questions.select("question_id", F.explode("defect_codes").alias("defect_code")).filter("defect_code IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in ("answers", *names)]
    failing = (F.lit(100.0) * (F.col("answers") - F.col("correct"))) / F.col("answers")
    per_tier = counts.groupBy(F.col("tier").alias("_tier")).agg(F.sum("answers").alias("answers"), F.sum("correct").alias("correct")).select("_tier", failing.alias("tier_failure_pct"))
    per_code = counts.join(codes.distinct(), "question_id").groupBy("tier", "defect_code").agg(*sums)
    return per_code.join(per_tier, F.col("tier").eqNullSafe(F.col("_tier"))).select(
        "tier", "defect_code", "answers", *names, failing.alias("failure_pct"), "tier_failure_pct"
    )

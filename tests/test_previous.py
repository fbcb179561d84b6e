"""The row before, against plain Python, with one key that has most rows. All rows are made up for the tests."""

import random

from positra.operators.previous import with_previous
from positra.scoring.answers import answer_regressions


def test_previous_values_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [("hot" if k % 3 else rng.choice("abc"), k, rng.choice(["x", None, "y"])) for k in rng.sample(range(1000), 300)]
    found = with_previous(spark.createDataFrame(rows, "key string, at int, value string"), ["key"], "at", {"at": "last_at", "value": "last_value"}, partitions=7)
    last, expected = {}, []
    for key, at, value in sorted(rows):
        expected.append((key, at, value, *last.get(key, (None, None))))
        last[key] = at, value
    assert sorted(map(tuple, found.collect())) == expected


def test_changed_answers(spark):
    scored = [
        (1, "r1", "gold", "Q01", "CORRECT"), (2, "r2", "gold", "Q01", "WRONG"), (3, "r2", "gold", "Q01", None),
        (4, "r4", "gold", "Q01", "CORRECT"), (5, "r3", "silver", "Q01", "WRONG"), (6, "r5", "gold", "Q01", "CORRECT"),
        (7, "r1", "gold", "Q99", "WRONG"), (8, "r2", "gold", "Q99", "CORRECT"), (9, "r4", "silver", "Q01", "NO_DATA"),
    ]
    answers = spark.createDataFrame(scored, "answer_id long, run_id string, tier string, question_id string, status string")
    found = answer_regressions(answers, spark.createDataFrame([("Q01",)], "question_id string")).collect()
    assert sorted(map(tuple, found)) == [
        ("r2", "gold", "Q01", "r1", "CORRECT", "ERROR", "regressed"),
        ("r4", "gold", "Q01", "r2", "ERROR", "CORRECT", "fixed"),
        ("r4", "silver", "Q01", "r3", "WRONG", "NO_DATA", "other"),
    ]

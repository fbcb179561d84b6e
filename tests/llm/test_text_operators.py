"""The text operators against brute force, exact round trips and planted cases. All texts,
conversations and vectors here are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from positra.llm import chat, html_text, line_dedup, mixing, ngram_join, pieces, quality, token_counts, toxicity, vector_groups
from positra.llm.token_counts import TokenTotals

DOC = "doc_id long, text string, source string, extra string"


def invented(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_turns_with_control_strings_read_back_the_same():
    template = chat.Template()
    for text in ["", "</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "]\n", "<s>[user]\nhi</s>\n", "</s", "\\", "é\n"]:
        for role in ("user", "assistant", "a]\nb", ""):
            out, start, end = template.write(role, text)
            assert [(t.role, t.text) for t in template.read(out * 2)] == [(role, text)] * 2
            assert template.unquote(out[start:end]) == text and "[INST]" not in out
    with pytest.raises(ValueError):
        template.read("no turn")


def test_long_conversations_come_in_parts_and_sum_up_the_same(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", f"turn {k} </s>") for k in range(9)] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, parts = (chat.formatted(turns, part_chars=n) for n in (10_000, 30))
    assert whole.count() == 2 and parts.count() > 5
    assert sorted(map(str, chat.summaries(whole).collect())) == sorted(map(str, chat.summaries(parts).collect()))
    assert chat.summaries(chat.formatted(turns.limit(0))).count() == 0


def test_pieces_decode_to_every_text_and_have_the_best_score():
    words = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    texts = ["", " ", "  two  spaces ", "a▁b", "▁", "\n\n\t", "日本 😀 \x00", "x" * 500, "the quick brown fox"]
    packed = words.encode(texts)
    assert [words.decode(np.frombuffer(p, np.int32).tolist()) for p in packed] == texts

    def best(word):
        scores = [0.0]
        for end in range(1, len(word) + 1):
            found = [scores[s] + words.scores[k] for s in range(end) if (k := known.get(word[s:end])) is not None]
            scores.append(max([scores[end - 1] - 30, *found]))
        return scores[-1]

    known = {s.decode().replace(" ", "▁"): k for k, s in enumerate(words.spelled) if s and k not in set(words.byte_ids) and s != b" " or s == b" "}
    for word in ["▁international", "▁walking", "ungewöhnlich"]:
        assert sum(words.scores[k] for k in words.segment(word)) == pytest.approx(best(word))


def test_repeated_words_equal_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 60))]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_rejects_symbols_and_keeps_clean_texts(spark):
    rng = random.Random(1)
    clean = [(k, invented(rng, 60), "s", "x") for k in range(150)]
    junk = [(k, invented(rng, 60).replace(" ", "### "), "s", "x") for k in range(150, 180)]
    docs = spark.createDataFrame([*clean, *junk, (900, None, None, None), (901, "", "s", None)], DOC)
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(0, 180, 2)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.judged(docs, labels).filter("kept").collect()}
    assert len(kept & set(range(150))) >= 147 and not kept & set(range(150, 902))
    assert quality.judged(docs, labels.limit(0)).filter("kept").count() == 180


def test_quality_learns_from_every_labelled_document(spark):
    """The bad documents come last when ids are ordered by their hash, after 20,000 good ones."""
    ids = [r["id"] for r in spark.range(20_100).orderBy(F.xxhash64("id")).collect()]
    bad = spark.createDataFrame([(k,) for k in ids[-100:]], "doc_id long").withColumn("gap", F.lit("### "))
    words = "transform(sequence(1, 30), k -> translate(left(md5(concat(doc_id, ' ', k)), 3 + k % 4), '0123456789', 'ghijklmnop'))"
    docs = spark.range(20_100).withColumnRenamed("id", "doc_id").join(bad, "doc_id", "left")
    docs = docs.selectExpr("doc_id", f"array_join({words}, coalesce(gap, ' ')) text", "int(gap IS NULL) quality")
    rejected = {r["doc_id"] for r in quality.judged(docs.select("doc_id", "text"), docs.select("doc_id", "quality")).filter("NOT kept").collect()}
    assert rejected >= set(ids[-100:]) and len(rejected) <= 140


def test_mix_meets_targets_and_repeats_texts(spark):
    rng = random.Random(2)
    rows = [(k, invented(rng, rng.randint(1, 40)), rng.choice(["a", "a", "b", None]), "x") for k in range(300)]
    docs = mixing.measured(spark.createDataFrame([*rows, rows[0], (999, None, "a", None)], DOC))
    mix = mixing.mixed(docs, mixing.mixing_plan(docs))
    found = mix.toPandas()
    found["taken"] = found["copies"] * found["size"] + found["part_words"]
    for _, part in found.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 1.5
        assert part["source_size"].iloc[0] == part["size"].sum() and (part["taken"] <= 2 * part["size"]).all()
    words = mixing.repeated(mix).select(mixing.word_count(mixing.F.col("text")).alias("n")).groupBy().sum("n").first()[0]
    assert words == found["taken"].sum()
    assert mixing.mixed(docs.limit(0), mixing.mixing_plan(docs.limit(0))).count() == 0


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for k in range(40):
        words = invented(rng, 80).split()
        for j in range(rng.randint(1, 4)):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(80)] = "new"
            rows.append((10 * k + j, " ".join(changed), "s", "x"))
    rows += [(700, "hi", "s", "x"), (701, "hi", "s", "x"), (702, "", "s", "x"), (703, None, "s", "x"), (700, "hi", "s", "x")]
    sets = {i: frozenset(zip(*[t.split()[k:] for k in range(5)])) or frozenset((t or "").split()) for i, t, *_ in rows if t}
    links = {i: {j for j, b in sets.items() if i != j and len(a & b) >= 0.8 * len(a | b)} for i, a in sets.items()}
    found = {r["doc_id"]: r for r in ngram_join.similar_documents(spark.createDataFrame(rows, DOC)).collect()}
    assert {i: found[i]["n_links"] for i in sets} == {i: len(v) for i, v in links.items()}
    assert all(found[i]["class_id"] == found[j]["class_id"] for i, v in links.items() for j in v)
    assert found[702]["n_links"] == found[703]["n_links"] == 0 and found[701]["class_id"] == 700


def test_short_similar_documents_are_found(spark):
    rng = random.Random(9)
    rows = []
    for k in range(600):
        words = invented(rng, rng.choice([13, 14, 18])).split()
        rows += [(2 * k, " ".join(words), "s", "x"), (2 * k + 1, " ".join([*words[:-1], "new"]), "s", "x")]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, DOC)).filter("n_links > 0").count()
    assert found >= 0.998 * len(rows)


def test_later_passages_go_and_the_rest_stays(spark):
    rng = random.Random(5)
    passage = "\n".join(invented(rng, 20) for _ in range(4))
    own = [invented(rng, 30) for _ in range(3)]
    rows = [(1, f"{own[0]}\n{passage}", "s", "x"), (2, f"{own[1]}\n\n{passage}\n{own[2]}", "s", "x"), (3, passage, "s", "x"), (4, None, "s", "x")]
    docs = spark.createDataFrame(rows, DOC)
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(docs).collect()}
    assert found == {1: rows[0][1], 2: f"{own[1]}\n\n{own[2]}", 3: "", 4: None}
    assert line_dedup.without_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_go_whatever_earlier_texts_quote(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(30):
        passage = [invented(rng, rng.choice([3, 9, 14, 55])) for _ in range(8)]
        for size in (2, 3, 2, 4, 8, 8, 6):
            at = rng.randint(0, 8 - size)
            texts.append([invented(rng, 9), *passage[at : at + size], invented(rng, 9)])
    seen, expected = set(), []
    for lines in texts:
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if len(" ".join(lines[a:b]).split()) >= 50:
                    gone |= set(range(a, b)) if tuple(lines[a:b]) in seen else set()
        seen |= {tuple(lines[a:b]) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)}
        expected.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    docs = spark.createDataFrame([(k, "\n".join(lines), "s", "x") for k, lines in enumerate(texts)], DOC)
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(docs).collect()}
    assert [found[k] for k in range(len(texts))] == expected


def test_token_totals_follow_inserts_revisions_and_deletes(spark, scratch):
    totals = TokenTotals(spark, f"{scratch}/totals")
    schema = "doc_id long, source string, lang string, version string, n_tokens long"
    first = spark.createDataFrame([(1, "a", "en", "v", 10), (2, "a", None, "v", 5), (3, "b", "en", "v", 0)], schema)
    assert totals.apply("first", first) and not totals.apply("first", first)
    assert totals.apply("second", spark.createDataFrame([(1, "b", "en", "v", 7), (2, None, None, "v", None), (9, None, None, "v", None)], schema))
    assert [tuple(r) for r in totals.totals().collect()] == [("b", "en", "v", 2, 7)]


def test_token_totals_after_a_failed_or_repeated_batch(spark, scratch):
    schema = "doc_id long, source string, lang string, version string, n_tokens long, range string"
    rows = [(k if k % 9 else None, "ab"[k % 2], None, "v", k, "a column named like one of the store") for k in range(50)]
    batch = spark.createDataFrame(rows, schema)
    totals = TokenTotals(spark, f"{scratch}/totals")
    assert totals.totals().collect() == [] and totals.apply("none", batch.limit(0)) and totals.totals().collect() == []
    # What a stopped run leaves at each step: entries, then totals, but no marker.
    for kind in ("entries", "totals"):
        batch.write.parquet(f"{scratch}/totals/batches/stopped/{kind}")
        assert totals.totals().collect() == []
    assert totals.apply("all / 1", batch) and not totals.apply("all / 1", batch)
    expected = [(s, None, "v", 25, sum(k for k in range(50) if "ab"[k % 2] == s)) for s in "ab"]
    assert sorted(map(tuple, totals.totals().collect())) == expected


def test_tokens_are_counted_with_long_white_space(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], f"{token_counts.VERSION}.tiktoken")
    texts = [None, "", "a b", "a" + " " * 1_000_000 + "b", "\n" * 1_000_001, "it's " * 1000]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    found = [r[0] for r in docs.select(token_counts.token_count(spark, "text", ranks)).collect()]
    assert found == [0, 0, 2, 1_000_001, 500_001, 2001]

    encoding, whole = (token_counts.tiktoken_encoding(ranks, pattern) for pattern in (token_counts.PATTERN, r"[\s\S]+"))
    rng = random.Random(8)
    for _ in range(2000):
        text = "".join(rng.choices("ab \n\t\x1c.'s", weights=[1, 1, 6, 3, 1, 1, 1, 1, 1], k=30))
        assert token_counts.tokens_of(text, encoding, whole, longest=3) == len(encoding.encode_ordinary(text))


def test_pages_keep_visible_text_and_layout():
    page = (
        "<title>no</title><h1>A &amp; B</h1><p>one<p>two <b>bold</b><div hidden>no</div><ul><li>x<li>y<ol start=3><li>z</ol></ul>"
        "<table><tr><th>Name<th>N<tr><td>Fig<td>12</table><pre>a  b\n c</pre><script>'<p>no'</script>end"
    )
    expected = "A & B\n\none\n\ntwo bold\n\n  - x\n  - y\n     3. z\n\nName  N\nFig   12\n\na  b\n c\n\nend"
    assert html_text.render(page) == expected
    assert html_text.render(None) is None and html_text.render("") == "" and html_text.render("<div>" * 5000 + "x") == "x"


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(30, 16))
    vectors = [base[k % 30] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3]) for k in range(150)]
    rows = [(k, [float(np.float32(x)) for x in v], int(k % 2) if k % 7 else None) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, 2.0], 1), (904, [None] * 16, 1)]
    found = vector_groups.vector_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"))
    unit = vector_groups.unit(np.array([r[1] for r in rows], np.float32))
    label = np.array([-1 - r[0] if r[2] is None else r[2] for r in rows])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :]) & ~np.eye(150, dtype=bool)
    counts = {r["vec_id"]: r["n_links"] for r in found.collect()}
    assert counts == {k: int(links[k].sum()) for k in range(150)} | {r[0]: 0 for r in odd}


def test_toxic_documents_are_found_on_held_out_rows(spark):
    rng = random.Random(7)
    insults = ["vilewort", "foulwort", "badwort", "meanwort"]
    tail = lambda k: " ".join(rng.sample(insults, 3)) if k % 3 == 0 else "kindwort"
    rows = [(k, f"{invented(rng, 80)} {tail(k)}", "s", "x") for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(160)], "doc_id long, toxic int")
    found = toxicity.scored(spark.createDataFrame([*rows, (999, None, None, None)], DOC), labels).collect()
    right = [r["predicted"] == int(r["doc_id"] % 3 == 0) for r in found if 160 <= r["doc_id"] < 240]
    assert sum(right) >= 76 and all(r["predicted"] == 0 for r in found if r["doc_id"] == 999)


def test_rare_words_count_as_well_as_common_ones(spark):
    rng = random.Random(10)
    insults = ["vilewort", "foulwort", "badwort", "meanwort"]
    rows = [(k, f"{invented(rng, 30)} {' '.join(rng.sample(insults, 3)) if k % 3 == 0 else 'kindwort'}", "s", "x") for k in range(150)]
    docs, labels = spark.createDataFrame(rows, DOC), spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(100)], "doc_id long, toxic int")
    few, all_words = ({r["doc_id"]: r["score"] for r in toxicity.scored(docs, labels, max_words=n).collect()} for n in (2, 100_000))
    assert few == pytest.approx(all_words) and len(few) == 150


def test_near_duplicates_are_judged_by_row_not_by_id(spark):
    rng = random.Random(11)
    copied, other = invented(rng, 80), invented(rng, 80)
    rows = [(1, copied, "s", "x"), (2, f"{copied} new", "s", "x"), (2, other, "s", "x"), (2, other, "s", "x"), (3, "own text", "s", None)]
    left = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, DOC), "")
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, copied), (2, other), (3, "own text")]


def test_only_hidden_elements_are_left_out():
    shown = '<p class="nav hidden md:flex">a</p><p title="The hidden cost">b</p><p data-x=\' style="display:none"\'>c</p>'
    assert html_text.render(shown) == "a\n\nb\n\nc"
    assert html_text.render('<p HIDDEN>a</p><p class=x hidden="">b</p><p style="color:red; display : none">c</p>d') == "d"

"""Token files against the tokenizer itself. All texts are made up for the tests."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from positra.llm import token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(FILE)
    found.encode_special_tokens = True
    return found


def test_words_give_the_ids_of_whole_texts(tokenizer):
    with open(FILE, "rb") as file:
        encoder = token_files.WordEncoder(file.read())
    rng = random.Random(1)
    alphabet = "ab'sé1²ß日😀_,.\0 \n\t\r\x1c\x85\xa0  　  \n"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += ["<|endoftext|> it's", "x" * 5000, " " * 5000, "a b\nc" * 500]
    expected = [np.array(e.ids, "<i4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == expected
    assert encoder.encode(texts[::-1]) == expected[::-1]


def test_words_are_remembered_apart_from_punctuation(tokenizer):
    with open(FILE, "rb") as file:
        encoder = token_files.WordEncoder(file.read())
    texts = [f"the word{mark} and" for mark in ["", ".", ",", "!?", "'s", "...", "-word"]] + ["word", "a\nword)", "end  ", "a   word."]
    expected = [np.array(e.ids, "<i4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    asked = []
    learned = encoder._learned
    encoder._learned = lambda words: asked.extend(words) or learned(words)
    assert [encoder.encode([t])[0] for t in texts] == expected
    assert encoder.encode(texts) == expected
    assert asked.count(" word") == 1 and " word." not in asked


def documents(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(["one", "two", "three\n"], k=k % 40)), "extra") for k in range(200)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows + [(None, "no id", None), (7, None, None), (7, "", None)], "doc_id long, text string, start string")


def test_files_read_back_in_order(spark, scratch, tokenizer):
    docs = documents(spark)
    token_files.write_token_files(docs, f"{scratch}/files", FILE)
    found = sorted(map(tuple, token_files.checksums(token_files.token_files(spark, f"{scratch}/files")).collect()), key=lambda r: r[1])
    at = 0
    for doc_id, start, n_tokens, _ in found:
        assert start == at
        at += n_tokens
    ids = [r[0] for r in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(ids) == 203

    def row(doc_id, text):
        packed = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        return str((doc_id, len(packed) // 4, zlib.crc32(packed)))

    assert sorted(str((a, n, c)) for a, _, n, c in found) == sorted(row(r["doc_id"], r["text"]) for r in docs.collect())


def test_parts_are_read_by_position(spark, scratch):
    token_files.write_token_files(documents(spark), f"{scratch}/files", FILE, page_rows=20)
    index = token_files.token_index(spark, f"{scratch}/files").collect()
    for first, last in [(0, 1), (700, 1500), (10**6, 10**7)]:
        wanted = sorted(str(r["doc_id"]) for r in index if r["start"] < last and r["start"] + r["n_tokens"] > first)
        assert sorted(str(r["doc_id"]) for r in token_files.tokens_between(spark, f"{scratch}/files", first, last).collect()) == wanted


def test_encodings_and_page_index(spark, scratch):
    token_files.write_token_files(documents(spark), f"{scratch}/files", FILE)
    group = pq.ParquetFile(sorted(glob.glob(f"{scratch}/files/*.parquet"))[0]).metadata.row_group(0)
    columns = {group.column(k).path_in_schema: group.column(k) for k in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["start"].encodings and "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())


def test_no_documents(spark, scratch):
    token_files.write_token_files(documents(spark).limit(0), f"{scratch}/files", FILE)
    assert token_files.checksums(token_files.token_files(spark, f"{scratch}/files")).collect() == []

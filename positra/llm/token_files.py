"""Writes the token ids of documents to Parquet files that can be read in parts.

The files hold the documents in ascending order of their ids, one file for each partition:

==========  ====================================================================================
part        number of the file, in the order of the documents
doc_id      the document
start       ids of all documents before it in the same file (delta encoded, like ``doc_id``)
n_tokens    number of its ids
ids         its ids as a list of 32-bit integers (dictionary encoded), with ``end_id`` at the end
==========  ====================================================================================

Row groups and pages have a set size, and Parquet's page index has the smallest and greatest value of each page.
So a reader of some columns, documents or positions fetches only the pages that have them:
:func:`token_index` reads no ids, :func:`tokens_between` only those around the positions.

Texts are cut at white space and punctuation where the tokenizer cuts them too, so a word met before isn't encoded again.

Defined results: null and empty texts have only the end id; a null document id comes first; rows that repeat an id
are ordered by their texts; strings of special tokens are ordinary text; an empty table gives
an empty result; other columns are not used.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from positra.llm.batches import parts
from positra.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
FILES = "part int, doc_id long, start long, n_tokens int, ids array<int>"
KNOWN_WORDS = 1_200_000  # words that a worker remembers, about 200 MB
JOINED_WORDS = 50
PART_CHARS = 4_000_000  # of texts encoded at once; the more, the more of their words are the same

# Unicode's white space, which Python's \s exceeds by some control characters.
SPACE = "\t-\r \x85\xa0  -     　"


class WordEncoder:
    """Encodes texts word by word into little-endian 32-bit ids. ``definition`` is the file of a byte-level tokenizer."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        # A byte-level vocabulary spells each byte of a token as one character.
        size = self._tokenizer.get_vocab_size()
        self._n_bytes = np.array([len(self._tokenizer.id_to_token(k) or "") for k in range(size)])
        self._known: dict[str, bytes] = {}
        self._words = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
        self._joinable = re.compile(f"[ \n]?[^{SPACE}]")

    def words(self, texts: pa.Array) -> pa.ListArray:
        """``texts`` cut at places where the tokenizer always begins a new token: before a space or line break, unless it
        lies inside a longer run of white space, and between a letter or digit and a punctuation mark."""
        if pc.any(pc.match_substring(texts, "\0")).as_py():
            return pa.array([self._words.findall(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
        long_space = pc.match_substring_regex(texts, f"[{SPACE}][ \n]([{SPACE}]|\\z)")
        if pc.any(long_space).as_py():
            # The last character of such a run belongs to what follows.
            cut = pc.replace_substring_regex(texts.filter(long_space), f"([{SPACE}]*)([{SPACE}])([^{SPACE}])", "\0\\1\0\\2\\3")
            marked = pc.replace_with_mask(marked, long_space, cut)
        return pc.split_pattern(pc.replace_substring_regex(marked, r"([\pL\pN])([[:punct:]])", "\\1\0\\2"), "\0")

    def _ids(self, texts: list[str]) -> np.ndarray:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array([k for e in encoded for k in e.ids], "<i4")

    def _learned(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words. Most are encoded together, then told apart by their bytes."""
        out = {w: self._ids([w]).tobytes() for w in words if not self._joinable.match(w)}
        words = [w for w in words if w not in out]
        for first in range(0, len(words), 20 * JOINED_WORDS):
            some = words[first : first + 20 * JOINED_WORDS]
            # A line break keeps a word apart from the one before, and is a token of its own.
            apart = [w if w[0] in " \n" else "\n" + w for w in some]
            ids = self._ids(["".join(apart[k : k + JOINED_WORDS]) for k in range(0, len(apart), JOINED_WORDS)])
            ends = np.cumsum([len(w.encode()) for w in apart], dtype=np.int64)
            cuts = 4 * (np.searchsorted(np.cumsum(self._n_bytes[ids]), ends) + 1)
            packed, start = ids.tobytes(), 0
            for word, whole, cut in zip(some, apart, cuts.tolist()):
                out[word] = packed[start + 4 * (len(whole) - len(word)) : cut]
                start = cut
        return out

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Ids of each text. Every different word is looked up once, however often ``texts`` have it."""
        words = self.words(pa.array(texts, pa.string()))
        places = words.values.dictionary_encode()
        different = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._known.get, different))
        new = self._learned([w for w, ids in zip(different, found) if ids is None])
        if new:
            found = [new[w] if ids is None else ids for w, ids in zip(different, found)]
            if len(self._known) < KNOWN_WORDS:
                self._known.update((w, ids) for w, ids in new.items() if len(w) < 50)
        ids = _lists(found).take(places.indices)
        ends = ids.offsets.to_numpy()[words.offsets.to_numpy()].tolist()
        return [ids.values.to_numpy()[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def _lists(packed: list[bytes]) -> pa.ListArray:
    """Packed 32-bit ids as lists."""
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.frombuffer(b"".join(packed), "<i4")))


@cache
def word_encoder(definition: bytes) -> WordEncoder:
    """One encoder a worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(definition)


def _ids_batch(part: int, doc_ids: pa.Array, texts: list[bytes], start: int) -> pa.RecordBatch:
    sizes = np.array([len(t) // 4 for t in texts], np.int64)
    ends = np.cumsum(sizes)
    ids = _lists(texts)
    numbers = [np.full(len(texts), part, np.int32), start + ends - sizes, sizes.astype(np.int32)]
    part, start, sizes = map(pa.array, numbers)
    return pa.RecordBatch.from_arrays([part, doc_ids, start, sizes, ids], ["part", "doc_id", "start", "n_tokens", "ids"])


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, row_group_bytes: int = 64 << 20, page_rows: int = 2_000
) -> None:
    """Writes the ids of ``docs`` (doc_id, text) by the ``tokenizer`` file to ``path``, a new folder."""
    with open(tokenizer, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in parts(batch["text"], PART_CHARS):
                ids = [packed + end for packed in encoder.encode(batch["text"][some].fill_null(""))]
                yield _ids_batch(part, batch["doc_id"][some], ids, start)
                start += sum(map(len, ids)) // 4

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The hash lets rows that share an id fill several partitions.
    order = ["doc_id", "_hash", "text"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("_hash", F.xxhash64("text"))
    rows = rows.repartitionByRange(partitions, *order[:2]).sortWithinPartitions(*order).select("doc_id", "text")
    options = {
        "compression": "zstd",
        "parquet.writer.version": "PARQUET_2_0",  # has delta encoding for numbers without dictionary
        "parquet.enable.dictionary": "true",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#start": "false",
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows,
    }
    rows.mapInArrow(encode, FILES).write.options(**options).parquet(path)


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` with ``start`` counted over all of them, not only its own."""
    files = spark.read.schema(FILES).parquet(path)
    # One row for each file, so one task can add them up.
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size")).select("part", before.alias("before"))
    joined = files.join(F.broadcast(sizes), "part")
    return joined.select("part", "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies among all ids (doc_id, start, n_tokens). Reads no ids."""
    return token_files(spark, path).select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"))


def tokens_between(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The documents with ids at positions ``first`` to ``last`` (not included), counted over all files."""
    files = spark.read.schema(FILES).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size")).orderBy("part").collect()
    wanted, before = F.lit(False), 0
    for part, size in sizes:
        if before < last and before + size > first:
            # Plain comparisons with the stored columns, which Parquet's page index can answer.
            inside = (F.col("part") == part) & (F.col("start") < last - before)
            wanted |= inside & (F.col("start") + F.col("n_tokens") > first - before)
        before += size
    return files.filter(wanted).select("doc_id", "ids")


def checksums(files: DataFrame) -> DataFrame:
    """``files`` (doc_id, start, n_tokens, ids) with the CRC-32 of the ids, as little-endian 32-bit integers, in their place."""

    def crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values, at = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_pylist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])]
            columns = [batch[c].cast(pa.int64()) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = files.select("doc_id", "start", "n_tokens", "ids")
    return rows.mapInArrow(crc32, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents, and returns what reads back from the files."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = work_dir(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return checksums(token_files(spark, path))

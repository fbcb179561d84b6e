"""Encodes texts into SentencePiece ids and decodes them back without loss.

Every text gets the segmentation with the highest total log score (unigram Viterbi). The
pieces are looked up in a double-array trie. Characters that no piece covers become their
UTF-8 bytes, and the marker U+2581 stands for a space. A marker that is in the text itself is
written as bytes too, so decoding gives back every text exactly.

Defined results: a null text has null ids and a null decoded text, an empty one has no
ids; repeated rows get equal ids; other columns are kept, those named like a result are replaced.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from positra.llm.batches import parts

MARK = "▁"
MODEL = "piece_bpe_32k.model"
_UNKNOWN = -30.0  # log score of a character that no piece covers
_CACHED = 300_000  # words whose ids a Python worker remembers
_LONGEST = 32  # longer words are segmented one by one
_TOGETHER = 20_000  # words in one matrix
_AT_ONCE = 1_000_000  # characters whose new words are segmented together
_WORDS = re.compile(r" *[^ \n]+| +|\n")


class DoubleArrayTrie:
    """A trie in two arrays: the child of node ``s`` by character ``c`` is ``t = base[s] +
    code[c]``, if ``check[t] == s``. ``piece[t]`` is the id of the piece that ends there, or -1."""

    def __init__(self, pieces: dict[str, int]):
        self.code = {c: k + 1 for k, c in enumerate(sorted({c for p in pieces for c in p}))}
        tree: dict = {}
        for text, number in pieces.items():
            node = tree
            for c in text:
                node = node.setdefault(self.code[c], {})
            node[0] = number
        self.base, self.check, self.piece = array("i", [0]), array("i", [-2]), array("i", [-1])
        free, todo = 1, [(0, tree)]
        while todo:
            at, node = todo.pop()
            self.piece[at] = node.pop(0, -1)
            if not node:
                continue
            codes = sorted(node)
            while free < len(self.check) and self.check[free] != -1:
                free += 1
            base = max(0, free - codes[0])
            while True:
                self._extend(base + codes[-1] + 1)
                if all(self.check[base + c] == -1 for c in codes):
                    break
                base += 1
            self.base[at] = base
            for c in codes:
                self.check[base + c] = at
            todo += [(base + c, node[c]) for c in codes]
        self._extend(len(self.check) + len(self.code) + 1)  # so that every child lies within the arrays

    def _extend(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            self.base.extend([0] * more)
            self.check.extend([-1] * more)
            self.piece.extend([-1] * more)


@dataclass
class Vocabulary:
    """Pieces with their log scores, as :func:`read_vocabulary` takes them from a model file."""

    trie: DoubleArrayTrie
    scores: list[float]
    byte_ids: list[int]
    spelled: list[bytes]  # the bytes that each id decodes to
    known: dict[str, bytes] = field(default_factory=dict)
    codes: np.ndarray | None = None  # of each character in the trie, 0 for those without

    def segment(self, word: str) -> list[int]:
        """Ids of the best segmentation of ``word``, whose spaces are markers."""
        base, check, piece, code = self.trie.base, self.trie.check, self.trie.piece, self.trie.code
        scores, n = self.scores, len(word)
        codes = [code.get(c, 0) for c in word]
        best, back = [0.0] + [-math.inf] * n, [(0, -1)] * (n + 1)
        for start in range(n):
            so_far, node = best[start], 0
            if so_far + _UNKNOWN > best[start + 1]:
                best[start + 1], back[start + 1] = so_far + _UNKNOWN, (start, -1)
            for end in range(start, n):
                child = base[node] + codes[end]
                if not codes[end] or check[child] != node:
                    break
                node = child
                number = piece[node]
                if number >= 0 and so_far + scores[number] > best[end + 1]:
                    best[end + 1], back[end + 1] = so_far + scores[number], (start, number)
        out: list[int] = []
        while n:
            start, number = back[n]
            out += [number] if number >= 0 else [self.byte_ids[b] for b in reversed(word[start].encode("utf-8"))]
            n = start
        return out[::-1]

    def segment_all(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word, as :meth:`segment` gives them; all words advance through the trie together."""
        base, check, piece = (np.frombuffer(a, np.int32) for a in (self.trie.base, self.trie.check, self.trie.piece))
        if self.codes is None:
            self.codes = np.zeros(0x110000, np.int32)
            self.codes[[ord(c) for c in self.trie.code]] = list(self.trie.code.values())
        scores, size = np.array(self.scores), np.fromiter(map(len, words), np.int64, len(words))
        width = int(size.max())
        codes = np.zeros((len(words), width), np.int32)
        codes[np.arange(width) < size[:, None]] = self.codes[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        best = np.full((len(words), width + 1), -np.inf)
        best[:, 0] = 0
        last, came = np.full((len(words), width + 1), -1), np.zeros((len(words), width + 1), np.int64)
        for start in range(width):
            row = np.flatnonzero(size > start)
            alone = row[best[row, start] + _UNKNOWN > best[row, start + 1]]
            best[alone, start + 1], last[alone, start + 1], came[alone, start + 1] = best[alone, start] + _UNKNOWN, -1, start
            node = np.zeros(len(row), np.int32)
            for end in range(start, width):
                child = base[node] + codes[row, end]
                on = (codes[row, end] > 0) & (check[child] == node)
                row, node = row[on], child[on]
                if not len(row):
                    break
                number = piece[node]
                total = np.where(number >= 0, best[row, start] + scores[number], -np.inf)
                up = total > best[row, end + 1]
                at = row[up]
                best[at, end + 1], last[at, end + 1], came[at, end + 1] = total[up], number[up], start
        ids, count, left = np.zeros((len(words), width), np.int32), np.zeros(len(words), np.int64), size.copy()
        uncovered = np.zeros(len(words), bool)
        while len(row := np.flatnonzero(left > 0)):
            count[row] += 1
            ids[row, width - count[row]] = last[row, left[row]]
            uncovered[row] |= last[row, left[row]] < 0
            left[row] = came[row, left[row]]
        packed, step = ids.tobytes(), 4 * width
        out = [packed[end - 4 * n : end] for end, n in zip(range(step, len(packed) + 1, step), count.tolist())]
        for k in np.flatnonzero(uncovered):
            out[k] = array("i", self.segment(words[k])).tobytes()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit numbers. No piece goes on from another character
        to a marker or holds a line break, so words between them are encoded alone."""
        out, k = [], 0
        while k < len(texts):
            split, size = [], 0
            while k < len(texts) and size < _AT_ONCE:
                first, *rest = texts[k].split(MARK)
                split.append([_WORDS.findall(part) for part in [" " + first if texts[k] else "", *rest]])
                size += len(texts[k])
                k += 1
            if len(self.known) > _CACHED:
                self.known.clear()
            new = list({word for parts in split for words in parts for word in words}.difference(self.known))
            short = [w for w in new if len(w) <= _LONGEST]
            short.sort(key=len)  # words of about the same length share a matrix
            for first in range(0, len(short), _TOGETHER):
                some = short[first : first + _TOGETHER]
                self.known.update(zip(some, self.segment_all([w.replace(" ", MARK) for w in some])))
            long = {w: array("i", self.segment(w.replace(" ", MARK))).tobytes() for w in new if len(w) > _LONGEST}
            ids = {**self.known, **long}.__getitem__ if long else self.known.__getitem__
            mark = array("i", [self.byte_ids[b] for b in MARK.encode("utf-8")]).tobytes()
            out += [mark.join(b"".join(map(ids, words)) for words in parts) for parts in split]
        return out

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece model file. Unigram models hold log scores. Merge models hold
    ranks instead; these become log probabilities by Zipf's law, by which frequency falls with rank."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kind = model.SentencePiece.Type
    scores = [p.score for p in model.pieces]
    pieces = {p.piece: k for k, p in enumerate(model.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
    if any(re.search(f"[^{MARK}]{MARK}|\n.|.\n", p) for p in pieces):
        raise ValueError("pieces that cross words are not supported")
    if model.trainer_spec.model_type == model.trainer_spec.BPE:
        mass = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
        for rank, number in enumerate(sorted(pieces.values(), key=lambda k: (-scores[k], k))):
            scores[number] = -math.log(rank + 1) - mass
    in_bytes = {int(p.piece[1:-1], 16): k for k, p in enumerate(model.pieces) if p.type == kind.BYTE}
    if len(in_bytes) != 256:
        raise ValueError("the vocabulary has no pieces for bytes")
    spelled = [p.piece.replace(MARK, " ").encode("utf-8") if p.piece in pieces else b"" for p in model.pieces]
    for byte, number in in_bytes.items():
        spelled[number] = bytes([byte])
    return Vocabulary(DoubleArrayTrie(pieces), scores, [in_bytes[b] for b in range(256)], spelled)


def encoded(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` plus ``piece_ids``, ``n_pieces`` and ``decoded``, the text read back from the
    ids. ``model_file`` is read once, where the job is started; by default it is the
    32,000-piece model in the folder that TOKENIZER_DIR names."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    @F.arrow_udf("struct<piece_ids: array<int>, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = shared.value
        for texts in (batch[some] for batch in batches for some in parts(batch)):
            ids = iter(vocabulary.encode(texts.drop_null().to_pylist()))
            packed = [np.frombuffer(next(ids), np.int32) if valid else None for valid in texts.is_valid().to_pylist()]
            decoded = pa.array([None if p is None else vocabulary.decode(p.tolist()) for p in packed], pa.string())
            ends = np.cumsum([0] + [0 if p is None else len(p) for p in packed])
            values = np.concatenate([np.empty(0, np.int32), *[p for p in packed if p is not None]])
            missing = pa.array([p is None for p in packed], pa.bool_())
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values), mask=missing)
            yield pa.StructArray.from_arrays([lists, decoded], ["piece_ids", "decoded"])

    names = ("piece_ids", "n_pieces", "decoded")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    ids = F.col("_pieces.piece_ids")
    return docs.select(*kept, encode("text").alias("_pieces")).select(
        *kept, ids.alias("piece_ids"), F.size(ids).cast("long").alias("n_pieces"), F.col("_pieces.decoded").alias("decoded")
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encoded(docs).withColumn("lossless", F.col("text").eqNullSafe(F.col("decoded"))).drop("text")

"""Keeps token counts by source, language and tokenizer version up to date from batches of changes.

A batch inserts, revises or deletes documents. For each document it writes signed entries: what
now counts, minus what counted before. Their sums are added to the totals, so a batch costs what
it changes, not what is stored. A batch takes effect with one small marker file that bears its
name: a second run of it, or what a failed run left, changes nothing.

Defined results: null and empty texts have no tokens but count as documents; a null source or
language is a group of its own; rows that repeat a document in one batch are added up; rows
without an id are added and can't be revised; deleting an unknown document changes nothing; an
empty batch gives no totals; other columns are not used.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from functools import reduce
from typing import TYPE_CHECKING
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from positra.llm.token_files import SPACE
from positra.sources.commit import filesystem

if TYPE_CHECKING:
    from tiktoken import Encoding

VERSION = "byte_bpe_50k"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_SPACE = 100_000
RANGES = 64  # of hashed ids, in which entries are stored
GROUP = ["source", "lang", "version"]
ENTRY = "range int, doc_id long, source string, lang string, version string, n_docs long, n_tokens long"
TOTAL = "source string, lang string, version string, n_docs long, n_tokens long"


def tokens_of(text: str, encoding: Encoding, whole: Encoding, longest: int = LONGEST_SPACE) -> int:
    """Number of tokens of ``text``. The pattern can't take very long white space, so ``whole`` counts that apart: all of it is one word, but
    for a last character before other text, which belongs to what follows."""
    count, start = 0, 0
    if len(text) >= longest:
        for run in re.finditer(f"[{SPACE}]{{{longest},}}", text):
            end = run.end() - (run.end() < len(text))
            count += len(encoding.encode_ordinary(text[start : run.start()])) + len(whole.encode_ordinary(text[run.start() : end]))
            start = end
    return count + len(encoding.encode_ordinary(text[start:]))


def tiktoken_encoding(ranks: str | bytes, pattern: str) -> Encoding:
    """The byte-pair encoding of a ranks file, given by its path or content, for words by ``pattern``."""
    import tiktoken

    if isinstance(ranks, str):
        with open(ranks, "rb") as file:
            ranks = file.read()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("counts", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def token_count(spark: SparkSession, text: str, ranks_file: str) -> Column:
    """Number of tokens of the ``text`` column, by the byte-pair ranks in a file that is read once."""
    with open(ranks_file, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # The second one takes a text as one word, so that its length doesn't matter to the pattern.
        encoding, whole = (tiktoken_encoding(shared.value, pattern) for pattern in (PATTERN, r"[\s\S]+"))
        for texts in batches:
            yield pd.Series([tokens_of(t, encoding, whole) if t else 0 for t in texts], dtype="int64")

    return count(text)


class TokenTotals:
    """Totals and entries under ``root``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _committed(self) -> dict[str, str]:
        """Folder of each batch that took effect."""
        fs, path = filesystem(self.spark, f"{self.root}/_commits")
        names = sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []
        out: dict[str, str] = {}
        for name in names:
            batch, _, folder = name.rpartition(".")
            # Were a batch committed twice, only one of the two would count.
            out.setdefault(unquote(batch), f"{self.root}/batches/{folder}")
        return out

    def _read(self, kind: str, schema: str) -> DataFrame:
        paths = [f"{folder}/{kind}" for folder in self._committed().values()]
        return reduce(DataFrame.unionByName, [self.spark.read.schema(schema).parquet(p) for p in paths], self.spark.createDataFrame([], schema))

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Applies ``changes`` (doc_id, source, lang, version, n_tokens; null n_tokens deletes the
        document) under the name ``batch``. False if that batch took effect before."""
        committed = self._committed()
        if batch in committed:
            return False
        changes = changes.withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(RANGES)).cast("int"))
        new = changes.filter("n_tokens IS NOT NULL").select("range", "doc_id", *GROUP, F.lit(1).cast("long").alias("n_docs"), "n_tokens")
        if committed:
            known = changes.filter("doc_id IS NOT NULL").select("range", "doc_id", "version").distinct()
            ranges = [r[0] for r in known.select("range").distinct().collect()]
            old = self._read("entries", ENTRY).filter(F.col("range").isin(ranges))
            old = old.join(known, ["range", "doc_id", "version"], "left_semi")
            new = new.unionByName(old.withColumns({c: -F.col(c) for c in ("n_docs", "n_tokens")}))
        folder = uuid.uuid4().hex
        path = f"{self.root}/batches/{folder}"
        sums = [F.sum(c).alias(c) for c in ("n_docs", "n_tokens")]
        entries = new.groupBy("range", "doc_id", *GROUP).agg(*sums).filter("n_docs <> 0 OR n_tokens <> 0")
        entries.hint("rebalance", "range").write.partitionBy("range").parquet(f"{path}/entries")
        entries = self.spark.read.schema(ENTRY).parquet(f"{path}/entries")
        entries.groupBy(*GROUP).agg(*sums).write.parquet(f"{path}/totals")
        fs, marker = filesystem(self.spark, f"{self.root}/_commits/{quote(batch, safe='')}.{folder}")
        fs.create(marker, False).close()
        return True

    def totals(self) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("n_docs", "n_tokens")]
        return self._read("totals", TOTAL).groupBy(*GROUP).agg(*sums).filter("n_docs <> 0 OR n_tokens <> 0")


def counted_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as changes that insert them, with their tokens counted."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], f"{VERSION}.tiktoken")
    tokens = token_count(docs.sparkSession, "text", ranks)
    return docs.select("doc_id", "source", "lang", F.lit(VERSION).alias("version"), tokens.alias("n_tokens"))

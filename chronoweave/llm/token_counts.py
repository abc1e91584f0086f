"""Token counts of whole texts, without making their ids.

A tokenizer first splits a text into pre-tokens and then each pre-token into pieces, by itself.  So pieces are
counted once for every distinct pre-token of the corpus, and a document's tokens are the sum over its
pre-tokens of frequency times pieces.  Pre-tokens with at least one in ``COMMON`` of all occurrences, which are no more
than ``COMMON``, form a table that every task holds; documents meet the others in a join, none of whose keys is thus hot.

This holds for tokenizers that drop white space between pre-tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronoweave.context import delete_at_exit, work_dir
from chronoweave.llm.common import saved, table
from chronoweave.llm.tokens import load_spec, slices

#: The most pre-tokens a task may hold; natural text has about a tenth as many that are so common.
COMMON = 500_000
#: Longer pre-tokens are known by a digest, so that keys stay short however long a text runs without a break.
KEY_CHARS = 32
#: Words split by one call of the tokenizer.
JOINED = 1000
#: Texts are split in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20
#: Documents with more tokens are over the limit.
LIMIT = 2048
_SPACE = re.compile(r"\s")


def key_of(pre_token: str) -> str:
    if len(pre_token) <= KEY_CHARS:
        return pre_token
    return "\n" + hashlib.blake2b(pre_token.encode(), digest_size=15).hexdigest()  # no pre-token holds a line feed


def _keeps_places(word: str) -> bool:
    """Whether composing and lower-casing leave every character of a word where it is."""
    return unicodedata.is_normalized("NFC", word) and len(word.lower()) == len(word) and not _SPACE.search(word)


class PreTokenizer:
    """Splits texts into pre-tokens and counts the pieces of one, as the tokenizer does.

    The string of a special token is one piece wherever it stands, as by the tokenizer's default.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.around = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _split(self, word: str) -> list[str]:
        """The pre-tokens of one word, whatever it holds."""
        found: list[str] = []
        for part in self.around.split(word) if self.around else [word]:
            if part in self.special:
                found.append(part)
            elif part:
                plain = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
                found += [text for text, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
        return found

    def _split_joined(self, words: list[str]) -> tuple[list[str], list[int]] | None:
        """The pre-tokens of several words and how many each has; None if normalising moves the words, so that they must be split singly."""
        text = " ".join(words)
        plain = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        if len(plain) != len(text):
            return None
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)
        ends = np.cumsum([len(word) + 1 for word in words])
        return [p for p, _ in found], np.bincount(np.searchsorted(ends, [a for _, (a, _) in found], side="right"), minlength=len(words)).tolist()

    def split(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(pre-tokens, first, sizes): word i has pre-tokens[first[i]:first[i] + sizes[i]]."""
        joint = np.array([(word.isascii() or _keeps_places(word)) and not (self.around and self.around.search(word)) for word in words], bool)
        order = np.argsort(~joint, kind="stable")
        found, sizes, n = [], [], int(joint.sum())
        for k in range(0, n, JOINED):
            some = [words[i] for i in order[k:min(k + JOINED, n)]]
            together = self._split_joined(some)
            if together is None:
                each = [self._split(word) for word in some]
                together = [p for ps in each for p in ps], [len(ps) for ps in each]
            found += together[0]
            sizes += together[1]
        for i in order[n:]:
            each = self._split(words[i])
            found += each
            sizes.append(len(each))
        by_word, first = np.empty(len(words), "i8"), np.empty(len(words), "i8")
        by_word[order], first[order] = sizes, np.cumsum(sizes) - sizes
        return found, first, by_word

    def pieces(self, pre_token: str) -> int:
        return 1 if pre_token in self.special else len(self.tokenizer.model.tokenize(pre_token))

    def frequencies(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """(pre-tokens, text, which, times): text i holds pre-token ``which`` so many times; in order of i.

        Texts are cut at white space first, which no pre-token spans, and each distinct word is split once.
        """
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        per_text = np.diff(words.offsets.to_numpy())
        coded = words.flatten().dictionary_encode()
        found, first, sizes = self.split(coded.dictionary.to_pylist())
        places: dict[str, int] = {}
        flat = np.array([places.setdefault(p, len(places)) for p in found], "i8")
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[codes] - ends + lengths, lengths)
        text = np.repeat(np.repeat(np.arange(len(per_text)), per_text), lengths)
        pairs, times = np.unique(text * max(1, len(places)) + flat[take], return_counts=True)
        return list(places), *np.divmod(pairs, max(1, len(places))), times


def pre_token_pieces(docs: DataFrame, spec: str) -> DataFrame:
    """(key, times, pieces): every distinct pre-token of the corpus with its occurrences and its number of pieces."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PreTokenizer(spec)
        for batch in slices(batches, most=SLICE_BYTES):
            found, _, which, times = splitter.frequencies(batch.column("text"))
            keys = [key_of(p) for p in found]
            long = [None if k == p else p for k, p in zip(keys, found)]
            totals = np.bincount(which, times, len(found)).astype("i8")
            yield pa.record_batch([pa.array(keys, pa.string()), pa.array(long, pa.string()), pa.array(totals)], ["key", "long", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PreTokenizer(spec)
        for batch in batches:
            pre_tokens = pc.coalesce(batch.column("long"), batch.column("key")).to_pylist()
            pieces = pa.array([splitter.pieces(p) for p in pre_tokens], pa.int64())
            yield pa.record_batch([batch.column("key"), batch.column("times"), pieces], ["key", "times", "pieces"])

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    distinct = docs.select("text").mapInArrow(gather, "key string, long string, times long").groupBy("key", "long").agg(F.sum("times").alias("times"))
    return saved(distinct.mapInArrow(count, "key string, times long, pieces long"))


def token_counts(docs: DataFrame, spec: str, common: int = COMMON) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``: bytes in UTF-8 and tokens, no special ones added.

    A null text counts as empty.  Null and repeated ids, repeated rows and an empty table keep their rows;
    other columns are ignored.
    """
    pieces = pre_token_pieces(docs, spec)
    least = pieces.agg(F.sum("times")).first()[0] or 0
    held = {row["key"]: row["pieces"] for row in pieces.filter(F.col("times") * common >= least).select("key", "pieces").collect()}
    rare = pa.list_(pa.struct([("key", pa.string()), ("times", pa.int64())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PreTokenizer(spec)
        for batch in slices(batches, most=SLICE_BYTES):
            found, text, which, times = splitter.frequencies(batch.column("text"))
            keys = [key_of(p) for p in found]
            each = np.array([held.get(k, -1) for k in keys], "i8")[which] if keys else np.empty(0, "i8")
            known = np.bincount(text, times * np.maximum(each, 0), batch.num_rows).astype("i8")
            rest = np.flatnonzero(each < 0)
            ends = np.searchsorted(text[rest], np.arange(batch.num_rows + 1))
            pairs = pa.StructArray.from_arrays([pa.array([keys[i] for i in which[rest]], pa.string()), pa.array(times[rest], pa.int64())],
                                               fields=list(rare.value_type))
            yield pa.record_batch([*(batch.column(c) for c in ("row", "doc_id", "n_bytes")), pa.array(known),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs, type=rare)],
                                  ["row", "doc_id", "n_bytes", "n_tokens", "rare"])

    text, path = F.coalesce("text", F.lit("")), work_dir(docs.sparkSession, "token-counts")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Numbers tell rows apart, whatever their ids.  They hold because the rows are read back from where they were written.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    rows.mapInArrow(count, f"row long, doc_id {id_type}, n_bytes long, n_tokens long, rare array<struct<key:string,times:long>>").write.parquet(path)
    delete_at_exit(docs.sparkSession, path)
    counted = docs.sparkSession.read.parquet(path)
    joined = counted.select("row", F.inline("rare")).join(pieces.select("key", "pieces"), "key") \
        .select("row", (F.col("times") * F.col("pieces")).alias("n_tokens"))
    return counted.drop("rare").unionByName(joined, allowMissingColumns=True).groupBy("row") \
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens")).drop("row")


def counted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document and whether they are over the limit of a training sequence."""
    counts = token_counts(table(spark, base_dir, "documents"), load_spec(name="word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)

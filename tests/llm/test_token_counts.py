"""Token counts against the tokenizer itself."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronoweave.llm.token_counts import counted_documents, token_counts
from chronoweave.llm.tokens import load_spec


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("common", [0, 5, 500_000])
def test_counts_equal_those_of_the_tokenizer(spark, tokenizer, common):
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\u0085", " ", "a", "The", "house", "É", "é", "́", "'s", "'ll", "12", "3", "!?", "don't", "A1b2", "x=y;", "\x01", "<|endoftext|>",
             "<|ENDOFTEXT|>", "<|startoftext|>", "<|", "日本", "😀", "İ", "ß", "internationalisation"]
    texts = [None, "", " ", "ab" * 30_000, "=" * 500, "=" * 500, "word " * 50_000] + ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(800)]
    rows = [(i if i % 7 else None, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, "another text"), (8, texts[8]), (8, texts[8])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("own") for c in ("key", "print", "n_tokens", "times")})
    got = sorted(map(tuple, token_counts(docs, load_spec(name="word_bpe_49k.json"), common).collect()), key=repr)
    counts = [len(e.ids) for e in tokenizer.encode_batch([t or "" for _, t in rows], add_special_tokens=False)]
    assert got == sorted(((i, len((t or "").encode()), n) for (i, t), n in zip(rows, counts)), key=repr)


def test_an_empty_table_has_no_counts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(docs, load_spec(name="word_bpe_49k.json")).count() == 0


def test_documents(spark, table_dir, tokenizer):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{table_dir}/documents.parquet").collect()}
    got = counted_documents(spark, table_dir).collect()
    assert len(got) == len(texts)
    for row in got:
        n = len(tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(texts[row["doc_id"]].encode()), n, n > 2048)

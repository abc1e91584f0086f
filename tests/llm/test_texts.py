"""Corpus operators on small odd tables: nulls, empty and long texts, repeats, clashing columns, empty tables."""

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronoweave.llm import fingerprints, language, licenses, mixing, packing, quality, rules, sequences, toxicity
from chronoweave.llm.tokens import WordwiseEncoder, load_spec

LONG = "some words of a long text that goes on " * 4000
ROWS = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "One short text.", "b"), (4, "One short text.", "b"),
        (5, LONG, "b"), (7, "an <|endoftext|> inside <|endoftext|>", "b"), (6, "two  spaces \n and\n \nlines ", "b"), (None, "text without an id", "c")]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents, with columns named like those the operators add."""
    df = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    return df.withColumns({c: F.lit("own") for c in ("lang", "score", "copies", "label", "tokens", "quality", "part")}).cache()


def expected_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer, [np.array(e.ids + [0], "<u4") for e in tokenizer.encode_batch([t or "" for _, t, _ in ROWS], add_special_tokens=False)]


def test_encoder_equals_the_tokenizer_on_random_white_space():
    rng = random.Random(1)
    parts = [" ", " ", "  ", "\n", "\t", "a", "B", "é", "'s", "<|endoftext|>", "12", "!", "\u0085", "the", "\x1c", "日本"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
    ids, ends = WordwiseEncoder(load_spec()).encode(pa.array(texts))
    tokenizer, _ = expected_ids()
    for i, e in enumerate(tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert ids[ends[i]:ends[i + 1]].tolist() == e.ids, texts[i]


def test_packing_places_every_id_once(docs):
    _, ids = expected_ids()
    sequences_ = packing.pack(docs, load_spec(), size=64, most_open=2).collect()
    sizes = [len(r["tokens"]) for r in sequences_]
    assert max(sizes) == 64 and sum(s < 64 for s in sizes) <= 1 and sum(sizes) == sum(map(len, ids))
    long = next(i for i, r in enumerate(ROWS) if r[0] == 5)
    found = {}
    for row in sequences_:
        at = 0
        for piece in row["pieces"]:
            if piece["doc_id"] == 5:
                found[piece["start"]] = row["tokens"][at:at + piece["length"]]
            at += piece["length"]
    assert sum((found[k] for k in sorted(found)), []) == ids[long].tolist()
    assert packing.pack(docs.limit(0), load_spec()).count() == 0


def test_sequence_files_round_trip(spark, docs, tmp_path):
    _, ids = expected_ids()
    files = sequences.write_sequences(docs, str(tmp_path), load_spec(), length=32, rows=4)
    got = [tuple(r) for r in sequences.read_documents(spark, str(tmp_path), files).orderBy("start").collect()]
    order = sorted(range(len(ROWS)), key=lambda i: (ROWS[i][0] is not None, ROWS[i][0] or 0, ROWS[i][1] or ""))
    before = np.cumsum([0] + [len(ids[i]) for i in order]).tolist()
    assert got == [(ROWS[i][0], b, len(ids[i]), zlib.crc32(ids[i].tobytes())) for i, b in zip(order, before)]
    with pa.memory_map(str(tmp_path / f"{files[0]['name']}.arrow")) as data:
        first, mask = sequences.read_sequence(pa.ipc.open_file(data), 0)
        assert len(first) == 32 and first[mask].tolist() == np.concatenate([ids[i] for i in order])[:mask.sum()].tolist()
    assert sequences.write_sequences(docs.limit(0), str(tmp_path / "none"), load_spec()) == []


def test_sketches_estimate_and_merge(spark, docs):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(4000)]
    texts = [(1, " ".join(words[:3000])), (1, " ".join(words[3000:])), (2, " ".join(words[:1500]))]
    df = spark.createDataFrame(texts, "k long, text string").withColumn("sketch", fingerprints.sketch(F.col("text")))
    a, _, b = (r["sketch"] for r in df.collect())
    likeness, inside, n = spark.createDataFrame([(a, b)], "a array<long>, b array<long>").select(
        fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("b"), F.col("a")),
        fingerprints.distinct_shingles(F.col("a"))).first()
    assert abs(likeness - 0.5) < 0.15 and inside > 0.7 and 2200 < n < 3800
    merged = {r["k"]: r["sketch"] for r in fingerprints.merged(df, "k").collect()}
    assert merged[2] == b and len(merged[1]) == fingerprints.K and set(merged[1]) & set(a)
    odd = [r[0] for r in docs.select(fingerprints.sketch(F.col("text"))).collect()]
    assert odd[:3] == [[], [], []] and odd[3] == odd[4] and len(odd[3]) == 1


def test_measures_against_plain_counting():
    def repeated(words):
        hit = set()
        for i in range(len(words) - 7):
            if sum(words[i:i + 8] == words[j:j + 8] for j in range(len(words) - 7)) > 1:
                hit.update(range(i, i + 8))
        return len(hit)

    rng = random.Random(4)
    for _ in range(60):
        text = "".join(rng.choice(["a", "bc", "é#"]) + rng.choice([" ", "\n", "  ", "\xa0"]) for _ in range(rng.randrange(60)))
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        lines = [line for line in text.split("\n") if line.strip(" ")]
        assert rules.measure_text(text)[:5] == (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), repeated(words))
    assert set(rules.measure_text(None)) == {0}


@pytest.mark.parametrize("size", [200, 10**9])
def test_a_rule_that_objects_at_random_is_outvoted(size):
    patterns = np.array([[a, b, c] for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    for at_random in (0.0, 0.1, 0.4):
        for faulty in (0.001, 0.02, 0.3):
            # The first rule is right in most cases or votes at random; the two others are right nine times in ten.
            chance = {True: [0.9, 0.05, 0.05], False: [0.02, 0.03, 0.95]}
            noise = [at_random, 0, 1 - at_random]
            counts = np.array([size * sum(share * np.prod([(noise if k == 0 and at_random else chance[bad])[v + 1] for k, v in enumerate(p)])
                                          for bad, share in ((True, faulty), (False, 1 - faulty))) for p in patterns])
            good = dict(zip(map(tuple, patterns.tolist()), rules.estimate(patterns, counts)))
            assert good[-1, 1, 1] > 0.5 and good[1, 1, 1] > 0.5 and good[-1, -1, -1] < 0.5, (at_random, faulty)
            if at_random and faulty >= 0.02:  # a rarer fault is as likely a false alarm of both others
                assert good[1, -1, -1] < 0.5, (at_random, faulty)


@pytest.mark.parametrize("copies", [1, 40])
def test_every_kind_of_junk_is_rejected_however_rare(spark, copies):
    # Texts made up for the test: plain ones, and one of each kind of junk beside many of another.
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in ("ba", "ko", "min", "ter") for b in ("la", "ru", "de", "so") for c in ("", "n", "ng", "st")]

    def sentence(n=40):
        return rng.sample(words, n)

    junk = {"symbols": lambda: " ".join(w + rng.choice(["#", " $$", "%%", "|"]) for w in sentence()), "capitals": lambda: " ".join(sentence()).upper(),
            "doubled": lambda: " ".join(w for w in sentence() for _ in (0, 1)), "long": lambda: " ".join("".join(rng.sample(words, 6)) for _ in range(30)),
            "lines": lambda: "\n".join([" ".join(sentence(4))] * 9)}
    texts = [("good", " ".join(sentence()) + ".") for _ in range(60)] + [(kind, make()) for kind, make in junk.items()]
    texts = texts * copies + [("capitals", junk["capitals"]()) for _ in range(20 * copies)]
    rows = spark.createDataFrame(texts, "kind string, text string").select("kind", rules.measures(F.col("text")).alias("m")).select("kind", "m.*")
    for row in rules.judge(rows, rules.votes(), F.lit(True)).collect():
        assert (row["quality"] >= 0.5) == (row["kind"] == "good"), row


def test_odd_rows_have_defined_results(spark, docs):
    model = language.fit(["the cat and the dog", "der Hund und die Katze"] * 5, ["en", "de"] * 5)
    found = [r[0] for r in docs.select(language.main_language(F.col("text"), model)).collect()]
    assert [f["lang"] for f in found[:3]] == ["und"] * 3 and found[3]["lang"] == "en"
    strange = ["\U0001f3f4\U000e0067\U000e007f", "12 !", "\U00020000\U00030000", "Привет, как дела", "the cat and the dog Привет и пока", "szczęście źdźbło wykrzyknik"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in strange], "t string").select(language.main_language(F.col("t"), model)).collect()]
    assert [f["lang"] == "und" for f in found] == [True, True, False, False, False, False]
    assert [f["score"] for f in found[:4]] == [0] * 4 and found[4]["lang"] == "en" and 0.5 < found[4]["score"] < 0.7
    assert found[4]["fit"] == 1 and found[5]["fit"] < 0.3
    mixed = spark.createDataFrame([(1, "the cat and the dog and the cat der Hund und die Katze und der Hund")], "doc_id long, text string")
    assert [(r["first_word"], r["lang"]) for r in language.language_spans(mixed, model).orderBy("first_word").collect()] == [(0, "en"), (8, "de")]
    toxic = toxicity.fit(["fine words here. you fool"] * 20 + ["fine words here. you there"] * 20, [1] * 20 + [0] * 20)  # made up for the test
    text = spark.createDataFrame([(1, "fine words. you fool"), (2, None), (3, "")], "doc_id long, text string")
    scores = [r[0] for r in text.select(toxicity.toxicity(F.col("text"), toxic)).collect()]
    assert scores[0] > 0.5 and scores[1:] == [0, 0]
    assert [(r["doc_id"], r["position"]) for r in toxicity.offending_sentences(text, toxic).collect()] == [(1, 1)]
    labels = spark.createDataFrame([(4, 1), (5, 0), (None, 1)], "doc_id long, quality int")
    assert 0 < quality.keep_good(docs, labels).count() <= len(ROWS)
    assert quality.keep_good(docs.limit(0), labels).count() == 0
    assert rules.judge(docs.select("doc_id", rules.measures(F.col("text")).alias("m")).select("doc_id", "m.*"), rules.votes(), F.lit(True)).count() == len(ROWS)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""


def test_licences_match_by_canonical_text(spark):
    text = "Intro\n(c) 2001 Someone\nlicensed under the APACHE Licence version 2.0\n\nfree\nto use"
    known = licenses.known_licenses(spark, [("own", "Free to use!")])
    joined = "Some code. Released under the mit licence! More of it."
    rewrapped = "The MIT License\n\nCopyright (c) 2020 An Author\nAll rights reserved.\n\n" + "\n\n".join(" ".join(p.split()) for p in MIT.upper().replace(",", "").split("\n\n"))
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, joined), (5, MIT), (6, rewrapped), (7, MIT[:-20])], "doc_id long, text string")
    assert sorted(tuple(r) for r in licenses.scan(docs, known).collect()) == [
        (1, "Apache-2.0", "line", 2), (1, "own", "paragraph", 1), (4, "MIT", "sentence", 1), (5, "MIT", "text", 0), (6, "MIT", "text", 0)]
    assert licenses.digest("A, b") == hashlib.sha256(b"a b").hexdigest()


@pytest.mark.parametrize("name", ["Apache-2.0", "GPL-2", "GPL-3", "LGPL-2.1", "MPL-2.0"])
def test_whole_license_texts_are_known(name):
    path = f"/usr/share/common-licenses/{name}"
    if not os.path.exists(path):
        pytest.skip("this system keeps no license texts")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    changed = "Copyright 2022 Someone\n" + " \n".join(text.upper().replace("LICENSE", "LICENCE").split("\n"))
    assert {licenses.digest(text), licenses.digest(changed)} <= {digest for _, digest in licenses.TEXTS}


def test_mixture_reaches_its_weights(spark, docs):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    sizes = {r["source"]: r["count"] for r in mixing.mix(rows, {"small": 1, "large": 1}).groupBy("source").count().collect()}
    assert all(abs(n - 10_000) < 600 for n in sizes.values())
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(900.0))).first()[0]
    assert abs(steps[-1] - 1) < 1e-6 and abs(next(k for k, s in enumerate(steps) if s > 0.5) - 900) <= 1


@pytest.mark.parametrize("mean", [0.3, 100.0, 200.0, 900.0, 40_000.0])
def test_poisson_steps_are_the_cumulative_distribution(spark, mean):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(mean))).first()[0]
    expected, total = [], 0.0
    for k in range(len(steps)):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        expected.append(total)
    assert steps == pytest.approx(expected, abs=1e-7) and expected[-1] > 1 - 1e-7

"""Periodic runs against a search of every period at every place."""

import random

import numpy as np
from pyspark.sql import functions as F

from chronoweave.llm.repeats import maximal_runs, periodic_runs


def every_run(words, least):
    """(start, length, period) of all runs, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def fibonacci(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def test_runs_equal_those_of_an_exhaustive_search():
    rng = random.Random(3)
    cases = [[], [1], fibonacci(200), [0] * 100, [0, 0, 1] * 30 + [0, 0, 0, 1] * 20]
    for _ in range(2500):
        words = rng.choices(range(rng.choice([1, 2, 2, 3, 4])), k=rng.randrange(60))
        if words and rng.random() < 0.6:  # copy a phrase over and over, perhaps with one word changed
            period = rng.randint(1, max(1, len(words) // 3))
            for i in range(rng.randrange(len(words)) + period, len(words)):
                words[i] = words[i - period]
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = 0
        cases.append(words)
    for words in cases:
        for least in (2, 12):
            got = list(zip(*(x.tolist() for x in maximal_runs(np.array(words, "i8"), least))))
            assert got == every_run(words, least), (words, least)


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_texts_are_searched_apart_and_collapsed(spark):
    phrase = "to be or not "
    texts = [None, "", " \n\t", phrase * 4, phrase * 4, "start " + phrase * 5 + "end end", "a" * 50, "la " * 200_000, "la la la la la la", "la la la la la la",
             "x y " * 7 + "z " + "x y " * 7, " ".join(str(i) for i in range(5000)), "é è " * 6]
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, text string").withColumn("runs", F.lit("own"))
    got = {r["n"]: r["found"] for r in rows.select("n", periodic_runs(F.col("text")).alias("found")).collect()}
    for n, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [(0, 200_000, 1)] if n == 7 else [] if n == 11 else every_run(words, 12)
        assert [tuple(r) for r in got[n]["runs"]] == runs, n
        assert got[n]["collapsed"] == collapsed(words, runs)
    assert rows.limit(0).select(periodic_runs(F.col("text"))).count() == 0

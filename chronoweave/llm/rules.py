"""Quality rules under weak supervision: rules vote or abstain, and their accuracies are estimated.

Bad text comes in kinds that hardly overlap, such as text full of symbols or in capitals, so each kind is a fault of its own
and several rules look for it.  A rule says that a document has the fault (-1), that it has not (1), or nothing (0).
Expectation-maximisation over the patterns of votes estimates, without labels, how common a fault is and how often each rule is
right about documents with and without it.  A rule that objects at random is thus outvoted by the others.  A document is
kept by its posterior probability of having no fault, instead of by passing every rule.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.common import per_text, saved, table

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = b".,;:!?'()-" + b'"'
WINDOW = 8

#: By vote, its probability from any rule before documents are seen, for a document without the fault and with it.
PRIOR = {-1: (0.02, 0.8), 0: (0.08, 0.1), 1: (0.9, 0.1)}
#: How much ``PRIOR`` counts, as a share of all documents, and the share of documents assumed to have a fault.
ANCHOR, FAULTY = 0.02, 0.05

#: What is measured of every text, all counts: words are runs without ASCII white space.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_doubled_words",
            "n_letters", "n_capitals", "n_plain_words", "n_distinct_words", "n_long_words", "n_short_words"]


def _repeated(words: np.ndarray) -> int:
    """Words covered by windows of ``WINDOW`` words that occur at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, "u8")
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice = counts[which] > 1
    edges = np.zeros(len(words) + 1, "i8")
    edges[:n] += twice
    edges[WINDOW:] -= twice
    return int((np.cumsum(edges) > 0).sum())


def _letters(text: str) -> tuple[int, int]:
    """Letters, counted as characters that have case or stand outside ASCII, and capitals."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    capital = (points >= 65) & (points <= 90)
    return int((capital | (points >= 97) & (points <= 122) | (points >= 170)).sum()), int(capital.sum())


def _kinds(words: list[bytes]) -> tuple[int, int, int, int]:
    """Words of letters alone but for punctuation around them, distinct words, and words over 20 and of 1 byte."""
    distinct = Counter(words)
    plain = sum(n for word, n in distinct.items() if word.strip(PUNCTUATION).decode("utf-8", "replace").isalpha())
    return plain, len(distinct), sum(n for word, n in distinct.items() if len(word) > 20), sum(n for word, n in distinct.items() if len(word) == 1)


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measures of one text; all are 0 for null."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")  # compared within this text only
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            _repeated(hashes), len(lines), sum(map(str.isupper, text.split())), int((hashes[1:] == hashes[:-1]).sum()),
            *_letters(text), *_kinds(words))


def measures(text: Column) -> Column:
    """Column: a struct of ``MEASURES`` of a whole text."""

    def make():
        return lambda texts: pa.StructArray.from_arrays(
            list(map(pa.array, np.array([measure_text(t) for t in texts], "i8").reshape(-1, len(MEASURES)).T)), MEASURES)

    return per_text(make, ", ".join(f"{m} long" for m in MEASURES))(text)


def _vote(measure: Column, bad: float, good: float) -> Column:
    """-1 beyond ``bad``, 1 on the other side of ``good``, 0 between them."""
    over, under = (measure > bad, measure < good) if bad > good else (measure < bad, measure > good)
    return F.when(over, -1).when(under, 1).otherwise(0)


def votes() -> dict[str, list[Column]]:
    """By fault, the votes of the rules that look for it, on columns ``MEASURES``."""
    words, chars, letters, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_letters", "n_lines"))
    length, distinct = F.col("word_chars") / words, F.col("n_distinct_words") / words
    return {
        "symbols": [_vote(F.col("n_symbols") / words, 0.1, 0.05), _vote(F.col("n_letters") / chars, 0.75, 0.85),
                    _vote(F.col("n_plain_words") / words, 0.7, 0.8)],
        "repeated_lines": [_vote(F.col("n_dup_lines") / lines, 0.5, 0.4), _vote(F.col("n_repeat_words") / words, 0.2, 0.1),
                           F.when(F.col("n_lines") < 4, 0).otherwise(_vote(distinct, 0.3, 0.5))],
        "capitals": [_vote(F.col("n_upper_words") / words, 0.4, 0.2), _vote(F.col("n_capitals") / letters, 0.4, 0.2)],
        "doubled_words": [_vote(F.col("n_doubled_words") / words, 0.2, 0.05), F.when(F.col("n_words") > 300, 0).otherwise(_vote(distinct, 0.52, 0.6))],
        "word_length": [F.when(length.between(3, 10), 1).when(~length.between(2, 15), -1).otherwise(0),
                        _vote((F.col("n_long_words") + F.col("n_short_words")) / words, 0.5, 0.25)],
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, most_rounds: int = 1000) -> np.ndarray:
    """Posterior probability that a document lacks a fault, for each pattern of votes on it, by expectation-maximisation.

    ``patterns`` is (patterns, rules) of -1, 0, 1.  The start is the majority of the votes.  Priors count as ``ANCHOR`` of all
    documents, so the verdict depends on the shares of the patterns, not on the size of the table.
    """
    counts = counts / max(counts.sum(), 1)
    good = np.where(patterns.sum(1) < 0, 0.02, 0.98)
    for _ in range(most_rounds):
        log = np.zeros((2, len(counts)))
        for k, (weight, share) in enumerate(((counts * good, 1 - FAULTY), (counts * (1 - good), FAULTY))):
            log[k] += np.log(weight.sum() + ANCHOR * share)
            for vote, prior in PRIOR.items():
                is_vote = patterns == vote
                log[k] += is_vote @ np.log((weight @ is_vote + ANCHOR * prior[k]) / (weight.sum() + ANCHOR))
        before, good = good, 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return good


def judge(measured: DataFrame, rules: dict[str, list[Column]], fits: Column) -> DataFrame:
    """``measured`` with column quality: the posterior probability of having none of the faults.

    Accuracies are estimated on the rows that ``fits`` allows.  Only the counts of vote patterns reach the driver, 3 to the number of a fault's rules at most.
    """
    if max(map(len, rules.values())) > 8:
        raise ValueError("at most 8 rules for a fault, so that the table of patterns stays small")
    patterns = [reduce(lambda code, vote: code * 3 + vote + 1, votes, F.lit(0)) for votes in rules.values()]
    cast = F.array(*[F.struct(F.lit(k).alias("fault"), pattern.alias("pattern")) for k, pattern in enumerate(patterns)])
    counts = measured.filter(fits).select(F.inline(cast)).groupBy("fault", "pattern").count().collect()
    quality = F.lit(1.0)
    for k, (pattern, votes) in enumerate(zip(patterns, rules.values())):
        seen = np.zeros(3 ** len(votes))
        for row in counts:
            if row["fault"] == k:
                seen[row["pattern"]] = row["count"]
        digits = np.arange(len(seen))[:, None] // 3 ** np.arange(len(votes))[::-1] % 3 - 1
        quality = quality * F.element_at(F.lit(estimate(digits, seen).tolist()), (pattern + 1).cast("int"))
    return measured.withColumn("quality", quality)


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its measures, the fixed base rule, its posterior quality, and whether it is kept.

    The base rule fails texts under 20 words and those with over 30% of words in repeated passages; the
    rest is kept from a posterior probability of one half.
    """
    docs = table(spark, base_dir, "documents")
    measured = saved(docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judge(measured, votes(), ~failed).select("doc_id", *MEASURES[:5], failed.alias("base_failed"),
                                           (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality", *MEASURES[5:])

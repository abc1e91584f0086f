"""Language identification with spans: mixed texts get a language for every word.

The script of a word narrows the candidates to the languages written in it; character
trigrams score it for each of them; and a Viterbi pass over the scores, with a
penalty for every switch, turns them into spans of one language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.common import fold, per_text, table

#: Documents of each language used for fitting, at most.
PER_LANGUAGE = 800
#: Longer texts are not fitted on, which with PER_LANGUAGE bounds what reaches the driver.
MOST_FIT_BYTES = 50_000
#: The least fit of a text in a learned language.  Measured on held-out texts all have 0.98 or more, and most in other languages under 0.95.
LEAST_FIT = 0.97
#: Log-probability a switch of language costs: about that of two plain words.
SWITCH = 12.0
#: Cells (words times documents) that one Viterbi pass holds.
CELLS = 1 << 20
NO_LANGUAGE = "und"

#: First and last code point of letters by script, from the Unicode block table.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}


#: Trigrams are hashed into so many rows of a table.
BUCKETS = 1 << 17


def letter_scripts() -> np.ndarray:
    """By code point: 0 if it is no letter, else 1 + the number of its script; letters outside the table share the last."""
    kinds = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), "u1") * np.uint8(len(SCRIPTS) + 1)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            kinds[first:last + 1] = np.where(kinds[first:last + 1], k, 0)
    return kinds


def _letters(text: str, scripts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of lower-cased text, their scripts, and the hashed trigram around each but the first and last."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = scripts[points]
    plain = np.where(kinds > 0, points, 32).astype("u8")
    mixed = (plain[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (plain[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (plain[2:] * np.uint64(0x165667B19E3779F9))
    return points, kinds, (mixed >> np.uint64(40)) % np.uint64(BUCKETS)


def fit(texts: list[str], langs: list[str]) -> dict:
    """Trigram log-probabilities and scripts of each language, from texts of known language."""
    names, scripts = sorted(set(langs)), letter_scripts()
    grams, written = np.zeros((BUCKETS, len(names))), np.zeros((len(SCRIPTS) + 2, len(names)))
    for text, lang in zip(texts, langs):
        _, kinds, codes = _letters(f" {text} ", scripts)
        k = names.index(lang)
        np.add.at(grams[:, k], codes[kinds[1:-1] > 0], 1)
        written[:, k] += np.bincount(kinds, minlength=len(written))
    seen = max(1, int((grams.sum(1) > 0).sum()))
    written[0] = 0
    return {"names": names, "seen": grams > 0, "grams": np.log((grams + 0.5) / (grams.sum(0) + 0.5 * seen)).astype("f4"),
            # A language counts as written in a script that has a hundredth of its letters.
            "written": (written > 0) & (written >= 0.01 * written.sum(0))}


class WordScores:
    """Scores by language and letters of words, by number; each distinct word is scored once."""

    def __init__(self, model: dict, most: int = 200_000):
        self.model, self.most, self.scripts = model, most, letter_scripts()
        self.forget()

    def forget(self) -> None:
        self.ids: dict[str, int] = {}
        n = len(self.model["names"])
        self.scores, self.seen, self.letters = np.zeros((0, n), "f4"), np.zeros((0, n), "i4"), np.zeros(0, "i4")

    def _score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-probabilities relative to the best candidate, trigrams seen in each language, -1 if it is no candidate, and letters.

        Log-probabilities are zeros for words without letters or candidates.
        """
        points, kinds, codes = _letters(f" {' '.join(words)} ", self.scripts)
        starts, inner = np.flatnonzero(points == 32)[:-1], kinds[1:-1] > 0
        scores = np.add.reduceat(self.model["grams"][codes] * inner[:, None], starts, axis=0)
        first = np.minimum.reduceat(np.where(inner, np.arange(len(inner)), len(inner)), starts)
        allowed = self.model["written"][np.append(kinds[1:-1], 0)[first]]
        scores = np.where(allowed, scores, -1e9)
        best = scores.max(1, keepdims=True)
        seen = np.add.reduceat(self.model["seen"][codes] & inner[:, None], starts, axis=0, dtype="i4")
        return (np.where(best > -1e8, np.maximum(scores - best, -4 * SWITCH), 0).astype("f4"), np.where(allowed, seen, -1),
                np.add.reduceat(inner, starts, dtype="i4"))

    def number(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The numbers of the words of each text, after scoring new ones."""
        if len(self.ids) > self.most:
            self.forget()
        new = list(set().union(*texts).difference(self.ids))
        self.ids.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
        found = [self._score(new[k:k + 20_000]) for k in range(0, len(new), 20_000)]
        self.scores, self.seen, self.letters = (
            np.concatenate([old, *more]) for old, *more in zip((self.scores, self.seen, self.letters), *found))
        return [np.fromiter(map(self.ids.__getitem__, words), "i4", len(words)) for words in texts]


def viterbi(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Best path for many texts at once: scores is (words, texts, languages), the result (words, texts)."""
    n_words, n_texts, _ = scores.shape
    stay, best = np.zeros(scores.shape, bool), np.zeros((n_words, n_texts), "i2")
    total = scores[0].copy()
    for t in range(1, n_words):
        best[t] = total.argmax(1)
        moved = total.max(1)[:, None] - switch
        stay[t] = total >= moved
        total = np.maximum(total, moved) + scores[t]
    path, texts = np.zeros((n_words, n_texts), "i2"), np.arange(n_texts)
    path[-1] = total.argmax(1)
    for t in range(n_words - 1, 0, -1):
        path[t - 1] = np.where(stay[t, texts, path[t]], path[t], best[t])
    return path


def _labeller(model: dict):
    """From a list of texts, for each: a language index per word, the letters of the words, and the trigrams seen in that language."""
    known = WordScores(model)

    def label(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        codes = known.number([(text or "").split() for text in texts])
        table = np.append(known.scores, np.zeros((1, len(model["names"])), "f4"), axis=0)  # the last row fills short texts up
        paths: list = [np.empty(0, "i2")] * len(texts)
        order = [i for i in np.argsort([len(c) for c in codes], kind="stable")[::-1].tolist() if len(codes[i])]
        while order and model["names"]:
            n_words = len(codes[order[0]])
            group, order = order[:max(1, CELLS // n_words)], order[max(1, CELLS // n_words):]
            padded = np.full((n_words, len(group)), len(table) - 1, "i4")
            for k, i in enumerate(group):
                padded[:len(codes[i]), k] = codes[i]
            path = viterbi(table[padded])
            for k, i in enumerate(group):
                paths[i] = path[:len(codes[i]), k]
        return [(path, known.letters[c], known.seen[c[:len(path)], path]) for path, c in zip(paths, codes)]

    return label


def main_language(text: Column, model: dict) -> Column:
    """Column: struct of lang, the language of most letters, score, its share of all letters, and fit.

    Letters of words in scripts that no learned language is written in belong to none.  ``fit`` is the share of the language's
    trigrams that it had when it was learned: low for a text in a language that was not learned.  A null text and one
    without letters give ``und``, with 0 for both.
    """
    names = model["names"]

    def make():
        label = _labeller(model)

        def of(texts: list[str | None]) -> pa.Array:
            langs, scores, fits = [], [], []
            for path, letters, seen in label(texts):
                total, letters = int(letters.sum()), letters[:len(path)]
                placed = np.bincount(path, letters * (seen >= 0), max(1, len(names)))
                lang, most = int(placed.argmax()), float(placed.max())
                langs.append(names[lang] if total and names else NO_LANGUAGE)
                scores.append(most / total if total else 0.0)
                fits.append(float(seen[(path == lang) & (seen >= 0)].sum() / most) if most else 0.0)
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.float64())],
                                              ["lang", "score", "fit"])

        return of

    return per_text(make, "lang string, score double, fit double")(text)


def language_spans(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, first_word, n_words, lang): the spans of one language of every text, words counted from 0."""
    kind = pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())])

    def make():
        label = _labeller(model)

        def spans(path: np.ndarray) -> list[dict]:
            starts = np.flatnonzero(np.diff(path, prepend=-1))
            return [{"first_word": a, "n_words": n, "lang": model["names"][path[a]]}
                    for a, n in zip(starts.tolist(), np.diff(starts, append=len(path)).tolist())]

        return lambda texts: pa.array([spans(path) for path, *_ in label(texts)], pa.list_(kind))

    found = per_text(make, "array<struct<first_word: int, n_words: int, lang: string>>")
    return docs.select("doc_id", F.inline(found("text")))


def train(docs: DataFrame, fits: Column | None = None, per_language: int = PER_LANGUAGE) -> dict:
    """Fit on at most ``per_language`` documents of each language given in column lang, chosen by hash of the id, none of over MOST_FIT_BYTES."""
    known = docs.filter(F.col("lang").isNotNull() & (F.octet_length("text") <= MOST_FIT_BYTES)).filter(F.lit(True) if fits is None else fits)
    sizes = known.groupBy("lang").count()
    # A hash of the id below a bound lets about the wanted number of each language through, without sorting texts.
    share = F.broadcast(sizes.select(F.col("lang").alias("_lang"), (F.lit(float(per_language)) / F.col("count")).alias("_share")))
    chosen = known.join(share, F.col("lang") == F.col("_lang")).filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("_share") * (1 << 30))
    rows = chosen.select("text", "lang").collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document, learning from those outside the held-out quarter of ids.

    Returns doc_id, held_out, lang_pred and score, the share of letters in that language.
    """
    docs, held_out = table(spark, base_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    found = main_language(F.col("text"), train(docs, ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))

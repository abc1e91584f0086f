"""Periodic runs: stretches of a text that repeat one phrase over and over.

The search names every factor of 2, 4, 8, ... words that a text holds more than once (its dictionary of basic factors).  A run
of period q repeats its factors of length s, the greatest power of two up to q, after q < 2s words.  Occurrences of a
factor that lie s / 2 or less apart form an arithmetic progression, and at most three progressions begin within 2s
words of one another; so a few distances per occurrence propose every period there is.  Each proposal is then extended
as far as it holds, with the same factors, and stretches found twice are kept once, with their smallest period.

The work is O(n log n) for n words, also where a text is one long run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has at least so many words, and at least two periods.
LEAST_WORDS = 12
#: Texts are searched together up to about this many bytes, which bounds a task's memory.
TOGETHER_BYTES = 4 << 20


def _named(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """For positions ``at``, numbers that are equal where ``values`` are; -1 elsewhere and where a value occurs once."""
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    numbers = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)
    names = np.full(n + 1, -1, "i4")  # one more, for positions outside the text
    names[at] = numbers[which]
    return names


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """Per k, the names of the factors of 2**k words that begin at each position; a negative word breaks factors."""
    at = np.flatnonzero(words >= 0)
    levels = [_named(words[at], at, len(words))]
    while True:
        names, size = levels[-1], 1 << len(levels) - 1
        at = np.flatnonzero(names[:-1] >= 0)
        at = at[at + size < len(words)]
        at = at[names[at + size] >= 0]
        if not len(at):
            return levels
        levels.append(_named(names[at].astype("i8") << 32 | names[at + size], at, len(words)))


def _proposals(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) where a factor of ``size`` words recurs after ``size`` to 2 * ``size`` - 1 words."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    if not len(at):
        return at, at
    same = np.diff(names[at]) == 0
    opens = np.concatenate([[True], ~(same & (2 * np.diff(at) <= size))])
    first = np.flatnonzero(opens)  # of each progression
    last = np.append(first[1:], len(at)) - 1
    own = np.cumsum(opens) - 1
    found = []
    for ahead in (1, 2, 3):
        other = np.minimum(own + ahead, len(first) - 1)
        begins = first[other]
        near = (own + ahead < len(first)) & (names[at[begins]] == names[at]) & (at[begins] - at < 2 * size)
        here, other, begins = np.flatnonzero(near), other[near], begins[near]
        if not len(here):
            break
        ends = last[other]
        # The run's start may cut the first progression, or its end the second; then the second's first or second member is a period away.
        for position, partner in ((here, begins), (here, np.minimum(begins + 1, ends)), (last[own[here]], ends)):
            found.append((at[position], at[partner] - at[position]))
    if not found:
        return at[:0], at[:0]
    position, period = (np.concatenate(x) for x in zip(*found))
    fits = (period >= size) & (period < 2 * size)
    position, period = position[fits], period[fits]
    order = np.lexsort((position, period))
    position, period = position[order], period[order]
    # Proposals of one period whose factors touch belong to one stretch.
    fresh = np.ones(len(position), bool)
    fresh[1:] = (np.diff(period) != 0) | (np.diff(position) > size)
    return position[fresh], period[fresh]


def _extent(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on, forwards (step 1), or before them, backwards (step -1)."""
    n, length = len(levels[0]) - 1, np.zeros(len(a), "i8")
    for k in range(len(levels) - 1, -1, -1):
        shift = length if step > 0 else -length - (1 << k)
        x, y = a + shift, b + shift
        x, y = np.where((x < 0) | (x > n), n, x), np.where((y < 0) | (y > n), n, y)
        length += ((levels[k][x] >= 0) & (levels[k][x] == levels[k][y])).astype("i8") << k
    return length


def maximal_runs(words: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in a sequence of word numbers, by start, then period; -1 breaks runs."""
    levels = basic_factors(words)
    position, period = (np.concatenate(x) for x in zip(*(_proposals(names[:-1], 1 << k) for k, names in enumerate(levels))))
    before = _extent(levels, position, position + period, -1)
    start, end = position - before, position + period + _extent(levels, position, position + period, 1)
    long = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def _search(texts: pa.Array, least: int) -> pa.Array:
    """Runs and collapsed text of each of ``texts``, all searched as one sequence with breaks between them."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    real = pc.greater(pc.binary_length(words), 0)
    words, text = words.filter(real), text[real.to_numpy(zero_copy_only=False)]
    coded = words.dictionary_encode()
    n_words = np.bincount(text, minlength=len(texts))
    begins = np.cumsum(n_words) - n_words
    place = np.arange(len(words)) + text  # a break after every text
    sequence = np.full(len(words) + len(texts), -1, "i8")
    # Words count as equal within a text only, so what texts share needs no names.
    sequence[place] = text * len(coded.dictionary) + coded.indices.to_numpy()
    start, length, period = maximal_runs(sequence, least)
    change = np.zeros(len(sequence) + 1, "i8")
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[place] == 0
    owner = np.searchsorted(begins + np.arange(len(texts)), start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - begins[owner] - owner), pa.array(length), pa.array(period)], fields=list(_RUN))
    ends = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    left = pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[kept], minlength=len(texts)))]), pa.int32())
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept))), " ")
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, runs, type=pa.list_(_RUN)), collapsed], fields=list(_FOUND))


def periodic_runs(text: Column, least: int = LEAST_WORDS) -> Column:
    """Column: struct of ``runs`` (start, length and period in words) and ``collapsed``, the text with each run's repeats left out.

    Words are stretches without ASCII white space.  A run is a stretch of at least ``least`` words and two periods in which words a
    period apart are the same and which cannot be longer; its period is the smallest.  ``collapsed`` keeps the first period
    of every run and the words outside runs, joined by single spaces.  Null and wordless texts have no runs and collapse to "".
    """

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype="i8")
            cuts = np.unique(np.searchsorted(sizes, np.arange(0, (sizes[-1] if len(sizes) else 0) + 1, TOGETHER_BYTES), side="left"))
            cuts = np.unique(np.concatenate([[0], cuts, [len(texts)]]))
            yield pa.concat_arrays([_search(texts[a:b], least) for a, b in zip(cuts[:-1], cuts[1:])] or [pa.array([], _FOUND)])

    return F.arrow_udf(search, "runs array<struct<start:long,length:long,period:long>>, collapsed string")(text)

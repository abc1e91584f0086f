"""Token ids of whole texts from a byte-level BPE vocabulary, encoding each distinct word of a batch once.

A byte-level BPE never merges across a space that stands between two other
characters: the space opens the next piece.  So a text can be cut before its
spaces and each distinct cut encoded once per batch, which saves most of the
work on natural text.  Only where white space meets white space do cuts matter;
such texts are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Texts are encoded in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 12 << 20
#: Words joined into one call of the tokenizer.
JOINED = 200


def load_spec(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file as text, read where the job starts and shipped to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of ``column``, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype="i8")
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


class WordwiseEncoder:
    """Encodes lists of texts to one flat array of ids with offsets, strings of special tokens as the tokenizer does by default."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core already
        self.tokenizer = Tokenizer.from_str(spec)
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # Ġ stands for a space

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), "u4"), np.array([len(ids) for ids in found], "i8")

    def _encode_spaced(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words with a space before each; none begins or ends with white space."""
        ids, _ = self._encode([" " + " ".join(words[k:k + JOINED]) for k in range(0, len(words), JOINED)])
        return ids, np.diff(np.flatnonzero(self.opens_word[ids]), append=len(ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text i has ids[offsets[i]:offsets[i + 1]]; null counts as empty."""
        texts = pc.fill_null(texts, "")
        cut = pc.split_pattern(texts, " ")
        starts = cut.offsets.to_numpy().astype("i8") - cut.offsets[0].as_py()
        coded = cut.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = coded.indices.to_numpy().astype("i8")
        heads = starts[:-1]
        opens = np.array([not w or w[0].isspace() for w in words], bool)
        ends = np.array([not w or w[-1].isspace() for w in words], bool)
        meets = np.zeros(len(codes), bool)
        meets[1:] = opens[codes[1:]] & ends[codes[:-1]]
        meets[heads] = False
        whole = np.unique(np.searchsorted(starts, np.flatnonzero(meets), side="right") - 1)
        plain = ~(opens | ends)
        order = np.argsort(~plain, kind="stable")
        n_plain = int(plain.sum())
        first, which = np.unique(codes[heads], return_inverse=True)
        # In order: plain words, other words, first words (no space before them), texts encoded whole, nothing.
        parts = [self._encode_spaced([words[i] for i in order[:n_plain]]),
                 self._encode([" " + words[i] for i in order[n_plain:]]),
                 self._encode([words[i] for i in first]),
                 self._encode([texts[int(i)].as_py() for i in whole]),
                 (np.empty(0, "u4"), np.zeros(1, "i8"))]
        pool, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
        place = np.empty(len(words), "i8")
        place[order] = np.arange(len(words))
        codes = place[codes]
        codes[heads] = len(words) + which
        for k, i in enumerate(whole):
            codes[starts[i]:starts[i + 1]] = len(sizes) - 1
            codes[starts[i]] = len(words) + len(first) + k
        begins, lengths = np.cumsum(sizes) - sizes, sizes[codes]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        take = np.arange(totals[-1], dtype="i4")
        take += np.repeat((begins[codes] - totals[:-1]).astype("i4"), lengths)
        return pool[take], totals[starts]


def encode_documents(texts: pa.Array, encoder: WordwiseEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``encode``, with ``end_id`` after the ids of every document."""
    ids, offsets = encoder.encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

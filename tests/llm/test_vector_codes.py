"""Vector codes against plain loops over all entries."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronoweave.llm import vector_codes
from chronoweave.llm.vector_codes import compress, compressed_vectors, distinct_parts, nearest_entries


def plain(vectors):
    """Codes, errors and codebooks of integer vectors in ascending order of id, by comparing every part with every entry."""
    parts = np.array(vectors, "i8").reshape(len(vectors), 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()

    def assigned():
        distances = ((parts[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2)

    for _ in range(2):
        codes, _ = assigned()
        for p in range(16):
            for entry in range(books.shape[1]):
                mine = parts[codes[:, p] == entry, p]
                if len(mine):
                    books[p, entry] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    codes, distances = assigned()
    return codes, distances.sum(axis=1), books


@pytest.mark.parametrize("block", [1, 7, 2048])
def test_a_traversal_finds_the_nearest_entries(monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rng = np.random.default_rng(5)
    for width in (1, 2, 4):
        parts, place, weights = distinct_parts(rng.integers(-6, 6, (500, width)))
        entries = rng.integers(-6, 6, (20, width))
        codes, errors = nearest_entries(parts, entries)
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (codes == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()
        assert weights.sum() == 500 and (np.bincount(place) == weights).all()


def test_odd_rows(spark):
    rng = np.random.default_rng(6)
    good = [(i, (rng.integers(-900, 900, 32) / 256).tolist()) for i in range(150)]
    good += [(200, good[0][1]), (200, good[0][1]), (None, good[3][1])]
    bad = [(1000, None), (1001, [None] * 32), (1002, [math.nan] * 32), (1003, [1.0] * 31 + [math.inf]), (1004, [])]
    rows = spark.createDataFrame(good[::-1] + bad + [(1005, [0.5] * 16)], "id long, v array<float>").withColumns({c: F.lit("own") for c in ("vector", "at")})
    coded, books = compress(rows, "id", "v")
    codes, errors, expected = plain([[math.floor(256 * x) for x in v] for _, v in good])
    assert (books == expected).all()
    got = sorted(((r["id"], bytes(r["code"]), r["error"]) for r in coded.collect() if r["code"] is not None), key=repr)
    assert got == sorted(((i, bytes(c.tolist()), e) for (i, _), c, e in zip(good, codes, errors.tolist())), key=repr)
    assert [r["id"] for r in coded.filter("code is null").collect()] == [1005]
    assert compress(rows.limit(0), "id", "v")[0].count() == 0


def test_embeddings(spark, table_dir):
    rows = spark.read.parquet(f"{table_dir}/embeddings.parquet").orderBy("vec_id", "embedding").collect()
    rows = [r for r in rows if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    codes, errors, books = plain([[math.floor(256 * x) for x in r["embedding"]] for r in rows])
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    by_label = {}
    for r, e in zip(rows, errors.tolist()):
        by_label[r["label"]] = by_label.get(r["label"], 0) + e
    expected = [(r["vec_id"], bytes(c.tolist()).hex(), e, by_label[r["label"]], digest) for r, c, e in zip(rows, codes, errors.tolist())]
    assert sorted(map(tuple, compressed_vectors(spark, table_dir).collect()), key=repr) == sorted(expected, key=repr)

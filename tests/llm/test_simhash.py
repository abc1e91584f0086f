"""SimHash groups against a brute-force comparison of all pairs."""

import random

import xxhash

from chronoweave.llm.components import connected_components
from chronoweave.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicates


def groups(nodes, links):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    by = {}
    for n, low in lowest.items():
        by.setdefault(low, set()).add(n)
    return sorted(map(sorted, by.values()))


def components_of(rows):
    by = {}
    for node, component in rows:
        by.setdefault(component, set()).add(node)
    return sorted(map(sorted, by.values()))


def test_components_over_several_rounds(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    df = spark.createDataFrame(links + [(7, 7), (None, 3)], "a long, b long")
    for task_links in (1_000, 40):
        assert components_of(map(tuple, connected_components(df, task_links).collect())) == groups({n for link in links for n in link}, links)
    assert connected_components(df.limit(0)).count() == 0


def test_no_link_is_lost_in_small_tiles(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(6))) for b in base for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert links
    for tile in (1024, 3):
        found = [tuple(r) for r in link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), tile=tile).collect()]
        assert groups(signed, found) == groups(signed, links)


def test_odd_texts(spark):
    long = "word " * 30_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a B"), (6, long), (7, long + "end"), (8, "É b"), (8, "É b"), (None, "lone text")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = {r["doc_id"]: (r["print"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found[1] == found[2] == found[3] == (0, 1)
    assert found[4] == found[5] == (xxhash.xxh64_intdigest("a b", 42) - (1 << 64) * (xxhash.xxh64_intdigest("a b", 42) >> 63), 4)
    assert found[6][1] == found[7][1] == 6
    kept = drop_near_duplicates(docs)
    assert sorted(r["doc_id"] or 99 for r in kept.collect()) == [1, 4, 6, 8, 99] and kept.columns == docs.columns
    # Different texts stay whatever their ids; of copies the one with the smallest id does.
    rows = [(1, "red green blue"), (1, "one two three"), (None, "four five six"), (None, "seven eight nine"), (None, "one two three"), (5, "four five six")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([rows[0], rows[1], rows[3], rows[5]], key=repr)
    assert near_duplicates(docs.limit(0)).count() == 0

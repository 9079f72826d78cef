import random
import re

import numpy as np
import xxhash
from helpers import components

from flowlab.llm import simhash
from flowlab.llm.components import connected_components


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts(seed=1, groups=12):
    rng = random.Random(seed)
    out = []
    for _ in range(groups):
        words = ["".join(rng.choices("abcdeÄß", k=rng.randint(1, 6))) for _ in range(rng.choice([1, 3, 60, 300]))]
        for _ in range(rng.randint(1, 5)):
            near = list(words)
            near[rng.randrange(len(near))] = "Changed"
            out.append(" ".join(near))
    return out + ["", None, " \t\n", "One", "one", "a\x0bb\x0cc\rd e", "no\u00a0break here at all"]


def test_fingerprint_matches_a_plain_count_of_bits():
    for text in texts():
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


def test_covering_masks_miss_no_pair_within_the_radius():
    masks, rng = simhash.covering_masks(4), random.Random(0)
    assert len(masks) == 31
    for _ in range(5000):
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        assert any(m & flips == 0 for m in masks)


def test_groups_equal_comparing_all_pairs(spark):
    rows = list(enumerate(texts(), 5)) + [(900, "One"), (900, "One")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = simhash.simhash_groups(df).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{prints[i]:016x}", want[i]) for i in prints}


def test_crowded_buckets_lose_no_link(spark):
    rng = np.random.default_rng(3)
    values = set()
    for centre in rng.integers(0, 2 ** 63, 4):
        for _ in range(40):
            flips = sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False))
            values.add(int(centre) ^ flips)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = components(values, lambda a, b: (a ^ b).bit_count() <= 4)
    for limit in (10, 50_000):
        found = connected_components(simhash.link_fingerprints(df, 4, bucket_limit=limit))
        got = {r.node: r.component for r in found.collect()}
        assert {v: got.get(v, v) for v in values} == want


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

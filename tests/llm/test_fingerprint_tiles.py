"""SimHash links and fingerprints against brute force, where tiles and blocks of shingles are many."""

import random

import numpy as np
import pytest
import xxhash

from simlake.llm import simhash


def plain_fingerprint(text, shingle):
    """The definition, one bit at a time."""
    words = text.lower().split()
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [1, 7, 1 << 16])
def test_fingerprints_match_the_definition(monkeypatch, block):
    monkeypatch.setattr(simhash, "SHINGLES", block)
    rng = random.Random(1)
    for words in (0, 1, 2, 3, 4, 8, 9, 40):
        text = " ".join(rng.choice(["a", "Bb", "c"]) for _ in range(words))
        assert simhash.fingerprint(text, 3) == plain_fingerprint(text, 3)


def test_links_of_a_file_with_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 32)
    rng = np.random.default_rng(3)
    # Equal in the lower 40 bits, so that several files hold all of them.
    prints = np.unique(rng.integers(0, 1 << 18, 500, dtype=np.uint64) << np.uint64(40))
    links = simhash.fingerprint_links(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long"), 2).toPandas()

    def groups(pairs):
        least = {int(p): int(p) for p in prints}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(least[a], least[b])
                changed |= least[a] != low or least[b] != low
                least[a] = least[b] = low
        return least

    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2)
    assert groups(list(zip(links["a"], links["b"]))) == groups(list(zip(prints[i].tolist(), prints[j].tolist())))

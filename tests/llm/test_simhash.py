import random
import re

import numpy as np
import xxhash

from txnlens.llm import simhash

SCHEMA = "doc_id long, text string, lang string, a long, fp long"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values):
    """Smallest id reachable over links of at most two bits, by comparing all pairs."""
    root = {k: k for k, _ in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(values):
        for b, y in values[:i]:
            if (x ^ y).bit_count() <= 2:
                ra, rb = find(a), find(b)
                root[max(ra, rb)] = min(ra, rb)
    return {k: find(k) for k, _ in values}


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abÉcdE\x1f") for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += [t.replace("a", "A") + end for t in texts[:25] for end in ("", "\n", " tail")]
    texts += [None, "", " \t\n", "one", "one two", "One  TWO", "x y z " * 3000]
    rows = [(3 * i, t, None, 1, 2) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t, *_ in rows]
    assert {i: r["fingerprint"] % 2**64 for i, r in got.items()} == dict(prints)
    assert {i: r["component_id"] for i, r in got.items()} == plain_components(prints)


def cluster(seed, n):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-2**63, 2**63 - 1, 6)
    flips = [1 << int(b) for b in rng.integers(0, 63, (n, 3)).ravel()]
    values = {int(centres[i % 6]) ^ flips[3 * i] ^ flips[3 * i + 1] ^ (flips[3 * i + 2] if i % 3 else 0)
              for i in range(n)}
    return sorted(values)


def test_crowded_groups_lose_no_link(spark):
    from txnlens.llm import links
    fps = cluster(1, 400)
    want = plain_components([(f, f % 2**64) for f in fps])
    frame = spark.createDataFrame([(f,) for f in fps], "fp long")
    for limit in (20_000, 5):
        found = {r["node"]: r["root"] for r in
                 links.components(simhash.near_links(frame, group_limit=limit), "test").collect()}
        assert {f: found.get(f, f) for f in fps} == want


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d", None, 0, 0), (5, "a b c d", None, 0, 0), (5, "a b c d", None, 0, 0),
            (None, "quite another text", None, 0, 0)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in got) == [(-1, -1), (-1, 5), (5, 5), (5, 5)]

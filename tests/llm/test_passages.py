import random

import pytest

from txnlens.llm import lines, paragraphs, passages

SCHEMA = "doc_id long, text string, lines string, line string"


def plain_set(line):
    words = line.split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else None


def similar(a, b):
    return len(a & b) >= 0.8 * len(a | b) - 1e-9


def sample():
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz")
    pool = [[word() for _ in range(rng.choice([1, 2, 4, 5, 6, 30, 60, 90]))] for _ in range(40)]
    rows = []
    for i in range(120):
        chosen = []
        for _ in range(rng.randint(0, 5)):
            w = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                w[rng.randrange(len(w))] = word()
            chosen.append(rng.choice([" ", "  "]).join(w))
        rows.append((5 * i, "\n".join(chosen + [""] * rng.randint(0, 2)), None, None))
    return rows


def placed(rows):
    return [(d, k, s) for d, t, *_ in rows for k, x in enumerate((t or "").split("\n")) if (s := plain_set(x))]


@pytest.mark.parametrize("limit", [5000, 6])
def test_lines_match_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(passages, "GROUP_LIMIT", limit)
    rows = sample()
    flat = placed(rows)
    want = {(d, k) for i, (d, k, s) in enumerate(flat) if any(similar(s, t) for _, _, t in flat[:i])}
    docs = spark.createDataFrame(rows, SCHEMA)
    found = lines.repeated_lines(docs)
    assert {(r["doc_id"], k) for r in found.collect() for k in r["lines"]} == want
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in lines.remove_lines(docs, found).collect()}
    for d, t, *_ in rows:
        left = [x for k, x in enumerate(t.split("\n")) if (d, k) not in want]
        assert got[d] == ("\n".join(left), len(t.split("\n")) - len(left))


def test_paragraph_groups(spark):
    rows = sample()
    flat = placed(rows)
    root = list(range(len(flat)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(flat)):
        for j in range(i):
            if similar(flat[i][2], flat[j][2]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    want = {(d, k): flat[find(i)][:2] for i, (d, k, _) in enumerate(flat) if find(i) != i}
    got = {(r["doc_id"], r["paragraph"]): (r["kept_doc_id"], r["kept_paragraph"])
           for r in paragraphs.repeated_paragraphs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(set(got.items()) & set(want.items())) >= 0.99 * len(want) and set(got) <= set(want)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    docs = spark.createDataFrame([(None, "same line", None, None), (2, "same line\n\n", None, None), (3, None, None, None),
                                  (4, "", None, None), (5, long, None, None), (6, long + " end", None, None)], SCHEMA)
    got = {r["doc_id"]: r["lines"] for r in lines.repeated_lines(docs).collect()}
    assert got == {None: [0], 6: [0]}
    assert {r["doc_id"]: r["kept_doc_id"] for r in paragraphs.repeated_paragraphs(docs).collect()} == {None: 2, 6: 5}
    assert lines.remove_lines(docs, lines.repeated_lines(docs)).where("doc_id is null").first()["text"] == ""
    assert lines.repeated_lines(docs.limit(0)).count() == 0
    assert paragraphs.repeated_paragraphs(docs.limit(0)).count() == 0


def test_rows_without_an_id_keep_their_own_lines(spark):
    docs = spark.createDataFrame([(1, "a line that repeats", None, None), (None, "a line that repeats\nred", None, None),
                                  (None, "a clean line\nblue", None, None)], SCHEMA)
    got = lines.remove_lines(docs, lines.repeated_lines(docs)).collect()
    assert sorted((r["text"], r["lines_removed"]) for r in got) == [("a clean line\nblue", 0), ("a line that repeats", 0), ("red", 1)]


def test_passages_inside_longer_paragraphs(spark):
    rng = random.Random(8)
    text = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(n)]
    shared = [text(n) for n in (50, 50, 55, 70, 120)] + [text(12)]
    rows = []
    for i in range(60):
        parts = [text(rng.randint(60, 150)) for _ in range(rng.randint(1, 3))]
        for p in parts[:2]:
            at = rng.randrange(len(p))
            p[at:at] = rng.choice(shared)
        rows.append((i, "\n".join(map(" ".join, parts)), None, None))
    long = " ".join(text(30_000))
    rows += [(100, long, None, None), (None, "x " * 70 + long[:2000], None, None), (102, None, None, None), (103, "", None, None)]
    flat = [((d is None, d or 0, k), x.split()) for d, t, *_ in rows for k, x in enumerate((t or "").split("\n"))]
    runs = {p: {tuple(w[i:i + 50]) for i in range(len(w) - 49)} for p, w in flat}
    seen, want = set(), set()
    for p in sorted(runs):
        if runs[p] & seen:
            want.add(p)
        seen |= runs[p]
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = paragraphs.repeated_paragraphs(docs)
    assert whole.count() == 0
    words, got = dict(flat), set()
    for r in paragraphs.repeated_passages(docs, whole).collect():
        here = (r["doc_id"] is None, r["doc_id"] or 0, r["paragraph"])
        kept = (r["kept_doc_id"] is None, r["kept_doc_id"] or 0, r["kept_paragraph"])
        passage = words[here][r["first_word"]:r["first_word"] + r["words"]]
        assert kept < here and len(passage) >= 20 and " ".join(passage) in " ".join(words[kept])
        got.add(here)
    assert got == want and len(want) > 40
    assert paragraphs.repeated_passages(docs.limit(0), whole).count() == 0


def test_passages_leave_removed_paragraphs_out(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, None, None), (2, text, None, None),
                                  (3, " ".join(f"n{i}" for i in range(60)) + " " + text, None, None)], SCHEMA)
    whole = paragraphs.repeated_paragraphs(docs)
    assert [r["doc_id"] for r in whole.collect()] == [2]
    assert {(r["doc_id"], r["kept_doc_id"]) for r in paragraphs.repeated_passages(docs, whole).collect()} == {(3, 1)}

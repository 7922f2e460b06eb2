import random
import re
from collections import Counter

from txnlens.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, distance string, n_words string"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), failed)


def test_statistics_match_plain_counts(spark, data_dir):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice(["a", "b", "é🙂", " ", " ", "\n", "\t", "\x1f", "#", " a b a "]) for _ in range(
        rng.randint(0, 300))), "en", "s", None, None) for i in range(200)]
    rows += [(900, None, None, None, None, None), (901, "", None, "s", None, None), (902, "a b c " * 50_000, "en", None, None, None)]
    got = {r[0]: tuple(r[1:7]) for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {d: plain(t) for d, t, *_ in rows}
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    got = {r[0]: tuple(r[1:7]) for r in quality.judge(docs).collect()}
    assert got == {r["doc_id"]: plain(r["text"]) for r in docs.collect()}


def test_rejects_what_lies_outside_the_bulk(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    text = lambda tail="": " ".join(word() + tail for _ in range(rng.choice([60, 200, 900])))
    rows = [(i, text("***" if i % 10 == 0 else ""), f"l{i % 2}", None, None, None) for i in range(600)]
    got = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: i % 10 != 0 for i in range(600)}
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rejects_texts_with_many_symbols(spark):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))

    def text(symbols):
        words = [word() for _ in range(rng.choice([200, 400, 900]))]
        return " ".join(w + "#" * (k in symbols or symbols == {-1} and k % 2 == 0) for k, w in enumerate(words))

    # Every tenth text has about 8% symbols, every other tenth a single one, the rest none.
    rows = [(i, text({0: {-1}, 5: {7}}.get(i % 10, set())), "en", "s", None, None) for i in range(600)]
    got = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: i % 10 != 0 for i in range(600)}

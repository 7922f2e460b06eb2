import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from txnlens.llm import jobs, token_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain(rows, vocabulary):
    """Ids of each text with the end id, and how many come before, in order of doc_id."""
    tokenizer, start, out = Tokenizer.from_file(vocabulary), 0, {}
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        out[doc_id] = start, ids
        start += len(ids)
    return out


def test_round_trip(spark, vocabulary):
    words = "In the beginning — était 漢字 <|endoftext|> 12 \r\n\t ".split(" ")
    rng = np.random.default_rng(1)
    rows = [(int(i) * 3, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(500)]
    rows += [(10_001, None), (10_002, ""), (10_003, "long " * 60_000), (-4, " \0 ")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, position int, file string")
    index = token_files.write(docs.repartition(7), vocabulary)
    want = plain(rows, vocabulary)
    assert {r["doc_id"]: (r["start"], r["ids"]) for r in token_files.read(index).collect()} == want
    # Any single document can be read by its place alone.
    place = index.where("doc_id = 10002").first()
    assert token_files.Reader(place["file"])[place["position"]].tolist() == [0]
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.digest(index).collect()}
    assert sums == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, (_, ids) in want.items()}


def test_cut_texts_give_the_ids_of_whole_ones(vocabulary):
    """Texts made up from all kinds of characters that the split pattern tells apart."""
    tokenizer, plain_tokenizer = token_files.ByteTokenizer(vocabulary), Tokenizer.from_file(vocabulary)
    rng = np.random.default_rng(6)
    parts = ["a", "Word", "7", "12", " ", " ", "  ", "\n", "\t", "\r\n", ".", ",", "'", "'s", "'LL", "\u00e9", "\u00a0", "\u3000", "\u2028",
             "\u2014", "\u5b57", "\x00", "\x1c", "\x85", "\U0001f600", "_", "<|", "\u0663"]
    for _ in range(300):
        texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(40)] + [None]
        flat, offsets = tokenizer.encode(pa.array(texts))
        want = [plain_tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [flat[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == want


def test_rows_without_or_with_the_same_id(spark, vocabulary):
    docs = spark.createDataFrame([(None, "a"), (None, "b c"), (7, "same"), (7, "same"), (7, None)], "doc_id long, text string")
    got = token_files.read(token_files.write(docs, vocabulary)).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, None, 7, 7, 7]
    assert [r["start"] for r in got] == np.cumsum([0] + [r["n_tokens"] for r in got])[:-1].tolist()


def test_no_documents(spark, vocabulary):
    assert token_files.digest(token_files.write(spark.createDataFrame([], "doc_id long, text string"), vocabulary)).count() == 0


def test_whole_table(spark, data_dir, vocabulary):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = plain([tuple(r) for r in docs], vocabulary)
    got = jobs.token_id_files(spark, root).collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in got} == {
        i: (s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, (s, ids) in want.items()}

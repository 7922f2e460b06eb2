import hashlib

import zstandard

from txnlens.llm import warc

SCHEMA = "page_id long, url string, html string, first long, digest string"


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2000)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3000)
    body = ["é" * 50, "é" * 49 + "x", None, "", "a\r\n\r\nb: c", "x" * 100_000, "y" * 120]
    rows = [(3 * i + 1, None if i % 5 == 0 else f"http://a/{i}\n", body[i % 7], None, None) for i in range(100)]
    rows += [(None, "u", "y" * 120, None, None), (5007, "again", "z" * 200, None, None), (5007, "again", "z" * 200, None, None)]
    index = warc.write(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = warc.read(index).collect()
    assert len(got) == len(rows)
    by_id = {r["page_id"]: r for r in got}
    for page, url, html, *_ in rows[:100]:
        r, data = by_id[page], (html or "").encode()
        first = min(p for p, _, h, *_ in rows if p is not None and (h or "").encode() == data)
        refers = None if len(data) < 100 or page == first else first
        assert (r["payload_bytes"], r["payload_digest"], r["refers_to"]) == (len(data), hashlib.sha256(data).hexdigest(), refers)
        assert r["payload"] == (data if refers is None else None) and r["url"] == (url and url.replace("\n", "%0A"))
    assert [r["url"] for r in warc.read(index.where("page_id = 4")).collect()] == ["http://a/1%0A"]
    archives = [r[0] for r in index.select("archive").distinct().collect()]
    assert len(archives) > 3
    store, path = warc.open_store(archives[0])
    whole = zstandard.ZstdDecompressor().stream_reader(store.open_input_stream(path, compression=None), read_across_frames=True).read()
    assert whole.startswith(b"WARC/1.1\r\n")
    assert warc.read(warc.write(spark.createDataFrame([], SCHEMA))).count() == 0

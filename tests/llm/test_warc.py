"""Archives written and read back, and archives made by other means."""

import base64
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from sensorlake.llm.warc import archive_pages, archived_pages, read_warc


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected(rows, least_bytes=0):
    first = {}
    for page_id, _, html in rows:
        first[html or ""] = min(page_id, first.get(html or "", page_id))
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= least_bytes and first[html or ""] != page_id
        out.append((page_id, len(data), digest(data), "revisit" if again else "response", first[html or ""] if again else None))
    return sorted(out)


def test_round_trip(spark, tmp_path):
    rng = random.Random(6)
    rows = [(k, f"https://example.org/{k}", rng.choice(["<p>same</p>", "é漢", None, ""]) if k % 3 else "x" * rng.randint(0, 90_000) + "".join(rng.choices("abcé\n", k=3_000))) for k in range(120)]
    rows += [(500, None, "a"), (501, "bad\r\nWARC-Type: x\nurl", "a"), (-3, "u", "WARC/1.1\r\n\r\n" * 5_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as first_id", "'h' as hash").repartition(3)
    for least in (0, 4):
        path = f"file://{tmp_path}/archive{least}"
        archive_pages(pages, path, least)
        assert sorted(map(tuple, archived_pages(spark, path).collect())) == expected(rows, least)
    html = {row.record_id: row.payload for row in read_warc(spark, path).where("record_type = 'response'").collect()}
    texts = {f"<urn:page:{page_id}>": (text or "").encode() for page_id, _, text in rows}
    assert html and all(texts[record] == payload for record, payload in html.items())


def test_filters_reach_the_reader(spark, tmp_path):
    path = f"file://{tmp_path}/archive"
    archive_pages(spark.createDataFrame([(k, f"http://site{k % 2}/", "same") for k in range(10)], "page_id long, url string, html string"), path)
    found = read_warc(spark, path, "record_id", "record_type", "target_uri").where(F.col("record_type").isin("revisit", "other") & F.col("target_uri").startswith("http://site1"))
    assert found.count() == 5
    assert "Filter (" not in found._jdf.queryExecution().executedPlan().toString()


def test_other_archives_and_small_ranges(spark, tmp_path):
    def record(k):
        body = f"HTTP/1.1 200 OK\r\nServer: x\r\n\r\npage {k} ".encode() + b"\x1f\x8b\x08" * k
        return f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:{k}>\r\nContent-Type: application/http\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"

    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(record(k)) for k in range(50)))
    (tmp_path / "b.warc").write_bytes(b"".join(record(k) for k in range(50, 100)))
    (tmp_path / "_half.warc").write_bytes(record(7))
    read_warc(spark, str(tmp_path))
    rows = spark.read.format("warc").option("partitionBytes", 700).load(str(tmp_path)).collect()
    assert {row.record_id: row.payload for row in rows} == {f"<urn:x:{k}>": f"page {k} ".encode() + b"\x1f\x8b\x08" * k for k in range(100)}
    assert len(rows) == 100


def test_empty_table(spark, tmp_path):
    path = f"file://{tmp_path}/none"
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archived_pages(spark, path).count() == 0

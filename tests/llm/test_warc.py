import hashlib

from canopy.llm import warc


def test_round_trip_with_revisits(spark, tmp_path):
    long = "<p>é</p>" * 40
    rows = [(3, "http://a/\nb", long), (1, None, long), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long), (6, "u", "a\r\n\r\nWARC/1.1\r\n" * 20), (1, None, long)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    warc.register(spark)
    path = str(tmp_path / "archive")
    warc.archive_records(pages).write.format("warc").mode("append").save(path)
    got = spark.read.format("warc").load(path)
    digest = lambda t: "sha256:" + hashlib.sha256((t or "").encode()).hexdigest()
    want = [
        (f"urn:page:{p or ''}", "revisit" if h == long and p != 1 else "response", u and u.replace("\n", "%0A"), "urn:page:1" if h == long and p != 1 else None,
         digest(h), len((h or "").encode()), None if h == long and p != 1 else (h or "").encode())
        for p, u, h in rows
    ]
    plain = lambda r: (*r[:6], r[6] and bytes(r[6]) or r[6])
    assert sorted((plain(tuple(r)) for r in got.collect()), key=str) == sorted(((*w[:6], w[6]) for w in want), key=str)
    assert got.where("record_type = 'revisit' and payload is null").count() == 2
    assert got.where("record_type in ('response') and payload_bytes > 100").count() == 3


def test_excluded_payloads_are_not_read(tmp_path):
    row = dict(record_id="a", record_type="response", target_uri=None, refers_to=None, payload_digest=None, payload_bytes=5, payload=b"12345")
    with open(tmp_path / "x", "wb") as out:
        warc.write_record(out, row)
        warc.write_record(out, row | {"record_id": "b"})

    class Source:
        def __init__(self, file):
            self.file, self.bytes, self.readline, self.seek, self.tell = file, 0, file.readline, file.seek, file.tell

        def read(self, n):
            self.bytes += n
            return self.file.read(n)

    with open(tmp_path / "x", "rb") as file:
        source = Source(file)
        assert list(warc.read_records(source, lambda r: False)) == [] and source.bytes == 0


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.register(spark)
    warc.archive_records(pages).write.format("warc").mode("append").save(str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0

import gzip
import hashlib
from pathlib import Path

from gristmill.llm import warc

# Pages made up for the test.
LONG = "<p>same page</p>" * 80
PAGES = [(1, "http://a.org/1", LONG), (2, None, LONG), (3, "http://a.org/3 x\n", "short"),
         (4, "u", "short"), (5, "u", None), (6, "u", ""), (9, "ü", LONG), (7, "u", "é漢" * 5000),
         (8, "u", "\r\n\r\n" * 400), (10, "u", LONG + "x"), (11, "u", "y" * 999), (12, "u", "y" * 999)]


def _write(spark, folder, parts):
    df = spark.createDataFrame([(*p, "x") for p in PAGES],
                               "page_id long, url string, html string, shard string")
    return warc.write(df.repartition(parts), folder, shard_unit=1000, file_bytes=300)


def test_round_trip_with_revisits_and_equal_files_each_time(spark, scratch):
    manifest = _write(spark, f"file://{scratch}/a", 3)
    rows = {r.page_id: r for r in warc.read(manifest, f"file://{scratch}/a").collect()}
    assert len(rows) == len(PAGES)
    for page, url, html in PAGES:
        data = (html or "").encode()
        r = rows[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        refers = 9 if page in (1, 2) else None
        assert (r.record_type, r.refers_to) == ("revisit" if refers else "response", refers)
        assert r.payload == (None if refers else html or "")
    _write(spark, f"file://{scratch}/b", 5)
    files = lambda d: {p.name: p.read_bytes() for p in Path(scratch, d).glob("*.warc.gz")}
    assert files("a") == files("b") and len(files("a")) == manifest.count() > 3
    assert all(gzip.decompress(x).startswith(b"WARC/1.1\r\n") for x in files("a").values())
    assert not list(Path(scratch, "a").glob(".shard*.warc.gz.????????????????????????????????"))


def test_rows_that_repeat_an_id_or_have_none_are_written_each(spark, scratch):
    pages = [(1, "a", LONG), (1, "a", LONG), (1, "b", "short"), (None, "c", LONG), (None, None, None), (2, "d", LONG)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write(df, f"file://{scratch}/d", shard_unit=100)
    rows = [(r.page_id, r.url, r.record_type, r.refers_to) for r in
            warc.read(manifest, f"file://{scratch}/d").collect()]
    assert sorted(rows, key=str) == sorted([
        (1, "a", "revisit", 2), (1, "a", "revisit", 2), (1, "b", "response", None), (2, "d", "response", None),
        (None, "c", "revisit", 2), (None, None, "response", None)], key=str)


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    manifest = warc.write(df, f"file://{scratch}/c")
    assert warc.read(manifest, f"file://{scratch}/c").count() == 0

"""Archives written, compared and read back, from pages made up for the tests."""

import base64
import glob
import hashlib

from velomart.llm import warc
from velomart.llm.warc import read_archives, write_archives

PAGES = [(5, "http://a/1", "<p>same</p>"), (3, "http://a/2\r\nX: y", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "u", None),
         (2, "u", ""), (4, "http://é/", "é\r\n\r\nWARC/1.1\r\n" * 30000), (10**12, "http://b/", "far"), (7, "u", "x")]


def expected(least=0):
    first = {}
    for i, _, html in sorted(PAGES):
        first.setdefault(html or "", i)
    for i, _, html in PAGES:
        data = (html or "").encode()
        refers = first[html or ""] if first[html or ""] != i and len(data) >= least else None
        yield (i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if refers is not None else "response", refers)


def frame(spark, rows):
    return spark.createDataFrame([(*r, 0, "x") for r in rows], "page_id long, url string, html string, shard int, refers_to string")


def round_trip(spark, rows, folder, **options):
    manifest = write_archives(frame(spark, rows), folder, **options)
    return {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
            for r in read_archives(manifest, folder).collect()}, manifest


def test_round_trip_and_same_files(spark, tmp_path):
    got, _ = round_trip(spark, PAGES, f"{tmp_path}/a")
    assert got == set(expected())
    round_trip(spark, PAGES[::-1], f"file://{tmp_path}/b")
    names = [sorted(glob.glob(f"{tmp_path}/{x}/*.warc.gz")) for x in "ab"]
    assert names[0] and [open(f, "rb").read() for f in names[0]] == [open(f, "rb").read() for f in names[1]]
    assert not glob.glob(f"{tmp_path}/*/_temporary/*")


def test_files_end_at_their_size(spark, tmp_path):
    got, manifest = round_trip(spark, PAGES, f"{tmp_path}/a", file_bytes=500, least_payload=5)
    assert got == set(expected(5)) and manifest.count() > 3


def test_clustered_ids_are_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "LEAST_RANGE", 1000)
    pages = [(i, "u", f"{i:0100d}") for start in (-5, 7 << 40) for i in range(start, start + 100)] + [(2**62, "u", "far")]
    got, manifest = round_trip(spark, pages, f"{tmp_path}/a")
    assert {row[0] for row in got} == {page[0] for page in pages}
    assert manifest.count() >= 15 and max(r.n_records for r in manifest.collect()) <= 20


def test_empty_table(spark, tmp_path):
    assert round_trip(spark, [], f"{tmp_path}/a")[0] == set()

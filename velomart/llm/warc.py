"""Web archives (WARC) from a table of pages, written in parallel and always the same.

Pages are cut into ranges of ``page_id`` of about equal size, one task writes a range, and a
file ends when its compressed size is reached.  Neither the files nor their names depend on the
cluster or on retries: a task writes under a temporary name of its own, a manifest lists what the
successful tasks wrote, and only listed files get their final name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.stored import Workspace, table
from velomart.llm.words import slices

#: Compressed size at which a file ends.
FILE_BYTES = 512 << 20
#: Payload of a range: the total over RANGES, but within these limits.
RANGES, LEAST_RANGE, LARGEST_RANGE = 512, 4 << 20, 1 << 30
#: Pieces of the id range whose sizes are counted at once to find equal ranges.
STEPS = 4096

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "shard long, part long, temporary string, name string, n_records long, n_bytes long"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:x-page:{page_id}>"


def _safe(url: str | None) -> str:
    """A URL that fits on a header line; a page without one gets its own kind of address."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else "about:blank"


def record(page_id: int, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One record with fresh headers and digests; a revisit holds the response's headers only."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", _safe(url)), ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"),
              ("WARC-Block-Digest", f"sha1:{_digest(block)}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", _record_id(refers_to)), ("WARC-Profile", _PROFILE)]
    fields.append(("Content-Length", str(len(block))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _packed(data: bytes) -> bytes:
    return gzip.compress(data, compresslevel=6, mtime=0)


def _writer(folder: str, date: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        attempt, done = uuid.uuid4().hex, []
        shard, part, out, count, size, refers_to = None, 0, None, 0, 0, None

        def close():
            if out:
                out.close()
                done.append((shard, part, f"{attempt}-{shard}-{part}", f"pages-{shard:06d}-{part:04d}.warc.gz", count, size))
        for batch in batches:
            for rows in slices(batch, "html"):
                for row in rows.to_pylist():
                    if row["refers_to"] is not None:  # announces that the next page is a revisit
                        refers_to = row["refers_to"]
                        continue
                    if out is None or row["shard"] != shard or size >= file_bytes:
                        close()
                        part = part + 1 if row["shard"] == shard else 0
                        shard, count, size = row["shard"], 0, 0
                        out = store.open_output_stream(f"{root}/_temporary/{attempt}-{shard}-{part}")
                    packed = _packed(record(row["page_id"], row["url"], row["html"], refers_to, date))
                    refers_to = None
                    out.write(packed)
                    count, size = count + 1, size + len(packed)
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)],
                                             names=["shard", "part", "temporary", "name", "n_records", "n_bytes"])
    return run


def _renamer(folder: str):
    """Give listed files their final names; a file renamed by an earlier attempt is left alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, name in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                if store.get_file_info(f"{root}/_temporary/{temporary}").type == fs.FileType.File:
                    store.move(f"{root}/_temporary/{temporary}", f"{root}/{name}")
            yield batch
    return run


def _shards(pages: DataFrame) -> list[int]:
    """The first ``page_id`` of each of some ranges with about equal payload."""
    bounds = pages.agg(F.min("page_id"), F.max("page_id"), F.sum("n_bytes")).first()
    if bounds[0] is None:
        return []
    low, high, total = bounds
    count = max(1, -(-total // min(LARGEST_RANGE, max(LEAST_RANGE, total // RANGES))))
    # A step is all ids with the same leading bits.  One that holds much of a range is cut by further bits.
    sizes, bits = {}, max(0, (high - low).bit_length() - STEPS.bit_length() + 1)
    rows = pages
    while True:
        found = rows.groupBy(F.shiftright("page_id", bits).alias("step")).agg(F.sum("n_bytes").alias("n")).collect()  # about STEPS
        heavy = {row.step for row in found if bits and row.n * 4 * count > total}
        sizes.update((row.step << bits, row.n) for row in found if row.step not in heavy)
        if not heavy:
            break
        rows = rows.where(F.shiftright("page_id", bits).isin(heavy))
        bits = max(0, bits - max(1, (STEPS // len(heavy)).bit_length() - 1))
    before, starts = 0, {}
    for start, n in sorted(sizes.items()):
        starts.setdefault(min(count - 1, before * count // max(1, total)), start)
        before += n
    return list(starts.values())


def write_archives(pages: DataFrame, folder: str, least_payload: int = 0, file_bytes: int = FILE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page and return the manifest: name, records and bytes of each file.

    ``pages`` needs ``page_id`` (long, unique), ``url`` and ``html``; other columns are ignored.  The
    payload is the HTML in UTF-8, empty for NULL.  Of pages with equal payloads of at least
    ``least_payload`` bytes, the one with the smallest ``page_id`` is written in full and the others
    refer to it.  ``folder`` is a new folder on storage that all executors reach.  An empty table
    writes no file.  ``date`` stands in every record, so that equal pages give equal files.
    """
    work = Workspace(pages.sparkSession, "archives")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    digests = work.keep(rows.select("page_id", F.octet_length(html).cast("long").alias("n_bytes"), F.sha1(html.cast("binary")).alias("sha1")),
                        "digests")
    repeated = (digests.where(F.col("n_bytes") >= least_payload).groupBy("sha1", "n_bytes")
                .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1"))
    revisits = (digests.join(repeated, ["sha1", "n_bytes"]).where("page_id <> refers_to").select("page_id", "refers_to"))
    starts = _shards(digests)
    if not starts:
        return work.keep(pages.sparkSession.createDataFrame([], _MANIFEST), "manifest").drop("temporary")
    shard = F.size(F.filter(F.lit(starts).cast("array<long>"), lambda start: start <= F.col("page_id"))).cast("long") - 1
    shards = len(starts)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/_temporary", recursive=True)
    # Revisits travel as rows that sort before their pages, so the HTML is shuffled once and never joined.
    written = (rows.unionByName(revisits, allowMissingColumns=True).withColumn("shard", shard)
               .repartition(shards, "shard").sortWithinPartitions("shard", "page_id", F.col("refers_to").asc_nulls_last())
               .mapInArrow(_writer(folder, date, file_bytes), _MANIFEST))
    # The table of written files is complete before any file gets its name.
    listed = work.keep(written, "written")
    return work.keep(listed.repartition(shards, "name").mapInArrow(_renamer(folder), _MANIFEST), "manifest").drop("temporary")


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    out = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed archive stream."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        fields = _fields(iter(stream.readline, b""))
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed files: identity, URL, payload size and digest, kind, and what it refers to.

    Digests of blocks and of whole payloads are computed anew, and a mismatch is an error.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, block in read_records(stream):
                        rows.append(_described(fields, block))
                        if len(rows) == 5000:
                            yield _batch(rows, names)
                            rows = []
                if rows:
                    yield _batch(rows, names)
    files = manifest.select("name")
    return files.repartition(max(1, manifest.count()), "name").mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), types)], names=names)


def _described(fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-block-digest"] != f"sha1:{_digest(block)}" or fields["warc-type"] == "response" and digest != _digest(payload):
        raise ValueError(f"wrong digest in record {fields['warc-record-id']}")
    refers = fields.get("warc-refers-to")
    size = int(_fields(iter(http.split(b"\r\n")[1:]))["content-length"])
    return (int(fields["warc-record-id"][12:-1]), fields["warc-target-uri"], size, digest, fields["warc-type"],
            int(refers[12:-1]) if refers else None)


def run_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``pages`` as web archives and return the records read back from them."""
    folder = Workspace(spark, "archive-files").folder
    manifest = write_archives(table(spark, tables_dir, "pages"), folder)
    return (read_archives(manifest, folder)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))

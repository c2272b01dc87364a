"""Web archives: write captures as WARC records, and put records together to captures again.

Each capture is three records, as crawlers write them: the response (or a revisit, where an
earlier response had the same payload), and the request and metadata, which name the response
in ``WARC-Concurrent-To``. Every record is a gzip member of its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcast.llm.storage import create, open_file
from sparkcast.llm.words import table
from sparkcast.session import new_subdir, settle, ship_package

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = ("record_type string, record_id string, concurrent_to string, refers_to string, url string, "
           "payload_digest string, payload_bytes long, fields string, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, name: str, block: bytes, **more: str | None) -> bytes:
    """One record as a gzip member; header names have ``_`` for ``-``."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", **{k.replace("_", "-"): v for k, v in more.items()}}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    raw = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    return gzip.compress(raw, compresslevel=4, mtime=0)


def capture_name(path: str, place: int, part: str) -> str:
    """Id of a record, made of its file and place there, so that no two captures share one."""
    return f"urn:capture:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{place}')}:{part}"


def address_of(url: str | None) -> str:
    return quote(url or "", safe="%/:=&?~#+!$,;'@()*[]")


def write_captures(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a capture per row of ``pages`` (``page_id, url, html``); returns ``path, n_captures`` of the files.

    Of captures with equal payloads of at least ``least_revisit_bytes``, that with the smallest
    page id is the response and the others revisit it; smaller payloads are always responses. A null
    html is an empty payload, a null url an empty address; rows without an id are responses. A revisit
    names the response's address in its header, and its page id in the metadata.
    ``date`` stands for the time of capture, which the table lacks.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    p = pages.select("page_id", "url", payload.alias("payload"))
    sums = settle(p.where(F.length("payload") >= least_revisit_bytes)
                  .select("page_id", "url", F.sha1("payload").alias("sum")), "payload-sums")
    first = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    firsts = sums.groupBy("sum").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # found on narrow rows, so that pages with a frequent payload are not gathered with their html
    again = (sums.join(firsts, "sum").where(F.col("page_id") > F.col("first.page_id"))
             .select("page_id", "sum", "first").distinct())
    p = p.withColumn("sum", F.sha1("payload")).join(again, ["page_id", "sum"], "left").drop("sum")

    def run(batches):
        out, path, n = None, None, 0
        for b in batches:
            for page, url, body, first in zip(*(b.column(c).to_pylist() for c in ("page_id", "url", "payload", "first"))):
                if out is None:
                    path, out = create(folder, "captures", ".warc.gz")
                    out.write(record("warcinfo", f"urn:file:{path.rpartition('/')[2]}", b"format: WARC File Format 1.1\r\n",
                                     WARC_Date=date, Content_Type="application/warc-fields"))
                address = address_of(url)
                name, kind = capture_name(path, n, "response"), "response" if first is None else "revisit"
                common = {"WARC_Date": date, "WARC_Target_URI": address}
                sha = digest(body)
                more = {} if first is None else {
                    "WARC_Refers_To_Target_URI": address_of(first["url"]), "WARC_Refers_To_Date": date,
                    "WARC_Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                out.write(record(kind, name, HTTP + (body if first is None else b""), **common, **more,
                                 WARC_Payload_Digest=f"sha1:{sha}", Content_Type="application/http; msgtype=response"))
                host, _, rest = address.partition("://")[2].partition("/")
                out.write(record("request", capture_name(path, n, "request"), f"GET /{rest} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(),
                                 **common, WARC_Concurrent_To=f"<{name}>", Content_Type="application/http; msgtype=request"))
                fields = f"page-id: {'' if page is None else page}\r\npayload-bytes: {len(body)}\r\n"
                if first is not None:
                    fields += f"refers-to-page-id: {first['page_id']}\r\n"
                out.write(record("metadata", capture_name(path, n, "metadata"), fields.encode(), **common,
                                 WARC_Concurrent_To=f"<{name}>", Content_Type="application/warc-fields"))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "n_captures": n}])

    return settle(p.mapInArrow(run, "path string, n_captures long"), "archives")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive, one at a time."""
    with gzip.GzipFile(fileobj=stream) as f:
        while line := f.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("not a WARC record")
            head = {}
            while (line := f.readline().strip()):
                key, _, value = line.decode("utf-8", "replace").partition(":")
                head[key.strip().lower()] = value.strip()
            yield head, f.read(int(head["content-length"]))


def read_records(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``files`` (``path``), but for those about the files themselves.

    Digest and size of a response are taken from its payload as read; a revisit's digest is the
    one it names. Without ``payloads`` the payloads stay behind.
    """
    ship_package(files.sparkSession)
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary()]

    def run(batches):
        def batch(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for b in batches:
            for path in b.column("path").to_pylist():
                rows, held = [], 0
                with open_file(path) as stream:
                    for head, block in parse_records(stream):
                        kind = head.get("warc-type")
                        if kind == "warcinfo":
                            continue
                        body = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                        sha = digest(body) if body is not None else head.get("warc-payload-digest", "").rpartition(":")[2] or None
                        ids = [head[k].strip("<>") if k in head else None
                               for k in ("warc-record-id", "warc-concurrent-to", "warc-refers-to")]
                        rows.append((kind, *ids, head.get("warc-target-uri"), sha, None if body is None else len(body),
                                     None if body is not None else block.decode("utf-8", "replace"), body if payloads else None))
                        held += len(block) * payloads + 300
                        if held > 8_000_000:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    return files.select("path").repartitionByRange(max(files.count(), 1), "path").mapInArrow(run, RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: structs ``response`` (or revisit), ``request`` and ``metadata``.

    Records belong to the one that they name as concurrent. A struct is null if its record is missing.
    """
    def part(*kinds: str):
        return F.first(F.when(F.col("record_type").isin(*kinds), F.struct(*[c.split()[0] for c in RECORDS.split(", ")])), True)

    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture"))
            .agg(part("response", "revisit").alias("response"), part("request").alias("request"), part("metadata").alias("metadata")))


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and report each capture as read back from the archives."""
    files = write_captures(table(spark, folder, "pages"), new_subdir(spark, "web-archive"))
    captures = assemble(read_records(files, payloads=False))

    def field(name: str):
        return F.regexp_extract("metadata.fields", rf"(?m)^{name}: (\d+|-\d+)", 1)

    return captures.select(
        field("page-id").try_cast("long").alias("page_id"),
        F.coalesce("response.payload_bytes", field("payload-bytes").try_cast("long")).alias("payload_bytes"),
        "response.payload_digest", "response.record_type",
        field("refers-to-page-id").try_cast("long").alias("refers_to"))

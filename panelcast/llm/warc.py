"""Write crawled pages as WARC archives and index them in global order by an external merge.

Every archive gets a run, its captures sorted by URL key and time. The key space
is cut into ranges, and for each range one task merges the matching slices of all
runs with a loser tree, so the captures come out ordered over all archives while a
task holds one block of each run.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import create, locate, open_mapped
from panelcast.session import materialize

MIN_REVISIT_BYTES = 1000
CRAWL_TIME = "2000-01-01T00:00:00Z"
COMPRESSION = 4
READ_BYTES = 1 << 20
RUN_BLOCK = 2048
KEYS_PER_RUN = 16
MAX_SAMPLED_KEYS = 20_000
CAPTURES_PER_RANGE = 50_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("archive", pa.string()), ("position", pa.int64())])
CAPTURE_DDL = ("key string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
               "archive string, position long")


def record_id(page_id: int | None) -> str:
    """A record's URN, from which ``page_of`` reads the page id."""
    value = 0 if page_id is None else 1 << 64 | page_id % (1 << 64)
    return f"<urn:uuid:{uuid.UUID(int=value)}>"


def page_of(urn: str) -> int | None:
    value = uuid.UUID(urn[len("<urn:uuid:"):-1]).int
    return (value + (1 << 63)) % (1 << 64) - (1 << 63) if value >> 64 else None


def url_key(url: str) -> str:
    """Host with its parts reversed, then path and query, all in lower case; scheme, www and fragment don't count."""
    try:
        parts = urlsplit(url.strip().lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return quote(url.lower())
    host = ",".join(reversed(re.sub(r"^www\d*\.", "", host).split("."))) + (f":{port}" if port else "")
    return quote(f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe="/,)?&=:%+;@")


def to_record(page: dict) -> bytes:
    """A WARC record; a revisit holds the response's HTTP header without the payload."""
    payload, revisit = page["payload"] or b"", page["original"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page["page_id"])),
              ("WARC-Date", page["captured"] or CRAWL_TIME),
              *([("WARC-Target-URI", quote(page["url"], safe=":/?#[]@!$&'()*+,;=%~"))] if page["url"] else []),
              ("WARC-Payload-Digest", "sha1:" + b32encode(bytes.fromhex(page["digest"])).decode()),
              *([("WARC-Refers-To", record_id(page["original"])), ("WARC-Profile", REVISIT_PROFILE)] if revisit else []),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


def read_records(path: str) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of each record of an archive, read in order."""
    with open_mapped(path) as file:
        position, data = 0, file.read(READ_BYTES)
        while data:
            member, record, used = zlib.decompressobj(31), [], 0
            while not member.eof:
                record.append(member.decompress(data))
                used += len(data) - len(member.unused_data)
                data = member.unused_data or file.read(READ_BYTES)
                if not data and not member.eof:
                    raise ValueError(f"{path} ends within the record at {position}")
            head, _, block = b"".join(record).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield position, fields, block[:int(fields["Content-Length"])]
            position += used


def to_capture(archive: str, position: int, fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    stated = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    digest = stated if revisit else hashlib.sha1(payload).hexdigest()
    if digest != stated:
        raise ValueError(f"the record at {position} of {archive} doesn't match its digest")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1]) if revisit else len(payload)
    page = page_of(fields["WARC-Record-ID"])
    time = re.sub(r"\D", "", fields["WARC-Date"])[:14]
    order = 0 if page is None else page + (1 << 63)
    return (f"{url_key(fields.get('WARC-Target-URI', ''))} {time} {order:020d}", page, size, digest, fields["WARC-Type"],
            page_of(fields["WARC-Refers-To"]) if revisit else None, archive, position)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", time_column: str | None = None) -> DataFrame:
    """Write one record per page and return the table of archives (column archive).

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the largest id
    is a response and the others revisit it; rows that share that id are all responses.
    Null payloads are empty, a null url gives no target URI, a null time the crawl's.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        (F.date_format(time_column, "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_column else F.lit(None).cast("string")).alias("captured"))
    repeated = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.join(repeated, "digest", "left").withColumn(
        "original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, out = f"{folder.rstrip('/')}/archive-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            out = out or create(archive)
            for i in range(batch.num_rows):
                member = zlib.compressobj(COMPRESSION, wbits=31)
                out.write(member.compress(to_record(batch.slice(i, 1).to_pylist()[0])) + member.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [archive]})

    return materialize(marked.mapInArrow(write, "archive string"))


class LoserTree:
    """Merges sorted iterators of tuples; each inner node keeps the loser of its match, so a step replays one path."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs, n = runs, len(runs)
        self.heads = [next(run, None) for run in runs]
        winners, self.losers = [0] * n + list(range(n)), [0] * n
        for node in range(n - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if n > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or x is not None and (x[0], a) < (y[0], b)

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            run = self.winner
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], run):
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.winner = run


def read_run(path: str, low: str | None, high: str | None) -> Iterator[tuple]:
    """Captures of a run with low <= key < high, one block at a time.

    Parquet keeps no statistics of keys over 4,096 bytes, so such a block is always read.
    """
    with open_mapped(path) as file:
        run = pq.ParquetFile(file)
        for block in range(run.num_row_groups):
            keys = run.metadata.row_group(block).column(0).statistics
            if keys is None or not keys.has_min_max or (high is None or keys.min < high) and (low is None or keys.max >= low):
                rows = [tuple(row.values()) for row in run.read_row_group(block).to_pylist()]
                first = 0 if low is None else bisect_left(rows, low, key=lambda row: row[0])
                last = len(rows) if high is None else bisect_left(rows, high, key=lambda row: row[0])
                yield from rows[first:last]


def index_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read archives back and return their captures in order of URL key, time and page id.

    Columns: key, page_id, payload_bytes, payload_digest (SHA-1 in hex), record_type,
    refers_to, archive and position (where the record begins). Payload digests are
    worked out from what was read. Partitions follow each other in key order.
    """
    folder = folder.rstrip("/")

    def sort_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (archive for batch in batches for archive in batch.column(0).to_pylist()):
            captures = sorted((to_capture(archive, *record) for record in read_records(archive)), key=lambda row: row[0])
            path = f"{folder}/run-{uuid.uuid4().hex}.parquet"
            with create(path) as out, pq.ParquetWriter(out, CAPTURE) as writer:
                for at in range(0, len(captures), RUN_BLOCK):
                    columns = zip(*captures[at:at + RUN_BLOCK])
                    writer.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, CAPTURE)], schema=CAPTURE))
            keys = [captures[i * len(captures) // KEYS_PER_RUN][0] for i in range(KEYS_PER_RUN)]
            yield pa.RecordBatch.from_pylist([{"path": path, "captures": len(captures), "keys": keys}])

    # One archive a task: a stated number of partitions is kept, however small their rows are.
    runs = materialize(archives.repartitionByRange(max(1, archives.count()), "archive").mapInArrow(
        sort_run, "path string, captures long, keys array<string>"))
    n_runs, captures = runs.agg(F.count("*"), F.sum("captures")).first()
    listing = f"{folder}/runs-{uuid.uuid4().hex}"
    runs.select("path").write.parquet(listing)
    share = min(1.0, MAX_SAMPLED_KEYS / max(1, n_runs * KEYS_PER_RUN))
    keys = sorted(row[0] for row in runs.select(F.explode("keys")).sample(share, seed=1).collect())
    ranges = min((captures or 0) // CAPTURES_PER_RANGE + archives.sparkSession.sparkContext.defaultParallelism, len(keys) or 1)
    cuts = sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []
    bounds = [None, *cuts, None]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (number for batch in batches for number in batch.column(0).to_pylist()):
            files, name = locate(listing)
            paths = sorted(pq.read_table(name, filesystem=files).column("path").to_pylist()) if n_runs else []
            merged = iter(LoserTree([read_run(path, bounds[number], bounds[number + 1]) for path in paths]))
            while rows := [row for row, _ in zip(merged, range(RUN_BLOCK))]:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CAPTURE)], schema=CAPTURE)

    return archives.sparkSession.range(0, len(bounds) - 1, 1, len(bounds) - 1).mapInArrow(merge, CAPTURE_DDL)

"""Web archives: WARC files, a two-level capture index over them, and reading back.

Pages are written as WARC 1.1 records, one gzip member each, so a record can be
read by its offset alone.  Payloads that occur more than once are stored once;
the other records are revisits that refer to it.

The index sorts captures by reversed-host key (``com,example,www)/path``) into
shards.  A shard file holds compressed blocks of index lines and, at its end, a
sparse directory with each block's first key.  A lookup picks the shard, then
the block, by binary search, and reads only those bytes; the records named
there are range reads too.  The driver holds one line per shard, and there are
no more shards than shuffle partitions.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import materialize, utf8, with_scheme
from quarry.sources.tables import new_work_dir

BLOCK_LINES = 3000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
PLACE = "url_key string, page_id bigint, path string, offset bigint, length bigint"
BLOCK = "url_key string, path string, offset bigint, length bigint"
SHARD = "first_key string, last_key string, path string, offset bigint, length bigint"


def url_key(url: str | None) -> str:
    """Sortable key of a URL: host reversed, then port, path and query; no scheme, ``www`` or fragment.

    A null URL has the empty key; text that is no URL is its own key, escaped.
    """
    plain = quote((url or "").strip(), safe="!$%&'()*+,-./:;=?@[]_~#")
    try:
        parts = urlsplit(plain.partition("#")[0])
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return plain
    if not host:
        return plain
    port = f":{port}" if port and port != {"http": 80, "https": 443}.get(parts.scheme) else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = f"urn:x-page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {digest}')}"
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{name}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!$%&'()*+,-./:;=?@[]_~#")))
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:x-page:{refers_to}>")]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """One uncompressed WARC record as a capture; a payload that does not match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:x-page:(-?\d+)>", fields.get(name, ""))) else None
    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload,
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _none(value):
    return None if pd.isna(value) else int(value)


class _Ranges:
    """Byte ranges of files, the last file kept open."""

    def __init__(self):
        self.path, self.file = None, None

    def read(self, path: str, offset: int, length: int) -> bytes:
        if path != self.path:
            files, name = FileSystem.from_uri(path)
            self.path, self.file = path, files.open_input_file(name)
        return self.file.read_at(length, offset)


def write_records(pages: DataFrame, root: str, min_repeat_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", max_file_bytes: int = 1 << 30) -> DataFrame:
    """Write ``page_id, url, html`` rows as WARC files under ``root``; returns where each record lies.

    Of equal payloads of at least ``min_repeat_bytes`` bytes, the one with the
    largest page_id is stored and the others refer to it.  A null html is an
    empty payload.  Rows repeated whole under the largest id are stored each
    time; where no copy has an id, all are.  File names are unique to a task
    attempt, and only files of attempts that Spark accepted are ever listed.
    """
    root = with_scheme(pages.sparkSession, root)
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), utf8("html").alias("payload"))
    keyed = rows.withColumns({"sha": F.sha1("payload"), "size": F.octet_length("payload")})
    repeats = keyed.where(F.col("size") >= min_repeat_bytes).groupBy("sha", "size").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    # Written first: usually few, so that joining them need not move the payloads.
    repeats = materialize(repeats.where("n > 1 AND kept IS NOT NULL").drop("n"), "archive-repeats")
    marked = keyed.join(repeats, ["sha", "size"], "left").select(
        "page_id", F.col("url").cast("binary").alias("url"), "payload", F.expr("CASE WHEN page_id IS DISTINCT FROM kept THEN kept END").alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = FileSystem.from_uri(root)
        files.create_dir(folder, recursive=True)
        out, name, at = None, None, 0
        try:
            for batch in batches:
                places = []
                for page_id, url, payload, refers_to in batch.itertuples(index=False):
                    if out is None or at >= max_file_bytes:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{folder}/{name}", compression=None)
                    url = None if url is None else url.decode("utf-8", "replace")
                    data = gzip.compress(_record(_none(page_id), url, payload, _digest(payload), _none(refers_to), date), 5, mtime=0)
                    out.write(data)
                    places.append((url_key(url), _none(page_id), f"{root}/{name}", at, len(data)))
                    at += len(data)
                yield pd.DataFrame(places, columns=["url_key", "page_id", "path", "offset", "length"]).astype({"page_id": "Int64"})
        finally:
            if out is not None:
                out.close()

    return materialize(marked.mapInPandas(write, PLACE), "archive-places")


@dataclass
class CaptureIndex:
    """Index shards in key order: first and last key, file, and where its directory lies."""

    shards: list[tuple[str, str, str, int, int]]

    def blocks(self, keys: DataFrame) -> DataFrame:
        """The index blocks that can hold each ``url_key`` of ``keys``, by binary search."""
        shards = self.shards
        first, last = [s[0] for s in shards], [s[1] for s in shards]

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ranges, loaded, directory, starts = _Ranges(), None, [], []
            for batch in batches:
                found = []
                for key in batch["url_key"]:
                    for number in range(bisect_left(last, key), bisect_right(first, key)):
                        if number != loaded:
                            directory = json.loads(gzip.decompress(ranges.read(*shards[number][2:])))
                            loaded, starts = number, [d[0] for d in directory]
                        # A key can begin inside the block before the first one that starts with it.
                        for _, offset, length in directory[max(0, bisect_left(starts, key) - 1) : bisect_right(starts, key)]:
                            found.append((key, shards[number][2], offset, length))
                yield pd.DataFrame(found, columns=["url_key", "path", "offset", "length"])

        wanted = keys.select("url_key").where("url_key IS NOT NULL").distinct()
        return wanted.repartitionByRange("url_key").sortWithinPartitions("url_key").mapInPandas(find, BLOCK)

    def places(self, keys: DataFrame) -> DataFrame:
        """Where the records of each ``url_key`` of ``keys`` lie."""

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ranges, at, lines = _Ranges(), None, {}
            for batch in batches:
                found = []
                for key, *block in batch.itertuples(index=False):
                    if block != at:
                        at, lines = block, {}
                        for line in gzip.decompress(ranges.read(*block)).decode().splitlines():
                            name, *place = line.split("\t")
                            lines.setdefault(name, []).append(place)
                    found += [(key, int(p) if p else None, path, int(o), int(n)) for p, path, o, n in lines.get(key, ())]
                yield pd.DataFrame(found, columns=["url_key", "page_id", "path", "offset", "length"]).astype({"page_id": "Int64"})

        return self.blocks(keys).repartition("path", "offset").sortWithinPartitions("path", "offset").mapInPandas(read, PLACE)


def build_index(places: DataFrame, root: str, block_lines: int = BLOCK_LINES) -> CaptureIndex:
    """Sort record places by key into shard files of compressed blocks under ``root``.

    Ties are ordered by place, so one URL with any number of captures spreads
    over as many blocks and shards as it needs.
    """
    root = with_scheme(places.sparkSession, root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = FileSystem.from_uri(root)
        directory, lines, at, last, out = [], [], 0, "", None
        name = f"{uuid.uuid4().hex}.cdx.gz"

        def flush():
            nonlocal at, out
            if out is None:
                files.create_dir(folder, recursive=True)
                out = files.open_output_stream(f"{folder}/{name}", compression=None)
            data = gzip.compress("\n".join(lines).encode(), 5, mtime=0)
            out.write(data)
            directory.append((lines[0].partition("\t")[0], at, len(data)))
            at += len(data)
            lines.clear()

        for batch in batches:
            for key, page_id, path, offset, length in batch.itertuples(index=False):
                lines.append(f"{key}\t{'' if pd.isna(page_id) else int(page_id)}\t{path}\t{offset}\t{length}")
                last = key
                if len(lines) == block_lines:
                    flush()
        if lines:
            flush()
        if out is not None:
            tail = gzip.compress(json.dumps(directory).encode(), 5, mtime=0)
            out.write(tail)
            out.close()
            yield pd.DataFrame([(directory[0][0], last, f"{root}/{name}", at, len(tail))], columns=["first_key", "last_key", "path", "offset", "length"])

    order = ["url_key", "path", "offset"]
    shards = materialize(places.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(write, SHARD), "archive-shards")
    return CaptureIndex(sorted(tuple(s) for s in shards.collect()))


def read_records(places: DataFrame) -> DataFrame:
    """Read the records at ``path, offset, length``: one capture per row, a revisit's payload null."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranges = _Ranges()
        for batch in batches:
            for at in range(0, len(batch), 200):
                found = [parse_record(gzip.decompress(ranges.read(*p))) for p in batch.iloc[at : at + 200].itertuples(index=False)]
                yield pd.DataFrame(found).astype({"page_id": "Int64", "refers_to": "Int64"})

    wanted = places.select("path", "offset", "length")
    # A place is a few bytes and its record may be large: a fixed number of tasks, never merged by their input's size.
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return wanted.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset").mapInPandas(read, CAPTURE)


@dataclass
class Archive:
    """WARC files and their index."""

    index: CaptureIndex

    def captures(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """All captures of the URLs in a column, each URL looked up once; a null URL finds captures without one."""

        @F.pandas_udf("string")
        def key(texts: pd.Series) -> pd.Series:
            return pd.Series([url_key(None if t is None else t.decode("utf-8", "replace")) for t in texts], dtype=object)

        wanted = urls.select(F.col(url).cast("string").cast("binary").alias("url")).distinct().select(key("url").alias("url_key"))
        return read_records(self.index.places(wanted))


def archive_pages(pages: DataFrame, min_repeat_bytes: int = 0) -> Archive:
    """Write pages as WARC files in the session's shared work folder and index them."""
    root = new_work_dir(pages.sparkSession, "archive")
    return Archive(build_index(write_records(pages, f"{root}/records", min_repeat_bytes), f"{root}/index"))

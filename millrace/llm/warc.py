"""Web archives with a two-level capture index.

``write_archives`` stores pages as WARC records, each compressed by itself, so a
record can be read by its file, offset and length. Of pages with equal payloads
one is stored in full and the others as revisits of it.

``write_index`` sorts the captures by reversed-host URL key (``com,example)/a``),
so that the captures of a site lie together, and writes them as compressed
blocks of ``BLOCK`` lines. Each index file ends with a sparse directory: the
first key of each block and where it is. ``find_captures`` picks the files by
their first keys, binary-searches a file's directory, and reads only the blocks
that can hold a key. ``read_captures`` then reads just the records found.

Tasks write and read through ``pyarrow.fs``, so the folder can be any shared
storage that it knows. A task that runs twice leaves a file that no index names.
"""

from __future__ import annotations

import gzip
import json
import uuid
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import stored

BLOCK = 2000
ROWS_PER_ARCHIVE = 20_000

CAPTURE = "url_key string, page_id long, archive string, offset long, length long"
LINE_ENDS = b"\r\n\r\n"


def clean_url(url: str | None) -> str:
    """The URL without white space, control and non-ASCII characters."""
    return quote(url or "", safe="%/:=&?~#+!$,;'@()*[]")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host names reversed, then path and query; no scheme, ``www.`` or fragment."""
    try:
        parts = urlsplit(clean_url(url))
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # such as an unclosed bracket in the host
        return clean_url(url)
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}"


def _record(page: dict, date: str) -> bytes:
    payload = (page["html"] or "").encode()
    revisit = page["response_id"] != page["page_id"] and not pd.isna(page["response_id"])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block = http + LINE_ENDS + (b"" if revisit else payload)
    ident = "" if pd.isna(page["page_id"]) else int(page["page_id"])
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{ident}>",
            f"WARC-Target-URI: {clean_url(page['url'])}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{int(page['response_id'])}>"]
    return gzip.compress("\r\n".join(head).encode() + LINE_ENDS + block + LINE_ENDS, 5, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of one WARC record and its payload."""
    head, _, rest = data.partition(LINE_ENDS)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(LINE_ENDS)
    ident = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    return {"page_id": ident("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_bytes": int(http.rsplit(b": ", 1)[1]), "refers_to": ident("WARC-Refers-To"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": payload}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id, url, html`` rows as archives; returns the place of every capture.

    A null page is empty and a null URL is an empty one. Of equal payloads, the
    page with the largest id is the response; if all ids are null, each row is.
    Repeated rows are repeated records. An empty table gives no captures.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    responses = stored(pages.groupBy("digest").agg(F.max("page_id").alias("response_id")), "responses")
    fields = ["page_id", "url", "html", "digest", "response_id"]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, name, offset, rows = None, "", 0, 0
        for batch in batches:
            places = []
            for page in batch[fields].to_dict("records"):
                if out is None or rows >= ROWS_PER_ARCHIVE:
                    if out is not None:
                        out.close()
                    name, offset, rows = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(name, compression=None)
                record = _record(page, date)
                out.write(record)
                places.append((url_key(page["url"]), page["page_id"], name, offset, len(record)))
                offset, rows = offset + len(record), rows + 1
            frame = pd.DataFrame(places, columns=["url_key", "page_id", "archive", "offset", "length"])
            yield frame.astype({"page_id": "Int64"})
        if out is not None:
            out.close()

    return stored(pages.join(responses, "digest").select(*fields).mapInPandas(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted index; returns its files with their first keys."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, directory, lines, offset = f"{root}/{uuid.uuid4().hex}.cdx", [], [], 0
        with store.open_output_stream(name, compression=None) as out:
            def flush() -> int:
                data = gzip.compress("\n".join(json.dumps(x) for x in lines).encode(), 5, mtime=0)
                directory.append((lines[0][0], offset, len(data)))
                out.write(data)
                lines.clear()
                return len(data)

            for batch in batches:
                ids = [None if pd.isna(x) else int(x) for x in batch["page_id"]]
                for line in zip(batch["url_key"], ids, batch["archive"], batch["offset"].tolist(),
                                batch["length"].tolist()):
                    lines.append(line)
                    if len(lines) == BLOCK:
                        offset += flush()
            if lines:
                flush()
            footer = gzip.compress(json.dumps(directory).encode(), mtime=0)
            out.write(footer + len(footer).to_bytes(8, "little"))
        if directory:
            yield pd.DataFrame({"first_key": [directory[0][0]], "file": [name]})

    # The row's place takes part in the order, so that captures of one very common URL fill several files.
    ordered = captures.repartitionByRange("url_key", "archive", "offset").sortWithinPartitions("url_key", "archive", "offset")
    return stored(ordered.mapInPandas(write, "first_key string, file string"), "index-files")


def _directory(file) -> list[list]:
    size = file.size()
    length = int.from_bytes(file.read_at(8, size - 8), "little")
    return json.loads(gzip.decompress(file.read_at(length, size - 8 - length)))


def find_captures(keys: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """All captures of the URL keys in the one column of ``keys``, which are distinct."""
    # One row for each index file; a file covers a whole task's share of the captures.
    files = sorted((r.first_key, r.file) for r in index.collect())
    fences = [key for key, _ in files]
    held = keys.sparkSession.sparkContext.broadcast((fences, [name for _, name in files]))

    @F.pandas_udf("array<string>")
    def files_of(found: pd.Series) -> pd.Series:
        fences, names = held.value
        return pd.Series([names[max(0, bisect_left(fences, k) - 1):bisect_right(fences, k)] for k in found], dtype=object)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        name, file, directory, firsts, at, block = None, None, [], [], -1, {}
        for batch in batches:
            found = []
            for wanted, key in zip(batch["file"], batch["url_key"]):
                if wanted != name:
                    name, file, at = wanted, store.open_input_file(wanted), -1
                    directory = _directory(file)
                    firsts = [d[0] for d in directory]
                for number in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                    if number != at:
                        _, offset, length = directory[number]
                        block, at = {}, number
                        for line in gzip.decompress(file.read_at(length, offset)).decode().split("\n"):
                            capture = json.loads(line)
                            block.setdefault(capture[0], []).append(capture)
                    found += block.get(key, [])
            frame = pd.DataFrame(found, columns=["url_key", "page_id", "archive", "offset", "length"])
            yield frame.astype({"page_id": "Int64"})

    return (keys.toDF("url_key").withColumn("file", F.explode(files_of("url_key")))
            .repartition("file").sortWithinPartitions("file", "url_key").mapInPandas(search, CAPTURE))


def read_captures(captures: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """The records at the given places, read by range; their payloads only if asked for."""
    schema = ("page_id long, url string, record_type string, payload_bytes long, refers_to long, "
              "payload_digest string" + ", payload binary" * payloads)
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            records = []
            for archive, offset, length in zip(batch["archive"], batch["offset"].tolist(), batch["length"].tolist()):
                if archive != name:
                    name, file = archive, store.open_input_file(archive)
                record = parse_record(gzip.decompress(file.read_at(length, offset)))
                records.append([record[n] for n in names])
            frame = pd.DataFrame(records, columns=names)
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    part = F.floor(F.col("offset") / (64 << 20))
    return (captures.repartition("archive", part).sortWithinPartitions("archive", "offset").mapInPandas(read, schema))


def url_keys(pages: DataFrame) -> DataFrame:
    """The distinct URL keys of a table with a column ``url``."""
    @F.pandas_udf("string")
    def key(urls: pd.Series) -> pd.Series:
        return urls.map(url_key)

    return pages.select(key("url").alias("url_key")).distinct()

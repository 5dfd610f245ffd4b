"""Web pages as WARC archives with an index, and reading them back by byte range.

Writing returns the index: file, offset, length, address and payload digest of
every record. Readers choose records there, and each task then reads its part
of the index in file order, joining neighbouring records to one larger read.
Payloads that occur more than once are stored once; the others are revisits.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = "key long, url string, file string, offset long, length long, payload_digest string, record_type string"
RECORD = "key long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
# Archive bytes that a task reads together.
TASK_BYTES = 8 << 20
# Records closer together than GAP are read at once, up to READ bytes.
GAP, READ = 1 << 16, 1 << 23


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = refers_to is not None
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(record: bytes) -> tuple:
    """A compressed record as the columns of ``RECORD``."""
    head, _, block = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def key(name: str) -> int | None:
        value = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value else None

    text = payload.decode() if fields["WARC-Type"] == "response" else None
    return key("WARC-Record-ID"), size, digest, fields["WARC-Type"], key("WARC-Refers-To"), text


def write_archive(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write ``pages`` as WARC files into the new folder ``folder`` of a file
    system that all executors share, and return the index, stored there too.

    Of records with equal payloads of at least ``least_bytes``, that with the
    smallest id is the response and the others revisit it. A null html is an
    empty payload, a null url ``about:blank``. A row with a null id is always a
    response, as are rows that repeat the response's id. Files that a lost task
    left behind are in no index row and so are never read.
    """
    source = pages.select(F.col(id_col).cast("long").alias("key"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = source.select("key", F.sha1(payload).alias("sha"), F.length(payload).alias("n")).filter(F.col("n") >= least_bytes)
    first = digests.groupBy("sha", "n").agg(F.min("key").alias("refers_to"), F.max("key").alias("last")).filter("refers_to < last")
    revisits = digests.join(first, ["sha", "n"]).filter("key > refers_to").select("key", "refers_to").distinct()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        files, top = FileSystem.from_uri(folder)
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        offset = 0
        with files.open_output_stream(f"{top}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for key, url, html, to in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                    data = (html or "").encode()
                    to = None if to is None else int(to)
                    record = warc_record(None if key is None else int(key), url, data, to, date)
                    out.write(record)
                    kind = "response" if to is None else "revisit"
                    rows.append((key, url, name, offset, len(record), payload_digest(data), kind))
                    offset += len(record)
                yield pd.DataFrame(rows, columns=["key", "url", "file", "offset", "length", "payload_digest", "record_type"])

    shared, top = FileSystem.from_uri(folder)
    shared.create_dir(top)
    written = source.join(revisits, "key", "left").select("key", "url", "html", "refers_to").mapInPandas(run, INDEX)
    written.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_ranges(rows: pd.DataFrame, files: FileSystem, top: str) -> Iterator[bytes]:
    """The records of index rows sorted by file and offset, read in few pieces."""
    near = (rows["file"] == rows["file"].shift()) & (rows["offset"] - (rows["offset"] + rows["length"]).shift() <= GAP)
    starts = (~near).cumsum()
    for _, run in rows.groupby([starts, (rows["offset"] // READ)], sort=False):
        begin = run["offset"].iloc[0]
        end = run["offset"].iloc[-1] + run["length"].iloc[-1]
        with files.open_input_file(f"{top}/{run['file'].iloc[0]}") as data:
            piece = data.read_at(end - begin, begin)
        for offset, length in zip(run["offset"] - begin, run["length"], strict=True):
            yield piece[offset : offset + length]


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists: id, size and digest of the payload,
    record type, the response that a revisit refers to, and the payload (null
    for revisits). Payloads are checked against size and digest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, top = FileSystem.from_uri(folder)
        for batch in batches:
            rows, held = [], 0
            for record in read_ranges(batch, files, top):
                rows.append(parse_record(record))
                held += rows[-1][1]
                if held >= READ:
                    yield pd.DataFrame(rows, columns=RECORD_COLUMNS, dtype=object)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=RECORD_COLUMNS, dtype=object)

    # Stretches of about equal size are dealt out, so that the tasks grow with the
    # archive and not with its small index.
    stretch = F.floor(F.col("offset") / TASK_BYTES)
    chosen = index.select("file", "offset", "length")
    tasks = chosen.select("file", stretch).distinct().count()
    return chosen.repartition(max(tasks, 1), "file", stretch).sortWithinPartitions("file", "offset").mapInPandas(run, RECORD)


RECORD_COLUMNS = [field.split()[0] for field in RECORD.split(", ")]

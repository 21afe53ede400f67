"""Web archives (WARC): written by parallel tasks, and read in parallel from any point of a file.

A record's payload may hold text that looks like the start of a record.  So a
task that begins in the middle of a file can't trust what it finds there.  Tasks
therefore only propose records and where the next one would begin; those that
can be reached from the start of the file are the records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlytics.llm.files import located, new_folder, sent_if_small

MAGIC = b"WARC/1.0\r\n"
#: Bytes of a file that one task looks through, and bytes read beyond them at first, for a record head that goes on there.
RANGE, HEAD = 8 << 20, 1 << 16
_PRINTABLE = "".join(map(chr, range(33, 127)))
RECORD = "id string, record_type string, refers_to string, uri string, payload_bytes bigint, payload_digest string, payload binary, path string, offset bigint"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, key: object, uri: str | None, payload: bytes, refers_to: object = None) -> bytes:
    """One record.  A revisit names the record with the same payload and has none of its own."""
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:record:{key}>"), ("WARC-Payload-Digest", "sha1:" + sha1_base32(payload))]
    if uri is not None:
        head.append(("WARC-Target-URI", quote(uri, safe=_PRINTABLE)))
    if kind == "revisit":
        head += [("WARC-Refers-To", f"<urn:record:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"), ("X-Payload-Length", len(payload))]
        payload = b""
    lines = [f"{k}: {v}\r\n" for k, v in [*head, ("Content-Length", len(payload))]]
    return MAGIC + "".join(lines).encode() + b"\r\n" + payload + b"\r\n\r\n"


def head_end(data: bytes, at: int) -> int | None:
    """Where the empty line after the record head at ``at`` is; -1 if other lines than fields come first, None if ``data`` ends before."""
    line = at + len(MAGIC)
    while (stop := data.find(b"\r\n", line)) > line:
        if data.find(b":", line, stop) < 0 and data[line] not in b" \t":
            return -1
        line = stop + 2
    return None if stop < 0 else stop


def parse_head(data: bytes, at: int) -> tuple[dict[str, str], int, int] | None:
    """The fields of a record's head at ``at``, where its payload begins, and where the next record begins."""
    end = head_end(data, at) if data.startswith(MAGIC, at) else -1
    if end is None or end < 0:
        return None
    fields = dict(line.partition(": ")[::2] for line in data[at + len(MAGIC) : end - 2].decode(errors="replace").split("\r\n"))
    length = fields.get("Content-Length", "")
    if not re.fullmatch("[0-9]{1,15}", length) or "WARC-Type" not in fields:
        return None
    return fields, end + 2, end + 6 + int(length)


def read_heads(file: pa.NativeFile, start: int, length: int, size: int) -> bytes:
    """``length`` bytes of a file from ``start``, and on to the end of every record head that begins in them."""
    data = file.read_at(min(length + HEAD, size - start), start)
    # All lines after the last beginning also follow the earlier ones, so no other head can go on for longer.
    last = data.rfind(MAGIC, 0, length + len(MAGIC) - 1)
    while last >= 0 and start + len(data) < size and head_end(data, last) is None:
        data += file.read_at(min(len(data), size - start - len(data)), start + len(data))
    return data


def write_archives(pages: DataFrame, key: str = "page_id", uri: str = "url", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one record per page, and return the files: ``path`` and ``bytes``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest key is a response and the others are revisits of it.  A null
    payload is empty.  Each task writes one file; a task that is run again writes
    a new one, and only files of finished tasks are returned.
    """
    spark = pages.sparkSession
    folder, kind = new_folder(spark, "warc"), pages.schema[key].dataType.simpleString()
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"), body.alias("payload"))
    digests = rows.where(F.octet_length("payload") >= least_bytes).select("key", F.sha1("payload").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(first, "digest").where("key != refers_to").select("key", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = located(folder)
        store.create_dir(path)
        name, size = f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    page, address, content, earlier = (c[i].as_py() for c in batch.columns)
                    size += out.write(data := record("response" if earlier is None else "revisit", page, address, content, earlier)) or len(data)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    joined = rows.join(sent_if_small(revisits), "key", "left").select("key", "uri", "payload", "refers_to")
    return joined.mapInArrow(write, "path string, bytes bigint").where("bytes > 0").checkpoint()


def candidates(data: bytes, start: int, end: int) -> dict[int, int]:
    """What looks like a record in ``data``, which begins at ``start`` of a file, up to ``end``.

    Maps each offset to where its chain of following records leaves the range.
    Chains that end at something other than a record are left out.
    """
    exits, found, at = {}, [], data.find(MAGIC)
    while 0 <= at < end - start:
        if head := parse_head(data, at):
            found.append((start + at, start + head[2]))
        at = data.find(MAGIC, at + 1)
    for offset, following in reversed(found):
        leaves = following if following >= end else exits.get(following)
        if leaves is not None:
            exits[offset] = leaves
    return exits


def read_archives(files: DataFrame, range_bytes: int = RANGE) -> DataFrame:
    """All records of the archives named in ``path``, with ``bytes`` the size of each file.

    Each record has ``id``, ``record_type``, ``refers_to``, ``uri``,
    ``payload_bytes`` and ``payload_digest`` of its full payload, the ``payload``
    (empty in revisits), ``path`` and ``offset``.  A file ends where no record
    follows the last one.  Tasks look through ``range_bytes`` of a file each.
    """
    ranges = files.select("path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("start"))
    n = ranges.count()
    # These rows are few and tiny, but each stands for a whole range to read: every core gets some, and no task more than 16.
    tasks = max(1, min(n, 2 * files.sparkSession.sparkContext.defaultParallelism), n // 16)
    ranges = ranges.repartition(tasks, "path", "start")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, place = located(path)
                with store.open_input_file(place) as file:
                    data = read_heads(file, start, range_bytes, size)
                exits = candidates(data, start, min(start + range_bytes, size))
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(exits), pa.string()), pa.array(list(exits), pa.int64()), pa.array(list(exits.values()), pa.int64())], ["path", "offset", "next"])

    jumps = ranges.mapInArrow(scan, "path string, offset bigint, next bigint").checkpoint()
    reached = jumps.where("offset = 0").select("path", "offset").checkpoint()
    count = reached.count()
    while True:
        # Each round doubles the number of ranges that a jump passes.
        onward = reached.join(jumps, ["path", "offset"]).select("path", F.col("next").alias("offset"))
        onward = onward.join(jumps.select("path", "offset"), ["path", "offset"], "left_semi")
        reached = reached.union(onward).distinct().checkpoint()
        before, count = count, reached.count()
        if count == before:
            break
        then = jumps.select("path", F.col("offset").alias("next"), F.col("next").alias("after"))
        jumps = jumps.join(then, ["path", "next"], "left").select("path", "offset", F.coalesce("after", "next").alias("next")).checkpoint()
    return reached.repartition(tasks, "path", "offset").mapInArrow(partial(_records, range_bytes), RECORD)


def _records(range_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read on from each point where a range is entered, up to the end of the range."""
    names = [c.split()[0] for c in RECORD.split(", ")]
    for batch in batches:
        for path, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            store, place = located(path)
            end, rows, held = (at // range_bytes + 1) * range_bytes, [], 0
            with store.open_input_file(place) as file:
                size = file.size()
                base, data = at, read_heads(file, at, end - at, size)
                while at < min(end, size) and (head := parse_head(data, at - base)):
                    fields, body, following = head
                    length = following - 4 - body
                    payload = data[body : body + length]
                    if len(payload) < length:
                        payload = file.read_at(length, base + body)
                    named = lambda k: fields[k].removeprefix("<urn:record:").removesuffix(">") if k in fields else None
                    full = "X-Payload-Length" in fields
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if full else sha1_base32(payload)
                    rows.append((named("WARC-Record-ID"), fields["WARC-Type"], named("WARC-Refers-To"), fields.get("WARC-Target-URI"), int(fields["X-Payload-Length"]) if full else length, digest, payload, path, at))
                    at, held = base + following, held + length
                    if held > 1 << 22:
                        yield _table(rows, names)
                        rows, held = [], 0
            if rows:
                yield _table(rows, names)


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    kinds = [text, text, text, text, number, text, pa.binary(), text, number]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

"""Writing web pages as WARC archives and reading them back.

Records are sorted by page id into shards of similar size. A task streams its shard
into gzip members, one per record, and starts a new file when the current one
reaches the size limit. Files are written under temporary names; only when all are
complete do they get their final names, and the manifest that lists them is written
last. A repeated or lost task leaves a temporary file that no manifest names.

The same pages give the same files, whatever the number of executors. Archives lie
in a folder that every executor reaches through `pyarrow.fs`.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
FILE_BYTES = 256 << 20
SHARD_BYTES = 512 << 20
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "temporary string, name string, records long, bytes long"
#: Record ids are name-based, so that a page keeps its id in every run.
NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:page")


def record_id(page_id: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, str(page_id))}>"


def record(page_id: object, url: str | None, payload: bytes, refers_to: object | None) -> bytes:
    """One record as a gzip member. A revisit has its full payload's digest and length, but no payload."""
    body = payload if refers_to is None else b""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", (url or "").replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        *([] if page_id is None else [("X-Page-Id", str(page_id))]),
        ("X-Payload-Length", str(len(payload))),
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", str(len(body))),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", PROFILE), ("X-Refers-To-Page", str(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def parsed(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of an archive, one gzip member at a time."""
    rest = b""
    while chunk := rest or stream.read(1 << 20):
        unpacker, parts = zlib.decompressobj(31), []
        while chunk:
            parts.append(unpacker.decompress(chunk))
            if unpacker.eof:
                break
            chunk = stream.read(1 << 20)
        if not unpacker.eof:
            raise ValueError("archive ends within a record")
        rest = unpacker.unused_data
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, body[: int(fields["Content-Length"])]


def folder_of(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub("^s3[an]://", "s3://", path)
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload of REVISIT_BYTES or more a page with a larger id has too."""
    digests = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("digest"))
    largest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    return digests.join(largest.drop("least"), "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to")


def shard_starts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The smallest page id of every shard but the first.

    The ids' range is cut into equal steps. A step with more bytes than a shard may hold
    is cut again, until it fits or is a single id; then neighbours are put together up
    to the limit. The cuts depend on the pages alone, and a far-off id changes few of them.
    """
    sizes = pages.where("page_id IS NOT NULL").select("page_id", (F.coalesce(F.octet_length("html"), F.lit(0)) + 500).alias("bytes"))
    low, high, total = sizes.agg(F.min("page_id"), F.max("page_id"), F.sum("bytes")).first()
    fitting, crowded = [], [] if low is None else [(int(low), int(high) + 1, int(total))]
    while crowded:
        steps = [(first, max(1, -(-(end - first) // (4 * -(-size // shard_bytes)))), end) for first, end, size in crowded]
        plan = F.broadcast(pages.sparkSession.createDataFrame([(str(first), str(step), str(end)) for first, step, end in steps], "first string, step string, end string"))
        plan = plan.select(*(F.col(c).cast("decimal(20,0)").alias(c) for c in ("first", "step", "end")))
        inside = sizes.join(plan, (F.col("page_id") >= F.col("first")) & (F.col("page_id") < F.col("end")))
        start = (F.col("first") + F.col("step") * F.floor((F.col("page_id") - F.col("first")) / F.col("step"))).cast("decimal(20,0)")
        found = inside.groupBy(start.alias("start"), "step", "end").agg(F.sum("bytes").alias("bytes")).collect()
        parts = [(int(r.start), min(int(r.start + r.step), int(r.end)), r.bytes) for r in found]
        crowded = [part for part in parts if part[2] > shard_bytes and part[1] - part[0] > 1]
        fitting += [part for part in parts if part not in set(crowded)]
    starts, filled = [], 0
    for first, _, size in sorted(fitting):
        if filled and filled + size > shard_bytes:
            starts.append(first)
            filled = 0
        filled += size
    return np.array(starts, dtype=np.int64)


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> str:
    """Archive (page_id, url, html) in `folder`, a new one, and return the manifest's path.

    Null html is an empty payload; pages that repeat an id are all written. A page
    without an id goes to the first shard and gets a record without its number.
    """
    starts = shard_starts(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page_id.to_numpy(), side="right").astype(np.int32))

    shard = shard_of(F.coalesce(F.col("page_id").cast("long"), F.lit(-(1 << 63)))).alias("shard")
    rows = pages.select("page_id", "url", "html", shard)
    both = rows.withColumns({"refers_to": F.lit(None).cast(pages.schema["page_id"].dataType), "digest": F.lit(None).cast("string")})
    marks = revisits(pages).distinct().withColumn("shard", shard)
    marks = marks.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "shard", "refers_to", "digest")
    ordered = both.unionByName(marks).repartitionById(len(starts) + 1, F.col("shard")).sortWithinPartitions("shard", "page_id", F.desc_nulls_last("digest"), "url", "html")

    def run(batches):
        store, root = folder_of(folder)
        store.create_dir(root, recursive=True)
        attempt, out, state, known = uuid.uuid4().hex, None, {}, {}

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([state], pa.schema([("temporary", pa.string()), ("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

        shard, number, page = None, 0, ()
        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, known = row["page_id"], {}
                if row["digest"]:
                    known[row["digest"]] = row["refers_to"]
                    continue
                payload = (row["html"] or "").encode()
                member = record(page, row["url"], payload, known.get(hashlib.sha1(payload).hexdigest()) if known else None)
                if out and (row["shard"] != shard or state["bytes"] + len(member) > file_bytes):
                    yield finished()
                    out = None
                if out is None:
                    number = number + 1 if row["shard"] == shard else 0
                    shard = row["shard"]
                    name = f"pages-{shard:06d}-{number:05d}.warc.gz"
                    state = {"temporary": f".{name}.{attempt}", "name": name, "records": 0, "bytes": 0}
                    out = store.open_output_stream(f"{root}/{state['temporary']}", compression=None)
                out.write(member)
                state["records"] += 1
                state["bytes"] += len(member)
        if out:
            yield finished()

    spark = pages.sparkSession
    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/_written")

    def commit(batches):
        store, root = folder_of(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if store.get_file_info(f"{root}/{row['temporary']}").type == fs.FileType.File:
                    store.move(f"{root}/{row['temporary']}", f"{root}/{row['name']}")
            yield batch

    spark.read.parquet(f"{folder}/_written").mapInArrow(commit, MANIFEST).write.parquet(f"{folder}/_manifest")
    return f"{folder}/_manifest"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) of every record the manifest's files hold.

    A response's digest is taken from its payload and must equal its header.
    """

    def run(batches):
        store, root = folder_of(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows = []
                    for fields, payload in parsed(stream):
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"payload of {fields['WARC-Record-ID']} in {name} is damaged")
                        rows.append((fields.get("X-Page-Id"), fields["WARC-Target-URI"], int(fields["X-Payload-Length"]), digest, fields["WARC-Type"], fields.get("X-Refers-To-Page")))
                        if len(rows) == 5000:
                            yield packed(rows)
                            rows = []
                    yield packed(rows)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    files = spark.read.parquet(f"{folder}/_manifest").select("name")
    schema = ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names)
    return files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(run, schema)

"""Write web pages to sharded WARC archives that are the same in every run, and read them back."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.storage import folder
from citylens.session import new_work_path

#: Payload bytes of a shard, about, and compressed bytes after which a shard starts its next file.
SHARD_BYTES, FILE_BYTES = 256 << 20, 32 << 20
#: Steps of the page ids between which shards are cut.
ID_STEPS = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard long, file string, records long, bytes long, sha256 string"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record if ``first`` names the page that holds the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first is not None else http + payload
    head = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>", "WARC-Date": date}
    if url:
        head["WARC-Target-URI"] = " ".join(url.split())
    head |= {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest_of(payload)}", "WARC-Block-Digest": f"sha1:{digest_of(block)}"}
    if first is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": PROFILE}
    head["Content-Length"] = str(len(block))
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, target: str, date: str = "1970-01-01T00:00:00Z", least: int = 0,
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id`` long, ``url``, ``html``); returns the manifest of files.

    Pages are sorted by id and cut into shards by ranges of ids of about equal
    payload. A shard starts a new file once its compressed size reaches
    ``file_bytes``. Of pages with equal payloads of at least ``least`` bytes the one with
    the smallest id is stored; the others become revisit records that refer to it.

    Cuts, headers, digests and names follow from the pages alone, so a task that
    runs again writes the same bytes. It writes under a name of its own and
    renames each finished file. Only files in the manifest, written when all
    tasks are done, belong to the result.

    A null ``html`` is an empty payload. Pages without an id come first, are
    stored in full and are never referred to. Rows with a repeated id are all written. Other
    columns are ignored.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    size = F.octet_length("payload")
    marked = pages.select("page_id", "digest", size.alias("size"))
    firsts = (marked.where("page_id is not null").where(F.col("size") >= least).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last"))
    revisits = marked.where(F.col("size") >= least).join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()

    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    low = low or 0
    width = (((high or 0) - low) // ID_STEPS) + 1
    step = F.coalesce(F.floor((F.col("page_id") - F.lit(low)) / F.lit(width)), F.lit(0))
    before = F.sum("bytes").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
    shards = (pages.groupBy(step.alias("step")).agg(F.sum(size).alias("bytes"))
              .select("step", F.floor(F.coalesce(before, F.lit(0)) / F.lit(shard_bytes)).alias("shard")))
    # revisits travel as short rows ahead of their page, so that payloads are shuffled only once
    placed = pages.unionByName(revisits, allowMissingColumns=True).withColumn("step", step).join(F.broadcast(shards), "step").drop("step")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = folder(target)
        system.create_dir(path, recursive=True)
        attempt = uuid.uuid4().hex
        shard = part = records = size = 0
        out = check = None
        known: dict[tuple, int] = {}

        def close() -> pa.RecordBatch:
            out.close()
            name = f"pages-{shard:06d}-{part:05d}.warc.gz"
            system.move(f"{path}/{name}.{attempt}", f"{path}/{name}")
            return pa.RecordBatch.from_pydict({"shard": [shard], "file": [name], "records": [records], "bytes": [size], "sha256": [check.hexdigest()]})

        for batch in batches:
            for page, url, payload, digest, first, home in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "first", "shard"))):
                home, key = home.as_py(), (page.as_py(), digest.as_py())
                if first.is_valid:
                    if known and next(iter(known))[0] != key[0]:
                        known.clear()
                    known[key] = first.as_py()
                    continue
                if out and (home != shard or size >= file_bytes):
                    yield close()
                    part, out = (part + 1 if home == shard else 0), None
                if not out:
                    shard, records, size, check = home, 0, 0, hashlib.sha256()
                    out = system.open_output_stream(f"{path}/pages-{shard:06d}-{part:05d}.warc.gz.{attempt}", compression=None)
                data = record(key[0], url.as_py(), payload.as_py(), known.get(key), date)
                out.write(data)
                check.update(data)
                records, size = records + 1, size + len(data)
        if out:
            yield close()

    manifest = placed.repartition("shard").sortWithinPartitions("shard", "page_id", F.col("first").isNull(), "url", "digest").mapInArrow(write, MANIFEST)
    manifest.write.parquet(f"{target}/_manifest")
    return spark.read.parquet(f"{target}/_manifest")


def members(data: bytes, step: int = 1 << 14) -> Iterator[bytes]:
    """The records of an archive, each a gzip member."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, text = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            text.append(unpacker.decompress(view[at:at + step]))
            at = min(at + step, len(view)) - len(unpacker.unused_data)
        yield b"".join(text)


def parse(text: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of a record, after checking its digests."""
    head, _, rest = text.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(named["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = named["WARC-Payload-Digest"].removeprefix("sha1:")
    full = named["WARC-Type"] == "response"
    if named["WARC-Block-Digest"] != f"sha1:{digest_of(block)}" or full and digest_of(payload) != stated:
        raise ValueError(f"damaged record {named['WARC-Record-ID']}")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    page = lambda name: int(named[name][10:-1]) if named.get(name, "<urn:page:>") != "<urn:page:>" else None
    return page("WARC-Record-ID"), length, stated, named["WARC-Type"], page("WARC-Refers-To")


def read_archives(manifest: DataFrame, source: str) -> DataFrame:
    """A row for each record in the manifest's files; a damaged record is an error."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = folder(source)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    rows = [parse(text) for text in members(stream.read())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                                                 names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return (manifest.select("file").repartition("file").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page in the shared folder and list the records as they are read back."""
    target = new_work_path(spark, "warc")
    return read_archives(write_archives(spark.read.parquet(f"{base}/pages.parquet"), target), target)

"""Conversion of legacy ARC web archives to WARC.

An ARC archive begins with a version block that also names the fields of its record headers:
version 1 has five (URL, address, date, type, length), version 2 ten. Each record is one header
line, a body of the declared length and a line end. The converter reads any such archive and
writes an equivalent WARC record with a derived identifier, an ISO timestamp, SHA-1 digests and a
type: of equal payloads one is a response, the others are revisits that refer to it."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import saved
from shelfcast.llm.token_files import mounted
from shelfcast.workers import ship_package

FIELDS = {1: ["url", "address", "date", "type", "length"],
          2: ["url", "address", "date", "type", "status", "checksum", "location", "offset",
              "filename", "length"]}
NUMBER = "x-crawl-number"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def http_parts(block: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Head (with its blank line), header fields by lower-case name, and payload of an HTTP
    response; a block that is none is all payload."""
    end = block.find(b"\r\n\r\n")
    if not block.startswith(b"HTTP/") or end < 0:
        return b"", {}, block
    lines = block[:end].decode("latin-1").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    return block[:end + 4], fields, block[end + 4:]


def arc_records(content: bytes):
    """(header fields, block) of every record after the version block.

    Lines are read by the fields of the archive's own version. A record whose length is no
    number or runs past the end stops with an error instead of shifting all later ones."""
    at, version = 0, 1
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end].decode("utf-8").rstrip("\r")
        if not line:
            at = end + 1
            continue
        values = line.split(" ")
        first = line.startswith("filedesc:")
        names = FIELDS[1 if len(values) == 5 else 2] if first else FIELDS[version]
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"no version {version} record header: {line[:200]}")
        block = content[end + 1:end + 1 + int(values[-1])]
        if len(block) < int(values[-1]):
            raise ValueError(f"record ends early: {line[:200]}")
        at = end + 1 + len(block) + 1
        if first:
            version = int(block.split(b" ", 1)[0])
        else:
            yield dict(zip(names, values)), block


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(url: str, date: str, number: str) -> str:
    """The same record always gets the same identifier."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {number}')}>"


def warc_record(header: dict[str, str], block: bytes, first: tuple[str, int] | None) -> bytes:
    """One WARC record. ``first`` is the identifier and number of the response that a revisit
    repeats; a revisit keeps the HTTP head and leaves the payload out."""
    head, fields, payload = http_parts(block)
    when = datetime.strptime(header["date"].ljust(14, "0"), "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
    body = head if first else block
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}",
             f"WARC-Record-ID: {record_id(header['url'], header['date'], fields.get(NUMBER, ''))}",
             f"WARC-Target-URI: {header['url']}", f"WARC-Date: {when:%Y-%m-%dT%H:%M:%SZ}",
             f"WARC-IP-Address: {header['address']}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             f"WARC-Block-Digest: sha1:{payload_digest(body)}"]
    if first:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {first[0]}",
                  f"X-Refers-To-Number: {first[1]}", f"X-Payload-Length: {len(payload)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def convert_archives(archives: DataFrame, folder: str, *, least_bytes: int = 0) -> DataFrame:
    """Write ``archives`` (name, content) as gzipped WARC files in ``folder`` and return their
    names and record counts.

    A record's number is the HTTP header X-Crawl-Number, or 0. Of records whose payloads are
    equal and have at least ``least_bytes`` bytes, the one with the largest number (then
    identifier) is the response. Empty payloads are payloads like others. Null content is an
    archive without records; null or repeated names are allowed. An empty table writes nothing.
    Only digests are compared across archives. A task renames its file when it is whole."""
    ship_package(archives.sparkSession)
    to = mounted(folder)
    # An archive is known by its content, which holds whatever its name is.
    archives = archives.where("content is not null").select(
        "content", F.unhex(F.sha2("content", 256)).alias("archive"))

    def list_records(batches):
        for batch in batches:
            for n in range(batch.num_rows):
                archive = batch.column(1)[n].as_py()
                rows = []
                for header, block in arc_records(batch.column(0)[n].as_py()):
                    _, fields, payload = http_parts(block)
                    number = fields.get(NUMBER, "0")
                    if len(payload) >= least_bytes:
                        rows.append({"archive": archive, "digest": hashlib.sha1(payload).digest(),
                                     "number": int(number), "id": record_id(
                                         header["url"], header["date"], fields.get(NUMBER, ""))})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([
                        ("archive", pa.binary()), ("digest", pa.binary()), ("number", pa.int64()),
                        ("id", pa.string())]))

    records = saved(archives.mapInArrow(
        list_records, "archive binary, digest binary, number long, id string"), "arc-records")
    last = records.groupBy("digest").agg(F.max(F.struct("number", "id")).alias("last"),
                                         F.count("*").alias("n")).where("n > 1")
    # Bounded by the records of one archive.
    known = records.select("archive", "digest").distinct().join(last, "digest").groupBy("archive").agg(
        F.collect_list(F.struct("digest", "last.number", "last.id")).alias("repeated"))

    def write(batches):
        task = TaskContext.get()
        name = os.path.join(to, f"part-{task.partitionId():06d}.warc.gz")
        own, count = f"{name}.attempt-{task.taskAttemptId()}", 0
        os.makedirs(to, exist_ok=True)
        with open(own, "wb") as out:
            for batch in batches:
                for n in range(batch.num_rows):
                    firsts = {x["digest"]: (x["id"], x["number"])
                              for x in batch.column(1)[n].as_py() or []}
                    for header, block in arc_records(batch.column(0)[n].as_py()):
                        _, fields, payload = http_parts(block)
                        first = firsts.get(hashlib.sha1(payload).digest())
                        own_id = record_id(header["url"], header["date"], fields.get(NUMBER, ""))
                        if first and first[0] == own_id:
                            first = None
                        out.write(gzip.compress(warc_record(header, block, first), 6, mtime=0))
                        count += 1
        os.replace(own, name)
        yield pa.RecordBatch.from_pylist([{"file": os.path.basename(name), "records": count}])

    return saved(archives.join(known, "archive", "left").select("content", "repeated")
                 .mapInArrow(write, "file string, records long").where("records > 0"),
                 "warc-files")


def warc_records(path: str):
    """(WARC fields by lower-case name, block) of each record of a gzipped WARC file."""
    with gzip.open(path) as file:
        while line := file.readline():
            if not line.strip():
                continue
            fields = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode("utf-8").partition(":")
                fields[name.lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


def read_warc(files: DataFrame, folder: str) -> DataFrame:
    """number, payload_bytes, payload_digest, record_type and refers_to of every record in the
    WARC ``files`` of ``folder``. A revisit's payload size is the one noted when it was written; in
    revisits of other writers it is that of the HTTP head, or null, as is a number they lack."""
    at = mounted(folder)

    def scan(batches):
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows = []
                for warc, block in warc_records(os.path.join(at, file)):
                    _, fields, payload = http_parts(block)
                    again = warc["warc-type"] == "revisit"
                    size = warc.get("x-payload-length", fields.get("content-length"))
                    first = warc.get("x-refers-to-number")
                    rows.append({
                        "number": int(fields.get(NUMBER, 0)),
                        "payload_bytes": (size and int(size)) if again else len(payload),
                        "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:")
                        if again else payload_digest(payload),
                        "record_type": warc["warc-type"],
                        "refers_to": int(first) if again and first else None})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("number", pa.int64()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64())]))

    return files.select("file").repartition(max(1, files.count())).mapInArrow(
        scan, "number long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long")

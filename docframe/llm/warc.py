"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

A folder of archives is read with one task per group of files. Predicates on
the record type and other header columns are pushed into the reader, which
parses the headers of a record first and leaves the payload of records that
fail them, or all payloads with option ``payload=false``, undecoded. Archives
are gzip files with one member per record, or plain.
"""

from __future__ import annotations

import gzip
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringContains, StringEndsWith, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from docframe.operators.joins import bounded_broadcast

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_length": "WARC-Payload-Length"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
TASK_BYTES = 64 << 20


def record_bytes(row: dict) -> bytes:
    """One record: headers, then an HTTP response with the payload, which revisits leave out."""
    payload = row["payload"] if row["record_type"] == "response" else None
    block = HTTP_HEAD + bytes(payload or b"")
    # Header values stay on their line whatever the data holds.
    lines = [f"{name}: {' '.join(str(row[column]).split())}" for column, name in HEADERS.items() if row[column] is not None]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(file: io.BufferedIOBase, accept=lambda headers: True, payloads: bool = True) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` from an open archive; headers are judged before a payload is touched."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers: dict[str, str] = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        wanted = accept(values := {c: headers.get(name.lower()) for c, name in HEADERS.items()})
        if not (wanted and payloads and values["record_type"] != "revisit"):
            file.seek(size, io.SEEK_CUR)
            payload = None
        else:
            payload = file.read(size)
            if headers.get("content-type", "").startswith("application/http"):
                payload = payload.partition(b"\r\n\r\n")[2]
        if wanted:
            length = values.pop("payload_length")
            yield (*values.values(), int(length) if length else None, payload)


@dataclass
class Files(InputPartition):
    names: list[str]


class WarcReader(DataSourceReader):
    """Plans groups of whole files and filters by headers."""

    TESTS = {EqualTo: lambda v, x: v == x, In: lambda v, x: v in x, IsNotNull: lambda v, _: True,
             StringStartsWith: lambda v, x: v.startswith(x), StringEndsWith: lambda v, x: v.endswith(x),
             StringContains: lambda v, x: x in v}

    def __init__(self, options: dict[str, str]):
        self.path, self.payloads = options["path"], options.get("payload", "true").lower() != "false"
        self.filters: list[tuple[type, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if type(f) in self.TESTS and column in HEADERS and column != "payload_length":
                self.filters.append((type(f), column, getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        fs, root = pafs.FileSystem.from_uri(self.path)
        found = [f for f in fs.get_file_info(pafs.FileSelector(root, recursive=True))
                 if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and not f.base_name.startswith(("_", "."))]
        groups, size = [], 0
        for f in sorted(found, key=lambda f: f.path):
            if not groups or size + f.size > TASK_BYTES:
                groups, size = [*groups, Files([])], 0
            groups[-1].names.append(f.path)
            size += f.size
        return groups

    def _accept(self, values: dict[str, str | None]) -> bool:
        return all(values[c] is not None and self.TESTS[kind](values[c], x) for kind, c, x in self.filters)

    def read(self, partition: Files) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        fs, _ = pafs.FileSystem.from_uri(self.path)
        for name in partition.names:
            with fs.open_input_file(name) as raw, (gzip.open(raw) if name.endswith(".gz") else io.BufferedReader(raw)) as file:
                yield from read_records(file, self._accept, self.payloads)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceWriter):
    """Each task writes one archive under a hidden name; the commit gives it its real one."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, iterator: Iterator) -> Written:
        fs, root = pafs.FileSystem.from_uri(self.path)
        fs.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(f"{root}/_{name}", compression=None) as file:
            for row in iterator:
                file.write(gzip.compress(record_bytes(row.asDict()), 1, mtime=0))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        fs, root = pafs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            fs.move(f"{root}/_{message.name}", f"{root}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        fs, root = pafs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            fs.delete_file(f"{root}/_{message.name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make format ``warc`` known to a session and let it push predicates down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 of the SHA-1 of a binary column."""

    def batch(hexes: pa.Array) -> pa.Array:
        return pa.array([b32encode(bytes.fromhex(h)).decode() for h in hexes.to_pylist()], pa.string())

    return F.arrow_udf(batch, "string")(F.sha1(payload))


def to_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               least_bytes: int = 0) -> DataFrame:
    """Rows of ``SCHEMA`` for web pages: one response per distinct payload, revisits for the others.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is the response; of rows that repeat this id too, one is.
    Smaller payloads are all responses. A null page has an empty payload; a
    null id sorts behind all others.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "utf-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_length": F.length("payload").cast("long"), "sha1": F.sha1("payload")})
    counted = (rows.groupBy("sha1", "id").agg(F.count(F.lit(1)).alias("n")).groupBy("sha1")
               .agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "n")).alias("m"), F.sum("n").alias("all")))
    groups = counted.where("all > 1").select(
        "sha1", F.lit(True).alias("shared"), F.col("m.id").alias("first_id"), (F.col("m.n") > 1).alias("tied"))
    marked = rows.join(bounded_broadcast(groups), "sha1", "left").withColumn(
        "shared", F.coalesce("shared", F.lit(False)) & (F.col("payload_length") >= least_bytes))
    leads = F.col("id").eqNullSafe(F.col("first_id"))
    tie = F.coalesce(F.col("shared") & F.col("tied") & leads, F.lit(False))
    once = Window.partitionBy("sha1").orderBy("target_uri")
    decided = (marked.where(~tie).withColumn("response", ~F.col("shared") | leads)
               .unionByName(marked.where(tie).withColumn("response", F.row_number().over(once) == 1)))
    name = lambda c: F.format_string("<urn:page:%s>", F.coalesce(F.col(c).cast("string"), F.lit("")))
    return decided.select(
        name("id").alias("record_id"), F.when(F.col("response"), "response").otherwise("revisit").alias("record_type"), "target_uri",
        F.when(~F.col("response"), name("first_id")).alias("refers_to"),
        F.concat(F.lit("sha1:"), payload_digest(F.col("payload"))).alias("payload_digest"), "payload_length",
        F.when(F.col("response"), F.col("payload")).alias("payload"))

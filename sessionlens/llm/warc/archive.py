"""Write pages to WARC files and read them back through the capture index."""

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, sha2, struct

from sessionlens.llm.batches import Batches
from sessionlens.llm.columns import or_empty, shuffle_partitions
from sessionlens.llm.warc import index
from sessionlens.llm.warc.files import Folder, MemberFileWriter
from sessionlens.llm.warc.records import decode, encode
from sessionlens.plans.reuse import materialize
from sessionlens.sources import folders

MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 1 << 27

# Records in the same chunk of a file are read by one task, in offset order.
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22

_RECORD_LOCATION_TYPE = "struct<file: string, offset: bigint, length: bigint>"
_WRITE_RESULT_SCHEMA = "page_id bigint, url string, payload_digest string, is_revisit boolean, offset bigint, length bigint"
_WRITE_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "payload_digest": "string",
        "is_revisit": "bool",
        "offset": "int64",
        "length": "int64",
    }
)
_CAPTURE_SCHEMA = f"page_id bigint, url string, payload_digest string, record {_RECORD_LOCATION_TYPE}, original {_RECORD_LOCATION_TYPE}"
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "refers_to": "int64",
        "payload": "binary",
    }
)


class Archive:
    """A folder with WARC files under ``records`` and their index under ``index``.

    Executors open it with PyArrow, so it must be on a shared mount, HDFS, S3 or another store that PyArrow supports.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.records_folder = f"{folders.qualify_path(spark, folder)}/records"
        self.index_folder = f"{folders.qualify_path(spark, folder)}/index"

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = TARGET_FILE_BYTES,
        block_lines: int = index.BLOCK_LINES,
    ) -> None:
        """Write and index one record per row of ``page_id``, ``url`` and ``html``. Archives are write-once.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is stored as a
        response and the others as revisits. Rows tied for the lowest id are all responses, as are pages with a null
        id unless a page with an id has the same payload. Null html is stored as an empty payload, payloads are never
        truncated, and a null or empty URL is recorded as ``about:blank``. Other columns are ignored. Empty input
        produces an empty archive.
        """
        if folders.exists(self._spark, self.index_folder):
            raise FileExistsError(f"There is an index in {self.index_folder} already.")
        capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
        write_partition = partial(
            _write_records,
            location=self.records_folder,
            date=f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
            file_bytes=file_bytes,
        )
        write_results = materialize(
            _with_originals(pages, min_revisit_bytes).mapInArrow(
                write_partition, f"{_WRITE_RESULT_SCHEMA}, file string"
            )
        )
        index.write_index(
            _build_index_entries(write_results),
            self.index_folder,
            f"{capture_time:%Y%m%d%H%M%S}",
            block_lines,
        )

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Look up the index entries that match each ``url`` after canonicalization. Each entry is returned once."""
        return index.search(index.url_ranges(urls), self.index_folder, _CAPTURE_SCHEMA)

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Look up the index entries for each ``domain`` and its subdomains. Each entry is returned once."""
        entries = index.search(
            index.domain_ranges(domains), self.index_folder, _CAPTURE_SCHEMA
        )
        return entries.distinct()

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Read the records for index entries: ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

        A revisit is returned with the payload of the response it refers to.
        """
        chunk_index = expr(f"record.offset div {_CHUNK_BYTES}")
        return (
            entries.select("url", "record", "original")
            .repartition(shuffle_partitions(entries), col("record.file"), chunk_index)
            .sortWithinPartitions("record")
            .mapInArrow(
                partial(_read_records, location=self.records_folder), _RECORD_SCHEMA
            )
        )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` that each page duplicates, if any. Finding originals shuffles digests, not payloads."""
    payloads = pages.select(
        col("page_id").cast("bigint"),
        "url",
        or_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumns(
        {"payload_digest": sha2("payload", 256), "payload_bytes": length("payload")}
    )
    min_id_page = expr("min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL)")
    originals = materialize(
        payloads.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(min_id_page.alias("original"), count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    return payloads.join(originals, "payload_digest", "left").withColumn(
        "original", expr("IF(page_id <=> original.page_id, NULL, original)")
    )


def _build_index_entries(write_results: DataFrame) -> DataFrame:
    """Build the index entries. Revisit entries include the original response's location to avoid a second lookup."""
    records = write_results.withColumn("record", struct("file", "offset", "length"))
    responses = records.filter("NOT is_revisit")
    revisits = records.filter("is_revisit")
    referenced_responses = responses.join(
        materialize(revisits.select("payload_digest").distinct()),
        "payload_digest",
        "left_semi",
    )
    originals = materialize(
        referenced_responses.groupBy("payload_digest").agg(
            F.min("record").alias("original")
        )
    )
    entries = responses.unionByName(
        revisits.join(originals, "payload_digest"), allowMissingColumns=True
    )
    capture = struct("page_id", "url", "payload_digest", "record", "original")
    return entries.select(
        index.url_key(col("url")).alias("key"), capture.alias("capture")
    )


def _write_records(
    batches: Batches, location: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), 256)
        for page in batch[start : start + 256].to_pylist()
    )
    for first_page in pages:
        writer, rows = MemberFileWriter(Folder(location)), []
        for page in chain([first_page], pages):
            byte_range = writer.append(encode(page, date))
            rows.append(
                (
                    page["page_id"],
                    page["url"],
                    page["payload_digest"],
                    bool(page["original"]),
                    *byte_range,
                )
            )
            if writer.size >= file_bytes:
                break
        write_results = pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_WRITE_RESULT_ARROW_SCHEMA
        )
        yield write_results.append_column(
            "file", pa.repeat(writer.publish("warc.gz"), len(rows))
        )


def _read_records(batches: Batches, location: str) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with Folder(location) as record_reader, Folder(location) as original_reader:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            fields, payload = decode(
                record_reader.read_member(*entry["record"].values())
            )
            if entry["original"]:
                _, payload = decode(
                    original_reader.read_member(*entry["original"].values())
                )
            page_id, refers_to = (
                int(fields[name]) if name in fields else None
                for name in ("Page-ID", "Refers-To-Page-ID")
            )
            rows.append(
                dict(
                    zip(
                        _RECORD_ARROW_SCHEMA.names,
                        (
                            page_id,
                            entry["url"],
                            fields["WARC-Type"],
                            refers_to,
                            payload,
                        ),
                    )
                )
            )
            buffered_bytes += len(payload) + entry["record"]["length"]
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)

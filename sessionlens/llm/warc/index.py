"""The capture index: compressed blocks of sorted lines, and a sparse directory of those blocks.

Keys begin with the reversed host, so the captures of a site and its subdomains sort together. The index is
range-partitioned into one part per task; each part has a block file and a directory with one line per block. A lookup
binary-searches the list of parts, then a directory, and reads only the byte ranges of blocks that may contain its keys.
Only the list of parts, which is bounded by the number of shuffle partitions, is collected to the driver.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    to_json,
    trim,
    when,
)

from sessionlens.llm.batches import Batches
from sessionlens.llm.columns import let, shuffle_partitions
from sessionlens.llm.warc.files import Folder, MemberFileWriter

BLOCK_LINES = 256

# A span is a key range plus the location of the gzip member that covers it: a capture block or a part's directory.
_SPAN_SCHEMA = "low string, high string, file string, offset bigint, length bigint"
_SPAN_ARROW_SCHEMA = pa.schema(
    {
        "low": "string",
        "high": "string",
        "file": "string",
        "offset": "int64",
        "length": "int64",
    }
)
# Matches scheme, user info, host, port, path and query. Every component is optional, so any string matches.
_URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(:[0-9]*)?([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column) -> Column:
    """The sort key of a URL: ``https://www.Blog.example.com/A?y=1&x=2#top`` has ``com,example,blog)/A?x=2&y=1``.

    The scheme, user, ``www``, default port and fragment are dropped and the query is sorted. White space and
    control characters become ``%20``. A null URL counts as empty.
    """

    def build_key(cleaned_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(cleaned_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
        )
        sorted_query = array_join(sort_array(split(query, "&")), "&")
        return concat(
            _reversed_host(host),
            when(port.isin(":", ":80", ":443"), "").otherwise(port),
            lit(")"),
            when(path == "", "/").otherwise(path),
            when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
        )

    return let(
        regexp_replace(trim(coalesce(url, lit(""))), r"[\x00-\x20\x7F]", "%20"),
        build_key,
    )


def url_ranges(urls: DataFrame) -> DataFrame:
    """Return the exact-match key range for each ``url``."""
    return urls.select(url_key(col("url")).alias("low")).withColumn(
        "high", concat("low", lit(" "))
    )


def domain_ranges(domains: DataFrame) -> DataFrame:
    """Return the key ranges that cover each ``domain`` and its subdomains, on any port."""
    bounds = ", ".join(
        f"host || '{delimiter}', host || '{chr(ord(delimiter) + 1)}'"
        for delimiter in "),:"
    )
    hosts = domains.filter("domain IS NOT NULL").select(
        _reversed_host(col("domain")).alias("host")
    )
    return hosts.selectExpr(f"stack(3, {bounds}) AS (low, high)")


def write_index(
    captures: DataFrame, location: str, timestamp: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write rows of ``key`` and a ``capture`` struct as CDXJ index lines. The list of parts is written last."""
    lines = captures.select(
        concat_ws(" ", "key", lit(timestamp), to_json("capture")).alias("line")
    )
    # Range-partition on the full line so that even a single URL's captures can be split across parts.
    sorted_lines = lines.repartitionByRange("line").sortWithinPartitions("line")
    parts = sorted_lines.mapInArrow(
        partial(_write_part, location=location, block_lines=block_lines), _SPAN_SCHEMA
    )
    parts.write.parquet(f"{location}/parts")


def find_candidate_blocks(key_ranges: DataFrame, location: str) -> DataFrame:
    """Pair each distinct key range ``[low, high)`` with the byte range of every block that may contain its keys."""
    parts = sorted(
        map(
            tuple,
            key_ranges.sparkSession.read.schema(_SPAN_SCHEMA)
            .parquet(f"{location}/parts")
            .collect(),
        )
    )
    sorted_ranges = (
        key_ranges.select("low", "high")
        .distinct()
        .repartitionByRange("low")
        .sortWithinPartitions("low")
    )
    return sorted_ranges.mapInArrow(
        partial(_search_directories, location=location, parts=parts), _SPAN_SCHEMA
    )


def search(key_ranges: DataFrame, location: str, capture_schema: str) -> DataFrame:
    """Return the captures in each distinct key range."""
    return (
        find_candidate_blocks(key_ranges, location)
        # A range may span any number of blocks, so repartition by block. Each block is then read only once.
        .repartition(shuffle_partitions(key_ranges), "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(partial(_search_blocks, location=location), "capture string")
        .select(inline(array(from_json("capture", capture_schema))))
    )


def _reversed_host(host: Column) -> Column:
    return array_join(
        reverse(split(regexp_replace(lower(host), r"^www[0-9]*\.|\.$", ""), r"\.")), ","
    )


def _write_part(
    batches: Batches, location: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    block = list(islice(lines, block_lines))
    if not block:
        return
    folder, spans = Folder(location), []
    block_writer = MemberFileWriter(folder)
    while block:
        boundary_keys = (line.partition(" ")[0] for line in (block[0], block[-1]))
        spans.append(
            (
                *boundary_keys,
                block_writer.append("".join(f"{line}\n" for line in block).encode()),
            )
        )
        block = list(islice(lines, block_lines))
    block_file = block_writer.publish("cdxj.gz")
    directory_writer = MemberFileWriter(folder)
    directory_range = directory_writer.append(
        "".join(
            f"{json.dumps([low, high, block_file, *byte_range])}\n"
            for low, high, byte_range in spans
        ).encode()
    )
    yield _to_span_batch(
        [
            (
                spans[0][0],
                spans[-1][1],
                directory_writer.publish("directory.gz"),
                *directory_range,
            )
        ]
    )


def _search_directories(
    batches: Batches, location: str, parts: list[tuple]
) -> Iterator[pa.RecordBatch]:
    with Folder(location) as folder:

        @lru_cache(maxsize=2)
        def read_directory(*member) -> list[list]:
            return [
                json.loads(line) for line in folder.read_member(*member).splitlines()
            ]

        candidate_blocks = (
            (low, high, *block[2:])
            for batch in batches
            for low, high in zip(batch["low"].to_pylist(), batch["high"].to_pylist())
            for part in _find_overlapping_spans(parts, low, high)
            for block in _find_overlapping_spans(read_directory(*part[2:]), low, high)
        )
        while rows := list(islice(candidate_blocks, 10_000)):
            yield _to_span_batch(rows)


def _search_blocks(batches: Batches, location: str) -> Iterator[pa.RecordBatch]:
    with Folder(location) as folder:

        @lru_cache(maxsize=1)
        def read_block(*member) -> list[list[str]]:
            return [
                line.decode().split(" ", 2)
                for line in folder.read_member(*member).splitlines()
            ]

        def find_captures(low: str, high: str, *member) -> list[str]:
            lines = read_block(*member)
            start, end = (
                bisect_left(lines, key, key=itemgetter(0)) for key in (low, high)
            )
            return [capture for _, _, capture in lines[start:end]]

        matches = (
            capture
            for batch in batches
            for row in zip(*batch.to_pydict().values())
            for capture in find_captures(*row)
        )
        while rows := list(islice(matches, 10_000)):
            yield pa.record_batch({"capture": rows})


def _find_overlapping_spans(
    spans: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return the spans that overlap ``[low, high)``. Expects ``(first_key, last_key, ...)`` spans sorted by key."""
    return spans[
        bisect_left(spans, low, key=itemgetter(1)) : bisect_left(
            spans, high, key=itemgetter(0)
        )
    ]


def _to_span_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=_SPAN_ARROW_SCHEMA
    )

# All pages and URLs in this file are synthetic test data.
import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from sessionlens.llm.warc import index
from sessionlens.llm.warc.archive import Archive
from sessionlens.llm.warc.records import decode
from tests.llm.corpus import make_df, with_conflicting_columns

PAGE_SCHEMA = {"page_id": "int64", "url": "string", "html": "string"}
SHARED = "é" * 50
PAGES = [
    *(
        (
            page_id,
            f"https://site{page_id % 7}.example.com/page/{page_id}",
            f"<p>{page_id}</p>",
        )
        for page_id in range(100, 400)
    ),
    *((page_id, "http://busy.example.org/", SHARED) for page_id in range(400, 550)),
    (1, "http://example.com:8080/", SHARED),
    (1, "http://example.com:8080/", SHARED),
    (None, "http://example.community/", SHARED),
    (2, None, None),
    (3, "", ""),
    (4, "http://example.net/a b\r\nWARC-Type: revisit 😀", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (5, "not a url", "x" * 99),
    (6, "http://example.net/", "x" * 99),
    (7, "http://example.net/long", "long " * 1_000_000),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("web archive")


@pytest.fixture(scope="module")
def archive(spark, folder) -> Archive:
    archive = Archive(spark, str(folder))
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, PAGES), "payload", "original", "file"
    )
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, False)
    try:
        archive.write(pages_df, file_bytes=20_000, block_lines=8)
    finally:
        spark.conf.unset(coalesce_conf_key)
    return archive


def make_urls_df(spark, *urls: str):
    return make_df(spark, {"url": "string"}, [(url,) for url in urls])


def test_all_pages_round_trip_through_index(spark, archive):
    def make_expected_record(page_id, url, html):
        type_and_original = (
            ("revisit", 1) if html == SHARED and page_id != 1 else ("response", None)
        )
        return page_id, url, *type_and_original, (html or "").encode()

    actual = archive.fetch(
        archive.find_urls(make_df(spark, PAGE_SCHEMA, PAGES))
    ).collect()

    assert Counter((*row[:4], bytes(row.payload)) for row in actual) == Counter(
        make_expected_record(*page) for page in PAGES
    )


def test_record_files_use_standard_warc_format(archive, folder):
    files = list((folder / "records").iterdir())
    records = []
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            records.append((fields, remaining[:length].split(b"\r\n\r\n", 1)[1]))
            remaining = remaining[length + 4 :]

    assert len(files) > 5 and len(records) == len(PAGES)
    payloads_by_id = {
        fields["WARC-Record-ID"]: payload
        for fields, payload in records
        if fields["WARC-Type"] == "response"
    }
    for fields, payload in records:
        original_payload = payloads_by_id[
            fields.get("WARC-Refers-To", fields["WARC-Record-ID"])
        ]
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(original_payload).hexdigest()}"
        )
        assert payload == (
            original_payload if fields["WARC-Type"] == "response" else b""
        )


def test_url_lookup_reads_one_block_and_missing_urls_return_no_rows(spark, archive):
    lookup_df = make_urls_df(spark, "HTTP://www.Site4.example.com:80/page/200#top")
    assert (
        index.find_candidate_blocks(
            index.url_ranges(lookup_df), archive.index_folder
        ).count()
        == 1
    )
    assert [row.page_id for row in archive.find_urls(lookup_df).collect()] == [200]
    missing_urls_df = make_urls_df(
        spark, "https://site4.example.com/page/20", "http://a.aaa/", "http://z.zzz/"
    )
    assert archive.find_urls(missing_urls_df).collect() == []


def test_hot_url_spans_multiple_index_files(spark, archive):
    blocks_df = index.find_candidate_blocks(
        index.url_ranges(make_urls_df(spark, "busy.example.org")), archive.index_folder
    )
    assert blocks_df.select("file").distinct().count() > 1


def test_domain_lookup_matches_subdomains_and_ports_but_not_other_domains(
    spark, archive
):
    domains_df = make_df(
        spark, {"domain": "string"}, [("Example.com",), ("site1.example.com",), (None,)]
    )
    assert sorted(
        row.page_id for row in archive.find_domains(domains_df).collect()
    ) == [1, 1, *range(100, 400)]


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Blog.example.com/A?y=1&x=2#top": "com,example,blog)/A?x=2&y=1",
        "ftp://someone@example.com.:2121": "com,example:2121)/",
        "http://[::1]:443/a b": "[::1])/a%20b",
        None: ")/",
    }
    assert (
        dict(
            make_urls_df(spark, *expected_keys)
            .withColumn("key", index.url_key(col("url")))
            .collect()
        )
        == expected_keys
    )


def test_empty_archive_is_searchable_but_cannot_be_overwritten(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(make_df(spark, PAGE_SCHEMA, []))
    assert (
        archive.fetch(
            archive.find_urls(make_urls_df(spark, "http://example.com/"))
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        archive.write(make_df(spark, PAGE_SCHEMA, PAGES))


def test_decode_raises_on_truncated_record():
    with pytest.raises(ValueError, match="whole WARC record"):
        decode(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n")

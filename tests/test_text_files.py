"""Tests for byte-exact line reading and charset handling. All data, including invalid bytes, is synthetic."""

import gzip
from itertools import accumulate
from pathlib import Path

import pytest

from sessionlens.jobs.action_load import Quarantine
from sessionlens.jobs.text_conversion import TextConversion
from sessionlens.jobs.text_export import TextExport
from sessionlens.jobs.text_load import TextLoader
from sessionlens.sources.delimited import read_delimited
from sessionlens.sources.text_files import read_byte_lines
from tests.comparing import assert_rows_equal
from tests.rows import make_df

BYTE_ORDER_MARK = "\ufeff".encode()
NAME_NUMBER_SCHEMA = {"name": "string", "number": "bigint"}


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def reference_lines_with_offsets(files: dict[str, bytes]) -> list[tuple]:
    rows = []
    for name, content in files.items():
        lines = content.removesuffix(b"\n").split(b"\n") if content else []
        offsets = accumulate((len(line) + 1 for line in lines), initial=0)
        rows += [
            (name, position, *offset_and_line)
            for position, offset_and_line in enumerate(zip(offsets, lines), 1)
        ]
    return rows


@pytest.mark.parametrize("block_bytes", [50, 1 << 20])
def test_read_byte_lines_returns_exact_bytes_line_numbers_and_offsets(
    spark, settings, tmp_path, block_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    files = {
        "plain +%.txt": b"".join(
            b"\xff\r " * (index % 20) + b"\n" for index in range(40)
        ),
        "marked": BYTE_ORDER_MARK + b"first\n" + BYTE_ORDER_MARK + b"second\r\n" * 20,
        "marked and open": BYTE_ORDER_MARK + BYTE_ORDER_MARK + b"\nlast",
        "marked blank": BYTE_ORDER_MARK + b"\n",
        "open": b"a\n\nb",
        "empty": b"",
    }
    assert_rows_equal(
        read_byte_lines(spark, write_files(tmp_path, files)),
        reference_lines_with_offsets(files),
    )


def test_compressed_files_use_uncompressed_offsets(spark, tmp_path):
    folder = write_files(tmp_path, {"a.gz": gzip.compress(b"one\ntwo\n")})
    assert_rows_equal(
        read_byte_lines(spark, folder),
        reference_lines_with_offsets({"a.gz": b"one\ntwo\n"}),
    )


@pytest.mark.parametrize(
    ("charset", "first"),
    [("GBK", "茶"), ("UTF-8", "\ufeff茶"), ("GB18030", "\ufffd茶")],
)
def test_undecodable_lines_are_rejected_without_affecting_adjacent_lines(
    spark, tmp_path, charset, first
):
    valid_line = f"{first}\x011".encode(charset)
    invalid_line = b"cut\x012\xb2"
    folder = write_files(
        tmp_path,
        {
            "pairs": b"\n".join(
                [valid_line, invalid_line, "火锅\x013\r\n".encode(charset)]
            )
        },
    )

    parsed = read_delimited(spark, folder, NAME_NUMBER_SCHEMA, charset)

    assert_rows_equal(parsed.rows, [(first, 1), ("火锅", 3)])
    assert_rows_equal(
        parsed.undecodable, [("pairs", 2, len(valid_line) + 1, invalid_line)]
    )
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


@pytest.mark.parametrize("charset", ["UTF-16", "no such charset"])
def test_unsupported_charsets_are_rejected(spark, tmp_path, charset):
    with pytest.raises(ValueError, match=charset):
        read_delimited(spark, str(tmp_path), NAME_NUMBER_SCHEMA, charset)


def test_gbk_export_round_trip(spark, tmp_path):
    rows = [(1, "重庆小面?", None), (2, "", "é")]
    unencodable_rows = [(3, "🍜", None)]
    export = TextExport(spark, str(tmp_path), "GBK")

    export.write(
        {"product_info": make_df(spark, "product_info", rows + unencodable_rows)}
    )

    assert "重庆小面?".encode("gbk") in b"".join(
        part.read_bytes() for part in tmp_path.glob("product_info/part-*")
    )
    assert_rows_equal(export.read("product_info"), rows)
    assert_rows_equal(
        export.lines("product_info"), [("1\x01重庆小面?\x01null",), ("2\x01\x01é",)]
    )
    assert_rows_equal(export.unwritable("product_info"), unencodable_rows)


def test_loader_quarantines_undecodable_lines_with_raw_bytes(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {"products": "1\x01茶\x01null\n".encode("gbk") + b"2\x01\xff\x01null\n"},
    )
    spark.sql("CREATE DATABASE IF NOT EXISTS legacy_text")
    loader = TextLoader(spark, "product_info", str(tmp_path / "out"), "legacy_text")

    loader.load(folder, "GBK")

    assert_rows_equal(
        spark.table("legacy_text.product_info"), [(1, "茶", None, "products", 1)]
    )
    assert_rows_equal(
        loader.quarantine.read(),
        [("products", 2, None, "undecodable", b"2\x01\xff\x01null")],
    )


def test_interrupted_load_resumes_from_failed_batch(spark, tmp_path, monkeypatch):
    file_names = ["a b", "a+b", "b", "c%", "d"]
    files = {
        name: f"{product_id}\x01tea\x01null\ncut\n".encode()
        for product_id, name in enumerate(file_names)
    }
    folder = write_files(tmp_path / "in", files)
    spark.sql("CREATE DATABASE IF NOT EXISTS batched_text")
    loader = TextLoader(spark, "product_info", str(tmp_path / "out"), "batched_text")
    batches, original_add = [], Quarantine.add

    def fail_on_second_batch(quarantine, lines_df):
        batches.append(sorted({row.file_name for row in lines_df.collect()}))
        if len(batches) == 2:
            raise OSError("stopped")
        original_add(quarantine, lines_df)

    monkeypatch.setattr(Quarantine, "add", fail_on_second_batch)
    with pytest.raises(OSError, match="stopped"):
        loader.load(folder, files_per_batch=2)
    loader.load(folder, files_per_batch=2)

    assert batches == [file_names[:2], file_names[2:4], file_names[2:4], file_names[4:]]
    expected = [
        (name, *outcome)
        for name in file_names
        for outcome in [(1, "ok"), (2, "field_count")]
    ]
    assert_rows_equal(
        loader.outcomes().select("file_name", "position", "status"), expected
    )


class TestConversion:
    LINES = [
        f" 第{index}行\r".encode("gbk") if index % 4 else b"\x81" for index in range(25)
    ]
    FILES = {
        "007": b"\n".join(LINES) + b"\n",
        "a=b c": b"\n\nsame\nsame",
        "all bad": b"\xff\n",
    }

    def test_rerun_writes_decodable_lines_once_in_source_order(
        self, spark, tmp_path, like_a_cluster
    ):
        conversion = TextConversion(spark, str(tmp_path / "out"), lines_per_part=2)
        conversion.convert(write_files(tmp_path / "earlier", {"gone": b"x\n"}), "GBK")
        conversion.convert(write_files(tmp_path / "in", self.FILES), "GBK")

        def get_expected_outcome(raw: bytes) -> tuple:
            return (
                ("undecodable", None, raw.hex().upper())
                if len(raw) == 1
                else ("ok", raw.decode("gbk"), None)
            )

        assert_rows_equal(
            conversion.outcomes(),
            [
                (*location, *get_expected_outcome(raw))
                for *location, raw in reference_lines_with_offsets(self.FILES)
            ],
        )
        output_bytes = b"".join(
            part.read_bytes()
            for part in sorted(tmp_path.glob("out/text/source=007/*/part-*"))
        )
        assert output_bytes.decode() == "".join(
            f"{line.decode('gbk')}\n" for line in self.LINES if len(line) > 1
        )
        assert {
            path.name: path.read_bytes() for path in (tmp_path / "in").iterdir()
        } == self.FILES

    def test_nested_input_and_output_paths_are_rejected(self, spark, tmp_path):
        with pytest.raises(ValueError, match="inside each other"):
            TextConversion(spark, str(tmp_path)).convert(
                write_files(tmp_path / "text", self.FILES), "GBK"
            )

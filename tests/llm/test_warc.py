"""Test WARC archives: lossless round trips and the binary format. All pages and URLs are synthetic."""

import base64
import hashlib
import io
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from tallyhouse.llm import queries
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.llm.warc_file import (
    CompressionConfig,
    Record,
    read_records,
    write_records,
)
from tests.llm.support import (
    make_df_with_clashing_columns,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support import rows_of

SCHEMA = "page_id long, url string, html string"


def test_edge_case_pages_round_trip(spark, tmp_path, nothing_is_small):
    long_text = random_text(random.Random(1), 200_000)
    forged_record = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.test/x y\r\nEvil: 1", forged_record),
        (4, "http://a.test/é", long_text),
    ]
    rows += [
        (None, "n", "shared"),
        (5, "u", "shared"),
        (6, "v", "shared"),
        (6, "v", "shared"),
    ]
    output_dir = str(tmp_path / "with space")
    write_warc(
        make_df_with_clashing_columns(spark, rows, SCHEMA),
        output_dir,
        min_revisit_bytes=6,
    )
    records_df = read_warc(spark, output_dir)
    assert rows_of(records_df, "page_id", "url", "record_type", "payload") == [
        (None, "n", "revisit", None),
        (1, None, "response", b""),
        (2, "", "response", b""),
        (3, "http://a.test/x%20y%0D%0AEvil:%201", "response", forged_record.encode()),
        (4, "http://a.test/é", "response", long_text.encode()),
        (5, "u", "revisit", None),
        (6, "v", "response", b"shared"),
        (6, "v", "response", b"shared"),
    ]
    referenced_ids = rows_of(records_df.filter("record_type = 'revisit'"), "refers_to")
    assert referenced_ids == rows_of(records_df.filter("page_id = 6"), "record_id")


def test_query_resolves_revisits_to_max_page_id(spark, data_dir, tmp_path):
    pages = read_rows(data_dir, "pages")
    extra_html = [pages[0]["html"], pages[0]["html"], None, "", None]
    pages += [{"page_id": 1000 + i, "html": html} for i, html in enumerate(extra_html)]
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]
    assert (
        rows_of(
            queries.warc_archives(spark, write_corpus(tmp_path, data_dir, pages=pages))
        )
        == expected
    )


def test_each_record_is_one_zstd_frame_using_the_embedded_dictionary(
    spark, data_dir, tmp_path
):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    index = (
        write_warc(
            pages_df, str(tmp_path), captured_at=datetime(2024, 5, 6, tzinfo=UTC)
        )
        .orderBy("offset")
        .collect()
    )
    content = (tmp_path / index[0].file).read_bytes()
    magic, length = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    assert (magic, index[0].offset, index[-1].offset + index[-1].length) == (
        0x184D2A5D,
        8 + length,
        len(content),
    )

    size_without_dictionary = 0
    for entry in index:
        frame = content[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            and b"Date: 2024-05-06T00:00:00Z" in record
        )
        size_without_dictionary += len(
            zstandard.compress(record, CompressionConfig().level)
        )
    assert len(content) < 0.85 * size_without_dictionary
    _, record = next(read_records(io.BytesIO(content), index[7].offset))
    assert record.headers["warc-record-id"] == index[7].record_id


def test_detects_truncated_and_corrupt_files():
    file = io.BytesIO()
    list(
        write_records(
            file,
            [
                Record(
                    {"WARC-Record-ID": "<a>"},
                    random_text(random.Random(2), 99).encode(),
                )
            ],
            CompressionConfig(),
        )
    )
    # Test a truncated file first, then one with a corrupted checksum byte.
    content = file.getvalue()
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(content[:-3])))
    with pytest.raises(zstandard.ZstdError):
        list(read_records(io.BytesIO(content[:-1] + bytes([content[-1] ^ 1]))))

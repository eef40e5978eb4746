import struct
from base64 import b32encode
from hashlib import sha1

import pytest
import zstandard

from ledgerloom.llm import queries
from ledgerloom.llm.warc import read_warc, resolve_revisits, write_warc
from ledgerloom.llm.warc_files import CorruptArchive, read_records
from tests.llm.corpus import join_words, run_sql, with_clashing_columns, words
from tests.support import NOW, sort_rows, rows_of

COLUMNS = "page_id bigint, url string, html string"
# Synthetic pages, some of which contain WARC syntax.
HTML_TEMPLATE = f"<html><nav>{join_words(words('menu', 80))}</nav>{{}}</html>"
PAGES = [
    *(
        (n, f"http://a.test/{n}", HTML_TEMPLATE.format(join_words(words(n, 5))))
        for n in range(100, 160)
    ),
    (3, "http://a.test/copy", "<p>é</p>"),
    (2, "http://a.test/first", "<p>é</p>"),
    (2, "http://a.test/first", "<p>é</p>"),
    (None, "http://a.test/no-id", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://a.test/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (7, "http://a.test/long", join_words(words("long", 200_000))),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "new pages"
    pages_df = with_clashing_columns(spark.createDataFrame(PAGES, COLUMNS))
    return (
        archive_dir,
        write_warc(pages_df, str(archive_dir), NOW, archive_bytes=100_000).collect(),
    )


def test_warc_round_trip_preserves_pages(spark, archive):
    restored = resolve_revisits(read_warc(spark, str(archive[0]))).collect()
    expected = sort_rows((page_id, url, html or "") for page_id, url, html in PAGES)
    assert (
        sort_rows((row.page_id, row.url, row.payload.decode()) for row in restored)
        == expected
    )
    revisits = [
        (row.page_id, row.original_id)
        for row in restored
        if row.record_type == "revisit"
    ]
    assert sort_rows(revisits) == [(2, 2), (3, 2), (5, 4), (None, 2)]
    assert len({row.record_id for row in restored}) == len(PAGES)


def test_each_record_is_a_separate_frame_compressed_with_embedded_dictionary(archive):
    archive_dir, index = archive
    assert len(index) == len(PAGES) and len({entry.archive for entry in index}) > 1
    for entry in index:
        data = (archive_dir / entry.archive).read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        frame = data[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        if (entry.page_id or 0) >= 100:
            assert len(frame) < len(zstandard.compress(record)) / 2
            headers, _ = next(
                read_records(str(archive_dir / entry.archive), entry.offset)
            )
            assert headers["warc-target-uri"] == entry.url


@pytest.mark.parametrize(
    "damage", [lambda d: d[:-3], lambda d: d[:20], lambda d: d[:-9] + d[-8:]]
)
def test_corrupt_archive_is_rejected(archive, tmp_path, damage):
    archive_dir, index = archive
    (tmp_path / "damaged.warc.zst").write_bytes(
        damage((archive_dir / index[0].archive).read_bytes())
    )
    with pytest.raises(CorruptArchive):
        list(read_records(str(tmp_path / "damaged.warc.zst")))


def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    pages = [
        (1, "a b\r\nPage-ID: 9", "é"),
        (2, "u", "é"),
        (3, "v", "abc"),
        (4, "w", "abc"),
    ]
    write_warc(
        spark.createDataFrame(pages, COLUMNS), f"{tmp_path}/a", NOW, min_revisit_bytes=3
    )
    assert rows_of(
        read_warc(spark, f"{tmp_path}/a"), "page_id", "url", "record_type"
    ) == [
        (1, "a%20b%0D%0APage-ID:%209", "response"),
        (2, "u", "response"),
        (3, "v", "response"),
        (4, "w", "revisit"),
    ]


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    empty_df = spark.createDataFrame([], COLUMNS)
    assert write_warc(empty_df, f"{tmp_path}/a", NOW).collect() == []
    assert read_warc(spark, f"{tmp_path}/a").collect() == []
    with pytest.raises(FileExistsError):
        write_warc(empty_df, f"{tmp_path}/a", NOW)


def test_round_trip_query_reports_every_payload(spark, data_root):
    expected, first_id_by_payload = [], {}
    for page in run_sql(data_root / "sf0.01", "from pages order by page_id"):
        payload = page["html"].encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        record_fields = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        digest = b32encode(sha1(payload).digest()).decode()
        expected.append(
            (page["page_id"], len(payload), digest, *record_fields, page["url"])
        )
    assert (
        rows_of(queries.warc_round_trip(spark, str(data_root / "sf0.01"))) == expected
    )

import hashlib

import pytest

from pickstar.llm.web_archives import parse_record, read_archives, read_records, split_frames, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def archive_files(spark, folder):
    return [bytes(r.content) for r in spark.read.format("binaryFile").load(folder).collect() if r.length]


@pytest.mark.parametrize("archive_bytes", [8 << 20, 2000])
def test_pages_survive_the_archives(spark, tmp_path, archive_bytes):
    long = "<p>" + "lorem ipsum " * 200
    pages = [(i, f"http://example.com/{i}", f"<html>{i} é 中文 " + "text " * i) for i in range(60)]
    pages += [(100, None, None), (101, "http://e.org/a b\r\nX: y", ""), (102, "", "short"), (103, "u", "short"),
              (110, "u", long), (115, "u", long), (112, "u", long), (None, "u", long), (120, "u", long + "x" * 3_000_000),
              (130, "u", "\r\n\r\nWARC/1.1\r\n" * 100), (131, "u", "\x00\x01" * 20)]
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([(*p, "x") for p in pages], SCHEMA).repartition(2), folder, archive_bytes)
    assert (len(archive_files(spark, folder)) > 5) == (archive_bytes == 2000)
    found = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == long and page_id != 115
        assert (row.record_type, row.refers_to) == (("revisit", 115) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload
    assert found[100].url is None and found[101].url == "http://e.org/a%20b%0D%0AX:%20y" and found[7].url == pages[7][1]


def test_repeated_responses_and_payloads_without_ids(spark, tmp_path):
    page = "x" * 1000
    rows = [(5, "u", page), (5, "u", page), (4, "u", page), (None, "u", page + "y"), (None, "u", page + "y")]
    write_archives(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), str(tmp_path / "a"))
    found = read_archives(spark, str(tmp_path / "a"), payloads=False).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found) == [
        (0, "response", 0), (0, "response", 0), (4, "revisit", 5), (5, "response", 0), (5, "response", 0)]


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).collect() == []


def test_damaged_archives_are_errors(spark, tmp_path):
    # The damage below is made up for the test.
    write_archives(spark.createDataFrame([(1, "u", "hello " * 50, ""), (2, "u", "bye", "")], SCHEMA).coalesce(1), str(tmp_path / "a"))
    archive, = archive_files(spark, str(tmp_path / "a"))
    assert len(list(split_frames(archive))) == 4 and len(list(read_records(archive))) == 2
    for broken in (archive[:-12], archive[:-3], b"junk" + archive, archive[:-20] + b"\x00" * 20):
        with pytest.raises(Exception):
            list(read_records(broken))
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: x\r\nContent-Length: %d\r\n\r\nabc\r\n\r\n"
    assert parse_record(record % 3)[1] == b"abc"
    for wrong in (record % 4, record % 2, record.replace(b"WARC/1.1", b"HTTP/1.1") % 3, record.replace(b"WARC-Date: x\r\n", b"") % 3):
        with pytest.raises(ValueError):
            parse_record(wrong)

import hashlib

from martflow.llm.warc import read_archives, with_record_types, write_archives
from martflow.session import work_dir

SCHEMA = "page_id long, url string, html string, record_type string"


def test_archives_read_back_whole(spark):
    page = "<p>" + "repeated payload " * 20
    rows = [(3, "http://a/\r\nx", page, "x"), (2, "http://b/é?q=1", page, None), (9, None, page, None), (None, "u", page, None),
            (4, "u", "short", None), (5, "u", "short", None), (6, "u", None, None), (7, "u", "", None), (2, "u", page, None),
            *[(100 + i, f"http://c/{i}", f"<html>{i} ünï\r\n\r\n" + "text " * i, None) for i in range(300)]]
    pages = spark.createDataFrame(rows, SCHEMA)
    archives = write_archives(with_record_types(pages), f"{work_dir(spark, 'test-warc')}/archives")
    found = read_archives(archives).collect()
    assert len(found) == len(rows)
    first = {}
    for page_id, _, html, _ in rows:
        if html and len(html.encode()) >= 100 and page_id is not None:
            first[html] = min(page_id, first.get(html, page_id))
    expected = []
    for page_id, _, html, _ in rows:
        refers_to = first.get(html) if first.get(html) != page_id else None
        content = (html or "").encode()
        expected.append((page_id, "revisit" if refers_to is not None else "response", refers_to, len(content),
                         hashlib.sha256(content).hexdigest(), None if refers_to is not None else html or ""))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.html) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_no_pages_give_no_archives(spark):
    pages = with_record_types(spark.createDataFrame([], SCHEMA))
    archives = write_archives(pages, f"{work_dir(spark, 'test-warc')}/archives")
    assert archives.count() == 0 and read_archives(archives).count() == 0

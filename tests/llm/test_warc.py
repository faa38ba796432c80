import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.compare import assert_rows_equal
from tests.llm.corpus import with_colliding_columns
from viewmeter.llm import queries
from viewmeter.llm.capture_index import build_capture_index, loser_tree_merge, url_key
from viewmeter.llm.warc import read_warc, restore_pages, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "archives"


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_sorted_runs(k):
    rng = random.Random(k)
    runs = [sorted(rng.choices(range(50), k=rng.randrange(20))) for _ in range(k)]
    assert list(loser_tree_merge(runs)) == sorted(
        value for run in runs for value in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/a/?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://me@blog.example.org:80", "org,example,blog)/"),
        ("http://example.org:8080/", "org,example:8080)/"),
        ("", ")/"),
        (None, ""),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_multiple_archives_merge_into_sorted_capture_index(spark_as_if_large, folder):
    spark = spark_as_if_large
    rng = random.Random(0)
    start = datetime(2024, 3, 31, 2)
    urls = ["http://www.hot.example/", "https://hot.example"]
    urls += [f"http://é{n}.example/" for n in range(4)]
    rows = [
        (
            n,
            rng.choice(urls),
            f"<p>{n % 50:0100}</p>",
            start + timedelta(minutes=rng.randrange(40)),
        )
        for n in range(400)
    ]
    pages = spark.createDataFrame(rows, f"{PAGES_SCHEMA}, fetched_at timestamp_ntz")
    write_warc(pages, str(folder), archive_bytes=8000)
    assert len(list(folder.glob("*.warc.gz"))) > 15

    index = build_capture_index(read_warc(spark, str(folder)), range_size=40)
    ordered = sorted((url_key(url), time, page_id) for page_id, url, _, time in rows)
    totals = Counter(key for key, _, _ in ordered)
    running_counts = Counter()
    expected = []
    for position, (key, time, page_id) in enumerate(ordered, 1):
        running_counts[key] += 1
        original_id = page_id % 50 if page_id >= 50 else None
        expected.append(
            (position, page_id, time, running_counts[key], totals[key], original_id)
        )
    columns = ("position", "page_id", "fetched_at", "capture", "captures", "refers_to")
    assert_rows_equal(index.select(*columns), expected)
    assert_rows_equal(restore_pages(spark, str(folder)).select(pages.columns), rows)

    entry = index.filter("page_id = 7").first()
    record = gzip.decompress(
        (folder / entry.archive).read_bytes()[entry.offset :][: entry.length]
    )
    header, _, block = record.partition(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.endswith(rows[7][2].encode() + b"\r\n\r\n")


def test_handles_edge_case_rows(spark, folder):
    fake_headers = "é\0\r\n\r\nWARC/1.1\r\n" * 10
    large_html = "x" * (17 << 20)
    rows = [(1, None, None), (2, "", ""), (3, "u", "é" * 49), (4, "u", "é" * 49)]
    rows += [(page_id, "u", "é" * 50) for page_id in (5, 5, None)]
    rows += [(6, "u", fake_headers), (None, "u", large_html)]
    pages = spark.createDataFrame(
        [(7, "a b\r\nWARC-Type: x", fake_headers), *rows], PAGES_SCHEMA
    ).coalesce(1)
    write_warc(
        with_colliding_columns(pages, "payload", "fetched_at", "original"), str(folder)
    )
    restored = restore_pages(spark, str(folder)).select("page_id", "url", "html")
    assert_rows_equal(
        restored,
        [(7, "a%20b%0D%0AWARC-Type:%20x", fake_headers), (1, None, ""), *rows[1:]],
    )
    revisits = build_capture_index(read_warc(spark, str(folder))).filter(
        "record_type = 'revisit'"
    )
    expected = [(None, 5, 100), (7, 6, 170)]
    assert_rows_equal(
        revisits.select("page_id", "refers_to", "payload_bytes"), expected
    )


def test_reads_archive_with_high_compression_ratio(spark, folder):
    html_expr = "concat(id, repeat('x', 1 << 20)) as html"
    pages = spark.range(0, 40, 1, 1).selectExpr(
        "id as page_id", "string(id % 7) as url", html_expr
    )
    write_warc(pages, str(folder))
    assert len(list(folder.glob("*.warc.gz"))) == 1
    captures = read_warc(spark, str(folder), payloads=True)
    expected = [
        tuple(row) for row in pages.selectExpr("page_id", "md5(html)").collect()
    ]
    assert_rows_equal(captures.selectExpr("page_id", "md5(payload)"), expected)


def test_uses_utc_timestamps_and_rejects_overwrites_and_corrupt_archives(spark, folder):
    fetched_at = datetime(2024, 7, 1, 12, 0, 0, 5, UTC)
    pages = spark.createDataFrame(
        [(1, "u", "hello", fetched_at)], f"{PAGES_SCHEMA}, fetched_at timestamp"
    )
    write_warc(pages, str(folder))
    assert read_warc(spark, str(folder)).first().fetched_at == fetched_at.replace(
        tzinfo=None
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages, str(folder))

    # Corrupt two copies of the archive: truncate one and modify the payload of the other.
    valid_bytes = (folder / "00000000.warc.gz").read_bytes()
    tampered_bytes = gzip.compress(
        gzip.decompress(valid_bytes).replace(b"hello", b"jello")
    )
    for error_message, content in (
        ("cut short", valid_bytes[:-9]),
        ("its digest", tampered_bytes),
    ):
        (folder / error_message).mkdir()
        (folder / error_message / "a.warc.gz").write_bytes(content)
        with pytest.raises(PythonException, match=error_message):
            read_warc(spark, str(folder / error_message)).collect()


def test_round_trip_preserves_sample_pages(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    pages = queries.read_table(spark, folder, "pages").collect()
    payloads = {row.page_id: row.html.encode() for row in pages}
    expected = [
        (n, len(html), hashlib.sha256(html).hexdigest()) for n, html in payloads.items()
    ]
    result = queries.warc_round_trip(spark, folder)
    assert_rows_equal(
        result.select("page_id", "payload_bytes", "payload_digest"), expected
    )

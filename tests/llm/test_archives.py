"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import datetime
import gzip
import hashlib
import io
import itertools
import random
from collections import Counter

import pytest

from rosterspark.llm.capture_index import fetch_pages, index_archives, url_key
from rosterspark.llm.loser_tree import merge_runs
from rosterspark.llm.storage import publishing
from rosterspark.llm.warc import read_records, write_archives
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id long, url string, html string, fetched timestamp"
START = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)


def pages():
    rng = random.Random(1)
    bodies = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "WARC/1.1\r\n\r\n" * 20,
        *(f"<p>{i}</p>" * 30 for i in range(80)),
    ]
    urls = [None, "", "http://a.example/\r\nPage-ID: 1", "https://www.b.example/é"]
    urls += [f"c{i}.example" for i in range(60)]
    records = [
        (i, rng.choice(urls) if i % 3 else "http://hot.example", rng.choice(bodies))
        for i in range(-5, 400)
    ]
    records += [
        (None, "d.example", bodies[3]),
        (500, "e.example", rng.randbytes(400_000).hex()),
        records[0],
    ]
    return [
        (*record, rng.choice([None, START + datetime.timedelta(rng.randrange(9))]))
        for record in records
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl")
    write_archives(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, pages()).repartition(3)),
        str(path),
        "fetched",
        20_000,
    )
    return path


@pytest.fixture(scope="module")
def index(spark, folder):
    return index_archives(spark, str(folder), run_captures=13, merge_captures=40)


def test_loser_tree_merge_is_stable_with_one_comparison_per_level():
    class CountingInt(int):
        def __lt__(self, other):
            comparisons.append(self)
            return int(self) < int(other)

    rng = random.Random(1)
    for num_runs in (0, 1, 2, 3, 7, 32, 45):
        runs = [
            list(map(CountingInt, sorted(rng.choices(range(30), k=rng.randrange(40)))))
            for _ in range(num_runs)
        ]
        expected, comparisons = sorted(itertools.chain(*runs), key=int), []
        assert list(map(id, merge_runs(runs))) == list(map(id, expected))
        assert (
            len(comparisons) <= num_runs + len(expected) * (num_runs - 1).bit_length()
        )


def test_url_key_canonicalizes_equivalent_urls():
    equivalent_urls = [
        "https://WWW.Example.org:443/A/?b=2&a=1#top",
        "http://jo@example.org/a?a=1&b=2",
    ]
    assert set(map(url_key, equivalent_urls)) == {"org,example)/a?a=1&b=2"}
    edge_cases = {
        "http://m.example.org:8080": "org,example,m:8080)/",
        "": ")/",
        "http://[::1": "[::1)/",
    }
    assert {url: url_key(url) for url in edge_cases} == edge_cases


def test_deduplicates_payloads_keeping_lowest_page_id(index):
    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        min_id = min(
            other_id
            for other_id, _, other_html, _ in records
            if other_id is not None and other_html == html
        )
        type_and_ref = (
            ("revisit", min_id)
            if len(payload) >= 100 and page_id != min_id
            else ("response", None)
        )
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref

    records = pages()
    actual = index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(
        actual, [build_expected_row(page_id, html) for page_id, _, html, _ in records]
    )


def test_captures_are_globally_ordered_across_runs_and_ranges(index):
    captures = index.orderBy("url_key", "captured_at", "file", "offset").collect()
    counts = Counter()
    for position, capture in enumerate(captures):
        counts[capture.url_key] += 1
        assert (capture.position, capture.capture_number) == (
            position,
            counts[capture.url_key],
        )
    assert counts["example,hot)/"] > 3 * 40


def test_fetch_pages_reads_by_offset_and_resolves_revisits(index, folder):
    fetched = fetch_pages(index, index, str(folder)).select("page_id", "html")
    assert_same_rows(
        fetched, [(page_id, html or "") for page_id, _, html, _ in pages()]
    )


def test_archives_are_valid_gzipped_warc_and_truncation_is_detected(folder):
    archives = [file.read_bytes() for file in folder.glob("archives/*.warc.gz")]
    headers = []
    remaining = gzip.decompress(b"".join(archives))
    while remaining:
        header_block, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header_block.decode().split("\r\n")
        headers.append(dict(line.split(": ", 1) for line in lines))
        remaining = remaining[int(headers[-1]["Content-Length"]) :]
        assert version == "WARC/1.1" and remaining.startswith(b"\r\n\r\n")
        remaining = remaining[4:]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert len(archives) > 3 and len(headers) == len(pages())
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } <= response_ids
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(archives[0][:-9])))


def test_failed_write_does_not_publish_partial_file(tmp_path):
    with pytest.raises(RuntimeError), publishing(
        f"file:{tmp_path}/a.warc.gz"
    ) as stream:
        stream.write(b"half")
        raise RuntimeError("executor lost")
    assert not (tmp_path / "a.warc.gz").exists()
    with publishing(f"file:{tmp_path}/a.warc.gz") as stream:
        stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("*.warc.gz")] == [b"whole"]


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path), START).collect()
        == []
    )
    assert index_archives(spark, str(tmp_path)).collect() == []

"""Test URL filtering and WARC reading and writing. All URLs, pages and records here are synthetic."""

import gzip
import random
import zlib
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_tuples
from tests.llm import texts
from tripmart.llm import queries, warc
from tripmart.llm.__main__ import main
from tripmart.llm.url_filter import apply_url_rules

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"

WARC_LIKE_PAYLOAD = (
    "WARC/1.1\r\nContent-Length: 3\r\n\r\n\0é\r\r\n\r\n\r\n" * 40 + "\r\n"
)
EDGE_CASE_PAGES = [
    (1, "https://WWW.Example.ORG/es/página?x=/en/1#top", "é" * 500),
    (9, "http://example.org/en/123", "é" * 500),
    (4, "http://example.org/EN/1", "é" * 500),
    (None, "http://notexample.org/es/", "é" * 500),
    (5, "http://example.org", "x" * 999),
    (6, "http://example.org?/es/", "x" * 999),
    (7, None, None),
    (8, "example.org/es/", ""),
    (10, "a://com/de/b://org/", WARC_LIKE_PAYLOAD),
    (11, "://x.com/fr/\r\nWARC-Type: request", WARC_LIKE_PAYLOAD),
    *[(12, "http://É.com:80/de/", "twice" * 300)] * 2,
    (
        13,
        "http://" + "a." * 3_000 + "com/de/" + "b" * 9_000,
        texts.make_prose("long page", 300_000),
    ),
    (14, "", "\ufeffstarts with a byte order mark"),
]


@pytest.fixture(params=["given", "odd", "empty"])
def pages_dir(spark, request, small_dir, tmp_path):
    if request.param == "given":
        return small_dir
    return texts.write_table(
        spark,
        tmp_path,
        "pages",
        EDGE_CASE_PAGES if request.param == "odd" else [],
        PAGES_SCHEMA,
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["urls", "archive"],
)
def test_query_matches_reference_sql(spark, pages_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{pages_dir}/pages.parquet").create_view("pages")
        expected = pa.table(connection.sql(statement))
    result = query(spark, pages_dir).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


def test_cli_writes_full_query_result(spark, small_dir, tmp_path):
    main(
        [
            "url_verdicts",
            "--data-dir",
            small_dir,
            "--output",
            str(tmp_path / "verdicts"),
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "verdicts")),
        queries.url_verdicts(spark, small_dir),
    )


def test_applies_longest_matching_rule_despite_hash_prefix_collisions(spark):
    rng = random.Random(8)

    def make_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path()) for _ in range(300)
    ]
    pages, expected = [], []
    for page_id in range(400):
        host, path = make_host_and_path()
        pages.append((page_id, f"http://{host.upper()}{path}?q", None))
        matching_rules = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, "review", None))[1:])
        )
    pages_df = texts.create_df(spark, pages * 2, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS digest"
    )
    verdicts_df = apply_url_rules(
        pages_df,
        texts.create_df(spark, [*rules, ("block", None, "/")], RULES_SCHEMA),
        "review",
        prefix_bytes=1,
    )
    assert_same_rows(verdicts_df.select("page_id", "verdict", "rule"), expected * 2)
    assert set(verdicts_df.columns) == {*pages_df.columns, "path", "rule"}


def test_empty_rules_default_to_allow_and_unknown_verdict_raises(spark):
    pages_df = texts.create_df(spark, EDGE_CASE_PAGES[:1], PAGES_SCHEMA)
    assert collect_tuples(
        apply_url_rules(pages_df, texts.create_df(spark, [], RULES_SCHEMA)).select(
            "rule", "verdict"
        )
    ) == [(None, "allow")]
    with pytest.raises(Exception, match="must allow or block"):
        apply_url_rules(
            pages_df, texts.create_df(spark, [("deny", "org", None)], RULES_SCHEMA)
        )


def test_payloads_round_trip_with_per_record_compression(spark, tmp_path):
    archive_dir = tmp_path / "odd [name]"
    warc.write_pages(
        texts.create_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA),
        str(archive_dir),
        min_revisit_bytes=10**9,
        pages_per_file=2,
    )
    captures_df = warc.assemble_captures(warc.read_records(spark, str(archive_dir)))
    actual_df = captures_df.selectExpr(
        "bigint(get(metadata[0].fields, 0).value)", "size(requests)", "response.payload"
    )
    assert_same_rows(
        actual_df,
        [(page_id, 1, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES],
    )

    n_gzip_members = 0
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            assert (
                decompressor.decompress(remaining).startswith(
                    b"WARC/1.1\r\nWARC-Type: "
                )
                and decompressor.eof
            )
            remaining = decompressor.unused_data
            n_gzip_members = n_gzip_members + 1
    assert n_gzip_members == 3 * len(EDGE_CASE_PAGES)


def test_pages_round_trip_with_revisit_html_resolved(spark, pages_dir, tmp_path):
    archive_dir = str(tmp_path / "archive")
    warc.write_pages(
        queries.read_table(spark, pages_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    expected = [
        (page_id, url and url.replace("\r\n", "%0D%0A").replace(" ", "%20"), html or "")
        for page_id, url, html in texts.read_rows(
            pages_dir, "pages", "page_id", "url", "html"
        )
    ]
    assert_same_rows(warc.read_pages(spark, archive_dir), expected)


def test_revisit_references_uri_and_date_of_original_response(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    warc.write_pages(
        texts.create_df(spark, EDGE_CASE_PAGES[:2], PAGES_SCHEMA),
        archive_dir,
        captured_at=captured_at,
    )
    revisit = (
        warc.read_records(spark, archive_dir).filter("record_type = 'revisit'").first()
    )
    headers = dict(revisit.other_headers)
    assert headers["WARC-Refers-To-Target-URI"] == "http://example.org/en/123"
    assert headers["WARC-Refers-To-Date"] == "2024-05-06T07:08:09Z"


def make_warc_record(record_type, record_id, *concurrent_ids, block=b""):
    id_headers = [
        f"WARC-Record-ID: <{record_id}>",
        *(f"warc-concurrent-to: <{other_id}>" for other_id in concurrent_ids),
    ]
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *id_headers,
        "Content-Type: application/http;\r\n msgtype=any",
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_assembles_captures_across_files_with_references_in_either_direction(
    spark, tmp_path
):
    http_response = (
        b"HTTP/1.1 404 Not Found\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\ngone\r\n\r\n"
    )
    responses = [
        make_warc_record("response", "a", block=http_response),
        make_warc_record("response", "b", "ask b", "on b"),
        make_warc_record("resource", "c"),
    ]
    other_records = [make_warc_record("request", "ask a", "a")] * 2 + [
        make_warc_record("request", "ask b"),
        make_warc_record("metadata", "on b"),
    ]
    other_records += [
        make_warc_record("metadata", "on a", "a", "ask a"),
        make_warc_record("metadata", "on ask b", "ask b"),
    ]
    other_records += [
        make_warc_record("request", "unanswered", "lost"),
        make_warc_record("warcinfo", "info"),
    ]
    (tmp_path / "answers.warc").write_bytes(b"".join(responses))
    (tmp_path / "others.warc.gz").write_bytes(gzip.compress(b"".join(other_records)))

    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    assert_same_rows(
        captures_df.selectExpr(
            "capture_id",
            "response.record_type",
            "requests.record_id AS asked",
            "metadata.record_id",
        ),
        [
            ("<a>", "response", ["<ask a>"], ["<on a>"]),
            ("<b>", "response", ["<ask b>"], ["<on ask b>", "<on b>"]),
            ("<c>", "resource", [], []),
            ("<unanswered>", None, ["<unanswered>"], []),
        ],
    )
    parsed_df = (
        captures_df.filter("capture_id = '<a>'")
        .select("response.*")
        .select("start_line", "fields.value", "payload")
    )
    assert collect_tuples(parsed_df) == [
        ("HTTP/1.1 404 Not Found", ["a", "b"], b"gone\r\n\r\n")
    ]


def test_reads_third_party_warc_with_missing_ids_invalid_utf8_and_orphaned_revisit(
    spark, tmp_path
):
    latin1_record = make_warc_record(
        "response", "a", block=b"HTTP/1.1 200 OK\r\n\r\ncaf\xe9"
    )
    (tmp_path / "other.warc").write_bytes(
        latin1_record
        + make_warc_record("revisit", "b", block=b"HTTP/1.1 200 OK\r\n\r\n")
    )
    assert_same_rows(
        warc.read_pages(spark, str(tmp_path)),
        [(None, None, "caf\ufffd"), (None, None, None)],
    )


@pytest.mark.parametrize(
    "damaged",
    [
        make_warc_record("resource", "b", block=b"cut short")[:-7],
        b"not a record\r\n\r\n",
    ],
)
def test_corrupt_record_error_includes_index_and_file(spark, tmp_path, damaged):
    (tmp_path / "broken.warc.gz").write_bytes(
        gzip.compress(make_warc_record("resource", "a") + damaged)
    )
    with pytest.raises(Exception, match="record 1 of .*broken.warc.gz"):
        warc.read_records(spark, str(tmp_path)).count()

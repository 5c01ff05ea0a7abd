import io
import json
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from legible.sources import table_api
from legible.sources.api_pages import deduplicate_pages, load_pages, missing_records
from legible.sources.json_lines import load_json_lines
from legible.sources.table_api import ApiSource, IncompleteLoadError, PagedClient
from tests.examples import REF_TYPE, expect, frame, rows

SCHEMA = f"sys_id string, priority int, opened_at timestamp_ntz, owner {REF_TYPE}"


def test_loads_valid_lines_and_quarantines_malformed_lines_verbatim(
    spark, tmp_path, destination
):
    valid_lines = [
        r'{"sys_id":"é\n\"","opened_at":"2025-01-02T03:04:05.000006","owner":{"value":""}}',
        ' { "priority" : 1, "opened_at":"2025-01-02T03:04:05", "unknown": [] } ',
        "{}",
        "{}",
    ]
    # Intentionally malformed records.
    malformed_lines = [
        '{"sys_id":"cut","owner":{"value":"p"}',
        '{"sys_id":"cut',
        '{"priority":"high"}',
        '{"sys_id":"a"}{"sys_id":"b"}',
        '{"sys_id":"a"},{"sys_id":"b"}',
        "{'sys_id':'a'}",
        '[{"sys_id":"a"}]',
        "null",
        "",
    ]
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    (input_dir / "part.json").write_text(
        "\n".join([*malformed_lines, *valid_lines]), encoding="utf-8"
    )

    result = load_json_lines(
        str(input_dir), StructType.fromDDL(SCHEMA), destination, "ticket"
    )
    assert rows(result.loaded) == expect(
        ('é\n"', None, datetime(2025, 1, 2, 3, 4, 5, 6), (None, "")),
        (None, 1, datetime(2025, 1, 2, 3, 4, 5), None),
        *[(None, None, None, None)] * 2,
    )
    assert rows(destination.read("ticket_quarantine"), "line") == expect(
        *zip(malformed_lines)
    )


def make_file_backed_api(spark, folder, total=3, last_priority=3):
    """Build a two-slice API source that reads pages from files, so no server is needed."""
    pages = {
        "ticket..": {"result": [], "total": total},
        "ticket..8000": {
            "result": [{"sys_id": "1", "priority": 1}],
            "next": "second-page",
        },
        "second-page": {"result": [{"sys_id": "2", "priority": 2}]},
        "ticket.8000.": {"result": [{"sys_id": "f", "priority": last_priority}]},
    }
    for name, page in pages.items():
        (folder / name).write_text(json.dumps(page))
    client = PagedClient(folder.as_uri() + "/{table}.{low}.{high}")
    return ApiSource(spark, client, {"ticket": StructType.fromDDL(SCHEMA)}, slices=2)


def test_fetches_every_page_of_every_slice(spark, tmp_path):
    tickets_df = make_file_backed_api(spark, tmp_path).tables()["ticket"]
    assert rows(tickets_df, "sys_id", "priority") == expect(
        ("1", 1), ("2", 2), ("f", 3)
    )


@pytest.mark.parametrize(
    "fault", [{"total": 4}, {"total": 2}, {"last_priority": "high"}]
)
def test_load_fails_on_count_or_schema_mismatch(spark, tmp_path, fault):
    with pytest.raises(IncompleteLoadError):
        make_file_backed_api(spark, tmp_path, **fault).read("ticket")


def test_link_header_pagination_rejects_other_hosts(monkeypatch):
    link_headers = {
        "https://desk.example.invalid/t": '<?page=0>; rel="first", <?page=2>; rel="next"',
        "https://desk.example.invalid/t?page=2": '<https://other.example.invalid/>; rel="next"',
    }

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "made-up"
        response = io.BytesIO(b'{"result": [{}]}')
        response.headers = {
            "Link": link_headers[request.full_url],
            "X-Total-Count": "2",
        }
        return response

    monkeypatch.setattr(table_api, "urlopen", fake_urlopen)
    # Dummy credential for this test.
    client = PagedClient(
        "https://desk.example.invalid/{table}", {"Authorization": "made-up"}
    )
    assert client.count("t") == 2
    pages = client.pages("t", "", "")
    assert [next(pages), next(pages)] == [[{}], [{}]]
    with pytest.raises(ValueError, match="another host"):
        next(pages)


def test_loads_recorded_pages_and_detects_gaps(spark, destination):
    def make_page(*ids):
        return json.dumps(
            {"result": [{"sys_id": i, "opened_at": "2025-03-09 14:05:00"} for i in ids]}
        )

    # The failures in these responses are synthetic.
    responses = [
        ("whole", 1, 0, 200, 3, make_page("a")),
        ("whole", 1, 0, 200, 3, make_page("a", "b")),
        ("whole", 1, 0, 200, 3, make_page("a", "b")[:-3]),
        ("whole", 1, 2, 503, None, "<html>"),
        ("whole", 1, 2, 200, 3, make_page("c")),
        ("whole", 2, 0, 200, 0, make_page()),
        ("holed", 3, 0, 200, 6, '{"error": {}}'),
        ("holed", 3, 2, 200, 6, make_page("x")),
        ("holed", 4, 0, 429, None, ""),
        ("mistyped", 5, 0, 200, 1, '{"result": [{"priority": "high"}]}'),
        ("unwanted", 6, 0, 200, 1, make_page("y")),
    ]
    schema = """response_id long, table_name string, pull_id long, page_offset long,
                http_status int, total_count long, body string"""
    responses_df = frame(
        spark,
        schema,
        *((response_id, *row) for response_id, row in enumerate(responses)),
    )
    assert rows(
        missing_records(responses_df, deduplicate_pages(responses_df))
    ) == expect(("holed", 3, 0, 2), ("holed", 3, 3, 3), ("holed", 4, 0, None))
    schemas = dict.fromkeys(
        ["whole", "holed", "mistyped", "unasked"], StructType.fromDDL(SCHEMA)
    )
    assert rows(load_pages(responses_df, schemas, destination)) == expect(
        ("whole", "whole", 3, 0, 0),
        ("holed", "holed_partial", 1, 0, 3),
        ("mistyped", "mistyped_partial", 0, 1, 0),
    )
    opened_at = datetime(2025, 3, 9, 14, 5)
    assert rows(destination.read("whole")) == expect(
        *((i, None, opened_at, None) for i in "abc")
    )

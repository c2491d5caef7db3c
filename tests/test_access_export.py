"""Test loading of exported JSON lines. The malformed lines are synthetic test data."""

from datetime import datetime

from tests.comparing import assert_matches_sql, collect_rows
from tests.warehouse import access_row, make_df, export_line
from waveplan.plans import maintenance
from waveplan.plans.definitions import load_sql_definition
from waveplan.sources import access_export

RECORD = access_row("q", "D.S.T")
VALID_PAYLOAD = export_line(0, RECORD)["payload"]


def parse_payloads(spark, payloads, *columns):
    lines_df = make_df(
        spark,
        "access_export",
        [export_line(line_id, payload) for line_id, payload in enumerate(payloads)],
    )
    return collect_rows(
        access_export.parse_lines(lines_df).orderBy("line_id").select(*columns)
    )


def payload_with(**overrides):
    return export_line(0, RECORD, **overrides)["payload"]


def test_assigns_first_matching_reject_reason(spark):
    invalid_timestamps = [
        None,
        5,
        "",
        "2024-03-01",
        "2024-03-01T10:00:00",
        "2024-02-30T10:00:00Z",
        "2024-03-01T25:00:00Z",
    ]
    invalid_timestamps += [
        "2024-03-01 10:00:00Z",
        "2024-03-01T10:00:00Z\n",
        "2024-03-01T10:00:00 UTC",
    ]
    invalid_timestamps += [
        "2024-0301T10:0000Z",
        "2024-03-01T10:0000Z",
        "2024-03-01T100000Z",
        "20240301T10:00:00Z",
    ]
    cases = {
        "bad_json": [
            *(
                None,
                "",
                " ",
                "null",
                "7",
                '"text"',
                f"[{VALID_PAYLOAD}]",
                VALID_PAYLOAD[:-1],
                VALID_PAYLOAD + " x",
                VALID_PAYLOAD + VALID_PAYLOAD,
            ),
            *(
                f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
                VALID_PAYLOAD + '],"end":0}',
                VALID_PAYLOAD.replace('"', "'"),
                VALID_PAYLOAD[:-1] + ",}",
                VALID_PAYLOAD[:-1] + ',"n":NaN}',
            ),
        ],
        "no_query_id": [
            *(
                "{}",
                VALID_PAYLOAD.replace("query_id", "QUERY_ID"),
                VALID_PAYLOAD.replace('"q"', '{"a":1,"a":2}'),
            ),
            *(
                payload_with(query_id=value)
                for value in (None, "", 7, -1.5e300, True, ["q"])
            ),
        ],
        "bad_time": [
            payload_with(query_start_time=value, base_objects_accessed=4)
            for value in invalid_timestamps
        ],
        "bad_objects": [
            payload_with(base_objects_accessed=v)
            for v in (4, "[]", "", {}, [1], ["x"], [[]], [{}, True])
        ],
        None: [
            VALID_PAYLOAD,
            f" \n{VALID_PAYLOAD}\t",
            VALID_PAYLOAD[:-1] + ',"n":1,"n":2}',
            payload_with(base_objects_accessed=None, user_name=None),
        ],
    }
    payloads = [payload for group in cases.values() for payload in group]
    expected = [
        (payload, reason, None if reason else "q")
        for reason, group in cases.items()
        for payload in group
    ]
    assert (
        parse_payloads(spark, payloads, "payload", "reject_reason", "query_id")
        == expected
    )


def test_converts_timestamps_to_utc_preserving_fractional_seconds(spark):
    expected = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2023-11-05T01:30:00.123456-08:00": datetime(2023, 11, 5, 9, 30, 0, 123456),
        "2024-01-01T03:00:00,5+0530": datetime(2023, 12, 31, 21, 30, 0, 500000),
        "2024-02-29T10:15+01": datetime(2024, 2, 29, 9, 15),
        "20240229T101530Z": datetime(2024, 2, 29, 10, 15, 30),
    }
    actual = parse_payloads(
        spark,
        [payload_with(query_start_time=text) for text in expected],
        "query_start_time",
    )
    assert actual == [(timestamp,) for timestamp in expected.values()]


def test_projects_known_fields_and_preserves_values_as_strings(spark):
    objects = [
        {"objectName": ' é"', "id": 1, "objectDomain": 7},
        None,
        {},
        {"objectName": {"b": 1.0, "a": [True]}},
    ]
    payloads = [
        payload_with(user_name=user, base_objects_accessed=accessed)
        for user, accessed in ((False, objects), ("", []))
    ]
    expected_objects = [
        {"objectDomain": "7", "objectName": ' é"'},
        None,
        {"objectDomain": None, "objectName": None},
        {"objectDomain": None, "objectName": '{"b":1.0,"a":[true]}'},
    ]
    assert parse_payloads(spark, payloads, "user_name", "base_objects_accessed") == [
        ("false", expected_objects),
        ("", []),
    ]


def test_preserves_numeric_literals_and_accepts_numeric_string_query_id(spark):
    users = ["12345678901234567890.123456789", "1e999", "-0.10", '{"a":[1.50,"2.50"]}']
    payloads = [
        VALID_PAYLOAD.replace('"ANA"', user)
        .replace('"Table"', "2.50")
        .replace('"q"', '"7"')
        for user in users
    ]
    objects = [{"objectDomain": "2.50", "objectName": "D.S.T"}]
    expected = [("7", user, objects) for user in users]
    assert (
        parse_payloads(
            spark, payloads, "query_id", "user_name", "base_objects_accessed"
        )
        == expected
    )


def test_load_is_idempotent(spark, messy, store):
    maintenance.load_access_export(spark, messy, store)
    assert_matches_sql(
        maintenance.load_access_export(spark, messy, store),
        messy,
        load_sql_definition("load_access_export"),
    )
    quarantine_sql = f"""SELECT e.*, reject_reason FROM access_export e
        JOIN ({load_sql_definition("load_access_export")}) USING (line_id) WHERE reject_reason IS NOT NULL"""
    assert_matches_sql(
        store.read(access_export.QUARANTINE_TABLE), messy, quarantine_sql
    )


def test_merge_is_idempotent(spark, messy, store):
    maintenance.merge_access_export(spark, messy, store)
    assert_matches_sql(
        maintenance.merge_access_export(spark, messy, store),
        messy,
        load_sql_definition("merge_access_export"),
    )

"""Test access log filtering and object name parsing."""

from datetime import UTC, datetime, timedelta, timezone

import pytest

from tests.comparing import collect_rows
from tests.warehouse import NOW, access_row, make_df, query_row
from waveplan import Settings
from waveplan.operators.access import (
    extract_accesses,
    extract_quoted_name_accesses,
    split_path,
)
from waveplan.operators.audits import summarize_filter_outcomes
from waveplan.operators.query_text import derive_access_log
from waveplan.settings import SYSTEM_USERS

SETTINGS = Settings(run_time=NOW)
NAME_PART_COLUMNS = ("database_name", "schema_name", "object_name")


def kept(spark, rows, *columns, settings=SETTINGS):
    return collect_rows(
        split_path(
            extract_accesses(make_df(spark, "access_history", rows), settings)
        ).select(*columns)
    )


def test_lookback_window_has_inclusive_start_and_no_upper_bound(spark):
    window_start = NOW - timedelta(days=90)
    start_times = {
        "on": window_start,
        "before": window_start - timedelta(microseconds=1),
        "future": NOW + timedelta(days=2),
        "none": None,
    }
    rows = [
        access_row(query_id, "D.S.T", start=start)
        for query_id, start in start_times.items()
    ]
    assert kept(spark, rows, "query_id") == [("on",), ("future",)]
    assert (
        len(kept(spark, rows, "query_id", settings=SETTINGS.but(lookback_days=None)))
        == 3
    )


def test_underscore_in_user_pattern_matches_any_character(spark):
    included = ["SYS", "SERVICE", "sys_x", "", "SERVICE_DESK"]
    excluded = [
        *SYSTEM_USERS,
        "SYSADMIN",
        "SYS_X",
        "SYS\nX",
        "SELFSERVICE",
        "ETL_SERVICE",
        None,
    ]
    rows = [access_row("q", "D.S.T", user=user) for user in included + excluded]
    assert kept(spark, rows, "user_name") == [(user,) for user in included]
    assert len(
        kept(spark, rows, "user_name", settings=SETTINGS.for_all_accounts())
    ) == len(rows)


def test_escaped_underscore_matches_literally(spark):
    rows = [access_row("q", "D.S.T", user=user) for user in ("SYSADMIN", "SYS_X")]
    assert kept(
        spark,
        rows,
        "user_name",
        settings=SETTINGS.but(excluded_user_patterns=(r"SYS\_%",)),
    ) == [("SYSADMIN",)]


def test_object_names_are_split_on_every_dot(spark):
    row = access_row(
        "q",
        'd.s."my.table"',
        "a.b.c.d",
        "..c",
        "a.b",
        "a.b.",
        "a.b..d",
        "",
        ("Table", None),
        None,
    )
    assert kept(spark, [row], *NAME_PART_COLUMNS) == [
        ("d", "s", '"my'),
        ("a", "b", "c"),
        ("", "", "c"),
    ]


def test_domain_and_scope_filters_match_exactly(spark):
    row = access_row(
        "q",
        ("TABLE", "P.S.A"),
        ("Stage", "P.S.B"),
        ("View", "P.S.C"),
        "p.S.D",
        "P.RAW.E",
        "P.raw.F",
    )
    scoped_settings = SETTINGS.but(databases=("P",), excluded_schemas=("RAW",))
    assert kept(spark, [row], "object_name", settings=scoped_settings) == [
        ("C",),
        ("F",),
    ]
    outcomes = collect_rows(
        summarize_filter_outcomes(
            make_df(spark, "access_history", [row]), scoped_settings
        )
    )
    assert sorted(outcomes) == [
        ("kept", 2, 1),
        ("other_domain", 2, 1),
        ("out_of_scope", 2, 1),
    ]


def test_parses_quoted_identifiers(spark):
    valid_names = {
        'd.s."my.table"': ("d", "s", "my.table"),
        '"d"."a""b".""""': ("d", 'a"b', '"'),
        "d.s.t ": ("d", "s", "t "),
        'd.s."' + 'x""' * 20_000 + '"': ("d", "s", 'x"' * 20_000),
    }
    invalid_names = [
        'd.s."open',
        'd.s.""',
        'd.s.a"b"',
        'd.s."a"b',
        "d..t",
        "a.b.c.d",
        'd.s."t"\n',
    ]
    access_log_df = make_df(
        spark, "access_history", [access_row("q", *valid_names, *invalid_names)]
    )
    assert collect_rows(
        extract_quoted_name_accesses(access_log_df, SETTINGS).select(*NAME_PART_COLUMNS)
    ) == list(valid_names.values())


def test_extracts_table_references_from_query_text(spark):
    expected = {
        "select * from a.b.c JOIN\r\n\tx.y.z$1 on 1 join A.B.C": ["A.B.C", "X.Y.Z$1"],
        "FROM a.b.c.d, e.f.g": ["A.B.C"],
        "-- from a.b.dépôt": ["A.B.DÉPÔT"],
        "(from a.b.c)join d.e.f": ["A.B.C", "D.E.F"],
        "from a.b.from x.y.z": ["A.B.FROM"],
        "from join a.b.c": ["A.B.C"],
        'valid_from a.b.c éfrom a.b.c 𠀀from a.b.c from a.b from "a".b.c from(a.b.c)': [],
        " " * 100_000 + "from a.b.late": ["A.B.LATE"],
        None: [],
    }
    query_log_df = make_df(
        spark,
        "query_history",
        [query_row(str(n), query_text=text) for n, text in enumerate(expected)] * 2,
    )
    actual = collect_rows(
        derive_access_log(query_log_df)
        .orderBy("query_id")
        .select("base_objects_accessed.objectName")
    )
    assert actual == [(names,) for names in expected.values()]


def test_settings_normalize_run_time_to_utc_and_reject_negative_lookback():
    assert (
        Settings(
            run_time=datetime(2024, 4, 1, 5, tzinfo=timezone(timedelta(hours=-7)))
        ).run_time
        == NOW
    )
    assert abs(
        Settings().run_time - datetime.now(UTC).replace(tzinfo=None)
    ) < timedelta(minutes=1)
    with pytest.raises(ValueError, match="lookback_days"):
        Settings(lookback_days=-1)

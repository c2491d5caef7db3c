"""Builders for test input rows. All names, accounts, queries and replies are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from datetime import datetime, timedelta
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOW = datetime(2024, 4, 1, 12)
YESTERDAY = NOW - timedelta(days=1)

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us")
OBJECTS_TYPE = pa.list_(pa.struct({"objectDomain": TEXT, "objectName": TEXT}))
COMMON_LOG_COLUMNS = {"query_id": TEXT, "query_start_time": TIME, "user_name": TEXT}
EDGE_COLUMNS = [
    *(
        f"{side}_{suffix}"
        for side in ("referenced", "referencing")
        for suffix in ("database", "schema", "object_name")
    ),
    "referencing_object_domain",
]
TABLE_COLUMNS = {
    "access_history": COMMON_LOG_COLUMNS
    | {"base_objects_accessed": OBJECTS_TYPE, "loaded_at": TIME},
    "query_history": COMMON_LOG_COLUMNS
    | {
        "query_text": TEXT,
        "total_elapsed_time": NUMBER,
        "bytes_scanned": NUMBER,
        "rows_produced": NUMBER,
    }
    | {"execution_status": TEXT, "loaded_at": TIME},
    "object_dependencies": dict.fromkeys(EDGE_COLUMNS, TEXT),
    "access_export": {"line_id": NUMBER, "file_name": TEXT, "payload": TEXT},
    "classifier_replies": {"reply_id": NUMBER, "requested_at": TIME}
    | dict.fromkeys(
        ["label_kind", "database_name", "schema_name", "model_name", "prompt", "reply"],
        TEXT,
    ),
}


def access_row(query_id, *objects, user="ANA", start=YESTERDAY, **overrides) -> dict:
    """Build an access log row. Each object is a table name, a (domain, name) pair, or None."""
    pairs = [("Table", entry) if isinstance(entry, str) else entry for entry in objects]
    accessed_objects = [
        pair and {"objectDomain": pair[0], "objectName": pair[1]} for pair in pairs
    ]
    return (
        dict(
            zip(
                TABLE_COLUMNS["access_history"],
                (query_id, start, user, accessed_objects, start),
            )
        )
        | overrides
    )


def query_row(
    query_id,
    elapsed_ms=100,
    bytes_scanned=1000,
    rows_produced=10,
    status="SUCCESS",
    **overrides,
) -> dict:
    """Build a query log row."""
    values = (
        query_id,
        YESTERDAY,
        "ANA",
        None,
        elapsed_ms,
        bytes_scanned,
        rows_produced,
        status,
        YESTERDAY,
    )
    return dict(zip(TABLE_COLUMNS["query_history"], values)) | overrides


def edge_row(referenced: str, referencing: str, domain="VIEW", **overrides) -> dict:
    """Build an object dependency row."""
    return (
        dict(
            zip(
                EDGE_COLUMNS,
                (*referenced.split(".", 2), *referencing.split(".", 2), domain),
            )
        )
        | overrides
    )


def reply_row(
    reply_id, reply, prompt="p", kind="impact", model_name="T", at=NOW
) -> dict:
    """Build a recorded classifier reply. A bare label is expanded to a well-formed JSON reply."""
    reply = (
        json.dumps({"labels": [reply]}) if reply in ("HIGH", "MEDIUM", "LOW") else reply
    )
    return dict(
        zip(
            TABLE_COLUMNS["classifier_replies"],
            (reply_id, at, kind, "D", "S", model_name, prompt, reply),
        )
    )


def export_line(line_id: int, payload, **members) -> dict:
    """Build an export line from raw text, or from an access log row with optional JSON field overrides."""
    if isinstance(payload, dict):
        start = payload["query_start_time"]
        record = payload | {
            "query_start_time": start and f"{start.isoformat()}Z",
            "loaded_at": None,
        }
        payload = json.dumps(record | members)
    return {
        "line_id": line_id,
        "file_name": f"day_{line_id % 3}.jsonl",
        "payload": payload,
    }


def append_file(source_dir, table: str, rows: list[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    path = Path(source_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(TABLE_COLUMNS[table])),
        path / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(source_dir, **tables: list[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for table in TABLE_COLUMNS:
        append_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def make_df(spark, table: str, rows: list[dict]):
    """Create a DataFrame from rows using the input table's schema."""
    spark_types = {TEXT: "string", NUMBER: "bigint", TIME: "timestamp_ntz"}
    spark_types[OBJECTS_TYPE] = "array<struct<objectDomain:string,objectName:string>>"
    schema = ", ".join(
        f"{name} {spark_types[arrow_type]}"
        for name, arrow_type in TABLE_COLUMNS[table].items()
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(TABLE_COLUMNS[table])), schema
    )


HUB = "PROD_DB.CORE.CALENDAR"
REGULAR_NAMES = [
    f"{database}.{schema}.M{i}"
    for i in range(4)
    for database in ("PROD_DB", "ANALYTICS_DB", "DEV_DB")
    for schema in ("ANALYTICS", "CORE", "STAGING")
]
IDLE_NAMES = [f"DEV_DB.RAW.OLD{i}" for i in range(6)]
EDGE_CASE_NAMES = [
    *(
        HUB.lower(),
        REGULAR_NAMES[1].lower(),
        f"{REGULAR_NAMES[2]} ",
        f"{REGULAR_NAMES[3]}.COLUMN",
        "CORE.SHORT",
        "",
        None,
    ),
    *(
        "PROD_DB..GAP",
        "..BARE",
        "PROD_DB.CORE.",
        "PROD_DB.CORE..X",
        "PROD_DB.CORE.dépôt",
        "PROD_DB.CORE.在庫📈",
    ),
    *(
        'PROD_DB.CORE."a.b"',
        'PROD_DB.CORE."x, ""y"""',
        '"PROD_DB"."CORE".CALENDAR',
        'PROD_DB."a.".".b"',
        'D.S."open',
    ),
    *(
        "PROD_DB.CORE.two\nlines",
        "PROD_DB.CORE.X | Users: 900",
        "PROD_DB.CORE.100%s",
        "PROD_DB.CORE." + "L" * 9000,
    ),
]
EDGE_CASE_USERS = [
    *(
        None,
        "",
        "SYSTEM",
        "SYS",
        "SYSADMIN",
        "SYS_LOADER",
        "sys_x",
        "SERVICE",
        "SELFSERVICE",
        "ETL_SERVICE",
    ),
    *("SERVICE_DESK", "user_1", "USER_1 ", "DOE, JO", "Øystein", "\uffff", "𝒜"),
]


@cache
def messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small input tables with nulls, duplicates, hot keys, edge-case names, late data and cycles."""
    rng = random.Random(seed)

    def pick(probability: float, value, default):
        return value if rng.random() < probability else default

    def random_loaded_at(start, max_lag_minutes: int):
        lag = timedelta(
            minutes=rng.randrange(-5, max_lag_minutes),
            days=pick(0.05, rng.randrange(9), 0),
        )
        return pick(0.03, None, (start or NOW) + lag)

    def random_object(age_days: int):
        name = rng.choices(
            REGULAR_NAMES, [1 / (rank + 1) for rank in range(len(REGULAR_NAMES))]
        )[0]
        name = pick(0.12, rng.choice(EDGE_CASE_NAMES), pick(0.3, HUB, name))
        if age_days > 65:
            name = pick(0.1, IDLE_NAMES[min(age_days // 20 - 3, 5)], name)
        domain = pick(
            0.08,
            rng.choice(["View", "Materialized View", "Stage", "TABLE", None]),
            "Table",
        )
        return pick(0.02, None, (domain, name))

    accesses, queries = [], []
    for i in range(1500):
        age = timedelta(
            hours=int(rng.triangular(-6, 200 * 24, 0)), microseconds=pick(0.5, i, 0)
        )
        start = pick(0.02, None, pick(0.01, NOW - timedelta(days=90), NOW - age))
        user = pick(
            0.25,
            rng.choice(EDGE_CASE_USERS),
            pick(0.3, "DASHBOARD", f"USER_{rng.randrange(70)}"),
        )
        objects = [
            random_object(age.days) for _ in range(pick(0.02, 80, rng.randrange(5)))
        ]
        row = access_row(pick(0.03, None, f"q{i}"), *objects, user=user, start=start)
        row |= pick(0.02, {"base_objects_accessed": None}, {})
        accesses += [
            row | {"loaded_at": random_loaded_at(start, 200)}
            for _ in range(rng.choice([0, *[1] * 20, 2, 3]))
        ]
        accesses += pick(
            0.03, [access_row(f"q{i}", HUB, random_object(0), user="USER_2")], []
        )

        costs = (
            pick(0.05, None, int(rng.expovariate(1 / mean)))
            for mean in (1500, 1e12, 30)
        )
        status = pick(
            0.09, rng.choice(["FAIL", "INCIDENT", "success", None]), "SUCCESS"
        )
        query_text = "select 1 from " + "\n\tJOIN ".join(
            pair[1] for pair in objects if pair and pair[1]
        )
        overrides = {
            "query_start_time": start,
            "user_name": user,
            "query_text": pick(0.03, None, query_text),
        }
        row = query_row(
            f"q{i}", *costs, status, loaded_at=random_loaded_at(start, 50), **overrides
        )
        queries += [row] * rng.choice([0, *[1] * 20, 2, 3])

    accesses += [access_row("stuck", HUB, REGULAR_NAMES[0])] * 70 + [
        access_row(None, "D.S.NO_ID", user="USER_3")
    ]
    accesses += [
        access_row("nightly", "D.S.LOADED", user=user)
        for user in ("ETL_SERVICE", "SYSTEM", None)
    ]
    accesses += [access_row("unknown", "D.S.NO_USER", user=None)]
    accesses += [access_row("last", "D.S.JUST_LEFT", start=NOW - timedelta(days=93))]
    queries += [query_row("stuck", 4000)] * 45
    return {
        "access_history": accesses,
        "query_history": queries,
        "object_dependencies": _generate_dirty_edges(rng),
        "access_export": _generate_dirty_lines(rng, accesses),
        "classifier_replies": _generate_dirty_replies(rng),
    }


def _generate_dirty_edges(rng: random.Random) -> list[dict]:
    chain = [IDLE_NAMES[4], *(f"D.DEEP.STEP{i}" for i in range(9)), REGULAR_NAMES[0]]
    pairs = [*pairwise(chain), *((HUB, name) for name in REGULAR_NAMES[5:])]
    pairs += [
        sorted(rng.sample(REGULAR_NAMES[4:] + IDLE_NAMES, 2), reverse=True)
        for _ in range(25)
    ]
    pairs += [(HUB, f"D.MART.REPORT{i}") for i in range(6)]
    for node_path in ("ABCA", "CDC", "DXE", "EFE", "FG"):
        pairs += pairwise(f"D.LOOP.{node}" for node in node_path)
    pairs += [
        (HUB.lower(), "D.S.V"),
        (HUB, HUB),
        ("PROD_DB.CORE.a.b", "D.S.V"),
        ("PROD_DB.CORE.DÉPÔT", "D.S.v, w"),
    ]
    edges = [
        edge_row(
            *pair, rng.choice(["VIEW", "VIEW", "TABLE", "View", "MATERIALIZED VIEW"])
        )
        for pair in pairs
    ]
    edges += [edge_row(REGULAR_NAMES[3], "D.S.V", referencing_object_name=None)]
    return (
        edges
        + edges[:5]
        + [rng.choice(edges) | {column: None} for column in EDGE_COLUMNS * 2]
    )


def _generate_dirty_lines(rng: random.Random, accesses: list[dict]) -> list[dict]:
    """Generate export lines, some of them deliberately corrupted."""
    overrides = [{}] * 6 + [
        {"query_id": ""},
        {"query_start_time": "pending"},
        {"base_objects_accessed": 4},
    ]
    overrides += [
        {"query_start_time": "2024-03-10T02:30:00.25-08:00"},
        {"user_name": 7},
        {"note": {"a": [1]}},
    ]
    payloads = [None, "", "[]", "null", "resumed", '{"query_id":"cut']
    for row in rng.sample(accesses, 150):
        record = row | rng.choice([{}, {"query_id": f"gap{rng.randrange(50)}"}])
        payloads += [
            export_line(0, record, **rng.choice(overrides))["payload"]
        ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(payloads)
    return [export_line(line_id, payload) for line_id, payload in enumerate(payloads)]


def _generate_dirty_replies(rng: random.Random) -> list[dict]:
    """Generate classifier replies, some of them deliberately corrupted."""
    replies = ["HIGH", "MEDIUM", "LOW"] * 3 + [
        None,
        '{"labels":["low"]}',
        '{"labels":["LOW',
        '{"label":"LOW"}',
    ]
    prompts = [
        None,
        "p",
        "q",
        *(
            f"Model: M{n} | Queries (90d): 1 | Users: 1 | Downstream deps: 0"
            for n in range(4)
        ),
    ]
    timestamps = [None, *(NOW - timedelta(weeks=weeks) for weeks in range(6))]
    choices = (
        replies,
        prompts,
        ["impact", "impact", "risk", None],
        ["T", "T", "T", "t", "U", None],
        timestamps,
    )
    return [reply_row(reply_id, *map(rng.choice, choices)) for reply_id in range(400)]

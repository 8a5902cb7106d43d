"""Builders for small input tables. All names, addresses and records are synthetic test data."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from logwarden.schemas import INPUT_TABLES, LOG_FIELDS

MONDAY = datetime(2026, 3, 2, 10, 0)
LOG_HEADER = ",".join(LOG_FIELDS)
MIXED_EVENT_COUNT = 300

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_event(event_id: int, **overrides) -> dict:
    """Build a benign access event with optional field overrides."""
    return {
        "event_id": event_id,
        "timestamp": MONDAY,
        "user_id": "u1",
        "username": "ada",
        "action": "login",
        "resource": "Wiki",
        "resource_sensitivity": "low",
        "status": "success",
        "source_ip": "192.0.2.1",
        "time_classification": "business_hours",
        **overrides,
    }


def make_profile(user_id: str | None, **overrides) -> dict:
    return {
        "user_id": user_id,
        "username": "ada",
        "email": "ada@example.test",
        "department": "Legal",
        "job_title": "Analyst",
        "privilege_level": "user",
        "systems_access": "AD|VPN",
        "last_login": date(2026, 4, 1),
        "days_inactive": 3,
        "is_active": True,
        "hire_date": "2024-01-15",
        **overrides,
    }


def update(
    update_id: int, changed_at: datetime, user_id: str | None, **overrides
) -> dict:
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        **make_profile(user_id, **overrides),
    }


def make_feed_event(**overrides) -> dict:
    """Build an event in the API feed's payload format."""
    fields = {**make_event(0), "timestamp": "2026-05-03T08:15:00.000", **overrides}
    return {name: value for name, value in fields.items() if name != "event_id"}


def make_message(message_id: int, payload: list | str | None) -> dict:
    return {
        "message_id": message_id,
        "topic": "cloud_gateway",
        "received_at": datetime(2026, 5, 3, 8, 20),
        "payload": json.dumps(payload) if isinstance(payload, list) else payload,
    }


def make_upload(file_id: int, content: str | None, kind: str = "log") -> dict:
    return {
        "file_id": file_id,
        "file_name": f"{kind}/export-{file_id}.csv",
        "kind": kind,
        "arrived_at": datetime(2026, 5, 3, 9, 0),
        "content": content,
    }


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in INPUT_TABLES[table].items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write each input table as a single Parquet file; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def append_stream_file(folder: Path, table: str, rows: list[dict]) -> str:
    """Add a Parquet file to a streaming source directory."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def write_csv_log(path: Path, events: list[dict]) -> str:
    """Write events as a CSV log without ids."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = (",".join(str(row[name]) for name in LOG_FIELDS) for row in events)
    path.write_text("\n".join([LOG_HEADER, *records]))
    return str(path)


def make_random_events(
    count: int, seed: int, days: int = 3, first_id: int = 1
) -> list[dict]:
    """Generate dirty events with many ties and nulls, skewed so about a third share one account."""
    choice = random.Random(seed).choice
    field_values = {
        "user_id": ["hot"] * 4 + ["u1", "u2", "u3", "U1", "u1 ", "ghost", "", None],
        "username": [
            'o"neil, pat',
            "Żoë",
            "a\\b",
            "{severity} %s",
            "two\r\nlines",
            None,
        ],
        "action": [
            "login",
            "export_data",
            " EXPORT_DATA\u00a0",
            "admin_operation\t",
            "",
            None,
        ],
        "resource": [
            "HRIS",
            "GL_System",
            "hris",
            "File_Share",
            "\U0001f512",
            "～",
            "",
            None,
        ],
        "resource_sensitivity": [
            "low",
            "medium",
            "High\n",
            "\u3000restricted",
            "ÜBER",
            None,
        ],
        "status": ["success", "success", " Success", "FAILURE", None],
        "source_ip": ["192.0.2.1", "192.0.2.2", "-", "", None],
        "time_classification": [
            "business_hours",
            "Night",
            "unusual_hours",
            "weekend",
            "?",
            None,
        ],
    }
    timestamps = [MONDAY + timedelta(minutes=30 * step) for step in range(48 * days)]
    timestamps += [ts + timedelta(microseconds=1) for ts in timestamps[::5]] + [
        None
    ] * days
    return [
        make_event(
            event_id,
            timestamp=choice(timestamps),
            **{name: choice(values) for name, values in field_values.items()},
        )
        for event_id in range(first_id, first_id + count)
    ]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build rows covering the edge cases the jobs must handle, keyed by input table."""
    noon = datetime(2026, 5, 3, 12, 0)
    around_noon = ("2026-05-03T11:59:59.999999", "2026-05-03T12:00:00Z")
    record = "2026-05-03 08:15:00,u1,ada,Export_Data,HRIS,high,success,192.0.2.1,night"
    return {
        "access_log": [
            *make_random_events(400, seed=1),
            *(
                make_event(event_id, user_id="copies", action="export_data")
                for event_id in range(500, 560)
            ),
            make_event(-(2**63), user_id="edge", timestamp=datetime(2026, 3, 8, 2, 30)),
            make_event(
                2**63 - 1, user_id="edge", timestamp=datetime(2025, 11, 2, 1, 30)
            ),
            make_event(
                -7, user_id="old", timestamp=datetime(1969, 12, 31, 23, 45, 0, 500_000)
            ),
            make_event(-8, user_id="old", timestamp=datetime(1970, 1, 1, 0, 20)),
            make_event(600, user_id="untimed", timestamp=None, resource=None),
            *(
                make_event(
                    700 + 2 * n + offset,
                    user_id=f"p{n + offset}",
                    source_ip=f"x{n}",
                    status="failure",
                )
                for n in range(5)
                for offset in (0, 1)
            ),
        ],
        "user_profiles": [
            *[make_profile("u1")] * 2,
            make_profile(
                "u2", department="HR", days_inactive=31, systems_access=" AD ||\tVPN|AD"
            ),
            make_profile("u2", last_login=None, department="IT"),
            make_profile(
                "u3", is_active=None, privilege_level=None, hire_date="2026-06-15"
            ),
            make_profile(
                "hot", privilege_level="admin", days_inactive=30, hire_date="2024-1-5"
            ),
            make_profile(
                "hot",
                privilege_level="Admin",
                days_inactive=None,
                hire_date="2024-01-05\n",
            ),
            make_profile(
                "untimed", department=None, days_inactive=2**31 - 1, systems_access=None
            ),
            make_profile(
                "edge",
                department="legal",
                days_inactive=-(2**31),
                hire_date="0000-01-01",
            ),
            make_profile(
                "newcomer",
                privilege_level="power-user",
                days_inactive=90,
                job_title="a\nb",
            ),
            make_profile(None),
        ],
        "profile_updates": [
            *[update(1, noon, "u1", privilege_level="admin")] * 2,
            update(2, noon, "u1", privilege_level=None),
            update(2**62, noon - timedelta(days=1), "u1", privilege_level="power-user"),
            update(4, noon, "hired"),
            update(2**62 + 1, noon + timedelta(days=1), "hired", department="IT"),
            update(6, noon, None),
        ],
        "api_messages": [
            *[
                make_message(
                    1,
                    [
                        make_feed_event(),
                        None,
                        make_feed_event(user_id=7, status=True),
                        "{}",
                        [],
                        3,
                    ],
                )
            ]
            * 2,
            make_message(2, [make_feed_event(timestamp=ts) for ts in around_noon]),
            make_message(
                3,
                [
                    make_feed_event(user_id=u, action="admin_operation")
                    for u in ("hired", None)
                ],
            ),
            make_message(
                4,
                [
                    make_feed_event(
                        user_id="newcomer", action="export_data", resource=None
                    ),
                    {},
                ],
            ),
            make_message(
                5,
                [
                    make_feed_event(timestamp=ts)
                    for ts in ("2026-02-30T00:00:00", "", 17, None)
                ],
            ),
            *(
                make_message(n, p)
                for n, p in enumerate([None, "", "[]", "{}", "[{", "[{}] x"], start=6)
            ),
            make_message(
                12, json.dumps([make_feed_event()]) + ',["end of payload"]] junk'
            ),
        ],
        "landing_files": [
            make_upload(
                1,
                f"\ufeff\r\n{LOG_HEADER}\r\n\r\n{record}\r\n \r\n{record},\r\n,,,,,,,,",
            ),
            make_upload(
                2, f'{LOG_HEADER},\n"","u,1","say ""hi""\r\n\nthere",a\\,,,,,"",x\n'
            ),
            make_upload(
                3, f"{LOG_HEADER}\n{record.replace(':00,', ':60,')}\n {record}\n"
            ),
            *(
                make_upload(n, text)
                for n, text in enumerate([None, "", "\n", LOG_HEADER], start=4)
            ),
            make_upload(8, f"{LOG_HEADER.title()}\n{record}"),
            make_upload(9, f"{LOG_HEADER}\n{record}", kind="other"),
            make_upload(
                10,
                "user_id,username,department,job_title,privilege_level,systems_access,"
                "days_inactive,is_active\n"
                " u1 ,a,b,c,d,e,-007,TRUE\n,a,b,c,d,e,2147483648,yes\nu,a,b,c,d,e,+1, false\nu\n",
                kind="profiles",
            ),
        ],
    }


def at(minutes: int, **overrides) -> dict:
    """Build an event ``minutes`` after ``MONDAY``, using that offset as its id."""
    return make_event(
        minutes, timestamp=MONDAY + timedelta(minutes=minutes), **overrides
    )


def minutes_since_monday(timestamp: datetime) -> int:
    return (timestamp - MONDAY) // timedelta(minutes=1)


def write_mixed_inputs(folder: Path) -> str:
    """Write inputs with ``MIXED_EVENT_COUNT`` events across high-volume, low-volume, empty and null user ids."""
    rng = random.Random(7)
    field_values = {
        "timestamp": [None, *(MONDAY + timedelta(hours=hours) for hours in range(9))],
        "user_id": ["u1", "u1", "u1", "u2", "", None],
        "action": ["login", "export_data", "admin_operation", "Other", None],
        "resource": ["Wiki", "Vault", "Ledger", None],
        "resource_sensitivity": ["low", "high", "restricted", None],
        "status": ["success", "success", "failure"],
        "time_classification": ["business_hours", "night", "weekend", None],
    }
    events = [
        make_event(
            n, **{name: rng.choice(values) for name, values in field_values.items()}
        )
        for n in range(MIXED_EVENT_COUNT)
    ]
    return write_inputs(
        folder,
        access_log=events,
        user_profiles=[make_profile("u1"), make_profile("", privilege_level="admin")],
        dept_resources=[{"department": "Legal", "resource": "Wiki"}],
    )

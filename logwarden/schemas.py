"""Input table schemas, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

LOG_FIELDS = {
    "timestamp": "timestamp_ntz",
    "user_id": "string",
    "username": "string",
    "action": "string",
    "resource": "string",
    "resource_sensitivity": "string",
    "status": "string",
    "source_ip": "string",
    "time_classification": "string",
}

PROFILE_FIELDS = {
    "user_id": "string",
    "username": "string",
    "email": "string",
    "department": "string",
    "job_title": "string",
    "privilege_level": "string",
    "systems_access": "string",
    "last_login": "date",
    "days_inactive": "int",
    "is_active": "boolean",
    "hire_date": "string",
}

INPUT_TABLES = {
    "access_log": {"event_id": "bigint", **LOG_FIELDS},
    "user_profiles": PROFILE_FIELDS,
    "profile_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        **PROFILE_FIELDS,
    },
    "api_messages": {
        "message_id": "bigint",
        "topic": "string",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
    "landing_files": {
        "file_id": "bigint",
        "file_name": "string",
        "kind": "string",
        "arrived_at": "timestamp_ntz",
        "content": "string",
    },
    "dept_resources": {"department": "string", "resource": "string"},
}

OPTIONAL_COLUMNS = frozenset({"event_id", "email", "last_login", "hire_date"})

# An event table is keyed by whichever of these columns it has: event_id in the access log,
# (message_id, record_no) in the feed and (file_id, record_no) in uploads.
EVENT_ID_COLUMNS = ("event_id", "message_id", "file_id", "record_no")


def required_columns(fields: Mapping[str, str]) -> list[str]:
    """Return the columns that an input must have to pass validation."""
    return [name for name in fields if name not in OPTIONAL_COLUMNS]


def struct_type(fields: Mapping[str, str]) -> str:
    """Format the fields as a SQL struct type, which Spark readers also accept as a schema."""
    return (
        "struct<"
        + ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
        + ">"
    )

"""Declared schemas of the catalog extracts, the audit export and the stored history.

Reads always bind these schemas by name; nothing is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, IntegerType, LongType, ShortType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, L, B, T, H = StringType(), IntegerType(), LongType(), BooleanType(), TimestampNTZType(), ShortType()

INPUT_SCHEMAS: dict[str, StructType] = {
    "instances": _schema(("instance", S), ("product_version", S), ("edition", S),
                         ("report_recipients", S), ("site", S)),
    "logins": _schema(("instance", S), ("sid", S), ("login_name", S)),
    "server_principals": _schema(("instance", S), ("captured_at", T), ("principal_id", I),
                                 ("sid", S), ("name", S), ("type_desc", S), ("is_disabled", B),
                                 ("create_date", T), ("modify_date", T)),
    "server_role_members": _schema(("instance", S), ("captured_at", T),
                                   ("role_principal_id", I), ("member_principal_id", I)),
    "server_permissions": _schema(("instance", S), ("captured_at", T),
                                  ("grantee_principal_id", I), ("grantor_principal_id", I),
                                  ("permission_name", S), ("class_desc", S), ("state_desc", S)),
    "database_principals": _schema(("instance", S), ("captured_at", T), ("database_name", S),
                                   ("principal_id", I), ("sid", S), ("name", S), ("type_desc", S)),
    "database_role_members": _schema(("instance", S), ("captured_at", T), ("database_name", S),
                                     ("role_principal_id", I), ("member_principal_id", I)),
    "database_permissions": _schema(("instance", S), ("captured_at", T), ("database_name", S),
                                    ("grantee_principal_id", I), ("permission_name", S),
                                    ("class_desc", S), ("state_desc", S), ("major_id", I)),
    "audit_events": _schema(
        ("event_time", T), ("sequence_number", I), ("action_id", S), ("class_type", S),
        ("succeeded", B), ("is_column_permission", B), ("session_id", H),
        ("session_server_principal_name", S), ("server_principal_name", S),
        ("target_server_principal_name", S), ("database_principal_name", S),
        ("server_instance_name", S), ("database_name", S), ("schema_name", S),
        ("object_name", S), ("statement", S), ("additional_information", S),
        ("server_principal_sid", S), ("transaction_id", L), ("object_id", I),
        ("client_ip", S), ("application_name", S), ("host_name", S), ("file_name", S),
        ("audit_file_offset", L)),
    "audit_actions": _schema(("action_id", S), ("name", S), ("class_desc", S),
                             ("containing_group_name", S)),
    "audit_classes": _schema(("class_type", S), ("class_type_desc", S)),
    "audit_exceptions": _schema(("exception_id", L), ("session_server_principal_name", S),
                                ("statement", S)),
}

SERVER_CATALOG = ("server_principals", "server_role_members", "server_permissions", "logins")
DATABASE_CATALOG = ("database_principals", "database_role_members", "database_permissions")

# The eight principal and object name columns an audit record carries.
AUDIT_NAME_COLUMNS = (
    "session_server_principal_name", "server_principal_name", "target_server_principal_name",
    "database_principal_name", "server_instance_name", "database_name", "schema_name",
    "object_name",
)

# Columns of a stored audit history row, after the instance and snapshot number.
AUDIT_HISTORY_COLUMNS = (
    "instance", "event_time", "action_name", "succeeded", "is_column_permission", "session_id",
    "class_type_desc", *AUDIT_NAME_COLUMNS, "statement", "additional_information",
)

SERVER_GRANT_COLUMNS = ("login_name", "login_type", "is_disabled", "permission_name",
                        "permission_type", "create_date", "modify_date")
# Columns two server snapshots are compared on; modify_date is carried, not compared.
SERVER_DIFF_KEYS = ("login_name", "login_type", "is_disabled", "permission_name",
                    "permission_type", "create_date")
SERVER_TEXT_COLUMNS = ("login_name", "login_type", "permission_name", "permission_type")

DATABASE_GRANT_COLUMNS = ("principal_name", "login_name", "database_name", "permission_name",
                          "permission_type")
DATABASE_DIFF_KEYS = DATABASE_GRANT_COLUMNS
DATABASE_TEXT_COLUMNS = DATABASE_GRANT_COLUMNS

# Maximum stored lengths in characters and not-null rules of the history tables.
HISTORY_RULES: dict[str, dict[str, object]] = {
    "server_grants": {
        "not_null": (),
        "max_length": {"login_name": 128, "permission_name": 128, "login_type": 60,
                       "permission_type": 60},
    },
    "database_grants": {
        "not_null": ("principal_name", "permission_type"),
        "max_length": {"principal_name": 128, "login_name": 128, "database_name": 300,
                       "permission_name": 300, "permission_type": 128},
    },
    "audit_history": {
        "not_null": (),
        "max_length": {"action_name": 128, **{c: 128 for c in AUDIT_NAME_COLUMNS},
                       "class_type_desc": 35, "statement": 4000,
                       "additional_information": 4000},
    },
}

# Columns of the stored history tables. Each also has the batch that wrote the row.
_SERVER_GRANT = ("login_name string, login_type string, is_disabled boolean, "
                 "permission_name string, permission_type string, create_date timestamp_ntz, "
                 "modify_date timestamp_ntz")
_DATABASE_GRANT = ", ".join(f"{c} string" for c in DATABASE_GRANT_COLUMNS)
_CHANGE = ("permission_change string, discovered_ts timestamp_ntz, snap_ts timestamp_ntz, "
           "snap_id int")
_ROW = "instance string, run_id int, batch_id string, id bigint"
STORED_SCHEMAS = {
    "server_grants": f"{_ROW}, snap_id int, snap_ts timestamp_ntz, {_SERVER_GRANT}",
    "database_grants": f"{_ROW}, snap_id int, snap_ts timestamp_ntz, {_DATABASE_GRANT}",
    "server_change_log": f"{_ROW}, {_CHANGE}, {_SERVER_GRANT}",
    "database_change_log": f"{_ROW}, {_CHANGE}, {_DATABASE_GRANT}",
    "audit_history": (
        f"{_ROW}, snap_id int, event_time timestamp_ntz, action_name string, succeeded boolean, "
        "is_column_permission boolean, session_id smallint, class_type_desc string, "
        + ", ".join(f"{c} string" for c in AUDIT_NAME_COLUMNS)
        + ", statement string, additional_information string"),
    "runs": (  # last_ids: largest row ids of the instance when rows were purged
             "instance string, run_id int, batch_id string, snap_id int, as_of timestamp_ntz, "
             "comparable boolean, server_changes bigint, database_changes bigint, "
             "audit_events bigint, login_pattern string, database_pattern string, "
             "recipients string, audit_files string, capture_policy boolean, server_rows bigint, "
             "database_rows bigint, rejected bigint, last_ids map<string, bigint>"),
    "quarantine": ("instance string, run_id int, batch_id string, table_name string, "
                   "broken array<string>, record string"),
    "outbox": ("instance string, run_id int, batch_id string, recipients string, subject string, "
               "body_format string, body string"),
}

"""Schemas and column constants shared across jobs."""

# The five string fields of an event, in serialization order.
EVENT_FIELDS = (
    "event_type",
    "action_file_name",
    "action_file_md5",
    "action_register_key_name",
    "action_register_data",
)

# Columns used by most analyses.
HOST = "host_name"
NAME = "action_file_name"
MD5 = "action_file_md5"

# Values of event_type. They are compared as strings, so '03' is not a program start.
FILE_WRITTEN = "1"
FILE_DELETED = "2"
PROGRAM_STARTED = "3"
REGISTRY_WRITTEN = "4"
REGISTRY_DELETED = "5"
HEARTBEAT = "6"

FILE_TYPES = (FILE_WRITTEN, FILE_DELETED, PROGRAM_STARTED)
REGISTRY_TYPES = (REGISTRY_WRITTEN, REGISTRY_DELETED)
EVENT_TYPES = (*FILE_TYPES, *REGISTRY_TYPES, HEARTBEAT)

# Values of verdict.
MALICIOUS = "malicious"
CLEAN = "clean"

# Composite keys that identify a topic message and a line of text input.
MESSAGE_ID = ("partition_id", "msg_offset")
LINE_ID = ("source_file", "line_no")

MESSAGE_COLUMNS = (*MESSAGE_ID, "msg_time", "msg_key", "msg_value")

# All timestamps are UTC, stored as TIMESTAMP_NTZ so that results don't depend on the session time zone.
EVENT_SCHEMA = ", ".join(f"{field} STRING" for field in EVENT_FIELDS)
ENVELOPE_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, msg_time TIMESTAMP_NTZ, msg_key STRING"
)
MESSAGE_SCHEMA = f"{ENVELOPE_SCHEMA}, msg_value BINARY"
UPLOADED_EVENT_SCHEMA = f"event_id BIGINT, host_name STRING, event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, {EVENT_SCHEMA}"
LINE_SCHEMA = "source_file STRING, line_no BIGINT, line_text STRING"
RULE_SCHEMA = (
    "rule_id BIGINT, event_type STRING, name_pattern STRING, md5_pattern STRING, "
    "active_from TIMESTAMP_NTZ, active_to TIMESTAMP_NTZ"
)
VERDICT_SCHEMA = (
    "verdict_id BIGINT, file_md5 STRING, verdict STRING, decided_at TIMESTAMP_NTZ"
)

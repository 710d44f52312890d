"""Schemas for the application's feeds. Rows can arrive late or be delivered more than once."""

from staffloom.schemas.table import Table

ANSWER_CHANGES = Table(
    "answer_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_kind": "string",
        "employee_answer_id": "bigint",
        "employee_id": "bigint",
        "question_number": "int",
        "question_id": "bigint",
        "answer": "string",
    },
)

CONTACT_CHANGES = Table(
    "contact_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_kind": "string",
        "contact_id": "bigint",
        "employee_id": "bigint",
        "contact": "string",
        "contact_type_id": "bigint",
    },
)

LOOKUP_REQUESTS = Table(
    "lookup_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "caller_id": "bigint",
        "phone": "string",
        "employee_id": "bigint",
    },
)

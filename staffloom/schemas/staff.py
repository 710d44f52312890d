"""Schemas for the normalized staff database. It has no foreign keys, so orphan rows are allowed."""

from staffloom.schemas.table import Table

LONG_TEXT_WIDTH = 1000

# Maps each contact_type_id to its name.
CONTACT_TYPE_NAMES = {
    1: "Primary Phone",
    2: "Mobile Phone",
    3: "Escalation 1",
    4: "Escalation 2",
    5: "Escalation 3",
}

# Maps each contact_type_id to its column in the wide employee profile.
PROFILE_PHONE_COLUMNS = {
    1: "primary_phone",
    2: "cellphone",
    3: "escalation1",
    4: "escalation2",
    5: "escalation3",
}

HIRE_ENTRY_TYPE = 1

EMPLOYEE = Table(
    "employee",
    {
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "mail": "string",
        "organization_id": "bigint",
        "title_id": "bigint",
        "department_id": "bigint",
        "manager_id": "bigint",
        "location_id": "bigint",
    },
    key=("employee_id",),
    required=("organization_id", "title_id", "department_id"),
    widths={"first_name": 21, "last_name": 21, "mail": LONG_TEXT_WIDTH},
)

DEPARTMENT = Table(
    "department",
    {
        "department_id": "bigint",
        "department_number": "string",
        "department_name": "string",
    },
    key=("department_id",),
)

TITLE = Table(
    "title",
    {"title_id": "bigint", "title": "string"},
    key=("title_id",),
    widths={"title": 50},
)

USER_ACCOUNT = Table(
    "user_account",
    {
        "user_id": "bigint",
        "employee_id": "bigint",
        "username": "string",
        "object_guid": "string",
    },
    key=("user_id",),
    widths={"username": LONG_TEXT_WIDTH},
)

ALIAS = Table(
    "alias",
    {"alias_id": "bigint", "employee_id": "bigint", "alias": "string"},
    key=("alias_id",),
    required=("employee_id",),
    widths={"alias": LONG_TEXT_WIDTH},
)

ENTRY = Table(
    "entry",
    {
        "entry_id": "bigint",
        "employee_id": "bigint",
        "entry_date": "timestamp_ntz",
        "entry_type": "int",
    },
    key=("entry_id",),
    required=("entry_type",),
)

CONTACT = Table(
    "contact",
    {
        "contact_id": "bigint",
        "employee_id": "bigint",
        "contact": "string",
        "contact_type_id": "bigint",
    },
    key=("contact_id",),
    required=("employee_id", "contact_type_id"),
    widths={"contact": 10},
)

CONTACT_TYPE = Table(
    "contact_type",
    {"contact_type_id": "bigint", "contact_type": "string"},
    key=("contact_type_id",),
)

_LOCATION_TEXT_COLUMNS = (
    "location_name",
    "address1",
    "address2",
    "city",
    "state",
    "postal_code",
    "main_phone",
)

LOCATION = Table(
    "location",
    {"location_id": "bigint", **dict.fromkeys(_LOCATION_TEXT_COLUMNS, "string")},
    key=("location_id",),
    required=_LOCATION_TEXT_COLUMNS,
    widths=dict.fromkeys(_LOCATION_TEXT_COLUMNS, LONG_TEXT_WIDTH),
)

ORGANIZATIONS = Table(
    "organizations",
    {"organization_id": "bigint", "organization": "string"},
    key=("organization_id",),
    required=("organization",),
    widths={"organization": LONG_TEXT_WIDTH},
)

QUESTIONS = Table(
    "questions",
    {"question_id": "bigint", "question_text": "string"},
    key=("question_id",),
    required=("question_text",),
    widths={"question_text": LONG_TEXT_WIDTH},
)

ANSWER_LONG = Table(
    "answer_long",
    {
        "employee_answer_id": "bigint",
        "employee_id": "bigint",
        "question_number": "int",
        "question_id": "bigint",
        "answer": "string",
    },
    key=("employee_answer_id",),
    required=("employee_id", "question_number", "question_id", "answer"),
    widths={"answer": LONG_TEXT_WIDTH},
)

ANSWER_WIDE = Table(
    "answer_wide",
    {
        "employee_answer_id": "bigint",
        "employee_id": "bigint",
        "question1_id": "bigint",
        "question2_id": "bigint",
        "answer1": "string",
        "answer2": "string",
    },
    key=("employee_answer_id",),
    required=("employee_id", "question1_id", "question2_id", "answer1", "answer2"),
    widths={"answer1": LONG_TEXT_WIDTH, "answer2": LONG_TEXT_WIDTH},
)

MIGRATED_TABLES = (
    EMPLOYEE,
    DEPARTMENT,
    TITLE,
    USER_ACCOUNT,
    ALIAS,
    ENTRY,
    CONTACT,
    LOCATION,
    CONTACT_TYPE,
)

MANUALLY_MAINTAINED_TABLES = (ORGANIZATIONS, QUESTIONS, ANSWER_LONG, ANSWER_WIDE)

"""A synthetic ten-employee company, small enough to calculate expected results by hand."""

from datetime import datetime

from tests.builders import account, employee

HIRE_DATE = datetime(2020, 1, 1)
HELP_DESK_PHONE = "8005550100"


def build_company_tables(**overrides):
    """Return rows keyed by table name. Pass ``p101={...}`` to override employee 101's columns."""
    columns = (
        "loc_id",
        "dept_id",
        "manager_id",
        "first_name",
        "last_name",
        "alias",
        "title",
    )
    employees = {
        101: (1, 10, None, "MARY ANN", "McLEOD", "MAE", "Director"),
        102: (1, 10, 101, None, "lee", None, "Engineer"),
        103: (2, 20, 102, "x", "ortiz", None, "engineer "),
        104: (2, 30, 101, "kim", "park", "KP", "Counsel"),
        105: (9, 20, 104, "sam", "roy", None, "Engineer"),
        106: (1, None, 101, "ali", "khan", None, "Engineer"),
        107: (3, 10, 101, "pat", "cole", None, "Field CONTRACTOR"),
        108: (4, 10, 101, "lou", "diaz", None, "Engineer"),
        109: (1, 10, 101, "max", "wu", None, None),
        110: (1, 10, 101, "ren", "ito", None, "Engineer"),
    }
    extra_columns = {
        101: {"business_phone": "5125550111", "mobile": "0"},
        102: {
            "business_phone": "5550112",
            "mobile": "5125550122",
            "esc_primary": HELP_DESK_PHONE,
        },
        103: {
            "business_phone": "512-555-0113",
            "esc_alt1": HELP_DESK_PHONE,
            "anniversary": None,
        },
        104: {"business_phone": "5125550114"},
        105: {"business_phone": "15125550115"},
        108: {"status": "T"},
        110: {"payroll_id": None},
    }
    return {
        "legacy_employee": [
            employee(id, anniversary=HIRE_DATE, **dict(zip(columns, values)))
            | extra_columns.get(id, {})
            | overrides.get(f"p{id}", {})
            for id, values in employees.items()
        ],
        "legacy_department": [
            (10, "100", "Ops"),
            (20, "200", "Sales"),
            (30, "300", "Legal"),
        ],
        "legacy_location": [
            (id, name, "1 Main St", "", "Town", "TX", zip_code, "5125550100")
            for id, (name, zip_code) in enumerate(
                {
                    "HQ": "78701-1234",
                    "Depot": "787",
                    "Yard": "78703",
                    "Closed": "78704",
                }.items(),
                1,
            )
        ],
        "directory_export": [
            account(id, account_control=514 if id == 104 else 512)
            for id in range(101, 110)
        ],
        "organizations": [(1, "Head Office")],
        "answer_wide": [(1, 1, 1, 2, "a", "b")],
    }

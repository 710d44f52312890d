"""Generate extracts with frequent edge cases: hot keys, ties, cycles, nulls and unusual strings.

All names, numbers, recovery answers and data quality issues are synthetic.
"""

import random
from datetime import datetime, timedelta

from tests.builders import account, employee

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " jo",
    "JO  ",
    "o'NEIL",
    'a "b", c\\',
    "x\r\ny",
    "\tz",
    "ЖАН",
    "🌻é",
]

PHONES = [
    *(
        None,
        "",
        "  ",
        "0",
        "-0",
        "+",
        "12.5",
        "1e9",
        "5550100",
        "512-555-0100",
        "٥١٢٥٥٥٠١٠٠",
    ),
    *(
        "0125550100",
        "15125550100",
        "5125550100\n",
        "\t5125550100",
        "9223372036854775808",
    ),
    *(
        "8005550100",
        " 8005550100 ",
        "+8005550100",
        "0" * 20 + "8005550100",
        "-123456789",
    ),
    *(
        "1000000000",
        "9999999999",
        "999999999",
        "-99999999",
        "-1000000000",
        "-9223372036854775808",
    ),
]

# Feed timestamps span the North American spring DST transition, in steps that produce many ties.
START = datetime(2024, 3, 10)


def generate_edge_case_tables(seed=0, size=240):
    """Return rows for every extract, keyed by table name."""
    rng = random.Random(seed)
    ids = [-(2**62), -5, 0, *rng.sample(range(1, 3 * size), size), 2**40, 2**63 - 1]
    employees = [_random_employee(rng, id, ids) for id in ids]
    return {
        "legacy_employee": employees,
        "legacy_department": [
            *(
                (1, "010", "Ops"),
                (2, "010 ", "OPS "),
                (3, "020", "Sales"),
                (4, "020", "Retail"),
            ),
            *(
                (5, None, "Lost"),
                (6, "030", None),
                (7, "040", None),
                (8, "040", ""),
                (9, "", "X"),
            ),
        ],
        "legacy_location": [
            (1, "HQ", "1 Main St", "", "Town", "tx ", "78701-1234", "5125550100"),
            (2, "HQ", "1 Main St", "", "Town", "TX", " 78", "5125550100"),
            (3, "Yard", "2 Side St", None, "Town", None, "78703", "5125550101"),
            (4, "Depot", "x" * 1001, "", "City", "OK", "78704", "5125550102"),
            (5, "Closed", "3 End St", "", "City", "OK", "78705", "5125550103"),
        ],
        "directory_export": _generate_directory_entries(rng, employees),
        "organizations": [(1, "Main"), (-2, "Main"), (7, "")],
        "questions": [(1, "Pet?"), (2, "Street?"), (3, "Pet?")],
        "answer_long": [
            (
                3 * n - 20,
                _random_employee_id(rng),
                rng.randint(1, 3),
                rng.randint(1, 4),
                _random_answer(rng),
            )
            for n in range(size)
        ],
        "answer_wide": [
            (
                n,
                _random_employee_id(rng),
                rng.randint(1, 4),
                rng.randint(1, 4),
                _random_answer(rng),
                _random_answer(rng),
            )
            for n in range(size // 3)
        ],
        "answer_changes": _generate_feed(rng, size, _random_answer_change),
        "contact_changes": _generate_feed(rng, 2 * size, _random_contact_change),
        "lookup_requests": _generate_feed(rng, 2 * size, _random_lookup_request),
        **_generate_later_snapshot(rng, employees, ids),
    }


def _generate_later_snapshot(rng, employees, ids):
    """Generate a later snapshot with deletes, inserts, updates and formatting-only changes."""
    new_ids = sorted(set(rng.sample(range(4 * len(ids)), len(ids) // 5)) - set(ids))
    hires = [_random_employee(rng, id, ids + new_ids) for id in new_ids]
    retained = []
    for person in rng.sample(employees, len(employees) * 9 // 10):
        changes = rng.sample(
            [*_random_employee(rng, person["id"], ids + new_ids).items()], 4
        )
        reformatted = {"title": person["title"] and f"{person['title'].upper()} "}
        retained.append(
            person | rng.choice([{}, {}, reformatted, dict(changes), dict(changes)])
        )
    additions = _generate_directory_entries(rng, hires + rng.sample(employees, 20))[1:]
    return {"legacy_employee_later": retained + hires, "directory_additions": additions}


def _maybe_edge_case(rng, default, edge_cases, probability=0.33):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_name(rng):
    name = "".join(rng.choices("ABÉ", k=rng.randint(2, 5)))
    return _maybe_edge_case(
        rng, name, [*EDGE_CASE_STRINGS, "É" * 21 + "  ", "W" * 22], 0.2
    )


def _random_phone(rng):
    return _maybe_edge_case(rng, str(5125550000 + rng.randrange(400)), PHONES, 0.6)


def _random_employee_id(rng):
    return _maybe_edge_case(rng, rng.randint(-2, 200), [7])


def _random_answer(rng):
    return _maybe_edge_case(
        rng, rng.choice("abcdefghijklmnoÉ"), ["", "A ", " a", "y" * 1000 + " "]
    )


def _random_employee(rng, id, ids):
    titles = [
        None,
        "",
        "clerk ",
        " Clerk",
        "subCONTRACTOR",
        "T" * 51,
        "U" * 50 + " ",
        "Attaché",
    ]
    dates = [
        None,
        datetime(1900, 1, 1),
        datetime(2099, 12, 31),
        datetime(2019, 3, 10, 2, 30, 0, 7),
    ]
    payroll_ids = [None, "", " ", "HOT", "hot ", f"p{rng.choice(ids)}"]
    phone_columns = ("business_phone", "mobile", "esc_primary", "esc_alt1", "esc_alt2")
    return employee(
        id,
        status=_maybe_edge_case(rng, "A", ["a ", " A", "T", "", None], 0.25),
        loc_id=rng.choice([1, 1, 2, 3, 4, 99, None]),
        dept_id=_maybe_edge_case(
            rng, rng.choice([1, 2, 6, 9]), [3, 4, 5, 7, 8, 99, None], 0.25
        ),
        manager_id=_maybe_edge_case(
            rng, rng.choice(ids), [ids[9], ids[9], ids[9], ids[9], id, -1, None]
        ),
        **{name: _random_phone(rng) for name in phone_columns},
        first_name=_maybe_edge_case(rng, _random_name(rng), ["JO"]),
        last_name=_random_name(rng),
        alias=_maybe_edge_case(rng, None, [*EDGE_CASE_STRINGS, "n" * 1001]),
        anniversary=_maybe_edge_case(
            rng, datetime(rng.randint(2015, 2024), 1, 1), dates
        ),
        title=_maybe_edge_case(
            rng, rng.choice(["Clerk", f"Grade {rng.randrange(40)}"]), titles, 0.2
        ),
        payroll_id=_maybe_edge_case(rng, f"P{id}", payroll_ids, 0.2),
    )


def _generate_directory_entries(rng, employees):
    unit = "OU=Staff,DC=example,DC=org"
    distinguished_names = [
        *(
            rf"CN=Lee\, Jo,{unit}",
            rf"CN=Lee\\,{unit}",
            rf"CN=Lee\,{unit}",
            f"CN=a\nb,{unit}",
        ),
        *(
            f"CN=Jo,OU=Team,{unit}",
            f"cn=jo,{unit.upper()}  ",
            f"CN=Jo, {unit}",
            unit,
            "CN=Jo",
            "",
        ),
        *(
            "CN=Jo,",
            rf"CN=Jo,OU=R\,D,{unit}",
            "CN=Jo,OU=End\\",
            f"CN={'é' * 200},{unit}",
        ),
    ]
    entries = [account(-7, payroll_id="Hot")]
    for number, person in enumerate(employees + rng.sample(employees, 15)):
        entries.append(
            account(
                number,
                object_guid=rng.randbytes(_maybe_edge_case(rng, 16, [8, 17, 70], 0.05)),
                payroll_id=_maybe_edge_case(
                    rng, f"p{person['id']} ", [None, "N/A"], 0.2
                ),
                account_name=_maybe_edge_case(
                    rng, f"User{number}", [*EDGE_CASE_STRINGS, "u" * 1001], 0.15
                ),
                mail=_maybe_edge_case(
                    rng, f"U{number}@Example.ORG", [None, ":x", "<y", "m" * 1001], 0.1
                ),
                given_name=_maybe_edge_case(
                    rng, person["first_name"], [_random_name(rng)]
                ),
                surname=_maybe_edge_case(rng, person["last_name"], [_random_name(rng)]),
                telephone=_maybe_edge_case(
                    rng, person["business_phone"], [None, "+1 (800) 555-0100"]
                ),
                object_category=_maybe_edge_case(
                    rng, "Person", ["PERSON ", "Computer"], 0.1
                ),
                object_class=_maybe_edge_case(
                    rng, ["user"], [[], [None], [None, "USER "], ["", "x"]], 0.1
                ),
                account_control=_maybe_edge_case(rng, 512, [None, 514, -1, -4], 0.1),
                dn=_maybe_edge_case(
                    rng, f"CN=User {number},{unit}", distinguished_names, 0.2
                ),
            )
        )
    return entries


def _generate_feed(rng, size, generate_payload):
    rows = [
        (id, START + timedelta(minutes=15 * rng.randrange(60)), *generate_payload(rng))
        for id in rng.sample(range(-10, 10 * size), size)
    ]
    rows += rng.choices(rows, k=size // 5)
    rng.shuffle(rows)
    return rows


def _random_change_type(rng):
    return _maybe_edge_case(
        rng, rng.choice(["insert", "update"]), ["INSERT", "update ", "delete"], 0.1
    )


def _inject_nulls(rng, *values):
    return [_maybe_edge_case(rng, value, [None], 0.06) for value in values]


def _random_answer_change(rng):
    key = _maybe_edge_case(rng, rng.randint(-20, 90), [1])
    answer = _maybe_edge_case(rng, _random_answer(rng), ["z" * 1001], 0.05)
    slot = rng.randint(1, 3)
    question = rng.randint(1, 4)
    return _random_change_type(rng), *_inject_nulls(
        rng, key, _random_employee_id(rng), slot, question, answer
    )


def _random_contact_change(rng):
    key = _maybe_edge_case(rng, rng.choice([0, 2**40]) + rng.randrange(50), [3])
    phone = _maybe_edge_case(
        rng, _random_phone(rng), ["8005550100", "8005550100   "], 0.6
    )
    contact_type = _maybe_edge_case(rng, 2, range(7), 0.5)
    return _random_change_type(rng), *_inject_nulls(
        rng, key, _random_employee_id(rng), phone, contact_type
    )


def _random_lookup_request(rng):
    phone = _maybe_edge_case(rng, _random_phone(rng), [None, None, "8005550100 "], 0.5)
    return (
        _maybe_edge_case(rng, _random_employee_id(rng), [None, 8], 0.1),
        phone,
        _maybe_edge_case(rng, _random_employee_id(rng), [None]),
    )

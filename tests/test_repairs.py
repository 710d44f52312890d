from staffloom.functions.phones import normalize_phone
from staffloom.plans.repairs.managers import relink_managers
from staffloom.plans.repairs.phones import recover_phones
from staffloom.schemas.legacy import LEGACY_EMPLOYEE
from staffloom.schemas.staff import CONTACT, EMPLOYEE
from staffloom.schemas.staging import STAGED_EMPLOYEE
from tests.builders import to_multiset, employee, create_df


def run(repair, company, database):
    return to_multiset(
        repair(database, company.read(LEGACY_EMPLOYEE), database.read(STAGED_EMPLOYEE))
    )


def test_normalize_phone_accepts_only_complete_valid_numbers(spark):
    valid_phones = [
        "(512) 555-0100",
        "512.555.0100",
        "+1 512-555-0100",
        "15125550100",
        "5125550100.0",
    ]
    invalid_phones = [
        None,
        "",
        "555-0100",
        "012-555-0100",
        "+44 512 555 0100",
        "512-555-0100 x2",
        "n/a",
    ]
    df = create_df(
        spark,
        LEGACY_EMPLOYEE,
        [employee(1, mobile=phone) for phone in valid_phones + invalid_phones],
    )
    actual = dict(df.select("mobile", normalize_phone("mobile")).collect())
    assert actual == dict.fromkeys(valid_phones, "5125550100") | dict.fromkeys(
        invalid_phones
    )


def test_recovers_formatted_phones_idempotently(company, editable):
    assert run(recover_phones, company, editable) == to_multiset(
        [
            (6, 3, "5125550113", 1, "512-555-0113"),
            (7, 5, "5125550115", 1, "15125550115"),
        ]
    )
    assert not run(recover_phones, company, editable)
    assert editable.read(CONTACT).count() == 7


def test_relinking_skips_unloaded_manager_and_is_idempotent(company, editable):
    assert run(relink_managers, company, editable) == to_multiset([(5, 4, 1, 1)])
    assert not run(relink_managers, company, editable)
    manager_links = to_multiset(editable.read(EMPLOYEE), "employee_id", "manager_id")
    assert manager_links == to_multiset([(1, None), (2, 1), (3, 2), (5, 1)])

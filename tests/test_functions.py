import uuid

import pytest
from pyspark.sql.functions import lit

from staffloom.functions import ldap, phones, text
from staffloom.schemas.table import Table
from tests.builders import create_df


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression over column ``value`` and map each input value to its result."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_df(
            spark, Table("values", {"value": data_type}), [(value,) for value in values]
        )
        return dict(zip(values, (row[0] for row in df.select(expression).collect())))

    return evaluate_expression


def test_fold_normalizes_only_case_and_trailing_spaces(evaluate):
    expected = {
        "AÉ  ": "aé",
        " A": " a",
        "A\t": "a\t",
        "A\u00a0": "a\u00a0",
        None: None,
    }
    assert evaluate(text.fold("value"), expected) == expected


def test_width_counts_code_points(evaluate):
    expected = {"🌻é ": 2, "  ": 0, " a\n": 3, None: None}
    assert evaluate(text.width("value"), expected) == expected


def test_only_first_character_is_capitalized(evaluate):
    expected = {
        "MARY ANN": "Mary ann",
        "JEAN-LUC   ": "Jean-luc ",
        " JO": " jo",
        "ßEN": "SSen",
        "ΟΔΟΣ": "Οδος",
        "   ": " ",
        "": "",
        None: None,
    }
    assert evaluate(text.capitalize_first("value"), expected) == expected


def test_display_name_keeps_comma_when_first_name_is_null(evaluate):
    assert evaluate(text.display_name(lit("Lee"), "value"), ["Jo", None]) == {
        "Jo": "Lee, Jo",
        None: "Lee, ",
    }


def test_normalize_for_matching_strips_accents(evaluate):
    expected = {" NÖRLUMÉN ": "norlumen", "Жан": "жан"}
    assert evaluate(text.normalize_for_matching("value"), expected) == expected


def test_parse_phone_returns_integer_or_null(evaluate):
    expected = {" +0512 ": 512, "": 0, "  ": 0, "-7": -7, None: None}
    expected |= dict.fromkeys(["1.0", "1e3", "5-5", "5\n", "\t5", "٥", "-", "9" * 19])
    assert evaluate(phones.parse_phone("value"), expected) == expected


def test_valid_number_has_ten_characters_as_string(evaluate):
    boundary_values = [
        sign * 10**n + offset
        for sign in (1, -1)
        for n in (8, 9, 10)
        for offset in (-1, 0, 1)
    ]
    expected = {number: len(str(number)) == 10 for number in boundary_values}
    assert (
        evaluate(phones.is_valid_number("value"), boundary_values, "bigint") == expected
    )


def test_format_guid_uses_little_endian_groups(evaluate):
    raw = bytes(range(240, 256))
    expected = {
        raw: str(uuid.UUID(bytes_le=raw)).upper(),
        raw[:15]: None,
        raw + b"\0": None,
    }
    assert evaluate(ldap.format_guid("value"), expected, "binary") == expected


def test_dn_parsing_respects_escape_sequences(evaluate):
    expected_parents = {
        "CN=a,OU=b.c": "OU=b.c",
        r"CN=a\,b,OU=b.c": "OU=b.c",
        r"CN=a\\,OU=b.c": "OU=b.c",
        "CN=" + r"a\," * 20_000 + ",OU=b.c": "OU=b.c",
        r"CN=a\,OU=b.c": None,
        "CN=a,OU=x,OU=b.c": "OU=x,OU=b.c",
        "CN=a,OU=bxc": "OU=bxc",
        "CN=a,": "",
    }
    assert evaluate(ldap.parent_dn("value"), expected_parents) == expected_parents
    expected_is_child = {
        dn: parent == "OU=b.c" for dn, parent in expected_parents.items()
    }
    assert (
        evaluate(ldap.is_direct_child_of("value", "ou=B.c "), expected_parents)
        == expected_is_child
    )

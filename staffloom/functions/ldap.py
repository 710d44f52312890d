"""Column expressions for LDAP entries: GUIDs, distinguished names (DNs) and account flags."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    substr,
    substring,
    when,
)

from staffloom.functions import ColumnOrName
from staffloom.functions.text import fold

DISABLED_FLAG = 2

# Byte offsets for the first three groups of a formatted GUID, which are stored little-endian.
_GUID_LITTLE_ENDIAN_GROUPS = ((3, 2, 1, 0), (5, 4), (7, 6))

# One relative distinguished name (RDN) and its trailing comma. A backslash escapes the next character.
_RDN_PATTERN = r"[^\\,]*+(?:\\.[^\\,]*+)*+,"


def format_guid(guid_bytes: ColumnOrName) -> Column:
    """Format a binary GUID as five uppercase hex groups; null unless it is exactly 16 bytes."""
    groups = [
        concat(*(substring(guid_bytes, i + 1, 1) for i in group))
        for group in _GUID_LITTLE_ENDIAN_GROUPS
    ]
    groups += [substring(guid_bytes, 9, 2), substring(guid_bytes, 11, 6)]
    return when(length(guid_bytes) == 16, concat_ws("-", *map(F.hex, groups)))


def parent_dn(dn: ColumnOrName) -> Column:
    """Return the parent DN (the text after the first unescaped comma), or null if there is none."""
    rdn = regexp_substr(dn, lit(rf"(?s)\A{_RDN_PATTERN}"))
    return substr(dn, length(rdn) + 1)


def is_direct_child_of(dn: ColumnOrName, base_dn: str) -> Column:
    """Check whether ``base_dn`` is the entry's ``parent_dn``, ignoring case and trailing spaces."""
    return fold(dn).rlike(
        rf"(?s)\A{_RDN_PATTERN}{re.escape(base_dn.rstrip(' ').lower())}\z"
    )


def dn_and_ancestors(dn: ColumnOrName) -> Column:
    """Return an array of ``dn`` and all its ancestor DNs, nearest first."""
    rdns = regexp_extract_all(dn, lit(rf"(?s)\G{_RDN_PATTERN}"), 0)
    return aggregate(
        rdns,
        array(dn),
        lambda acc, rdn: array_append(
            acc, substr(element_at(acc, -1), length(rdn) + 1)
        ),
    )


def category_name(category: ColumnOrName) -> Column:
    """Extract the short name, such as ``Person``, from an object category's schema DN."""
    return regexp_replace(
        category, r"(?is)\ACN=([^,]+),CN=Schema,CN=Configuration,.*", "$1"
    )


def is_enabled_user() -> Column:
    """Check whether an LDAP entry is an enabled user account in the person category."""
    flags = coalesce("account_control", lit(0))
    # This collation matches the semantics of ``fold`` and, unlike a lambda, supports codegen.
    object_classes = col("object_class").cast("array<string collate UTF8_LCASE_RTRIM>")
    is_user = array_contains(object_classes, "user")
    return (
        (fold("object_category") == "person")
        & (flags.bitwiseAND(DISABLED_FLAG) == 0)
        & is_user
    )

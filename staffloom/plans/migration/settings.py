"""Persisted settings and key watermarks that keep later jobs consistent with the migration."""

from dataclasses import asdict
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

from staffloom.operators.mutations import next_key
from staffloom.plans.migration.selection import DEFAULT_RULES, MigrationRules
from staffloom.sources.database import Database

_SETTINGS_NAME = "migration"
_KEY_WATERMARKS_NAME = "spent_keys"
_KEY_WATERMARK_LOCK = Lock()


class SettingsMismatchError(ValueError):
    """Raised when the requested settings differ from those the migration started with."""


class MigrationSettings(NamedTuple):
    """The migration ``rules``, and whether an invalid row fails its table's entire load."""

    rules: MigrationRules
    all_or_nothing: bool


def initialize_settings(database: Database, settings: MigrationSettings) -> None:
    """Persist ``settings`` for a new migration and reset the key watermarks."""
    database.remember(
        _SETTINGS_NAME, settings._asdict() | {"rules": asdict(settings.rules)}
    )
    if database.recall(_KEY_WATERMARKS_NAME):
        database.remember(_KEY_WATERMARKS_NAME, {})


def load_and_validate_settings(
    database: Database,
    rules: MigrationRules | None = None,
    all_or_nothing: bool | None = None,
) -> MigrationSettings:
    """Load the persisted migration settings and check that any requested values match them."""
    stored = database.recall(_SETTINGS_NAME)
    if not stored:
        return MigrationSettings(rules or DEFAULT_RULES, bool(all_or_nothing))
    settings = MigrationSettings(
        MigrationRules(**stored["rules"]), stored["all_or_nothing"]
    )
    if any(
        value not in (None, expected)
        for value, expected in zip((rules, all_or_nothing), settings)
    ):
        raise SettingsMismatchError(f"{database.root} was migrated with {settings}")
    return settings


def get_next_key(database: Database, df: DataFrame, key_col: str) -> int:
    """Return the next ``key_col`` value for ``df``, using the watermark to skip deleted keys."""
    return max(
        next_key(df, key_col), database.recall(_KEY_WATERMARKS_NAME).get(key_col, 1)
    )


def advance_key_watermark(database: Database, key_col: str, next_value: int) -> None:
    """Prevent reuse of ``key_col`` values below ``next_value``. Call before deleting rows."""
    with _KEY_WATERMARK_LOCK:
        watermarks = database.recall(_KEY_WATERMARKS_NAME)
        if watermarks.get(key_col, 1) < next_value:
            database.remember(_KEY_WATERMARKS_NAME, watermarks | {key_col: next_value})

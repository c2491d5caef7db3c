"""Store metrics and plan snapshots together with the settings used to build them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waveplan.settings import Settings
from waveplan.sources.store import Store


class LookbackError(ValueError):
    """Raised when a plan's lookback window is too short to identify retirement candidates."""


def store_snapshot(
    store: Store, table: str, df: DataFrame, settings: Settings, **metadata: object
) -> DataFrame:
    """Overwrite a table and its settings metadata in a single step, and return the stored table."""
    return store.replace(table, df, {"settings": settings.as_plain(), **metadata})


def read_snapshot_settings(
    store: Store, table: str, default: Settings | None = None
) -> Settings:
    """Return the settings used to build the stored table, or ``default`` if none were recorded."""
    if stored_settings := store.notes(table).get("settings"):
        return Settings().with_plain(stored_settings)
    if default is None:
        raise LookupError(
            f"{table} in {store.location} was stored without its settings; deploy it again"
        )
    return default


def get_lookback_error_message(settings: Settings) -> str | None:
    """Return an error message if the lookback is too short to find retirement candidates, otherwise None."""
    if settings.sees_retirements:
        return None
    return (
        f"The plan looks back {settings.lookback_days} days. To find unused models, deploy it with a lookback "
        f"of more than {settings.waves.retire_after_days} days."
    )


def require_long_lookback(settings: Settings) -> None:
    """Raise `LookbackError` if the lookback is too short to find retirement candidates."""
    if error_message := get_lookback_error_message(settings):
        raise LookbackError(error_message)

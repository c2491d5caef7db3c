"""Settings for a planning run: usage filters, scoring weights and wave assignment rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime, timedelta

WAVE_1, WAVE_2, WAVE_3, DEPRECATE = WAVES = ("Wave 1", "Wave 2", "Wave 3", "DEPRECATE")
HIGH, MEDIUM, LOW = LABELS = ("HIGH", "MEDIUM", "LOW")

# Object types to migrate, spelled as in the access log.
MODEL_DOMAINS = ("Table", "View", "Materialized View")
# Accounts under which the warehouse logs its internal operations.
SYSTEM_USERS = ("SYSTEM", "SNOWFLAKE")
# LIKE patterns for service accounts. The underscore matches any character, so SYSADMIN also matches.
SERVICE_USER_PATTERNS = ("%_SERVICE", "SYS_%")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC, to match the log timestamps."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


@dataclass(frozen=True)
class Weights:
    """Parameters of the criticality score."""

    per_query: float = 0.4
    per_user: float = 15
    per_dependent: float = 20
    error_penalty: float = 10
    tolerated_error_rate: float = 0.05


@dataclass(frozen=True)
class WaveRules:
    """Thresholds that determine a model's wave. A value must be strictly greater to cross a threshold."""

    retire_after_days: int = 90
    heavy_queries: int = 100
    few_dependents: int = 3
    regular_queries: int = 20


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run.

    Attributes:
        run_time: Reference time for the lookback window and idle days. Interpreted as UTC if naive.
        lookback_days: Length of the lookback window; ``None`` uses the whole log. Output columns keep
            their ``_90d`` suffix regardless of the length.
        domains: Object types that count as models.
        excluded_users: Accounts whose reads do not count as usage.
        excluded_user_patterns: LIKE patterns for additional accounts to exclude.
        count_unknown_users: Whether reads with a null user name count as usage.
        databases: If set, only these databases are included in the plan.
        excluded_schemas: Schemas to exclude from the plan.
        list_limit: If set, user and dependent lists are truncated to this many characters. The full
            lists are then never materialized, so rows stay small even for heavily used models.
    """

    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    lookback_days: int | None = 90
    domains: tuple[str, ...] = MODEL_DOMAINS
    excluded_users: tuple[str, ...] = SYSTEM_USERS
    excluded_user_patterns: tuple[str, ...] = SERVICE_USER_PATTERNS
    count_unknown_users: bool = False
    databases: tuple[str, ...] | None = None
    excluded_schemas: tuple[str, ...] = ()
    list_limit: int | None = None
    weights: Weights = Weights()
    waves: WaveRules = WaveRules()

    def __post_init__(self) -> None:
        object.__setattr__(self, "run_time", as_utc(self.run_time))
        for name in ("lookback_days", "list_limit"):
            if (getattr(self, name) or 0) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def window_start(self) -> datetime | None:
        """The earliest query start time to include, or ``None`` if the window is unbounded."""
        return (
            None
            if self.lookback_days is None
            else self.run_time - timedelta(days=self.lookback_days)
        )

    @property
    def shared_starts(self) -> list[datetime | None]:
        """The window start times of a `SideBySide` run; empty for a single-lookback run."""
        return []

    @property
    def sees_retirements(self) -> bool:
        """Whether the lookback window is long enough to detect models idle past the retirement threshold."""
        return (
            self.lookback_days is None
            or self.lookback_days > self.waves.retire_after_days
        )

    def as_plain(self) -> dict:
        """Return the fields as a JSON-serializable dict."""
        return asdict(self) | {"run_time": self.run_time.isoformat()}

    def with_plain(self, overrides: Mapping[str, object]) -> Settings:
        """Return a copy with overrides parsed from JSON or TOML, where weights and waves are nested mappings."""
        changes = dict(overrides)
        for name, value in overrides.items():
            if isinstance(value, dict):
                changes[name] = replace(getattr(self, name), **value)
            elif isinstance(value, list):
                changes[name] = tuple(value)
            elif name == "run_time" and isinstance(value, str):
                changes[name] = datetime.fromisoformat(value)
        return self.but(**changes)

    def but(self, **changes: object) -> Settings:
        """Return a copy with the given fields replaced."""
        return replace(self, **changes)

    def for_all_accounts(self) -> Settings:
        """Return a copy with all user filters disabled."""
        return self.but(
            excluded_users=(), excluded_user_patterns=(), count_unknown_users=True
        )


@dataclass(frozen=True)
class SideBySide(Settings):
    """Settings for runs that differ only in lookback, computed in a single pass over the longest window."""

    lookbacks: tuple[int | None, ...] = ()

    @classmethod
    def of(cls, settings: Settings, lookbacks: Sequence[int | None]) -> SideBySide:
        """Create an instance from base settings and a sequence of lookbacks."""
        max_lookback = None if None in lookbacks else max(lookbacks)
        return cls(
            **vars(settings)
            | {"lookback_days": max_lookback, "lookbacks": tuple(lookbacks)}
        )

    @property
    def shared_starts(self) -> list[datetime | None]:
        return [self.but(lookback_days=days).window_start for days in self.lookbacks]

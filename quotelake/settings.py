"""Settings shared by the jobs. They are validated on construction, before any Spark work starts."""

from __future__ import annotations

from dataclasses import dataclass


class SettingError(ValueError):
    """Raised when a setting is missing or invalid."""


def require_non_blank(**settings: str | None) -> None:
    """Raise a ``SettingError`` listing all missing or blank settings, if there are any."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise SettingError(f"missing required setting: {', '.join(missing)}")


def require_choice(name: str, value: object, choices: tuple) -> None:
    if value not in choices:
        raise SettingError(
            f"{name} must be one of {', '.join(map(str, choices))}, not {value!r}"
        )


def require_positive(**settings: float) -> None:
    for name, value in settings.items():
        if value <= 0:
            raise SettingError(f"{name} must be positive, not {value!r}")


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    With ``drain``, the query processes all available data and terminates; otherwise it triggers a micro-batch
    every ``trigger_interval`` until stopped. ``name`` overrides the job's default query name.
    """

    checkpoint: str
    name: str | None = None
    trigger_interval: str = "10 seconds"
    drain: bool = False

    def __post_init__(self) -> None:
        require_non_blank(
            checkpoint=self.checkpoint, trigger_interval=self.trigger_interval
        )


@dataclass(frozen=True)
class QualitySettings:
    """Data quality settings: invalid tick handling, the null rate threshold and the metrics interval."""

    validate: bool = True
    reject_invalid: bool = True
    max_null_percentage: float = 10
    metrics_interval_seconds: int = 60

    def __post_init__(self) -> None:
        require_positive(metrics_interval_seconds=self.metrics_interval_seconds)
        if not 0 <= self.max_null_percentage <= 100:
            raise SettingError(
                f"max_null_percentage must be 0 to 100, not {self.max_null_percentage!r}"
            )

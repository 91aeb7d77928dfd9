"""Segmentation configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import UTC, datetime
from typing import Any, Literal, Self, get_args

from segmill.functions.scores import SEGMENT_ORDER
from segmill.functions.times import naive_utc

DuplicatePolicy = Literal["drop_all", "keep_one", "keep_all"]
TiePolicy = Literal["raise", "keep"]


class SettingsError(ValueError):
    """Raised when a setting is unknown or has an invalid value."""


@dataclass(frozen=True)
class RFVConfig:
    """Parameters that, together with the two input tables, fully determine a segmentation.

    Attributes:
        as_of: Reference time for recency and tenure. Naive values are treated as UTC. Defaults to the
            time at which the config is created.
        recency_cuts, frequency_cuts, value_cuts: The three quantiles that split a feature into four score bins.
        bonus_max_value: The largest withdrawal that counts as cashing out the sign-up bonus.
        withdrawal_types: The transaction types that take money out of the wallet.
        repeats: How scoring handles duplicate transactions (same account, time, amount and type). These are
            double bookings or reversals, so by default all occurrences are dropped.
        exclusive: Limit the hibernated and bonus-hunter cohorts to active accounts, so that each account
            belongs to at most one segment.
        on_tied_edges: Whether to raise on duplicate bin edges or keep them, which leaves a score unused.
        rank_error: Maximum rank error of a bin edge, as a fraction of the accounts. 0 computes exact
            quantiles; otherwise they are approximated in a single pass.
        mapping: Custom mapping from lookup code to segment name, replacing the default names.
        segment_order: The segments listed in the summary, in row order.
        types: The transaction types that get a share column in the summary. Defaults to all observed types.
    """

    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))
    recency_cuts: tuple[float, float, float] = (0.2, 0.5, 0.75)
    frequency_cuts: tuple[float, float, float] = (0.25, 0.5, 0.8)
    value_cuts: tuple[float, float, float] = (0.25, 0.5, 0.8)
    bonus_max_value: float = 20.0
    withdrawal_types: tuple[str, ...] = ("pixOut", "tedOut")
    repeats: DuplicatePolicy = "drop_all"
    exclusive: bool = False
    on_tied_edges: TiePolicy = "raise"
    rank_error: float = 0.0
    mapping: Mapping[int, str] | None = None
    segment_order: tuple[str, ...] = SEGMENT_ORDER
    types: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", naive_utc(self.as_of))
        for score, cuts in self.cuts.items():
            if len(cuts) != 3 or not 0 < cuts[0] < cuts[1] < cuts[2] < 1:
                raise SettingsError(
                    f"cuts of score {score} must be three rising numbers inside (0, 1): {cuts}"
                )
        if self.repeats not in get_args(DuplicatePolicy):
            raise SettingsError(
                f"repeats must be one of {get_args(DuplicatePolicy)}: {self.repeats!r}"
            )
        if self.on_tied_edges not in get_args(TiePolicy):
            raise SettingsError(
                f"on_tied_edges must be one of {get_args(TiePolicy)}: {self.on_tied_edges!r}"
            )
        if not 0 <= self.rank_error < 1:
            raise SettingsError(
                f"rank_error must be at least 0 and below 1: {self.rank_error}"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Self:
        """Build a config from parsed JSON or YAML, converting lists to tuples and parsing times and lookup codes."""
        if unknown_keys := sorted(
            set(settings) - {config_field.name for config_field in fields(cls)}
        ):
            raise SettingsError(f"unknown settings: {', '.join(unknown_keys)}")
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        if isinstance(kwargs.get("as_of"), str):
            kwargs["as_of"] = datetime.fromisoformat(kwargs["as_of"])
        if kwargs.get("mapping") is not None:
            kwargs["mapping"] = {
                int(code): name for code, name in kwargs["mapping"].items()
            }
        return cls(**kwargs)

    @property
    def cuts(self) -> dict[str, tuple[float, float, float]]:
        """Quantile cut points, keyed by score name."""
        return {"r": self.recency_cuts, "f": self.frequency_cuts, "v": self.value_cuts}

    @property
    def bonus_rule(self) -> dict[str, Any]:
        """The settings that define withdrawals and bonus cash-outs."""
        return {
            "bonus_max_value": self.bonus_max_value,
            "withdrawal_types": sorted(set(self.withdrawal_types)),
        }

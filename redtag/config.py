"""Configuration for a planning run."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from redtag.errors import SettingsError


@dataclass(frozen=True)
class RunSettings:
    """Settings that planners maintain in the setup table, with their default values.

    Attributes:
        order_weeks: Lookahead window in which an open order defers a FAB product.
        special_chain_order_weeks: The same window for products in the special chain.
        stock_threshold: Warehouse stock level above which a style's markdown is deferred.
        delay_weeks: Weeks before a recently marked-down product can be marked down again.
    """

    order_weeks: int = 4
    special_chain_order_weeks: int = 2
    stock_threshold: int = 260
    delay_weeks: int = 2


@dataclass(frozen=True)
class SplitLimits:
    """Plan size limits imposed by the price optimizer.

    A plan that reaches ``product_limit`` products or ``member_limit`` product-store pairs is
    split into buckets of ``bucket_size`` products.
    """

    bucket_size: int = 300
    product_limit: int = 1_000
    member_limit: int = 140_000

    def __post_init__(self) -> None:
        if min(self.bucket_size, self.product_limit, self.member_limit) < 1:
            raise ValueError(f"split limits must be positive: {self}")


@dataclass(frozen=True)
class PlannerConfig:
    """Business configuration for one deployment.

    Attributes:
        special_chain_id: The chain whose seasonal goods are scheduled from their last receipt.
        prefer_variant: Whether a product whose SKUs conflict on type or season uses the
            variant with the ``"fewest"`` or the ``"most"`` SKUs.
        new_store_days: Only stores opened within this many days can be in their grace period.
        max_plan_days: Maximum days from the run date to a plan's unadjusted end date.
        archive_after_days: Days after its end date beyond which a complete plan is archived.
        erase_after_days: Days after its end date at which an archived plan is purged.
        lines_per_file: Maximum number of data lines per feed file.
        extra_feeds: Feeds that the weekly cycle exports in addition to the plan and member feeds.
        member_buckets: Number of buckets for sent members, hashed by product. A job rewrites
            only the buckets it modifies. By default, an existing table keeps its bucket count
            and a new table gets one bucket per 16 shuffle partitions.
        log_member_changes: Whether maintenance, moves and period changes write to a merge-on-read
            change log instead of rewriting the member table.
        split: The plan size limits.
    """

    special_chain_id: int = 6
    prefer_variant: Literal["fewest", "most"] = "fewest"
    new_store_days: int = 60
    max_plan_days: int = 175
    archive_after_days: int = 30
    erase_after_days: int = 45
    lines_per_file: int = 500_000
    extra_feeds: Sequence[str] = ()
    member_buckets: int | None = None
    log_member_changes: bool = False
    split: SplitLimits = SplitLimits()

    def __post_init__(self) -> None:
        if self.prefer_variant not in ("fewest", "most"):
            raise ValueError(
                f"prefer_variant must be 'fewest' or 'most': {self.prefer_variant!r}"
            )
        for name in ("lines_per_file", "member_buckets"):
            if (value := getattr(self, name)) is not None and value < 1:
                raise ValueError(f"{name} must be positive: {value}")


def read_config(path: str) -> PlannerConfig:
    """Load a `PlannerConfig` from a TOML file, with plan size limits in the ``split`` section."""
    try:
        with open(path, "rb") as file:
            values = tomllib.load(file)
        if "split" in values:
            values["split"] = SplitLimits(**values["split"])
        return PlannerConfig(**values)
    except (OSError, TypeError, ValueError) as error:
        raise SettingsError(f"can't use the configuration {path}: {error}") from error

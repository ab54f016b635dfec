"""Business settings for forecasting and inventory rules."""

import tomllib
from dataclasses import dataclass
from pathlib import Path

Range = tuple[float, float]


@dataclass(frozen=True)
class Settings:
    """Thresholds and time windows. Sales, forecasts, balances and reorders are monetary amounts, not units."""

    # A product is out of stock when its balance is below max(oos_floor, threshold_days * daily demand).
    oos_floor: float = 5.0
    threshold_days: float = 1.0
    # Order-up-to level, in days of demand.
    topup_days: float = 2.0

    # Minimum mean revenue per selling day for tiers T1 and T2; everything else is T3.
    t1_min_daily: float = 30.0
    t2_min_daily: float = 8.0
    # Per-tier bounds on the forecast's trend multiplier.
    t1_trend_clip: Range = (0.5, 5.0)
    t2_trend_clip: Range = (0.5, 3.0)
    t3_trend_clip: Range = (0.5, 1.5)

    # Percentile at which a product's daily revenue is capped before forecasting.
    cap_percent: int = 95
    # Bounds on the bias correction factor from the backtest.
    bias_clip: Range = (0.5, 3.0)

    # Length of the backtest holdout window, including the anchor date.
    holdout_days: int = 7
    # The trend is fitted on the anchor date and this many preceding days.
    trend_days: int = 45
    # Cold-start period for new products, during which mean revenue is scaled by the buffer.
    cold_start_days: int = 7
    cold_start_buffer: float = 1.1

    # Without stock counts, the balance is imputed as recent revenue times a factor from this range.
    recent_days: int = 3
    imputed_cover: Range = (0.3, 1.5)
    imputed_seed: int = 42

    # Minimum balance for GREEN and AMBER; everything else is RED.
    green_min: float = 80.0
    amber_min: float = 25.0

    def __post_init__(self) -> None:
        if not 0 < self.cap_percent <= 100:
            raise ValueError("cap_percent must be above 0 and at most 100")
        for name in ("holdout_days", "trend_days", "cold_start_days", "recent_days"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in (
            "t1_trend_clip",
            "t2_trend_clip",
            "t3_trend_clip",
            "bias_clip",
            "imputed_cover",
        ):
            low, high = getattr(self, name)
            if low > high:
                raise ValueError(f"{name} must be given as (low, high)")
        if self.t2_min_daily > self.t1_min_daily:
            raise ValueError("t2_min_daily must not exceed t1_min_daily")
        if self.amber_min > self.green_min:
            raise ValueError("amber_min must not exceed green_min")

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load overrides of the defaults from a local TOML file, e.g. ``oos_floor = 10``, ``bias_clip = [0.5, 2]``."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )


DEFAULTS = Settings()

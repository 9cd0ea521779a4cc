"""Job configuration. The defaults define the standard screen, load and audit."""

import math
from dataclasses import asdict, dataclass
from datetime import date, timedelta

HORIZONS = ("1m", "3m", "6m")

_FRIDAY = 4


@dataclass(frozen=True)
class Windows:
    """Indicator window lengths, measured in bars rather than calendar days."""

    average_bars: int = 200
    volume_bars: int = 1
    adr_bars: int = 20
    gain_1m_bars: int = 21
    gain_3m_bars: int = 63
    gain_6m_bars: int = 126

    def __post_init__(self) -> None:
        for name, bars in asdict(self).items():
            if bars < 1:
                raise ValueError(f"{name} must be at least 1, got {bars}")

    @property
    def longest(self) -> int:
        """The lookback, in bars, needed to compute all indicators for one bar."""
        return max(asdict(self).values())


@dataclass(frozen=True)
class ScreenRules:
    """Filters for selecting candidate tickers and gain quantiles for selecting the leaders."""

    min_dollar_volume: float = 5_000_000.0
    min_adr_percent: float = 7.0
    min_close: float = 2.0
    quantile_1m: float = 0.5
    quantile_3m: float = 0.6
    quantile_6m: float = 0.6
    use_trend: bool = True
    excluded_sectors: tuple[str, ...] = ()
    excluded_industries: tuple[str, ...] = ("Biotechnology",)
    windows: Windows = Windows()

    def __post_init__(self) -> None:
        if any(
            map(
                math.isnan,
                (self.min_dollar_volume, self.min_adr_percent, self.min_close),
            )
        ):
            raise ValueError("a minimum must not be NaN")
        for horizon, quantile in self.quantiles.items():
            if not 0 <= quantile <= 1:
                raise ValueError(
                    f"quantile_{horizon} must lie between 0 and 1, got {quantile}"
                )

    @property
    def quantiles(self) -> dict[str, float]:
        """The gain quantile of each horizon."""
        return dict(
            zip(HORIZONS, (self.quantile_1m, self.quantile_3m, self.quantile_6m))
        )


@dataclass(frozen=True)
class LoadRules:
    """Date range settings for a load that runs on ``as_of``."""

    as_of: date
    backfill_days: int = 730

    @property
    def required_date(self) -> date:
        """The date an up-to-date history must reach. Weekends roll back to Friday; holidays do not."""
        return self.as_of - timedelta(days=max(self.as_of.weekday() - _FRIDAY, 0))

    @property
    def backfill_start(self) -> date:
        """The first date loaded for a ticker without bars."""
        return self.as_of - timedelta(days=self.backfill_days)


@dataclass(frozen=True)
class AuditRules:
    """A history older than ``min_age_days`` is incomplete if it has fewer than ``min_bars``."""

    min_bars: int = 220
    min_age_days: int = 60

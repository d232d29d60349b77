"""Constants of the seasonal-baseline and risk-scoring jobs, gathered in one frozen config.

Every operator takes its parameters explicitly; these are only the defaults, so that a
caller can run the same jobs with another site zone, split seed or acceptance rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction


# Channel names matched by the low-load mask after name normalisation: the load rate, and the
# three current-quality channels (three-phase current imbalance, system current harmonics,
# current harmonics) that are blanked while the load rate is below the limit.
LOAD_RATE_CHANNEL = "负载率"
MASKED_CHANNELS = ("三相电流不平衡", "系统电流谐波", "电流谐波")


@dataclass(frozen=True)
class RiskConfig:
    # Sites keep local time UTC+8 without daylight saving.
    utc_offset_s: int = 8 * 3600
    # Only ordinary measurement tags are modelled.
    tag_type: int = 2
    # The feed is nominally one reading every 15 minutes.
    slot_s: int = 900
    # Low-load mask.
    load_channel: str = LOAD_RATE_CHANNEL
    masked_channels: tuple[str, ...] = MASKED_CHANNELS
    load_limit: float = 15.0
    # A device is modelled with more than this many aligned timestamps.
    device_min_rows: int = 100
    # A series needs at least this many points to get a model.
    min_points: int = 2
    # Share of each series' points held out for the test R², and the hash seed of the split.
    test_share: Fraction = field(default_factory=lambda: Fraction(3, 10))
    split_seed: int = 42
    # A tag is regular when its training R² is strictly above this.
    min_r2: float = 0.5
    # Residual percentiles that separate risk levels 0 / 1 / 2.
    risk_quantiles: tuple[float, float] = (0.75, 0.9)
    # Quality rules of the landed feed.
    late_after_s: int = 86400
    gap_after_s: int = 3600
    # Relative eigenvalue cut-off of the least-squares solve (minimum-norm solution): a few times the
    # rounding error of a system of 136 columns, so that rare calendar levels of long series stay.
    eig_rcond: float = 4 * 136 * 2.0 ** -52


DEFAULT = RiskConfig()

"""Settings shared by every staging job."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Thirty days in milliseconds: how far behind the newest loaded batch an incremental
# refresh reaches back into the raw feeds.
LOOKBACK_MS = 2_592_000_000

# Time zone in which data checks read "now".
CHECK_TIME_ZONE = "America/Los_Angeles"


@dataclass(frozen=True)
class StageConfig:
    """User-facing settings of a staging run.

    brand/store come from a 0-based ``_``-token of the raw table name, or from a constant
    when the matching flag is off.  ``timezone_offsets`` maps a raw table name (case
    sensitive) to a whole number of hours added to its timestamps when
    ``timezone_conversion`` is on; tables not listed are not shifted.  ``clock`` and
    ``run_id`` stamp ``_last_updated`` and ``_run_id`` so that a run is reproducible.
    """

    # The word that stands between store and feed in the names of raw tables.
    platform: str = "storefront"
    brand_from_table_name: bool = True
    brand_position: int = 0
    default_brand: str = ""
    store_from_table_name: bool = True
    store_position: int = 1
    default_store: str = ""
    currency_conversion: bool = True
    timezone_conversion: bool = False
    timezone_offsets: dict[str, int] = field(default_factory=dict)
    clock: datetime = datetime(2025, 7, 3, 0, 0, 0)
    run_id: str = "manual"
    lookback_ms: int = LOOKBACK_MS
    accepted_brands: tuple[str, ...] = ("B",)
    # Largest exchange-rate table (rows) that is shipped whole to every executor.
    # Above it the rate join falls back to a shuffle join.
    broadcast_rate_rows: int = 2_000_000

    def __hash__(self) -> int:
        return hash((self.clock, self.run_id, tuple(sorted(self.timezone_offsets.items()))))


DEFAULT_CONFIG = StageConfig()

"""Business rules: shopper categories, recency bands and error handling for loads."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Category:
    """Assigns ``label`` to users whose quantity share in ``departments`` exceeds ``threshold``."""

    name: str
    label: str
    departments: tuple[str, ...]
    threshold: Decimal

    @property
    def bucket(self) -> str:
        """Name of the column that holds a user's quantity in these departments."""
        return f"buy_{self.name}_qty"


@dataclass(frozen=True)
class RecencyBand:
    """An inclusive range of days since the prior order; ``None`` means unbounded on that side.

    Users in the band whose quantity exceeds its order size ``quartile`` are assigned ``label``.
    """

    code: str
    min_days: int | None
    max_days: int | None
    quartile: str
    label: str


# Shopper categories in evaluation order. Canned goods count towards two categories.
CATEGORIES = (
    Category(
        "mom", "Mom", ("dairy eggs", "bakery", "household", "babies"), Decimal("0.5")
    ),
    Category(
        "single",
        "Single",
        ("canned goods", "meat seafood", "alcohol", "snacks", "beverages"),
        Decimal("0.6"),
    ),
    Category(
        "pet_friendly",
        "Pet Friendly",
        ("canned goods", "pets", "frozen"),
        Decimal("0.3"),
    ),
)
FALLBACK_CATEGORY = "A complete mystery"
FALLBACK_BUCKET = "buy_complete_mystery_qty"

# Marketing segments by recency. No band covers 8 or 9 days since the prior order.
RECENCY_BANDS = (
    RecencyBand("YGAFIM", None, 7, "q3", "You've Got a Friend in Me"),
    RecencyBand("BCB", 10, 19, "q2", "Baby come Back"),
    RecencyBand("SO", 20, None, "q1", "Special Offers"),
)
NO_SEGMENT = ""

# Minimum fuzzy-match similarity for replacing an unknown product name with a catalog name.
REPAIR_CUTOFF = 0.6


@dataclass(frozen=True)
class Rules:
    """Configuration that, together with the input data, determines the result of a load.

    By default, invalid lines are quarantined and products with no close catalog match are loaded
    without a department. The corresponding ``fail_on`` flags abort the load instead.
    Categories are configurable except for their names, which define the bucket history columns.
    """

    categories: tuple[Category, ...] = CATEGORIES
    bands: tuple[RecencyBand, ...] = RECENCY_BANDS
    repair_cutoff: float = REPAIR_CUTOFF
    fail_on_invalid_line: bool = False
    fail_on_unknown_product: bool = False


DEFAULT_RULES = Rules()

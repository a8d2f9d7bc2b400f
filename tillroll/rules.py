"""The shop's default business rules. The functions that use them also accept overrides."""

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple


class SalePeriod(NamedTuple):
    """A labelled wall-clock time interval with an inclusive start and an exclusive end."""

    label: str
    start: datetime
    end: datetime


# Label for timestamps outside every sale period.
NO_PERIOD = "NoSpecial"

# Default sale calendar. Cyber Monday only matches timestamps at exactly midnight.
SALE_CALENDAR = (
    SalePeriod("Invierno", datetime(2011, 1, 12), datetime(2011, 2, 8)),
    SalePeriod("Verano", datetime(2011, 6, 30), datetime(2011, 8, 8)),
    SalePeriod("CyberWeekend", datetime(2011, 11, 23), datetime(2011, 11, 27)),
    SalePeriod(
        "CyberMonday", datetime(2011, 11, 28), datetime(2011, 11, 28, microsecond=1)
    ),
)

# Alternative calendar in which Cyber Monday and Boxing Day cover the full day.
WHOLE_DAY_CALENDAR = (
    *SALE_CALENDAR,
    SalePeriod("CyberMonday", datetime(2011, 11, 28), datetime(2011, 11, 29)),
    SalePeriod("BoxingDay", datetime(2010, 12, 26), datetime(2010, 12, 27)),
)

# Labels for the four six-hour buckets starting at midnight, and for lines with a null timestamp.
DAYPARTS = ("EarlyMorn", "Morning", "Afternoon", "Evening")
UNKNOWN_DAYPART = "Unknown"

# Maps country aliases to canonical names.
COUNTRY_ALIASES = {"EIRE": "Ireland"}

# Stock codes for postage, fees, discounts and bookkeeping, which are not products.
NON_PRODUCT_CODES = (
    "POST",
    "DOT",
    "M",
    "D",
    "C2",
    "BANK CHARGES",
    "CRUK",
    "PADS",
    "ADJUST",
    "TEST",
)

# The domestic market, excluded from export country comparisons because it would dominate them.
HOME_COUNTRIES = ("United Kingdom",)

# The days on which the shop normally trades.
TRADING_WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Sunday")

# Years with too little data coverage to compare their sale periods.
PARTIAL_YEARS = (2010,)

# Invoices at or above this total are bulk orders, which would flatten the histogram.
BULK_INVOICE_TOTAL = Decimal("1209.334")

# Packaging and size terms, which carry no information about the product.
STOP_WORDS = ("SET", "BOX", "PACK", "LARGE", "SMALL", "OF")

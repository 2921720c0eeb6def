"""Business rule tables of the month-end finance reports.

The tables are plain data, kept in the order the finance team applies them.
Operators in :mod:`monthend.operators` turn them into one Spark ``CASE WHEN``
chain, so they run inside whole-stage code generation and can be overridden
by passing another table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """One ordered classification rule: every given condition must hold.

    ``master_category_ids`` / ``service_category_ids`` test membership of the
    order's category ids; ``media_equals`` / ``media_contains`` test the raw
    order channel ignoring case; ``port_city`` requires the order location to
    be a port-city location by name.
    """

    label: str
    master_category_ids: tuple[int, ...] = ()
    service_category_ids: tuple[int, ...] = ()
    media_equals: str | None = None
    media_contains: str | None = None
    port_city: bool = False


# Division rules, first match wins; anything else is DIVISION_DEFAULT.
DIVISION_RULES: tuple[Rule, ...] = (
    Rule("digiGO", master_category_ids=(703,)),
    Rule("sBusiness", media_equals="B2B"),
    Rule("SP Shop", media_equals="E-Shop", master_category_ids=(802,)),
    Rule("Laundry", master_category_ids=(184, 868)),
    Rule("sCatering", master_category_ids=(185, 266, 829, 845, 847)),
    Rule(
        "New Business",
        master_category_ids=(
            7, 9, 94, 101, 104, 123, 133, 286, 287, 288, 289, 290, 291, 296, 335, 336, 337, 344,
            348, 353, 387, 391, 411, 441, 433, 455, 549, 581, 627, 636, 686, 802, 859, 873,
        ),
    ),
    Rule("Legal Service", master_category_ids=(317, 745)),
    Rule("sDelivery", master_category_ids=(383,)),
    Rule("Akash DTH", service_category_ids=(835, 834)),
    Rule("sMarket", master_category_ids=(338,)),
    Rule("Bondhu Referral", media_contains="bondhu"),
    Rule(
        "Product Reselling",
        master_category_ids=(333, 387, 757, 770, 772, 774, 776, 792, 811, 833, 841),
    ),
    Rule("Chittagong", port_city=True),
    Rule("New Projects", master_category_ids=(859,)),
    Rule("Housemaid", service_category_ids=(655,)),
    Rule("Platform Shop", master_category_ids=(562, 873)),
    Rule(
        "MX Exact",
        master_category_ids=(
            1, 2, 3, 4, 5, 6, 8, 73, 84, 91, 183, 186, 221, 224, 225, 226, 235, 236, 237, 240,
            334, 365, 416, 505, 537, 544, 596, 599, 619, 621, 624, 635, 695, 714, 786, 790, 818,
        ),
    ),
)
DIVISION_DEFAULT = "Unidentified"

# Location ids whose names make an order a port-city (Chittagong) order.
PORT_CITY_LOCATION_IDS: tuple[int, ...] = (
    120, 121, 122, 123, 126, 127, 128, 129, 130, 131, 132, 133, 134, 135, 136, 137,
    142, 143, 144, 145, 146, 147, 148, 149, 150, 151, 152, 153,
)

# Business units by master category, first match wins; else BUSINESS_UNIT_DEFAULT.
BUSINESS_UNITS: tuple[tuple[str, tuple[int, ...]], ...] = (
    ("AC Care", (714, 818)),
    ("Appliance Solution", (1, 2, 73, 84, 91, 225, 240, 624)),
    ("Shifting Solution", (3,)),
    ("Vehicle Solution", (4, 5, 6, 221, 224, 236, 365, 505, 599, 621, 635, 235, 596, 786, 790)),
    ("Glow by Platform", (183, 334, 544, 695)),
    ("Cleaning Solution", (8, 186, 237, 940)),
    ("Renovation Solution", (226, 416, 619, 537)),
    ("sCatering", (185, 266)),
    ("Laundry", (184, 662, 868)),
    ("Platform Laundry", (887,)),
    ("DigiGo", (703,)),
    ("SP Shop", (802,)),
    ("Platform Shop", (562, 873)),
    ("Best Deal", (918,)),
    ("Health and Care", (962,)),
    ("Maid Service", (978,)),
    ("Brand Revenue", (1009, 1010)),
)
BUSINESS_UNIT_DEFAULT = "Others"

# Master categories the served-order finance report covers.
SERVED_FINANCE_CATEGORIES: tuple[int, ...] = (
    978, 962, 887, 873, 818, 1, 2, 73, 84, 91, 225, 240, 624, 226, 416, 619, 3, 4, 5, 6, 221,
    224, 236, 365, 505, 599, 621, 635, 183, 334, 544, 695, 8, 186, 237, 235, 596, 537, 868, 918,
    940, 1009, 1010,
)
# Master category excluded on top of the list above.
SERVED_FINANCE_EXCLUDED_CATEGORY = 802
# Raw channels the served-order finance report leaves out (compared ignoring case).
SERVED_FINANCE_EXCLUDED_MEDIA: tuple[str, ...] = ("B2B", "Bondhu")

# Payment-method buckets: output column and the methods it sums (compared ignoring case).
PAYMENT_BUCKETS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("COD", ("Cash On Delivery",)),
    ("bKash", ("Bkash",)),
    ("Online", ("Cbl", "Cheque", "Partner_wallet", "Ssl", "Transfer")),
    ("Platform_Credit", ("Bonus", "Wallet")),
    ("PlatformPay", ("PlatformPay",)),
)
# Bucket name for methods outside every list, NULL included.
OTHER_BUCKET = "Other"


@dataclass(frozen=True)
class ShareRatio:
    """A fixed partner share of gmv: ``gmv * numerator / denominator``."""

    numerator: int
    denominator: int


# Partner share parameters.
SHARE_SERVICE_A = "2392"          # service id with a fixed share ratio
SHARE_SERVICE_B = "3446"          # second service id with a fixed share ratio
SHARE_RATIO_A = ShareRatio(6200, 8700)
SHARE_RATIO_B = ShareRatio(6800, 10250)
SHARE_EXEMPT_SERVICE_CATEGORY = 562   # only this service category reaches rules 6 to 8
SHARE_ZERO_ORDER_CODE = "D-443541-154790"  # order whose partner share is zero
SHARE_LEGACY_RATIO = ShareRatio(31900, 36900)
# Closing window, both ends inclusive, of the legacy share ratio.
SHARE_LEGACY_WINDOW = (_dt.datetime(2020, 1, 15, 0, 0, 0), _dt.datetime(2021, 2, 1, 0, 0, 0))

# Channel normalisation.
CHANNEL_SPRO = "sPro"    # portal resource-app with media web
CHANNEL_WEB = "Web"      # portal web with any media but resource-app

# Net revenue: revenue includes 5 percent, so net = revenue * 100 / 105.
NET_REVENUE_RATIO = ShareRatio(100, 105)

# The credit ledger's month starts this many hours after midnight on the 1st.
LEDGER_DAY_START_HOURS = 6

# Output name prefixes of the three month-end reports.
REPORT_PREFIXES = {
    "collections": "Collection_method_with_collected_by",
    "served_finance": "FIN_Data",
    "credit_disbursement": "Platform_Credit_Disbursement",
}

"""Domain constants and column roles shared by every job.

The values in this module define reported numbers (stage probabilities, default
horizons, stage aliases, fiscal year end), so they are kept together as plain
literals in their natural order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The six open pipeline stages, in funnel order.
OPEN_STAGES: tuple[str, ...] = (
    "1. Marketing",
    "2. Prospect",
    "3. Discovery",
    "4. Identify Pains",
    "5. Value Proposition",
    "6. Final bid",
)
WON = "Won"
LOST = "Lost"
OPEN = "Open"
CLOSED_STAGES: tuple[str, ...] = (WON, LOST)
KNOWN_STAGES: tuple[str, ...] = OPEN_STAGES + CLOSED_STAGES

# Stage rule of thumb: win probability per stage.
STAGE_PROBABILITY: dict[str, float] = {
    "1. Marketing": 0.05,
    "2. Prospect": 0.1,
    "3. Discovery": 0.25,
    "4. Identify Pains": 0.5,
    "5. Value Proposition": 0.8,
    "6. Final bid": 0.9,
    "Won": 1.0,
    "Lost": 0.0,
}

# Stage rule of thumb: default days until the deal closes, per stage.
STAGE_DEFAULT_DAYS: dict[str, int] = {
    "1. Marketing": 154,
    "2. Prospect": 112,
    "3. Discovery": 91,
    "4. Identify Pains": 63,
    "5. Value Proposition": 42,
    "6. Final bid": 28,
    "Won": 0,
    "Lost": 0,
}

# Stage labels used by the CRM export, mapped to canonical stages. Labels not
# listed here pass through unchanged.
STAGE_ALIASES: dict[str, str] = {
    "Closed Won": "Won",
    "Closed Lost": "Lost",
    "On Hold": "Lost",
    "1. Marketing Converter": "1. Marketing",
    "2. Prospect & Account Building": "2. Prospect",
    "4. Identify pains and Building value pro": "4. Identify Pains",
    "5. Validating benefits & value": "5. Value Proposition",
    "6. Final bid and negotiation": "6. Final bid",
    "7. Closing": "6. Final bid",
}

# Stage given to the first line of a product when no earlier line exists.
FIRST_STAGE = "1. Marketing"

# Segment tiers in matching priority order.
TIER_ORDER: tuple[str, ...] = ("worst", "normal", "best")

# Group columns of the opportunity-snapshot rollup, in output order.
ROLLUP_KEYS: tuple[str, ...] = (
    "upload_date",
    "opportunity_name",
    "customer",
    "industry",
    "region",
    "campaign",
    "customer_type",
    "owner",
    "stage",
    "expected_closing",
    "created",
    "last_stage",
)

# Text attributes used as categorical model features.
CATEGORICAL_FEATURES: tuple[str, ...] = (
    "customer",
    "industry",
    "region",
    "campaign",
    "customer_type",
    "owner",
    "stage",
    "last_stage",
)

# Numeric attributes scaled to [0, 1] as model features (product counts are added per product).
NUMERIC_FEATURES: tuple[str, ...] = ("expected_closing", "volume", "timediff_since_create")

# Export column -> snapshot column, in snapshot output order. The stage comes
# from the second export file.
EXPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("dt_date", "upload_date"),
    ("op_opportunity", "opportunity_name"),
    ("industry", "industry"),
    ("region_n", "region"),
    ("account", "customer"),
    ("ca_campaign", "campaign"),
    ("customer_type", "customer_type"),
    ("own_owner", "owner"),
    ("stage", "stage"),
    ("product_code", "product"),
    ("price", "price"),
    ("quantity", "amount"),
    ("value", "volume"),
    ("estimated_close", "expected_closing"),
    ("created_on", "created"),
)

# Business content of an export line: everything except load bookkeeping.
EXPORT_CONTENT_COLUMNS: tuple[str, ...] = (
    "dt_date",
    "op_opportunity",
    "industry",
    "region_n",
    "account",
    "ca_campaign",
    "customer_type",
    "own_owner",
    "product_code",
    "price",
    "quantity",
    "value",
    "estimated_close",
    "created_on",
)

# Header of each column in the CRM's own export files.
EXPORT_HEADERS: dict[str, str] = {
    "dt_date": "DT Date",
    "op_opportunity": "OP Opportunity",
    "industry": "Industry",
    "region_n": "Region N",
    "account": "Account",
    "ca_campaign": "CA Campaign",
    "customer_type": "Customer Type",
    "own_owner": "OWN Owner",
    "product_code": "Product Code",
    "price": "Price",
    "quantity": "Quantity",
    "value": "Value",
    "estimated_close": "Estimated Close Month (Step 1)",
    "created_on": "Created on",
}

# Export columns replaced by neutral names during cleaning, with the prefix of the name.
PSEUDONYM_COLUMNS: tuple[tuple[str, str], ...] = (
    ("industry", "Industry"),
    ("region_n", "Region"),
    ("ca_campaign", "Campaign"),
    ("own_owner", "Owner"),
    ("product_code", "Product"),
)


@dataclass(frozen=True)
class BacktestConfig:
    """Parameters of the revenue backtest."""

    # Month number whose end closes the fiscal year (1 = January).
    fiscal_year_end_month: int = 1
    # Score at or above which the stage rule predicts a win.
    threshold: float = 0.5


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of the forecasting study."""

    test_fraction: float = 0.3
    seed: int = 42
    # Target of the days model: the study's inflated target or the true days.
    days_target: str = "time_diff_to_close"
    backtest: BacktestConfig = field(default_factory=BacktestConfig)

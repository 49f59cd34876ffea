"""Fixed vocabulary and default parameters of the profit-and-loss analytics.

Everything here is plain data: sheet names, column roles, the ordered cost
bridge, segment labels and the thresholds the rules use.  Operators take these
as defaults so that a caller can override any of them.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sheet names a workbook may carry: two required, four optional diagnostics.
SKU_SHEET = "Profit Margin"
SUMMARY_SHEET = "Summary"
UNMAPPED_ADS = "Unmapped Ads"
CANCELED_SHIPPING = "Canceled Shipping"
ORDERS_WITHOUT_PAYOUT = "Orders Without Payout"
UNMAPPED_PAYOUT = "Unmapped Payout"
REQUIRED_SHEETS = (SKU_SHEET, SUMMARY_SHEET)
DIAGNOSTIC_SHEETS = (UNMAPPED_ADS, CANCELED_SHIPPING, ORDERS_WITHOUT_PAYOUT, UNMAPPED_PAYOUT)
EXPECTED_SHEETS = REQUIRED_SHEETS + DIAGNOSTIC_SHEETS

# Columns of a SKU sheet by role, in sheet order.
TEXT_COLUMNS = (
    "listing_id", "product_id", "inventory_id",
    "product_name", "category", "theme", "package_type",
)
MONEY_COLUMNS = (
    "profit", "gross", "other_income", "refund", "discount", "shipping",
    "referral_fee", "affiliate", "refund_admin_fee", "affiliate_ads", "promo_fee",
    "campaign_fee", "ad_cost", "order_shipping", "shipping_supply", "return_shipping",
    "other_expense", "cogs", "ocean_freight", "customs",
)
COUNT_COLUMNS = ("units", "orders", "returned_units", "returned_orders")
ADDITIVE_COLUMNS = MONEY_COLUMNS + COUNT_COLUMNS
PER_UNIT_COLUMNS = (
    "unit_price", "fixed_cost_per_unit", "cogs_per_unit", "freight_per_unit",
    "customs_per_unit", "shipping_per_unit", "max_profit_per_unit",
    "net_profit_per_unit", "profit_pct_per_unit", "return_rate",
)
# The 43 header names a SKU sheet may carry, in the stored table's order.
KNOWN_SKU_HEADERS = (
    "date_range", "sku", "listing_id", "product_id", "inventory_id", "product_name",
    "category", "theme", "package_type", "profit", "gross", "units", "orders",
    "other_income", "refund", "returned_units", "returned_orders", "discount",
    "shipping", "referral_fee", "affiliate", "refund_admin_fee", "affiliate_ads",
    "promo_fee", "campaign_fee", "ad_cost", "order_shipping", "shipping_supply",
    "return_shipping", "other_expense", "cogs", "ocean_freight", "customs",
) + PER_UNIT_COLUMNS
REQUIRED_SKU_HEADERS = ("date_range", "sku", "gross", "profit", "units")

# Summary line labels used by name.
TOTAL_PROFIT = "Total Profit"
TOTAL_GROSS = "Total Gross Sale"
TOTAL_UNITS = "Total Sold Units"
TOTAL_ORDERS = "Total Sold Orders"
TOTAL_AD_COST = "Total AD Cost"
TOTAL_AFFILIATE = "Total Affiliate Commission"
TOTAL_SHIPPING = "Total Marketplace Shipping Cost"
TOTAL_COGS = "Total Cost of Goods Sold"
TOTAL_REFUND = "Total Refund"
AD_COST_MAPPED = "AD Cost Mapped"
UNSETTLED_REFERRAL_FEE = "Unsettled Referral Fee"
UNALLOCATED_CREDIT = "Unallocated Credit"

# The 17 summary money lines of the cost bridge, in bridge order (line 1 first).
BRIDGE_LINES = (
    "Total Gross Sale",
    "Total Refund",
    "Total Marketplace Shipping Cost",
    "Total Referral Fee",
    "Total Affiliate Commission",
    "Refund Administration Fee",
    "Affiliate Ads Commission",
    "Co-funded Promotion Fee",
    "Campaign Service Fee",
    "Total AD Cost",
    "Total Order Shipping Cost",
    "Total Shipping Supply Cost",
    "Total Returned Shipping Cost",
    "Total Other Expense",
    "Total Cost of Goods Sold",
    "Total Ocean Freight Cost",
    "Total Customs",
)

# SKU cost components checked against gross by the cost-setup rule.
COST_SETUP_COMPONENTS = (
    "ocean_freight", "customs", "shipping", "order_shipping",
    "shipping_supply", "return_shipping",
)

# Action segments, in rule order; the last is the fallback.
SEGMENTS = ("PauseAds", "Scale", "TestMore", "Fix", "Deprioritize", "Steady")
SEGMENT_DISPLAY = {"TestMore": "Test More", "PauseAds": "Pause Ads"}

LENS_MONTHS = {"mom": 1, "yoy": 12}

FLAG_CATEGORIES = ("trend", "margin", "ad", "data_integrity", "caution")
# Order in which rule families are reported.
RULE_ORDER = {"A": 1, "C": 1, "B": 2, "D": 3, "E": 4, "F": 5, "G": 6, "I": 7, "H": 8}
# Package names of the rules.
RULE_KIND = {
    "A": "both_lenses_down",
    "B": "lens_divergence",
    "C": "quiet_yoy_decline",
    "D": "profit_margin_drop",
    "E": "ad_efficiency",
    "F": "high_gross_low_margin",
    "G": "cost_setup_error",
    "H": "low_volume_caution",
    "I": "below_historical_avg",
}

# Public warning codes and severities of the package, and what each affects.
DQ_PUBLIC_CODE = {
    "orders_without_payout": "unsettled_payouts",
    "yoy_unallocated_credit": "unallocated_credit",
}
DQ_PUBLIC_SEVERITY = {"caution": "warn"}
DQ_AFFECTS = {
    "unsettled_payouts": "current-period margin (optimistic)",
    "unsettled_referral_fee": "current-period margin (optimistic)",
    "ad_cost_mapping_gap": "SKU-level ad attribution",
    "unmapped_ads": "SKU-level ad attribution",
    "canceled_shipping": "current-period shipping cost",
    "unmapped_payout": "payout completeness",
    "unallocated_credit": "YoY baseline reconciliation",
    "yoy_bridge_residual": "YoY cost bridge reconciliation",
}
# Warning codes the report knows how to explain.
KNOWN_DQ_CODES = (
    "unsettled_payouts", "unmapped_ads", "canceled_shipping", "unallocated_credit",
    "missing_history", "low_volume", "raw_vs_package_conflict",
    "ad_cost_mapping_gap", "yoy_bridge_residual",
)

# Package components whose absence the audit notes.
AUDITED_COMPONENTS = (
    "run_metadata", "sku_metrics_current", "sku_comparisons_mom",
    "sku_comparisons_yoy", "sku_historical_trends", "anomaly_flags",
    "data_quality_warnings", "report_context",
)

SCHEMA_VERSION = "1.0.0"


@dataclass(frozen=True)
class Settings:
    """Thresholds and list sizes of the analytics, with their default values."""

    gate_floor: float = 100.0
    gate_share: float = 0.01
    anchor_tolerance: float = 0.01
    revenue_tolerance: float = 0.01
    cost_bridge_threshold: float = 1.0
    ad_share_threshold: float = 0.20
    low_volume_units: int = 10
    unsettled_share: float = 0.10
    trailing_n: int = 3
    winners_n: int = 8
    top_profit_n: int = 10
    disagreements_n: int = 8
    trend_top_n: int = 5
    audit_tolerance: float = 0.1


DEFAULTS = Settings()

"""Declared schemas of the raw input tables.

Every reader in the package applies one of these instead of inferring types, so
a column that changes type upstream fails loudly rather than drifting.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_DT = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Product attribute columns shared by the catalog and the full images in its feed.
CATALOG_ATTRIBUTES: list[tuple[str, T.DataType]] = [
    ("style_code", _S),
    ("brand", _S),
    ("title", _S),
    ("category", _S),
    ("subcategory", _S),
    ("gender", _S),
    ("season", _S),
    ("fit", _S),
    ("color", _S),
    ("material", _S),
    ("price_tier", _S),
    ("msrp", _D),
    ("description", _S),
]

STORES = _struct(
    ("store_id", _L),
    ("store_code", _S),
    ("region", _S),
    ("store_format", _S),
    ("opened_on", _DT),
    ("closed_on", _DT),
    ("square_feet", _L),
)

PRODUCT_CATALOG = _struct(("product_id", _S), *CATALOG_ATTRIBUTES, ("updated_at", _TS))

CATALOG_FEED = _struct(
    ("change_id", _L),
    ("product_id", _S),
    ("change_type", _S),
    ("changed_at", _TS),
    ("received_at", _TS),
    *CATALOG_ATTRIBUTES,
)

NEW_PRODUCTS = _struct(
    ("new_product_id", _S),
    ("proposed_style_code", _S),
    ("intended_like_cluster", _S),
    ("brand", _S),
    ("title", _S),
    ("category", _S),
    ("subcategory", _S),
    ("gender", _S),
    ("season", _S),
    ("fit", _S),
    ("color", _S),
    ("material", _S),
    ("price_tier", _S),
    ("price_usd", _D),
    ("feature_1", _S),
    ("feature_2", _S),
    ("core_term_1", _S),
    ("core_term_2", _S),
    ("core_term_3", _S),
    ("description", _S),
    ("analog_constraint_hints", _S),
)

LATE_NEW_PRODUCTS = _struct(
    ("new_product_id", _S),
    ("brand", _S),
    ("title", _S),
    ("category", _S),
    ("subcategory", _S),
    ("gender", _S),
    ("season", _S),
    ("fit", _S),
    ("color", _S),
    ("material", _S),
    ("price_tier", _S),
    ("price_usd", _D),
    ("description", _S),
    ("launch_iso_year", _I),
    ("launch_iso_week", _I),
    ("proposed_at", _TS),
)

# Plan features in the order the scale model and its reports list them.
PLAN_FEATURES: list[tuple[str, T.DataType]] = [
    ("planned_doors", _L),
    ("brand_strength", _D),
    ("ecom_share", _D),
    ("shelf_share", _D),
    ("planned_markdown_depth", _D),
    ("expected_degree_days", _L),
    ("category_congestion", _L),
    ("planned_marketing_impressions_k", _D),
    ("collab_flag", _I),
    ("influencer_flag", _I),
    ("eco_materials_flag", _I),
    ("color_intensity", _D),
]

LAUNCH_PLANS = _struct(
    ("product_id", _S),
    ("plan_version", _I),
    ("planned_at", _TS),
    ("launch_iso_year", _I),
    ("launch_iso_week", _I),
    ("planned_doors", _L),
    ("msrp", _D),
    *PLAN_FEATURES[1:],
)

DESCRIPTION_VECTORS = _struct(
    ("product_id", _S),
    ("model_version", _S),
    ("embedded_at", _TS),
    ("vector", T.ArrayType(T.FloatType(), True)),
)

POS_TRANSACTIONS = _struct(
    ("txn_line_id", _L),
    ("store_id", _L),
    ("item_id", _S),
    ("sold_at", _TS),
    ("units", _L),
    ("unit_price", _D),
    ("promo_code", _S),
    ("received_at", _TS),
)

WEEKLY_STOCK = _struct(
    ("item_id", _S),
    ("week_start", _DT),
    ("on_hand_units", _L),
    ("on_order_units", _L),
    ("snapshot_at", _TS),
)

FISCAL_YEARS = _struct(("fiscal_year", _I), ("year_start", _DT), ("week_count", _I))

# Raw tables by name, in the order an ingest reports them.
TABLES: dict[str, T.StructType] = {
    "stores": STORES,
    "product_catalog": PRODUCT_CATALOG,
    "catalog_feed": CATALOG_FEED,
    "new_products": NEW_PRODUCTS,
    "late_new_products": LATE_NEW_PRODUCTS,
    "launch_plans": LAUNCH_PLANS,
    "description_vectors": DESCRIPTION_VECTORS,
    "pos_transactions": POS_TRANSACTIONS,
    "weekly_stock": WEEKLY_STOCK,
    "fiscal_years": FISCAL_YEARS,
}

CLEAN_LINES = T.StructType(POS_TRANSACTIONS.fields + [T.StructField("sale_date", _DT, True)])

# Tables that earlier runs or other systems export as CSV.
MONTHLY_ACTUALS = _struct(
    ("item_id", _S),
    ("title", _S),
    ("month_start", _DT),
    ("month_offset", _I),
    ("units_actual_month", _L),
    ("promo_weeks", _L),
    ("oos_weeks", _L),
)

SCALE_FEATURES = _struct(
    ("item_id", _S),
    *[(n, _S) for n in ("brand", "category", "subcategory", "gender", "season", "fit", "price_tier")],
    ("msrp", _D),
    ("launch_iso_year", _I),
    ("launch_abs_week", _I),
    *PLAN_FEATURES,
    ("units_actual_6m_target", _L),
)

CSV_EXPORTS: dict[str, T.StructType] = {
    "product_catalog": PRODUCT_CATALOG,
    "monthly_actuals": MONTHLY_ACTUALS,
    "new_products": NEW_PRODUCTS,
}

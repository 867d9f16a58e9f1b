"""Flat sales layout, declared text limits and the five dimension specs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_S, _I, _L = StringType(), IntegerType(), LongType()

# The 50 columns of the flat sales table in file order, with their types.
RAW_FIELDS: list[tuple[str, DataType]] = [
    ("id", _L),
    ("customer_first_name", _S),
    ("customer_last_name", _S),
    ("customer_age", _I),
    ("customer_email", _S),
    ("customer_country", _S),
    ("customer_postal_code", _S),
    ("customer_pet_type", _S),
    ("customer_pet_name", _S),
    ("customer_pet_breed", _S),
    ("seller_first_name", _S),
    ("seller_last_name", _S),
    ("seller_email", _S),
    ("seller_country", _S),
    ("seller_postal_code", _S),
    ("product_name", _S),
    ("product_category", _S),
    ("product_price", DecimalType(10, 2)),
    ("product_quantity", _I),
    ("sale_date", _S),
    ("sale_customer_id", _L),
    ("sale_seller_id", _L),
    ("sale_product_id", _L),
    ("sale_quantity", _I),
    ("sale_total_price", DecimalType(12, 2)),
    ("store_name", _S),
    ("store_location", _S),
    ("store_city", _S),
    ("store_state", _S),
    ("store_country", _S),
    ("store_phone", _S),
    ("store_email", _S),
    ("pet_category", _S),
    ("product_weight", DecimalType(8, 2)),
    ("product_color", _S),
    ("product_size", _S),
    ("product_brand", _S),
    ("product_material", _S),
    ("product_description", _S),
    ("product_rating", DecimalType(3, 1)),
    ("product_reviews", _I),
    ("product_release_date", _S),
    ("product_expiry_date", _S),
    ("supplier_name", _S),
    ("supplier_contact", _S),
    ("supplier_email", _S),
    ("supplier_phone", _S),
    ("supplier_address", _S),
    ("supplier_city", _S),
    ("supplier_country", _S),
]

RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_FIELDS])
NUMERIC_RAW_COLUMNS: list[str] = [n for n, t in RAW_FIELDS if not isinstance(t, StringType)]

# Declared maximum lengths (characters) of the flat table's text columns.
# product_description is unbounded; every text column not listed here allows 100.
TEXT_LIMITS_EXPLICIT: dict[str, int] = {
    "customer_postal_code": 20, "seller_postal_code": 20, "sale_date": 20,
    "product_size": 20, "product_release_date": 20, "product_expiry_date": 20,
    "customer_pet_type": 50, "store_phone": 50, "pet_category": 50,
    "product_color": 50, "supplier_phone": 50,
    "customer_email": 200, "seller_email": 200, "product_name": 200, "store_name": 200,
    "store_email": 200, "supplier_name": 200, "supplier_contact": 200, "supplier_email": 200,
    "store_location": 300, "supplier_address": 300,
}
UNBOUNDED_TEXT = {"product_description"}
DEFAULT_TEXT_LIMIT = 100


def text_limits() -> dict[str, int]:
    """Limit per bounded text column, in flat-table column order."""
    return {
        n: TEXT_LIMITS_EXPLICIT.get(n, DEFAULT_TEXT_LIMIT)
        for n, t in RAW_FIELDS
        if isinstance(t, StringType) and n not in UNBOUNDED_TEXT
    }


@dataclass(frozen=True)
class DimSpec:
    """A dimension as data: its table name, surrogate key, natural key and columns.

    ``columns`` maps output column -> raw column, in output order after the key.
    ``natural_key`` lists the output columns that form the natural key.
    """

    name: str
    key_col: str
    natural_key: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]

    @property
    def raw_natural_key(self) -> list[str]:
        m = dict(self.columns)
        return [m[c] for c in self.natural_key]

    @property
    def output_columns(self) -> list[str]:
        return [self.key_col] + [o for o, _ in self.columns]

    @property
    def attribute_columns(self) -> list[str]:
        return [o for o, _ in self.columns if o not in self.natural_key]


CUSTOMERS = DimSpec(
    "dim_customers", "customer_key", ("customer_nk",),
    (("customer_nk", "sale_customer_id"), ("fname", "customer_first_name"),
     ("lname", "customer_last_name"), ("age", "customer_age"), ("email", "customer_email"),
     ("country", "customer_country"), ("zip_code", "customer_postal_code"),
     ("pet_type", "customer_pet_type"), ("pet_name", "customer_pet_name"),
     ("pet_breed", "customer_pet_breed"), ("pet_cat", "pet_category")),
)
SELLERS = DimSpec(
    "dim_sellers", "seller_key", ("seller_nk",),
    (("seller_nk", "sale_seller_id"), ("fname", "seller_first_name"),
     ("lname", "seller_last_name"), ("email", "seller_email"), ("country", "seller_country"),
     ("zip_code", "seller_postal_code")),
)
PRODUCTS = DimSpec(
    "dim_products", "product_key", ("product_nk",),
    (("product_nk", "sale_product_id"), ("title", "product_name"),
     ("category", "product_category"), ("unit_price", "product_price"),
     ("weight_kg", "product_weight"), ("color", "product_color"), ("size", "product_size"),
     ("brand", "product_brand"), ("material", "product_material"),
     ("descr", "product_description"), ("rating", "product_rating"),
     ("num_reviews", "product_reviews"), ("released", "product_release_date"),
     ("expires", "product_expiry_date")),
)
STORES = DimSpec(
    "dim_stores", "store_key", ("name", "city", "country"),
    (("name", "store_name"), ("address", "store_location"), ("city", "store_city"),
     ("state", "store_state"), ("country", "store_country"), ("phone", "store_phone"),
     ("email", "store_email")),
)
SUPPLIERS = DimSpec(
    "dim_suppliers", "supplier_key", ("name", "email"),
    (("name", "supplier_name"), ("contact_person", "supplier_contact"),
     ("email", "supplier_email"), ("phone", "supplier_phone"),
     ("address", "supplier_address"), ("city", "supplier_city"),
     ("country", "supplier_country")),
)

DIMENSIONS: tuple[DimSpec, ...] = (CUSTOMERS, SELLERS, PRODUCTS, STORES, SUPPLIERS)
DIM_BY_NAME: dict[str, DimSpec] = {d.name: d for d in DIMENSIONS}

FACT_COLUMNS = [
    "fact_id", "customer_key", "seller_key", "product_key", "store_key", "supplier_key",
    "sale_date", "qty", "revenue", "unit_price",
]

# Names of the published star tables, in the order the fact refers to them.
STAR_TABLES = ("star_customers", "star_sellers", "star_products", "star_stores", "star_suppliers")

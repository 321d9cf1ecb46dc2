"""Definitions of the six retail entities, their source mappings and their 23 quality rules."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lower, trim

from tillhouse.functions import parsing
from tillhouse.functions.codes import standardize, swap_when
from tillhouse.quality.rules import Entity, Rule, in_range, one_of, parsed, present

# Source column aliases for each field, in order of precedence.
CUSTOMER_ALIASES = {
    "customer_id": ("customer_id", "customerid", "cust_id", "customer_identifier"),
    "customer_name": ("customer_name", "full_name"),
    "customer_email": ("customer_email", "email_address"),
    "segment": ("segment", "customer_segment"),
}
RETURN_ALIASES = {
    "order_id": ("order_id", "orderid"),
    "return_reason": ("return_reason", "reason"),
    "return_status": ("return_status", "status"),
    "refund_amount": ("refund_amount", "amount"),
    "return_date": ("return_date", "date_of_return"),
}

# Allowed values for each categorical field.
SEGMENTS = ("Consumer", "Corporate", "Home Office")
REGIONS = ("East", "West", "South", "Central", "North")
SHIP_MODES = ("First Class", "Second Class", "Standard Class", "Same Day")
ORDER_STATUSES = (
    "canceled",
    "created",
    "delivered",
    "invoiced",
    "processing",
    "shipped",
    "unavailable",
)
RETURN_STATUSES = ("Approved", "Pending", "Rejected")

# Mappings from abbreviations and known typos to canonical values.
SEGMENT_CODES = {
    "CONS": "Consumer",
    "Cosumer": "Consumer",
    "CORP": "Corporate",
    "HO": "Home Office",
}
REGION_CODES = {"W": "West", "S": "South"}
SHIP_MODE_CODES = {
    "1st": "First Class",
    "1st Class": "First Class",
    "2nd": "Second Class",
    "2nd Class": "Second Class",
    "Std": "Standard Class",
    "Std Class": "Standard Class",
}
RETURN_STATUS_CODES = {"APPRVD": "Approved", "PENDG": "Pending", "RJCTD": "Rejected"}
RETURN_REASON_CODES = {"?": "Unknown"}

# Date formats used by the source systems.
ORDER_DATE_FORMATS = (
    "MM/dd/yyyy HH:mm",
    "yyyy-MM-dd HH:mm",
    "MM/dd/yyyy",
    "yyyy-MM-dd",
    "yyyy-MM-dd'T'HH:mm:ss",
)
RETURN_DATE_FORMATS = (
    "yyyy-MM-dd",
    "MM-dd-yyyy",
    "MM/dd/yyyy",
    "yyyy-MM-dd'T'HH:mm:ss",
)

# Matches the directory of the source system that exports city and state swapped.
SWAPPED_CITY_STATE_PATH_PATTERN = "(^|/)Region( |%20)?4/"


def _coalesce_aliases(aliases: dict[str, tuple[str, ...]]) -> dict[str, Column]:
    """Map each field to its first non-null source column."""
    return {field: coalesce(*columns) for field, columns in aliases.items()}


def _flatten_aliases(aliases: dict[str, tuple[str, ...]]) -> tuple[str, ...]:
    return tuple(name for columns in aliases.values() for name in columns)


def _customer_fields() -> dict[str, Column]:
    raw_fields = _coalesce_aliases(CUSTOMER_ALIASES)
    is_swapped = col("_source_file").rlike(SWAPPED_CITY_STATE_PATH_PATTERN)
    city, state = swap_when(is_swapped, col("city"), col("state"))
    return raw_fields | {
        "segment": standardize(raw_fields["segment"], SEGMENT_CODES, ignore_case=True),
        "city": city,
        "state": state,
        "region": standardize(col("region"), REGION_CODES, ignore_case=True),
        "_raw_segment": raw_fields["segment"],
        "_raw_region": col("region"),
    }


def _order_fields() -> dict[str, Column]:
    status = lower(trim("order_status"))
    date = col("order_purchase_date")
    return {
        "ship_mode": standardize(col("ship_mode"), SHIP_MODE_CODES, ignore_case=False),
        "order_status": status,
        "order_purchase_date": parsing.parse_timestamp(date, ORDER_DATE_FORMATS),
        "_raw_ship_mode": trim("ship_mode"),
        "_raw_order_status": status,
        "_raw_order_date": date,
    }


def _transaction_fields() -> dict[str, Column]:
    return {
        "sales": parsing.parse_money(col("sales")),
        "quantity": parsing.parse_integer(col("quantity")),
        "discount": parsing.parse_fraction(col("discount")),
        "profit": parsing.parse_number(col("profit")),
        "_raw_sales": parsing.strip_non_numeric(col("sales")),
        "_raw_quantity": col("quantity"),
        "_raw_discount": col("discount"),
    }


def _return_fields() -> dict[str, Column]:
    raw_fields = _coalesce_aliases(RETURN_ALIASES)
    return {f"_raw_{field}": column for field, column in raw_fields.items()} | {
        "order_id": raw_fields["order_id"],
        "return_reason": standardize(
            raw_fields["return_reason"], RETURN_REASON_CODES, ignore_case=False
        ),
        "return_status": standardize(
            raw_fields["return_status"], RETURN_STATUS_CODES, ignore_case=True
        ),
        "refund_amount": parsing.parse_money(raw_fields["refund_amount"]),
        "return_date": parsing.parse_timestamp(
            raw_fields["return_date"], RETURN_DATE_FORMATS
        ),
    }


def _product_fields() -> dict[str, Column]:
    return {
        "product_name": trim("product_name"),
        "brand": trim("brand"),
        "category": trim("categories"),
        "upc": parsing.parse_barcode(col("upc")),
    }


def _vendor_fields() -> dict[str, Column]:
    return {"vendor_id": trim("vendor_id"), "vendor_name": trim("vendor_name")}


CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    source_columns=(
        *_flatten_aliases(CUSTOMER_ALIASES),
        "country",
        "city",
        "state",
        "postal_code",
        "region",
    ),
    derive=_customer_fields,
    rules=(
        present("customer_id"),
        present("customer_name"),
        one_of("valid_segment", "segment", SEGMENTS),
        one_of("valid_region", "region", REGIONS),
    ),
    clean_fields=(*CUSTOMER_ALIASES, "city", "state", "region"),
    evidence_fields=(*CUSTOMER_ALIASES, "region", "_raw_segment", "_raw_region"),
)

_ORDER_FIELDS = ("order_id", "customer_id", "vendor_id", "ship_mode", "order_status")
ORDERS = Entity(
    name="orders",
    key="order_id",
    source_columns=(*_ORDER_FIELDS, "order_purchase_date"),
    derive=_order_fields,
    rules=(
        present("order_id"),
        present("customer_id"),
        one_of("valid_ship_mode", "ship_mode", SHIP_MODES),
        one_of("valid_order_status", "order_status", ORDER_STATUSES),
        parsed("parseable_order_date", "order_purchase_date"),
    ),
    clean_fields=(*_ORDER_FIELDS, "order_purchase_date", "_raw_order_date"),
    evidence_fields=(
        *_ORDER_FIELDS,
        "_raw_ship_mode",
        "_raw_order_status",
        "_raw_order_date",
    ),
)

_LINE_FIELDS = ("order_id", "product_id", "sales", "quantity", "discount")
_LINE_RAW_COLUMNS = ("_raw_sales", "_raw_quantity", "_raw_discount")
TRANSACTIONS = Entity(
    name="transactions",
    key="order_id",
    source_columns=(*_LINE_FIELDS, "profit", "payment_type"),
    derive=_transaction_fields,
    rules=(
        present("order_id"),
        present("product_id"),
        in_range("non_negative_sales", "sales", lambda sales: sales >= 0),
        in_range("positive_quantity", "quantity", lambda quantity: quantity > 0),
        in_range(
            "valid_discount_range", "discount", lambda discount: discount.between(0, 1)
        ),
    ),
    clean_fields=(*_LINE_FIELDS, "profit", "payment_type", *_LINE_RAW_COLUMNS),
    evidence_fields=(*_LINE_FIELDS, *_LINE_RAW_COLUMNS),
)

_RETURN_FIELDS = (
    *RETURN_ALIASES,
    "_raw_return_reason",
    "_raw_return_status",
    "_raw_refund_amount",
    "_raw_return_date",
)
RETURNS = Entity(
    name="returns",
    key="order_id",
    source_columns=_flatten_aliases(RETURN_ALIASES),
    derive=_return_fields,
    rules=(
        present("order_id"),
        in_range("non_negative_refund", "refund_amount", lambda refund: refund >= 0),
        one_of("valid_return_status", "return_status", RETURN_STATUSES),
        Rule(
            "valid_return_reason",
            "return_reason",
            "invalid_value",
            lambda reason: reason != "Unknown",
        ),
        parsed("parseable_return_date", "return_date"),
    ),
    clean_fields=_RETURN_FIELDS,
    evidence_fields=_RETURN_FIELDS,
)

PRODUCTS = Entity(
    name="products",
    key="product_id",
    source_columns=("product_id", "product_name", "brand", "categories", "upc"),
    derive=_product_fields,
    rules=(present("product_id"), present("product_name")),
    clean_fields=("product_id", "product_name", "brand", "category", "upc"),
    evidence_fields=("product_id", "product_name"),
)

VENDORS = Entity(
    name="vendors",
    key="vendor_id",
    source_columns=("vendor_id", "vendor_name"),
    derive=_vendor_fields,
    rules=(present("vendor_id"), present("vendor_name")),
    clean_fields=("vendor_id", "vendor_name"),
    evidence_fields=("vendor_id", "vendor_name"),
)

ENTITIES = (CUSTOMERS, ORDERS, TRANSACTIONS, RETURNS, PRODUCTS, VENDORS)

"""Order schemas for each pipeline stage, and related business constants."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_SCHEMA = struct_of(
    order_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    order_date=STRING,
    quantity=INT,
    unit_price=DOUBLE,
    category=STRING,
)
ORDER_COLUMNS = tuple(ORDER_SCHEMA.names)
ID_COLUMNS = ("order_id", "customer_id", "product_id")
AMOUNT_COLUMNS = ("quantity", "unit_price")

TEXT_ORDER_SCHEMA = struct_of(**dict.fromkeys(ORDER_COLUMNS, STRING))

RAW_SCHEMA = struct_of(ORDER_SCHEMA, _ingested_at=TIMESTAMP, _source_file=STRING)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)
# For rows parsed by header, this column holds a comma-separated list of order columns missing from the source file.
MISSING_COLUMNS = "_absent_columns"

ENRICHED_SCHEMA = struct_of(
    ORDER_SCHEMA, revenue=DOUBLE, order_month=STRING, order_year=INT
)

CUSTOMER_SUMMARY_SCHEMA = struct_of(
    customer_id=STRING,
    order_month=STRING,
    total_revenue=DOUBLE,
    order_count=BIGINT,
    total_quantity=BIGINT,
)
CATEGORY_SUMMARY_SCHEMA = struct_of(
    category=STRING,
    order_month=STRING,
    total_revenue=DOUBLE,
    order_count=BIGINT,
    avg_unit_price=DOUBLE,
)

# Valid product categories, in the normalized form produced by cleaning.
KNOWN_CATEGORIES = (
    "ELECTRONICS",
    "CLOTHING",
    "FOOD",
    "FURNITURE",
    "SPORTS",
    "BOOKS",
    "TOYS",
)

# Placeholder customer ID shared by all anonymous shoppers. It does not identify an individual customer.
WALK_IN_CUSTOMER = "CUST000000000"

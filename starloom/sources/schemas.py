"""Explicit schemas for the order-entry system's tables. Readers never rely on schema inference."""

from collections.abc import Mapping

ID_TYPE = "bigint"
TIME = "timestamp_ntz"
AMOUNT_TYPE = "decimal(18,4)"

# Business columns of an order header and an order line. Each CDC event carries the full row image.
HEADER_STATE_COLUMNS = {
    "sales_order_id": ID_TYPE,
    "sales_order_number": "string",
    "customer_id": ID_TYPE,
    "online_order_flag": "boolean",
    "territory_id": ID_TYPE,
    "ship_method_id": ID_TYPE,
    "credit_card_id": ID_TYPE,
    "order_date": TIME,
    "ship_date": TIME,
    "sub_total": AMOUNT_TYPE,
    "freight": AMOUNT_TYPE,
}
LINE_STATE_COLUMNS = {
    "sales_order_detail_id": ID_TYPE,
    "sales_order_id": ID_TYPE,
    "product_id": ID_TYPE,
    "order_qty": "smallint",
    "unit_price": AMOUNT_TYPE,
    "unit_price_discount": "decimal(5,4)",
    "line_total": "decimal(18,6)",
}

# The ten tables of a source snapshot.
SNAPSHOT_TABLES = {
    "sales_order_header": {
        **HEADER_STATE_COLUMNS,
        "order_note": "string",
        "modified_date": TIME,
    },
    "sales_order_detail": {**LINE_STATE_COLUMNS, "modified_date": TIME},
    "credit_card": {"credit_card_id": ID_TYPE, "card_type": "string"},
    "product": {
        "product_id": ID_TYPE,
        "product_number": "string",
        "product_name": "string",
        "product_subcategory_id": ID_TYPE,
        "standard_cost": AMOUNT_TYPE,
        "list_price": AMOUNT_TYPE,
        "modified_date": TIME,
    },
    "product_cost_history": {
        "product_id": ID_TYPE,
        "start_date": TIME,
        "end_date": TIME,
        "standard_cost": AMOUNT_TYPE,
    },
    "sales_customer": {"customer_id": ID_TYPE, "person_id": ID_TYPE},
    "person": {
        "business_entity_id": ID_TYPE,
        "first_name": "string",
        "last_name": "string",
    },
    "business_entity_address": {
        "business_entity_id": ID_TYPE,
        "address_id": ID_TYPE,
        "address_type_id": ID_TYPE,
    },
    "postal_address": {
        "address_id": ID_TYPE,
        "address_line": "string",
        "city": "string",
        "state_province_id": ID_TYPE,
        "modified_date": TIME,
    },
    "lookup_member": {
        "member_id": ID_TYPE,
        "list_name": "string",
        "member_code": "string",
        "member_name": "string",
        "parent_id": ID_TYPE,
        "country_region_code": "string",
    },
}

# Incremental feeds between snapshots: order CDC events and the raw lines of product update files.
FEED_TABLES = {
    "order_changes": {
        "change_id": ID_TYPE,
        "source_table": "string",
        "change_type": "string",
        "changed_at": TIME,
        "landed_at": TIME,
        **HEADER_STATE_COLUMNS,
        **LINE_STATE_COLUMNS,
    },
    "product_csv": {
        "line_id": ID_TYPE,
        "file_name": "string",
        "received_at": TIME,
        "csv_line": "string",
    },
}

SOURCE_TABLES = {**SNAPSHOT_TABLES, **FEED_TABLES}

# Source columns that no full load reads.
OPTIONAL_COLUMNS = {"order_note", "modified_date", "list_price", "address_line"}


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

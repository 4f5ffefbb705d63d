"""Input table schemas. Codes are strings because their leading zeros are significant."""

from __future__ import annotations

from collections.abc import Mapping

SCHEMAS: dict[str, dict[str, str]] = {
    "price_data": {
        "depot": "string",
        "sku": "string",
        "price_date": "date",
        "unit_price": "decimal(10,2)",
        "planned_qty": "int",
    },
    "flip_rules": {
        "sales_office_cond": "string",
        "prod_code_cond": "string",
        "shade_code_cond": "string",
        "pack_code_cond": "string",
        "flip_sales_office": "string",
        "flip_prod_code": "string",
        "flip_shade_code": "string",
        "flip_pack_code": "string",
        "rule_update_date": "date",
    },
    "group_master": {
        "user_group": "string",
        "home_dir": "string",
        "folder_names": "string",
        "row_no": "bigint",
    },
    "user_master": {"user_id": "string", "user_group": "string", "row_no": "bigint"},
    "group_edits": {
        "grid_pos": "bigint",
        "row_no": "string",
        "user_group": "string",
        "home_dir": "string",
        "folder_names": "string",
    },
    "user_edits": {
        "grid_pos": "bigint",
        "row_no": "string",
        "user_id": "string",
        "user_group": "string",
    },
    "admin_requests": {
        "request_id": "bigint",
        "ts": "timestamp",
        "principal": "string",
        "action": "string",
        "group_key": "string",
        "home_dir": "string",
        "folder_names": "string",
        "user_id": "string",
        "user_group": "string",
        "delete_keys": "array<string>",
    },
    "browse_requests": {
        "request_id": "bigint",
        "ts": "timestamp",
        "principal": "string",
        "listing": "string",
        "search_text": "string",
        "page": "string",
        "per_page": "string",
    },
    "login_events": {
        "event_id": "bigint",
        "ts": "timestamp",
        "principal": "string",
        "kind": "string",
        "browser_id": "bigint",
        "received_at": "timestamp",
    },
    "allow_list": {"pid": "string"},
    "app_catalog": {
        "app_name": "string",
        "description": "string",
        "icon": "string",
        "url": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert ``columns`` to a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

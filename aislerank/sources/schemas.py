"""Column names and types of the input tables."""

from __future__ import annotations

from aislerank.functions.text import quoted

CLICK_LOG = "click_log"
PURCHASE_LOG = "purchase_log"
PRODUCTS = "products"
USER_PROFILES = "user_profiles"
TARGET_USERS = "target_users"

_LOG_SCHEMA = {
    "seq": "bigint",
    "user_id": "bigint",
    "product_id": "bigint",
    "measure": "bigint",
    "dt": "date",
}
_PERSON_SCHEMA = {"user_id": "bigint", "age_range": "string", "gender": "string"}
_WEIGHTS_SCHEMA = {"bias": "double", "features": "array<double>"}

SCHEMAS = {
    CLICK_LOG: _LOG_SCHEMA,
    PURCHASE_LOG: _LOG_SCHEMA,
    PRODUCTS: {"product_id": "bigint", "category": "string", "price": "double"},
    USER_PROFILES: _PERSON_SCHEMA,
    TARGET_USERS: {**_PERSON_SCHEMA, "note": "string"},
    "log_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "log_kind": "string",
        "line": "string",
    },
    "model_tiers": {"tier": "string", "global_mean": "double", "factor_count": "int"},
    "user_factors": {"user_id": "bigint", **_WEIGHTS_SCHEMA},
    "cohort_factors": {
        "tier": "string",
        "age_band": "string",
        "gender_label": "string",
        **_WEIGHTS_SCHEMA,
    },
    "product_factors": {"product_id": "bigint", "tier": "string", **_WEIGHTS_SCHEMA},
}

# Columns that an exported file may omit.
OPTIONAL_COLUMNS = ("seq", "note")


def usable_columns(name: str, available: list[str]) -> list[str]:
    """Validate that required columns are available and return the columns to read.

    Only `target_users` keeps columns outside its schema, so that they pass through to the output.
    """
    missing = [
        column
        for column in SCHEMAS[name]
        if column not in (*available, *OPTIONAL_COLUMNS)
    ]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return (
        available
        if name == TARGET_USERS
        else [c for c in SCHEMAS[name] if c in available]
    )


def to_ddl(schema: dict[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())

"""Declared columns and types of the input tables."""

SCHEMAS: dict[str, dict[str, str]] = {
    "daily_sales": {
        "id": "bigint",
        "date": "date",
        "store_nbr": "bigint",
        "item_nbr": "bigint",
        "unit_sales": "double",
        "onpromotion": "boolean",
        "received_at": "timestamp_ntz",
    },
    "products": {
        "item_nbr": "bigint",
        "family": "string",
        "class": "bigint",
        "perishable": "int",
    },
    "stores": {
        "store_nbr": "bigint",
        "city": "string",
        "state": "string",
        "type": "string",
        "cluster": "int",
    },
    "oil_prices": {"date": "date", "dcoilwtico": "double"},
    "holiday_events": {
        "line_no": "bigint",
        "date": "date",
        "type": "string",
        "locale": "string",
        "locale_name": "string",
        "description": "string",
        "transferred": "boolean",
    },
    "sales_uploads": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "item_day_sales": {
        "date": "date",
        "item_nbr": "bigint",
        "unit_sales": "double",
        "onpromotion": "double",
    },
    "processed": {
        "date": "date",
        "item_nbr": "bigint",
        "unit_sales": "double",
        "onpromotion": "double",
        "class": "bigint",
        "perishable": "int",
        "dcoilwtico": "double",
        "type": "string",
        "locale": "string",
        "locale_name": "string",
        "transferred": "boolean",
    },
    "team_forecasts": {
        "plan_id": "bigint",
        "date": "date",
        "level": "string",
        "unit_sales": "double",
        "predictions": "double",
    },
    "forecast_revisions": {
        "revision_id": "bigint",
        "plan_id": "bigint",
        "date": "date",
        "level": "string",
        "predictions": "double",
        "issued_at": "timestamp_ntz",
    },
    "leaf_mappings": {
        "plan_id": "bigint",
        "leaf_level": "string",
        "source_level": "string",
        "weight": "double",
    },
    # Meter columns depend on the configured tree and are added by the jobs that read them.
    "site_meters": {"site_id": "bigint", "ts": "timestamp_ntz"},
    "tree_edges": {"parent": "string", "children": "array<string>"},
    "node_forecasts": {
        "node": "string",
        "ts": "timestamp_ntz",
        "yhat": "double",
        "error_var": "double",
    },
    "segment_forecasts": {
        "forecast_id": "bigint",
        "date": "date",
        "region_id": "bigint",
        "brand_id": "bigint",
        "channel_id": "bigint",
        "yhat": "double",
        "error_var": "double",
    },
    "lineitem": {
        "l_partkey": "bigint",
        "l_quantity": "double",
        "l_shipdate": "timestamp_ntz",
    },
    "part": {"p_partkey": "bigint", "p_brand": "string", "p_type": "string"},
}

# Alternative names under which a table is commonly exported.
ALIASES = {
    "daily_sales": "train",
    "item_day_sales": "sales_aggr",
    "products": "items",
    "oil_prices": "oil",
    "holiday_events": "holidays_events",
    "team_forecasts": "forecasts",
}

# Tables with free text, whose CSV fields may span lines.
MULTI_LINE_TABLES = frozenset({"holiday_events", "processed", "products", "stores"})

# Source types that are accepted in place of a declared type and cast to it.
NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
    "timestamp_ntz": ("date", "timestamp"),
}

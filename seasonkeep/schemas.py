"""Column name constants and schemas for the input tables."""

CUSTOMER_KEY = "customer_key"
LABEL = "renewal_in_subsequent_season"

# Column names and Spark types of each input table, in stored order.
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "resorts": {
        "resort_key": "bigint",
        "resort": "string",
        "resort_state": "string",
    },
    "guests": {
        CUSTOMER_KEY: "bigint",
        "age": "int",
        LABEL: "boolean",
        "guest_state": "string",
    },
    "visits": {
        "visit_key": "bigint",
        "resort_key": "bigint",
        CUSTOMER_KEY: "bigint",
        "visit_start_date": "timestamp_ntz",
        "visit_end_date": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "purchases": {
        "purchase_key": "bigint",
        "visit_key": "bigint",
        CUSTOMER_KEY: "bigint",
        "purchase_date": "timestamp_ntz",
        "purchase_product": "string",
        "loaded_at": "timestamp_ntz",
    },
    "export_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "line_text": "string",
    },
    "score_history": {
        CUSTOMER_KEY: "bigint",
        "scored_at": "timestamp_ntz",
        "predicted_churn": "double",
        "threshold": "double",
    },
    "model_registry": {
        "model_id": "string",
        "model_name": "string",
        "trained_at": "timestamp_ntz",
        "threshold": "double",
        "f2_score": "double",
        "metrics": "string",
        "hyperparameters": "string",
        "model_blob": "binary",
    },
}


def table_schema(name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_COLUMNS[name].items()
    )

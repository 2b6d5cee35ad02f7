"""DuckDB SQL reference implementations for loading raw feeds from ``export_lines``."""

from seasonkeep.plans.features_sql import CUSTOMER_FEATURES_SQL

_FIELD = '"(?:[^"]|"")*"|[^",][^,]*|'

# Split each line into unquoted fields; ``fields`` is null if the quoting is malformed.
_SPLIT_LINES = f"""
SELECT feed, file_name, line_no, line,
       CASE WHEN regexp_full_match(',' || line, '(?:,(?:{_FIELD}))+') THEN
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(',' || line, ',({_FIELD})', 1)]
       END AS fields
FROM (SELECT *, regexp_replace(line_text, '\\r$', '') AS line FROM export_lines)
"""

_WHOLE = """if(regexp_full_match(trim({x}), '[+-]?\\d+(\\.0)?'),
               try_cast(split_part(trim({x}), '.', 1) AS {kind}), NULL)"""

# Conversion expression for each field type; invalid values become null.
_CONVERSIONS = {
    "bigint": _WHOLE,
    "int": _WHOLE,
    "text": "{x}",
    "upper": "upper({x})",
    "boolean": """CASE WHEN lower(trim({x})) IN ('true', 't', 'yes', 'y', '1') THEN true
                       WHEN lower(trim({x})) IN ('false', 'f', 'no', 'n', '0') THEN false END""",
    "time": """if(length(trim({x})) IN (10, 19),
                  try_strptime(trim({x}), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']),
                  NULL)""",
}

# Schema of each feed: (column name, source header, field type).
_COLUMNS = {
    "resorts": [
        ("resort_key", "resort key", "bigint"),
        ("resort", "resort", "upper"),
        ("resort_state", "state", "text"),
    ],
    "guests": [
        ("customer_key", "customer key", "bigint"),
        ("age", "age", "int"),
        ("renewal_in_subsequent_season", "renewalinsubsequentseason", "boolean"),
        ("guest_state", "state", "text"),
    ],
    "visits": [
        ("visit_key", "visit key", "bigint"),
        ("resort_key", "resort key", "bigint"),
        ("customer_key", "customer key", "bigint"),
        ("visit_start_date", "visit start date", "time"),
        ("visit_end_date", "visit end date", "time"),
    ],
    "purchases": [
        ("purchase_key", "purchase key", "bigint"),
        ("visit_key", "visit key", "bigint"),
        ("customer_key", "customer key", "bigint"),
        ("purchase_date", "purchase date", "time"),
        ("purchase_product", "purchase product", "upper"),
    ],
}


def _validated_lines_sql(feed: str) -> str:
    """Build a query for a feed's lines, including headers, with typed values and a ``verdict``."""
    columns = _COLUMNS[feed]
    raw_exprs = {
        name: f"fields[list_position(names, '{header}')]" for name, header, _ in columns
    }
    typed_exprs = [
        f"{_CONVERSIONS[field_type].format(x=raw_exprs[name], kind=field_type)} AS {name}"
        for name, _, field_type in columns
    ]
    cast_failed = " OR ".join(
        f"({name} IS NULL) <> ({raw_expr} IS NULL)"
        for name, raw_expr in raw_exprs.items()
    )
    return f"""
    SELECT file_name, feed, line, {", ".join(typed_exprs)},
           list_has_all(names, {[header for _, header, _ in columns]}) IS TRUE AS is_complete,
           CASE WHEN line_no = 1 OR line = '' THEN NULL
                WHEN NOT is_complete THEN 'missing_column'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
                WHEN {cast_failed} THEN 'bad_value'
                ELSE 'loaded' END AS verdict
    FROM ({_SPLIT_LINES})
    JOIN (SELECT feed, file_name, [lower(trim(x)) FOR x IN fields] AS names
          FROM ({_SPLIT_LINES}) WHERE line_no = 1) USING (feed, file_name)
    WHERE feed = '{feed}'
    """


def _typed_table_sql(feed: str) -> str:
    select_list = ", ".join(name for name, _, _ in _COLUMNS[feed])
    return f"SELECT {select_list} FROM ({_validated_lines_sql(feed)}) WHERE verdict = 'loaded'"


LOADED_RESORTS_SQL = _typed_table_sql("resorts")
LOADED_GUESTS_SQL = _typed_table_sql("guests")
LOADED_VISITS_SQL = _typed_table_sql("visits")
LOADED_PURCHASES_SQL = _typed_table_sql("purchases")

FEATURES_FROM_FILES_SQL = f"""
WITH resorts AS ({LOADED_RESORTS_SQL}), guests AS ({LOADED_GUESTS_SQL}),
     visits AS ({LOADED_VISITS_SQL}), purchases AS ({LOADED_PURCHASES_SQL})
{CUSTOMER_FEATURES_SQL}
"""

FILE_LOAD_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT file_name, feed, count(verdict) AS data_lines,
           count(*) FILTER (verdict = 'missing_column') AS missing_column_lines,
           count(*) FILTER (verdict = 'bad_shape') AS bad_shape_lines,
           count(*) FILTER (verdict = 'bad_value') AS bad_value_lines,
           count(*) FILTER (verdict = 'loaded') AS loaded_rows,
           bool_and(is_complete) AND loaded_rows = data_lines AS loadable
    FROM ({_validated_lines_sql(feed)})
    GROUP BY file_name, feed
    """ for feed in _COLUMNS)

QUARANTINED_LINES_SQL = " UNION ALL ".join(f"""
    SELECT file_name, verdict AS reason, line AS line_text
    FROM ({_validated_lines_sql(feed)})
    WHERE verdict <> 'loaded'
    """ for feed in _COLUMNS)

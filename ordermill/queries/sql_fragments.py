"""DuckDB SQL fragments shared across queries. They intentionally duplicate the business rules."""

from __future__ import annotations

ORDER_FIELDS = (
    "order_id, customer_id, product_id, order_date, quantity, unit_price, category"
)
CATEGORY_LIST = (
    "'ELECTRONICS', 'CLOTHING', 'FOOD', 'FURNITURE', 'SPORTS', 'BOOKS', 'TOYS'"
)

CATEGORY = "upper(trim(category, ' '))"
MATCHES_DATE_FORMAT = "regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
ORDER_DAY = f"CASE WHEN {MATCHES_DATE_FORMAT} AND order_date >= '0001' THEN try_cast(order_date AS DATE) END"
ORDER_MONTH = f"CASE WHEN {ORDER_DAY} IS NOT NULL THEN left(order_date, 7) END"
FEED_FOLDER = "regexp_extract(_source_file, '(?s)^(.*)/', 1)"
IS_IDENTIFIED_CUSTOMER = "customer_id <> 'CUST000000000'"
IS_CLEAN = """coalesce(order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price), false)"""

NULL_KEY = "(order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR order_date IS NULL)"
BAD_QUANTITY = "(quantity NOT BETWEEN 1 AND 10000)"
BAD_PRICE = "(isnan(unit_price) OR unit_price NOT BETWEEN 0.01 AND 100000)"
BAD_DATE = f"(NOT {MATCHES_DATE_FORMAT})"
BAD_CATEGORY = f"({CATEGORY} NOT IN ({CATEGORY_LIST}))"
IS_DUPLICATE_ID = "(count(order_id) OVER (PARTITION BY order_id) > 1)"

VERSION_NUMBER = """row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, unit_price DESC NULLS LAST, category DESC NULLS LAST)"""

# Maps each valid date string (`text`) in the raw orders to its supported format (`form`) and parsed date (`day`).
PARSED_DATES = """(
    SELECT text, form, try_strptime(text, ['%Y-%m-%d', '%Y%m%d', '%m/%d/%Y', '%Y/%m/%d', '%d.%m.%Y'])::DATE AS day
    FROM (SELECT DISTINCT trim(order_date, ' ') AS text FROM raw_orders)
    JOIN (VALUES ('yyyy-MM-dd'), ('yyyyMMdd'), ('yyyy/MM/dd'), ('MM/dd/yyyy'), ('dd.MM.yyyy')) forms(form)
      ON regexp_replace(text, '[0-9]', '9', 'g') = regexp_replace(form, '[yMd]', '9', 'g')
    WHERE year(day) >= 1
)"""

# DuckDB computes Levenshtein distance over bytes, so replace each non-ASCII character with a single byte first.
CLOSEST_CATEGORY = f"""list_min(list_transform([{CATEGORY_LIST}], lambda known: struct_pack(
    edits := levenshtein(regexp_replace({CATEGORY}, '[^[:ascii:]]', '?', 'g'), known), name := known
)))"""

DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
_CSV_FIELD = """(?:"(?:[^"]|"")*"|[^,\\r\\n]*)"""

# Parses each CSV record in the landing files into a list of `fields`; `record_no` 1 is the header.
CSV_RECORDS = f"""(
    SELECT file_id, landed_at, record_no, list_transform(
        regexp_extract_all(',' || record, ',({_CSV_FIELD})', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM (
        SELECT file_id, landed_at, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM (
            SELECT *, regexp_extract_all(ltrim(file_text, chr(65279)), '(?:"[^"]*"|[^"\\r\\n])+') AS records
            FROM landing_csv_files
        )
    )
)"""


def utc_day(timestamp_col: str) -> str:
    """Return SQL for the UTC date of a timestamp column."""
    return f"make_timestamp(epoch_us({timestamp_col}))::DATE"


def clean_and_enrich(table: str) -> str:
    """Return SQL that selects a table's clean rows and adds the derived columns, including ``order_day``."""
    return f"""(
        SELECT * REPLACE ({CATEGORY} AS category), quantity * unit_price AS revenue, {ORDER_MONTH} AS order_month,
               year({ORDER_DAY})::INT AS order_year, {ORDER_DAY} AS order_day
        FROM {table} WHERE {IS_CLEAN}
    )"""


def cast_amounts(table: str) -> str:
    """Return SQL that casts a table's ``quantity`` and ``unit_price`` from strings to numeric types."""
    return f"""(
        SELECT * REPLACE (
            CASE WHEN regexp_full_match(quantity, ' *{DECIMAL} *')
                 THEN try_cast(regexp_replace(quantity, '^ *([+-]?)([0-9]*).*', '\\10\\2') AS INT) END AS quantity,
            CASE WHEN regexp_full_match(unit_price, ' *{DECIMAL}([eE][+-]?[0-9]+)? *')
                  AND isfinite(try_cast(unit_price AS DOUBLE)) THEN try_cast(unit_price AS DOUBLE) END AS unit_price
        ) FROM {table}
    )"""


def customer_summary(orders: str) -> str:
    """Return SQL for the monthly customer summary of a ``clean_and_enrich`` subquery."""
    return f"""
        SELECT customer_id, order_month, sum(revenue) AS total_revenue, count(DISTINCT order_id) AS order_count,
               sum(quantity)::BIGINT AS total_quantity
        FROM {orders} GROUP BY ALL
    """


def category_summary(orders: str) -> str:
    """The monthly category summary of a ``prepared`` table."""
    return f"""
        SELECT category, order_month, sum(revenue) AS total_revenue, count(DISTINCT order_id) AS order_count,
               avg(unit_price) AS avg_unit_price
        FROM {orders} GROUP BY ALL
    """


def evaluate_full_suite(table: str) -> str:
    """Return SQL with one row per full-suite rule: ``rule_kind``, ``column_name``, ``bad_rows`` and ``passed``."""
    violation_checks = [
        ("not_null", "order_id", "order_id IS NULL"),
        ("not_null", "customer_id", "customer_id IS NULL"),
        ("unique", "order_id", "repeated"),
        ("between", "quantity", BAD_QUANTITY),
        ("between", "unit_price", BAD_PRICE),
        ("regex", "order_date", BAD_DATE),
        ("in_set", "category", BAD_CATEGORY),
    ]
    row_rules_sql = " UNION ALL ".join(
        f"SELECT '{kind}', '{column}', count(*), count(*) = 0 FROM judged WHERE {predicate}"
        for kind, column, predicate in violation_checks
    )
    return f"""(
        WITH judged AS (SELECT *, {IS_DUPLICATE_ID} AS repeated FROM {table})
        SELECT 'row_count' AS rule_kind, 'table-level' AS column_name, NULL::BIGINT AS bad_rows, count(*) > 0 AS passed
        FROM judged
        UNION ALL SELECT 'column_exists', unnest(string_split('{ORDER_FIELDS}', ', ')), NULL, true
        UNION ALL {row_rules_sql}
    )"""


def as_stored(table: str) -> str:
    """Return SQL that converts an empty ``order_date`` to null, matching a round trip through the raw zone."""
    return f"(SELECT * REPLACE (nullif(order_date, '') AS order_date) FROM {table})"


def classify_files(incoming_table: str, existing_table: str) -> str:
    """Return SQL for each incoming ``_source_file``'s ``row_count`` and ``file_status``, comparing full contents."""
    contents_template = f"SELECT _source_file, list_sort(list(({ORDER_FIELDS}))) AS records FROM {{}} GROUP BY 1"
    return f"""(
        WITH offered AS ({contents_template.format(incoming_table)}), loaded AS ({contents_template.format(existing_table)})
        SELECT _source_file, len(offered.records) AS row_count,
               CASE WHEN offered.records IS NOT DISTINCT FROM namesake.records THEN 'resent'
                    WHEN namesake.records IS NOT NULL THEN 'rewritten'
                    WHEN EXISTS (FROM loaded WHERE loaded.records IS NOT DISTINCT FROM offered.records) THEN 'renamed'
                    ELSE 'new' END AS file_status
        FROM offered LEFT JOIN loaded namesake USING (_source_file)
    )"""


HISTORY = clean_and_enrich("raw_orders")
DELIVERY = clean_and_enrich("delta_orders")

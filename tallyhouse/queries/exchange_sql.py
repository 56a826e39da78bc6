"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.queries.exchange`."""

from tallyhouse.queries.shared_sql import (
    CUSTOMER_COLUMNS,
    TRANSACTION_COLUMNS,
    validated_customers_sql,
    star_schema_ctes,
)

_INTEGER_COLUMNS = ("age", "account_age_days", "credit_score", "fraud_label")


def _cast_field_sql(name: str, expr: str) -> str:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    number = f"if({expr} SIMILAR TO '{number_pattern}', TRY_CAST(trim({expr}) AS DOUBLE), NULL)"
    if name in _INTEGER_COLUMNS:
        return (
            f"if({number} = floor({number}), TRY_CAST({number} AS INT), NULL) AS {name}"
        )
    if name == "amount":
        return f"{number} AS {name}"
    null_markers = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
    return f"if({expr} IN {null_markers}, NULL, {expr}) AS {name}"


def _csv_scan_sql(archive: str, columns: str) -> str:
    names = columns.split(", ")
    return f"""
        SELECT {", ".join(_cast_field_sql(name, f"fields[{index}]") for index, name in enumerate(names, 1))},
               if(fields IS NULL, line_text, NULL) AS bad_line
        FROM (
            SELECT line_text,
                   regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces,
                   if(len(pieces) = {len(names)} AND array_to_string(pieces, ',') = line_text,
                      [if(p LIKE '"%', replace(p[2:-2], '""', '"'), p) FOR p IN pieces],
                      NULL) AS fields
            FROM (SELECT if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text)
                         AS line_text FROM {archive})
            WHERE line_text NOT IN ('', '{",".join(names)}'))"""


CSV_SCAN_CUSTOMERS = _csv_scan_sql("customer_csv", CUSTOMER_COLUMNS)

CSV_SCAN_TRANSACTIONS = _csv_scan_sql("transaction_csv", TRANSACTION_COLUMNS)

CSV_TO_WAREHOUSE = f"""WITH
    typed_customers AS (
        SELECT {CUSTOMER_COLUMNS} FROM ({CSV_SCAN_CUSTOMERS}) WHERE bad_line IS NULL),
    typed_transactions AS (
        SELECT {TRANSACTION_COLUMNS} FROM ({CSV_SCAN_TRANSACTIONS}) WHERE bad_line IS NULL),
    {star_schema_ctes("typed_customers", "typed_transactions")}
    SELECT * FROM facts"""

CSV_EXPORT = (
    f"SELECT {CUSTOMER_COLUMNS} FROM ({validated_customers_sql('raw_customers')})"
)

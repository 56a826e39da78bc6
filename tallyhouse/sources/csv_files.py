"""Read untrusted CSV exports from the core-banking systems and write lossless CSV files."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
)

from tallyhouse import schemas
from tallyhouse.functions.reshape import union_all
from tallyhouse.schemas import TEXT
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table

# Field values parsed as null, whether quoted or not.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INT_DIGITS = 10

# Line separators in order of preference. The last starts with the ASCII record separator.
LINE_SEPARATORS = ("\n", "\r\n", "\x1e\r\n")

BYTE_ORDER_MARK = "\ufeff"

REJECTED_FILE = schemas.schema(
    file=TEXT, missing=ArrayType(TEXT), repeated=ArrayType(TEXT)
)

EXCHANGE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # Multiline CSV files are not splittable across tasks, so limit their size.
    "maxRecordsPerFile": "2000000",
}


class CsvSource(NamedTuple):
    """A folder of CSV files. If ``line_end`` is unset, any line break ends a record.

    With ``multiline``, quoted fields may contain line breaks. Use it only for files with reliable
    quoting, since an unclosed quote would consume the following records. If ``by_header`` is false,
    the header is optional and columns must appear in schema order.
    """

    folder: str
    line_end: str | None = None
    multiline: bool = False
    by_header: bool = True


class CsvScanResult(NamedTuple):
    """The parsed rows of a folder, and the rejected files with missing or duplicate columns."""

    rows: DataFrame
    refused_files: DataFrame


def csv_table(name: str, schema: StructType) -> Table:
    """Define a table stored as standard CSV, where only an empty field represents null."""
    return Table(name, schema, format="csv", options=EXCHANGE_OPTIONS)


def scan_csv(
    spark: SparkSession, source: CsvSource, schema: StructType
) -> CsvScanResult:
    """Read a CSV folder into typed rows (see :func:`parse_lines`) and report rejected files.

    Header names must match exactly, and unknown columns are ignored. A file is rejected entirely if
    a ``schema`` column is missing or duplicated. Files with the same layout are read together.
    """
    if not source.by_header:
        df = _scan_files_with_header(
            spark, source, [source.folder], schema, schema.names
        )
        return CsvScanResult(df, create_local_dataframe(spark, [], REJECTED_FILE))

    def filter_columns_by_count(predicate: Callable[[Column], Column]) -> Column:
        def count_in_header(name: Column) -> Column:
            return array_size(
                F.filter("header", lambda header_name: header_name == name)
            )

        return F.filter(
            lit(schema.names), lambda name: predicate(count_in_header(name))
        )

    header_errors = {
        "missing": filter_columns_by_count(lambda n: n == 0),
        "repeated": filter_columns_by_count(lambda n: n > 1),
    }
    headers_df = materialize(_headers(spark, source).withColumns(header_errors))
    is_rejected = array_size(concat(*header_errors)) > 0
    layouts = headers_df.filter(~is_rejected).groupBy(
        "line_end", "header", "first_line"
    )
    layout_dfs = [
        _scan_files_with_header(
            spark,
            source._replace(line_end=line_sep),
            list(map(_uri_to_escaped_path, uris)),
            schema,
            *header,
        )
        for line_sep, *header, uris in layouts.agg(collect_list("file")).collect()
    ]
    empty_df = create_local_dataframe(spark, [], schemas.schema(schema, bad_line=TEXT))
    return CsvScanResult(
        union_all([empty_df, *layout_dfs]),
        headers_df.filter(is_rejected).select(*REJECTED_FILE.names),
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, header: Sequence[str] = ()
) -> DataFrame:
    """Parse the CSV records in the ``value`` column into the ``schema`` columns plus ``bad_line``.

    ``header`` lists the input fields and defaults to the schema's. Empty lines and headers are
    skipped. A line with invalid quoting or the wrong field count is returned unchanged in
    ``bad_line``, with all other columns null. Spark's CSV reader is avoided because it handles
    unescaped quotes heuristically, which is not acceptable in an audited load.
    """
    line, header = col("value"), list(header or schema.names)
    is_well_formed = line.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(header) - 1}}}\z"
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, _split_fields(line)
    )
    is_valid = col("fields").isNotNull() & (size("fields") == len(header))
    raw_df = (
        lines_df.filter(~line.isin("", ",".join(header)))
        .select(line, fields.alias("fields"))
        .select(
            *(
                when(is_valid, _unquote(get("fields", header.index(name)))).alias(name)
                for name in schema.names
            ),
            when(~is_valid, line).alias("bad_line"),
        )
    )
    return _cast_columns(raw_df, schema)


def get_malformed_reason(bad_line: Column) -> Column:
    """Classify a malformed line as ``field_count`` if its quoting is valid, else ``quoting``."""
    has_valid_quoting = bad_line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    return when(has_valid_quoting, "field_count").otherwise("quoting")


def restore_csv_files(archive_df: DataFrame, folder: str) -> CsvSource:
    """Restore CSV exports that were archived line by line to files in a new ``folder``.

    Each task writes its own partition, so small exports are combined and large ones are split
    without a shuffle. Uses the first line separator that appears in no record. A byte order mark
    (BOM) at the start of an export is dropped, since that line may no longer start a file.
    """
    line = col("line_text")
    separator_counts = archive_df.agg(
        *(count_if(line.contains(sep)) for sep in LINE_SEPARATORS)
    ).first()
    safe_separators = [
        sep
        for sep, count in zip(LINE_SEPARATORS, separator_counts, strict=True)
        if not count
    ]
    if not safe_separators:
        raise ValueError("the records contain every supported record end")
    # After the first line a BOM is data. Prepend an empty line so the reader doesn't strip it.
    output_line = (
        when(~line.startswith(BYTE_ORDER_MARK), line)
        .when(
            col("line_no") == 1, concat(lit(safe_separators[0]), substr(line, lit(2)))
        )
        .otherwise(concat(lit(safe_separators[0]), line))
    )
    sorted_df = archive_df.sortWithinPartitions("file_name", "line_no").select(
        output_line
    )
    sorted_df.write.text(folder, lineSep=safe_separators[0])
    return CsvSource(folder, safe_separators[0], by_header=False)


def _headers(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Return the ``first_line``, parsed ``header`` and ``line_end`` of each non-empty ``file``."""
    line_sep = source.line_end or ("\n" if source.multiline else None)
    first_lines_df = (
        spark.read.text(source.folder, lineSep=line_sep)
        .filter(col("_metadata.file_block_start") == 0)
        .select(
            "value", "_metadata.file_path", monotonically_increasing_id().alias("place")
        )
        .groupBy(col("file_path").alias("file"))
        .agg(min_by("value", "place").alias("first_line"))
    )
    line = col("first_line")
    header = transform(_split_fields(regexp_replace(line, r"\r\z", "")), _unquote)
    detected_sep = when(line.endswith("\r"), "\r\n").otherwise(line_sep)
    return first_lines_df.withColumns({"header": header, "line_end": detected_sep})


def _scan_files_with_header(
    spark: SparkSession,
    source: CsvSource,
    paths: list[str],
    schema: StructType,
    header: list[str],
    first_line: str = "",
) -> DataFrame:
    if not source.multiline:
        lines_df = spark.read.text(paths, lineSep=source.line_end)
        return parse_lines(lines_df.filter(col("value") != first_line), schema, header)
    string_schema = (
        "".join(f"field{index} string, " for index in range(len(header)))
        + "bad_line string"
    )
    reader = spark.read.options(
        **EXCHANGE_OPTIONS, columnNameOfCorruptRecord="bad_line"
    )
    raw_df = reader.csv(
        paths, string_schema, mode="PERMISSIVE", lineSep=source.line_end
    )
    # Prevent column pruning: Spark only validates the field count when every column is read.
    is_valid = col("bad_line").isNull() & (length(concat_ws("", *raw_df.columns)) >= 0)
    string_columns = {
        name: when(is_valid, col(f"field{header.index(name)}")) for name in schema.names
    }
    return _cast_columns(raw_df.withColumns(string_columns), schema)


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a file URI and escape the characters a reader would treat as glob syntax."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def _split_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _cast_columns(raw_df: DataFrame, schema: StructType) -> DataFrame:
    typed_columns = (
        _cast_field(col(field.name), field.dataType).alias(field.name)
        for field in schema
    )
    return raw_df.select(*typed_columns, "bad_line")


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return when(~text.isin(*MISSING_TOKENS), text)
    double_value = when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    if isinstance(data_type, DoubleType):
        return double_value
    if isinstance(data_type, IntegerType):
        int_value = text.try_cast("int")
        return when(int_value.cast("string") == text, int_value).otherwise(
            _parse_integer(text, double_value)
        )
    raise TypeError(
        f"CSV columns are text, int or double, not {data_type.simpleString()}"
    )


def _parse_integer(text: Column, double_value: Column) -> Column:
    """Parse ``22.0`` or ``2.2e1`` as 22, counting digits to catch fractions lost in a double."""
    mantissa = regexp_replace(text, r"[eE].*|[^0-9]", "")
    significant_digits = length(btrim(mantissa, lit("0")))
    is_integer = (double_value == rint(double_value)) & (
        significant_digits <= when(double_value != 0, INT_DIGITS).otherwise(0)
    )
    return when(is_integer, double_value.try_cast("int"))

"""Parse CSV order files whose column order varies from file to file.

Spark's CSV source applies one column order to all files in a read and pads short records, so files
are read as bytes and parsed against their own header using built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from aislewise.functions.logic import first_match
from aislewise.operators.columns import with_columns_evaluated_once
from aislewise.operators.sizing import repartition_if_small
from aislewise.schemas import PACKED_ORDER_COLUMNS, TEXT

WINDOWS_1252 = "cp1252"
UTF_8 = "utf-8"

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

# File-level and record-level rejection reasons.
EMPTY_FILE = "empty"
BAD_HEADER = "bad_header"
WRONG_FIELD_COUNT = "wrong_field_count"

# A field may start with a quoted section, and then extends to the next comma or record end.
# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD_PATTERN = _QUOTED_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_PATTERN = rf"(?=[^\n])(?!\r\n){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_PATTERN}[^,]*+),"


def parse_order_files(files: DataFrame, encoding: str = WINDOWS_1252) -> DataFrame:
    """Parse files into packed order records, with the file name in ``source``.

    Accepted records have the seven order columns as untrimmed strings and a null ``reason``.
    A record with the wrong number of fields, or the header of a rejected file, has a ``reason``
    and its raw text in ``record``. ``record_pos`` is zero-based, with the header at position 0.
    """
    text = _decode(col("raw"), encoding)
    records = with_columns_evaluated_once(
        repartition_if_small(_split_records_with_layout(files)),
        {"fields": _split_fields(text)},
    )
    reason = coalesce(
        "file_reason", when(size("fields") != col("n_fields"), WRONG_FIELD_COUNT)
    )
    values = [
        _parse_field_value(get("fields", col("positions")[index])).alias(name)
        for index, name in enumerate(PACKED_ORDER_COLUMNS)
    ]
    return records.select(
        "source",
        "record_pos",
        *values,
        reason.alias("reason"),
        when(reason.isNotNull(), text).alias("record"),
    )


def filter_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted packed orders from the output of :func:`parse_order_files`."""
    return parsed_df.filter(col("reason").isNull()).select(
        "source", *PACKED_ORDER_COLUMNS
    )


def _split_records_with_layout(files: DataFrame) -> DataFrame:
    """Return one row per ``raw`` record, with its file's ``n_fields`` and column ``positions``.

    This is the only per-file step, so a large file's records can be repartitioned right after it.
    A file with a ``file_reason`` produces only its header row, taken from its first chunk.
    """
    matches = regexp_extract_all(
        decode("content", "ISO-8859-1"), lit(RECORD_PATTERN), 0
    )
    header_names = transform(
        _split_fields(get("records", 0)), lambda name: lower(_unquote(name))
    )
    positions = array(
        *(array_position("names", name) - 1 for name in PACKED_ORDER_COLUMNS)
    )

    if "skipped_records" not in files.columns:
        files = files.withColumn("skipped_records", lit(None).cast("bigint"))
    records = with_columns_evaluated_once(files, {"records": matches})
    layouts = with_columns_evaluated_once(records, {"names": header_names}).select(
        col("file_name").alias("source"),
        "records",
        "skipped_records",
        size("names").alias("n_fields"),
        positions.cast("array<int>").alias("positions"),
        _get_header_error(col("names")).alias("file_reason"),
    )
    is_valid_file = col("file_reason").isNull()
    selected_records = when(is_valid_file, col("records")).otherwise(
        array(get("records", 0))
    )
    exploded = layouts.select(
        "*", posexplode(selected_records).alias("record_pos", "raw")
    ).drop("records")
    position = col("record_pos")
    skipped_records = col("skipped_records")
    filtered = exploded.filter(
        (position > 0) | (~is_valid_file & skipped_records.isNull())
    )
    return filtered.withColumn(
        "record_pos", (position + coalesce(skipped_records, lit(0))).cast("int")
    )


def _get_header_error(header_names: Column) -> Column:
    known_names = F.filter(header_names, lambda name: name.isin(*PACKED_ORDER_COLUMNS))
    is_valid_header = sort_array(known_names) == lit(sorted(PACKED_ORDER_COLUMNS))
    return first_match(
        [(header_names.isNull(), EMPTY_FILE), (~is_valid_header, BAD_HEADER)]
    )


def _decode(latin1_text: Column, encoding: str) -> Column:
    """Decode text that was read as Latin-1 (one character per byte) using its actual encoding."""
    if encoding == UTF_8:
        return make_valid_utf8(encode(latin1_text, "ISO-8859-1").cast(TEXT))
    if encoding != WINDOWS_1252:
        raise ValueError(
            f"order files must be {WINDOWS_1252} or {UTF_8}, not {encoding}"
        )
    # Spark does not support Windows-1252, which differs from Latin-1 only in these bytes.
    differing_bytes = bytes(range(0x80, 0xA0))
    translated = translate(
        latin1_text,
        differing_bytes.decode("latin-1"),
        differing_bytes.decode(WINDOWS_1252, errors="replace"),
    )
    return when(latin1_text.rlike(r"[\x80-\x9f]"), translated).otherwise(latin1_text)


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )


def _unquote(field: Column) -> Column:
    inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), inner).otherwise(field)


def _parse_field_value(field: Column) -> Column:
    quoted_tokens = (f'"{token}"' for token in NULL_TOKENS)
    return when(~field.isin(*NULL_TOKENS, *quoted_tokens), _unquote(field))

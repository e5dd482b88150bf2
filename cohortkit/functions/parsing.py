"""Strict number, CSV and JSON parsing. Malformed input returns null and never raises."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Strings that represent a missing value in CSV exports.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

_SHORT_INTEGER = r"^-?\d{1,18}\z"
_INTEGER = r"^ *+[+-]?\d++ *+\z"
_DECIMAL = r"^ *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'

# Match up to and including the next member value that is a JSON number with a fraction or an
# exponent. String literals are skipped, and each match starts where the previous one ended.
_JSON_FRACTION = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=[\s,}])"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_FRACTION = rf'\G((?:{_JSON_STRING}|[^":]++|:(?!\s*+{_JSON_FRACTION}))*+:\s*+)({_JSON_FRACTION})'

# JSON tokens for the regex fast path: strings without escapes, and numbers that cast exactly.
# Preserving the sign of -0 and enforcing the key length limit are left to the JSON parser.
_SPACE = r"[ \t\r\n]*"
_PLAIN_KEY = r'"\w{1,256}"'
_PLAIN_INTEGER = r"(?:0|-?[1-9]\d{0,17})"
_PLAIN_DECIMAL = rf"{_PLAIN_INTEGER}(?:\.\d+)?"
_PLAIN_VALUE = rf'(?:{_PLAIN_DECIMAL}|"[^"\\\x00-\x1f]*"|null|true|false)'

_SENTINEL_FIELD = "_seal"
_CORRUPT_RECORD_COLUMN = "_damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def finite_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding spaces.

    A plain cast would also accept '30d', '0x1p3', 'inf' and 'NaN'.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(value) < math.inf), value)


def whole_number(text: Column) -> Column:
    """Parse an exact integer that fits in a bigint, such as '7', '7.0' or '0.7e1'."""
    digits = _significant_digits(text)
    rounded = text.try_cast("decimal(19, 0)").try_cast("bigint")
    in_range = F.abs(text.try_cast("double")).between(1.0, 1e19)
    return (
        F.when(text.rlike(_SHORT_INTEGER), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL), None)
        .when(digits == "", 0)
        # The value is an integer if rounding preserves all significant digits.
        .when(
            in_range & (digits == _significant_digits(rounded.cast("string"))), rounded
        )
    )


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))


def narrowest_type(text: Column) -> Column:
    """Infer a value's narrowest type: 'bigint', 'double' or 'string'. Null input returns null.

    The type names sort from narrowest to widest, so their maximum is the type of the column.
    """
    return (
        F.when(text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull(), "bigint")
        .when(text.rlike(_DECIMAL), "double")
        .when(text.isNotNull(), "string")
    )


def null_if_missing(field: Column) -> Column:
    """Replace a field with null if it exactly matches one of `MISSING_TOKENS`."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if a quote is unterminated.

    Quoting can only begin at the start of a field, and embedded quotes are escaped by doubling.
    Unlike `from_csv`, this needs no schema and preserves the field count.
    """
    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"^(?:{_FIELD},)++\z"), F.transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.replace(
        F.regexp_extract(field, f"^{_QUOTED}", 1), F.lit('""'), F.lit('"')
    )
    after_closing_quote = F.regexp_replace(field, f"^{_QUOTED}", "")
    return F.when(
        field.startswith('"'), F.concat(inner, after_closing_quote)
    ).otherwise(field)


def json_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse top-level `keys` into a struct of strings; null unless `text` is one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array and followed by a sentinel containing its hash. The sentinel is parsed as
    the second element only if the input was exactly one value. The parser may also continue past
    a malformed value, which only the corrupt record column reveals.

    Numbers with a fraction or an exponent are quoted first to preserve their precision, since the
    parser would otherwise round them to doubles.
    """
    item_schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL_FIELD)]
    )
    schema = (
        StructType()
        .add("items", ArrayType(item_schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    sentinel = F.xxhash64(text).cast("string")
    lossless_json = F.regexp_replace(text, _UP_TO_FRACTION, '$1"$2"')
    wrapped = F.concat(
        F.lit('{"items":['),
        lossless_json,
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        sentinel,
        F.lit('"}]}'),
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() & (
            F.get(parsed["items"], 1)[_SENTINEL_FIELD] == sentinel
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    # Bind the result to a lambda argument so the JSON is parsed once despite three references.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def extract_flat_json_numbers(
    text: Column, integer_keys: Sequence[str], decimal_keys: Sequence[str]
) -> Column:
    """Extract numeric strings for the given keys from a flat JSON object in a single regex pass.

    The result has one element per key, plus a final one for the closing brace. If none is empty,
    `text` is one valid JSON object and each key's last value, quoted or not, can be cast to bigint
    or double. An empty element is inconclusive, and the caller must fall back to `json_object`.
    """
    key_patterns = dict.fromkeys(integer_keys, rf"({_PLAIN_INTEGER})(?:\.0+)?")
    key_patterns |= dict.fromkeys(decimal_keys, f"({_PLAIN_DECIMAL})")
    colon = f"{_SPACE}:{_SPACE}"
    # Each key has two capture groups: the value's optional opening quote, and the number.
    target_member = "|".join(
        rf'"{key}"{colon}("?){number_pattern}\{2 * i + 1}'
        for i, (key, number_pattern) in enumerate(key_patterns.items())
    )
    other_member = (
        f'(?!"(?:{"|".join(key_patterns)})"){_PLAIN_KEY}{colon}{_PLAIN_VALUE}'
    )
    member = rf"{_SPACE}(?:{target_member}|{other_member}){_SPACE}(?:,|(\}}){_SPACE}\z)"
    groups = [2 * i + 2 for i in range(len(key_patterns))] + [2 * len(key_patterns) + 1]
    # The pattern always matches the entire input, so only the captured groups remain.
    pattern = rf"(?s)\A(?:{_SPACE}\{{(?:{member})*+)?.*"
    return F.split(
        F.regexp_replace(text, pattern, ",".join(f"${group}" for group in groups)), ","
    )

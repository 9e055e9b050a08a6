"""Column expressions that validate and parse text lines in the strict CSV delivery format.

Fields are comma-separated and may be enclosed in double quotes. Inside quotes, a comma is literal and a doubled
quote is an escaped quote; a quote anywhere else is malformed. Empty fields are null and nothing is trimmed. Spark's
CSV parser cannot enforce this on its own, since it tolerates stray quotes and accepts numbers such as ``+1`` and
``1d``, so lines are validated with a regex before they are parsed.

Each field is matched with an atomic group, so matching takes linear time and long lines cannot overflow the stack.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text format for each type; \d matches ASCII digits only.
TYPE_PATTERNS = {
    "int": r"-?\d+",
    "double": r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}
# Stricter patterns whose matches are always in range for the type. Nearly all real values match them.
SAFE_TYPE_PATTERNS = {
    "int": r"-?\d{1,9}",
    "double": r"-?\d{1,300}(?:\.\d+)?|NaN",
    "date": r"[1-9]\d{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])",
}
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*)'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Set by Spark's parser when a value is out of range for its type; null in every successfully parsed record.
CORRUPT_RECORD_COLUMN = "_unparsed"
# With the default charToEscapeQuoteEscaping, the parser would drop NUL characters from quoted text.
_PARSER_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def clean_line(line: Column) -> Column:
    """Strip one leading byte-order mark and one trailing carriage return, if present."""
    bom_len = line.startswith(_BYTE_ORDER_MARK).cast("int")
    cr_len = line.endswith("\r").cast("int")
    return F.when(
        bom_len + cr_len > 0,
        line.substr(1 + bom_len, F.length(line) - bom_len - cr_len),
    ).otherwise(line)


def starts_with_field(line: Column, value: str) -> Column:
    """Return whether the first field, quoted or not, equals ``value``."""
    return line.rlike(rf'\A("?)\Q{value}\E\1(?:,|\z)')


def has_field_count(line: Column, n_fields: int) -> Column:
    """Return whether the line consists of exactly ``n_fields`` well-formed fields."""
    return matches_type_patterns(line, ["string"] * n_fields)


def matches_type_patterns(
    line: Column, types: Iterable[str], patterns: Mapping[str, str] = TYPE_PATTERNS
) -> Column:
    """Return whether the line has one well-formed field per type, each empty or matching that type's pattern."""
    field_patterns = [
        (
            f'(?>{patterns[dtype]}|"(?:{patterns[dtype]})?"|)'
            if dtype in patterns
            else _FIELD_PATTERN
        )
        for dtype in types
    ]
    return line.rlike(rf"\A{','.join(field_patterns)}\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def is_valid_for_type(field: Column, dtype: str) -> Column:
    """Return whether the field matches its type's pattern and is a 32-bit int, finite or NaN double, or valid date."""
    value = field.try_cast(dtype)
    in_range = F.abs(value) != float("inf") if dtype == "double" else value.isNotNull()
    return field.rlike(rf"\A(?:{TYPE_PATTERNS[dtype]})\z") & in_range


def parse_record(line: Column, types: Mapping[str, str]) -> Column:
    """Parse the line into an array of one typed struct; the array is null or empty if any field is invalid.

    Expand the result with ``inline``: the optimizer does not push filters through it, so each line is parsed once
    no matter how often its values are referenced.
    """
    # Spark's parser treats an unquoted U+FFFF as the end of the record.
    quoted = F.regexp_replace(
        F.concat(line, F.lit(",")), r'\G(?:"((?:[^"]++|"")*+)"|([^",]*+)),', '"$1$2",'
    )
    csv_text = F.when(
        line.contains(chr(0xFFFF)), F.rtrim(quoted, F.lit(","))
    ).otherwise(line)
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**types, CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    record = F.from_csv(csv_text, schema, _PARSER_OPTIONS)

    def is_in_range(parsed: Column) -> Column:
        doubles = F.array(
            *[parsed[name] for name, dtype in types.items() if dtype == "double"]
        )
        has_infinity = F.arrays_overlap(
            doubles, F.lit([float("inf"), float("-inf")])
        ).eqNullSafe(True)
        return parsed[CORRUPT_RECORD_COLUMN].isNull() & ~has_infinity

    return F.when(
        matches_type_patterns(line, types.values()),
        F.filter(F.array(record), is_in_range),
    )

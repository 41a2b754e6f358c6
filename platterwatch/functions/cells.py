"""SQL expressions for parsing raw text into CSV records, cells and numbers.

These helpers take and return SQL strings rather than Columns. They are used inside lambdas and across
hundreds of columns, where building Columns one call at a time takes longer than running the query.
"""

from string import ascii_lowercase, ascii_uppercase

# The code points with the Unicode property White_Space.
WHITE_SPACE = "".join(
    map(
        chr,
        [
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Possessive quantifiers avoid backtracking, so long cells cannot overflow the stack.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?)++'
_DECIMAL_PATTERN = r"^([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_UNPADDED_CELLS_PATTERN = r"(?U)^\S*+(?:(?<=[^|])\s++(?=[^|])\S++)*+\z"


def split_csv_records(text: str) -> str:
    """Split LF-delimited text into non-empty records. Line breaks inside quotes do not end a record."""
    return f"""
        CASE WHEN contains({text}, '"') THEN regexp_extract_all({text}, r'{_RECORD_PATTERN}', 0)
             ELSE array_remove(split({text}, char(10)), '') END"""


def split_csv_cells(record: str) -> str:
    """Split a record into unquoted cells, or return null if a quote does not enclose a whole cell."""
    return rf"""
        CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
             WHEN {record} RLIKE r'^{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z' THEN transform(
                 regexp_extract_all(concat(',', {record}), r',({_CELL_PATTERN})', 1),
                 cell -> if(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell))
        END"""


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's default ``trim`` strips only U+0020."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def is_not_blank(text: str) -> str:
    """Check that the text is non-empty after stripping. Usually short-circuits on the first character."""
    return f"(({text} >= '!' AND {text} < '~') OR ({text} != '' AND {strip_whitespace(text)} != ''))"


def clean_cell_array(cells: str) -> str:
    """Strip each cell in an array and replace empty cells with null.

    Few records have any padding, and checking the concatenated cells once is much cheaper than stripping each.
    """
    is_unpadded = f"concat_ws('|', {cells}) RLIKE r'{_UNPADDED_CELLS_PATTERN}'"
    stripped = f"if({is_unpadded}, {cells}, transform({cells}, cell -> {strip_whitespace('cell')}))"
    return f"transform({stripped}, cell -> nullif(cell, ''))"


def column_name(text: str) -> str:
    """Normalize a header to a column name by stripping whitespace and lowercasing ASCII letters."""
    return f"translate({strip_whitespace(f"coalesce({text}, '')")}, '{ascii_uppercase}', '{ascii_lowercase}')"


def has_only_digits(cells: str) -> str:
    """Check whether all cells contain only ASCII digits, so that stripping and validation can be skipped."""
    return rf"concat_ws('', {cells}) RLIKE r'^[0-9]*+\z'"


def parse_exact_integer(text: str) -> str:
    """Parse a number such as ``01``, ``1.0`` or ``4e3`` exactly, if it is an integer that fits in 64 bits.

    Returns null otherwise. The decimal point is shifted in the string, as doubles and decimals would lose precision.
    """
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({text}, r'{_DECIMAL_PATTERN}', {group})"
        for group in range(1, 5)
    )
    digits = f"trim(TRAILING '0' FROM concat({integer_part}, {fraction}))"
    trailing_zeros = f"bigint(if({exponent} = '', 0, try_cast({exponent} AS INT))) + length({integer_part}) - length({digits})"
    return rf"""
        try_cast(CASE WHEN {text} RLIKE r'^[0-9]++\z' THEN {text}
                      WHEN {text} IS NULL OR {text} NOT RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
                      WHEN {text} RLIKE r'^[^1-9eE]*+(?:[eE]|\z)' THEN '0'
                      ELSE transform(array({trailing_zeros}), zeros ->
                          if(zeros >= 0 AND zeros <= 18, concat({sign}, {digits}, repeat('0', int(zeros))), NULL))[0]
                 END AS BIGINT)"""


def text_literal(value: str) -> str:
    """Return a string as a SQL literal, hex-encoded to prevent SQL injection."""
    return f"string(X'{value.encode().hex()}')"

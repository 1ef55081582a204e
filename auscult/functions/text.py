"""Parse numbers and category codes from manually entered text.

Each function takes the name of a string column and ignores leading and trailing ASCII whitespace. Non-breaking spaces
are not treated as whitespace.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.functions.names import quoted, text_literal

ASCII_SPACE = " \t\n\x0b\x0c\r"

# A decimal number in ASCII digits. A plain cast is more permissive: it also accepts '3d', '0x1p3', 'NaN' and
# 'Infinity'. Possessive quantifiers prevent backtracking, so long invalid input is rejected in one pass.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Missing-value markers: a question mark or an empty string.
MISSING_PATTERN = r"\??+"

# Every integer below this magnitude is exactly representable as a double.
_LARGEST_CODE = 1e15


def _full_match_sql(name: str, pattern: str) -> str:
    anchored_pattern = rf"\A\s*+{pattern}\s*+\z"
    return f"{quoted(name)} RLIKE {text_literal(anchored_pattern)}"


def trim_cell(name: str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(quoted(name), F.lit(ASCII_SPACE))


def is_missing_text(name: str) -> Column:
    """Return true where the cell is null, empty or '?'."""
    return F.expr(f"{quoted(name)} IS NULL OR {_full_match_sql(name, MISSING_PATTERN)}")


def parse_number(name: str) -> Column:
    """Parse a cell as a finite decimal number, returning null for anything else."""
    number_sql = f"try_cast(IF({_full_match_sql(name, DECIMAL_PATTERN)}, {quoted(name)}, NULL) AS double)"
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN, without parsing the text twice.
    return F.expr(f"nanvl({number_sql} % double('inf'), NULL)")


def normalise_cell(name: str) -> Column:
    """Normalise integer codes ('1.0', '001' and '+1' become '1'), and trim and lowercase anything else."""
    number = parse_number(name)
    is_code = (F.rint(number) == number) & (F.abs(number) < _LARGEST_CODE)
    return F.when(is_code, number.try_cast("bigint").cast("string")).otherwise(
        F.lower(trim_cell(name))
    )


def normalise_category(name: str) -> Column:
    """Apply ``normalise_cell`` to a category, returning null for missing values."""
    return F.when(~is_missing_text(name), normalise_cell(name))

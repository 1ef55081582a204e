"""Quoting and escaping for Spark SQL identifiers and literals."""


def quoted(name: str) -> str:
    """Quote a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return f"double('{float(value)!r}')"


def text_literal(text: str) -> str:
    """Escape text as a SQL string literal that round-trips exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

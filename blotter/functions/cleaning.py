"""Clean and parse feed text into typed values. Invalid input yields null instead of raising an error.

Each function takes and returns a SQL expression string, because the staging view has to store its definition in the
catalog. Wrap the result in ``F.expr`` to use it as a column.
"""

# The seventeen Unicode space separators (category Zs). Tabs and line breaks are not included.
_SPACE_SEPARATORS = r"\u0020\u00A0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A\u202F\u205F\u3000"

# Spark's casts are too lenient for feed data (they accept '2021', '2021-03-09 junk', '1.5d', 'NaN'), so values are
# validated against these patterns before casting.
_TIMESTAMP_PATTERN = r"\A *+(?!0000)\d{4}[-/]\d\d?+[-/]\d\d?+(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?+)?+)?+ *+\z"
_NUMBER_PATTERN = r"\A[-+.0123456789eE ]+\z"
_INTEGER_PATTERN = r"\A[+-]?+\d++\z"


def trimmed_sql(text: str) -> str:
    """Trim leading and trailing space separators from ``text``, returning null if the result is empty."""
    # Fast path: nearly all text is ASCII, where plain trim is equivalent and several times faster.
    is_ascii = f"length({text}) = octet_length({text})"
    return f"nullif(if({is_ascii}, trim({text}), btrim({text}, '{_SPACE_SEPARATORS}')), '')"


def clean_text_sql(text: str) -> str:
    """Trim and lowercase ``text`` to normalize it for comparison. Inner spaces are preserved."""
    return f"lower({trimmed_sql(text)})"


def _match_or_null_sql(text: str, pattern: str) -> str:
    """Return ``text`` if it matches the regex ``pattern``, otherwise null."""
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN {text} END"


def timestamp_sql(text: str) -> str:
    """Parse a year, month and day separated by ``-`` or ``/``, with an optional time of day and no time zone."""
    # Fast path: most values look like 2023-04-09T21:30:00.000. Given that length, suffix and a four-digit year, any
    # value the cast accepts has two digits in all other fields, so the much slower regex can be skipped.
    is_standard_format = (
        f"octet_length({text}) = 23 AND endswith({text}, '.000') "
        f"AND {text} >= '1' AND instr({text}, '-') = 5 AND NOT contains({text}, '/')"
    )
    normalized = f"if({is_standard_format}, {text}, replace({_match_or_null_sql(text, _TIMESTAMP_PATTERN)}, '/', '-'))"
    return f"try_cast({normalized} AS TIMESTAMP_NTZ)"


def number_sql(text: str, zero_is_missing: bool = False) -> str:
    """Parse a finite decimal number. Set ``zero_is_missing`` for feeds that use 0 to mean "unknown"."""
    number = f"try_cast({_match_or_null_sql(text, _NUMBER_PATTERN)} AS DOUBLE)"
    meets_lower_bound = f"abs({number}) {'>' if zero_is_missing else '>='} 0"
    return f"CASE WHEN {meets_lower_bound} AND abs({number}) < double('inf') THEN {number} END"


def integer_sql(text: str) -> str:
    """Parse a 32-bit integer consisting of an optional sign and ASCII digits."""
    return f"try_cast({_match_or_null_sql(text, _INTEGER_PATTERN)} AS INT)"

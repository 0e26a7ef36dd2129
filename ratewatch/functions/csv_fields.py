"""Column expressions for splitting CSV lines into fields.

Spark's CSV reader applies one header to all files in a scan and cannot distinguish an empty extra
field from an absent one. Each source file has its own header, and a single extra field invalidates
the file, so files are read as text and split with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
    zip_with,
)

from ratewatch.functions.columns import ColumnOrName, as_column

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf',(?:"({_QUOTED_CONTENT_PATTERN})"(?=,|\z)|([^,]*+))'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted, untrimmed field values.

    Quoted commas are not delimiters, so in lines containing quotes the delimiters are first
    replaced with newlines, which cannot occur within a line.
    """
    line = as_column(line)
    delimited = regexp_replace(concat(lit(","), line), _FIELD_PATTERN, "\n$1$2")
    unescaped = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(split(line, ","))


def split_record(record: ColumnOrName) -> Column:
    """Split a CSV record that may contain newlines. Slower than :func:`split_fields`."""
    prefixed = concat(lit(","), record)
    pattern = lit(_FIELD_PATTERN)
    return zip_with(
        regexp_extract_all(prefixed, pattern, 1),
        regexp_extract_all(prefixed, pattern, 2),
        lambda quoted, unquoted: concat(replace(quoted, lit('""'), lit('"')), unquoted),
    )


def ends_inside_quotes(line: ColumnOrName) -> Column:
    """Check whether the line's last field has an unclosed quote."""
    return as_column(line).contains('"') & as_column(line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )

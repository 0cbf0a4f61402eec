"""CSV line parsing that tolerates malformed input and any number of fields.

`from_csv` does not report a line's field count, and fails the job on very wide lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_PATTERN = rf"(?s)({_QUOTED_PATTERN}|[^,]*+),"


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes, preserving the quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def field_value(field: Column) -> Column:
    """Strip the enclosing quotes and backslash escapes from a quoted field. Empty values become null."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.regexp_replace(
        field.substr(F.lit(2), F.length(field) - 2), r'\\(["\\])', "$1"
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)

"""Escaping for export file names that Spark would skip, reject or treat as compressed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    substring,
    try_url_decode,
    url_encode,
    when,
)

_PREFIX, _SUFFIX = "escaped-name~", ".csv"
_PLAIN_NAME_PATTERN = rf"^(?!{_PREFIX})[\p{{L}}\p{{N}}][^/:\p{{Cntrl}}]*\.csv\z"


def escape_file_name(name: Column) -> Column:
    """Escape a file name, leaving plain CSV names unchanged."""
    escaped = concat(lit(_PREFIX), url_encode(name), lit(_SUFFIX))
    return when(name.rlike(_PLAIN_NAME_PATTERN), name).otherwise(escaped)


def unescape_file_name(name: Column) -> Column:
    """Restore the original file name; the inverse of :func:`escape_file_name`."""
    encoded = substring(name, len(_PREFIX) + 1, length(name) - len(_PREFIX + _SUFFIX))
    return coalesce(when(name.startswith(_PREFIX), try_url_decode(encoded)), name)

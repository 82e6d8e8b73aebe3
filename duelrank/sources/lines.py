"""Comma-separated rating dumps: ``user_id,movie_id,rating,type,rating_timestamp``, unquoted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duelrank.sources.schemas import RATING_TYPES

# Strict line format. Spark's CSV reader would also accept padding, exponents, NaN, etc.
_ID = "[0-9]{1,18}"
_RATING = r"(?:-?[0-9]++(?:\.[0-9]++)?)?"
_TYPE = "[^,]*+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_LINE = rf"\A{_ID},{_ID},{_RATING},{_TYPE},(?:{_DATE} {_TIME})?\r?\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding an ``accepted`` flag and the five rating columns.

    Empty fields become null, and only a single trailing carriage return is trimmed. Lines that
    are malformed or contain an invalid date are rejected, with all five columns set to null.
    """
    split_expr = (
        f"IF(line RLIKE r'{_LINE}', split(trim(TRAILING '\\r' FROM line), ','), NULL)"
    )
    is_valid_timestamp = (
        "_fields[4] = '' OR try_cast(_fields[4] AS timestamp_ntz) IS NOT NULL"
    )
    column_exprs = (
        f"IF(accepted, CAST(nullif(_fields[{index}], '') AS {data_type}), NULL) AS {name}"
        for index, (name, data_type) in enumerate(RATING_TYPES.items())
    )
    return (
        lines.selectExpr("*", f"{split_expr} AS _fields")
        .selectExpr("*", f"coalesce({is_valid_timestamp}, false) AS accepted")
        .selectExpr("* EXCEPT (_fields)", *column_exprs)
    )

"""Table schemas, plus schema validation and casting for external rating sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from duelrank.errors import SchemaError

RATING_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "type": "string",
    "rating_timestamp": "timestamp_ntz",
}
RATING_COLUMNS = tuple(RATING_TYPES)
RATINGS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RATING_TYPES.items()
)

PAIR_COLUMNS = ["user_id", "movie_id"]
PAIRS_SCHEMA = "user_id bigint, movie_id bigint"

TRIPLE_COLUMNS = ["user_id", "pos_movie_id", "neg_movie_id"]
TRIPLES_SCHEMA = "user_id bigint, pos_movie_id bigint, neg_movie_id bigint"

TABLES = {
    "ratings": RATINGS_SCHEMA,
    "new_ratings": f"{RATINGS_SCHEMA}, received_at timestamp_ntz",
    "rating_lines": "line_id bigint, file_name string, line string",
    "user_factors": "user_id bigint, v array<double>",
    "movie_factors": "movie_id bigint, v array<double>, b double",
    "train_triples": f"triple_id bigint, batch_no int, {TRIPLES_SCHEMA}",
    "test_triples": f"triple_id bigint, {TRIPLES_SCHEMA}",
    "draws": "draw_id bigint, pos_rand double, neg_rand double",
    "saved_factors": "doc_id bigint, saved_at timestamp_ntz, body string",
}

ColumnMapping = Mapping[str, str | None]
"""Maps a rating column to its source column, or to ``None`` if the source lacks it."""


def conform_ratings(
    source_df: DataFrame, column_mapping: ColumnMapping | None = None
) -> DataFrame:
    """Select, rename and cast the five rating columns of ``source_df`` to the ratings schema.

    Columns not in ``column_mapping`` are looked up by their own name. Matching is case-insensitive.

    Raises:
        SchemaError: Listing every column that is missing or has an incompatible type.
    """
    column_mapping = column_mapping or {}
    source_fields = {field.name.lower(): field for field in source_df.schema}
    errors = [
        f"{name} is not a rating column"
        for name in column_mapping
        if name not in RATING_TYPES
    ]
    select_exprs = []
    for name, target_type in RATING_TYPES.items():
        source_name = column_mapping.get(name, name)
        field = source_fields.get(source_name.lower()) if source_name else None
        if source_name is None and name not in PAIR_COLUMNS:
            select_exprs.append(f"CAST(NULL AS {target_type}) AS {name}")
        elif field is None:
            errors.append(f"column {source_name or name} is missing")
        elif not _is_compatible_type(field.dataType, target_type):
            source_type = field.dataType.simpleString()
            errors.append(
                f"column {source_name} is {source_type}, which cannot be used as {target_type}"
            )
        else:
            select_exprs.append(f"{_build_cast_expr(field, target_type)} AS {name}")
    if errors:
        raise SchemaError(f"the source does not hold ratings: {'; '.join(errors)}")
    return source_df.selectExpr(*select_exprs)


def _is_compatible_type(source_type: DataType, target_type: str) -> bool:
    if target_type == "bigint":
        is_integral_decimal = (
            isinstance(source_type, DecimalType) and source_type.scale == 0
        )
        return isinstance(source_type, IntegralType) or is_integral_decimal
    compatible_types = {
        "double": NumericType,
        "string": (StringType, VarcharType, CharType),
        "timestamp_ntz": (TimestampNTZType, TimestampType, DateType),
    }
    return isinstance(source_type, compatible_types[target_type])


def _build_cast_expr(field: StructField, target_type: str) -> str:
    quoted_name = f"`{field.name.replace('`', '``')}`"
    if isinstance(field.dataType, TimestampType):
        # Convert to UTC wall-clock time; a plain cast would use the session time zone.
        return f"timestampadd(MICROSECOND, unix_micros({quoted_name}), TIMESTAMP_NTZ'1970-01-01')"
    return f"CAST({quoted_name} AS {target_type})"

"""Schemas and keys of the input tables, and the schema validation applied when they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DAY_KEY = ("symbol", "date_string")
BUCKET_KEY = (*DAY_KEY, "timed")
TICK_KEY = (*DAY_KEY, "seq")
TICK_ORDER = ("time", "seq")
TICK_TABLES = ("quotes", "order_events", "trades")

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
VECTOR_TYPE = ArrayType(DOUBLE)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_tick_schema(**columns: DataType) -> StructType:
    return build_schema(
        symbol=STRING,
        date_string=STRING,
        time=TimestampType(),
        seq=LONG,
        **columns,
        load_date=DateType(),
    )


SCHEMAS = {
    "quotes": _build_tick_schema(
        bid_price=DOUBLE, bid_size=LONG, ask_price=DOUBLE, ask_size=LONG
    ),
    "order_events": _build_tick_schema(
        venue=STRING, side=STRING, reason=STRING, price=DOUBLE, book_change=LONG
    ),
    "trades": _build_tick_schema(
        trade_size=LONG,
        price=DOUBLE,
        buy_broker=STRING,
        sell_broker=STRING,
        trade_condition=STRING,
    ),
    "dataset_requests": build_schema(
        request_id=LONG,
        symbol=STRING,
        datelenname=STRING,
        timelenname=STRING,
        tsunit=STRING,
        force_overwrite=BooleanType(),
    ),
    "time_slices": build_schema(
        slice_id=LONG, symbol=STRING, date_string=STRING, bound0=STRING, bound1=STRING
    ),
    "latent_points": build_schema(point_id=LONG, z=VECTOR_TYPE),
    "model_weights": build_schema(
        model_name=STRING,
        layer=STRING,
        unit_idx=IntegerType(),
        bias=DOUBLE,
        weights=VECTOR_TYPE,
    ),
}

# Maps each declared type to the source types that can be cast to it without changing their meaning.
_CASTABLE_TYPES = {
    LongType: IntegralType,
    DoubleType: NumericType,
    StringType: DateType,
}


class SchemaError(ValueError):
    """Raised when an input table has a missing column or an incompatible column type."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, expected.elementType
        )
    return actual == expected or isinstance(
        actual, _CASTABLE_TYPES.get(type(expected), ())
    )


def conform(frame: DataFrame, table: str) -> DataFrame:
    """Validate ``frame`` against the schema of ``table``, then select and cast its columns.

    ``seq`` and ``load_date`` are optional for tick feeds. A missing ``seq`` defaults to a row hash,
    which breaks timestamp ties arbitrarily but deterministically. A missing ``load_date`` defaults
    to the tick's own date.
    """
    schema = SCHEMAS[table]
    actual_types = {field.name: field.dataType for field in frame.schema}
    optional_cols = {"seq", "load_date"} if table in TICK_TABLES else set()
    errors = []
    for field in schema:
        if field.name not in actual_types:
            if field.name not in optional_cols:
                errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            type_names = (
                actual_types[field.name].simpleString(),
                field.dataType.simpleString(),
            )
            errors.append(f"{field.name} is {type_names[0]}, not {type_names[1]}")
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))

    missing_cols = optional_cols - actual_types.keys()
    if "seq" in missing_cols:
        hash_cols = [
            name for name in schema.names if name not in {"time", *optional_cols}
        ]
        frame = frame.withColumn(
            "seq", F.xxhash64("time", F.to_json(F.struct(*hash_cols)))
        )
    if "load_date" in missing_cols:
        frame = frame.withColumn("load_date", F.col("date_string"))
    return frame.selectExpr(
        *(
            f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )

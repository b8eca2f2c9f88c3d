"""Schema evolution for batches whose columns differ from those of the target table."""

from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from blotter.functions.literals import column_named


class SchemaPolicy(StrEnum):
    """``ignore`` keeps the table's columns, ``append_new_columns`` adds the batch's new columns,
    ``sync_all_columns`` also drops those missing from the batch, and ``fail`` raises on added or missing columns.
    """

    IGNORE = "ignore"
    APPEND_NEW_COLUMNS = "append_new_columns"
    SYNC_ALL_COLUMNS = "sync_all_columns"
    FAIL = "fail"


class SchemaChangeError(ValueError):
    """Raised when the batch's columns differ from the table's and the policy forbids schema changes."""

    def __init__(self, added: list[str], missing: list[str]):
        super().__init__(
            f"the batch adds the columns {added} and lacks the columns {missing}"
        )
        self.added = added
        self.missing = missing


def get_missing_fields(schema: StructType, other: StructType) -> list[StructField]:
    """Return the fields of ``schema`` that are missing from ``other``, comparing names case-insensitively."""
    other_names = {name.lower() for name in other.names}
    return [field for field in schema if field.name.lower() not in other_names]


def evolve_schema(
    existing: StructType, incoming: StructType, policy: SchemaPolicy | str
) -> StructType:
    """Return the schema the table will have after loading the incoming batch.

    Shared columns keep their existing type. Under ``append_new_columns``, new nested struct fields are added too.
    """
    added = get_missing_fields(incoming, existing)
    missing = get_missing_fields(existing, incoming)
    match SchemaPolicy(policy):
        case SchemaPolicy.APPEND_NEW_COLUMNS:
            return _merge_nested_fields(existing, incoming)
        case SchemaPolicy.SYNC_ALL_COLUMNS:
            return StructType(
                [field for field in existing if field not in missing] + added
            )
        case SchemaPolicy.FAIL if added or missing:
            raise SchemaChangeError(
                [field.name for field in added], [field.name for field in missing]
            )
        case _:
            return existing


def _merge_nested_fields(existing: DataType, incoming: DataType | None) -> DataType:
    match existing, incoming:
        case StructType(), StructType():
            new_types = {field.name.lower(): field.dataType for field in incoming}
            merged = (
                _merge_nested_fields(field.dataType, new_types.get(field.name.lower()))
                for field in existing
            )
            return StructType(
                [
                    *map(StructField, existing.names, merged),
                    *get_missing_fields(incoming, existing),
                ]
            )
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_nested_fields(existing.elementType, incoming.elementType)
            )
        case _:
            return existing


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` with exactly the columns of ``schema``, matched by name at any depth. Missing fields are null."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(_align_fields_by_name(column_named, df.schema, schema))


def _align_fields_by_name(
    get_col: Callable[[str], Column], source: StructType, target: StructType
) -> list[Column]:
    source_fields = {field.name.lower(): field for field in source}

    def resolve_field(field: StructField) -> Column:
        src = source_fields.get(field.name.lower())
        return (
            _cast_column(get_col(src.name), src.dataType, field.dataType)
            if src
            else F.lit(None).cast(field.dataType)
        )

    return [resolve_field(field).alias(field.name) for field in target]


def _cast_column(column: Column, source: DataType, target: DataType) -> Column:
    match source, target:
        case StructType(), StructType():
            return F.when(
                column.isNotNull(),
                F.struct(*_align_fields_by_name(column.getField, source, target)),
            )
        case ArrayType(), ArrayType():
            return F.transform(
                column,
                lambda element: _cast_column(
                    element, source.elementType, target.elementType
                ),
            )
        case StringType(), StructType() | ArrayType():
            # Schema inference falls back to string for a field that is always null or has mixed types.
            return F.from_json(column, target)
        case _:
            return column.cast(target)

"""Split arbitrary JSON into values that match a declared schema and values that do not.

Values are variants, and paths are JSON Pointers such as ``/genres/0/name``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, NumericType, StructType


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``list`` or ``object``; null for a JSON null."""
    prefix = F.left(F.schema_of_variant(value), F.lit(4))
    return (
        F.when(prefix == "STRI", "string")
        .when(prefix.isin("BIGI", "DECI", "DOUB"), "number")
        .when(prefix == "BOOL", "boolean")
        .when(prefix == "ARRA", "list")
        .when(prefix == "OBJE", "object")
    )


def extract_typed_value(value: Column, data_type: DataType) -> Column:
    """Extract a variant as ``data_type``. Mismatched types become null and are never coerced."""
    if isinstance(data_type, StructType):
        fields = (
            extract_typed_value(_object_field(value, f.name), f.dataType).alias(f.name)
            for f in data_type
        )
        return F.when(_object_fields(value).isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            _array_elements(value),
            lambda item: extract_typed_value(item, data_type.elementType),
        )
    type_matches = json_type(value) == (
        "number" if isinstance(data_type, NumericType) else data_type.typeName()
    )
    if isinstance(data_type, IntegralType):
        type_matches &= F.try_variant_get(value, "$", "decimal(38,18)") % 1 == 0
    return F.when(type_matches, F.try_variant_get(value, "$", data_type.simpleString()))


def find_schema_mismatches(value: Column, data_type: DataType, path: Column) -> Column:
    """Return the ``path`` and ``value`` of each undeclared key and each type mismatch."""
    current_node = F.array(_path_value_struct(path, value))
    if isinstance(data_type, StructType):
        undeclared_fields = F.map_filter(
            _object_fields(value), lambda key, _: ~key.isin(data_type.names)
        )
        field_mismatches = (
            find_schema_mismatches(
                _object_field(value, f.name),
                f.dataType,
                _child_path(path, F.lit(f.name)),
            )
            for f in data_type
        )
        mismatches = F.concat(
            _object_path_values(undeclared_fields, path), *field_mismatches
        )
    elif isinstance(data_type, ArrayType):

        def find_element_mismatches(item: Column, index: Column) -> Column:
            return find_schema_mismatches(
                item, data_type.elementType, _child_path(path, index)
            )

        mismatches = F.flatten(
            F.transform(_array_elements(value), find_element_mismatches)
        )
    else:
        mismatches = F.when(
            extract_typed_value(value, data_type).isNotNull(), F.array()
        )
    return F.coalesce(
        mismatches,
        F.filter(current_node, lambda node: json_type(node.value).isNotNull()),
    )


def children(value: Column, path: Column) -> Column:
    """Return the ``path`` and ``value`` of each child of an object or array; null otherwise."""
    elements = F.transform(
        _array_elements(value),
        lambda item, index: _path_value_struct(_child_path(path, index), item),
    )
    return F.coalesce(_object_path_values(_object_fields(value), path), elements)


def numeric_path_patterns(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield a regular expression for the path of each numeric field in ``data_type``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from numeric_path_patterns(field.dataType, f"{prefix}/{field.name}")
    elif isinstance(data_type, ArrayType):
        yield from numeric_path_patterns(data_type.elementType, rf"{prefix}/\d+")
    elif isinstance(data_type, NumericType):
        yield prefix


def _object_fields(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def _object_field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def _array_elements(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _object_path_values(fields: Column, path: Column) -> Column:
    entries = F.map_entries(fields)
    return F.transform(
        entries,
        lambda entry: _path_value_struct(_child_path(path, entry.key), entry.value),
    )


def _path_value_struct(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _child_path(path: Column, segment: Column) -> Column:
    tilde_escaped = F.replace(segment.cast("string"), F.lit("~"), F.lit("~0"))
    return F.concat(path, F.lit("/"), F.replace(tilde_escaped, F.lit("/"), F.lit("~1")))

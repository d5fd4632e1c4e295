"""Table size on disk and in memory. The two can differ by 100x for highly compressible data."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# The decoded size may be up to this multiple of the limit on compressed file size.
MAX_EXPANSION = 8

_SLOT_BYTES = 8
_ROW_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class TableSize:
    """Size statistics of a materialized table."""

    rows: int
    decoded_bytes: int
    file_bytes: int

    def fits(self, max_file_bytes: int) -> bool:
        """Return whether the file size is within the limit and the decoded size within `MAX_EXPANSION` times it."""
        return (
            self.file_bytes <= max_file_bytes
            and self.decoded_bytes <= MAX_EXPANSION * max_file_bytes
        )


def size_metrics(schema: StructType) -> list[Column]:
    """Build aggregate expressions for `rows` and `decoded_bytes`, the estimated size of the rows in a hash table."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + _SLOT_BYTES * len(schema)
    variable_width_exprs = filter(
        None,
        (
            _variable_width_bytes_sql(_quote_identifier(field.name), field.dataType)
            for field in schema
        ),
    )
    row_bytes_sql = " + ".join([f"{fixed_bytes}L", *variable_width_exprs])
    return [
        F.expr("count(*) AS rows"),
        F.expr(f"coalesce(sum({row_bytes_sql}), 0) AS decoded_bytes"),
    ]


def _variable_width_bytes_sql(
    expr: str, data_type: DataType, depth: int = 0
) -> str | None:
    """Build SQL for the bytes a value uses beyond its fixed-width slot. Returns None for fixed-width types."""
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_exprs = (
            _variable_width_bytes_sql(
                f"{expr}.{_quote_identifier(field.name)}", field.dataType, depth
            )
            for field in data_type
        )
        return " + ".join(
            [str(_SLOT_BYTES * (len(data_type) + 1)), *filter(None, field_exprs)]
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _variable_width_bytes_sql(
            f"map_entries({expr})", ArrayType(entry_type), depth
        )
    if isinstance(data_type, ArrayType):
        total_sql = f"{_SLOT_BYTES}L * (array_size({expr}) + 2)"
        if element_sql := _variable_width_bytes_sql(
            f"item{depth}", data_type.elementType, depth + 1
        ):
            total_sql = f"aggregate({expr}, {total_sql}, (sum{depth}, item{depth}) -> sum{depth} + {element_sql})"
        return f"coalesce({total_sql}, 0)"
    return None


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

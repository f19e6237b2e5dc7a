"""Small DataFrames of literal rows, built in the JVM to avoid starting Python workers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def constant_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema).fields
    structs = [
        struct(
            *(
                lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, fields)
            )
        )
        for row in rows or [(None,) * len(fields)]
    ]
    df = spark.range(1, numPartitions=1).select(inline(array(*structs)))
    return df if rows else df.limit(0)


def add_label_placeholders(
    df: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Append one row per label, with all other columns null, so grouping by `label_col` includes empty labels."""
    placeholders = constant_rows(
        df.sparkSession, [(label,) for label in labels], f"{label_col} string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def unpivot_expressions(
    exprs: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator expression that unpivots named expressions into (`label_col`, `value_col`) rows."""
    structs = [
        struct(lit(name).alias(label_col), expr.alias(value_col))
        for name, expr in exprs.items()
    ]
    return inline(array(*structs))

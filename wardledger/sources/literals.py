"""Small DataFrames built from in-memory values, such as the results of a run."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema. Using Arrow avoids Python workers and gives it a known size."""
    schema = StructType.fromDDL(schema_ddl)
    rows = list(rows)
    values = {
        name: [row[position] for row in rows]
        for position, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values), schema)

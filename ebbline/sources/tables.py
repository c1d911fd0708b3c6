"""Raw input tables, stored as one Parquet file or folder per table in a data folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.sources.files import join_path
from ebbline.sources.schemas import conform_columns


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table in a data folder."""
    return join_path(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table and validate it against its declared schema."""
    return conform_columns(spark.read.parquet(table_path(data_dir, table)), table)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so the query planner knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

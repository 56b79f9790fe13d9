"""Reading the stored tables that the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from darkq.schema import QUESTION_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table (a file or a folder of part files)."""
    return spark.read.parquet(table_path(base_dir, name))


# A table that is replaced in one step: two copies, and the file that names the current one.
COPIES, CURRENT = ("copy=0", "copy=1"), "_current"


def table_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the Parquet files of the table at ``path`` now.

    That is the current copy if the table is of the kind that is replaced in one
    step, else ``path`` itself.  Other tools can read the files there.
    """
    jvm = spark.sparkContext._jvm
    named = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{CURRENT}")
    fs = named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(named):
        return path
    stream = fs.open(named)
    try:
        name = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return f"{path.rstrip('/')}/{name}"


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``, whether or not it is replaced in one step."""
    return spark.read.parquet(table_folder(spark, path))


def read_question_table(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read existing question tables exactly as stored.

    Accepts a file, a folder or a glob, or a list of them.  Files may differ
    in their optional columns: Parquet schema merging unions them, a column a
    file lacks comes back NULL, extra columns are dropped, and the result
    always has the five question columns in their fixed order.  A present
    column whose type cannot be read as the fixed type fails the read.
    Nothing is trimmed, relabelled or repaired.
    """
    paths = [table_folder(spark, path)] if isinstance(path, str) else list(path)
    raw = spark.read.option("mergeSchema", "true").parquet(*paths)
    present = {f.name: f.dataType for f in raw.schema.fields}
    columns = []
    for field in QUESTION_SCHEMA.fields:
        if field.name not in present:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        have = present[field.name]
        if have != field.dataType and not _widens(have, field.dataType):
            raise TypeError(
                f"column {field.name} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*columns)


def _widens(have: T.DataType, want: T.DataType) -> bool:
    """Lossless integer/float widenings accepted for foreign tables."""
    ints = (T.ByteType, T.ShortType, T.IntegerType)
    if isinstance(want, T.IntegerType):
        return isinstance(have, ints)
    if isinstance(want, T.DoubleType):
        return isinstance(have, (T.FloatType, *ints))
    return False

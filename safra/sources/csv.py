"""Headed CSV files of the star tables, in the dialect the warehouse load reads.

NULL is an empty field, booleans are written ``True`` and ``False``,
decimals in plain notation with a point, and a field with a comma or a
quote is quoted with the quote doubled. Spark writes each table as a folder
of part files, each with its own header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safra import schemas

WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
                 "emptyValue": '""', "quoteAll": "false", "encoding": "UTF-8",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# NULL is a field without quotes, and empty text has them; the reader keeps them apart only if
# NULL has a value of its own. A name may hold a line break, so a file is read as a whole; tables have many files.
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true",
                "nullValue": "\u0000", "emptyValue": "",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _as_text(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False")).alias(field.name)
    if isinstance(field.dataType, T.DoubleType):
        # Plain notation: a double cast to text may use an exponent.
        return F.when(c.isNotNull(), c.cast("decimal(38,10)").cast("string")) \
            .alias(field.name)
    return c.cast("string").alias(field.name)


def to_csv_text(df: DataFrame) -> DataFrame:
    """Every column as the text the CSV file holds."""
    return df.select(*[_as_text(f) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Replace `path` with `df` as headed CSV part files."""
    to_csv_text(df).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV by position from its second line with every field as text.

    A line with the wrong number of fields fails the read.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**READ_OPTIONS).option("mode", "FAILFAST") \
        .option("enforceSchema", "true").csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and column types inferred from the data (a full pass)."""
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)


def typed_from_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert text columns back to `schema`; booleans are 'True' and 'False', empty text stays text."""
    cols = []
    for f in schema.fields:
        v = F.col(f.name) if isinstance(f.dataType, T.StringType) else F.nullif(F.col(f.name), F.lit(""))
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(v == "True", True).when(v == "False", False).cast("boolean")
                        .alias(f.name))
        else:
            cols.append(v.cast(f.dataType).alias(f.name))
    return df.select(*cols)


FACT_COLUMNS = [f.name for f in schemas.FATO_PRODUCAO.fields]

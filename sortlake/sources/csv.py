"""Header CSV, the interchange format of the warehouse's consumers.

Writing quotes every text that needs it (commas, quotes, newlines), keeps
leading and trailing spaces and writes null as an empty field. Reading
takes a declared schema, multi-line records and doubled quotes, and then
treats the usual spreadsheet spellings of "missing" as null, the way
pandas-based consumers read these files. Without a schema, the types follow
from all values of each column. A multi-line CSV file cannot be
split between tasks, which is why the lake itself stores Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_WHOLE = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Whole-field texts that read back as null (the pandas default set).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path``; null becomes an empty field."""
    (df.write.mode("overwrite").options(**_OPTIONS)
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType, na_values=NA_TOKENS) -> DataFrame:
    """Read header CSV with a declared schema; ``na_values`` texts become null."""
    df = (spark.read.options(**_OPTIONS).option("enforceSchema", "false")
          .option("nullValue", "").option("emptyValue", "").option("mode", "FAILFAST")
          .schema(schema).csv(path))
    na = list(na_values)
    fixes = {f.name: F.when(~F.col(f"`{f.name}`").isin(na), F.col(f"`{f.name}`"))
             for f in schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns(fixes) if fixes else df


def inferred_types(text: DataFrame) -> dict[str, str]:
    """The narrowest type that holds every value of each text column, found in one pass.

    ``bigint`` if all are whole numbers of 64 bits, else ``double`` if all are
    numbers, else ``string``, as for a column without values.
    """
    value = lambda c: F.col(f"`{c}`")
    whole = lambda c: F.when(value(c).isNotNull(), value(c).rlike(_WHOLE) & value(c).try_cast("bigint").isNotNull())
    found = text.agg(*(F.struct(F.bool_and(whole(c)).alias("whole"), F.bool_and(value(c).rlike(_NUMBER)).alias("number")).alias(f"c{i}")
                       for i, c in enumerate(text.columns))).collect()[0]
    return {c: "bigint" if found[i].whole else "double" if found[i].number else "string" for i, c in enumerate(text.columns)}


def read_csv_inferred(spark: SparkSession, path: str, na_values=NA_TOKENS) -> DataFrame:
    """Read header CSV with names from its header and types from all its values; ``na_values`` become null."""
    names = spark.read.options(**_OPTIONS).csv(path).columns
    text = read_csv(spark, path, StructType([StructField(n, StringType()) for n in names]), na_values)
    types = inferred_types(text)
    return text.select(*(F.col(f"`{c}`").cast(types[c]).alias(c) for c in names))

"""Result tables as CSV files that come back unchanged.

Every value is written as text that Spark casts back to the declared type without
loss, such as times to the microsecond and doubles to the last digit.  Within text,
backslashes, line breaks and NUL characters are written as ``\\\\``, ``\\n``, ``\\r``
and ``\\0``, and a missing value as ``\\N``, which no text can be taken for.  So a row
is always one line, and files of any size can be read in parts by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MISSING = r"\N"
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": _MISSING,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _name(column: str) -> Column:
    return F.col(f"`{column.replace('`', '``')}`")


def _encoded(column: T.StructField) -> Column:
    if isinstance(column.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType, T.VariantType)):
        raise TypeError(f"column {column.name} is {column.dataType.simpleString()}, which CSV can't hold")
    text = _name(column.name).cast("string")
    if isinstance(column.dataType, T.StringType):
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for character, escape in _ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    return text.alias(column.name)


def _decoded(column: T.StructField) -> Column:
    text = _name(column.name)
    if isinstance(column.dataType, T.StringType):

        def plain(part: Column) -> Column:
            for character, escape in _ESCAPES.items():
                part = F.replace(part, F.lit(escape), F.lit(character))
            return part

        # Between doubled backslashes every backslash begins an escape.
        text = F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")
    return text.cast(column.dataType).alias(column.name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line, replacing those at ``path``."""
    df.select(*map(_encoded, df.schema.fields)).write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that ``write_csv`` wrote to ``path``, with the declared column types."""
    raw = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return spark.read.schema(raw).options(**_OPTIONS, mode="FAILFAST").csv(path).select(*map(_decoded, schema.fields))


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as CSV under ``out_dir`` and hold what is read back against it.

    Per table: rows and columns read back, and the rows without an equal one among
    them, repeated rows matched one to one.  The tables are read twice and should be
    stored or cheap.
    """
    report = None
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path)
        found = read_csv(spark, path, df.schema)
        changed = df.exceptAll(found).agg(F.count("*")).scalar()
        row = found.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(len(found.columns)).alias("n_cols"), changed.alias("changed_rows")
        )
        report = row if report is None else report.unionByName(row)
    return report

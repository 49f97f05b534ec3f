"""Per-symbol CSV export that reads back to the same values.

Text is quoted RFC 4180 style (quotes doubled), leading and trailing spaces are kept, NULL is
written as an empty field and empty text as ``""``, and timestamps carry microseconds, so a
read with the same schema (``read_symbol_csv``) returns exactly the exported rows, including
commas, quotes, tabs, newlines and non-ASCII text. Spark's CSV reader would turn a quoted empty
field into NULL, so the reader maps it to a private marker first and then back to empty text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def export_by_symbol(df: DataFrame, path: str, key: str = "symbol", files_per_key: int = 1) -> DataFrame:
    """Write one CSV folder per symbol (``{path}/{key}=<symbol>/``) and return rows per symbol.

    Rows are shuffled by symbol (and a hash of the row across ``files_per_key`` files, so a hot
    symbol can be split over several writers); every file starts with one header line. The
    symbol column is kept inside the files too, so each output holds all of the input columns.
    """
    part = F.col(f"_{key}")
    out = df.withColumn(f"_{key}", F.col(key))
    if files_per_key > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_key))
        out = out.repartition(part, salt)
    else:
        out = out.repartition(part)
    writer = out.write.mode("errorifexists").partitionBy(f"_{key}")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


EMPTY_MARKER = "\u0001<empty>\u0001"


def read_symbol_csv(spark: SparkSession, path: str, schema: T.StructType, files: str = "*",
                    extra: Sequence[Column] = ()) -> DataFrame:
    """Read exported CSV back with ``schema`` (the export's columns, in order).

    ``files`` picks files by name; ``extra`` are further columns, such as parts of the file's metadata.
    """
    reader = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST")
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.option("emptyValue", EMPTY_MARKER).option("pathGlobFilter", files).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == EMPTY_MARKER, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols, *extra)

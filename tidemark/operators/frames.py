"""Small table-shaping operators used when loading landed or exported tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_columns(df: DataFrame, mapping: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Rename columns by ``mapping`` (old -> new) and keep ``keep`` in that order (default: all)."""
    df = df.withColumnsRenamed(mapping) if mapping else df
    return df.select(*keep) if keep else df


def coerce_types(df: DataFrame, date_cols: list[str] = (), text_cols: list[str] = ("symbol",),
                 date_format: str | None = None) -> DataFrame:
    """Parse date columns; make every other column a double, bad values becoming NULL (and NaN NULL).

    Text columns named in ``text_cols`` are left as they are.
    """
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in date_cols:
            if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
                cols.append(c)
            else:
                fmt = F.lit(date_format) if date_format else None
                ts = F.try_to_timestamp(c.cast("string"), fmt) if fmt is not None else F.try_to_timestamp(c.cast("string"))
                cols.append(ts.alias(f.name))
        elif f.name in text_cols:
            cols.append(c)
        else:
            d = c.try_cast("double")
            cols.append(F.when(~F.isnan(d), d).alias(f.name))
    return df.select(*cols)


def fill_defaults(df: DataFrame, cols: list[str], value=0) -> DataFrame:
    """Fill missing values in the named columns only."""
    return df.fillna(value, subset=list(cols))


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``cols``."""
    return df.dropna(subset=list(cols))


def assemble_features(df: DataFrame, cols: list[str], label: str = "target", out: str = "features") -> DataFrame:
    """One array column of the feature values (as doubles) next to an integer label."""
    return df.select(*[c for c in df.columns if c not in cols and c != label],
                     F.array(*[F.col(c).cast("double") for c in cols]).alias(out),
                     F.col(label).cast("int").alias(label))


def preview(df: DataFrame, order: list[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)

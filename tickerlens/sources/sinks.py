"""Writing results: tab-separated reports, text lines and single-file outputs.

Reports are rendered to one text column with built-in expressions and written with
``DataFrame.write.text``, so the exact bytes of a line do not depend on a CSV writer's quoting
rules. Writes replace the target folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions import plain_number

# Text written for a missing value in tab-separated reports.
NULL_TEXT = "\\N"


def render_value(field: T.StructField) -> Column:
    """A column rendered as report text: doubles as their shortest plain decimal, integers and
    text as they are, arrays joined by commas, nulls as ``\\N``."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        text = plain_number(c)
    elif isinstance(field.dataType, T.ArrayType):
        text = F.array_join(c.cast("array<string>"), ",")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def tsv_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: the row's values joined by tabs, in column order."""
    return df.select(F.concat_ws("\t", *[render_value(f) for f in df.schema.fields]).alias("line"))


def write_lines(lines: DataFrame, path: str, column: str = "line", single_file: bool = False) -> None:
    """Write one text line per row into ``path``, replacing it.

    With ``single_file`` the rows go into one part file in their current order; use it only for
    results whose size is bounded (one row per ticker or per group), since one task writes the
    file. The lines themselves are still computed by many tasks.
    """
    out = lines.select(F.col(column).alias("value"))
    if single_file:
        place = F.monotonically_increasing_id().alias("place")
        out = out.select("value", place).repartition(1).sortWithinPartitions("place").select("value")
    out.write.mode("overwrite").text(path)


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as tab-separated text without a header, replacing ``path``."""
    write_lines(tsv_lines(df), path, single_file=single_file)

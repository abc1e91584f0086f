"""Line sources and schema-driven parsing of delimited lines.

Lines are read from files (one row per line) as a table or as a replayable
stream of files; a socket feed is replaced by a folder that producers append
files to, which any number of executors can read in parallel and a restarted
query can replay from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.functions.text import split_fields, strict_long


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the text files at ``path``."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files added to ``folder``, as a stream."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return strict_long(text).try_cast(dtype)
    return text.try_cast(dtype)


def parse_delimited(lines: DataFrame, schema: T.StructType, line: str = "value", delimiter: str = ",",
                    on_error: str = "route") -> DataFrame:
    """Fields of each line by position, typed by ``schema``; no quoting, extra fields ignored.

    Integers must be plain base-10 text (no spaces).  A line with too few fields
    or a field that does not convert is an error: ``on_error="route"`` keeps it
    with ``error`` set to the first failing field (or ``too_few_fields``);
    ``on_error="fail"`` raises when the job meets it.
    """
    parts = split_fields(line, delimiter)
    error = F.when(F.size(parts) < F.lit(len(schema.fields)), F.lit("too_few_fields"))
    fields = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        value = _typed(raw, f.dataType)
        error = error.when(raw.isNotNull() & value.isNull(), F.lit(f"bad_{f.name}"))
        fields.append(value.alias(f.name))
    out = lines.select("*", *fields, error.alias("error"))
    if on_error == "fail":
        # a filter is never pruned away, so every line is checked even if no field is selected
        ok = F.when(F.col("error").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unparsable line: "), F.col(line))).cast("boolean"))
        out = out.filter(ok)
    return out

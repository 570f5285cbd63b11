"""Reading delivered files: named columns, missing-value tokens, numeric typing, seeds."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.session import data_files, file_size, first_line

# How CSV files are read: quotes doubled, line breaks allowed inside them, damaged rows refused. An empty
# field stands for a text that no file holds, and so becomes NULL; an empty text in quotes stays a text.
CSV_READ = {"header": True, "escape": '"', "nullValue": "\0NULL\0", "emptyValue": "", "multiLine": True, "mode": "FAILFAST", "enforceSchema": True}

# A CSV file above this size is searched for line breaks inside fields; without any, many tasks read it.
LARGE_FILE_BYTES = 64 * 1024 * 1024

# Texts that a CSV reader treats as a missing value (pandas' default NA list), in sorted order.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A number as a delivered numeric field writes it: sign, digits, optional fraction, exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$|^[+-]?\.[0-9]+([eE][+-]?[0-9]+)?$"


def null_tokens(c: Column, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """NULL when ``c`` is NULL or exactly one of ``tokens``, else ``c`` unchanged."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def is_token(c: Column, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """True when ``c`` is NULL or one of the missing-value tokens."""
    return c.isNull() | c.isin(list(tokens))


def to_number(c: Column, kind: str) -> Column:
    """Type numeric text: ``int`` truncates toward zero ('0098' -> 98, '1.0' -> 1), ``double`` keeps it.

    Text that is not written as a number fails the job, as a typed load must. A cast alone would
    take '5d', ' 5 ' and 'Infinity'.
    """
    refused = F.raise_error(F.concat(F.lit("not a number: "), c)).cast("double")
    value = F.when(~c.rlike(NUMBER_PATTERN), refused).otherwise(c.cast("double"))
    if kind == "int":
        return value.cast("int")
    if kind == "bigint":
        return value.cast("bigint")
    return value


def typed_number(c: Column, kind: str, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """Type numeric text as :func:`to_number` does, with missing-value ``tokens`` as NULL.

    Nearly all fields are empty or plain whole numbers such as 0 or -12. These need no pattern and no search among the
    tokens, which take most of the time of a load. Only text that looks like one is tried, as a failed try is slow.
    """
    slow = to_number(null_tokens(c, tokens), kind)
    if any(t.removeprefix("-").isdigit() for t in tokens):
        return slow
    whole = F.when((c >= "-") & (c < ":") & ~c.contains("."), c.try_cast("int"))
    return F.when(c.isNull(), None).when(whole.cast("string") == c, whole.cast(kind)).otherwise(slow)


def normalize_raw(df: DataFrame, types: Mapping[str, str], tokens: Sequence[str] = NA_TOKENS,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Null missing-value tokens in every column and type the numeric ones.

    ``types`` maps each kept column to ``string``, ``int`` or ``double``; the output keeps that
    order, followed by the ``keep`` columns unchanged. One projection, no shuffle.
    """
    cols = []
    for name, kind in types.items():
        c = F.col(f"`{name}`")
        cols.append((null_tokens(c, tokens) if kind == "string" else typed_number(c, kind, tokens)).alias(name))
    return df.select(*cols, *[F.col(f"`{k}`") for k in keep])


def _one_row_a_line(spark: SparkSession, file: str) -> bool:
    """Whether each line of a CSV file is a row. A row that goes on in the next line leaves a quote open, and
    so has an odd number of them. Lines of blanks may be rows, but a reader by lines would skip them."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return spark.read.text(file).agg(F.count_if((quotes % 2 == 1) | line.rlike(r"^[\x00-\x20]+$"))).first()[0] == 0


def read_csv_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the named columns of headered UTF-8 CSV files as text; ``path`` is a file or a folder of files.

    Each file's columns are found by its own header, so their order may differ. Fields keep every
    character: doubled quotes stand for one, and a line break inside quotes starts no new row. An empty
    field is NULL unless it has quotes. A file without a named column is an error. Large files are split over many
    tasks, except those in which a field holds a line break: one task reads such a file.
    """
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for file in data_files(spark, path):  # one short read each, as for listing them
        header = next(csv.reader([first_line(spark, file).removeprefix("\ufeff")]), [])
        by_lines = file_size(spark, file) > LARGE_FILE_BYTES and _one_row_a_line(spark, file)
        layouts.setdefault((tuple(header), by_lines), []).append(file)
    if not layouts:
        raise FileNotFoundError(f"no CSV file in {path}")
    parts = []
    for (header, by_lines), files in layouts.items():
        # Names are matched here, so a header may repeat names that nobody asks for.
        schema = StructType([StructField(f"_{n}", StringType()) for n in range(len(header))])
        missing = [c for c in columns if c not in header]
        if missing:
            raise ValueError(f"missing columns in {files[0]}: {missing}")
        rows = spark.read.options(**{**CSV_READ, "multiLine": not by_lines}).schema(schema).csv(files)
        parts.append(rows.select(*[F.col(f"_{header.index(c)}").alias(c) for c in columns]))
    return reduce(DataFrame.unionByName, parts)


def select_named(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by name, failing with a clear message when one is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def read_table_columns(spark: SparkSession, path: str, columns: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Read named columns of a delivered table (Parquet by default; ``csv`` reads text)."""
    if fmt == "csv":
        return read_csv_columns(spark, path, columns)
    return select_named(spark.read.format(fmt).load(path), columns)


def load_seed(spark: SparkSession, path: str, columns: Sequence[str], fmt: str = "csv") -> DataFrame:
    """Load a lookup table as text; an empty field becomes NULL and no other token does."""
    if fmt == "csv":
        df = read_csv_columns(spark, path, columns)
    else:
        df = read_table_columns(spark, path, columns, fmt)
    return df.select(*[F.when(F.col(f"`{c}`") == "", None).otherwise(F.col(f"`{c}`")).alias(c) for c in columns])

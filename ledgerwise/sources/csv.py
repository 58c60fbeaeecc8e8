"""Delimited files: typed reads, schema inference and writes.

Typed reads take every field as text and convert it with explicit rules, so a
non-empty value that does not parse raises an error instead of silently
becoming NULL, whatever the session's parser settings are.  Empty fields are
NULL; text is kept byte for byte (no trimming, no case folding).

Single-byte code pages other than Latin-1 (such as cp1252, whose € £ ‰ …
live in bytes 0x80-0x9F) are read as ISO-8859-1, which maps every byte to one
character, and then translated character by character to the code page's
letters with a built-in ``translate``; no session flag is needed.
"""

from __future__ import annotations

import codecs
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.dates import parse_day_first

LATIN1 = "ISO-8859-1"
# Fields that stand for a missing value in files without a declared schema.
MISSING_MARKS = ("", "NA", "N/A", "NULL", "NaN")

# Encodings Spark's CSV reader decodes natively.
_NATIVE = {"utf-8", "utf8", "us-ascii", "ascii", "iso-8859-1", "latin-1", "latin1", "utf-16", "utf-16le", "utf-16be", "utf-32"}


def single_byte_translation(encoding: str) -> tuple[str, str]:
    """(Latin-1 characters, code-page characters) for every byte where the two
    decodings differ; bytes the code page leaves undefined are kept as they are."""
    src, dst, defined = [], [], 0
    for b in range(0x80, 0x100):
        try:
            ch = bytes([b]).decode(encoding)
        except UnicodeDecodeError:
            continue
        defined += 1
        if ch != chr(b):
            src.append(chr(b))
            dst.append(ch)
    if defined < 64:
        raise ValueError(f"{encoding} is neither native to Spark nor a single-byte code page")
    return "".join(src), "".join(dst)


def _is_native(encoding: str) -> bool:
    return codecs.lookup(encoding).name in {codecs.lookup(e).name for e in _NATIVE}


def _csv_options(sep: str, encoding: str, multi_line: bool) -> dict:
    return {
        "header": "true",
        "sep": sep,
        "encoding": encoding,
        "quote": '"',
        "escape": '"',
        "multiLine": str(multi_line).lower(),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }


def read_csv_text(
    spark: SparkSession, path: str, sep: str = ",", encoding: str = "utf-8", multi_line: bool = False
) -> DataFrame:
    """A headed delimited file with every column as text, decoded correctly."""
    native = _is_native(encoding)
    options = _csv_options(sep, encoding if native else LATIN1, multi_line)
    df = spark.read.options(**options).option("inferSchema", "false").csv(path)
    if native:
        return df
    src, dst = single_byte_translation(encoding)
    names = [n.translate(str.maketrans(src, dst)) for n in df.columns]
    return df.select([F.translate(F.col(f"`{c}`"), src, dst).alias(n) for c, n in zip(df.columns, names)])


def read_csv_inferred(
    spark: SparkSession, path: str, sep: str = ",", encoding: str = "utf-8", multi_line: bool = False
) -> DataFrame:
    """A headed delimited file with column types guessed from the values."""
    return with_inferred_types(read_csv_text(spark, path, sep, encoding, multi_line))


def _strict(text: Column, parsed: Column, name: str, dtype: T.DataType) -> Column:
    t = F.trim(text)
    bad = F.raise_error(F.concat(F.lit(f"unparsable {name}: '"), text, F.lit("'"))).cast(dtype)
    return F.when(t.isNull() | (t == F.lit("")), F.lit(None).cast(dtype)).when(parsed.isNull(), bad).otherwise(parsed)


def typed_column(text: Column, field: T.StructField, day_first: bool = True) -> Column:
    """Convert one text column to the field's type; unparsable non-empty text raises."""
    dtype, name = field.dataType, field.name
    t = F.trim(text)
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        if day_first:
            return parse_day_first(text, name)
        return _strict(text, F.try_to_date(t, "yyyy-MM-dd"), name, dtype)
    if isinstance(dtype, T.TimestampType):
        return _strict(text, F.try_to_timestamp(t), name, dtype)
    return _strict(text, t.try_cast(dtype), name, dtype)


def apply_schema(text: DataFrame, schema: T.StructType, day_first: bool = True) -> DataFrame:
    """Declared columns, matched to the header case-insensitively, converted."""
    by_name = {c.lower(): c for c in text.columns}
    cols = []
    for f in schema.fields:
        source = by_name.get(f.name.lower())
        if source is None:
            raise ValueError(f"column {f.name!r} missing from the file header {text.columns}")
        cols.append(typed_column(F.col(f"`{source}`"), f, day_first).alias(f.name))
    return text.select(cols)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    encoding: str = "utf-8",
    day_first: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """A headed delimited file converted to ``schema`` with strict parsing."""
    return apply_schema(read_csv_text(spark, path, sep, encoding, multi_line), schema, day_first)


def csv_ready(df: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Columns as the text a CSV file carries: decimals in plain notation,
    dates in ``date_format``, timestamps in ISO form."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, date_format)
        elif isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(cols)


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    encoding: str = "utf-8",
    date_format: str = "yyyy-MM-dd",
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write a headed delimited file set at ``path``.

    NULL is an empty field and an empty text is ``""``; fields are quoted
    only where they hold the delimiter, a quote or a line break, and quotes
    are doubled.  ``single_file`` writes one part file, for outputs of a
    known small size.  A single-byte code page that Spark does not encode
    natively is written through ISO-8859-1 after mapping its letters back to
    their byte values, the inverse of ``read_csv_text``.
    """
    out = csv_ready(df, date_format)
    if not _is_native(encoding):
        src, dst = single_byte_translation(encoding)
        names = [n.translate(str.maketrans(dst, src)) for n in out.columns]
        out = out.select([F.translate(F.col(f"`{c}`"), dst, src).alias(n) for c, n in zip(out.columns, names)])
        encoding = LATIN1
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode(mode)
        .option("header", "true")
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_csv_file(df: DataFrame, path: str, sep: str = ",", encoding: str = "utf-8", date_format: str = "yyyy-MM-dd") -> None:
    """Write a small table as one headed file at ``path``, in place of an earlier one.

    The file is written to a folder of its own beside ``path`` and moved there
    when it is complete, so readers see the old file or the new one.
    """
    spark = df.sparkSession
    staged = f"{path}.{uuid.uuid4().hex}"
    write_csv(df, staged, sep, encoding, date_format, single_file=True)
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(staged)
    files = hadoop.FileContext.getFileContext(folder.toUri(), spark._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    part = files.util().globStatus(hadoop.Path(f"{staged}/part-*"))[0].getPath()
    files.rename(part, hadoop.Path(path), overwrite)
    files.delete(folder, True)


def with_inferred_types(text: DataFrame, missing: tuple[str, ...] = MISSING_MARKS) -> DataFrame:
    """Text columns typed by their values: whole numbers as bigint, other numbers or
    nothing but missing values as double, anything else as text.  A field that
    consists of a ``missing`` mark is NULL."""
    columns = [F.col(f"`{c}`") for c in text.columns]
    marked = text.select([F.when(~c.isin(*missing), c).alias(n) for c, n in zip(columns, text.columns)])
    misfits = []
    for i, c in enumerate(columns):
        whole = c.rlike(r"^[+-]?[0-9]+$") & c.try_cast("bigint").isNotNull()
        number = c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
        misfits += [F.count_if(~whole).alias(f"whole{i}"), F.count_if(~number).alias(f"number{i}"), F.count(c).alias(f"n{i}")]
    found = marked.agg(*misfits).first()
    typed = []
    for i, (c, name) in enumerate(zip(columns, text.columns)):
        if found[f"number{i}"]:
            typed.append(c)
        else:
            typed.append(c.cast("double" if found[f"whole{i}"] or not found[f"n{i}"] else "bigint").alias(name))
    return marked.select(typed)

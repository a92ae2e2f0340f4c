"""Headerless delimited text, read by Spark's CSV reader.

The registry's text files have no header and are read without a schema, so
every field is a nullable string named by position (``_c0``, ``_c1``, ...)
and the first record fixes the width: shorter records are padded with NULL,
longer ones lose their surplus.  Two dialects matter:

* ``DEFAULT_DIALECT`` is Spark's default reading: UTF-8 (invalid bytes become
  U+FFFD), backslash as the escape character, doubled quotes kept verbatim.
  It is how the registry load has always read its files.
* ``LATIN1_DIALECT`` is the corrected reading of these files: ISO-8859-1
  bytes, and a doubled quote inside a quoted field stands for one quote.

Lines are independent records (no multi-line fields), so large files split
across many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_DIALECT = {"sep": ";"}
LATIN1_DIALECT = {"sep": ";", "encoding": "ISO-8859-1", "escape": '"'}


def read_delimited(spark: SparkSession, paths: str | Sequence[str],
                   dialect: dict | None = None, width: int | None = None) -> DataFrame:
    """All-string positional records from one or more files or globs.

    Without ``width`` the first record decides how many fields there are.
    """
    options = dict(DEFAULT_DIALECT if dialect is None else dialect)
    options.setdefault("inferSchema", "false")
    reader = spark.read.options(**options)
    if width is not None:
        reader = reader.schema(positional_schema(width))
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark reads exactly the file named ``path``.

    Spark's readers expand ``* ? [ ] { }`` in paths; an archive member named
    ``a[1].EMPRECSV`` would otherwise select ``a1.EMPRECSV`` instead.
    """
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def positional_schema(width: int) -> str:
    return ", ".join(f"_c{i} string" for i in range(width))


def read_raw_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of the files with its exact bytes, for reading under several dialects.

    Columns: ``raw`` (the line's bytes, line end removed), ``line`` (the same
    bytes as ISO-8859-1 text: one character per byte, nothing lost) and
    ``file_path``.  Lines holding only blanks are dropped, as the CSV reader
    drops them.  Spark's text reader keeps the bytes it reads unchanged, so
    nothing is decoded until :func:`parse_line` applies a dialect.
    """
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    raw = F.col("value").cast("binary")
    return (lines.select(raw.alias("raw"), F.decode(raw, "ISO-8859-1").alias("line"),
                         F.col("_metadata.file_path").alias("file_path"))
            .where(~F.col("line").rlike(r"^[\x00-\x20]*$")))


def parse_line(raw: Column, width: int, dialect: dict) -> Column:
    """Parse one line's bytes into a ``_c0.._c{width-1}`` struct under ``dialect``.

    Bytes are decoded as the dialect's encoding says; for UTF-8 they are handed
    over as they are and, like the file reader, every invalid byte becomes
    U+FFFD.
    """
    options = {k: v for k, v in dialect.items() if k != "encoding"}
    encoding = dialect.get("encoding", "UTF-8")
    if encoding.upper().replace("-", "") == "UTF8":
        text = raw.cast("string")
    else:
        text = F.decode(raw, encoding)
    return F.from_csv(text, positional_schema(width), options)

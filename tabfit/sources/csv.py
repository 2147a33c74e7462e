"""Headed CSV folders: write them, check their shape, read them back.

Text is written as it is: no trimming of leading or trailing spaces, and
fields holding separators, quotes or line breaks are quoted with doubled
quotes, so they survive a round trip.  Reading checks that every record has
as many fields as the header has names; a mismatch (for example an unnamed
leading row number) is an error, never a silent shift of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
    # A line break of any kind inside a field survives only within quotes.
    "quoteAll": "true",
}
# Records with line breaks keep a file from being split on read, so files stay small.
_RECORDS_PER_FILE = 1_000_000
_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"'}
_CORRUPT = "_corrupt_record"


class CsvShapeError(ValueError):
    """A CSV record's field count differs from its header's."""


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", records_per_file: int = _RECORDS_PER_FILE
) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, in files of bounded length."""
    df.write.mode(mode).options(**_WRITE_OPTIONS, maxRecordsPerFile=records_per_file).csv(path)


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line."""
    return spark.read.options(**_READ_OPTIONS).csv(path).columns


def check_header_width(
    spark: SparkSession,
    path: str,
    names: list[str] | None = None,
    sample_records: int | None = None,
) -> list[str]:
    """Raise ``CsvShapeError`` when a record's width differs from the header's.

    Records are parsed against a schema of the header's width; records with
    more or fewer fields are flagged by the parser.  With ``sample_records``
    only that many leading records are checked, which is cheap and catches a
    systematic mismatch (such as an unnamed leading index field) at once.
    Returns the names.
    """
    names = names or header_names(spark, path)
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in names] + [T.StructField(_CORRUPT, T.StringType())]
    )
    records = (
        spark.read.options(**_READ_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .schema(schema)
        .csv(path)
    )
    if sample_records is not None:
        records = records.limit(sample_records)
    bad = records.where(F.col(_CORRUPT).isNotNull()).select(names[0], _CORRUPT).limit(1).collect()
    if bad:
        raise CsvShapeError(
            f"a record of {path} does not have the header's {len(names)} fields: {bad[0][_CORRUPT]!r}; "
            "if the rows start with an unnamed index field, name it with index_col"
        )
    return names


def read_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = True,
    schema: T.StructType | None = None,
    index_col: str | None = None,
    full_check: bool = False,
    sample_records: int = 10_000,
) -> DataFrame:
    """Read a headed CSV folder, refusing records whose width is not the header's.

    The leading ``sample_records`` records are checked at once (all of them
    with ``full_check``, at the cost of an extra parse of the whole folder).
    Every record is checked again as the result is read: the read fails fast
    on the first record of the wrong width, so columns can never shift.

    With ``schema`` the types are taken as given (no inference pass).  With
    ``infer_types`` Spark infers them from the values; otherwise every column
    is a string.  ``index_col`` names an unnamed leading field that every
    record has in addition to the header's names; such a table is read as
    text and typed by ``tabfit.sources.untyped``.
    """
    names = header_names(spark, path)
    if index_col is not None:
        names = [index_col, *names]
    check_header_width(spark, path, names, None if full_check else sample_records)
    reader = spark.read.options(**_READ_OPTIONS).option("mode", "FAILFAST")
    if index_col is not None:
        text = reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(path)
        if not infer_types:
            return text
        from tabfit.sources.untyped import typed_load

        return typed_load(text)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true" if infer_types else "false").csv(path)

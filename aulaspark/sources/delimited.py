"""Delimited text (CSV) with a header, written and read without loss.

Writing keeps leading and trailing spaces, quotes any field holding the
delimiter, a quote or a line break (quotes are doubled, as RFC 4180 does),
leaves null fields empty and writes doubles with enough digits to
round-trip.  Reading applies a declared schema (no inference), finds its columns
by their names in the header and accepts quoted line breaks.  The one lossy case
is an empty string, read back as null.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aulaspark.session import write_table

OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_delimited(df: DataFrame, path: str, sep: str = ",", missing: str = "", encoding: str = "UTF-8") -> None:
    """Write ``df`` as a folder of delimited text files with a header line,
    nulls as ``missing``.

    Files are written in parallel, one per partition; the folder is the unit
    that readers load.
    """
    opts = dict(OPTIONS, sep=sep, nullValue=missing, encoding=encoding)
    df.write.mode("errorifexists").options(**opts).csv(path)


def _in_header_order(header: list[str], schema: StructType, path: str) -> StructType:
    """The declared fields in the order of a file's header; columns that are
    not declared are text."""
    places: dict[str, list[int]] = {}
    for i, name in enumerate(header):
        places.setdefault(name.lower(), []).append(i)
    missing = [f.name for f in schema if f.name.lower() not in places]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    fields = [StructField(name, StringType()) for name in header]
    for f in schema:
        fields[places[f.name.lower()][0]] = StructField(header[places[f.name.lower()][0]], f.dataType)
    return StructType(fields)


def read_delimited(spark: SparkSession, path: str, schema: StructType | None, sep: str = ",", missing: str = "",
                   encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """Read a delimited text file or folder with its declared schema.

    Columns are matched by the header's names, so their order may differ from
    the schema's and further columns are ignored.  A declared column that is
    missing, files of one folder that differ in their headers, and values that
    do not parse under the schema stop the job, with the file's name.  With
    ``schema=None`` types are inferred, at the cost of an extra pass over the
    files; identifiers with leading zeros then need a declared schema to survive.

    Fields that hold ``missing`` (such as ``NA``) are null, as empty ones are.
    Without ``multi_line`` no field may hold a line break, and Spark can split
    large files among tasks.
    """
    opts = dict(
        OPTIONS, sep=sep, nullValue=missing, emptyValue=missing, encoding=encoding,
        multiLine=str(multi_line).lower(), mode="FAILFAST",
    )
    reader = spark.read.options(**opts)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    stored = _in_header_order(spark.read.options(**opts).csv(path).columns, schema, path)
    rows = reader.option("enforceSchema", "false").schema(stored).csv(path)
    return rows.select(*[F.col(f"`{f.name}`").alias(f.name) for f in schema])


class Extract(NamedTuple):
    """A delimited file, or a folder of them, and how it was written."""

    path: str
    encoding: str = "UTF-8"
    separator: str = ","


def read_manifest(spark: SparkSession, folder: str, name: str = "manifest.csv") -> list[Extract]:
    """The extracts that the manifest of ``folder`` lists, one a row: extract
    (a path within the folder), encoding and separator."""
    fields = ("extract", "encoding", "separator")
    rows = read_delimited(spark, f"{folder}/{name}", StructType([StructField(f, StringType()) for f in fields]))
    return [Extract(f"{folder}/{r.extract}", r.encoding, r.separator) for r in rows.collect()]


def read_extracts(spark: SparkSession, extracts: list[Extract], schema: StructType, missing: str = "NA") -> DataFrame:
    """The rows of all extracts, under one schema; see ``read_delimited``."""
    parts = [read_delimited(spark, e.path, schema, e.separator, missing, e.encoding) for e in extracts]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def ingest_extracts(spark: SparkSession, folder: str, schema: StructType, name: str) -> DataFrame:
    """Load every extract of a folder's manifest and write one table."""
    return write_table(read_extracts(spark, read_manifest(spark, folder), schema), name)

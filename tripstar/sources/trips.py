"""Reading monthly trip files.

Trip records arrive one file per month, named green_tripdata_YYYY-MM.parquet.
The month in the file name is the load unit. Two layouts are read:

* a consolidated Parquet table with a `source_file` column naming the file
  each record came in (row_key already assigned), and
* a folder of the monthly files themselves, where `source_file` is the
  file's name and `row_key`, if the file has no such column, its row position
  within the file.

The schema is declared, never inferred, and a month range becomes a filter
on `source_file` that reaches the Parquet scan (row groups of other months
are skipped) plus an exact filter on the parsed month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA

FILE_PREFIX = "green_tripdata_"
FILE_SUFFIX = ".parquet"


def month_start(value) -> dt.date:
    """Parse 'YYYY-MM', 'YYYY-MM-DD' or a date into the first day of its month."""
    if isinstance(value, dt.date):
        return value.replace(day=1)
    text = str(value)
    return dt.date(int(text[0:4]), int(text[5:7]), 1)


def file_name_of(month: dt.date) -> str:
    """Monthly file name of a month."""
    return f"{FILE_PREFIX}{month.year:04d}-{month.month:02d}{FILE_SUFFIX}"


def month_of_file(source_file) -> Column:
    """First day of the month named in a monthly file name; NULL if it names none.

    The name has a fixed layout, so the year and month are read at fixed
    positions (cheap per row) and anything else in the name gives NULL.
    """
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    start = len(FILE_PREFIX) + 1
    shaped = (c.startswith(FILE_PREFIX) & c.endswith(FILE_SUFFIX)
              & (F.length(c) == len(FILE_PREFIX) + 7 + len(FILE_SUFFIX))
              & (F.substring(c, start + 4, 1) == "-") & (F.substring(c, start, 4) != "0000"))
    return F.when(shaped, F.concat(F.substring(c, start, 7), F.lit("-01")).try_cast("date"))


def _named_months(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """The months from start to end inclusive with the names of their files."""
    months = spark.range(0, max(0, 12 * (end.year - start.year) + end.month - start.month + 1), 1, 1) \
        .select(F.add_months(F.lit(start), F.col("id").cast("int")).alias("source_month"))
    name = F.concat(F.lit(FILE_PREFIX), F.substring(F.col("source_month").cast("string"), 1, 7), F.lit(FILE_SUFFIX))
    return months.select(name.alias("source_file"), "source_month")


def _to_declared(c: Column, found: T.DataType, wanted: T.DataType) -> Column:
    """A column of one file's type in the declared type, without inventing values.

    A fractional value meant for an integer column becomes NULL rather than
    being truncated, so a code of 1.5 stays invalid instead of turning into 1.
    """
    if found == wanted:
        return c
    if isinstance(wanted, T.TimestampNTZType) and isinstance(found, T.LongType):
        # Nanosecond timestamps, read as long integers when the session sets
        # spark.sql.legacy.parquet.nanosAsLong; kept to the microsecond.
        return F.timestamp_micros(F.floor(c / F.lit(1000))).cast(wanted)
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(wanted, integral) and isinstance(found, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(c == F.floor(c), c.try_cast(wanted))
    return c.try_cast(wanted)


def _row_key(schema: T.StructType) -> Column:
    """The record number that a file carries, or else the row position in it."""
    return F.col("row_key").cast("long") if "row_key" in schema.names else F.col("_metadata.row_index").alias("row_key")


def _file_records(spark: SparkSession, files: list[str], schema: T.StructType,
                  body: list[T.StructField]) -> DataFrame:
    """Records of files sharing one footer schema, cast to the declared columns."""
    found = {f.name: f.dataType for f in schema.fields}
    df = spark.read.parquet(*files)
    return df.select(
        _row_key(schema),
        F.col("_metadata.file_name").alias("source_file"),
        *[(_to_declared(F.col(f.name), found[f.name], f.dataType) if f.name in found
           else F.lit(None).cast(f.dataType)).alias(f.name) for f in body])


def _name(file: str) -> str:
    return file.rsplit("/", 1)[-1]


def _read_monthly_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Records of monthly files, whatever types each file carries.

    Monthly files written over years drift: a column is an integer in one
    month and a double in the next, or is missing before some month. The
    footer schema of each file is read (one file per month, so a bounded
    number of footers). When every file already has the declared types, one
    scan with the declared schema reads them all; otherwise files are grouped
    by schema, each group is read with its own schema and cast, and the
    groups are unioned by name. Files with nanosecond timestamps need the
    session setting spark.sql.legacy.parquet.nanosAsLong=true, under which
    their timestamps are read as integers and converted here.
    """
    if not files:
        return spark.createDataFrame([], RAW_TRIP_SCHEMA)
    body = [f for f in RAW_TRIP_SCHEMA.fields if f.name not in ("row_key", "source_file")]
    declared = {f.name: f.dataType for f in RAW_TRIP_SCHEMA.fields}
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for file in files:
        schema = spark.read.parquet(file).schema
        groups.setdefault(schema.json(), (schema, []))[1].append(file)
    uniform = all(declared.get(f.name, f.dataType) == f.dataType
                  for schema, _ in groups.values() for f in schema.fields)
    numbered = {"row_key" in schema.names for schema, _ in groups.values()}
    if uniform and len(numbered) == 1:
        read = T.StructType([f for f in RAW_TRIP_SCHEMA.fields if f in body or f.name == "row_key" and True in numbered])
        return spark.read.schema(read).parquet(*files).select(
            _row_key(read),
            F.col("_metadata.file_name").alias("source_file"),
            *[f.name for f in body])
    frames = [_file_records(spark, files, schema, body) for schema, files in groups.values()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _read_records(spark: SparkSession, path: str, first: str | None, last: str | None) -> DataFrame:
    """Raw records with the declared columns.

    A folder of monthly files is told by their names, and files outside
    [first, last] are not opened; anything else is one table.
    """
    files = spark.read.format("binaryFile").load(path).inputFiles()
    monthly = [f for f in files if _name(f).startswith(FILE_PREFIX) and _name(f).endswith(FILE_SUFFIX)]
    if not monthly:
        return spark.read.schema(RAW_TRIP_SCHEMA).parquet(path)
    return _read_monthly_files(spark, sorted(
        f for f in monthly if (first is None or _name(f) >= first) and (last is None or _name(f) <= last)))


def scan_trip_months(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Raw trip records of the inclusive month range [start, end], values unchanged.

    Adds `source_month` (first day of the file's month). Either bound may be
    None for an open range. Records of months outside the range are absent.
    """
    lo = file_name_of(month_start(start)) if start is not None else None
    hi = file_name_of(month_start(end)) if end is not None else None
    records = _read_records(spark, path, lo, hi)
    # Names sort in month order, so this range is exact where they name a month, and prunes row groups at the scan.
    if lo is not None:
        records = records.where(F.col("source_file") >= F.lit(lo))
    if hi is not None:
        records = records.where(F.col("source_file") <= F.lit(hi))
    if lo is not None and hi is not None:
        # Looking a name up takes less time than reading the month from it in every record.
        months = _named_months(spark, month_start(start), month_start(end))
        return records.join(F.broadcast(months), "source_file").select(*RAW_TRIP_COLUMNS, "source_month")
    records = records.withColumn("source_month", month_of_file("source_file"))
    if lo is not None or hi is not None:
        records = records.where(F.col("source_month").isNotNull())
    return records.select(*RAW_TRIP_COLUMNS, "source_month")

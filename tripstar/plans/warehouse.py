"""The star-schema warehouse on Parquet and its loads.

Tables live in one folder: trip_fact and datetime_dim are partitioned by
source_month (the file month each load unit comes from); location_dim and
the four code dimensions are small unpartitioned tables.

Loads follow one protocol, whether a backfill, an increment, a reload or a
file stream calls them:

1. the months are read, sampled and cleaned in one plan (no per-month loop),
   and the facts are staged on shared storage, so that a lost executor costs
   its own tasks only;
2. all integrity checks run on the batch before anything is written, and a
   violation aborts the load with nothing written;
3. the months are marked as open, trip_fact and then datetime_dim are
   written, replacing exactly the batch's month partitions (dynamic partition
   overwrite), and the months are marked as committed.

A month with records but no surviving trips gets empty partitions, so it is
replaced and counts as committed. Reruns therefore replace, never append,
and a run stopped between the writes, a reload as well as a first load,
leaves months marked as open, which a resumed run loads whole.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.codes import CODE_DIMENSIONS
from tripstar.functions.dates import first_of_month
from tripstar.operators import quality
from tripstar.operators.deliveries import changed_records
from tripstar.operators.sampling import month_row_counts
from tripstar.operators.star import build_code_dims, build_datetime_dim
from tripstar.plans.star_build import StarFromFiles
from tripstar.schemas import (DATETIME_DIM_COLUMNS, DATETIME_DIM_SCHEMA, LOAD_SUMMARY_COLUMNS,
                              LOAD_SUMMARY_SCHEMA,
                              LOCATION_DIM_SCHEMA, MONEY_SUM, TRIP_FACT_COLUMNS,
                              TRIP_FACT_SCHEMA)
from tripstar.session import staged, staged_folder, stored
from tripstar.sources.trips import file_name_of, month_start, scan_trip_months

PARTITIONED = {"trip_fact": TRIP_FACT_SCHEMA, "datetime_dim": DATETIME_DIM_SCHEMA}
COMMITS_SCHEMA = T.StructType([
    T.StructField("committed", T.BooleanType()),
    T.StructField("batch", T.StringType()),  # the stream batch that loaded the month, if any
    T.StructField("source_month", T.DateType()),
])
TABLE_ORDER = ["trip_fact", "datetime_dim", "location_dim", "vendor_dim", "ratecode_dim",
               "payment_dim", "trip_dim"]


def _run_together(action, items: list) -> None:
    """Run independent Spark actions from driver threads, so their jobs overlap.

    Each item's action is one small job; the scheduler runs them side by
    side instead of one after another. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        for future in [pool.submit(action, item) for item in items]:
            future.result()


class LoadRejected(RuntimeError):
    """A load failed its integrity checks; nothing was written."""


def _code_schema(key: str, label: str):
    return T.StructType([T.StructField(key, T.IntegerType()), T.StructField(label, T.StringType())])


SCHEMAS = {**PARTITIONED, "location_dim": LOCATION_DIM_SCHEMA,
           **{table: _code_schema(key, label) for table, key, label, _ in CODE_DIMENSIONS}}


def next_month(m: dt.date) -> dt.date:
    """First day of the following month (December rolls into January)."""
    return dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)


def month_sequence(start, end) -> list[dt.date]:
    """First days of the months from start to end inclusive."""
    months, m = [], month_start(start)
    last = month_start(end)
    while m <= last:
        months.append(m)
        m = next_month(m)
    return months


def missing_months(raw: DataFrame, start, end) -> DataFrame:
    """Months of [start, end] for which no raw record exists."""
    spark = raw.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(
        F.lit(month_start(start)), F.lit(month_start(end)), F.expr("INTERVAL 1 MONTH")))
        .alias("missing_month"))
    present = raw.select(F.col("source_month").alias("missing_month")).distinct()
    return calendar.join(present, "missing_month", "left_anti")


def write_month_partitions(df: DataFrame, path: str, schema: T.StructType,
                           empty_months: list[dt.date] = ()) -> None:
    """Replace the source_month partitions present in `df`; listed months become empty.

    Dynamic partition overwrite leaves every other month untouched.
    Rebalancing keeps a month's rows in few files while adaptive execution
    splits a month too large for one task.
    """
    (df.hint("rebalance", "source_month")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("source_month").parquet(path))
    body = T.StructType([f for f in schema.fields if f.name != "source_month"])
    for m in empty_months:
        df.sparkSession.createDataFrame([], body).coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/source_month={m.isoformat()}")


def load_position(datetime_dim: DataFrame, start="2015-01") -> DataFrame:
    """One row: the month after the latest (pickup_year, pickup_month) pair, or `start`.

    The pair is compared as one date, never as two separate maxima, so a
    loaded December does not pin the month at 12.
    """
    latest = F.max(first_of_month("pickup_year", "pickup_month"))
    return datetime_dim.agg(
        F.coalesce(F.add_months(latest, 1), F.lit(month_start(start))).alias("next_month"))


def load_audit(star: StarFromFiles) -> DataFrame:
    """Per file month: raw, sampled, rejected by reason, fact and date rows, fact revenue.

    One aggregate over the sampled rows classifies every record; only the
    date pairs need their own (partial) distinct.
    """
    from tripstar.operators.cleaning import (REASON_NEGATIVE, REASON_OUTSIDE_MONTH,
                                             reject_reason)
    from tripstar.functions.keys import to_money
    raw = month_row_counts(star.raw).select("source_month", "raw_rows")
    reason = F.col("reason")
    sampled = star.sampled.withColumn("reason", reject_reason()).groupBy("source_month").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.count(F.when(reason == REASON_NEGATIVE, 1)).alias("dropped_negative"),
        F.count(F.when(reason == REASON_OUTSIDE_MONTH, 1)).alias("dropped_outside_month"),
        F.count(F.when(reason.isNull(), 1)).alias("fact_rows"),
        F.sum(F.when(reason.isNull(), to_money("total_amount"))).cast(MONEY_SUM)
         .alias("fact_total_amount"))
    dates = star.datetime_dim.groupBy("source_month").agg(F.count(F.lit(1)).alias("datetime_rows"))
    # Null-safe joins: records of a file whose name gives no month are still counted.
    out = raw
    for part in (sampled, dates):
        part = part.withColumnRenamed("source_month", "_m")
        out = out.join(part, out["source_month"].eqNullSafe(part["_m"]), "left").drop("_m")
    zero = F.lit(0).cast("long")
    return out.select(
        "source_month", "raw_rows",
        *[F.coalesce(c, zero).alias(c) for c in ["sampled_rows", "dropped_negative",
                                                 "dropped_outside_month", "fact_rows",
                                                 "datetime_rows"]],
        "fact_total_amount")


class Warehouse:
    """A star-schema warehouse in one folder, loaded from monthly trip files."""

    def __init__(self, spark: SparkSession, root: str, trips_path: str,
                 zones_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.trips_path = trips_path
        self.zones_path = zones_path
        # Raw records per month, as measured by this object's latest load of each month.
        self._month_sizes: dict[dt.date, int] = {}

    # ---- tables ----

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        """A warehouse table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def create_star_schema(self) -> None:
        """Declare the seven tables (empty, with their schemas) if absent.

        The small writes, with that of the loads' commit marks, are independent
        jobs, submitted together.
        """
        schemas = {**SCHEMAS, "load_commits": COMMITS_SCHEMA}

        def declare(table: str) -> None:
            writer = self.spark.createDataFrame([], schemas[table]).write.mode("ignore")
            if table in PARTITIONED or table == "load_commits":
                writer = writer.partitionBy("source_month")
            writer.parquet(self.path(table))

        _run_together(declare, list(schemas))

    def register_views(self) -> list[str]:
        """Expose the seven tables to Spark SQL as temporary views under their names.

        Views read the Parquet folders directly, so a filter on source_month
        in a query prunes month partitions at the scan.
        """
        for table in TABLE_ORDER:
            self.read(table).createOrReplaceTempView(table)
        return list(TABLE_ORDER)

    def query(self, sql: str, args: dict | None = None) -> DataFrame:
        """Run Spark SQL over the warehouse tables (names ignore case).

        Values go in as named parameter markers (`:name`) bound from `args`,
        never pasted into the text, so a zone name cannot change the query.
        """
        self.register_views()
        return self.spark.sql(sql, args=args or None)

    def table_counts(self) -> DataFrame:
        """table_name and row_count of the seven tables."""
        frames = [self.read(t).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(t).alias("table_name"), "row_count") for t in TABLE_ORDER]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # ---- relational copy ----

    def export_jdbc(self, url: str, properties: dict | None = None, mode: str = "append",
                    connections: int | None = None) -> list[str]:
        """Copy the seven tables into a relational database, dimensions before facts.

        Create the tables with their primary and foreign keys first and keep
        mode "append": the database then checks every row again, and the
        dimensions are written before trip_fact so its foreign keys find their
        rows. When the writer creates a table itself, the 255-character text
        columns are declared VARCHAR(255). The month column exists only in the
        Parquet layout and is not copied. Each table is written by parallel
        tasks; `connections` caps how many write at once. Returns the tables
        in write order.
        """
        order = [t for t in TABLE_ORDER if t != "trip_fact"] + ["trip_fact"]
        for table in order:
            df = self.read(table)
            if "source_month" in df.columns:
                df = df.drop("source_month")
            writer = df.write.mode(mode)
            limited = [c for t, c in quality.LENGTH_LIMITED if t == table]
            if limited:
                writer = writer.option("createTableColumnTypes", ", ".join(
                    f"{c} VARCHAR({quality.MAX_TEXT_LENGTH})" for c in limited))
            if connections:
                writer = writer.option("numPartitions", connections)
            writer.jdbc(url, table, properties=properties or {})
        return order

    def jdbc_row_counts(self, url: str, properties: dict | None = None) -> DataFrame:
        """table_name and row_count of the seven tables as the database holds them.

        Each count runs inside the database; only one row per table returns.
        """
        frames = []
        for table in TABLE_ORDER:
            reader = self.spark.read.format("jdbc").option("url", url).option(
                "query", f"SELECT '{table}' AS table_name, COUNT(*) AS row_count FROM {table}")
            for key, value in (properties or {}).items():
                reader = reader.option(key, value)
            frames.append(reader.load().select("table_name", F.col("row_count").cast("long")))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # ---- static dimensions ----

    def write_static_dimensions(self, location_dim: DataFrame) -> DataFrame:
        """Check and write location_dim and the code dimensions, replacing them whole."""
        code_dims = build_code_dims(self.spark)
        dims = {"location_dim": location_dim, **code_dims}
        keys = quality.key_violations(dims).count()
        lengths = quality.length_violations({"location_dim": location_dim}).count()
        if keys or lengths:
            raise LoadRejected(f"static dimensions: {keys} key and {lengths} length violations")
        _run_together(lambda table: dims[table].select(*SCHEMAS[table].fieldNames())
                      .write.mode("overwrite").parquet(self.path(table)), list(dims))
        return self.table_counts().where(F.col("table_name").isin(*dims.keys()))

    # ---- monthly loads ----

    def _mark(self, months: list[dt.date], committed: bool, batch: str | None = None) -> None:
        """Replace the commit marks of the months."""
        self.spark.createDataFrame([(committed, batch, m) for m in months], COMMITS_SCHEMA).coalesce(1) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("source_month").parquet(self.path("load_commits"))

    def committed_months(self, batch: str | None = None) -> set[dt.date]:
        """Months whose latest load was finished, or only those that this stream batch loaded."""
        marks = self.spark.read.schema(COMMITS_SCHEMA).parquet(self.path("load_commits")).where("committed")
        if batch is not None:
            marks = marks.where(F.col("batch") == batch)
        return {r["source_month"] for r in marks.collect()}

    def _batch(self, start, end, months: list[dt.date] | None = None, trips_path: str | None = None) -> StarFromFiles:
        return StarFromFiles(self.spark, trips_path or self.trips_path, self.zones_path, start, end,
                             months=months)

    def load_months(self, start, end, months: list[dt.date] | None = None,
                    stop_after_fact: bool = False, batch_name: str | None = None,
                    trips_path: str | None = None) -> list[dt.date]:
        """Load the months of [start, end] (or the listed ones) that have records.

        Returns the months loaded. With stop_after_fact the run stops after
        the trip_fact write, as an interrupted load would. trips_path names a
        copy of the months' records to read instead of the trip files.
        """
        batch = self._batch(start, end, months, trips_path)
        present = [m for m in batch.month_sizes if m is not None]
        self._month_sizes.update({m: n for m, n in batch.month_sizes.items() if m is not None})
        if not present:
            return []
        with staged(self.spark, batch.fact, "staged-facts") as fact, \
                staged(self.spark, build_datetime_dim(fact), "staged-dates") as dates:
            self._gate(fact, dates)
            loaded = {r["source_month"] for r in dates.select("source_month").distinct().collect()}
            empty = sorted(set(present) - loaded)
            self._mark(present, False)
            self._write_months("trip_fact", fact, empty)
            if stop_after_fact:
                return sorted(present)
            self._write_months("datetime_dim", dates, empty)
            self._mark(present, True, batch_name)
        return sorted(present)

    def _gate(self, fact: DataFrame, dates: DataFrame) -> None:
        dims = {"datetime_dim": dates, "location_dim": self.read("location_dim"),
                **{t: self.read(t) for t, _, _, _ in CODE_DIMENSIONS}}
        checks = quality.load_gate_checks(
            quality.key_violations({"datetime_dim": dates}),
            quality.orphan_keys(fact, dims),
            quality.length_violations({"trip_fact": fact}))
        failed = checks.where(~F.col("passed")).collect()
        if failed:
            raise LoadRejected("; ".join(f"{r['check_name']} {r['table_name']}: {r['violations']}"
                                         for r in failed))

    def _write_months(self, table: str, df: DataFrame, empty_months: list[dt.date]) -> None:
        cols = TRIP_FACT_COLUMNS if table == "trip_fact" else DATETIME_DIM_COLUMNS
        write_month_partitions(df.select(*cols), self.path(table), SCHEMAS[table], empty_months)

    # ---- positions and summaries ----

    def next_load_month(self, start="2015-01") -> DataFrame:
        """The month after the latest loaded (year, month) pair, or `start` when empty."""
        return load_position(self.read("datetime_dim"), start)

    def load_summary(self, months: list[dt.date]) -> DataFrame:
        """Per loaded month: raw, sampled, fact and date rows and the fact revenue."""
        if not months:
            return self.spark.createDataFrame([], self._summary_schema())
        if all(m in self._month_sizes for m in months):
            # Measured by the load that just ran: no second scan of the files.
            measured = self.spark.createDataFrame(
                [(m, self._month_sizes[m]) for m in months], "source_month date, raw_rows long")
            counts = measured.select("source_month", "raw_rows",
                                     F.ceil(F.col("raw_rows") / 2).cast("long").alias("sampled_rows"))
        else:
            raw = self._batch(min(months), max(months), months).raw
            counts = month_row_counts(raw).select("source_month", "raw_rows",
                                                  F.col("rows_kept").alias("sampled_rows"))
        facts = self.read("trip_fact").where(F.col("source_month").isin(*months)) \
            .groupBy("source_month").agg(F.count(F.lit(1)).alias("fact_rows"),
                                         F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))
        dates = self.read("datetime_dim").where(F.col("source_month").isin(*months)) \
            .groupBy("source_month").agg(F.count(F.lit(1)).alias("datetime_rows"))
        out = counts.join(facts, "source_month", "left").join(dates, "source_month", "left")
        return out.select("source_month", "raw_rows", "sampled_rows",
                          F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
                          F.coalesce("datetime_rows", F.lit(0)).alias("datetime_rows"),
                          "total_amount").select(*LOAD_SUMMARY_COLUMNS)

    @staticmethod
    def _summary_schema():
        return LOAD_SUMMARY_SCHEMA

    def file_months(self) -> list[dt.date]:
        """Months that have at least one trip record in the source."""
        raw = StarFromFiles(self.spark, self.trips_path).raw
        return sorted(r["source_month"] for r in raw.select("source_month").distinct().collect()
                      if r["source_month"] is not None)

    # ---- user-facing loads ----

    def backfill(self, start, end) -> DataFrame:
        """Load every month of [start, end] with records; returns the load summary."""
        loaded = self.load_months(start, end)
        return self.load_summary(loaded)

    def load_increment(self, months: int = 1, start="2015-01") -> DataFrame:
        """Load the month after the load position and the following months-1 months."""
        first = self.next_load_month(start).first()["next_month"]
        last = first
        for _ in range(months - 1):
            last = next_month(last)
        loaded = self.load_months(first, last)
        return self.load_summary(loaded)

    def catch_up(self, start="2015-01") -> DataFrame:
        """Load every month after the latest committed one up to the latest file month.

        Each round loads and commits one month, in order, as the monthly
        increment does, so a stopped run has lost one month's work at most. A
        month without surviving trips is committed too and not loaded again.
        The records to load are first laid out by month, so that a round reads
        its own month and not the whole trip table.
        """
        done = max(self.committed_months(), default=None)
        todo = [m for m in self.file_months() if done is None or m > done]
        if todo:
            records = self._batch(todo[0], todo[-1]).raw.drop("source_month").hint("rebalance", "source_file")
            with staged_folder(self.spark, records, "months-to-load", ("source_file",)) as by_month:
                for month in todo:
                    self.load_months(month, month, trips_path=by_month)
        return self.load_summary(todo)

    def write_quarantine(self, start=None, end=None) -> DataFrame:
        """Replace the months' sampled records that cleaning rejects; the quarantine table."""
        batch = self._batch(start, end)
        rejected = stored(self.spark, batch.rejected, "rejected")
        found = {r["source_month"] for r in rejected.select("source_month").distinct().collect()}
        months = {month_start(start)} if start is not None and start == end else set()
        months |= {m for m in batch.month_sizes if m is not None}
        write_month_partitions(rejected, self.path("quarantine"), rejected.schema, sorted(months - found))
        return self.spark.read.schema(rejected.schema).parquet(self.path("quarantine")).select(*rejected.columns)

    def _empty_months(self, months: list[dt.date]) -> None:
        """Commit months that the files no longer have as empty ones."""
        self._mark(months, False)
        self._write_months("trip_fact", self.read("trip_fact").limit(0), months)
        self._write_months("datetime_dim", self.read("datetime_dim").limit(0), months)
        self._mark(months, True)

    def reopen(self, start, end) -> None:
        """Ask for the loaded months of the range to be replaced, as after a corrected delivery.

        They stay readable as they are until `resume` has replaced them, which
        may be stopped and repeated.
        """
        months = [m for m in self.committed_months() if month_start(start) <= m <= month_start(end)]
        if months:
            self._mark(months, False)

    def reload_month(self, month) -> DataFrame:
        """Replace one month's partitions from the current files; returns its fact rows."""
        m = month_start(month)
        if not self.load_months(m, m):
            self._empty_months([m])
        self.write_quarantine(m, m)
        return self.read("trip_fact").where(F.col("source_month") == F.lit(m))

    def take_delivery(self, trips_path: str) -> DataFrame:
        """Go over to a republished delivery of the trip files; the records that it changed.

        Only loaded months with a changed record are loaded again, each of them
        whole. They are marked as open first, so `resume` finishes a stopped run.
        """
        old, new = (scan_trip_months(self.spark, path) for path in (self.trips_path, trips_path))
        in_months = lambda months: F.col("source_file").isin(*map(file_name_of, months))
        changed = stored(self.spark, changed_records(self.spark, old, new, in_months=in_months), "changed-records")
        self.trips_path = trips_path
        months = sorted({r["source_month"] for r in changed.select("source_month").distinct().collect()} & self.committed_months())
        if months:
            self._mark(months, False)
            if gone := sorted(set(months) - set(self.load_months(months[0], months[-1], months))):
                self._empty_months(gone)
        return changed

    def resume(self, start, end) -> DataFrame:
        """Finish a stopped backfill or reload: load the months of the range that are not committed.

        Open months without records in the files become empty.
        """
        wanted = [m for m in self.file_months()
                  if month_start(start) <= m <= month_start(end)]
        done = self.committed_months()
        todo = [m for m in wanted if m not in done]
        if todo:
            self.load_months(min(todo), max(todo), todo)
        marks = self.spark.read.schema(COMMITS_SCHEMA).parquet(self.path("load_commits")).where(~F.col("committed"))
        gone = [r["source_month"] for r in marks.collect()
                if month_start(start) <= r["source_month"] <= month_start(end)]
        if gone:
            self._empty_months(gone)
        return self.load_summary(wanted)

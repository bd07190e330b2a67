"""The star schema derived directly from raw files, without a warehouse.

`StarFromFiles` names every stage of the load transform as a lazy DataFrame
so reports, checks and estimates can run over exactly the rows a load would
write, and Catalyst plans each query end to end (pruning the columns it
does not need).
"""

from __future__ import annotations

from functools import cached_property
from hashlib import md5

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.cleaning import clean_trips, rejected_trips
from tripstar.operators.sampling import exact_downsample, month_row_counts, sample_cuts
from tripstar.operators.star import (build_code_dims, build_datetime_dim,
                                     build_location_dim, build_trip_fact)
from tripstar.session import scratch_root
from tripstar.sources.trips import file_name_of, scan_trip_months
from tripstar.sources.zones import scan_zone_lookup

SEED = 42
DROP_FRACTION = 0.5


class StarFromFiles:
    """Lazy stages from raw trip months (and optionally the zone lookup) to the star."""

    def __init__(self, spark: SparkSession, trips_path: str, zones_path: str | None = None,
                 start=None, end=None, seed: int = SEED, drop_fraction: float = DROP_FRACTION,
                 months: list | None = None):
        self.spark = spark
        self.trips_path = trips_path
        self.zones_path = zones_path
        self.start, self.end = start, end
        self.seed, self.drop_fraction = seed, drop_fraction
        self.months = months

    @cached_property
    def raw(self) -> DataFrame:
        raw = scan_trip_months(self.spark, self.trips_path, self.start, self.end)
        if self.months is not None:
            raw = raw.where(F.col("source_file").isin(*map(file_name_of, self.months)))
        return raw

    @cached_property
    def month_sizes(self) -> dict:
        """Raw records per file month, measured once (one row per month)."""
        return {r["source_month"]: r["raw_rows"]
                for r in month_row_counts(self.raw).select("source_month", "raw_rows").collect()}

    @cached_property
    def sample_cuts(self) -> DataFrame:
        """Where each month's sample is cut, one row per month.

        A cut depends on the month's file alone. So cuts are saved under the
        state of the files (path, time and size of each) and found there by all
        later jobs, which then read the records once.
        """
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.trips_path) \
            .select("path", F.col("modificationTime").cast("string"), "length")
        state = sorted(map(tuple, files.collect())), self.seed, self.drop_fraction
        path = lambda *part: f"{scratch_root(self.spark)}/sample-cuts-{md5(repr((state, part)).encode()).hexdigest()}"
        own = path(str(self.start), str(self.end), sorted(map(str, self.months or [])))
        cuts = sample_cuts(self.raw, "source_month", "row_key", self.seed, self.drop_fraction)
        for known in (path(str(None), str(None), []), own):  # those of all months, or of these
            try:
                saved = self.spark.read.schema(cuts.schema).parquet(known)
                if not saved.isEmpty():
                    return saved
            except AnalysisException:  # none are saved
                pass
        # One file, which appears whole or not at all.
        cuts.coalesce(1).write.mode("overwrite").parquet(own)
        return self.spark.read.schema(cuts.schema).parquet(own)

    @cached_property
    def sampled(self) -> DataFrame:
        return exact_downsample(self.raw, "source_month", "row_key", self.seed, self.drop_fraction,
                                cuts=self.sample_cuts if self.drop_fraction > 0 else None)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_trips(self.sampled)

    @cached_property
    def rejected(self) -> DataFrame:
        return rejected_trips(self.sampled)

    @cached_property
    def fact(self) -> DataFrame:
        return build_trip_fact(self.clean)

    @cached_property
    def datetime_dim(self) -> DataFrame:
        return build_datetime_dim(self.fact)

    @cached_property
    def zones(self) -> DataFrame:
        if self.zones_path is None:
            raise ValueError("no zone lookup path given")
        return scan_zone_lookup(self.spark, self.zones_path)

    @cached_property
    def location_dim(self) -> DataFrame:
        return build_location_dim(self.zones)

    @cached_property
    def code_dims(self) -> dict[str, DataFrame]:
        return build_code_dims(self.spark)

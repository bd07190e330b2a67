"""Exact, repeatable down-sampling per load unit.

Every load keeps ceil(n/2) records of each monthly file: records are ordered
by the hex MD5 digest of '<seed>:<row_key>' and then by row_key, and the
first floor(n * drop_fraction) are removed. The result does not depend on
partitioning or input order, unlike `DataFrame.sample`.

The place of the cut in each month is found first, from the month and
row_key columns alone:

1. records are counted per month and bucket, the first digits of their
   digest (a partial aggregate, so few rows are shuffled);
2. a running sum over those counts finds the bucket that holds the cut;
3. only that bucket's keys are put in order to find the key at the cut.

The cuts are one row per month. They are broadcast to the scan of the whole
records, which is then a plain filter: no record is shuffled, whatever the
size of its month. Only where the cut falls among copies of one record are
those copies read again to keep the right number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hex digits of the digest that name a bucket: 4,096 buckets per month.
BUCKET_DIGITS = 3


def sample_digest(key, seed: int = 42) -> Column:
    """Lower-case hex MD5 of '<seed>:<key in decimal>'."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def sample_cuts(df: DataFrame, by: str, key: str, seed: int, drop_fraction: float,
                bucket_digits: int = BUCKET_DIGITS) -> DataFrame:
    """Per `by` group that loses rows: the last key removed, its digest, and its copies that stay."""
    digests = df.select(by, key, sample_digest(key, seed).alias("_digest")) \
        .withColumn("_bucket", F.substring("_digest", 1, bucket_digits))
    counts = digests.groupBy(by, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(by).rowsBetween(Window.unboundedPreceding, -1)
    falls_here = (F.col("_before") < F.col("_drop")) & (F.col("_drop") <= F.col("_before") + F.col("_rows"))
    buckets = (counts
               .withColumn("_before", F.coalesce(F.sum("_rows").over(before.orderBy("_bucket")), F.lit(0)))
               .withColumn("_drop", F.floor(F.sum("_rows").over(Window.partitionBy(by)) * F.lit(drop_fraction)))
               .where(falls_here)
               .select(F.col(by).alias("_by"), F.col("_bucket").alias("_cut_bucket"),
                       (F.col("_drop") - F.col("_before")).alias("_drop")))
    # Null-safe, as a check for NULL before the join would compute every digest twice.
    keys = digests.join(F.broadcast(buckets), F.col(by).eqNullSafe(F.col("_by"))
                        & F.col("_bucket").eqNullSafe(F.col("_cut_bucket"))) \
        .groupBy("_by", "_digest", key).agg(F.count(F.lit(1)).alias("_rows"), F.first("_drop").alias("_drop"))
    order = Window.partitionBy("_by").rowsBetween(Window.unboundedPreceding, -1).orderBy("_digest", key)
    return (keys.withColumn("_before", F.coalesce(F.sum("_rows").over(order), F.lit(0)))
                .where(falls_here)
                .select("_by", F.col("_digest").alias("_cut_digest"), F.col(key).alias("_cut_key"),
                        (F.col("_before") + F.col("_rows") - F.col("_drop")).alias("_stay")))


def exact_downsample(df: DataFrame, by: str = "source_month", key: str = "row_key",
                     seed: int = 42, drop_fraction: float = 0.5,
                     bucket_digits: int = BUCKET_DIGITS, cuts: DataFrame | None = None) -> DataFrame:
    """Remove exactly floor(n * drop_fraction) rows of each `by` group, seeded.

    `key` is never NULL, and rows sharing it must be identical copies (which
    copy survives then does not matter). Returns the kept rows with the
    input's columns. `cuts` are those of `sample_cuts`, if they are known.
    """
    if drop_fraction <= 0:
        return df
    found = sample_cuts(df, by, key, seed, drop_fraction, bucket_digits) if cuts is None else cuts
    rows = found.collect()  # one per group
    cuts = F.broadcast(df.sparkSession.createDataFrame(rows, found.schema))
    above = F.struct(sample_digest(key, seed), key) > F.struct("_cut_digest", "_cut_key")
    kept = df.join(cuts, F.col(by).eqNullSafe(F.col("_by")), "left") \
        .where(F.col("_cut_key").isNull() | above).select(*df.columns)
    split = [r["_cut_key"] for r in rows if r["_stay"] > 0]
    if not split:
        return kept
    copies = df.where(F.col(key).isin(split)) \
        .join(cuts, F.col(by).eqNullSafe(F.col("_by")) & (F.col(key) == F.col("_cut_key"))) \
        .withColumn("_copy", F.row_number().over(Window.partitionBy(by).orderBy(key)))
    return kept.unionByName(copies.where(F.col("_copy") <= F.col("_stay")).select(*df.columns))


def month_row_counts(raw: DataFrame, by: str = "source_month") -> DataFrame:
    """Raw records per month with the sizes of the half sample drawn from it."""
    return (raw.groupBy(by).agg(F.count(F.lit(1)).alias("raw_rows"))
               .select(F.col(by).alias("source_month"), "raw_rows",
                       F.floor(F.col("raw_rows") / 2).cast("long").alias("rows_removed"),
                       F.ceil(F.col("raw_rows") / 2).cast("long").alias("rows_kept")))

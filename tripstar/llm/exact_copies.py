"""Exact copies by distributed radix partitioning on successive bytes.

Documents are split by their length and first bytes, the groups that remain
are split by the next bytes, and so on, until a group has one member or its
texts have ended. Texts that end together without having been split are
equal, so no digest is compared and no pair of documents is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.tables import measured
from tripstar.llm.text import lower_ascii
from tripstar.session import stored

FIRST_DIGIT = 64     # bytes by which all documents are split
DIGIT_GROWTH = 16    # each further digit is so many times longer, so long texts take few rounds

_SPLIT = ["_length", "_group", "_digit"]


def _digit(text_col: str, start: int, width: int):
    return F.substring(lower_ascii(F.col(text_col)).cast("binary"), start + 1, width)


def mark_exact_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Every row of docs with keep_id, group_size and kept.

    Texts are equal when identical after lower-casing A-Z. The row with the
    largest id of a group is kept; keep_id is that id and group_size the rows
    of the group. NULL text counts as empty, and empty texts are equal. Rows
    repeated with the same id are copies too: exactly one row of a group is
    kept. A NULL id is smaller than any other. An empty table gives no rows.
    Other columns pass through, whatever their names (but for names that
    start with an underscore, which are used here, and the three new ones,
    which are replaced).
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    columns = docs.columns
    split = docs.withColumn("_length", F.octet_length(F.coalesce(text_col, F.lit("")))) \
        .withColumn("_digit", _digit(text_col, 0, FIRST_DIGIT))
    first = ["_length", "_digit"]
    repeated = stored(spark, split.groupBy(first).count().where("count > 1").drop("count"), "radix-groups")
    repeated = measured(repeated, row_bytes=FIRST_DIGIT + 40)  # while it is small, no text is shuffled
    alone = split.join(repeated, first, "left_anti").select(
        *columns, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    open_rows = stored(spark, split.join(repeated, first).select(
        *columns, "_length", F.col("_digit").alias("_group"),
        F.monotonically_increasing_id().alias("_row")), "radix-open")

    results, start, width = alone, FIRST_DIGIT, FIRST_DIGIT * DIGIT_GROWTH
    while not open_rows.isEmpty():
        split = open_rows.withColumn("_digit", _digit(text_col, start, width))
        groups = stored(spark, split.groupBy(_SPLIT).agg(
            F.count("*").alias("group_size"), F.max(F.struct(id_col, "_row")).alias("_keep"),
            F.min("_row").cast("string").cast("binary").alias("_next")).where("group_size > 1"), "radix-groups")
        start, width = start + width, width * DIGIT_GROWTH
        ended = F.col("_next").isNull() | (F.col("_length") <= start)
        step = stored(spark, split.join(groups, _SPLIT, "left").select(
            *columns, "_length", F.col("_next").alias("_group"), "_row", ended.alias("_ended"),
            F.when(F.col("_next").isNull(), F.col(id_col)).otherwise(F.col(f"_keep.{id_col}")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce(F.col("_keep._row") == F.col("_row"), F.lit(True)).alias("kept")), "radix-open")
        results = results.unionByName(step.where("_ended").select(*columns, "keep_id", "group_size", "kept"))
        open_rows = step.where("NOT _ended").select(*columns, "_length", "_group", "_row")
    return results


def drop_exact_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of docs that `mark_exact_copies` keeps, with the columns of docs."""
    return mark_exact_copies(spark, docs, id_col, text_col).where("kept").select(*docs.columns)

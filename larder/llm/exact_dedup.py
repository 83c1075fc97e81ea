"""Exact deduplication of texts that stays balanced when one text fills a third of the table.

Equal texts are combined three times: inside each task, per (text, salt) and
per text. The text itself is a grouping key every time, so a digest only
routes rows and never decides that two texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.files import read_table

SALTS = 16


def normalized_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """For every row of ``docs`` the group of equal texts that it belongs to.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``: the smallest id
    of the group stays. Texts are equal after :func:`normalized_text`; null and
    empty texts form one group. Rows with a null id count in ``group_size`` and
    stay only where the whole group has no id. Rows that repeat an id together
    with its text are one document and share its outcome. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalized_text(F.col(text_col)).alias("content"))
    texts = texts.withColumn("digest", F.unhex(F.sha2(F.col("content").cast("binary"), 256)))
    salt = F.pmod(F.xxhash64("id"), F.lit(salts))
    salted = texts.groupBy("digest", salt.alias("salt"), "content").agg(F.min("id").alias("keep"), F.count("*").alias("n"))
    groups = salted.groupBy("digest", "content").agg(F.min("keep").alias("keep"), F.sum("n").alias("n"))
    # A second hash and the length travel for the text from here on.
    identity = [F.xxhash64("content").alias("hash"), F.length("content").alias("chars")]
    copied = groups.where("n > 1").select("digest", *identity, "keep", "n")
    rows = texts.select("id", "digest", *identity)
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep"))
    return rows.join(copied, ["digest", "hash", "chars"], "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay after exact deduplication, with all their columns."""
    dropped = exact_groups(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("dropped_id"))
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["dropped_id"]), "left_anti")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group, survivor and digest of every document's text."""
    return exact_groups(read_table(spark, tables_dir, "documents"))

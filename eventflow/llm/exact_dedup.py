"""Exact duplicates: a tree-merge of digest runs.

Every row's normalised text becomes a SHA-256 digest, so text never leaves the
scan.  Rows are dealt into runs by a hash of their position, each run is reduced to one
entry per digest, and runs are then merged ``fan_in`` at a time, round by round,
until one is left.  An entry holds the digest, the best identifier and the
number of rows behind it.  A text that fills a third of the corpus is thus
reduced inside every run before it meets its copies.

The 256-bit digest together with the byte length stands for the text: entries
merge only when both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.text import ascii_lower, free_names
from eventflow.session import materialize


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, doc_id, digest, n_bytes) for each row; ``row`` tells repeated rows apart.

    Null text counts as empty.  The result is written once, so ``row`` is stable.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return materialize(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.unhex(F.sha2(ascii_lower(text), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes")))


def merge_runs(digests: DataFrame, keep: str = "smallest", runs: int = 64, fan_in: int = 8) -> DataFrame:
    """One row per distinct text: digest, n_bytes, best (doc_id, row) and group_size.

    ``keep`` names the identifier that survives, "smallest" or "largest".  A
    null identifier survives only where its whole group has none; among equal
    identifiers the first row in storage order survives.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    sign = 1 if keep == "smallest" else -1
    # Ordered so that the minimum is the survivor, whichever end is asked for.
    rank = F.struct(F.col("doc_id").isNull().alias("none"), (F.col("doc_id") * sign).alias("key"), F.col("row"))
    level = digests.select("digest", "n_bytes", F.pmod(F.xxhash64("row"), F.lit(runs)).alias("run"),
                           rank.alias("best"), F.lit(1).cast("long").alias("size"))
    while True:
        level = level.groupBy("digest", "n_bytes", "run").agg(
            F.min("best").alias("best"), F.sum("size").alias("size"))
        if runs == 1:
            break
        runs = -(-runs // fan_in)
        level = level.withColumn("run", F.floor(F.col("run") / fan_in) if runs > 1 else F.lit(0).cast("long"))
    return level.select("digest", "n_bytes", (F.col("best.key") * sign).alias("keep_id"),
                        F.col("best.row").alias("keep_row"), F.col("size").alias("group_size"))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each row's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256, n_bytes.

    Texts are equal when they are identical after lower-casing A-Z.  One row per
    input row, dropped ones too.  Exactly one row of each group has ``kept``
    true, also where rows repeat with the same identifier.  Null text is empty;
    an empty table gives an empty result.
    """
    digests = text_digests(docs, id_col, text_col)
    groups = materialize(merge_runs(digests, keep))
    # Both sides are stored tables, so adaptive execution can split a digest
    # that fills a large part of the corpus over many tasks.
    return digests.join(groups, ["digest", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "n_bytes")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Rows that repeat with the same identifier and text leave one row; which of
    them stays is open where their other columns differ.
    """
    kept_id, kept_sha, sha = free_names(docs, "kept_id", "kept_sha", "sha")
    kept = exact_duplicates(docs, keep).where("kept").select(F.col("doc_id").alias(kept_id), F.col("text_sha256").alias(kept_sha))
    marked = docs.withColumn(sha, F.sha2(ascii_lower(F.coalesce(F.col("text"), F.lit(""))), 256))
    return (marked.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(sha) == F.col(kept_sha)))
            .dropDuplicates([kept_id, kept_sha]).select(*docs.columns))

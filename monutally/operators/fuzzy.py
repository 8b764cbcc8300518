"""Suggesting crosswalk keys for place names that differ by one character edit.

Comparing every unknown name with every key of its district would emit all pairs of a
district, which a large district makes quadratic. Instead both sides emit a hash of each
single-character deletion, tagged with the position deleted, and meet in an equi-join:

- a deletion from one name equal to the other whole name is an insertion or deletion;
- the same position deleted from both giving equal strings is a substitution.

Every pair at distance one meets on at least one of these keys. Hash collisions can only
add candidates, and each candidate is confirmed with the exact edit distance, so the
result is exact. A name of length L emits L + 1 narrow rows, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _variants(name: Column) -> Column:
    """(pos, hash) for the name itself (pos 0) and for each single-character deletion."""
    deletions = F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.struct(
            i.alias("pos"),
            F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))).alias(
                "hash"
            ),
        ),
    )
    whole = F.array(F.struct(F.lit(0).alias("pos"), F.xxhash64(name).alias("hash")))
    return F.when(F.length(name) > 0, F.concat(whole, deletions)).otherwise(whole)


def one_edit_pairs(left: DataFrame, right: DataFrame, group: str, left_name: str, right_name: str) -> DataFrame:
    """Distinct pairs of ``left`` and ``right`` rows in the same ``group`` whose names are
    at Levenshtein distance exactly 1 (code points, case-sensitive).

    ``left`` holds (group, left_name); ``right`` holds (group, right_name, ...).
    """
    lv = left.select(group, left_name, F.explode(_variants(F.col(left_name))).alias("lv")).select(
        group, left_name, F.col("lv.pos").alias("lpos"), F.col("lv.hash").alias("lhash")
    )
    right_cols = [c for c in right.columns if c != group]
    rv = right.select(
        F.col(group).alias("r_group"), *right_cols, F.explode(_variants(F.col(right_name))).alias("rv")
    ).select("r_group", *right_cols, F.col("rv.pos").alias("rpos"), F.col("rv.hash").alias("rhash"))
    # A deletion on one side meets the other side whole, or both sides at the same position.
    same_position = (F.col("lpos") == F.col("rpos")) & (F.col("lpos") > 0)
    one_side_whole = ((F.col("lpos") == 0) & (F.col("rpos") > 0)) | ((F.col("lpos") > 0) & (F.col("rpos") == 0))
    cond = (lv[group] == F.col("r_group")) & (F.col("lhash") == F.col("rhash")) & (same_position | one_side_whole)
    candidates = lv.join(rv, cond, "inner").select(group, left_name, *right_cols).distinct()
    return candidates.where(F.levenshtein(F.col(left_name), F.col(right_name)) == 1)

"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Rows that only one version has, or that differ in a watched column.

    ``columns`` maps each watched column to its name in the result, where it stands twice:
    ``old_<name>`` and ``new_<name>``, null where the row is absent.  ``change`` is 'added',
    'removed' or 'changed'.  Nulls equal each other.  Keys are unique and not null.
    """
    before = old.select(F.col(key).alias("_old"), *(F.col(c).alias(f"old_{name}") for c, name in columns.items()))
    after = new.select(F.col(key).alias("_new"), *(F.col(c).alias(f"new_{name}") for c, name in columns.items()))
    differs = F.lit(False)
    for name in columns.values():
        differs = differs | ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(differs, "changed"))
    return before.join(after, F.col("_old") == F.col("_new"), "full").withColumn("change", change).where("change is not null").select(
        F.coalesce("_new", "_old").alias(key), "change", *(f"{side}_{name}" for name in columns.values() for side in ("old", "new")))

"""Change detection between two snapshots of a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the rows that differ, with `change_kind` set to "added", "removed" or "changed".

    Both DataFrames must have unique, non-null keys. Values are compared with null-safe equality. Removed rows
    contain their old values; added and changed rows contain their new values.
    """
    values = F.struct(*(name for name in old.columns if name != key))
    before, after = F.col("before"), F.col("after")
    change_kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old.select(key, values.alias("before"))
        .join(new.select(key, values.alias("after")), key, "full")
        .filter(~before.eqNullSafe(after))
        .select(
            key,
            change_kind.alias("change_kind"),
            F.coalesce(after, before).alias("shown"),
        )
        .select(key, "change_kind", "shown.*")
    )

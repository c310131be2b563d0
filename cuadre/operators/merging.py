"""Three-way merge: apply the diff between two versions of a table to a third."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from cuadre.operators.lineage import stage
from cuadre.operators.sieves import KeyFilter

APPLIED = "applied"
ALREADY_APPLIED = "already_applied"


def diff_rows(old: DataFrame, new: DataFrame, small: bool = False) -> DataFrame:
    """Return `(id, old, new)` for every row that differs; a missing version is null.

    Rows are first compared by 64-bit hash, and full rows are shuffled only where the hashes differ.
    With `small`, full rows are compared directly, so each table is scanned only once.
    """
    if not small:
        hashes = _hash_rows(old, "old").join(_hash_rows(new, "new"), "id", "full")
        key_filter = KeyFilter(
            stage(hashes.filter(~equal_null("old", "new")).select("id"))
        )
        old, new = map(key_filter.candidates, (old, new))
    joined = _pack_rows(old, "old").join(_pack_rows(new, "new"), "id", "full")
    return joined.filter(~equal_null("old", "new"))


def merge_rows(
    changes: DataFrame, current: DataFrame, guard_cols: Collection[str] = ()
) -> DataFrame:
    """Merge each change from `diff_rows` with the row of the same id in `current`, adding:

    - `action`: `write`, `create` or `unlink`;
    - `fields`: the fields that a `write` changes;
    - `now` and `merged`: the current row before and after the change; null if absent;
    - `conflicts`: the fields whose current value matches neither the old nor the new value. A
      `write` checks only its changed fields and `guard_cols`; the other actions check all fields;
    - `outcome`: the first that applies of `record_missing`, `already_applied`, `conflict` and
      `applied`.

    Comparisons are null-safe, and arrays are compared as whole values.
    """
    old, new, now = map(col, ("old", "new", "now"))
    is_write = old.isNotNull() & new.isNotNull()
    changed = {
        name: is_write & ~equal_null(old[name], new[name]) for name in current.columns
    }

    def has_conflict(name: str) -> Column:
        is_checked = ~is_write | changed[name] | lit(name in guard_cols)
        eq_old, eq_new = (
            row.isNotNull() & now[name].eqNullSafe(row[name]) for row in (old, new)
        )
        return is_checked & ~eq_old & ~eq_new

    def get_flagged_fields(flags: dict[str, Column]) -> Column:
        return array_compact(array(*(when(flag, name) for name, flag in flags.items())))

    merged_cols = (
        when(flag, new[c]).otherwise(now[c]).alias(c) for c, flag in changed.items()
    )
    is_noop = equal_null("now", "merged")
    conflicts = get_flagged_fields(
        {name: has_conflict(name) for name in current.columns}
    )
    action = when(is_write, "write").when(old.isNull(), "create").otherwise("unlink")
    outcome = (
        when(is_write & now.isNull(), "record_missing")
        .when(is_noop, ALREADY_APPLIED)
        .when(size("conflicts") > 0, "conflict")
        .otherwise(APPLIED)
    )
    return (
        changes.join(_pack_rows(current, "now"), "id", "left")
        .withColumns({"action": action, "fields": get_flagged_fields(changed)})
        .withColumn("merged", when(is_write, struct(*merged_cols)).otherwise(new))
        .withColumn(
            "conflicts", when(now.isNull() | is_noop, array()).otherwise(conflicts)
        )
        .withColumn("outcome", outcome)
    )


def apply_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply the given `merge_rows` results to `rows` as upserts and deletes."""
    upserts = merges.filter(col("merged").isNotNull()).select("merged.*")
    return rows.join(merges, "id", "left_anti").unionByName(upserts)


def _pack_rows(rows: DataFrame, out_col: str) -> DataFrame:
    return rows.select("id", struct("*").alias(out_col))


def _hash_rows(rows: DataFrame, out_col: str) -> DataFrame:
    """Hash each row, explicitly encoding the nulls and array boundaries that `xxhash64` ignores."""
    hash_inputs = []
    for field in rows.schema:
        value = col(field.name)
        is_atomic = isinstance(field.dataType, AtomicType)
        hash_inputs += [
            value.isNull(),
            value,
            *([] if is_atomic else [value.cast("string")]),
        ]
    return rows.select("id", xxhash64(*hash_inputs).alias(out_col))

"""Constraint checks that a full load must pass before it is published."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.operators.constraints import profile_foreign_keys, profile_key


class ConstraintViolationError(ValueError):
    """Raised when a load violates a constraint. `reason` is 'empty', 'duplicate_key', 'null_value' or 'missing_parent'."""

    def __init__(self, table: str, reason: str, row_count: int, detail: str) -> None:
        super().__init__(f"refused {row_count} rows for {table} ({reason}): {detail}")
        self.reason = reason
        self.offered_rows = row_count


def check_load(
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    required: Sequence[str] = (),
    parents: Mapping[str, DataFrame] | None = None,
) -> int:
    """Return the row count, or raise `ConstraintViolationError` for the first violated constraint.

    Key columns must always be non-null. `parents` maps foreign key columns to DataFrames of their valid keys.
    """
    required = list(dict.fromkeys([*key, *required]))
    profile = profile_key(rows, key, required).first()
    row_count = profile.total_rows
    if row_count == 0:
        raise ConstraintViolationError(
            name, "empty", row_count, "a load must have rows"
        )
    if profile.repeated_keys:
        raise ConstraintViolationError(
            name,
            "duplicate_key",
            row_count,
            f"{profile.repeated_keys} values of {', '.join(key)} repeat",
        )
    if profile.incomplete_rows:
        detail = f"{profile.incomplete_rows} rows lack one of {', '.join(required)}"
        raise ConstraintViolationError(name, "null_value", row_count, detail)
    if parents and (
        orphan := profile_foreign_keys(rows, parents).where("is_orphan").first()
    ):
        raise ConstraintViolationError(
            name,
            "missing_parent",
            row_count,
            f"{orphan.column_name} {orphan.key_value} has no parent row",
        )
    return row_count

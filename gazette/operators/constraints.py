"""Declared table constraints, checked over whole tables; each check returns the offending rows.

Every check is an aggregation that combines map-side (so a key held by a third of the
rows costs one partial row per task) or a join against a small derived key set that
adaptive execution broadcasts when its measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.text import code_points


def _all_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def repeated_keys(df: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """Unique-key violations: each fully non-NULL key held by more than one row.

    NULL never collides in a unique key, so keys with a NULL part are skipped.
    Returns the key columns, row_count, min_id and max_id.
    """
    return (
        df.where(_all_present(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"), F.min(id_col).alias("min_id"), F.max(id_col).alias("max_id"))
        .where(F.col("row_count") > 1)
    )


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Primary-key violations: the NULL key (if any row has it) and every repeated key."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
    )


def primary_key_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Primary-key violations of several tables: table_name, key_value, row_count."""
    parts = [
        key_violations(df, key).select(F.lit(name).alias("table_name"), F.col("key_value").cast("bigint"), "row_count")
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def missing_parents(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key.

    The distinct child keys are anti-joined with the parent first; the orphan key set
    is then semi-joined back, so the big child side is never shuffled on a hot key
    unless that key really is an orphan.
    """
    keys = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("__k")).distinct()
    orphans = keys.join(parent.select(F.col(pk).alias("__k")), "__k", "left_anti")
    return child.join(orphans, child[fk] == orphans["__k"], "left_semi")


def reference_report(children: dict[str, tuple[DataFrame, str]], parent: DataFrame, fk: str = "zone_id", pk: str = "id") -> DataFrame:
    """Orphan references of several children: table_name, row_id, zone_id, one row each."""
    parts = [
        missing_parents(df, fk, parent, pk).select(
            F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"), F.col(fk).alias(fk)
        )
        for name, (df, row_id) in children.items()
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def too_long(df: DataFrame, limits: dict[str, int], row_id: str = "id") -> DataFrame:
    """Text values over their limit in code points: row_id, column_name, chars.

    One scan per table checks all its limited columns; NULL passes.
    """
    checks = F.array(
        *[
            F.when(code_points(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"), code_points(F.col(c)).alias("chars")))
            for c, n in limits.items()
        ]
    )
    return (
        df.select(F.col(row_id).alias("row_id"), F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v"))
        .select("row_id", "v.column_name", F.col("v.chars").cast("int").alias("chars"))
    )


def value_report(tables: dict[str, tuple[DataFrame, dict[str, int]]]) -> DataFrame:
    """Over-long values of several tables: table_name, row_id, column_name, chars."""
    parts = [too_long(df, limits).select(F.lit(name).alias("table_name"), "*") for name, (df, limits) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def rows_with_repeated_keys(df: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """Every row whose fully non-NULL key is also held by another row."""
    dup = repeated_keys(df, keys, id_col).select(*keys)
    return df.join(dup, keys, "left_semi")


def audit(
    tables: dict[str, DataFrame],
    limits: dict[str, dict[str, int]],
    unique: dict[str, list[str]],
    references: dict[str, str],
    parent: str = "zones",
) -> DataFrame:
    """Every violating row of a set of tables: table_name, row_id, rule, column_name.

    Rules: duplicate_id (NULL or repeated id, every table), duplicate_key (each row of
    a repeated unique key), missing_parent (orphan foreign key) and too_long.
    """

    def tag(df: DataFrame, table: str, rule: str, column: str, row_id: str = "row_id") -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.col(row_id).cast("bigint").alias("row_id"),
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
        )

    parts = [tag(key_violations(df, "id"), name, "duplicate_id", "id", "key_value") for name, df in tables.items()]
    for name, keys in unique.items():
        parts.append(tag(rows_with_repeated_keys(tables[name], keys), name, "duplicate_key", ",".join(keys), "id"))
    for name, fk in references.items():
        parts.append(tag(missing_parents(tables[name], fk, tables[parent], "id"), name, "missing_parent", fk, "id"))
    for name, cols in limits.items():
        long_rows = too_long(tables[name], cols)
        parts.append(
            long_rows.select(
                F.lit(name).alias("table_name"), "row_id", F.lit("too_long").alias("rule"), "column_name"
            )
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Fill columns the input omits with their defaults; a present column, NULLs included, is kept."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def over_limit(limits: dict[str, int]) -> Column:
    """'too_long' for rows with a text over its limit, else NULL."""
    over = reduce(lambda a, b: a | b, [F.coalesce(code_points(F.col(c)) > n, F.lit(False)) for c, n in limits.items()], F.lit(False))
    return F.when(over, F.lit("too_long"))


def without_parent(checked: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Set ``reason`` of yet faultless rows whose non-NULL foreign key has no parent.

    Only the distinct keys meet the parents; the orphans among them are few.
    """
    keys = checked.where(F.col(fk).isNotNull()).select(fk).distinct()
    orphans = keys.join(parent.select(F.col(pk).alias(fk)), fk, "left_anti").withColumn("__orphan", F.lit("missing_parent"))
    return checked.join(orphans, fk, "left").select(
        *[F.coalesce("reason", "__orphan").alias(c) if c == "reason" else c for c in checked.columns]
    )


def superseded(checked: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """Set ``reason`` of yet faultless rows whose non-NULL key a faultless row with a higher id holds."""
    last = repeated_keys(checked.where("reason IS NULL"), keys, id_col).select(*keys, F.col("max_id").alias("__last"))
    older = F.when(F.col(id_col) < F.col("__last"), F.lit("duplicate_key"))
    return checked.join(last, keys, "left").select(
        *[F.coalesce(F.col("reason"), older).alias(c) if c == "reason" else c for c in checked.columns]
    )

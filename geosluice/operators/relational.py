"""Joins, deduplication and window operations that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosluice.functions.sql import identifier, literal

# Use a prime so that keys with a common stride are still distributed across the whole bitmap.
_BITMAP_BITS = 2**26 - 5


class Ordering(NamedTuple):
    """A sort expression, plus increasingly coarse expressions that bucket it into contiguous ranges."""

    rank: str
    spans: Sequence[str]

    @classmethod
    def by_time(cls, timestamp: str) -> Ordering:
        """Order by timestamp, with minute and day buckets."""
        return cls(
            timestamp,
            [f"unix_seconds({timestamp}) div {seconds}" for seconds in (60, 86_400)],
        )


def create_literal_frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from SQL literals, so reading it needs no Python worker."""
    structs = [f"struct({', '.join(map(literal, row))})" for row in rows]
    typed_array = f"cast(array({', '.join(structs)}) AS array<struct<{schema}>>)"
    return spark.sql(f"SELECT inline({typed_array}) WHERE {literal(bool(structs))}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summarize(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Run a ``GROUP BY`` with keys and aggregates given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, evaluating every expression against the input DataFrame."""
    columns = {name: F.expr(expr) for name, expr in expressions.items()}
    return df.withColumns(columns) if columns else df


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Adaptive query execution splits a skewed partition only when both join sides come directly from
    a shuffle, which is not the case for a table just grouped by the join keys. Adding a hash of
    the keys to the join forces that shuffle, and gives the sort-merge join a cheap first sort key.
    """
    key_exprs = [identifier(key) for key in keys]
    left_schema = df.schema
    right_schema = lookup_df.schema
    if any(
        left_schema[key].dataType.simpleString()
        != right_schema[key].dataType.simpleString()
        for key in keys
    ):
        # Equal numbers of different types hash differently, so cast both sides to a common type.
        common_types = (
            df.selectExpr(*key_exprs).union(lookup_df.selectExpr(*key_exprs)).dtypes
        )
        key_exprs = [
            f"cast({expr} AS {data_type})"
            for expr, (_, data_type) in zip(key_exprs, common_types)
        ]
    key_hash = f"xxhash64({', '.join(key_exprs)}) AS _key_hash"
    joined = df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer ``key`` is in ``keys_df``, allowing some false positives.

    Use this before joining wide rows, as it does not shuffle ``df``. The broadcast bitmap is capped
    at about a million words regardless of key count; more keys only raise the false positive rate.
    """
    bit = f"int(pmod({identifier(key)}, {_BITMAP_BITS}))"
    bitmap = summarize(
        keys_df,
        [f"{bit} div 64 AS _word"],
        f"bit_or(shiftleft(1L, {bit} % 64)) AS _bits",
    )
    return df.join(
        F.broadcast(bitmap),
        F.expr(f"{bit} div 64 = _word AND bit_get(_bits, {bit} % 64) = 1"),
        "left_semi",
    )


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls ranked lowest.

    Uses an aggregate rather than a ranking window, so each task shuffles only one row per key.
    """
    value_columns = [identifier(name) for name in df.columns if name not in keys]
    top_row_expr = f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS _best"
    return summarize(df, [identifier(key) for key in keys], top_row_expr).selectExpr(
        *(
            identifier(name) if name in keys else f"_best.{identifier(name)}"
            for name in df.columns
        )
    )


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    ordering: Ordering,
    value: str,
    alias: str,
    *,
    later: bool = False,
) -> DataFrame:
    """Add ``value`` from the previous row (lag) within each key, or the next row (lead) if ``later``.

    Rows must be unique by keys and ordering. Adjacent rows are first resolved within each bucket.
    Only a bucket's first and last rows are then compared in the next coarser bucket, and finally
    per key, so no window partition has to hold all rows of a hot key.
    """
    order_clause = f"ORDER BY {ordering.rank} {'DESC' if later else 'ASC'}"
    df = df.selectExpr("*", "NULL AS _near", "TRUE AS _opens", "TRUE AS _closes")
    for bucket in (*ordering.spans, "NULL"):
        bucket_keys = (
            f"_opens OR _closes, if(_opens OR _closes, {bucket}, {ordering.spans[0]})"
        )
        window = f"OVER (PARTITION BY {', '.join(keys)}, {bucket_keys} {order_clause})"
        df = with_columns(
            df,
            _near=f"if(_opens, lag({value}) {window}, _near)",
            _opens=f"_opens AND lag(FALSE, 1, TRUE) {window}",
            _closes=f"_closes AND lead(FALSE, 1, TRUE) {window}",
        )
    return df.drop("_opens", "_closes").withColumnRenamed("_near", alias)


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown.

    A plain filter is pushed below the projection that defines its columns, which would re-parse
    the same JSON for every reference. A generator blocks that pushdown.
    """
    flagged = df.selectExpr("*", f"array({condition}) AS _verdict")
    filtered = flagged.selectExpr("*", "explode_outer(_verdict) AS _keep").filter(
        "_keep"
    )
    return filtered.drop("_verdict", "_keep")


def with_reusable_shuffle(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Shuffle an expensive DataFrame so that branches of one query can reuse it without recomputing.

    Spark reuses a shuffle only between identical plans. The generator prevents each branch's
    filters and column pruning from being pushed below it.
    """
    return df.hint("rebalance", *partition_columns).selectExpr(
        "inline_outer(array(struct(*)))"
    )

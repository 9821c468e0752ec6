"""Generic table operations shared by the domain jobs.

They are written to stay distributed when one key holds a large share of the
rows: "first row per key" is an aggregation (combined map-side) rather than a
window, a global ordinal never gathers all rows into one task, and the full
outer join used by the dashboard keeps its skewed side on the streamed side of
an outer join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rimon.functions.text import strip_text


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def conform(df: DataFrame, schema: Mapping[str, DataType | str],
            aliases: Mapping[str, Sequence[str]] | None = None,
            required: Iterable[str] = ()) -> DataFrame:
    """Rename, order and type columns in one ``select``.

    Each output column takes the first of its aliases present in ``df``;
    absent optional columns are added as typed NULLs, and an absent required
    column raises before any data is read.
    """
    aliases = aliases or {}
    present = set(df.columns)
    required = set(required)
    out = []
    for name, dtype in schema.items():
        source = next((a for a in [name, *aliases.get(name, ())] if a in present), None)
        if source is None:
            if name in required:
                raise ValueError(f"missing required column {name!r}")
            out.append(F.lit(None).cast(dtype).alias(name))
        else:
            out.append(F.col(f"`{source}`").cast(dtype).alias(name))
    return df.select(out)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Raise when any of ``columns`` is absent; return ``df`` unchanged."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def drop_blank_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Drop rows whose key is NULL or blank; kept keys are not trimmed."""
    cond = F.lit(True)
    for k in _cols(keys):
        cond = cond & F.coalesce(strip_text(k) != "", F.lit(False))
    return df.filter(cond)


def keep_first(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str],
               descending: bool = False) -> DataFrame:
    """The whole first row per key under ``order_by`` (ties broken by the order columns).

    Implemented as ``min_by`` over a struct, so a hot key is reduced map-side
    instead of being sorted in one task as a window would.
    """
    keys, order = _cols(keys), _cols(order_by)
    others = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(f"`{c}`") for c in others])
    rank = F.struct(*[F.col(f"`{c}`") for c in order])
    pick = F.max_by(payload, rank) if descending else F.min_by(payload, rank)
    return (df.groupBy(*keys).agg(pick.alias("_row"))
              .select(*keys, *[F.col("_row")[c].alias(c) for c in others])
              .select(*df.columns))


def keep_last(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str]) -> DataFrame:
    """Last write wins: the row with the greatest ``order_by`` per key."""
    return keep_first(df, keys, order_by, descending=True)


def group_total(df: DataFrame, keys: str | Sequence[str], measure: str, name: str) -> DataFrame:
    """Put each group's sum of ``measure`` (NULL as 0) on every row of the group.

    The sum is aggregated and joined back rather than computed in a window,
    so a group holding most rows is combined map-side.
    """
    keys = _cols(keys)
    sums = df.groupBy(*keys).agg(F.sum(F.coalesce(F.col(measure), F.lit(0))).cast("bigint").alias(name))
    cond = [df[k].eqNullSafe(sums[k]) for k in keys]
    return df.join(sums, cond, "left").select(df["*"], F.coalesce(sums[name], F.lit(0)).alias(name))


def split_zero_totals(df: DataFrame, measure: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a positive ``measure``, and the report of NULL, zero or negative ones."""
    zero = F.coalesce(F.col(measure), F.lit(0)) <= 0
    return df.filter(~zero), df.filter(zero)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL per column with a default value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def filter_equals(df: DataFrame, choices: Mapping[str, object]) -> DataFrame:
    """AND of equality tests; ``None`` or the text ``"None"`` means no filter."""
    for col, value in choices.items():
        if value is None or value == "None":
            continue
        df = df.filter(F.col(col) == F.lit(value))
    return df


def passes_choices(choices: Mapping[str, Sequence[object] | None]) -> Column:
    """OR within a facet, AND across facets; an empty or absent list imposes nothing.

    A NULL value passes only when ``None`` is one of the listed values.
    """
    passes = F.lit(True)
    for col, values in choices.items():
        if values:
            real = [v for v in values if v is not None]
            wanted = F.coalesce(F.col(col).isin(real), F.lit(False)) if real else F.lit(False)
            passes = passes & (wanted | F.col(col).isNull() if len(real) != len(values) else wanted)
    return passes


def filter_in(df: DataFrame, choices: Mapping[str, Sequence[object] | None]) -> DataFrame:
    """The rows that pass :func:`passes_choices`."""
    return df.filter(passes_choices(choices))


def has_all_flags(flags: Sequence[str]) -> Column:
    """Every listed boolean flag is true; a NULL flag counts as false.  No flags impose nothing."""
    return reduce(lambda so_far, flag: so_far & F.coalesce(F.col(flag), F.lit(False)), flags, F.lit(True))


def join_new_columns(base: DataFrame, other: DataFrame, key: str, order_by: str | Sequence[str]) -> DataFrame:
    """Left-join from ``other`` only the columns ``base`` lacks, then keep the first row per key.

    ``base`` wins wherever it has a column, even where its value is NULL.
    ``other`` is reduced to one row per key (first under ``order_by``) before
    the join, so the join cannot fan out; rows of ``base`` that share a key
    are then reduced to the first under ``order_by``.  ``order_by`` names
    columns of ``base``.
    """
    order = _cols(order_by)
    new = [c for c in other.columns if c not in base.columns and c != key]
    if new:
        own_order = [c for c in order if c in other.columns] or [key]
        lookup = keep_first(other.select(key, *new, *[c for c in own_order if c != key and c not in new]),
                            key, own_order).select(key, *new)
        base = base.join(lookup, key, "left").select(*base.columns, *new)
    return keep_first(base, key, order)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Ordered limit (planned as a per-partition top-k plus a final merge)."""
    return df.orderBy(*order_by).limit(k)


def global_ordinal(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in a total order.

    Rows are range-partitioned and sorted on ``order_by``; the partitioned
    result is checkpointed so its layout is fixed, each partition's row count
    is aggregated (one row per partition), and a row's ordinal is its
    partition's offset plus its index inside the partition.  No task ever
    holds more than one range partition.  ``order_by`` must be a total order
    (end it with a unique key).
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order_by)
                .sortWithinPartitions(*order_by)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id()))
    from rimon.session import work_dir
    work_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order globally and broadcast.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, F.col("_offset") + local + 1)
                  .drop("_part", "_mono", "_offset"))


def outer_join_skewed(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key`` with NULL keys never matching.

    Written as ``big LEFT JOIN small`` plus the ``small`` rows whose key does
    not occur in ``big`` (anti-join against ``big``'s distinct keys).  The
    side that may hold a hot key is only ever streamed through an outer or
    anti join, which adaptive execution can split, and the distinct keys are
    reduced map-side.  Returns the key coalesced from both sides.
    """
    other_small = [c for c in small.columns if c != key]
    other_big = [c for c in big.columns if c != key]
    left = big.join(small, big[key] == small[key], "left").select(
        F.coalesce(big[key], small[key]).alias(key),
        *[small[c] for c in other_small], *[big[c] for c in other_big])
    big_keys = big.select(key).filter(F.col(key).isNotNull()).distinct()
    rest = small.join(big_keys, key, "left_anti").select(
        key, *other_small, *[F.lit(None).cast(big.schema[c].dataType).alias(c) for c in other_big])
    return left.unionByName(rest)


def dense_grid(counts: DataFrame, row_key: str, col_key: str, value: str) -> DataFrame:
    """Every (row value, column value) pair of a small count table, absent pairs as 0.

    The distinct column values are gathered once into an array (a scalar
    subquery over an already aggregated table) and exploded per row value, so
    no join of unbounded inputs is needed.  NULL is kept as a value of both.
    """
    col_values = counts.select(F.array_sort(F.collect_set(F.struct(F.col(col_key).alias("v")))).alias("a"))
    grid = (counts.select(F.col(row_key).alias("_r")).distinct()
                  .select("_r", F.explode(col_values.scalar()).alias("_c"))
                  .select("_r", F.col("_c.v").alias("_c")))
    cells = counts.select(F.col(row_key).alias("_r2"), F.col(col_key).alias("_c2"), F.col(value).alias("_n"))
    cond = F.col("_r").eqNullSafe(F.col("_r2")) & F.col("_c").eqNullSafe(F.col("_c2"))
    return grid.join(cells, cond, "left").select(
        F.col("_r").alias(row_key), F.col("_c").alias(col_key),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(value))


def stack(df: DataFrame, keep: Sequence[str], pairs: Sequence[tuple[str, Column]],
          name_col: str, value_col: str) -> DataFrame:
    """Unpivot: one output row per input row and ``(label, column)`` pair."""
    arr = F.array(*[F.struct(F.lit(label).alias("n"), col.alias("v")) for label, col in pairs])
    return df.select(*keep, F.inline(arr)).withColumnsRenamed({"n": name_col, "v": value_col})

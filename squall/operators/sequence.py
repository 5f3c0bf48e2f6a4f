"""Order-dependent operators that stay distributed under skew.

A `Window.partitionBy(sensor)` puts every reading of a sensor in one task;
a factory-default id shared by thousands of devices would then sit whole in
one task.  These operators avoid that:

* `long_gaps` finds silences longer than a limit from per-(key, time bucket)
  minima and maxima, an aggregate that combines map-side.
* `consecutive_pairs` and `running_max_before` cut the time axis into slices
  of about equal row counts (approximate quantiles), so a hot key is split
  across many tasks; they work inside each slice and stitch slice boundaries
  together from a table with one row per (slice, key) - at most `partitions`
  rows per key.  Slices are a pure function of the time value, so every
  branch of a plan, and every retry of a task, agrees on them.
* `latest_before` and `greatest_shift` join that table back to the rows.  With
  many keys it is about as large as the rows, and Spark estimates decoded
  payloads at a fraction of their size, so both ask for a merge join; else
  Spark may broadcast one side whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, with microseconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def long_gaps(df: DataFrame, key: str, time: str, max_gap_seconds: float) -> DataFrame:
    """Consecutive readings of a key more than `max_gap_seconds` apart.

    With time cut into buckets as wide as the limit, two readings that far
    apart never share a bucket, and nothing lies between them, so they are
    the last reading of one non-empty bucket and the first of the next
    non-empty bucket.  Only per-bucket min/max survive the aggregation, and the
    window then runs over at most (time span / limit) rows per key.

    Returns (key, gap_start, gap_end, gap_seconds).
    """
    if max_gap_seconds <= 0:
        pairs = consecutive_pairs(df, [key], time)
        return pairs.where(F.col("_prev") < F.col(time)).select(
            key,
            F.col("_prev").alias("gap_start"),
            F.col(time).alias("gap_end"),
            seconds_between(F.col("_prev"), F.col(time)).alias("gap_seconds"),
        )
    width = int(round(max_gap_seconds * 1e6))
    bucket = F.floor(F.unix_micros(F.col(time)) / F.lit(width))
    per_bucket = df.groupBy(F.col(key), bucket.alias("_bucket")).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last")
    )
    prev_last = F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket"))
    gaps = per_bucket.select(
        key, prev_last.alias("gap_start"), F.col("_first").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    gaps = gaps.withColumn("gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end")))
    return gaps.where(F.unix_micros("gap_end") - F.unix_micros("gap_start") > F.lit(width))


def equal_cuts(times: DataFrame, n: int) -> list[float]:
    """Times, in microseconds, that cut the `_t` column into about `n` parts of equal row counts.

    Rows are counted per second, and seconds are put in order within days
    that start at the count of all days before, so no task orders more than a
    day's seconds.
    """
    per_second = times.where("_t is not null").groupBy(F.floor(F.unix_micros("_t") / F.lit(1_000_000)).alias("_second")).agg(F.count("*").alias("_n"))
    per_second = per_second.withColumn("_day", F.floor(F.col("_second") / F.lit(86_400)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = per_second.groupBy("_day").agg(F.sum("_n").alias("_rows")).select(
        "_day",
        F.coalesce(F.sum("_rows").over(before.orderBy("_day")), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    earlier = F.col("_start") + F.coalesce(F.sum("_n").over(before.partitionBy("_day").orderBy("_second")), F.lit(0))
    part = F.floor(earlier * F.lit(n) / F.col("_total"))
    firsts = per_second.join(days, "_day").select("_second", part.alias("_part")).groupBy("_part").agg(F.min("_second").alias("_second"))
    return [r["_second"] * 1e6 for r in firsts.where("_part > 0").collect()]


def time_slices(
    df: DataFrame,
    time: str,
    partitions: int | None = None,
    cuts_from: DataFrame | None = None,
    cuts_column: str | None = None,
) -> DataFrame:
    """Add `_slice`: which of about `partitions` equal-count time ranges a row is in.

    Boundaries lie where the running count of rows per second passes equal
    shares (only the `partitions - 1` boundaries reach the driver).  They are
    applied to `time` with a binary-search `Bucketizer`, so a slice is a pure
    function of the time value and equal times share a slice.  Rows without a
    time get slice -1.
    The counts may come from another table and column (`cuts_from`,
    `cuts_column`) - e.g. the stored broker arrival time, which tracks event
    time closely and is read without decoding any payload; that affects only
    how even the slices are, never the results.
    """
    from pyspark.ml.feature import Bucketizer

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = cuts_from if cuts_from is not None else df
    cuts = equal_cuts(source.select(F.col(cuts_column or time).alias("_t")), n) if n > 1 else []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    staged = df.withColumn("_t", F.coalesce(F.unix_micros(F.col(time)).cast("double"), F.lit(0.0)))
    if len(splits) < 3:
        slice_col = F.lit(0)
        bucketed = staged
    else:
        bucketed = Bucketizer(splits=splits, inputCol="_t", outputCol="_slice_d").transform(staged)
        slice_col = F.col("_slice_d").cast("int")
    # Never null; saying so keeps joins on the slice from adding not-null
    # filters that would make plan branches differ and defeat shuffle reuse.
    sliced = bucketed.withColumn(
        "_slice", F.coalesce(F.when(F.col(time).isNull(), F.lit(-1)).otherwise(slice_col), F.lit(-1))
    )
    return sliced.drop("_t", "_slice_d")


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    partitions: int | None = None,
    carry: Sequence[str] = (),
    cuts_from: DataFrame | None = None,
    cuts_column: str | None = None,
) -> DataFrame:
    """Each row with `_prev`, the previous `time` of the same key in time order.

    Columns named in `carry` also get the previous row's value as
    `_prev_<name>`; rows with equal times are ordered by the carried values.
    The first row of a key gets nulls; rows with null `time` are ignored.
    Rows are shuffled once, by (time slice, key): inside a slice a window
    finds the predecessor, and a slice's first row takes the key's last row
    of the previous non-empty slice from a window over first rows alone.
    """
    order = [time, *carry]
    rows = time_slices(df.where(F.col(time).isNotNull()), time, partitions, cuts_from, cuts_column)
    in_slice = Window.partitionBy("_slice", *keys).orderBy(*order)
    snapshot = F.struct(*[F.col(c).alias(c) for c in order])
    windowed = rows.select(
        *df.columns,
        "_slice",
        F.lag(snapshot).over(in_slice).alias("_inner_prev"),
        F.row_number().over(in_slice).alias("_rank"),
        F.max(snapshot).over(Window.partitionBy("_slice", *keys)).alias("_last"),
    )
    prev_last = F.last("_last", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    firsts = windowed.where(F.col("_rank") == 1).select(*df.columns, prev_last.alias("_before"))
    others = windowed.where(F.col("_rank") > 1).select(*df.columns, F.col("_inner_prev").alias("_before"))
    both = firsts.unionByName(others)
    previous = [F.col("_before")[time].alias("_prev")] + [F.col("_before")[c].alias(f"_prev_{c}") for c in carry]
    return both.select(*df.columns, *previous)


def running_max_before(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    name: str,
    partitions: int | None = None,
    cuts_from: DataFrame | None = None,
) -> DataFrame:
    """Add `name`: the largest `value` among all rows strictly earlier in `order`.

    A global prefix maximum without a single-task window.  `order[0]` must be a
    timestamp; rows are sliced on it and shuffled once by slice.  One window
    pass gives each row the running maximum inside its slice and each slice
    its own maximum; the maxima of all earlier slices (one row per slice, so
    at most `partitions` rows) are then broadcast back.  Both steps read the
    same shuffle, which Spark reuses.
    """
    ranged = time_slices(df, order[0], partitions, cuts_from)
    in_slice = Window.partitionBy("_slice").orderBy(*order)
    windowed = ranged.select(
        *df.columns,
        "_slice",
        F.max(value).over(in_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("_local"),
        F.max(value).over(Window.partitionBy("_slice")).alias("_slice_max"),
        F.row_number().over(in_slice).alias("_rank"),
    )
    per_slice = windowed.where(F.col("_rank") == 1).select("_slice", "_slice_max")
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select("_slice", F.max("_slice_max").over(earlier).alias("_carry"))
    joined = windowed.join(F.broadcast(carry), on="_slice", how="left")
    return joined.withColumn(name, F.greatest(F.col("_local"), F.col("_carry"))).select(*df.columns, name)


def longest_gap(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    partitions: int | None = None,
    cuts_from: DataFrame | None = None,
    cuts_column: str | None = None,
    summaries: dict[str, tuple[Column, str]] | None = None,
) -> DataFrame:
    """Per key, `max_gap_seconds`: the largest difference between consecutive non-null times.

    Null when a key has fewer than two times.  Rows are shuffled once, by
    (time slice, key); a window there yields each slice's inner gaps, and a
    table with one row per (slice, key) - first and last time, inner maximum -
    supplies the gaps across slice boundaries.  `summaries` maps output names
    to (partial aggregate, combining function: 'sum', 'min' or 'max'),
    computed in the same pass - e.g. counts over all of a key's rows,
    including rows without a time.
    """
    summaries = summaries or {}
    rows = time_slices(df, time, partitions, cuts_from, cuts_column)
    prev = F.lag(time).over(Window.partitionBy("_slice", *keys).orderBy(time))
    inner = rows.withColumn("_gap", seconds_between(prev, F.col(time)))
    per_slice = inner.groupBy("_slice", *keys).agg(
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
        F.max("_gap").alias("_inner"),
        *[partial.alias(name) for name, (partial, _) in summaries.items()],
    )
    timed_slice = F.when(F.col("_slice") >= 0, F.col("_last"))
    prev_last = F.last(timed_slice, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    across = per_slice.withColumn("_across", seconds_between(prev_last, F.col("_first")))
    combine = {"sum": F.sum, "min": F.min, "max": F.max}
    return across.groupBy(*keys).agg(
        F.greatest(F.max("_inner"), F.max("_across")).alias("max_gap_seconds"),
        *[combine[how](name).alias(name) for name, (_, how) in summaries.items()],
    )


def consecutive_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    partitions: int | None = None,
    cuts_from: DataFrame | None = None,
    cuts_column: str | None = None,
) -> DataFrame:
    """Every gap between consecutive non-null times of a key: (keys..., gap_seconds).

    Rows are shuffled once, by (time slice, key).  One window pass gives each
    row its gap to the previous row of the slice, and the first row of each
    (slice, key) the slice's first and last time; the gap into that first row
    then comes from a window over those first rows alone (one per slice and
    key).  Both steps read the same shuffle, which Spark reuses.
    """
    rows = time_slices(df.where(F.col(time).isNotNull()).select(*keys, time), time, partitions, cuts_from, cuts_column)
    in_slice = Window.partitionBy("_slice", *keys).orderBy(time)
    whole_slice = Window.partitionBy("_slice", *keys)
    windowed = rows.select(
        *keys,
        "_slice",
        seconds_between(F.lag(time).over(in_slice), F.col(time)).alias("gap_seconds"),
        F.row_number().over(in_slice).alias("_rank"),
        F.min(time).over(whole_slice).alias("_first"),
        F.max(time).over(whole_slice).alias("_last"),
    )
    inner = windowed.select(*keys, "gap_seconds")
    firsts = windowed.where(F.col("_rank") == 1)
    prev_last = F.last("_last", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    across = firsts.select(*keys, seconds_between(prev_last, F.col("_first")).alias("gap_seconds"))
    return inner.unionByName(across).where(F.col("gap_seconds").isNotNull())


def latest_before(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "before_",
    partitions: int | None = None,
    cuts_from: DataFrame | None = None,
    cuts_column: str | None = None,
) -> DataFrame:
    """As-of join: each `left` row with the latest `right` row of its key from strictly before its time.

    Adds `values` of that row, named with `prefix`; all null without one.  Of
    right rows with equal times the greatest in `order` counts.  Left rows are
    kept as they are, repeats, null keys and null times included.

    Both sides are shuffled together by (time slice, key).  A window inside
    each slice finds the latest row there; what a slice begins with comes from
    a table with one row per slice and key.
    """
    found = F.struct(time, *order, *[F.col(v).alias(f"_v{n}") for n, v in enumerate(values)])
    original = F.struct(*[F.col(c) for c in left.columns])
    asked = left.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_kind"), original.alias("_row"))
    known = right.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_kind"), found.alias("_found"))
    matchable = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    both = time_slices(asked.where(matchable).unionByName(known, allowMissingColumns=True), "_time", partitions, cuts_from, cuts_column)
    # At equal times the questions come first, so that they see earlier rows only.
    in_slice = Window.partitionBy("_slice", "_key").orderBy("_time", "_kind", "_found")
    windowed = both.select(
        "_slice", "_key", "_kind", "_row", F.last("_found", ignorenulls=True).over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_latest"),
        F.lead(F.lit(True)).over(in_slice).isNull().alias("_ends"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = windowed.where("_ends").select("_slice", "_key", F.last("_latest", ignorenulls=True).over(earlier).alias("_carried"))
    answered = windowed.where("_kind = 0").join(carried.hint("merge"), ["_slice", "_key"]).select("_row", F.coalesce("_latest", "_carried").alias("_latest"))
    rest = asked.where(~matchable).select("_row", F.lit(None).cast(answered.schema["_latest"].dataType).alias("_latest"))
    return answered.unionAll(rest).select("_row.*", *[F.col(f"_latest._v{n}").alias(f"{prefix}{v}") for n, v in enumerate(values)])


def greatest_shift(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    partitions: int | None = None,
    cuts_from: DataFrame | None = None,
    cuts_column: str | None = None,
) -> DataFrame:
    """Where each key's values shifted most: the split at which their running sum strays farthest from its straight line.

    Returns (key, n, split_time, shift, score) for keys with at least two
    different values: the number of values, the time of the first value after
    the split, the mean after it minus the mean before, and the distance in
    units of the standard deviation times the root of n.  `order[0]` is a
    time; rows without one, or without a value, must have been left out.  Of
    equally distant splits (to nine decimals) the first counts.

    Running sums are taken inside time slices; what each slice begins with
    comes from a table with one row per slice and key.
    """
    time = order[0]
    rows = time_slices(df.select(key, *order, F.col(value).alias("_value")), time, partitions, cuts_from, cuts_column)
    in_slice = Window.partitionBy("_slice", key).orderBy(*order)
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select(
        key, "_slice", F.row_number().over(in_slice).alias("_k"), F.sum("_value").over(so_far).alias("_sum"), F.lead(time).over(in_slice).alias("_next"),
        F.first(time).over(so_far).alias("_first"), F.var_pop("_value").over(so_far).alias("_variance"), F.min("_value").over(so_far).alias("_least"), F.max("_value").over(so_far).alias("_most"))
    # The last row of a slice sums it up.
    across, all_slices = Window.partitionBy(key).orderBy("_slice"), Window.partitionBy(key)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    slices = running.where("_next IS NULL").select(
        key, "_slice", "_k", "_sum", "_variance", F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_sum_before"), F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_k_before"),
        F.lead("_first").over(across).alias("_next_first"), F.sum("_k").over(all_slices).alias("n"), (F.sum("_sum").over(all_slices) / F.sum("_k").over(all_slices)).alias("_mean"),
        (F.min("_least").over(all_slices) < F.max("_most").over(all_slices)).alias("_varies")).where("_varies")
    squares = F.col("_k") * (F.col("_variance") + F.pow(F.col("_sum") / F.col("_k") - F.col("_mean"), 2))
    slices = slices.withColumn("_spread", F.sqrt(F.sum(squares).over(all_slices) / F.col("n"))).drop("_k", "_sum", "_variance")
    k, total = F.col("_k") + F.col("_k_before"), F.col("_sum") + F.col("_sum_before")
    splits = running.select(key, "_slice", "_k", "_sum", "_next").join(slices.hint("merge"), ["_slice", key]).select(
        key, "n", "_mean", "_spread", k.alias("_k"), total.alias("_sum"), F.coalesce("_next", "_next_first").alias("split_time"),
        F.abs(total - k * F.col("_mean")).alias("_distance")).where("_k < n")
    best = splits.groupBy(key).agg(F.max(F.struct(F.round("_distance", 9).alias("_rounded"), (-F.col("_k")).alias("_first_k"), "_distance", "_k", "_sum", "split_time", "n", "_mean", "_spread")).alias("_best"))
    best = best.select(key, "_best.*")
    after = (F.col("n") * F.col("_mean") - F.col("_sum")) / (F.col("n") - F.col("_k"))
    return best.select(key, "n", "split_time", (after - F.col("_sum") / F.col("_k")).alias("shift"), (F.col("_distance") / (F.col("_spread") * F.sqrt("n"))).alias("score"))

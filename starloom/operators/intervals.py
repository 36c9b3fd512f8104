"""Flatten overlapping effective-dated versions and look them up with point-in-time joins.

Joining rows to all versions of their key and then picking one costs rows x versions for a hot key,
plus another shuffle of the rows. Flattening the versions into disjoint periods first lets every row match
exactly one period.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    when,
)

from starloom.functions.dates import from_micros, to_micros
from starloom.operators.lookups import (
    SALT_COLUMN,
    skew_aware_join,
    add_join_salt,
    filter_by_keys,
)
from starloom.operators.ordered import (
    lead_value,
    lag_value,
    scan_groups,
    with_sliced_window_results,
    sum_before,
)
from starloom.operators.skew import (
    find_hot_keys,
    split_by_hot_keys,
    repartition_for_fanout,
)
from starloom.runtime.scratch import materialize
from starloom.runtime.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
)

# Times are microseconds since the Unix epoch. These sentinels represent unbounded interval ends.
MIN_TIME = -(2**62)
MAX_TIME = 2**62

# A key with at most this many versions is resolved within one row, at quadratic cost.
MAX_SHORT_HISTORY_VERSIONS = 128

# Time bins are 2^scale microseconds wide. Bin widths at adjacent scales differ by a factor of 2^_SCALE_STEP.
_SCALE_STEP = 6
_MAX_SCALE = 62

# Hot keys are chosen to fill this fraction of the broadcast threshold, since their histories may be longer than average.
_BROADCAST_FILL_RATIO = 0.6


@dataclass(frozen=True)
class Timeline:
    """Disjoint periods that cover all time for each key.

    `periods` has the key, `since` (inclusive), `until` (exclusive), `in_force` and the value columns.
    `long_histories` lists the keys with very many periods, and is None if there are none.
    """

    key: str
    periods: DataFrame
    long_histories: DataFrame | None

    def in_force(self) -> DataFrame:
        """Return the periods covered by a version, from `valid_from` through `valid_to` (null if open-ended)."""
        valid_to = when(col("until") < MAX_TIME, from_micros(col("until") - 1))
        bounds = {"valid_from": from_micros(col("since")), "valid_to": valid_to}
        return (
            self.periods.where("in_force")
            .withColumns(bounds)
            .drop("since", "until", "in_force")
        )

    def with_attributes(self, attributes: DataFrame) -> "Timeline":
        """Add time-invariant columns for each key, so that one join fetches them with the periods.

        A key without versions gets one unbounded period in which `in_force` is null.
        """
        if self.long_histories is None:
            periods = self.periods.join(attributes, self.key, "full")
        else:
            # Spark can't split the hot keys of a full outer join, so union a left join and an anti join instead.
            unversioned = attributes.join(
                self.periods.where(col("since") == MIN_TIME), self.key, "left_anti"
            )
            periods = skew_aware_join(self.periods, attributes, self.key).unionByName(
                unversioned, allowMissingColumns=True
            )
        filled_bounds = {
            "since": coalesce("since", lit(MIN_TIME)),
            "until": coalesce("until", lit(MAX_TIME)),
        }
        return replace(self, periods=periods.withColumns(filled_bounds))

    def only_keys_of(self, df: DataFrame) -> "Timeline":
        """Filter to the keys in `df`. For a large timeline, the result is materialized so that its size is known."""
        keys = df.select(self.key).distinct()
        if fits_broadcast(self.periods):
            return replace(self, periods=self.periods.join(keys, self.key, "left_semi"))
        return replace(
            self, periods=materialize(filter_by_keys(self.periods, materialize(keys)))
        )

    def materialized(self) -> "Timeline":
        return replace(self, periods=materialize(self.periods))

    def join_to(
        self,
        df: DataFrame,
        time_col: str,
        skewed_like: DataFrame | None = None,
        salt_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join each row to its key's period as of `time_col`. Rows with an unknown key get nulls.

        This is a range join on key and time bin. A short history is binned at the coarsest scale. Each period
        of a long history is binned at the scale that matches its length, where it spans about two bins and
        shares them with at most a few dozen other periods. A row probes one bin at each scale its key uses.
        Keys that are frequent in `skewed_like` are salted; see `add_join_salt`.

        If the timeline is too large to broadcast but the subset most rows need fits, only the other rows are shuffled.
        """
        hot_subset = None if skewed_like is None else self._popular_part(skewed_like)
        if hot_subset is None:
            return self._joined(df, time_col, skewed_like, salt_by)
        hot_keys, hot_timeline = hot_subset
        cold_rows, hot_rows = split_by_hot_keys(df, self.key, hot_keys)
        return hot_timeline._joined(hot_rows, time_col, None, salt_by).unionByName(
            self._joined(cold_rows, time_col, skewed_like, salt_by)
        )

    def _popular_part(self, df: DataFrame) -> "tuple[DataFrame, Timeline] | None":
        """Return the most frequent keys that fit in a broadcast and their timeline, if they cover over half the rows."""
        threshold = get_broadcast_threshold(df.sparkSession)
        if threshold <= 0 or fits_broadcast(self.periods) or fits_broadcast(df):
            return None
        ranked_keys = df.groupBy(self.key).count().orderBy(desc("count"), self.key)
        row_count = df.count()
        hot_timeline = self
        key_count = self.periods.where(col("since") == MIN_TIME).count()
        while True:
            key_count = int(
                key_count
                * _BROADCAST_FILL_RATIO
                * threshold
                / estimate_size_bytes(hot_timeline.periods)
            )
            hot_keys = materialize(ranked_keys.limit(key_count))
            if 2 * (hot_keys.agg(F.sum("count")).first()[0] or 0) <= row_count:
                return None
            hot_timeline = self.only_keys_of(hot_keys)
            if fits_broadcast(hot_timeline.periods):
                return hot_keys.select(self.key), hot_timeline

    def _joined(
        self,
        df: DataFrame,
        time_col: str,
        skewed_like: DataFrame | None,
        salt_by: Sequence[str],
    ) -> DataFrame:
        periods, probes = self._with_scales(df.withColumn("_at", to_micros(time_col)))
        bins = expr(
            "sequence(shiftright(since, _scale), shiftright(until - 1, _scale))"
        )
        binned = periods.withColumn("_cell", explode(bins))
        probes, binned = add_join_salt(probes, binned, [self.key], skewed_like, salt_by)
        binned = binned.withColumnsRenamed(
            {self.key: "_filed_key", SALT_COLUMN: "_filed_route"}
        )
        join_condition = expr(
            f"`{self.key}` = _filed_key and {SALT_COLUMN} = _filed_route"
            " and _probed = _scale and shiftright(_at, _probed) = _cell and since <= _at and _at < until"
        )
        if fits_broadcast(self.periods):
            binned = broadcast(binned)
        joined = probes.join(binned, join_condition, "left").where(
            "since is not null or _only_probe"
        )
        return joined.select(
            *df.columns, *self.periods.drop(self.key, "since", "until").columns
        )

    def _with_scales(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the periods with their bin scale, and the rows of `df` replicated for each scale they must probe."""
        max_scale = lit(_MAX_SCALE)
        if self.long_histories is None:
            probes = df.withColumns({"_probed": max_scale, "_only_probe": lit(True)})
            return self.periods.withColumn("_scale", max_scale), probes
        short_history, long_history = split_by_hot_keys(
            self.periods, self.key, self.long_histories
        )
        duration = "greatest(double(until) - double(since), 1D)"
        period_scale = expr(
            f"int(ceil(log2({duration}) / {_SCALE_STEP}) * {_SCALE_STEP})"
        )
        long_history = long_history.withColumn("_scale", least(period_scale, max_scale))
        key_scales = materialize(
            long_history.groupBy(self.key).agg(collect_set("_scale").alias("_scales"))
        )
        probes = skew_aware_join(df, key_scales, self.key).withColumn(
            "_only_probe", expr("_scales is null or _at is null")
        )
        probe_scales = when(col("_only_probe"), array(max_scale)).otherwise(
            col("_scales")
        )
        periods = short_history.withColumn("_scale", max_scale).unionByName(
            long_history
        )
        return periods, probes.withColumn("_probed", explode(probe_scales)).drop(
            "_scales"
        )


def flatten_versions(
    history: DataFrame, key: str, start_col: str, end_col: str, value_col: str
) -> Timeline:
    """Flatten effective-dated versions into maximal periods during which `value_col` is constant.

    A version covers `start_col` through `end_col`. A null end is open-ended, and an end before the start covers
    nothing. Where versions overlap, the latest start takes precedence, then the highest value, so an older
    open-ended version applies again when a newer one ends.
    """
    versions = history.select(
        key,
        to_micros(start_col).alias("since"),
        coalesce(to_micros(end_col) + 1, lit(MAX_TIME)).alias("until"),
        col(value_col).alias("value"),
    )
    long_histories = find_hot_keys(versions, key, at_most=MAX_SHORT_HISTORY_VERSIONS)
    if long_histories is None:
        resolved = _resolve_versions_with_arrays(versions, key)
    else:
        short_history, long_history = split_by_hot_keys(versions, key, long_histories)
        resolved = materialize(
            _resolve_versions_with_arrays(short_history, key).unionByName(
                _resolve_versions_with_segment_tree(long_history, key)
            )
        )

    state = struct(
        col("winner").isNotNull().alias("in_force"),
        col("winner.value").alias(value_col),
    )
    states = resolved.select(key, "since", state.alias("state"))
    with_previous = scan_groups(
        states, key, ["since"], long_histories, before=lag_value(col("state"))
    )
    changes = with_previous.where("state is distinct from before")
    periods = scan_groups(
        changes, key, ["since"], long_histories, until=lead_value(col("since"))
    )
    until = coalesce("until", lit(MAX_TIME)).alias("until")
    return Timeline(key, periods.select(key, "since", until, "state.*"), long_histories)


def _resolve_versions_with_arrays(versions: DataFrame, key: str) -> DataFrame:
    """Return the effective version at each start or end boundary, for keys with few versions."""
    grouped = (
        repartition_for_fanout(versions, key)
        .groupBy(key)
        .agg(expr("collect_list(struct(since, value, until)) as versions"))
    )
    boundaries = expr(
        f"array_except(concat(array({MIN_TIME}), versions.since, versions.until), array({MAX_TIME}))"
    )
    effective_version = expr(
        "array_max(filter(versions, v -> v.since <= since and since < v.until))"
    )
    return grouped.withColumn("since", explode(boundaries)).select(
        key, "since", effective_version.alias("winner")
    )


def _resolve_versions_with_segment_tree(versions: DataFrame, key: str) -> DataFrame:
    """Return the effective version at each boundary in O(n log n) rows, without collecting a key into one row.

    A key's boundaries are the leaves of a segment tree. Each version is assigned to the few nodes that cover
    its range of leaves, and each leaf takes the highest-precedence version among its ancestors.
    """
    boundaries = versions.select(
        key, explode(array(lit(MIN_TIME), "since", "until")).alias("moment")
    ).distinct()
    leaves = materialize(
        with_sliced_window_results(
            boundaries, [key], ["moment"], leaf=sum_before(lit(1))
        )
    )
    height = (leaves.agg(F.max("leaf")).first()[0] or 0).bit_length()
    levels = explode(sequence(lit(0), lit(height)))

    spans = skew_aware_join(
        versions, leaves.toDF(key, "since", "first_leaf"), [key, "since"]
    )
    spans = skew_aware_join(
        spans, leaves.toDF(key, "until", "end_leaf"), [key, "until"]
    )
    node_versions = (
        repartition_for_fanout(spans, key, "since")
        .withColumn("level", levels)
        .withColumn("node", explode(_get_boundary_nodes()))
    )
    best_per_node = node_versions.groupBy(key, "level", "node").agg(
        F.max(struct("since", "value", "until")).alias("claim")
    )

    ancestors = repartition_for_fanout(
        leaves.where(col("moment") < MAX_TIME), key, "moment"
    ).withColumn("level", levels)
    ancestors = ancestors.withColumn("node", expr("shiftright(leaf, level)"))
    candidates = skew_aware_join(
        ancestors, best_per_node, [key, "level", "node"]
    ).where("claim is not null or level = 0")
    return candidates.groupBy(key, col("moment").alias("since")).agg(
        F.max("claim").alias("winner")
    )


def _get_boundary_nodes() -> Column:
    """Return the first and last node of a level that lie entirely within a span. Across all levels they cover it."""
    first_node = "shiftright(first_leaf + shiftleft(1L, level) - 1, level)"
    last_node = "shiftright(end_leaf, level) - 1"
    return expr(
        f"if({first_node} <= {last_node}, array_distinct(array({first_node}, {last_node})), null)"
    )

"""Item co-occurrence counting. A basket is the set of items in one input row."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from fangrid.functions.values import content_hash
from fangrid.operators.lookup import HOT_KEY_FRACTION, LookupTable, lookup
from fangrid.parallel import task_slots
from fangrid.settings import ARRAY_LOOKUP_BYTES, SLICE_ROWS, TILE_ITEMS
from fangrid.sources.scratch import materialize, materialize_with_metrics

# Up to this many items, generating a basket's pairs map-side is cheaper than a shuffled self-join.
MAX_NARROW_ITEMS = 32

# Items are hash-partitioned, so tasks stay balanced only if no item exceeds this fraction of a task's load.
HOT_ITEM_TASK_FRACTION = 0.25


def lookup_array_keys(
    df: DataFrame,
    keys: Column,
    source: str,
    table: LookupTable,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Look up each row's array of distinct `keys`, derived from its `source` column, and collect the matches per row.

    Rows equal in `source` and `passthrough` may be merged; `weight` is the number of merged rows, and `matches` holds
    the table's matching rows. Unmatched rows are dropped. A group never holds more values than one input row did,
    no matter how many duplicates that row has.
    """
    match = when(col(table.key).isNotNull(), struct(*table.rows.columns))
    # Sort the matches so that the output is deterministic across task retries.
    aggregates = [
        sort_array(collect_set(match)).alias("matches"),
        count(table.key).alias("found"),
    ]
    if table.is_small:
        joined = table.join_each(
            df.withColumn("_row", content_hash(source)), keys, ["_row", *passthrough]
        )
        grouped = joined.groupBy("_row", *passthrough).agg(*aggregates)
    else:
        # Every key is shuffled for the join and again to regroup, so tag it with a row ID, which compresses better
        # than a content hash. Materialize the IDs so that they are stable across task retries.
        with_ids = df.select(
            monotonically_increasing_id().alias("_row"),
            *dict.fromkeys([source, *passthrough]),
        )
        rows, metrics = materialize_with_metrics(
            with_ids, size=F.sum(octet_length(source))
        )
        joined = table.join_each(rows, keys, ["_row"])
        if passthrough:
            # Shuffle passthrough columns once per input row, as a separate row, instead of twice with every key.
            joined = joined.unionByName(
                rows.select("_row", *passthrough), allowMissingColumns=True
            )
        # The join scatters each row's keys across partitions, so partial aggregation would only inflate the shuffle.
        # Keep partitions small: a task sorts all the keys it collects, which take many times their shuffled size.
        spark = df.sparkSession
        num_partitions = max(
            task_slots(spark),
            math.ceil((metrics["size"] or 0) / ARRAY_LOOKUP_BYTES.get(spark)),
        )
        by_row = joined.repartition(num_partitions, "_row").groupBy("_row")
        grouped = by_row.agg(
            *aggregates, *(F.max(name).alias(name) for name in passthrough)
        ).filter("found > 0")
    return grouped.select(
        *passthrough, "matches", expr("found div size(matches)").alias("weight")
    )


def _split_into_tiles(items: str, size: int) -> Column:
    tiles = transform(
        sequence(lit(1), F.size(items), lit(size)),
        lambda start: F.slice(items, start, size),
    )
    return when(F.size(items) > size, tiles).when(F.size(items) > 0, array(items))


def count_cross_pairs(
    baskets: DataFrame,
    left: str,
    right: str,
    fields: Sequence[str] = (),
    deal_by_left: bool = False,
) -> DataFrame:
    """Sum `weight` for each pair of items from the `left` and `right` arrays of the same materialized row.

    If `right` holds structs, pass `fields` to flatten them into plain columns, which use less task memory.

    With map-side aggregation, a task holds every distinct pair in its input split. With `deal_by_left`, which suits rows
    with few `left` and many `right` items, only hot `left` items are aggregated that way. The rest are repartitioned
    by `left` item into many small partitions before their pairs are generated and summed.
    """
    right_columns = [f"{right}.{name}" for name in fields] or [right]
    pair_dfs = (
        _split_pairs_by_skew(baskets, left, right)
        if deal_by_left
        else [explode_cross_pairs(baskets, left, right)]
    )
    counts = (
        pairs.groupBy(left, *right_columns).agg(F.sum("weight").alias("weight"))
        for pairs in pair_dfs
    )
    return reduce(DataFrame.unionByName, counts)


def _split_pairs_by_skew(baskets: DataFrame, left: str, right: str) -> list[DataFrame]:
    """Return the pairs of hot `left` items, generated map-side, and all other pairs, partitioned by `left` item."""
    spark = baskets.sparkSession
    slots = task_slots(spark)
    rows_per_task = SLICE_ROWS.get(spark)
    fanout = baskets.select(left, F.size(right).alias("pairs")).withColumn(
        left, explode(left)
    )
    counts, metrics = materialize_with_metrics(
        fanout.groupBy(left).agg(F.sum("pairs").alias("pairs")), pairs=F.sum("pairs")
    )
    total = metrics["pairs"] or 0
    # The second bound keeps the hot items few enough to broadcast, regardless of the number of tasks.
    is_hot = col("pairs") > max(
        min(rows_per_task, total / slots) * HOT_ITEM_TASK_FRACTION,
        total * HOT_KEY_FRACTION,
    )
    hot_keys = broadcast(counts.filter(is_hot).select(left))
    (cold_pair_count,) = counts.filter(~is_hot).agg(F.sum("pairs")).first()
    num_partitions = max(slots, math.ceil((cold_pair_count or 0) / rows_per_task))
    cold_rows = (
        _explode_left_items(baskets, left, right)
        .join(hot_keys, left, "anti")
        .repartition(num_partitions, left)
    )
    return [
        explode_cross_pairs(baskets, left, right).join(hot_keys, left, "semi"),
        cold_rows.withColumn(right, explode(right)),
    ]


def explode_cross_pairs(baskets: DataFrame, left: str, right: str) -> DataFrame:
    """Explode each materialized row into the cross product of its `left` and `right` arrays, keeping its `weight`."""
    return _explode_left_items(baskets, left, right).withColumn(right, explode(right))


def _explode_left_items(baskets: DataFrame, left: str, right: str) -> DataFrame:
    """Explode the `left` array, keeping each row's `weight` and its `right` array or a tile of it.

    Rows with a small cross product are exploded map-side. The rest are merged if identical, split into tiles of
    bounded size and repartitioned, so no single task explodes a very wide row.
    """
    spark = baskets.sparkSession
    tile_size = TILE_ITEMS.get(spark)
    is_wide = F.size(left).cast("bigint") * F.size(right) > tile_size
    wide = (
        baskets.filter(is_wide)
        .groupBy(left, right)
        .agg(F.sum("weight").alias("weight"))
    )
    tiles = (
        wide.withColumn(left, explode(_split_into_tiles(left, tile_size)))
        .withColumn(right, explode(_split_into_tiles(right, tile_size)))
        .repartition(task_slots(spark))
        .unionByName(baskets.filter(~is_wide).select(left, right, "weight"))
    )
    return tiles.withColumn(left, explode(left))


class Baskets:
    """Weighted baskets with duplicates merged. `members` has one row per item of each basket with two or more items.

    Pairs in narrow baskets are generated map-side. Doing so for every basket would be quadratic in the widest one.
    Instead, an item's widest wide basket is its *home*, and a pair uses the home of the item that is in fewer wide
    baskets. A pair is generated only from its non-home baskets; a lookup then checks whether its home contains it too.
    """

    def __init__(self, baskets: DataFrame, merge_narrow: bool = True):
        """`baskets` must have the columns `items`, an array of distinct values, and `weight`.

        Merging narrow baskets is not worth the shuffle when duplicates are rare. Without it, `baskets` is read twice.
        """
        self._tile = TILE_ITEMS.get(baskets.sparkSession)
        self._is_wide = col("size") > min(self._tile, MAX_NARROW_ITEMS)
        rows = baskets.select(
            sort_array("items").alias("items"), F.size("items").alias("size"), "weight"
        )
        to_merge = rows if merge_narrow else rows.filter(self._is_wide)
        merged = to_merge.groupBy("items", "size").agg(F.sum("weight").alias("weight"))
        if not merge_narrow:
            merged = merged.unionByName(rows.filter(~self._is_wide))
        with_ids = merged.withColumn("basket", monotonically_increasing_id())
        self._stored, metrics = materialize_with_metrics(with_ids, widest=F.max("size"))
        self._has_tiled_baskets = (metrics["widest"] or 0) > self._tile
        self._items = self._stored.select(
            "basket", "weight", "size", posexplode("items").alias("at", "item")
        )
        self.members = self._items.filter(col("size") > 1)
        self._wide = self.members.filter(self._is_wide)

    def item_weights(self) -> DataFrame:
        """Return the total `weight` of the baskets that contain each `item`."""
        return self._items.groupBy("item").agg(F.sum("weight").alias("weight"))

    def pairs(self, min_weight: int) -> DataFrame:
        """Return item pairs `a` < `b` whose shared baskets have a total `weight` of at least `min_weight`.

        Only a basket with a weight below `min_weight` can be a home, so no qualifying pair is missed.
        """
        homes = self._homes(col("weight") < min_weight)
        occurrences = narrow_pairs = self._narrow_pairs().filter(
            col("item") < col("partner")
        )
        if homes.count:
            partners = (
                homes.join(self._wide)
                .withColumnRenamed("places", "their_places")
                .drop("home", "home_size")
            )
            wide_pairs = self._meet(homes, materialize(partners), _is_rarer())
            non_home_pairs = wide_pairs.drop("weight").unionByName(
                _with_home_partition(narrow_pairs.drop("weight"), homes)
            )
            home_pairs = (
                self._with_partner_at_home(non_home_pairs)
                .select("item", "partner", "home_weight")
                .distinct()
            )
            occurrences = narrow_pairs.union(wide_pairs.drop("home")).union(home_pairs)
        by_pair = occurrences.groupBy(
            least("item", "partner").alias("a"), greatest("item", "partner").alias("b")
        )
        return by_pair.agg(F.sum("weight").alias("weight")).filter(
            col("weight") >= min_weight
        )

    def partner_counts(self) -> DataFrame:
        """Count the distinct other items that each `item` co-occurs with, as `partners`."""
        homes = self._homes(lit(True))
        wide_pairs = self._meet(homes, self._wide, col("item") != col("partner"))
        narrow_pairs = self._narrow_pairs().filter(col("item") != col("partner"))
        non_home_pairs = materialize(
            wide_pairs.drop("home")
            .unionByName(narrow_pairs)
            .select("item", "partner")
            .distinct()
        )
        home_counts = homes.rows.select(
            "item", (col("home_size") - 1).alias("partners")
        )
        double_counted = self._with_partner_at_home(
            materialize(homes.join(non_home_pairs))
        ).select("item", lit(-1))
        counts = home_counts.union(non_home_pairs.select("item", lit(1))).union(
            double_counted
        )
        return counts.groupBy("item").agg(F.sum("partners").alias("partners"))

    def _homes(self, is_eligible: Column) -> LookupTable:
        """Return each wide-basket item's `home` (null if no basket is eligible) and wide-basket count, `places`."""
        widest = F.max(when(is_eligible, struct("size", "basket")))
        homes = self._wide.groupBy("item").agg(
            widest["basket"].alias("home"),
            widest["size"].alias("home_size"),
            count("*").alias("places"),
        )
        return LookupTable(homes, "item")

    def _narrow_pairs(self) -> DataFrame:
        narrow = self._stored.filter(~self._is_wide).withColumn(
            "item", explode("items")
        )
        return narrow.select("item", explode("items").alias("partner"), "weight")

    def _meet(
        self, homes: LookupTable, partners: DataFrame, condition: Column
    ) -> DataFrame:
        """Pair each item with its partners in non-home wide baskets. Joining by tile spreads a basket across tasks."""
        non_home_items = homes.join(self._wide).filter(
            ~col("basket").eqNullSafe(col("home"))
        )
        tile_offset = explode(sequence(lit(0), col("size") - 1, lit(self._tile)))
        replicated = materialize(non_home_items).select(
            "basket", "weight", "item", "home", "places", tile_offset.alias("tile")
        )
        if self._has_tiled_baskets:
            # This join has a high fan-out, so Spark must not size the partitions by input bytes.
            replicated = replicated.repartition(
                task_slots(replicated.sparkSession), "basket", "tile"
            )
        tiled = partners.withColumn("tile", col("at") - col("at") % self._tile)
        pairs = replicated.join(
            tiled.withColumnRenamed("item", "partner").drop("weight"),
            ["basket", "tile"],
        )
        return pairs.filter(condition).select("item", "partner", "weight", "home")

    def _with_partner_at_home(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs whose `partner` is in the `home` basket, and add that basket's weight as `home_weight`."""

        def membership_key(basket: str, item: str) -> Column:
            return concat_ws(" ", basket, item).alias("place")

        memberships = self._wide.select(
            membership_key("basket", "item"), col("weight").alias("home_weight")
        )
        return lookup(
            pairs.select("*", membership_key("home", "partner")), memberships, "place"
        )


def _with_home_partition(pairs: DataFrame, homes: LookupTable) -> DataFrame:
    """Return the distinct pairs whose items are both in wide baskets, with the rarer one as `item`, and its `home`."""
    partner_homes = homes.rows.select("item", "home", "places").toDF(
        "partner", "their_home", "their_places"
    )
    partner_homes = LookupTable(partner_homes, "partner")
    candidates = materialize(
        homes.likely_matches(partner_homes.likely_matches(pairs)).distinct()
    )
    with_homes = partner_homes.join(materialize(homes.join(candidates)))
    swaps = {"item": "partner", "partner": "item", "home": "their_home"}
    columns = (
        when(_is_rarer(), col(name)).otherwise(col(other)).alias(name)
        for name, other in swaps.items()
    )
    return materialize(with_homes.select(*columns))


def _is_rarer() -> Column:
    """Return whether `item` is in fewer wide baskets than `partner`, breaking ties by the lower value."""
    return expr("places < their_places OR (places = their_places AND item < partner)")


def frequent_itemsets(baskets: DataFrame, min_weight: int) -> DataFrame:
    """Return every sorted `itemset`, of any size, whose baskets have a total `weight` of at least `min_weight`.

    `baskets` has `items`, a sorted array of distinct values, and `weight`. As in Apriori (Agrawal and Srikant, 1994),
    each pass extends only the frequent itemsets, by one item. Only their counts are shuffled.
    """
    merged = materialize(baskets.groupBy("items").agg(F.sum("weight").alias("weight")))
    prefixes = merged.select(
        F.slice("items", 1, 0).alias("itemset"), col("items").alias("rest"), "weight"
    )
    levels = []
    while True:
        candidates = prefixes.select(
            "*", posexplode("rest").alias("at", "item")
        ).select(
            array_append("itemset", col("item")).alias("itemset"),
            F.slice("rest", col("at") + 2, F.size("rest")).alias("rest"),
            "weight",
        )
        counts = candidates.groupBy("itemset").agg(F.sum("weight").alias("weight"))
        frequent = LookupTable(counts.filter(col("weight") >= min_weight), "itemset")
        levels.append(frequent.rows)
        # A frequent set of k + 1 items has k + 1 frequent subsets of k items.
        if frequent.count <= len(levels):
            return reduce(DataFrame.unionByName, levels)
        prefixes = materialize(
            frequent.join(candidates.filter(F.size("rest") > 0), "semi")
        )

"""Market basket analysis of item pairs that co-occur in flagged baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from txrisk.functions.clock import valid_millis_or_null, period_index
from txrisk.operators.skew import salted_join, profile_keys
from txrisk.orders.rules import ORDER_WINDOW
from txrisk.storage.scratch import materialize

MIN_BASKETS = 2

# Target block size for the pair join. Splitting a large basket into blocks distributes it across tasks.
_ITEMS_PER_BLOCK = 256

# An item in at most this many baskets (28 basket pairs) is rare. This selects the join strategy, not the results.
_RARE_ITEM_MAX_BASKETS = 8

_PAIR_COLUMNS = ["item_a", "item_b", "baskets_a", "baskets_b"]


def suspicious_item_combinations(scored_orders: DataFrame) -> DataFrame:
    """Return item pairs that co-occur in two or more baskets, at least one of them flagged, with their lift.

    A basket is an address's orders in one five-minute window. Only items that appear in multiple baskets, including
    a flagged one, are candidates. Rare items are joined on basket pairs, so two that share only one basket are never
    paired, however large it is. For a common item, pairs are generated from all its baskets except the largest,
    which is then checked only for those pairs.
    """
    basket_items = materialize(_get_basket_items(scored_orders))
    basket_keys, item_keys = profile_keys(
        basket_items, ["basket"], ["item"], identity=["basket", "item"]
    )
    baskets = basket_items.groupBy("basket").agg(
        bool_or("flagged").alias("flagged"), count("*").alias("size")
    )
    enriched_items = salted_join(
        basket_items.drop("flagged"), baskets, basket_keys, "item", how="inner"
    )
    item_stats = (
        enriched_items.groupBy("item")
        .agg(
            count("*").alias("item_baskets"),
            bool_or("flagged").alias("ever_flagged"),
            F.max(struct("size", "basket")).basket.alias("largest"),
        )
        .filter((col("item_baskets") >= MIN_BASKETS) & col("ever_flagged"))
    )
    candidates = materialize(
        salted_join(enriched_items, item_stats, item_keys, "basket", how="inner")
    )

    pairs = _count_rare_item_pairs(candidates).unionByName(
        _count_common_item_pairs(candidates)
    )
    total_baskets = baskets.agg(count("*")).scalar()
    return pairs.filter(
        (col("baskets") >= MIN_BASKETS) & (col("flagged_baskets") > 0)
    ).select(
        least("item_a", "item_b").alias("item_a"),
        greatest("item_a", "item_b").alias("item_b"),
        "baskets",
        "flagged_baskets",
        (
            col("baskets").cast("double")
            * total_baskets
            / col("baskets_a")
            / col("baskets_b")
        ).alias("lift"),
    )


def _get_basket_items(scored_orders: DataFrame) -> DataFrame:
    """Return one row per basket and item, flagged if any of its orders was not approved."""
    window = period_index(valid_millis_or_null("ordertime"), ORDER_WINDOW).alias(
        "window"
    )
    orders = scored_orders.select(
        "address.city", "address.zipcode", window, "itemid", "decision"
    ).dropna()
    basket = struct("city", "zipcode", "window")
    is_flagged = bool_or(col("decision") != "APPROVE")
    return orders.groupBy(basket.alias("basket"), col("itemid").alias("item")).agg(
        is_flagged.alias("flagged")
    )


def _count_rare_item_pairs(candidates: DataFrame) -> DataFrame:
    rare_items = candidates.filter(col("item_baskets") <= _RARE_ITEM_MAX_BASKETS)
    basket_info = struct("basket", "flagged")
    baskets = col("places")
    basket_pairs = materialize(
        rare_items.groupBy("item", "item_baskets")
        .agg(sort_array(collect_list(basket_info)).alias("places"))
        .select("*", posexplode(baskets).alias("index", "first"))
        .select(
            "*",
            explode(F.slice(baskets, col("index") + 2, _RARE_ITEM_MAX_BASKETS)).alias(
                "second"
            ),
        )
        .select("item", "item_baskets", array("first", "second").alias("couple"))
    )
    item_counts = (
        basket_pairs.groupBy("couple")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    items = basket_pairs.join(item_counts, "couple")
    shared_baskets = array_distinct(flatten(collect_list("couple")))
    return (
        _generate_item_pairs(items, items, "couple")
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            size(shared_baskets).cast("bigint").alias("baskets"),
            size(F.filter(shared_baskets, lambda basket: basket["flagged"]))
            .cast("bigint")
            .alias("flagged_baskets"),
        )
    )


def _count_common_item_pairs(candidates: DataFrame) -> DataFrame:
    common_items = candidates.filter(
        (col("item_baskets") > _RARE_ITEM_MAX_BASKETS)
        & (col("basket") != col("largest"))
    )
    largest_basket_lookup = candidates.select(
        col("basket").alias("largest"), col("item").alias("item_b"), "flagged"
    )
    return (
        _generate_item_pairs(common_items, candidates, "basket")
        .groupBy(*_PAIR_COLUMNS, "largest")
        .agg(count("*").alias("baskets"), count_if("flagged").alias("flagged_baskets"))
        .join(largest_basket_lookup, ["largest", "item_b"], "left")
        .select(
            *_PAIR_COLUMNS,
            (col("baskets") + col("flagged").isNotNull().cast("int")).alias("baskets"),
            (
                col("flagged_baskets") + col("flagged").eqNullSafe(True).cast("int")
            ).alias("flagged_baskets"),
        )
    )


def _generate_item_pairs(
    left_items: DataFrame, right_items: DataFrame, join_key: str
) -> DataFrame:
    """Pair each left item (``item_a``) with every less frequent right item (``item_b``) on ``join_key``.

    Ties are broken by item ID. The ``size`` column holds the item count per join key and sets the number of blocks.
    """
    num_blocks = ceil(col("size") / _ITEMS_PER_BLOCK)
    right_blocks = right_items.select(
        join_key,
        pmod(xxhash64("item"), num_blocks).alias("block"),
        col("item").alias("item_b"),
        col("item_baskets").alias("baskets_b"),
    )
    return (
        left_items.withColumnsRenamed({"item": "item_a", "item_baskets": "baskets_a"})
        .withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
        .join(right_blocks, [join_key, "block"])
        .filter(_frequency_sort_key("b") < _frequency_sort_key("a"))
    )


def _frequency_sort_key(side: str) -> Column:
    return struct(
        col(f"baskets_{side}").alias("baskets"), col(f"item_{side}").alias("item")
    )

"""Market basket analysis: item pairs, frequent itemsets and the co-occurrence graph.

A basket of n items has n * n pairs, and a single basket may contain most of the items. PageRank
therefore never generates pairs, and the other operators never expand an item's largest basket:
its contribution to each count is looked up afterwards. All results are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cartlake.operators.joins import BROADCAST_BYTES, lookup, semi_join, anti_join
from cartlake.operators.shaping import union_all
from cartlake.sources.storage import materialize, materialize_with_count

_CHUNK_SIZE = 256
# Bytes per PageRank contribution row: an item's surrogate key and its score share.
_SHARE_BYTES = 16


class Baskets:
    """The distinct items in each basket, built from the ``basket_col`` and ``item_col`` columns.

    Rows with a null in either column are dropped, and ``count`` is the number of baskets. Baskets
    and items get surrogate keys, so the many downstream shuffles move integers instead of raw ids.
    """

    def __init__(self, df: DataFrame, basket_col: str, item_col: str):
        renamed = df.select(basket_col, item_col).toDF("basket", "item")
        basket_items = materialize(renamed.dropna().distinct())
        basket_sizes, self.count = materialize_with_count(
            basket_items.groupBy("basket")
            .agg(count("*").alias("size"))
            .withColumn("basket_no", monotonically_increasing_id())
        )
        with_sizes = materialize(
            lookup(basket_items, basket_sizes, "basket", "inner").drop("basket")
        )
        self._items = materialize(
            with_sizes.groupBy("item")
            .agg(
                count("*").alias("support"),
                F.sum(col("size") - 1).alias("link_weight"),
                F.max("size").alias("largest_size"),
                max_by("basket_no", struct("size", "basket_no")).alias("largest_no"),
            )
            .withColumn("item_no", monotonically_increasing_id())
        )
        self._members = materialize(
            lookup(with_sizes.filter("size > 1"), self._items, "item", "inner").select(
                "basket_no", "size", "item_no", "support", "largest_no"
            )
        )

    @staticmethod
    def _meetings(
        members: DataFrame, pair_filter: Column, *extra_cols: str
    ) -> DataFrame:
        """Count co-occurrences of ``a`` and ``b`` outside ``basket_no``, a's largest basket.

        Large baskets are split into chunks to spread pair generation across tasks. Each item
        column in ``extra_cols`` is passed through as ``<name>_a`` and ``<name>_b``.
        """
        num_chunks = ceil(col("size") / _CHUNK_SIZE)
        left = members.filter("basket_no != largest_no").select(
            "basket_no",
            explode(sequence(lit(0), num_chunks - 1)).alias("chunk"),
            col("item_no").alias("a"),
            col("support").alias("support_a"),
            "largest_no",
            *[col(name).alias(f"{name}_a") for name in extra_cols],
        )
        right = members.select(
            "basket_no",
            pmod(xxhash64("item_no"), num_chunks).alias("chunk"),
            col("item_no").alias("b"),
            col("support").alias("support_b"),
            *[col(name).alias(f"{name}_b") for name in extra_cols],
        )
        pairs = left.join(right, ["basket_no", "chunk"]).filter(pair_filter)
        suffixed_cols = [f"{name}_{side}" for name in extra_cols for side in "ab"]
        return pairs.groupBy(
            "a", "b", *suffixed_cols, col("largest_no").alias("basket_no")
        ).count()

    def _as_partners(self) -> DataFrame:
        return self._members.selectExpr("basket_no", "item_no AS b", "1 AS in_basket")

    def _frequent_pairs(self, min_count: int) -> DataFrame:
        """Return each frequent pair once, with surrogate keys and ids; ``a`` is the rarer item."""
        if min_count < 2:
            raise ValueError("min_count must be at least 2")
        frequent = self._members.filter(col("support") >= min_count)
        cooccurrences = self._meetings(
            frequent, expr("(support_a, a) < (support_b, b)")
        )
        candidates = cooccurrences.filter(col("count") >= min_count - 1)
        pairs = (
            lookup(candidates, self._as_partners(), ["basket_no", "b"])
            .selectExpr("a", "b", "count + coalesce(in_basket, 0) AS pair_count")
            .filter(col("pair_count") >= min_count)
        )
        for side in ("a", "b"):
            item_lookup = self._items.selectExpr(
                f"item_no AS {side}", f"item AS item_{side}", f"support AS count_{side}"
            )
            pairs = lookup(pairs, item_lookup, side, "inner")
        return pairs

    def pairs(self, min_count: int = 2) -> DataFrame:
        """Return item pairs that co-occur in at least ``min_count`` baskets, in both directions.

        The columns are ``item_a``, ``item_b``, ``pair_count`` and the support counts ``count_a``
        and ``count_b``.
        """
        stack_sql = "stack(2, item_a, item_b, count_a, count_b, item_b, item_a, count_b, count_a)"
        return (
            self._frequent_pairs(min_count)
            .selectExpr(
                f"{stack_sql} AS (item_a, item_b, count_a, count_b)", "pair_count"
            )
            .select("item_a", "item_b", "pair_count", "count_a", "count_b")
        )

    def frequent_sets(self, min_count: int) -> DataFrame:
        """Return sorted itemsets of two or more ``items`` with ``basket_count >= min_count``.

        Each itemset starts from its rarest item and is extended by one item per iteration. An
        extension must be in the same basket and form a frequent pair with that first item, so the
        number of candidates is bounded by the result size rather than the basket size.
        """
        pairs = materialize(self._frequent_pairs(min_count))
        results = [
            pairs.selectExpr(
                "array(item_a, item_b) AS items", "pair_count AS basket_count"
            )
        ]
        extensions = lookup(
            self._members.selectExpr("basket_no", "item_no AS a"), pairs, "a", "inner"
        )
        frontier = _extend_itemsets(
            semi_join(extensions, self._as_partners(), ["basket_no", "b"])
            .groupBy("basket_no", "item_a")
            .agg(sort_array(collect_list("item_b")).alias("joinable"))
            .filter("size(joinable) > 1")
            .groupBy(array("item_a").alias("items"), "joinable")
            .agg(count("*").alias("basket_count"))
        )
        while True:
            candidates, candidate_count = materialize_with_count(
                _extend_itemsets(frontier)
            )
            if candidate_count == 0:
                return union_all(results).withColumn("items", sort_array("items"))
            supports = candidates.groupBy("items").agg(
                F.sum("basket_count").alias("basket_count")
            )
            results.append(supports.filter(col("basket_count") >= min_count))
            frontier = semi_join(candidates, results[-1], "items")

    def _partners_elsewhere(self, members: DataFrame, *extra_cols: str) -> DataFrame:
        """Return co-occurring ``(a, b)`` pairs in ``members`` where a's largest basket lacks b."""
        pairs = self._meetings(members, expr("a != b"), *extra_cols).drop("count")
        return anti_join(pairs, self._as_partners(), ["basket_no", "b"]).drop(
            "basket_no"
        )

    def neighbor_counts(self) -> DataFrame:
        """Return each ``item`` that shares a basket, with its distinct ``neighbor_count``.

        Items that appear in exactly the same large baskets form an equivalence class (``kind``).
        They have the same neighbors in those baskets, so one representative per class is enough,
        and individual items are paired only in small baskets.
        """
        is_large = col("size") > _CHUNK_SIZE
        large = self._members.filter(is_large)
        signature = struct(
            *(bit_xor(xxhash64(lit(seed), "basket_no")) for seed in (0, 1))
        )
        item_signatures = large.groupBy("item_no").agg(signature.alias("baskets"))
        class_sizes = item_signatures.groupBy("baskets").agg(
            F.min("item_no").alias("kind"), count("*").alias("n")
        )
        item_classes = materialize(
            lookup(item_signatures, class_sizes, "baskets", "inner").drop("baskets")
        )
        representatives = item_classes.filter("item_no = kind")
        class_pairs = materialize(
            self._partners_elsewhere(semi_join(large, representatives, "item_no")).toDF(
                "kind_a", "kind_b"
            )
        )
        large_counts = (
            lookup(
                class_pairs, representatives.selectExpr("kind AS kind_b", "n"), "kind_b"
            )
            .groupBy(col("kind_a").alias("kind"))
            .agg(F.sum("n").alias("in_large"))
        )
        small = lookup(
            self._members.filter(~is_large),
            item_classes.select("item_no", "kind"),
            "item_no",
        )
        pairs = self._partners_elsewhere(materialize(small), "kind")
        may_share_large_basket = expr("kind_a IS NOT NULL AND kind_b IS NOT NULL")
        small_counts = (
            anti_join(
                pairs.filter(may_share_large_basket), class_pairs, ["kind_a", "kind_b"]
            )
            .unionByName(pairs.filter(~may_share_large_basket))
            .groupBy(col("a").alias("item_no"))
            .agg(count("*").alias("in_small"))
        )
        total_sql = "largest_size - 1 + coalesce(in_large, 0) + coalesce(in_small, 0)"
        return (
            self._items.filter("link_weight > 0")
            .join(lookup(item_classes, large_counts, "kind"), "item_no", "left")
            .join(small_counts, "item_no", "left")
            .selectExpr("item", f"{total_sql} AS neighbor_count")
        )

    def pagerank(self, iterations: int, damping: float) -> DataFrame:
        """Compute a PageRank ``score`` per linked ``item``, weighting edges by shared basket count.

        Each item contributes a share of its score to each of its baskets and receives the other
        members' contributions. This is equivalent to propagating scores along every edge, at a
        cost linear in the number of basket-item rows.

        Small baskets are partitioned once and cached. As long as the shares are small enough to
        broadcast, an iteration then shuffles only each task's partial sums per item.
        """
        nodes = self._items.filter("link_weight > 0").select("item_no", "link_weight")
        node_count = nodes.count()
        uniform_score = 1 / max(node_count, 1)
        scores = nodes.withColumn("score", lit(uniform_score))
        is_large = col("size") > _CHUNK_SIZE
        member_cols = ("basket_no", "item_no")
        large = materialize(self._members.filter(is_large).select(*member_cols))
        small = (
            self._members.filter(~is_large)
            .select(*member_cols)
            .repartition("basket_no")
        )
        small = small.sortWithinPartitions("basket_no").persist()
        try:
            for _ in range(iterations):
                shares = scores.selectExpr("item_no", "score / link_weight AS share")
                if node_count * _SHARE_BYTES <= BROADCAST_BYTES:
                    shares = broadcast(shares)
                score = (1 - damping) * uniform_score + damping * col("taken")
                updated = nodes.join(
                    _sum_neighbor_shares(small, large, shares), "item_no"
                )
                scores = materialize(
                    updated.select(*nodes.columns, score.alias("score"))
                )
        finally:
            small.unpersist()
        return scores.join(self._items, "item_no").select("item", "score")


def _sum_neighbor_shares(
    small: DataFrame, large: DataFrame, shares: DataFrame
) -> DataFrame:
    """For each item, sum the ``shares`` of the other members of its baskets as ``taken``."""
    share_sum = F.sum("share")
    small_totals = small.join(shares, "item_no").withColumn(
        "pool", share_sum.over(Window.partitionBy("basket_no"))
    )
    joined = large.join(shares, "item_no")
    large_totals = lookup(
        joined,
        joined.groupBy("basket_no").agg(share_sum.alias("pool")),
        "basket_no",
        "inner",
    )
    neighbor_sum = expr("sum(pool - share) AS taken")
    return small_totals.unionByName(large_totals).groupBy("item_no").agg(neighbor_sum)


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by each ``joinable`` item, keeping only later items as candidates."""
    return itemsets.select("*", posexplode("joinable")).selectExpr(
        "array_append(items, col) AS items",
        "slice(joinable, pos + 2, size(joinable)) AS joinable",
        "basket_count",
    )

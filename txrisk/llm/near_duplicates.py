"""Near-duplicate detection using a MinHash LSH forest, with matches verified against the full shingle sets.

1. Texts with identical shingle sets are deduplicated into one entry. Each tree sorts the entries by its own rotation
   of the signature.
2. An entry's candidates are its longest-common-prefix neighbours, at a depth that adapts to the region, and the
   smallest entry in its root bucket. Parity bitmaps prune pairs that cannot reach the similarity threshold.
3. Each entry is first verified against one candidate, which connects n near-duplicates in n comparisons.
4. Unresolved pairs are checked exhaustively: the remaining candidates, and the pairs that the prefix depth separated in
   oversized buckets. Their texts are compared in bounded-size blocks, which emit only edges that merge components.

The groups are therefore the connected components of all matching pairs that share a root bucket, regardless of its
size. Only texts with a candidate are shuffled, and each stage is materialized in the shared scratch directory.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from txrisk.llm.minhash import DIGIT_BYTES, LSHForest, least_differences
from txrisk.llm.tasks import map_batches, sanitize_text, text_udf
from txrisk.operators.graph import (
    find_connected_components,
    compose_merges,
    relabel_nodes,
    find_min_reachable_nodes,
)
from txrisk.storage.scratch import (
    materialize_with_cleanup,
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_with_count,
)


class _SearchContext(NamedTuple):
    """The LSH forest and the texts that have candidates, each with ``doc_id``, ``n_shingles`` and ``parity``."""

    forest: LSHForest
    texts: DataFrame


def group_near_duplicates(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle. Null
    or blank texts never match, nor do rows with a null id, whose ``component_id`` is null; both are kept. Rows that
    share an id are treated as one document with the matches of all its texts. Other columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return materialize_with_cleanup(lambda: _assign_components(texts, forest))


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by :func:`group_near_duplicates`.

    If several rows share that id, the one with the longest text is kept. All rows with a null id are kept.
    """
    groups = group_near_duplicates(documents, forest).filter(col("doc_id").isNotNull())
    row_counts = groups.groupBy("doc_id", "kept").agg(count("*").alias("rows"))
    affected_ids, affected_count = materialize_with_count(
        row_counts.filter(~col("kept") | (col("rows") > 1))
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        id_lookup = broadcast_if_small(
            ids.select(col("doc_id").alias("listed")), affected_count
        )
        return documents.join(
            id_lookup, documents["doc_id"] == id_lookup["listed"], how
        )

    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return filter_by_ids(affected_ids, "left_anti")
    longest_row = max_by(
        struct("*"), struct(length(sanitize_text()), sanitize_text())
    ).alias("row")
    deduplicated = (
        filter_by_ids(repeated_ids, "left_semi")
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row.*")
    )
    return filter_by_ids(affected_ids, "left_anti").union(deduplicated)


def _assign_components(texts: DataFrame, forest: LSHForest) -> DataFrame:
    sketch_udf = text_udf(
        forest.sketches, "n_shingles bigint, fingerprint binary, signature binary"
    )
    sketches = materialize(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    unique_sketches = materialize(
        valid_sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    canonical_ids = materialize_lookup(
        unique_sketches.filter(col("copies") > 1).select(
            "fingerprint", col("doc_id").alias("b")
        )
    )
    exact_edges = valid_sketches.join(canonical_ids, "fingerprint").select(
        col("doc_id").alias("a"), "b"
    )

    entries = materialize(_find_shared_buckets(unique_sketches, forest))
    candidate_texts = texts.join(
        materialize_lookup(entries.select("doc_id", "n_shingles").distinct()), "doc_id"
    ).distinct()
    context = _SearchContext(
        forest,
        materialize(
            candidate_texts.withColumn(
                "parity", text_udf(forest.parities, "binary")("text")
            )
        ),
    )
    candidates = materialize(
        _prefilter_pairs(_generate_candidates(entries, forest), context)
    )
    labels = materialize_lookup(
        find_min_reachable_nodes(
            exact_edges.union(_find_initial_edges(candidates, context))
        )
    )
    clusters = _build_candidate_clusters(
        candidates, entries.filter("is_crowded"), labels, context
    )
    if not clusters.isEmpty():
        labels = materialize_lookup(
            compose_merges(
                labels, find_min_reachable_nodes(_find_cluster_edges(clusters, context))
            )
        )

    singletons = sketches.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    return relabel_nodes(singletons, "component_id", labels).withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def _rank_key() -> Column:
    """Build a sort key that orders entries by shingle count, breaking ties by a hash of the id.

    Among texts built around a shared passage, the smallest is the most similar to all the others.
    """
    return shiftleft("n_shingles", 32) + pmod(xxhash64("doc_id"), 2**32)


def _find_shared_buckets(sketches: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the entries of all trees that share a root bucket, with the bucket's smallest entry as ``leader``."""
    root_bytes = forest.root_depth * DIGIT_BYTES
    cyclic_signature = concat("signature", "signature")
    start = col("tree") * root_bytes + 1
    entries = sketches.withColumn(
        "tree", explode(sequence(lit(0), lit(forest.trees - 1)))
    ).select(
        "doc_id",
        "n_shingles",
        xxhash64("tree", substring("signature", start, root_bytes)).alias("root"),
        substring(
            cyclic_signature, start + root_bytes, forest.path_depth * DIGIT_BYTES
        ).alias("path"),
    )
    buckets = entries.groupBy("root").agg(
        count("*").alias("entries"), min_by("doc_id", _rank_key()).alias("leader")
    )
    shared_buckets = buckets.filter(col("entries") > 1).withColumn(
        "is_crowded", col("entries") > forest.region_size
    )
    return entries.join(materialize_lookup(shared_buckets.drop("entries")), "root")


def _generate_candidates(entries: DataFrame, forest: LSHForest) -> DataFrame:
    """Generate distinct candidate pairs. Range partitioning splits only oversized buckets across tasks."""
    split_keys = [when(col("is_crowded"), col(name)) for name in ("path", "doc_id")]
    sorted_entries = entries.repartitionByRange(
        "root", *split_keys
    ).sortWithinPartitions("root", "path", "doc_id")
    pairs = map_batches(
        sorted_entries.select("root", "path", "doc_id"),
        forest.neighbours,
        "doc_id bigint, partner bigint",
    )
    all_pairs = pairs.union(entries.select("doc_id", "leader")).filter(
        col("doc_id") != col("partner")
    )
    return (
        all_pairs.select(greatest("doc_id", "partner"), least("doc_id", "partner"))
        .toDF(*pairs.columns)
        .distinct()
    )


def _prefilter_pairs(pairs: DataFrame, context: _SearchContext) -> DataFrame:
    """Prune ``pairs`` by parity bitmap and size, and orient each pair so that ``partner`` has the lower rank."""
    entry = struct(_rank_key().alias("rank"), "doc_id", "n_shingles", "parity")
    entries = context.texts.select("doc_id", entry.alias("one"))
    joined = pairs.join(entries, "doc_id").join(
        entries.toDF("partner", "other"), "partner"
    )
    larger = greatest("one", "other")
    smaller = least("one", "other")
    parity_distance = text_udf(least_differences, "bigint")(
        "one.parity", "other.parity"
    )
    pair_bounds = joined.select(
        larger["doc_id"].alias("doc_id"),
        smaller["doc_id"].alias("partner"),
        greatest(parity_distance, larger["n_shingles"] - smaller["n_shingles"]).alias(
            "difference"
        ),
        smaller["rank"].alias("partner_rank"),
        (larger["n_shingles"] + smaller["n_shingles"]).alias("sizes"),
    )
    return pair_bounds.filter(
        context.forest.allows(col("difference"), col("sizes"))
    ).drop("difference", "sizes")


def _find_initial_edges(candidates: DataFrame, context: _SearchContext) -> DataFrame:
    """Return an edge from each text to its lowest-ranked candidate if their full shingle sets confirm the match."""
    pairs = materialize_lookup(
        candidates.groupBy("doc_id").agg(
            min_by("partner", "partner_rank").alias("partner")
        )
    )
    texts = context.texts.select("doc_id", "text")
    partner_texts = texts.toDF("partner", "other").join(pairs, "partner", "left_semi")
    is_linked = text_udf(context.forest.confirms, "boolean")("text", "other").alias(
        "is_linked"
    )
    compared_pairs = (
        texts.join(pairs, "doc_id")
        .join(partner_texts, "partner")
        .select("doc_id", "partner", is_linked)
    )
    return compared_pairs.filter("is_linked").drop("is_linked")


def _build_candidate_clusters(
    candidates: DataFrame,
    skewed_entries: DataFrame,
    labels: DataFrame,
    context: _SearchContext,
) -> DataFrame:
    """Assign each text that may still match another ``component`` to a cluster (``crowd``) with its possible matches."""
    labeled_pairs = relabel_nodes(
        candidates.withColumns({"a": col("doc_id"), "b": col("partner")}), "a", labels
    )
    unresolved_pairs = (
        relabel_nodes(labeled_pairs, "b", labels)
        .filter(col("a") != col("b"))
        .select("doc_id", "partner")
    )
    edges = unresolved_pairs.union(
        _find_unresolved_entries(skewed_entries, labels, context)
    ).toDF("member", "hub")
    members = (
        find_connected_components(edges)
        .toDF("doc_id", "crowd")
        .withColumn("component", col("doc_id"))
    )
    return materialize_lookup(relabel_nodes(members, "component", labels))


def _find_unresolved_entries(
    skewed_entries: DataFrame, labels: DataFrame, context: _SearchContext
) -> DataFrame:
    """Return ``doc_id`` and ``leader`` for entries that may match another component in the same oversized bucket.

    A match requires at least ``percent`` of a text's shingles to occur in another component. Texts that only share a
    passage fall below that threshold, so they are pruned here without pairwise comparison.
    """
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    entries = relabel_nodes(
        skewed_entries.withColumn("component", col("doc_id")), "component", labels
    )
    mixed_buckets, mixed_count = materialize_with_count(
        entries.groupBy("root").agg(is_mixed).filter("is_mixed")
    )
    entries = entries.join(
        broadcast_if_small(mixed_buckets, mixed_count), "root", "left_semi"
    )
    if mixed_count:
        texts = context.texts.join(
            materialize_lookup(entries.select("doc_id", "component").distinct()),
            "doc_id",
        )
        hashes = text_udf(context.forest.shingles, "array<bigint>")("text").alias(
            "shingle"
        )
        shingles = texts.select("doc_id", "component", "n_shingles", hashes).withColumn(
            "shingle", explode("shingle")
        )
        shared_shingles = materialize_lookup(
            shingles.groupBy("shingle").agg(is_mixed).filter("is_mixed")
        )
        overlap_counts = (
            shingles.join(shared_shingles, "shingle")
            .groupBy("doc_id", "n_shingles")
            .count()
        )
        eligible_docs = overlap_counts.filter(
            100 * col("count") >= context.forest.percent * col("n_shingles")
        )
        entries = entries.join(materialize_lookup(eligible_docs), "doc_id", "left_semi")
    return entries.select("doc_id", "leader")


def _find_cluster_edges(clusters: DataFrame, context: _SearchContext) -> DataFrame:
    """Compare the texts outside each cluster's largest component with the whole cluster, one block pair at a time."""
    forest = context.forest
    members = context.texts.join(clusters, "doc_id")
    component_sizes = members.groupBy("crowd", "component").agg(
        (F.sum("n_shingles") / forest.block_shingles).alias("blocks")
    )
    block_counts = component_sizes.groupBy("crowd").agg(
        max_by("component", "blocks").alias("largest"),
        ceil(F.sum("blocks") - F.max("blocks")).alias("outer"),
        ceil(F.max("blocks")).alias("inner"),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    block = col("block")
    other_block = col("other")
    is_outer = col("component") != col("largest")
    doc_hash = xxhash64("doc_id")
    block_pairs = (
        members.join(materialize_lookup(block_counts.filter(n_outer > 0)), "crowd")
        .withColumn(
            "block",
            when(is_outer, pmod(doc_hash, n_outer)).otherwise(
                n_outer + pmod(doc_hash, n_inner)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
                )
            ),
        )
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        .withColumns({"asks": block <= other_block, "answers": block >= other_block})
    )

    def compare_blocks(table: pa.Table) -> pa.Table:
        return forest.spanning_links(table)

    return block_pairs.groupBy("crowd", "low", "high").applyInArrow(
        compare_blocks, "a bigint, b bigint"
    )

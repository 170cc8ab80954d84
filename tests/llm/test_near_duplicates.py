from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from tests.comparison import assert_matches_reference, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, table
from txrisk.llm import jobs
from txrisk.llm.minhash import LSHForest, least_differences
from txrisk.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_groups(texts, forest):
    shingle_sets = [shingles(text, forest.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[a] != labels[b]
            and left
            and 100 * len(left & right) >= forest.percent * len(left | right)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def mutate_text(text, num_changes, rng, choices=10**9):
    words = text.split()
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{rng.randrange(choices)}"
    return " ".join(words)


def generate_hot_bucket_texts():
    """Generate groups that no neighbour window can resolve: stars, near-threshold pairs, a chain, a shared prefix."""
    rng = Random(3)
    star_base = generate_text("star", 120)
    cluster_base = generate_text("cloud", 90)
    shared_prefix = generate_text("passage", 80)
    chain_words = generate_text("chain", 400).split()
    texts = [
        star_base,
        star_base.upper(),
        *(mutate_text(star_base, 3, rng) for _ in range(60)),
    ]
    texts += [mutate_text(cluster_base, 2, rng, choices=1) for _ in range(80)]
    texts += [f"{shared_prefix} {generate_text(i, 3 + i)}" for i in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        generate_text("long", 30_000),
        mutate_text(generate_text("long", 30_000), 700, rng),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two WORDS",
    ]
    rng.shuffle(texts)
    return texts


def test_hot_bucket_groups_match_brute_force(spark, hot_keys):
    texts = generate_hot_bucket_texts()
    forest = LSHForest(shingle_words=3, percent=85, region_size=2, block_shingles=1500)
    assert_same_rows(
        group_near_duplicates(make_documents_df(spark, texts), forest),
        brute_force_groups(texts, forest),
    )


def test_sample_documents_match_reference_sql(spark, sample_source):
    assert_matches_reference(
        jobs.near_duplicate_groups(spark, sample_source),
        "near_duplicate_groups",
        sample_source,
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    words = generate_text(1, 104).split()
    other_words = generate_text(2, 104).split()
    expected_rows = [
        (1, " ".join(words), "x"),
        (3, " ".join(other_words), None),
        (4, " ".join(other_words[:83]), "79 of 100 shingles"),
        (5, "the longer text", "x"),
        (6, None, "x"),
        (7, None, "x"),
        (None, " ".join(words), "x"),
    ]
    duplicate_rows = [
        expected_rows[0],
        (2, " ".join(words[:84]), "80 of 100 shingles"),
        (5, "short", "x"),
        (8, "SHORT", "x"),
    ]
    assert_same_rows(
        drop_near_duplicates(
            table(
                spark,
                expected_rows + duplicate_rows,
                "doc_id bigint, text string, kept string",
            )
        ),
        expected_rows,
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_prefix_depth_adapts_to_region_size():
    paths = [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (5, 5), (6, 6), (7, 7)]
    entries = {
        "root": [1] * 5 + [2] * 3,
        "path": [np.uint16(path).tobytes() for path in paths],
        "doc_id": range(8),
    }
    [pairs] = LSHForest(path_depth=2, region_size=3).neighbours(
        iter([pa.record_batch(entries)])
    )
    actual_pairs = set(zip(*pairs.to_pydict().values(), strict=True))
    assert actual_pairs == {
        (0, 1),
        (0, 2),
        (1, 2),
        (2, 3),
        (3, 4),
        (5, 6),
        (5, 7),
        (6, 7),
    }


def test_bitmaps_give_lower_bound_on_symmetric_difference():
    texts = [text or "" for text in generate_hot_bucket_texts()[:120]]
    forest = LSHForest()
    bitmaps = forest.parities(pa.array(texts))
    shingle_sets = [shingles(text, 5) for text in texts]
    for shift in range(1, 8):
        for i, lower_bound in enumerate(
            least_differences(bitmaps[shift:], bitmaps[:-shift]).to_pylist()
        ):
            assert lower_bound <= len(shingle_sets[i] ^ shingle_sets[i + shift])

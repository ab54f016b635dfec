"""Test that source mixing meets word-count targets, caps document repetition and reports usage accurately."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockcast.llm import queries
from stockcast.llm.mixing import (
    round_robin_weights,
    named_weights,
    permute_index,
    plan_mix,
)
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows


def compute_reference_targets(sizes):
    """Compute per-source targets, capping sources and redistributing the excess until all are within their limit."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(usage, rows):
    sizes, sampled_words = Counter(), Counter()
    expected = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    for _, source, size in expected:
        sizes[source] += size
    targets = compute_reference_targets(sizes)
    for row in usage:
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
    assert Counter((row.doc_id, row.source, row.size) for row in usage) == Counter(
        expected
    )
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def rows():
    """Return documents made of ``doc_id:position`` tokens, skewed so that about half share one source."""
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["B", "a", "é", None]
    return [
        (
            doc_id,
            " ".join(f"{doc_id}:{pos}" for pos in range(rng.randrange(80))),
            rng.choice(sources),
        )
        for doc_id in range(300)
    ]


def plan_small_mix(docs):
    return plan_mix(
        docs,
        round_robin_weights([5, 2, 1]),
        budget=1.5,
        block_length=16,
        shard_blocks=100,
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_small_mix(documents(spark, rows))


def test_permutation_is_bijective_and_depends_on_key(spark):
    size = F.col("id")
    permutations = [
        F.transform(
            F.sequence(F.lit(0), size - 1), lambda i: permute_index(i, size, F.lit(key))
        )
        for key in (1, 2)
    ]
    for n, first, second in spark.range(1, 70).select(size, *permutations).collect():
        assert sorted(first) == sorted(second) == list(range(n))
        assert n < 8 or list(range(n)) != first != second


def test_targets_are_redistributed_and_met(mix, rows):
    assert_meets_targets(mix.usage().collect(), rows)


def test_token_counts_match_across_blocks_documents_and_usage(mix):
    blocks = mix.blocks().collect()
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert max(token_counts.values()) == 2
    assert (
        Counter(
            token for row in mix.documents().collect() for token in row.text.split()
        )
        == token_counts
    )
    usage_by_doc = Counter(dict(mix.usage().select("doc_id", "taken").collect()))
    assert (
        Counter(int(token.partition(":")[0]) for token in token_counts.elements())
        == usage_by_doc
    )
    assert (
        max(
            Counter(
                block.source for block in blocks if len(block.tokens) != 16
            ).values()
        )
        <= 2
    )


def test_shards_are_full_and_source_counts_fit_multinomial_distribution(mix):
    slots = mix.slots.toPandas()
    assert sorted(100 * slots.shard + slots.slot) == list(range(len(slots)))
    counts = (
        slots[slots.shard < slots.shard.max()]
        .groupby(["shard", "source_no"])
        .size()
        .unstack(fill_value=0)
    )
    expected = 100 * slots.source_no.value_counts(normalize=True)
    degrees_of_freedom = (counts.shape[0] - 1) * (counts.shape[1] - 1)
    assert (
        degrees_of_freedom / 2
        < ((counts - expected) ** 2 / expected).to_numpy().sum()
        < degrees_of_freedom * 2
    )


def test_plan_does_not_depend_on_partitioning(spark, mix, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    assert_same_rows(
        plan_small_mix(documents(session, rows[::-1])).usage(), mix.usage()
    )


def test_default_mix_meets_targets_on_sample(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_meets_targets(queries.source_mix(spark, small_dir).collect(), rows)


def test_mixes_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mix = queries.plan_default_mix(docs)
    usage = mix.usage().collect()
    mixed_df = mix.documents()
    assert_meets_targets(usage, make_edge_case_rows())
    assert mixed_df.dtypes == docs.dtypes
    texts = mixed_df.select("text", "n_chars").collect()
    assert sum(len(text.encode().split()) for text, _ in texts) == sum(
        row.taken for row in usage
    )
    assert all(len(text) == n_chars for text, n_chars in texts)


def test_excludes_unweighted_source_even_when_budget_is_unmet(spark):
    docs = documents(spark, [(1, "a b c", "books"), (2, "d e f g", "spam")])
    usage = plan_mix(docs, named_weights({"books": 1}), budget=3).usage()
    assert_same_rows(usage.select("doc_id", "taken"), [(1, 6), (2, 0)])

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import row_multiset, create_df
from trialyard.operators.baskets import frequent_itemsets, pair_counts

rng = random.Random(2)
ITEMS = [" ", "é", "\N{PILL}", *(f"item{i}" for i in range(37))]
BASKETS = [
    ITEMS,
    ITEMS[:1],
    *[ITEMS[20:]] * 3,
    *(rng.sample(ITEMS[:9], rng.randrange(1, 7)) for _ in range(40)),
]


@pytest.fixture
def items(spark, as_if_large):
    return create_df(
        spark,
        "basket int, item string",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(BASKETS)
            for item in basket
        ],
    )


def subset_counts(size):
    return Counter(
        subset for basket in BASKETS for subset in combinations(sorted(basket), size)
    )


def test_blockwise_pair_counts_match_brute_force(items):
    assert row_multiset(pair_counts(items, block_items=4)) == row_multiset(
        (*pair, n) for pair, n in subset_counts(2).items()
    )


def test_frequent_itemsets_respect_max_size(items):
    expected = [
        entry
        for size in (2, 3, 4)
        for entry in subset_counts(size).items()
        if entry[1] >= 4
    ]
    assert row_multiset(
        frequent_itemsets(items, min_count=4, max_size=4)
    ) == row_multiset(expected)

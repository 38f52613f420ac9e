import math
import random
from collections import defaultdict
from itertools import accumulate, islice

import numpy as np
import pytest

from cardsieve.llm.bin_evolution import Island
from cardsieve.llm.packing import (
    EvolutionSettings,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from cardsieve.llm.queries import WORD_TOKENIZER
from cardsieve.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_tuples,
    reference_token_ids,
    make_text,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_tuples


def validate_and_count_sequences(packed_df, capacity):
    """Assert that no sequence has gaps or exceeds the capacity, and return the number of sequences."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(lengths_by_sequence[sequence_id]) <= capacity - length
        lengths_by_sequence[sequence_id].append(length)
    return len(lengths_by_sequence)


def make_triplet_lengths(num_bins):
    """Generate triplets that exactly fill ``num_bins`` bins of size 100. Best-fit decreasing needs 1/6 more bins."""
    rng = random.Random(3)
    pairs = [(rng.randint(38, 46), rng.randint(25, 29)) for _ in range(num_bins)]
    return [
        length
        for first, second in pairs
        for length in (first, second, 100 - first - second)
    ]


def best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return len(bin_loads)


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count, using bitmask DP to minimize (bin count, last bin load) for each subset."""
    dp = [(1, 0)]
    for mask in range(1, 2 ** len(lengths)):
        transitions = [
            (*dp[mask ^ 1 << index], length)
            for index, length in enumerate(lengths)
            if mask >> index & 1
        ]
        dp.append(
            min(
                (n, load + length) if load + length <= capacity else (n + 1, length)
                for n, load, length in transitions
            )
        )
    return dp[-1][0]


def test_finds_optimum_on_small_cases_where_best_fit_is_suboptimal(spark):
    cases = (
        [random.Random(f"{seed} {index}").randint(18, 55) for index in range(12)]
        for seed in range(1000)
    )
    for lengths in islice(
        (
            case
            for case in cases
            if optimal_bin_count(case, 100) < best_fit_decreasing(case, 100)
        ),
        3,
    ):
        packed_df = pack_pieces(
            make_df(spark, [(length,) for length in lengths], "length int"), 100
        )
        assert validate_and_count_sequences(packed_df, 100) == optimal_bin_count(
            lengths, 100
        )


def test_crossover_copies_full_donor_bins_and_unassigns_displaced_pieces():
    island = Island(np.array([6, 4, 4, 3, 3]), 10, np.random.default_rng(0))
    child = island.inject(
        receiver=np.array([0, 1, 0, 1, 2]), donor=np.array([0, 0, 1, 2, 3])
    )
    assert child[4] == 2 and child[2] == -1
    assert child[0] == child[1] > 2
    assert sorted(island.fills(island.best_fit(child, disorder=0))) == [10, 10]


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(30)
    baseline_bins = best_fit_decreasing(lengths, 100)
    pieces_df = make_df(
        spark, [(length,) for length in lengths], "length bigint"
    ).coalesce(1)
    evolved_bins = validate_and_count_sequences(
        pack_pieces(pieces_df, 100, EvolutionSettings(generations=25)), 100
    )
    assert 30 <= evolved_bins <= baseline_bins - 2


def test_packing_overhead_is_at_most_one_sequence_per_pool(spark):
    rng = random.Random(1)
    lengths = [min(math.ceil(rng.lognormvariate(6, 1)), 2048) for _ in range(2000)] + [
        300
    ] * 1000
    pieces_df = make_df(spark, [(length,) for length in lengths], "length int")
    packed_df = materialize(
        pack_pieces(pieces_df, 2048, EvolutionSettings(pool_pieces=750))
    )
    assert [length for (length,) in collect_tuples(packed_df, "length")] == sorted(
        lengths
    )
    assert (
        validate_and_count_sequences(packed_df, 2048) <= 1.005 * sum(lengths) / 2048 + 4
    )


def test_sequences_preserve_all_token_ids(spark, word_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(1, 20_000),
        "a " * 63,
        "a " * 64,
        *[make_text(seed, seed) for seed in range(40)],
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    pieces_df = split_into_pieces(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        word_tokenizer,
        end_id=0,
        capacity=64,
    )
    packed_df = materialize(
        pack_pieces(
            pieces_df.selectExpr("*", "'own' AS key", "'own' AS offset"), capacity=64
        )
    )
    expected = []
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(WORD_TOKENIZER, text), 0], "<u4")
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        ]
    assert collect_tuples(packed_df, "doc_id", "piece", "start", "ids") == sort_tuples(
        expected
    )

    pieces_by_sequence = defaultdict(list)
    for sequence_id, _, doc_id, ids in collect_tuples(
        packed_df, "sequence_id", "offset", "doc_id", "ids"
    ):
        pieces_by_sequence[sequence_id].append((doc_id, ids))
    sequences = collect_tuples(assemble_sequences(packed_df))
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for sequence_id, n_tokens, doc_ids, offsets, ids in sequences:
        expected_doc_ids, pieces = zip(*pieces_by_sequence[sequence_id])
        assert (doc_ids, ids) == (list(expected_doc_ids), b"".join(pieces))
        assert [*offsets, n_tokens] == list(
            accumulate((len(piece) // 4 for piece in pieces), initial=0)
        )


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark, word_tokenizer):
    assert (
        pack_pieces(
            split_into_pieces(make_corpus_df(spark, []), word_tokenizer, end_id=0)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, [(0,), (None,), (2049,), (5,)], "length int"))

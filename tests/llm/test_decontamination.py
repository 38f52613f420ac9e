import random
import re
from collections import Counter

import pytest

from cardsieve.llm import decontamination
from cardsieve.llm.decontamination import (
    MatchRule,
    find_contaminated_passages,
    build_contamination_report,
    drop_contaminated,
    compute_window_shapes,
    with_simhash,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_tuples,
    make_text,
    uses_python_udf,
    with_conflicting_columns,
    words,
)
from tests.rows import make_df, session_settings, collect_tuples
from tests.test_plans import JIT_LIMIT, explain_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"
TEMPLATE = words("template", 40)
BENCHMARK_ITEMS = [words(f"item {size}", size) for size in (5, 6, 13, 31, 64, 90, 250)]
BENCHMARK_ITEMS += [TEMPLATE + words(question, 4) for question in range(9)]


def reference_simhash(hashes):
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def shingle_multiset(tokens):
    counts = Counter(zip(*(tokens[start:] for start in range(5))))
    return {
        (shingle, occurrence)
        for shingle, count in counts.items()
        for occurrence in range(count)
    }


def reference_best_similarities(text):
    """Yield each item's highest weighted Jaccard similarity with a passage of its length, if at least 0.8."""
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    item_counts = Counter(
        shingle for item in BENCHMARK_ITEMS for shingle in shingle_multiset(item)
    )
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        weights = {
            shingle: 1 / item_counts[shingle] for shingle in shingle_multiset(item)
        }
        if shingle_multiset(tokens) & set(weights):
            passages = (
                shingle_multiset(tokens[max(stop - len(item), 0) : stop])
                for stop in range(5, len(tokens) + len(item))
            )
            max_similarity = max(
                sum(weights.get(shingle, 0) for shingle in passage)
                / (sum(weights.values()) + len(passage - set(weights)))
                for passage in passages
            )
            if round(max_similarity, 12) >= 0.8:
                yield item_id, pytest.approx(max_similarity)


@pytest.fixture(scope="module")
def benchmark(spark):
    edge_cases = [
        (50, None),
        (51, ""),
        (52, "one"),
        (53, " ".join(BENCHMARK_ITEMS[3]).upper()),
        (None, "an item that has no id"),
    ]
    return with_conflicting_columns(
        make_df(
            spark,
            [*enumerate(map(" ".join, BENCHMARK_ITEMS)), *edge_cases, *edge_cases],
            BENCHMARK_SCHEMA,
        )
    )


def test_simhash_adder_tree_computes_bitwise_majority(spark):
    rng = random.Random(2)
    sizes = [*range(1, 66), 126, 127, 128, 129, 200, 255, 256, 257, 1023, 1024, 5000]
    # Bit 0 is set in every hash and bit 1 in none.
    windows = [
        (size, [(rng.getrandbits(62) << 2 | 1) - 2**63 for _ in range(size)])
        for size in sizes
    ]
    windows += [
        (size, [rng.getrandbits(64) - 2**63 for _ in range(size)]) for size in sizes
    ]
    expected = sorted((size, reference_simhash(hashes)) for size, hashes in windows)
    assert (
        collect_tuples(
            with_simhash(
                make_df(spark, windows, "size int, hashes array<bigint>").repartition(1)
            )
        )
        == expected
    )


def test_window_simhash_includes_every_word(spark):
    shapes = [(12, 4), (63, 16), (64, 17), (255, 61), (600, 149)]
    lengths = (0, 63, 64, 97, 9000)
    docs = make_corpus_df(
        spark, [(length, " ".join(words(length, length))) for length in lengths]
    )
    hashes = dict(
        docs.selectExpr(
            "doc_id", "transform(split(text, ' '), word -> xxhash64(word))"
        ).collect()
    )
    expected = [
        (length, width, start, reference_simhash(hashes[length][start : start + width]))
        for length in lengths
        for width, stride in shapes
        for start in range(0, length - width + 1, stride)
    ]
    probes_df = decontamination._build_document_probes(docs, shapes).filter("block = 0")
    assert (
        collect_tuples(probes_df.select("identity.doc_id", "width", "start", "simhash"))
        == expected
    )


def test_window_shapes_cover_most_of_every_item_length():
    shapes = compute_window_shapes(5, 5000)
    for length in range(5, 5001):
        width, _ = max(
            (width, stride) for width, stride in shapes if width + stride - 1 <= length
        )
        assert 0.63 * length <= width <= length


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(index_rows=12_000), MatchRule(index_rows=10)]
)
def test_matches_and_scores_equal_brute_force_at_every_offset(spark, benchmark, rule):
    texts = [
        " ".join(words(offset, offset) + item + words("tail", offset % 3))
        for item in BENCHMARK_ITEMS[:8]
        for offset in range(14)
    ]
    texts += [
        "Shouted: " + ",\n".join(BENCHMARK_ITEMS[3]).upper() + "!",
        " ".join(BENCHMARK_ITEMS[6][:100] + ["changed"] + BENCHMARK_ITEMS[6][101:]),
        " ".join(["changed", *BENCHMARK_ITEMS[4][1:], "more"]),
        " ".join(BENCHMARK_ITEMS[6][3:]),
        " ".join(BENCHMARK_ITEMS[4][:32] + words("half", 32)),
        " ".join(sorted(BENCHMARK_ITEMS[3])),
        " ".join(TEMPLATE + words("other question", 4)),
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in reference_best_similarities(text)
    ]
    assert len(expected) == 8 * 14 + 4
    matches_df = find_contaminated_passages(
        make_corpus_df(spark, list(enumerate(texts))), benchmark, rule
    )
    assert collect_tuples(matches_df, "doc_id", "item_id", "similarity") == expected


@pytest.mark.parametrize("index_rows, reads", [(10**6, 1), (2000, 1), (1, 2)])
def test_corpus_scan_count_is_bounded_regardless_of_index_size(
    spark, benchmark, index_rows, reads
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = make_corpus_df(
        spark,
        [
            (1, " ".join(BENCHMARK_ITEMS[3])),
            (1, " ".join(BENCHMARK_ITEMS[3])),
            (None, None),
        ],
    )
    matches_df = find_contaminated_passages(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark,
        MatchRule(index_rows=index_rows),
    )
    assert (
        collect_tuples(matches_df, "doc_id", "item_id") == [(1, 3)]
        and rows_read.value == 3 * reads
    )


def test_recall_is_at_least_90_percent_near_similarity_threshold(spark):
    rng = random.Random(4)
    items = [words(f"long item {index}", rng.randrange(50, 200)) for index in range(20)]
    copies = []
    for doc_id in range(400):
        copy = list(items[doc_id % len(items)])
        # Each substitution changes at most five shingles, and changing 1/9 of all shingles gives a similarity of 0.8.
        for position in rng.sample(range(len(copy)), (len(copy) - 4) // 45):
            copy[position] = f"altered{doc_id}"
        copies.append(
            (
                doc_id,
                " ".join(
                    words(doc_id, rng.randrange(60))
                    + copy
                    + words(-doc_id, rng.randrange(60))
                ),
            )
        )
    benchmark_df = make_df(
        spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    matches = collect_tuples(
        find_contaminated_passages(make_corpus_df(spark, copies), benchmark_df),
        "doc_id",
        "item_id",
    )
    assert all(item_id == doc_id % len(items) for doc_id, item_id in matches)
    assert len(matches) >= 0.9 * len(copies)


def test_detects_long_items_with_one_word_inserted_or_deleted(spark):
    rng = random.Random(6)
    items = [words(f"long item {size}", size) for size in range(100, 301, 20)]
    copies = []
    for doc_id in range(4 * len(items)):
        # Both the items and the edits to their copies are synthetic.
        copy = list(items[doc_id // 4])
        position = rng.randrange(len(copy) // 3, 2 * len(copy) // 3)
        copy[position : position + 1] = (
            [f"inserted{doc_id}", copy[position]] if doc_id % 2 else []
        )
        copies.append(
            (
                doc_id,
                " ".join(
                    words(doc_id, rng.randrange(60))
                    + copy
                    + words(-doc_id, rng.randrange(60))
                ),
            )
        )
    benchmark_df = make_df(
        spark,
        list(enumerate(map(" ".join, [*items, words("short item", 15)]))),
        BENCHMARK_SCHEMA,
    )
    matches = collect_tuples(
        find_contaminated_passages(make_corpus_df(spark, copies), benchmark_df),
        "doc_id",
        "item_id",
    )
    assert len(matches) == len(copies)
    assert matches == [(doc_id, doc_id // 4) for doc_id, _ in copies]


def test_nulls_and_duplicates_are_reported_and_filtered_per_row(spark, benchmark):
    contaminated_text = f"{make_text(1, 30_000)} {' '.join(BENCHMARK_ITEMS[2])}"
    clean_rows = [
        (1, "same id"),
        (None, "no id"),
        (2, None),
        (3, "twice"),
        (3, "twice"),
    ]
    docs = with_conflicting_columns(
        make_corpus_df(
            spark,
            [
                *clean_rows,
                (1, contaminated_text),
                (1, contaminated_text),
                (None, "An item that has no ID."),
            ],
        )
    )
    report_df = build_contamination_report(docs, benchmark)
    flagged_rows = [(1, True, 2, 30_000), (1, True, 2, 30_000), (None, True, None, 0)]
    expected = sort_tuples(
        [*flagged_rows, *[(doc_id, False, None, None) for doc_id, _ in clean_rows]]
    )
    assert (
        collect_tuples(report_df, "doc_id", "contaminated", "item_id", "first_word")
        == expected
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_tuples(
        clean_df, "doc_id", "text"
    ) == sort_tuples(clean_rows)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_scan_uses_whole_stage_codegen_without_python_udf_or_shuffle(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    probes_df = decontamination._build_document_probes(
        docs, compute_window_shapes(9, 99)
    )
    assert not uses_python_udf(probes_df) and "Exchange" not in explain_plan(probes_df)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert not re.search(r"- Generate", explain_plan(probes_df))
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", explain_plan(probes_df, "codegen")
                    ),
                )
            )
            < JIT_LIMIT
        )

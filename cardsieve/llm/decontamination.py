"""Detect benchmark contamination in documents using only built-in SQL functions.

1. **Windowing.** Items of similar length share a window width slightly below that length. Documents
   are scanned with sliding windows of each width, and each item is indexed by all of its windows.
   The stride is small enough that a copy of an item always contains a complete document window.
2. **SimHash.** A window's fingerprint is the bitwise majority of its word hashes.
3. **Multi-index lookup** (Norouzi, Punjani and Fleet, 2012). Fingerprints within Hamming distance ``radius``
   differ by at most ``radius // 4`` bits in at least one of their four blocks. The index holds all such bit-flip
   variants of its blocks, so four equality lookups find every fingerprint within the radius.
4. **Verification.** The passage aligned with the match, of exactly the item's length, is compared with the
   item using the weighted Jaccard similarity of their word shingles.

Verbatim copies are always detected, regardless of case, whitespace and punctuation. Near-duplicates are detected
if at least one window is within the radius. Matches below the similarity threshold are never reported.

Windows are fingerprinted once, regardless of benchmark size. The index is broadcast with all variants if they fit
in ``index_rows``; otherwise it is broadcast without them and the variants are expanded on the probe side. In both
cases only candidate passages are shuffled, not the corpus. If the index is still too large to broadcast, only the
fingerprints are sort-merge joined with it, and a second scan fetches the matching passages.
"""

from dataclasses import dataclass
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import array_sql, named_exprs
from cardsieve.llm.corpus import TEXT_SQL, document_key, let, exclude_documents
from cardsieve.operators.skew import size_aware_join, lookup_join
from cardsieve.sources.scratch import materialize

# Chinese and Japanese are written without spaces, so each character is treated as a word.
_CJK_RANGES = r"ぁ-ヿ㐀-鿿"
WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"

_NUM_BLOCKS = 4
_BLOCK_BITS = 64 // _NUM_BLOCKS

# Maximum votes (word hashes) summed individually: all of a narrow window, or a wider one's partial chunks.
_MAX_VOTES = 63
_VOTES_PER_METHOD = 16

_CHUNK_BITS = 5
_CHUNK_SIZE = 2**_CHUNK_BITS

# Appending to an array copies it, so prefix counts restart after this many chunks.
_SECTION_SIZE = 256


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a passage to a benchmark item.

    Shingles are weighted by the inverse of the number of distinct items containing them, which down-weights
    template boilerplate; shingles absent from the item have weight 1. ``index_rows`` limits the size of the
    broadcast index (about 50 bytes per row) and does not affect results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    index_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.min_similarity, self.index_rows) <= 0
            or not 0 <= self.radius < 16
        ):
            raise ValueError(
                "shingle_words, min_similarity and index_rows must be positive, and radius from 0 to 15"
            )


def find_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the best passage per document and matched item: ``doc_id, item_id, first_word, n_words, similarity``.

    ``benchmark`` must have ``item_id`` and ``text``. Items are deduplicated by their words, keeping the smallest ID.
    Null items, items shorter than a shingle, and null or empty documents never match. Ties go to the
    earliest passage. Duplicate documents are reported once, and null IDs are preserved.
    Long documents are not truncated. Other columns are ignored, and either input may be empty.
    """
    return _find_best_matches(docs, benchmark, rule).selectExpr(
        "if(identity.unnamed, NULL, identity.doc_id) AS doc_id",
        "item_id",
        "first_word",
        "n_words",
        "similarity",
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the matched item count and the best match for each input row.

    Edge cases are handled as in ``find_contaminated_passages``.
    """
    summary = (
        _find_best_matches(docs, benchmark, rule)
        .groupBy("identity")
        .agg(
            *named_exprs(
                n_items="count(*)",
                best="min(struct(-similarity AS rank, item_id, first_word, n_words, similarity))",
            )
        )
    )
    keyed_docs = docs.select(
        "doc_id", document_key(), F.spark_partition_id().alias("origin")
    )
    return size_aware_join(
        keyed_docs, materialize(summary), "identity", "left", spread="origin"
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(best.similarity, 0) AS similarity",
        "best.item_id",
        "best.first_word",
        "best.n_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents matched by ``find_contaminated_passages``. The rest keep all their columns and duplicates."""
    return exclude_documents(
        docs,
        materialize(
            _find_best_matches(docs, benchmark, rule).select("identity").distinct()
        ),
    )


def compute_window_shapes(min_length: int, max_length: int) -> list[tuple[int, int]]:
    """Return ``(width, stride)`` pairs for increasing item lengths. Each needs at least ``width + stride - 1`` words.

    Lengths grow by 25% per shape, which keeps the total number of windows per word low.
    """
    shapes = []
    while min_length <= max_length:
        shapes.append((min_length - min_length // 5, min_length // 5 + 1))
        min_length += max(min_length // 4, 1)
    return shapes


def with_simhash(
    windows: DataFrame,
    start: str = "0",
    width: str = "size(hashes)",
    max_width: int | None = None,
) -> DataFrame:
    """Replace ``hashes`` with the ``simhash`` of the ``width`` word hashes at offset ``start``, one vote per word.

    Bitwise full adders count all 64 bit positions in parallel; the most significant bit of a count of
    63 votes is their majority. Short windows are padded with alternating zeros and ones, which cancel out.
    Wider windows read their full chunks from the ``running`` prefix counts, which a text's windows can share.
    Pass ``max_width`` to skip the scan that computes the maximum width.
    """
    max_width = max_width or windows.selectExpr(f"coalesce(max({width}), 1)").first()[0]
    num_bits = max(max_width, _MAX_VOTES).bit_length()
    passthrough_cols = [
        name for name in windows.columns if name not in ("hashes", "running")
    ]
    addends = [
        (0, f"coalesce(get(votes, {i}), {-(i % 2)}L)") for i in range(_MAX_VOTES)
    ]
    if max_width > _MAX_VOTES:
        with_counts = (
            windows
            if "running" in windows.columns
            else _with_prefix_counts(windows, max_width)
        )
        df = with_counts.select(
            *passthrough_cols, *_window_sum_terms(start, width, num_bits)
        )
        for bit in range(num_bits):
            bit_terms = (
                f"count_after[{bit}]",
                f"~count_before[{bit}]",
                f"-(shiftright(bias, {bit}) & 1L)",
            )
            # With nullable terms, Spark would push a null check through the adders and duplicate them many times.
            addends += [(bit, f"coalesce({sql}, 0L)") for sql in bit_terms]
    else:
        df = windows.selectExpr(
            *passthrough_cols, f"slice(hashes, {start} + 1, {width}) AS votes"
        )
    input_cols, terms = df.columns, []
    for batch in batched(addends, _VOTES_PER_METHOD):
        # Each generator makes codegen start a new Java method. One method for all votes is too large to JIT-compile.
        df = df.selectExpr("*", "explode(array(0)) AS once")
        terms += batch
        while True:
            layer_exprs = [f"{sql} AS _{i}" for i, (_, sql) in enumerate(terms)]
            df = df.selectExpr(*input_cols, *layer_exprs)
            term_cols = [(bit, f"_{i}") for i, (bit, _) in enumerate(terms)]
            terms = [
                (bit, sql)
                for bit, sql in _carry_save_adder_layer(term_cols)
                if bit < num_bits
            ]
            if len(terms) == len(term_cols):
                break
    return df.selectExpr(
        *passthrough_cols, f"{_most_significant_bit_sql(terms, num_bits)} AS simhash"
    )


def _with_prefix_counts(df: DataFrame, max_width: int) -> DataFrame:
    """Add ``running``, each section's cumulative vote counts at chunk boundaries, if ``max_width`` requires it.

    Counts are bit-sliced: each array element holds one bit of the count for all 64 positions. Overflow is
    safe because only differences within a window are used. Sections overlap by the maximum window width.
    """
    if max_width <= _MAX_VOTES:
        return df
    num_chunks = f"int(size(hashes) DIV {_CHUNK_SIZE})"
    section_length = (
        f"least({num_chunks} - base, {_SECTION_SIZE + max_width // _CHUNK_SIZE})"
    )
    chunk_ends = f"slice(sequence(base, base + {section_length}), 2, {section_length})"
    next_count = _add_chunk_votes_sql(
        "element_at(counts, -1)",
        f"slice(hashes, (upto - 1) * {_CHUNK_SIZE} + 1, {_CHUNK_SIZE})",
    )
    zero = f"array_repeat(0L, {max_width.bit_length()})"
    section = f"aggregate({chunk_ends}, array({zero}), (counts, upto) -> concat(counts, array({next_count})))"
    return df.selectExpr(
        "*",
        f"transform(sequence(0, {num_chunks}, {_SECTION_SIZE}), base -> {section}) AS running",
    )


def _add_chunk_votes_sql(count: str, chunk: str) -> str:
    """Build SQL that adds a chunk's votes to the low bits of ``count`` and propagates the single resulting carry."""
    sum_sql = f"array(concat(slice({count}, 1, {_CHUNK_BITS}), {chunk}))"
    term_bits = [*range(_CHUNK_BITS), *[0] * _CHUNK_SIZE]
    while len(term_bits) > _CHUNK_BITS + 1:
        layer = sorted(
            _carry_save_adder_layer(
                [(bit, f"terms[{i}]") for i, bit in enumerate(term_bits)]
            )
        )
        sum_sql = f"transform({sum_sql}, terms -> {array_sql(sql for _, sql in layer)})"
        term_bits = [bit for bit, _ in layer]
    lower_bits = f"slice({count}, {_CHUNK_BITS + 1}, place - {_CHUNK_BITS})"
    carry = f"aggregate({lower_bits}, terms[{_CHUNK_BITS}], (a, b) -> a & b)"
    updated_count = f"transform({count}, (digit, place) -> if(place < {_CHUNK_BITS}, terms[place], digit ^ {carry}))"
    return f"transform({sum_sql}, terms -> {updated_count})[0]"


def _window_sum_terms(start: str, width: str, num_bits: int) -> list[Column]:
    """Return the prefix counts before and after a window's full chunks, its remaining ``votes``, and a ``bias``.

    The bias completes the two's complement subtraction of the counts, cancels the ones used as padding, and
    offsets the sum so that a strict majority of the window's words sets the highest of its ``num_bits`` bits.
    """
    num_full_chunks = f"int(if({width} > {_MAX_VOTES}, ({width} - pmod(-{start}, {_CHUNK_SIZE})) DIV {_CHUNK_SIZE}, 0))"
    head_length = f"if({width} > {_MAX_VOTES}, pmod(-{start}, {_CHUNK_SIZE}), 0)"
    first_chunk = f"int(({start} + {head_length}) DIV {_CHUNK_SIZE})"
    num_remaining = f"({width} - {num_full_chunks} * {_CHUNK_SIZE})"
    tail_votes = f"slice(hashes, {start} + {head_length} + {num_full_chunks} * {_CHUNK_SIZE} + 1, {num_remaining} - {head_length})"
    section = f"running[int({first_chunk} DIV {_SECTION_SIZE})]"
    return named_exprs(
        votes=f"concat(slice(hashes, {start} + 1, {head_length}), {tail_votes})",
        count_before=f"{section}[{first_chunk} % {_SECTION_SIZE}]",
        count_after=f"{section}[{first_chunk} % {_SECTION_SIZE} + {num_full_chunks}]",
        bias=f"{2 ** (num_bits - 1)} - {width} DIV 2 - ({_MAX_VOTES // 2} - {num_remaining} DIV 2)",
    )


def _most_significant_bit_sql(terms: list[tuple[int, str]], num_bits: int) -> str:
    """Build SQL for the most significant bit of a ``num_bits``-bit sum with at most two terms per bit."""
    carry = "0L"
    for bit in range(num_bits):
        a, b, *_ = [sql for term_bit, sql in terms if term_bit == bit] + ["0L"]
        sum_bit = f"{a} ^ {b} ^ {carry}"
        carry = f"(({a} & {b}) | ({carry} & ({a} | {b})))"
    return sum_bit


def _carry_save_adder_layer(terms: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Reduce every three terms at the same bit to a sum at that bit and a carry into the next."""
    reduced_terms = []
    for bit in sorted({bit for bit, _ in terms}):
        operands = [sql for term_bit, sql in terms if term_bit == bit]
        while len(operands) >= 3:
            a, b, c, *operands = operands
            reduced_terms += [
                (bit, f"{a} ^ {b} ^ {c}"),
                (bit + 1, f"({a} & {b}) | ({c} & ({a} | {b}))"),
            ]
        reduced_terms += [(bit, sql) for sql in operands]
    return reduced_terms


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    items = _deduplicate_items(benchmark, rule)
    candidates = _find_candidates(docs, items, rule)
    shingled = candidates.withColumn(
        "found", _build_shingles(F.col("passage"), rule.shingle_words)
    ).drop("passage")
    joined = size_aware_join(
        shingled,
        _compute_shingle_weights(items, rule),
        "item",
        "inner",
        spread="identity",
    )
    overlaps = joined.selectExpr(
        "*",
        "filter(shingles, own -> array_contains(found, own.shingle)).weight AS shared",
    )
    similarity_sql = "aggregate(shared, 0D, (sum, weight) -> sum + weight) / (weight + size(found) - size(shared))"
    scored = overlaps.withColumn("similarity", F.round(F.expr(similarity_sql), 12))
    best_matches = (
        scored.groupBy("identity", "item", "item_id", "n_words")
        .agg(
            *named_exprs(
                best="min(struct(-similarity AS rank, first_word, similarity))"
            )
        )
        .filter(F.col("best.similarity") >= rule.min_similarity)
    )
    return best_matches.select(
        "identity", "item_id", "best.first_word", "n_words", "best.similarity"
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.expr(TEXT_SQL)), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _deduplicate_items(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Deduplicate items by ``words``, keeping the smallest ``item_id``, and add the surrogate key ``item``.

    Items shorter than one shingle are dropped.
    """
    items = (
        benchmark.select("item_id", _extract_words())
        .groupBy("words")
        .agg(*named_exprs(item_id="min(item_id)"))
    )
    keyed_items = items.selectExpr(
        "*", "size(words) AS n_words", "monotonically_increasing_id() AS item"
    )
    return materialize(keyed_items.filter(f"n_words >= {rule.shingle_words}"))


def _build_shingles(words: Column, width: int) -> Column:
    """Build word shingles. Each gets an occurrence number so that set operations have multiset semantics."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return let(
        F.sort_array(
            F.transform(
                starts, lambda start: F.array_join(F.slice(words, start, width), " ")
            )
        ),
        lambda shingles: F.transform(
            shingles,
            lambda shingle, i: F.concat_ws(
                "#",
                shingle,
                (i + 1 - F.array_position(shingles, shingle)).cast("string"),
            ),
        ),
    )


def _compute_shingle_weights(items: DataFrame, rule: MatchRule) -> DataFrame:
    shingle = F.explode(_build_shingles(F.col("words"), rule.shingle_words)).alias(
        "shingle"
    )
    shingles = items.select("item", "item_id", "n_words", shingle)
    weights = shingles.groupBy("shingle").agg(*named_exprs(weight="1 / count(*)"))
    weighted = lookup_join(shingles, weights, "shingle", "inner", spread="item")
    return materialize(
        weighted.groupBy("item", "item_id", "n_words").agg(
            *named_exprs(
                shingles="collect_list(struct(shingle, weight))", weight="sum(weight)"
            )
        )
    )


def _find_candidates(docs: DataFrame, items: DataFrame, rule: MatchRule) -> DataFrame:
    """Find each ``passage`` with a window within the Hamming radius of the corresponding window of an ``item``."""
    windows = _hash_item_windows(items)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(rule.radius // _NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]
    window_counts = windows.groupBy("width", "stride").count().collect()
    probes = _build_document_probes(
        docs, sorted((row.width, row.stride) for row in window_counts)
    )
    index = _explode_join_keys(windows).selectExpr(
        "key", "simhash AS item_simhash", "start AS item_start", "n_words", "item"
    )
    index_rows = _NUM_BLOCKS * sum(row["count"] for row in window_counts)

    def expand_key_variants(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("*", f"explode({array_sql(flip_masks)}) AS flip")
        return exploded.withColumn("key", F.expr("key ^ flip")).drop("flip")

    def filter_and_align(joined: DataFrame) -> DataFrame:
        within_radius = joined.filter(
            f"bit_count(simhash ^ item_simhash) <= {rule.radius}"
        )
        span_cols = named_exprs(
            first_word="greatest(start - item_start, 0)",
            stop="start - item_start + n_words",
        )
        return within_radius.select("*", *span_cols)

    if index_rows * len(flip_masks) <= rule.index_rows:
        hits = filter_and_align(
            probes.join(F.broadcast(expand_key_variants(index)), "key")
        )
    elif index_rows <= rule.index_rows:
        hits = filter_and_align(
            expand_key_variants(probes).join(F.broadcast(index), "key")
        )
    else:
        hits = _join_document_words(
            filter_and_align(
                probes.drop("words").join(
                    expand_key_variants(index).hint("merge"), "key"
                )
            ),
            docs,
        )
    passage_sql = "slice(words, first_word + 1, stop - first_word) AS passage"
    passages = hits.selectExpr("identity", "item", "first_word", passage_sql)
    return materialize(_prune_candidates(passages, items, rule).distinct())


def _join_document_words(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each hit to its document's ``words``, tokenizing each document only once."""
    spans = hits.select("identity", "item", "first_word", "stop").distinct()
    spans_by_doc = spans.groupBy("identity").agg(
        *named_exprs(places="collect_list(struct(item, first_word, stop))")
    )
    texts = docs.select(document_key(), "text").dropDuplicates(["identity"])
    return (
        texts.join(spans_by_doc, "identity")
        .select("identity", "places", _extract_words())
        .selectExpr("*", "inline(places)")
    )


def _prune_candidates(
    passages: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Drop passages that provably cannot reach the similarity threshold, before any shuffle.

    Most SimHash matches are false positives caused by frequent words. Each passage word absent from the item adds
    a shingle of weight 1 to the union. So does each item word absent from a full-length passage, e.g. one that
    only repeats a few words. The weight of the intersection is bounded by the item's word count.
    """
    joined = size_aware_join(
        passages, items.select("item", "words"), "item", spread="identity"
    )
    max_mismatches = F.size("words") * (1 / rule.min_similarity - 1)
    num_extra = F.size(F.array_except("passage", "words"))
    num_missing = F.size(F.array_except("words", "passage")) - (
        F.size("words") - F.size("passage")
    )
    return joined.filter(
        (num_extra <= max_mismatches) & (num_missing <= max_mismatches)
    ).drop("words")


def _hash_item_windows(items: DataFrame) -> DataFrame:
    """Compute the ``simhash`` of each item's window at every ``start``, using the widest shape that fits the item."""
    min_length, max_length = items.selectExpr(
        "coalesce(min(n_words), 1)", "coalesce(max(n_words), 1)"
    ).first()
    shapes = compute_window_shapes(min_length, max_length)
    max_width, _ = shapes[-1]
    eligible_shapes = (
        f"filter({_window_shapes_sql(shapes)}, s -> s.width + s.stride - 1 <= n_words)"
    )
    with_shapes = items.selectExpr(
        "item",
        "n_words",
        "transform(words, word -> xxhash64(word)) AS hashes",
        f"inline(slice({eligible_shapes}, -1, 1))",
    )
    windows = _with_prefix_counts(with_shapes, max_width).selectExpr(
        "*", "explode(sequence(0, n_words - width)) AS start"
    )
    return materialize(with_simhash(windows, "start", "width", max_width))


def _build_document_probes(docs: DataFrame, shapes: list[tuple[int, int]]) -> DataFrame:
    """Return one probe row per window and block. Codegen streams the rows into the join without copying ``words``."""
    hashed = docs.select(document_key(), _extract_words()).selectExpr(
        "*", "transform(words, word -> xxhash64(word)) AS hashes"
    )
    max_width = max((width for width, _ in shapes), default=1)
    with_counts = _with_prefix_counts(hashed, max_width)
    with_shapes = with_counts.selectExpr(
        "*", f"inline({_window_shapes_sql(shapes)})"
    ).filter("size(hashes) >= width")
    windows = with_shapes.selectExpr(
        "*", "explode(sequence(0, size(hashes) - width, stride)) AS start"
    )
    return _explode_join_keys(with_simhash(windows, "start", "width", max_width))


def _explode_join_keys(windows: DataFrame) -> DataFrame:
    """Explode each ``simhash`` into one row per block, with a join ``key`` packing window width, block index and bits."""
    block_bits = (
        f"shiftrightunsigned(simhash, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    )
    blocks = windows.selectExpr(
        "*", f"explode({array_sql(range(_NUM_BLOCKS))}) AS block"
    )
    return blocks.selectExpr(
        "*",
        f"shiftleft(bigint(width) * {_NUM_BLOCKS} + block, {_BLOCK_BITS}) | ({block_bits}) AS key",
    )


def _window_shapes_sql(shapes: list[tuple[int, int]]) -> str:
    pairs = array_sql(f"struct({width}, {stride})" for width, stride in shapes)
    return f"CAST({pairs} AS ARRAY<STRUCT<width: INT, stride: INT>>)"

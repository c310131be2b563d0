"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Slide windows sized to the benchmark items over every document and compute the SimHash of each
   window's word bigrams. Sizes are rounded down to a few buckets and document windows are strided;
   to compensate, items are fingerprinted at every offset. Each item also gets windows sized to the
   longest run of words that an edited or reordered copy must preserve.
   Items get windows of their own size regardless of length. Long windows are fingerprinted from a
   hash-based sample of their bigrams, so they cost no more than short ones.
2. Split each fingerprint into four blocks. Two fingerprints within the Hamming radius have a block
   that differs by at most a quarter of the radius, so an equi-join against every such variant of
   the item blocks finds all pairs (multi-index hashing, Norouzi et al. 2012). The index is
   broadcast in bounded-size batches, with one pass over the documents per batch, so windows are
   never shuffled.
3. Verify every item-length span that contains a hit. The exact weighted fraction of the item's
   shingles in the best span determines whether it is a match.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    log2,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cuadre.operators.joins import skew_join, union_all
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import batch_number, with_group_row_number

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
    r"\x{20000}-\x{3FFFF}"
)
# Listing ASCII first lets most characters skip the Unicode class checks.
_WORD_PATTERN = rf"[a-z0-9[\pL\pM\pN&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\pL\pN&&[{_UNSPACED_SCRIPT_RANGES}]]\pM*"
# Supported feature counts per window. Counts above two are odd to avoid ties in SimHash bit votes.
_FEATURE_COUNTS = (1, 2, 3, 5, 7, 11, 17, 25, 37, 55)
# Maximum item length, in words, for which the largest window still roughly covers the item.
_MAX_UNSAMPLED_SIZE = 83
# Windows start at every fourth word, or at every word if a copy need only preserve a short run.
_STRIDE, _SHORT_RUN = 4, 8
_BLOCKS, _BLOCK_BITS = 4, 16
_BYTE_LSB_MASK = 0x0101010101010101


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against benchmark items.

    A span matches if it contains at least `threshold` of the total weight of the item's distinct
    shingles, each `shingle_words` long. Shingles are IDF-weighted across items, so a shared
    instruction contributes little. Spans are verified where a window's fingerprint is within
    `radius` bits of an item fingerprint. Each index batch has at most `broadcast_rows` rows.

    An item shorter than a shingle must appear in full. Any text containing the word "yes" matches
    the item "Yes.", so raise `min_words` to exclude such items.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    broadcast_rows: int = 2_000_000
    min_words: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 2 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need two words or more, and the threshold is in (0, 1]"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `(doc_id, item_id, first_word, similarity)` for each item found in a document.

    `docs` has `(doc_id, text)` and `benchmark` has `(item_id, text)`; other columns are ignored.
    Words are case-insensitive runs of letters and digits, so punctuation and whitespace are
    ignored. In scripts without spaces, each character is a word.

    Every item-length span that meets the threshold is detected, whether words were substituted,
    inserted, deleted or reordered. The output row describes the most similar span that starts with
    one of the item's shingles. Ties go to the earliest span, and `first_word` is zero-based.

    Documents and items whose text is null or has no words never match. Duplicate rows count once,
    IDs may be null, and the result is empty if either input is empty.
    """
    return _find_matches(docs, benchmark, config).select(
        "row.doc_id", "item.item_id", "first_word", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving the columns unchanged."""
    contaminated = stage(
        _find_matches(docs, benchmark, config).select("row").distinct()
    )
    keyed_docs = docs.select(_row_key("doc_id").alias("row"), struct("*").alias("doc"))
    return keyed_docs.join(contaminated, "row", "left_anti").select("doc.*")


def compute_window_fingerprints(
    texts: DataFrame, sizes: list[int], stride: int
) -> DataFrame:
    """Replace the `words` column with `(start, size, fingerprint)`, one row per window.

    Sizes are measured in word bigrams, and 0 means a single word. Even sizes above 2 are
    downsampled: each factor of two in the size drops half of the text's bigrams by hash, so the
    window still spans about `size` bigrams. Windows start at every `stride`-th remaining feature,
    and `start` is the word offset of that feature.
    """
    key_cols = [column for column in texts.columns if column != "words"]
    words, hashes, sample_level, offset = map(
        col, ("words", "hashes", "thinning", "first")
    )
    size_by_shape = {_decode_window_size(size): size for size in sizes}
    sample_levels, feature_counts = (
        sorted(set(values)) for values in zip(*size_by_shape)
    )
    features = (
        when(sample_level == 0, hashes)
        .when(sample_level < 0, transform(words, lambda word: xxhash64(word)))
        .otherwise(transform("places", lambda pos: hashes[pos]))
    )
    max_offset = F.size("features") - feature_counts[0]
    offsets = when(max_offset >= 0, sequence(lit(0), max_offset, lit(stride)))
    # The lambda also excludes this step from whole-stage code generation, which would put all the
    # sums into one method too large for the JVM to compile.
    valid_counts = F.filter(lit(feature_counts), lambda count: count <= F.size("ahead"))
    fingerprints = array(*(_simhash("ahead", count) for count in feature_counts))
    size = coalesce(
        *(
            when((sample_level == level) & (col("count") == n), size)
            for (level, n), size in size_by_shape.items()
        )
    )
    window_cols = [*key_cols, "thinning", "start"]
    return (
        texts.withColumn("hashes", _bigram_hashes())
        .withColumn("thinning", explode(lit(sample_levels)))
        .withColumn(
            "places", when(sample_level > 0, _sampled_positions(hashes, sample_level))
        )
        .select(*key_cols, "thinning", "places", features.alias("features"))
        .withColumn("first", explode(offsets))
        .withColumn("start", coalesce(get("places", offset), offset))
        .select(
            *window_cols,
            F.slice("features", offset + 1, feature_counts[-1]).alias("ahead"),
        )
        .select(
            *window_cols, valid_counts.alias("counts"), fingerprints.alias("prints")
        )
        .select(
            *window_cols, "prints", posexplode_outer("counts").alias("place", "count")
        )
        .select(
            *key_cols,
            "start",
            size.alias("size"),
            get("prints", "place").alias("fingerprint"),
        )
        .filter(col("size").isNotNull())
    )


def join_within_hamming_radius(
    windows: DataFrame, targets: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each `(size, fingerprint)` row once to every same-size `target` within the radius.

    `targets` must contain distinct `(size, target)` rows and fit in one broadcast index batch.
    """
    block_radius = config.radius // _BLOCKS
    index = (
        _with_block_keys(targets, "target")
        .withColumn("flip", explode(lit(_bit_flip_masks(config))))
        .select(col("key").bitwiseXOR(col("flip")).alias("key"), "target")
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("target"))
    first_matching_block = coalesce(
        *(
            when(bit_count(_extract_block(diff_bits, lit(n))) <= block_radius, n)
            for n in range(_BLOCKS)
        )
    )
    return (
        _with_block_keys(windows, "fingerprint")
        .join(broadcast(index), "key")
        .filter(
            (bit_count(diff_bits) <= config.radius)
            & (col("block") == first_matching_block)
        )
        .select(*windows.columns, "target")
    )


def _bit_flip_masks(config: MatchConfig) -> list[int]:
    """Return all possible XOR masks for the closest block of two fingerprints within the radius."""
    return [
        sum(1 << bit for bit in bits)
        for n_flips in range(config.radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    ]


def _decode_window_size(size: int) -> tuple[int, int]:
    """Return a window's sample level (bigram halvings, or -1 for one word) and feature count."""
    if size <= 2:
        return (0, size) if size else (-1, 1)
    sample_level = (size & -size).bit_length() - 1
    return sample_level, size >> sample_level


def _bigram_hashes() -> Column:
    n_bigrams = greatest(F.size("words") - 1, lit(0))
    left_words, right_words = (F.slice("words", start, n_bigrams) for start in (1, 2))
    return zip_with(left_words, right_words, lambda a, b: xxhash64(a, b))


def _sampled_positions(hashes: Column, sample_level: Column) -> Column:
    """Return the positions of bigrams sampled by hash at a rate of `1 / 2**sample_level`."""
    mask = call_function("shiftleft", lit(1), sample_level) - 1
    positions = transform(
        hashes, lambda bigram, pos: when(F.hash(bigram).bitwiseAND(mask) == 0, pos)
    )
    return array_compact(positions)


def _simhash(hashes_col: str, size: int) -> Column:
    """Compute the SimHash (bitwise majority) of the first `size` values in an array column.

    Each sum counts eight bit positions in parallel, one per byte. A bias is added so that a byte
    reaches 64 exactly when its count is a majority.
    """
    lsb_mask = f"{_BYTE_LSB_MASK}L"
    bias = f"{(63 - size // 2) * _BYTE_LSB_MASK}L"
    values = [f"coalesce(get({hashes_col}, {pos}), 0L)" for pos in range(size)]
    bit_exprs = []
    for shift in range(8):
        votes = " + ".join(
            f"(shiftright({value}, {shift}) & {lsb_mask})" for value in values
        )
        bit_exprs.append(
            f"shiftleft(shiftright({votes} + {bias}, 6) & {lsb_mask}, {shift})"
        )
    return expr(" | ".join(bit_exprs))


def _extract_block(fingerprint: Column, block_index: Column) -> Column:
    shifted = call_function("shiftright", fingerprint, block_index * _BLOCK_BITS)
    return shifted.bitwiseAND(2**_BLOCK_BITS - 1)


def _with_block_keys(df: DataFrame, fingerprint_col: str) -> DataFrame:
    """Explode to one row per `block`, with a join `key` packing the size, block index and bits."""
    key_prefix = shiftleft(
        (col("size") * _BLOCKS + col("block")).cast("long"), _BLOCK_BITS
    )
    return df.withColumn("block", explode(lit(list(range(_BLOCKS))))).withColumn(
        "key", key_prefix.bitwiseOR(_extract_block(col(fingerprint_col), col("block")))
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return `(row, item, first_word, similarity)`; `row` and `item` are (ID, text hash) keys."""
    items = stage(
        benchmark.select(_row_key("item_id").alias("item"), _tokenize().alias("words"))
        .filter(F.size("words") >= max(config.min_words, 1))
        .distinct()
        .withColumn("n_words", F.size("words"))
    )
    keyed_docs = docs.select(_row_key("doc_id").alias("row"), "text")
    shingle_weights = stage(_compute_shingle_weights(items, config))
    enriched_items = items.join(shingle_weights.select("item", "may_lose"), "item")
    enriched_items = enriched_items.join(
        _compute_break_costs(items, config.shingle_words), "item", "left"
    )
    alignments = stage(
        _find_candidate_alignments(keyed_docs, stage(enriched_items), config)
    )
    # Staging the few candidate keys separately often lets the semi-join avoid shuffling all docs.
    candidate_keys = stage(alignments.select(xxhash64("row").alias("tag")).distinct())
    candidate_regions = (
        keyed_docs.join(candidate_keys, xxhash64("row") == col("tag"), "left_semi")
        .select("row", _tokenize().alias("words"))
        .dropDuplicates(["row"])
        .join(alignments, "row")
        .withColumn(
            "words", F.slice("words", col("earliest") + 1, expr("n_words + leeway"))
        )
        .withColumn("found", _shingles(_shingle_length(config)))
    )
    return (
        skew_join(candidate_regions, shingle_weights, "item")
        .select("row", "item", _best_span(config).alias("best"))
        .groupBy("row", "item")
        .agg(F.max("best").alias("best"))
        .select(
            "row",
            "item",
            (-col("best.earliness")).alias("first_word"),
            "best.similarity",
        )
        .filter(col("similarity") >= config.threshold)
    )


def _best_span(config: MatchConfig) -> Column:
    """Return `(similarity, earliness)` for the best span in `found`; `earliness` is `-first_word`.

    The similarity of all of `found` is an upper bound for any span. This bound short-circuits the
    search immediately for false positives, and after the first span for most real copies.
    """

    def weighted_containment(shingles: Column) -> Column:
        def add_weight(acc: Column, group: Column) -> Column:
            return acc + group.weight * F.size(
                array_intersect(group.shingles, shingles)
            )

        return F.round(
            aggregate("by_weight", lit(0.0), add_weight) / col("total_weight"), 9
        )

    def rank_key(similarity: Column, first_word: Column) -> Column:
        return struct(similarity.alias("similarity"), (-first_word).alias("earliness"))

    def update_best(state: Column, offset: Column) -> Column:
        can_improve = (state.ceiling >= config.threshold) & (
            state.best.similarity < state.ceiling
        )
        first_shingle = get("found", offset)
        is_valid_start = exists(
            "by_weight", lambda group: array_contains(group.shingles, first_shingle)
        )
        span = F.slice(
            "found", offset + 1, col("n_words") - _shingle_length(config) + 1
        )
        best = greatest(
            state.best, rank_key(weighted_containment(span), col("earliest") + offset)
        )
        return when(
            can_improve & is_valid_start, state.withField("best", best)
        ).otherwise(state)

    no_match = rank_key(lit(0.0), lit(0))
    initial_state = struct(
        no_match.alias("best"), weighted_containment(col("found")).alias("ceiling")
    )
    return aggregate(sequence(lit(0), "leeway"), initial_state, update_best).best


def _find_candidate_alignments(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return `(row, item, n_words, earliest, leeway)` for windows within the radius of an item's.

    Parts of a copy may be reordered arbitrarily, so any span containing the window is a candidate.
    Candidate spans start at word offsets from `earliest` to `earliest + leeway`, inclusive.
    """
    item_windows = stage(_fingerprint_items(items, config))
    join_keys = ["stride", "size", "target"]
    batch_size = max(
        1, config.broadcast_rows // (_BLOCKS * len(_bit_flip_masks(config)))
    )
    targets = stage(
        with_group_row_number(
            item_windows.select(join_keys).distinct(), ["stride"], join_keys[1:]
        )
        .withColumn("piece", batch_number("position", batch_size))
        .drop("position")
    )
    batches = targets.groupBy("stride", "piece").agg(collect_set("size")).collect()
    tokenized_docs = docs.select("row", _tokenize().alias("words"))
    hits = []
    for stride, batch_id, sizes in batches or [(_STRIDE, 0, [1])]:
        batch_targets = targets.filter(
            (col("stride") == stride) & (col("piece") == batch_id)
        )
        batch_hits = join_within_hamming_radius(
            compute_window_fingerprints(tokenized_docs, sizes, stride),
            batch_targets,
            config,
        )
        hits.append(
            stage(batch_hits.drop("fingerprint")).withColumn("stride", lit(stride))
        )
    min_start = greatest(expr("start + size + 1 - n_words"), lit(0))
    return _merge_ranges(
        union_all(hits)
        .join(item_windows, join_keys)
        .select(
            "row", "item", "n_words", min_start.alias("low"), col("start").alias("high")
        )
        .distinct()
    )


def _fingerprint_items(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Fingerprint each item at every offset, returning `(item, n_words, stride, size, target)`.

    One window size roughly covers the item, and another fits in the run of words that any copy
    must preserve. `stride` is the document window stride needed to guarantee an aligned window.
    """
    n_words, intact_run, stride, sample_level = map(
        col, ("n_words", "intact", "stride", "thinning")
    )

    def max_feature_count(n_features: Column) -> Column:
        """Return the largest strided window guaranteed to fit in a run of `n_features`."""
        valid_counts = F.filter(
            lit(list(_FEATURE_COUNTS)), lambda n: n <= n_features + 1 - stride
        )
        return coalesce(array_max(valid_counts), lit(0))

    def shift_by_level(direction: str, value: Column) -> Column:
        return call_function(f"shift{direction}", value, sample_level)

    is_short = n_words <= config.shingle_words
    required_level = greatest(ceil(log2(n_words / _MAX_UNSAMPLED_SIZE)), lit(0)).cast(
        "int"
    )
    n_sampled = least(
        F.size(_sampled_positions(_bigram_hashes(), sample_level)),
        shift_by_level("right", n_words - 1),
    )
    full_window_size = when(col("count") > 2, shift_by_level("left", col("count")))
    sized_items = stage(
        items.withColumn("thinning", required_level)
        .withColumn(
            "intact", when(is_short, n_words).otherwise(_min_intact_run_length(config))
        )
        .withColumn("stride", when(intact_run > _SHORT_RUN, _STRIDE).otherwise(1))
        .withColumn("left", n_sampled)
        .withColumn("count", max_feature_count(col("left")))
        .withColumn(
            "own_sizes",
            array_compact(array(full_window_size, max_feature_count(intact_run - 1))),
        )
        .select("item", "n_words", "stride", "own_sizes", "words")
    )
    distinct_sizes = sized_items.select(explode("own_sizes")).distinct().collect()
    return (
        compute_window_fingerprints(
            sized_items, [size for (size,) in distinct_sizes] or [1], stride=1
        )
        .filter(array_contains("own_sizes", col("size")))
        .select("item", "n_words", "stride", "size", col("fingerprint").alias("target"))
        .distinct()
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping `(low, high)` ranges per row and item into `(earliest, leeway)`."""
    window_spec = Window.partitionBy("row", "item").orderBy("low", "high")
    prev_max_high = F.max("high").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    range_start = when(
        prev_max_high.isNull() | (col("low") > prev_max_high), col("low")
    )
    return (
        ranges.withColumn("opening", range_start)
        .withColumn("earliest", F.max("opening").over(window_spec))
        .groupBy("row", "item", "n_words", "earliest")
        .agg((F.max("high") - col("earliest")).alias("leeway"))
    )


def _min_intact_run_length(config: MatchConfig) -> Column:
    """Return a lower bound on the longest run of `words` in a copy missing `may_lose` shingles.

    A span has a limited budget beyond the shingles it must retain, and each break in the copy
    consumes one of the `break_costs`. This bounds the number of runs, regardless of their order,
    and the longest run contains at least the average number of retained shingles per run.
    """

    def apply_break(acc: Column, cost: Column) -> Column:
        budget = acc.room - cost
        return struct(
            budget.alias("room"), (acc.runs + (budget >= 0).cast("int")).alias("runs")
        )

    overlap = config.shingle_words - 1
    n_retained = greatest(F.size("break_costs") - col("may_lose"), lit(1))
    initial_state = struct(
        (F.size("words") - overlap - n_retained).alias("room"), lit(1).alias("runs")
    )
    return (
        ceil(
            n_retained / aggregate("break_costs", initial_state, apply_break).runs
        ).cast("int")
        + overlap
    )


def _compute_break_costs(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return `(item, break_costs)`: the fewest shingles lost to a break after each distinct one.

    A break invalidates the shingles that cross it, but two runs can share words that repeat within
    the item, so only shingle suffixes that occur once are counted. Costs are sorted ascending.
    """
    lengths = range(1, shingle_words)
    ngrams = items.select(
        "item", explode(concat(*map(_shingles, lengths))).alias("phrase")
    )
    suffixes = array(*(substring_index("shingle", " ", -length) for length in lengths))
    return (
        items.select(
            "item", explode(array_distinct(_shingles(shingle_words))).alias("shingle")
        )
        .withColumn("phrase", explode(suffixes))
        .join(ngrams.groupBy("item", "phrase").count(), ["item", "phrase"])
        .groupBy("item", "shingle")
        .agg(count_if(col("count") == 1).cast("int").alias("cost"))
        .groupBy("item")
        .agg(sort_array(collect_list("cost")).alias("break_costs"))
    )


def _compute_shingle_weights(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return `(item, by_weight, total_weight, may_lose)`, grouping distinct shingles by IDF weight.

    `may_lose` is the maximum number of shingles a copy can omit and still meet the threshold.
    """

    def drop_lightest(acc: Column, group: Column) -> Column:
        max_droppable = floor(F.round(acc.spare / group.weight, 6)).cast("int")
        n_dropped = least(max_droppable, F.size(group.shingles))
        remaining_budget = acc.spare - n_dropped * group.weight
        return struct(
            remaining_budget.alias("spare"), (acc.lost + n_dropped).alias("lost")
        )

    budget = col("total_weight") * (1 - config.threshold)
    losses = aggregate(
        "by_weight", struct(budget.alias("spare"), lit(0).alias("lost")), drop_lightest
    )
    shingle = explode(_shingles(_shingle_length(config))).alias("shingle")
    shingles = items.select("item", shingle).distinct()
    idf = log1p(items.count() / F.count("*")).alias("weight")
    return (
        skew_join(shingles, shingles.groupBy("shingle").agg(idf), "shingle")
        .groupBy("item", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("weight", "shingles"))).alias("by_weight"),
            F.sum(col("weight") * F.size("shingles")).alias("total_weight"),
        )
        .withColumn("may_lose", losses.lost)
    )


def _row_key(id_col: str) -> Column:
    return struct(id_col, xxhash64("text").alias("text_hash"))


def _tokenize() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)


def _shingle_length(config: MatchConfig) -> Column:
    """Return the shingle length, capped at `n_words` so a short item forms a single shingle."""
    return least("n_words", lit(config.shingle_words))


def _shingles(length: Column | int) -> Column:
    n_shingles = F.size("words") - length + 1
    return transform(
        when(n_shingles > 0, sequence(lit(1), n_shingles)),
        lambda start: array_join(F.slice("words", start, length), " "),
    )

"""Remove exact and near-duplicate lines, using only built-in Spark functions.

This is an exact set-similarity join (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection", 2008). With each line's words sorted rarest first, two similar lines must
share a word in their prefixes. Joining on those words generates candidate pairs. Length, positional
and bitmap filters prune most candidates, and the rest are verified against the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    first,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spendwatch.llm.frames import (
    DOC_KEY,
    Materializer,
    attach_doc_results,
    doc_key_columns,
    let,
    split_on_whitespace,
    split_words,
)
from spendwatch.operators.columns import with_column_evaluated_once
from spendwatch.session import session_settings
from spendwatch.sources.folders import materialize, scratch_tables

# Word counts are bucketed by this many hash bits, which fixes the count table at 256 kB regardless
# of corpus size. Collisions make the frequency order approximate, but the join is exact under any
# consistent order.
_BUCKET_BITS = 18

# The empty string's bucket gets this frequency level regardless of its count. This gives the empty
# string a known token, which is cheaper to remove from each line than the string itself.
_LAST_LEVEL = 127

# The token bits used as the join key. A collision only adds a candidate pair for the filters to
# prune.
_JOIN_KEY_MASK = (1 << 40) - 1

# Lines with at least this many words get a second bitmap, as 64 bits are not selective enough.
_WIDE_LINE = 88

# The postings are larger than the text, so they are shuffled in this many sequential batches.
_WAVES = 2

# Per-pass growth factor for the number of earlier lines an unmatched line is compared with.
_WIDENING = 64

# Size Spark's fast aggregation hash map to fit every bucket's count. The scratch tables are mostly
# hashes, for which Parquet dictionary encoding only adds overhead.
_SPARK_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_BUCKET_BITS + 1),
    "parquet.enable.dictionary": "false",
}

_LINE_KEY = [*DOC_KEY, "line_no"]
_SKETCH_COLUMNS = ["size", "bitmap", "half_bitmap"]


def dedup_lines(docs: DataFrame, *, threshold: float = 0.8) -> DataFrame:
    """Remove from ``text`` every line that is similar to an earlier line in the corpus.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by position. Two lines are similar if
    the Jaccard similarity of their word sets is at least ``threshold``; the earlier line counts
    even if it is itself removed. Adds ``removed_lines``, with the zero-based line numbers.

    Lines with no words are kept, a null text stays null, and a text that loses every line becomes
    empty. Documents with a null id sort last. Different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and get the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    with session_settings(spark, _SPARK_CONF), scratch_tables(spark) as save:
        duplicates = _find_duplicate_lines(
            docs, Fraction(threshold).limit_denominator(10_000), save
        )
        line_numbers = sort_array(collect_set("line_no")).alias("removed_lines")
        removals = materialize(duplicates.groupBy(*DOC_KEY).agg(line_numbers))
    removed = col("removed_lines")
    text = when(removed.isNull(), col("text")).otherwise(
        _remove_lines(col("text"), removed)
    )
    return attach_doc_results(docs, removals).withColumns(
        {"text": text, "removed_lines": coalesce(removed, array())}
    )


def drop_repeated_lines(docs: DataFrame, *, threshold: float = 0.8) -> DataFrame:
    """Apply `dedup_lines` without adding ``removed_lines``, and drop rows that it made blank."""
    wrapped = docs.select(
        struct("*").withField("text", lit("")).alias("row"), "doc_id", "text"
    )
    deduped = with_column_evaluated_once(
        dedup_lines(wrapped, threshold=threshold), "text", col("text")
    )
    filtered = deduped.where((F.size("removed_lines") == 0) | col("text").rlike(r"\S"))
    return filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), F.size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    return let(split(text, "\n"), join_remaining)


def _find_duplicate_lines(
    docs: DataFrame, threshold: Fraction, save: Materializer
) -> DataFrame:
    """Return the keys of lines that are similar to an earlier line."""
    keyed_docs = docs.select(*doc_key_columns(docs), "text")
    word_sets, exact_duplicates = _dedup_word_sets(keyed_docs, threshold, save)
    candidates = _candidate_postings(word_sets, threshold, save)
    postings = save(candidates.join(word_sets.select("set_no", "first"), "set_no"))
    words = save(_fetch_line_words(postings.select("first.*"), keyed_docs))
    return exact_duplicates.union(
        _verified(postings, words, threshold, save).select("first.*")
    )


def _dedup_word_sets(
    docs: DataFrame, threshold: Fraction, save: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct word sets with their ``first`` line's key, and the duplicates' keys."""
    lines = docs.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    with scratch_tables(docs.sparkSession) as save_temp:
        sketches = save_temp(_sketch_lines(lines, _rarity_table(docs), threshold))
        distinct = sketches.groupBy("digest", *_SKETCH_COLUMNS).agg(
            F.min(struct(*_LINE_KEY)).alias("first"),
            first("prefix").alias("prefix"),
            F.count("*").alias("lines"),
        )
        word_sets = save(distinct.withColumn("set_no", monotonically_increasing_id()))
        repeated_sets = word_sets.where(col("lines") > 1).select(
            "digest", "bitmap", "first"
        )
        matches = sketches.join(repeated_sets, ["digest", "bitmap"])
        return word_sets, save(
            matches.where(struct(*_LINE_KEY) != col("first")).select(*_LINE_KEY)
        )


def _bucket(hashed: Column) -> Column:
    return shiftrightunsigned(hashed, 64 - _BUCKET_BITS)


def _lookup_table(values: DataFrame) -> Column:
    """Pack ``value`` into an array indexed by bucket ``id``: a scalar subquery sent to all tasks."""
    buckets = values.sparkSession.range(1 << _BUCKET_BITS).join(values, "id", "left")
    return buckets.agg(
        sort_array(collect_list(struct("id", "value")))["value"]
    ).scalar()


def _rarity_table(docs: DataFrame) -> Column:
    """Build a lookup table of log word counts per bucket, stored as bytes to fit the CPU cache."""
    single_line = replace("text", lit("\n"), lit(" "))
    texts = with_column_evaluated_once(docs.select("text"), "text", single_line)
    words = texts.select(explode(split_on_whitespace(col("text"))).alias("word"))
    level = floor(2 * log2(F.count("*"))).cast("byte").alias("value")
    levels = words.groupBy(_bucket(xxhash64("word")).alias("id")).agg(level)
    empty_word_bucket = _bucket(xxhash64(lit("")))
    sentinel = docs.sparkSession.range(0, 1, 1, 1).select(
        empty_word_bucket, lit(_LAST_LEVEL).cast("byte")
    )
    return _lookup_table(levels.where(col("id") != empty_word_bucket).union(sentinel))


def _bloom_prefilter(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``probe_df`` before it is shuffled to join ``build_df``, keeping every match.

    The Bloom filter has a fixed size, so more keys in ``build_df`` mean more false positives.
    """
    hashed = xxhash64(key)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
    )
    bloom_filter = _lookup_table(
        build_df.groupBy(_bucket(hashed).alias("id")).agg(bit_or(bit).alias("value"))
    )
    return probe_df.where(bloom_filter[_bucket(hashed)].bitwiseAND(bit) != 0)


def _encode_token(level: Column, hashed: Column) -> Column:
    """Encode a word as a token: its frequency level in the top byte and its hash in the rest."""
    return shiftleft(level.cast("long"), 56).bitwiseOR(shiftrightunsigned(hashed, 8))


def _sketch_lines(lines: DataFrame, rarity: Column, threshold: Fraction) -> DataFrame:
    """Compute the digest, size, bitmaps and prefix (rarest words) of each non-blank line."""

    def to_token(hashed: Column) -> Column:
        return _encode_token(
            coalesce(col("rarity")[_bucket(hashed)], lit(0).cast("byte")), hashed
        )

    def build_parity_bitmap(bit_func: Callable[[Column], Column]) -> Column:
        def flip_bit(acc: Column, token: Column) -> Column:
            shift = token.bitwiseAND(63).cast("int")
            return acc.bitwiseXOR(call_function("shiftleft", bit_func(token), shift))

        return aggregate("tokens", lit(0).cast("long"), flip_bit)

    hashes = transform(split_on_whitespace(col("line")), lambda word: xxhash64(word))
    empty_token = _encode_token(lit(_LAST_LEVEL), xxhash64(lit("")))
    sorted_tokens = sort_array(
        array_remove(array_distinct(transform(hashes, to_token)), empty_token)
    )
    tokenized = lines.withColumn("rarity", rarity).select(
        *_LINE_KEY, sorted_tokens.alias("tokens")
    )
    tokens = col("tokens")
    size = F.size("tokens").cast("long")
    bitmap = build_parity_bitmap(lambda _: lit(1).cast("long"))
    half_bitmap = build_parity_bitmap(lambda token: shiftright(token, 6).bitwiseAND(1))
    max_unmatched = floor(
        size * (1 - threshold).numerator / (1 - threshold).denominator
    )
    return (
        with_column_evaluated_once(tokenized, "tokens", tokens)
        .where(size > 0)
        .select(
            *_LINE_KEY,
            xxhash64(tokens).alias("digest"),
            size.alias("size"),
            bitmap.alias("bitmap"),
            when(size >= _WIDE_LINE, half_bitmap).alias("half_bitmap"),
            F.slice(tokens, 1, max_unmatched.cast("int") + 1).alias("prefix"),
        )
    )


def _may_match(threshold: Fraction) -> Column:
    """Check whether postings ``x`` and ``y`` can be the first common token of two similar lines.

    The bitmaps count words by hash, modulo 2, so their Hamming distance is a lower bound on the
    number of words in which the lines differ (Sandes, Teodoro and Melo, "Bitmap Filter", 2017).
    """

    def column_pair(name: str) -> tuple[Column, Column]:
        return col(f"x.{name}"), col(f"y.{name}")

    def meets_threshold(overlap: Column) -> Column:
        union_size = col("x.size") + col("y.size") - overlap
        return overlap * threshold.denominator >= union_size * threshold.numerator

    full_xor, half_xor = (
        x.bitwiseXOR(y) for x, y in map(column_pair, ("bitmap", "half_bitmap"))
    )
    wide_distance = bit_count(half_xor) + bit_count(full_xor.bitwiseXOR(half_xor))
    distance = coalesce(wide_distance, bit_count(full_xor))
    length_filter = meets_threshold(least(*column_pair("size")))
    position_filter = meets_threshold(least(*column_pair("remaining")))
    bitmap_filter = meets_threshold(
        shiftright(col("x.size") + col("y.size") - distance, 1)
    )
    return (
        (col("x.token") == col("y.token"))
        & bitmap_filter
        & length_filter
        & position_filter
    )


def _candidate_postings(
    word_sets: DataFrame, threshold: Fraction, save: Materializer
) -> DataFrame:
    """Return the prefix postings on which a line passes all filters against some other line.

    Semi-joins stop at the first match, so a large cluster of near-duplicates is never expanded into
    pairs. A length band is added to each token so that lines of very different lengths never join:
    the longer line of a pair uses its own band, and the shorter one uses every band that a match
    could fall in.
    """

    def length_band(size: Column) -> Column:
        return floor(log(size) / (2 * math.log(max(1 / threshold, 1.25))))

    size = col("size")
    remaining = col("remaining")
    join_key = col("token").bitwiseAND(_JOIN_KEY_MASK)
    size_factor = 1 + 1 / threshold
    max_size = floor(remaining * size_factor.numerator / size_factor.denominator) - size

    def key_as_longer(postings: DataFrame) -> DataFrame:
        return postings.withColumn("token", join_key + col("band")).drop("band")

    def key_as_shorter(postings: DataFrame) -> DataFrame:
        bands = sequence(join_key + col("band"), join_key + length_band(max_size))
        return (
            postings.where(max_size >= size)
            .withColumn("token", explode(bands))
            .drop("band")
        )

    all_postings = (
        word_sets.withColumn("band", length_band(size))
        .select(
            "set_no",
            *_SKETCH_COLUMNS,
            "band",
            posexplode("prefix").alias("position", "token"),
        )
        .withColumn("remaining", size - col("position"))
        .drop("position")
    )
    condition = (
        _may_match(threshold)
        & (col("x.size") >= col("y.size"))
        & (col("x.set_no") != col("y.set_no"))
    )
    batches = (all_postings.where(join_key % _WAVES == i) for i in range(_WAVES))
    matches = (
        key_as_longer(df)
        .alias("x")
        .join(key_as_shorter(df).alias("y"), condition, "left_semi")
        for df in batches
    )
    longer_df = reduce(DataFrame.union, map(save, matches))
    shorter_df = _bloom_prefilter(key_as_shorter(all_postings), longer_df, "token")
    return longer_df.union(
        shorter_df.alias("y").join(longer_df.alias("x"), condition, "left_semi")
    ).distinct()


def _fetch_line_words(line_keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the distinct ``words`` of each line in ``line_keys``, with their count as ``size``.

    Words are joined by spaces, as one string is far cheaper to store and shuffle than an array.
    """
    lines_by_doc = line_keys.groupBy(*DOC_KEY).agg(
        collect_set("line_no").alias("numbers")
    )
    texts = _bloom_prefilter(docs, line_keys, "version").join(lines_by_doc, DOC_KEY)
    texts = with_column_evaluated_once(texts, "lines", split("text", "\n"))
    selected_lines = transform(
        "numbers", lambda n: struct(n.alias("line_no"), col("lines")[n].alias("line"))
    )
    lines = texts.select(*DOC_KEY, inline(selected_lines))
    return lines.withColumn("words", array_distinct(split_words(col("line")))).select(
        struct(*_LINE_KEY).alias("first"),
        concat_ws(" ", "words").alias("words"),
        F.size("words").cast("long").alias("size"),
    )


def _verified(
    postings: DataFrame, words: DataFrame, threshold: Fraction, save: Materializer
) -> DataFrame:
    """Return the keys, as ``first``, of lines verified to be similar to an earlier line.

    One match is enough, so each line is first compared only with the earliest line for each of its
    tokens, which resolves most near-duplicates. Unmatched lines are compared with more candidates
    in each pass, and with all of them in the last.
    """
    max_postings = postings.groupBy("token").count().agg(F.max("count")).first()[0] or 0
    slot_counts = [
        _WIDENING**power
        for power in range(int(math.log(max(max_postings, 1), _WIDENING)))
    ]
    candidates_by_pass = [
        _earliest_per_slot(postings, count) for count in slot_counts
    ] + [postings]
    candidate_words = words.toDF("rival", "rival_words", "rival_size")
    matched = postings.select("first").limit(0)
    for candidates in candidates_by_pass:
        unmatched = postings.join(matched, "first", "left_anti")
        joined = unmatched.alias("x").join(
            candidates.alias("y"),
            _may_match(threshold) & (col("y.first") < col("x.first")),
        )
        pairs = joined.select("x.first", col("y.first").alias("rival")).distinct()
        pairs = pairs.join(candidate_words, "rival").join(words, "first")
        word_arrays = (split(name, " ") for name in ("words", "rival_words"))
        overlap = F.size(array_intersect(*word_arrays)).cast("long")
        total_size = col("size") + col("rival_size")
        min_ratio = threshold / (1 + threshold)
        similar = pairs.where(
            overlap * min_ratio.denominator >= total_size * min_ratio.numerator
        )
        matched = matched.union(save(similar.select("first").distinct()))
    return matched


def _earliest_per_slot(postings: DataFrame, n_slots: int) -> DataFrame:
    """Hash each token's postings into ``n_slots`` slots and keep the earliest in each."""
    entry = struct("first", "remaining", *_SKETCH_COLUMNS)
    grouped = postings.groupBy("token", pmod(F.hash("set_no"), lit(n_slots)))
    return grouped.agg(F.min(entry).alias("entry")).select("token", "entry.*")

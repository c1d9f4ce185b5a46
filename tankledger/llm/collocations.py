"""Mine collocations for each language in a corpus.

Counting every phrase would shuffle several times the size of the corpus, almost all of it for phrases that occur only
once, so the job runs in two phases.

*Candidate generation* proceeds by length, as in Apriori (Agrawal and Srikant, 1994): a phrase can only be frequent if
its prefix and suffix, each one word shorter, are both frequent. Phrases that pass are counted by short hash. Colliding
phrases share a count, so this phase can produce false positives but never false negatives.

*Counting* is exact. The candidates are broadcast as double-array tries of bounded size. A trie is traversed word by
word from all positions of a batch at once, and the accepting states reached are counted. A task sees most candidates,
so it emits its counts as slices of one compressed dense vector, and the vectors are summed slice by slice.
"""

import itertools
import math
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log2,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tankledger.llm import arrays
from tankledger.llm.double_array import ROOT, DoubleArray
from tankledger.llm.frames import Batches, map_batches, sanitize_text
from tankledger.operators.joins import skew_join, union_all
from tankledger.sources.scratch import materialize_to_parquet

UNKNOWN_LANGUAGE = "und"

_PIECE_ENDS = arrays.byte_lookup_table(b".,;:!?\n\v\f\r")
_IN_WORD = ~(_PIECE_ENDS | arrays.byte_lookup_table(b" \t"))
# A phrase has two hashes. Its 64-bit *link* is the tag of its prefix (all but the last word) followed by the last
# word's CRC-32. Its 32-bit *tag* is its link modulo this prime. The empty phrase's tag is the language's CRC-32.
_PRIME = 2_654_435_761
# Cap the broadcast tag bitmap at 32 MB. Additional tags only increase the false positive rate.
_MOST_BITS = 1 << 28
# Approximate number of words a task pre-aggregates before flushing its counts.
_WORDS_AT_ONCE = 4 << 20
# Each flush emits at most this many rows of packed columns, one per shard, regardless of corpus size.
_SHARDS = 4096
# Maximum number of slices a trie's count vector is split into for aggregation.
_SLICES = 256
# Number of hash buckets per language in the first stage of top-k phrase selection.
_SHARES = 256


class _Tokens(NamedTuple):
    """A tokenized batch with each word's language. `follows` is true where the next word is in the same segment."""

    vocabulary: pa.Array
    word: np.ndarray
    languages: pa.Array
    language: np.ndarray
    follows: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> "_Tokens":
        data, offsets = arrays.unpack_strings(pc.ascii_lower(batch["text"]))
        words = arrays.split_words(data, offsets, _IN_WORD[data])
        languages = batch["lang"].dictionary_encode()
        is_boundary = np.zeros(len(words.ids) + 1, bool)
        is_boundary[words.bounds] = is_boundary[
            np.searchsorted(words.starts, np.flatnonzero(_PIECE_ENDS[data]))
        ] = True
        language_ids = languages.indices.to_numpy()[arrays.owners(words.bounds)]
        return cls(
            words.vocabulary,
            words.ids,
            languages.dictionary,
            language_ids,
            ~is_boundary[1:],
        )

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per length, the link hash of the phrase starting at each word and whether it fits in its segment."""
        word_hashes = _checksums(self.vocabulary)[self.word]
        tags = _checksums(self.languages)[self.language]
        in_segment = np.ones(len(word_hashes), bool)
        for offset in itertools.count():
            links = tags << 32 | np.roll(word_hashes, -offset)
            yield links, in_segment
            tags = links % _PRIME
            in_segment = in_segment & np.roll(self.follows, -offset)


def _checksums(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.int64,
        len(words),
    )


def _broadcast_tag_bitmap(phrases: DataFrame) -> Broadcast:
    """Broadcast the phrases' tags as a bitmap for `_bitmap_contains`."""
    num_bits = min(1 << (64 * phrases.count() + 64).bit_length(), _MOST_BITS)
    bitmap_df = phrases.groupBy(expr(f"tag % {num_bits} DIV 64")).agg(
        expr("bit_or(shiftleft(1L, int(tag % 64)))")
    )
    slots, bits = (column.to_numpy() for column in bitmap_df.toArrow().columns)
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[slots] = bits
    return phrases.sparkSession.sparkContext.broadcast(bitmap)


def _bitmap_contains(bitmap: np.ndarray, links: np.ndarray) -> np.ndarray:
    tags = links % _PRIME
    return bitmap[tags >> 6 & len(bitmap) - 1] >> (tags & 63) & 1 == 1


def _extract_in_chunks(
    batches: Batches, extract: Callable[[_Tokens], object]
) -> Iterator[list]:
    """Apply `extract` to each tokenized batch, yielding the buffered results about every `_WORDS_AT_ONCE` words."""
    buffer, num_words = [], 0
    for tokens in map(_Tokens.read, batches):
        buffer.append(extract(tokens))
        if (num_words := num_words + len(tokens.word)) >= _WORDS_AT_ONCE:
            yield buffer
            buffer, num_words = [], 0
    if buffer:
        yield buffer


def _count_words(batches: Batches) -> Batches:
    def count_batch(tokens: _Tokens) -> pa.Table:
        keys, counts = np.unique(
            tokens.language.astype(np.int64) << 32 | tokens.word, return_counts=True
        )
        decoded = [
            tokens.languages.take(keys >> 32),
            tokens.vocabulary.take(keys & 0xFFFFFFFF),
        ]
        return pa.table([*decoded, counts], ["lang", "phrase", "f"])

    for partial_counts in _extract_in_chunks(batches, count_batch):
        totals = (
            pa.concat_tables(partial_counts)
            .group_by(["lang", "phrase"], use_threads=False)
            .aggregate([("f", "sum")])
        )
        yield from totals.rename_columns({"f_sum": "f"}).to_batches()


def _count_candidate_ngrams(
    length: int, shorter: Broadcast, batches: Batches
) -> Batches:
    """Count the phrases of `length` words whose prefix and suffix are both in the `shorter` phrase bitmap."""

    def extract_candidates(tokens: _Tokens) -> np.ndarray:
        (subphrase_links, _), (links, in_segment) = itertools.islice(
            tokens.links(), length - 2, length
        )
        is_frequent = _bitmap_contains(shorter.value, subphrase_links)
        return links[in_segment & is_frequent & np.roll(is_frequent, -1)]

    for links in _extract_in_chunks(batches, extract_candidates):
        distinct, counts = np.unique(np.concatenate(links), return_counts=True)
        yield from pack_counts_by_shard(distinct, counts).to_batches(max_chunksize=256)


def pack_counts_by_shard(links: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Pack `links` and their `counts` into one row per `shard`. The shard depends on every word of the phrase."""
    shards = ((links ^ links >> 32) % _SHARDS).astype(np.int16)
    sort_order = np.argsort(shards, kind="stable")
    shards, links, counts = shards[sort_order], links[sort_order], counts[sort_order]
    bounds = arrays.run_bounds(shards)
    return pa.table(
        dict(
            shard=shards[bounds[:-1]],
            links=arrays.pack_strings(links.view(np.uint8), 8 * bounds, pa.binary()),
            counts=arrays.compress_int_lists(
                counts[cell] for cell in map(slice, bounds, bounds[1:])
            ),
        )
    )


def sum_tallies(
    min_count: int, batches: Batches, most_held: int = _WORDS_AT_ONCE
) -> Batches:
    """Sum packed counts by link and drop totals below `min_count`. Each shard's input rows must be contiguous.

    A shard with more than `most_held` entries is emitted as partial sums instead, which cannot be filtered yet.
    """

    def unpack_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(
            batch["shard"].to_pylist(),
            batch["links"].to_pylist(),
            arrays.decompress_int_lists(batch["counts"]),
        )

    def sum_by_link(buffer: list[tuple], threshold: int) -> pa.RecordBatch:
        links, counts = map(np.concatenate, zip(*buffer))
        distinct, inverse = np.unique(links, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        return pa.record_batch(
            [distinct[totals >= threshold], totals[totals >= threshold]], ["link", "f"]
        )

    for _, rows in itertools.groupby(
        itertools.chain.from_iterable(map(unpack_rows, batches)), lambda row: row[0]
    ):
        buffer, size, threshold = [], 0, min_count
        for _, links, counts in rows:
            if size >= most_held:
                yield sum_by_link(buffer, 1)
                buffer, size, threshold = [], 0, 1
            buffer.append((np.frombuffer(links, np.int64), counts.view(np.int64)))
            size += len(counts)
        yield sum_by_link(buffer, threshold)


def _find_candidate_phrases(
    texts: DataFrame, words: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Return `lang`, `phrase`, `tag` and `tally` for all frequent multi-word phrases, plus a few false positives."""
    tag_expr = f"pmod(shiftleft(crc32(lang), 32) | crc32(phrase), {_PRIME}) AS tag"
    last_words = words.selectExpr("lang", "phrase AS word", "crc32(phrase) AS ending")
    word_count = words.count()
    levels = [words.selectExpr("lang", "phrase", tag_expr)]
    for length in range(2, max_words + 1):
        count_ngrams = partial(
            _count_candidate_ngrams, length, _broadcast_tag_bitmap(levels[-1])
        )
        packed = map_batches(
            texts, count_ngrams, "shard smallint, links binary, counts binary"
        ).repartition("shard")
        sums = map_batches(
            packed.sortWithinPartitions("shard"),
            partial(sum_tallies, min_count),
            "link long, f long",
        )
        links = sums.groupBy("link").agg(F.sum("f").alias("tally"))
        links = materialize_to_parquet(links.filter(col("tally") >= min_count))
        links = links.selectExpr(
            "*", "shiftrightunsigned(link, 32) AS tag", "link & 4294967295 AS ending"
        )
        with_prefix = skew_join(
            links,
            levels[-1].drop("tally"),
            ["tag"],
            ["link"],
            side_rows=levels[-1].count(),
        )
        decoded = skew_join(
            with_prefix, last_words, ["lang", "ending"], ["link"], side_rows=word_count
        )
        next_level_exprs = [
            "concat(phrase, ' ', word) AS phrase",
            f"pmod(link, {_PRIME}) AS tag",
        ]
        levels.append(
            materialize_to_parquet(
                decoded.selectExpr("lang", *next_level_exprs, "tally")
            )
        )
    return union_all(levels[1:])


def _count_trie_matches(shared: Broadcast, batches: Batches) -> Batches:
    """Count the task's matches for each accepting state of the broadcast trie, whose paths start with the language."""
    trie = DoubleArray(*shared.value)
    counts = np.zeros(trie.accepts.max() + 2, np.int64)
    for tokens in map(_Tokens.read, batches):
        symbols = trie.spell(pa.concat_arrays([tokens.vocabulary, tokens.languages]))
        known_languages, states = trie.advance(
            np.full(len(tokens.languages), ROOT), symbols[len(tokens.vocabulary) :]
        )
        initial_states = np.full(len(tokens.languages), -1, np.int32)
        initial_states[known_languages] = states
        positions = np.flatnonzero(initial_states[tokens.language] >= 0)
        states = initial_states[tokens.language[positions]]
        while len(positions):
            active, states = trie.advance(states, symbols[tokens.word[positions]])
            counts += np.bincount(trie.accepts[states] + 1, minlength=len(counts))
            has_next = tokens.follows[positions[active]]
            positions = positions[active][has_next] + 1
            states = states[has_next]
    counts, width = counts[1:], math.ceil(len(counts) / _SLICES)
    starts = np.unique(np.flatnonzero(counts) // width) * width
    slices = arrays.compress_int_lists(
        counts[start : start + width] for start in starts
    )
    yield pa.record_batch([starts, slices], ["first", "counts"])


def _sum_slices(batches: Batches) -> Batches:
    """Sum count slices by start index. Memory use is bounded by one count vector, regardless of input size."""
    totals = {}
    for batch in batches:
        for start, counts in zip(
            batch["first"].to_pylist(), arrays.decompress_int_lists(batch["counts"])
        ):
            totals[start] = totals.get(start, 0) + counts.view(np.int64)
    for start, counts in totals.items():
        yield pa.record_batch([start + np.arange(len(counts)), counts], ["number", "f"])


def _count_by_trie(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return exact counts for candidates that fit in one broadcast trie. Their `number` must be a zero-based index."""
    collected = candidates.selectExpr(
        "number", "concat(array(lang), split(phrase, ' ')) AS path"
    ).toArrow()
    paths = collected.sort_by("number")["path"].combine_chunks()
    trie = texts.sparkSession.sparkContext.broadcast(tuple(DoubleArray.of(paths)))
    slices = map_batches(
        texts, partial(_count_trie_matches, trie), "first bigint, counts binary"
    )
    totals = map_batches(
        slices.repartition("first"), _sum_slices, "number bigint, f bigint"
    )
    phrase_counts = materialize_to_parquet(
        totals.join(candidates, "number").select("lang", "phrase", "f")
    )
    trie.unpersist()
    return phrase_counts


def _extract_phrase_occurrences(
    max_words: int, wanted: Broadcast, batches: Batches
) -> Batches:
    for tokens in map(_Tokens.read, batches):
        for length, (links, in_segment) in enumerate(
            itertools.islice(tokens.links(), 1, max_words), 2
        ):
            starts = np.flatnonzero(in_segment & _bitmap_contains(wanted.value, links))
            words = [
                tokens.vocabulary.take(tokens.word[starts + offset])
                for offset in range(length)
            ]
            decoded = [
                tokens.languages.take(tokens.language[starts]),
                pc.binary_join_element_wise(*words, " "),
            ]
            yield pa.record_batch(decoded, ["lang", "phrase"])


def _count_by_shuffle(
    texts: DataFrame, candidates: DataFrame, max_words: int
) -> DataFrame:
    """Return exact counts for any number of candidates, at the cost of building a string for each occurrence."""
    occurrences = map_batches(
        texts,
        partial(
            _extract_phrase_occurrences, max_words, _broadcast_tag_bitmap(candidates)
        ),
        "lang string, phrase string",
    )
    return (
        occurrences.groupBy("lang", "phrase")
        .agg(count("*").alias("f"))
        .join(candidates, ["lang", "phrase"], "left_semi")
    )


def frequent_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    trie_phrases: int = 500_000,
    max_tries: int = 4,
) -> DataFrame:
    """Return `lang`, `phrase` and count `f` for phrases of up to `max_words` words seen at least `min_count` times.

    The empty phrase holds the language's total word count. ASCII letters are lowercased, and words are split on spaces
    and tabs. Phrases never span a segment boundary: a line break or one of `.,;:!?`. Occurrences may overlap.

    Each trie holds about `trie_phrases` candidates and takes one pass over the texts. If the candidates do not fit in
    `max_tries` tries, the most frequent go in the tries and the rest are counted with a shuffle in one extra pass.
    The result is the same either way.

    Null texts are treated as empty and null languages as `und`. Texts are never truncated, and duplicate rows are each
    counted. IDs and other columns are ignored.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A phrase has at least two words and occurs at least once.")
    language = when(col("lang").isNull(), UNKNOWN_LANGUAGE).otherwise(
        sanitize_text("lang")
    )
    texts = docs.select(language.alias("lang"), sanitize_text().alias("text"))
    partial_counts = map_batches(
        texts, _count_words, "lang string, phrase string, f bigint"
    )
    vocabulary = materialize_to_parquet(
        partial_counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    )
    frequent_words = vocabulary.filter(col("f") >= min_count)
    candidates = _find_candidate_phrases(texts, frequent_words, max_words, min_count)

    # Log-scale histogram with four buckets per doubling of the count, so there are at most 256 buckets.
    bucket = floor(4 * log2("tally"))
    histogram = sorted(candidates.groupBy(bucket).count().collect())
    num_trie_candidates = 0
    cutoff_bucket = -1
    while (
        histogram and num_trie_candidates + histogram[-1][1] <= max_tries * trie_phrases
    ):
        num_trie_candidates += histogram.pop()[1]
    count_dfs = []
    if histogram:
        cutoff_bucket = histogram[-1][0]
        count_dfs.append(
            materialize_to_parquet(
                _count_by_shuffle(
                    texts, candidates.filter(bucket <= cutoff_bucket), max_words
                )
            )
        )
    if num_shards := math.ceil(num_trie_candidates / trie_phrases):
        sharded = candidates.filter(bucket > cutoff_bucket).withColumn(
            "shard", expr(f"pmod(xxhash64(lang, phrase), {num_shards})")
        )
        phrase_index = (
            row_number().over(Window.partitionBy("shard").orderBy("lang", "phrase")) - 1
        )
        sharded = materialize_to_parquet(sharded.withColumn("number", phrase_index))
        count_dfs += [
            _count_by_trie(texts, sharded.filter(col("shard") == shard))
            for shard in range(num_shards)
        ]
    totals = vocabulary.groupBy("lang", lit("").alias("phrase")).agg(
        F.sum("f").alias("f")
    )
    return union_all([totals, frequent_words, *count_dfs]).filter(col("f") >= min_count)


def rank_collocations(
    counts: DataFrame, top: int = 2000, absorbed_percent: int = 80
) -> DataFrame:
    """Rank the output of `frequent_phrases` and return the `top` phrases per language.

    The output columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`. `a` is the phrase's count, `l` and
    `r` are the counts of its left and right parts, and `n` is the language's total word count. The score is the
    minimum Dice coefficient over all split points (the earliest on a tie), in millionths and rounded down.

    A phrase is dropped if a longer phrase containing it accounts for at least `absorbed_percent` percent of its
    occurrences. Score ties are broken by higher count, then by byte order. A language with no phrases has no rows.
    """
    keys = ["lang", "phrase"]
    num_counts = counts.count()
    phrases = counts.filter("contains(phrase, ' ')").selectExpr(
        *keys, "f AS a", "split(phrase, ' ') AS words"
    )

    def with_count(splits: DataFrame, part_col: str, count_col: str) -> DataFrame:
        lookup = counts.selectExpr("lang", f"phrase AS {part_col}", f"f AS {count_col}")
        # The splits are scanned again to detect hot keys. With its text, a lookup row is as large as two narrow rows.
        return skew_join(
            materialize_to_parquet(splits),
            lookup,
            ["lang", part_col],
            ["phrase"],
            side_rows=2 * num_counts,
        ).drop(part_col)

    superphrase_counts = (
        phrases.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS start")
        .selectExpr("*", "explode(sequence(2, size(words) - start + 1)) AS length")
        .filter("length < size(words)")
        .groupBy("lang", expr("array_join(slice(words, start, length), ' ') AS phrase"))
        .agg(F.max("a").alias("held"))
    )
    to_decimal = "CAST({} AS decimal(20, 0))".format
    splits = (
        phrases.join(superphrase_counts, keys, "left")
        .filter(
            f"held IS NULL OR {to_decimal('held')} * 100 < {to_decimal('a')} * {absorbed_percent}"
        )
        .selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
        .selectExpr(*keys, "a", "cut", "substring_index(phrase, ' ', cut) AS head")
        .withColumn("tail", expr("substring(phrase, length(head) + 2)"))
    )
    splits = with_count(with_count(splits, "head", "l"), "tail", "r")
    min_dice_expr = f"min(struct(({to_decimal('a')} * 2000000) DIV ({to_decimal('l')} + r) AS score, cut, l, r)) AS weakest"
    scored = (
        splits.groupBy(*keys, "a")
        .agg(expr(min_dice_expr))
        .select(*keys, "a", "weakest.*")
    )
    for salt_cols in ([pmod(xxhash64("phrase"), lit(_SHARES))], []):
        rank_window = Window.partitionBy("lang", *salt_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        scored = scored.withColumn(
            "rank", row_number().over(rank_window).cast("bigint")
        ).filter(col("rank") <= top)
    totals = counts.filter("phrase = ''").selectExpr("lang", "f AS n")
    return scored.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )

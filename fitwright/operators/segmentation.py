"""Word segmentation and named entity tagging for text without spaces.

Implements Zhang and Liu, "Model of Chinese Words Rough Segmentation Based on N-Shortest-Paths
Method" (2002). Each sentence is exploded into candidate substrings (``piece``) and joined to the
dictionary. Its matches form a word lattice, whose lowest-cost paths are the segmentations.
Runtime is linear in the text length, and no group is larger than a sentence.

Sentences have a unique ``sentence_id`` and a ``text``. Offsets are in Unicode code points.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.operators.batches import map_runs
from fitwright.operators.lookup import (
    broadcast_bucket_count,
    build_bloom_filter,
    lookup_join,
    select_most_frequent,
    size_in_bytes,
)
from fitwright.session import fits_broadcast, task_count
from fitwright.storage import materialize

# Costs are fixed-point integers (millionths), so sums and tie comparisons are exact.
MICROS = 1_000_000

# Sample size for choosing which entries to broadcast. Affects performance only, not results.
_SAMPLE_CHARACTERS = 2_000_000
_PREFIX_BUCKET_BYTES = 128

_PATH_SCHEMA = "rank int, starts array<int>, words array<string>, kinds array<string>, cost_micros bigint"


@dataclass(frozen=True)
class Dictionary:
    """Segmentation dictionary. Each ``piece`` is a word with a ``cost`` or an entity with a ``kind``.

    A word costs ``ln(total / freq)``. At positions where no word matches, a single character is
    consumed at ``unknown_cost``, which is ``ln(total) + 1``.
    """

    entries: DataFrame
    unknown_cost: int
    n_bytes: int

    @classmethod
    def build(cls, lexicon: DataFrame, gazetteer: DataFrame | None = None) -> Self:
        """Build from a lexicon (unique ``word``, ``freq``) and a gazetteer (``name``, ``kind``)."""
        entries = lexicon.filter("freq > 0").selectExpr(
            "word piece", "freq", "string(null) kind"
        )
        if gazetteer is not None:
            entities = deduplicate_gazetteer(gazetteer).selectExpr(
                "name piece", "null freq", "kind"
            )
            entries = entries.union(entities)
        entries = entries.filter("piece != ''")
        total_freq, n_bytes = entries.agg(
            total_frequency(), size_in_bytes(entries)
        ).first()
        return cls(
            entries=entries.select(
                "piece", to_cost(total_freq / entries.freq).alias("cost"), "kind"
            ),
            unknown_cost=round((math.log(total_freq) + 1) * MICROS),
            n_bytes=n_bytes,
        )


def map_dictionary_matches(
    sentences: DataFrame,
    entries: DataFrame,
    n_bytes: int,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each sentence's dictionary matches and single characters.

    Each input tuple holds the sentence id, the start offset and the columns of ``entries``.
    ``n_bytes`` is the size of ``entries``. The two-character prefix at each position determines
    which lengths can match, so only those substrings are generated and looked up.

    If the dictionary exceeds the broadcast limit, single characters and the most frequently
    matched entries are still broadcast. Only the remaining matches are shuffled, and each text
    is shuffled once.
    """
    texts = sentences.filter("text != ''").select("sentence_id", "text")
    if fits_broadcast(sentences.sparkSession, n_bytes):
        candidates = _explode_candidates(
            _join_candidate_lengths(
                _explode_positions(texts), _lengths_by_prefix(entries)
            )
        )
        matched = _broadcast_join_entries(candidates, entries).filter(
            "listed or length = 1"
        )
    else:
        matched = _match_large_dictionary(materialize(texts), entries, n_bytes)
    matched = matched.select("sentence_id", "start", *entries.columns)
    key_schema = sentences.select("sentence_id").schema.toDDL()
    return map_runs(matched, func, f"{key_schema}, {schema}")


def total_frequency() -> Column:
    """Return an overflow-safe aggregate that sums ``freq``, with a minimum of 1."""
    return F.greatest(
        F.sum(F.col("freq").cast("decimal(38, 0)")).cast("double"), F.lit(1.0)
    )


def to_cost(inverse_probability: Column) -> Column:
    """Return the natural log of an inverse probability, rounded to integer millionths."""
    return F.floor(F.log(inverse_probability) * MICROS + 0.5)


def deduplicate_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Deduplicate by ``name``, keeping the minimum ``kind``."""
    return gazetteer.groupBy("name").agg(F.min("kind").alias("kind"))


def segment(
    sentences: DataFrame, dictionary: Dictionary, n_paths: int = 1
) -> DataFrame:
    """Return the ``n_paths`` lowest-cost segmentations of each non-empty sentence.

    ``rank`` starts at 1. Ties on ``cost_micros`` go to the path with the shorter word at the first
    difference. Consecutive words that form a gazetteer entity are then merged, using
    leftmost-longest matching. ``words``, ``starts`` and ``kinds`` are parallel arrays; the kind
    is null for words that are not entities.
    """
    if n_paths < 1:
        raise ValueError(f"At least one path is needed, not {n_paths}.")
    find_paths = partial(_find_shortest_paths, dictionary.unknown_cost, n_paths)
    return map_dictionary_matches(
        sentences, dictionary.entries, dictionary.n_bytes, find_paths, _PATH_SCHEMA
    )


def _match_large_dictionary(
    texts: DataFrame, entries: DataFrame, n_bytes: int
) -> DataFrame:
    """Match rare entries with a shuffle join, then frequent entries with a broadcast join."""
    multi_char_entries = entries.filter("length(piece) > 1")
    prefix_index = materialize(_lengths_by_prefix(multi_char_entries))
    apply_bloom_filter = build_bloom_filter(multi_char_entries, "piece")

    def generate_candidates(df: DataFrame) -> DataFrame:
        candidates = _explode_candidates(
            _join_candidate_lengths(_explode_positions(df), prefix_index)
        ).filter("length > 1")
        return apply_bloom_filter(candidates.select("sentence_id", "start", "piece"))

    def repartition_by_sentence(df: DataFrame) -> DataFrame:
        # Wrap the id in a struct to make the join key null-safe.
        keyed = df.withColumn("key", F.struct("sentence_id")).drop("sentence_id")
        return keyed.repartition(task_count(texts.sparkSession), "key")

    n_characters = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    sample = texts.sample(min(1.0, _SAMPLE_CHARACTERS / n_characters), seed=0)
    frequent_entries = select_most_frequent(
        multi_char_entries, generate_candidates(sample), "piece"
    )
    rare_matches = generate_candidates(texts).join(
        F.broadcast(frequent_entries.select("piece")), "piece", "anti"
    )
    rare_matches = repartition_by_sentence(
        lookup_join(rare_matches, multi_char_entries, ["piece"], "inner", n_bytes)
    )
    matches_by_sentence = rare_matches.groupBy("key").agg(
        F.collect_list(F.struct("start", *entries.columns))
    )
    joined = repartition_by_sentence(texts).join(
        matches_by_sentence.toDF("key", "fetched").hint("merge"), "key", "left"
    )

    # Assign negative positions to the rare matches so each sentence's rows stay contiguous.
    start, match = F.col("start"), F.col("match")
    positions = (
        _explode_positions(
            joined.select("key.*", "text", "fetched"), -F.array_size("fetched")
        )
        .withColumn("match", F.when(start < 0, F.element_at("fetched", start)))
        .withColumn("start", F.coalesce(match["start"], start))
    )
    broadcast_entries = frequent_entries.union(entries.filter("length(piece) = 1"))
    lengths = F.when(match.isNull(), F.col("lengths")).otherwise(
        F.array(F.length(match["piece"]))
    )
    positions = _join_candidate_lengths(
        positions, _lengths_by_prefix(broadcast_entries)
    ).withColumn("lengths", lengths)
    return (
        _broadcast_join_entries(_explode_candidates(positions), broadcast_entries)
        .filter("listed or length = 1 or match is not null")
        .withColumns({name: F.coalesce(name, match[name]) for name in entries.columns})
    )


def _explode_positions(texts: DataFrame, first_position: Column | int = 0) -> DataFrame:
    """Explode to one row per ``start`` in ``characters``, from ``first_position`` (0 if null)."""
    starts = F.sequence(F.zeroifnull(F.lit(first_position)), F.size("characters") - 1)
    with_characters = texts.withColumn("characters", F.split("text", ""))
    return with_characters.withColumn("start", F.explode(starts))


def _lengths_by_prefix(entries: DataFrame) -> DataFrame:
    """Index entry ``lengths`` by two-character prefix, hash-bucketed to fit in a broadcast."""
    bucket = _prefix_bucket(entries.sparkSession, F.substring("piece", 1, 2))
    lengths = F.array_union(F.lit([1]), F.collect_set(F.length("piece")))
    return entries.groupBy(bucket.alias("head")).agg(lengths.alias("lengths"))


def _prefix_bucket(spark: SparkSession, prefix: Column) -> Column:
    return F.hash(prefix).bitwiseAND(
        broadcast_bucket_count(spark, _PREFIX_BUCKET_BYTES) - 1
    )


def _join_candidate_lengths(positions: DataFrame, prefix_index: DataFrame) -> DataFrame:
    bucket = _prefix_bucket(positions.sparkSession, _substring_at_start(2))
    return positions.withColumn("head", bucket).join(
        F.broadcast(prefix_index), "head", "left"
    )


def _explode_candidates(positions: DataFrame) -> DataFrame:
    """Explode each position to one row per candidate ``length``, with its substring as ``piece``."""
    return (
        positions.withColumn("length", F.explode(F.coalesce("lengths", F.lit([1]))))
        .filter(F.col("start") + F.col("length") <= F.size("characters"))
        .withColumn("piece", _substring_at_start(F.col("length")))
    )


def _substring_at_start(length: Column | int) -> Column:
    return F.array_join(F.slice("characters", F.col("start") + 1, length), "")


def _broadcast_join_entries(pieces: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join to ``entries``, broadcasting them so each sentence's rows stay contiguous."""
    lookup = F.broadcast(entries.withColumnRenamed("piece", "entry"))
    entry = F.col("entry")
    joined = pieces.join(lookup, F.col("piece") == entry, "left")
    return joined.withColumn("listed", entry.isNotNull()).drop("entry")


def _find_shortest_paths(
    unknown_cost: int, n_paths: int, pieces: Iterator[tuple]
) -> Iterator[tuple]:
    characters, word_edges, entity_spans = {}, {}, {}
    for _, start, piece, cost, kind in pieces:
        if len(piece) == 1:
            characters[start] = piece
        if cost is not None:
            word_edges.setdefault(start, []).append((start + len(piece), cost))
        if kind is not None:
            entity_spans.setdefault(start, []).append((start + len(piece), kind))
    text = "".join(characters[start] for start in range(len(characters)))

    # Backward dynamic programming. Each path is (cost, next boundary, rank of the suffix path).
    best_paths = {len(text): [(0, None, None)]}
    for start in reversed(range(len(text))):
        candidate_paths = [
            (cost + suffix[0], end, rank)
            for end, cost in word_edges.get(start) or [(start + 1, unknown_cost)]
            for rank, suffix in enumerate(best_paths[end])
        ]
        best_paths[start] = sorted(candidate_paths)[:n_paths]

    for rank, (cost, boundary, suffix_rank) in enumerate(best_paths[0], start=1):
        boundaries = [0]
        while boundary is not None:
            boundaries.append(boundary)
            _, boundary, suffix_rank = best_paths[boundary][suffix_rank]
        yield rank, *_merge_named_entities(text, boundaries, entity_spans), cost


def _merge_named_entities(
    text: str, boundaries: list[int], entity_spans: dict[int, list]
) -> tuple[list, list, list]:
    next_boundary = dict(pairwise([*boundaries, None]))
    starts, words, kinds = [], [], []
    start = 0
    while (end := next_boundary[start]) is not None:
        kind = None
        if start in entity_spans:
            end, kind = max(
                (span for span in entity_spans[start] if span[0] in next_boundary),
                default=(end, kind),
            )
        starts.append(start)
        words.append(text[start:end])
        kinds.append(kind)
        start = end
    return starts, words, kinds

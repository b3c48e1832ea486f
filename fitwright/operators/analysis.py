"""Joint context-aware word segmentation, recognition of known and unseen entities, and tagging.

Words and named entities are scored in one lattice under a class-based bigram model, as in Gao et
al., "Chinese Word Segmentation and Named Entity Recognition" (2005). The model is a set of tables
of arbitrary size. Spark joins each sentence to the model entries for its substrings, and a task
decodes the best path.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.operators.lookup import size_in_bytes
from fitwright.operators.names import MAX_CHARS_REMAINING, name_facts
from fitwright.operators.segmentation import map_dictionary_matches
from fitwright.operators.word_pairs import ENTITY_TYPES, context_facts, count_bigrams
from fitwright.session import run_concurrently
from fitwright.storage import materialize

UNKNOWN_TAG = "other"

_FACTS_SCHEMA = "piece string, fact string, cost bigint"
_TABLE_SCHEMAS = {
    "pairs": "previous string, previous_kind string, word string, kind string, n bigint",
    "context": _FACTS_SCHEMA,
    "names": _FACTS_SCHEMA,
    "tags": "piece string, tag string",
}
_PATH_SCHEMA = (
    "starts array<int>, words array<string>, tags array<string>, is_name array<boolean>, "
    "cost_micros bigint"
)


@dataclass(frozen=True)
class Analyser:
    """Bigram counts (``pairs``), the derived ``context`` and ``names`` models, and word ``tags``."""

    pairs: DataFrame
    context: DataFrame
    names: DataFrame
    tags: DataFrame

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        lexicon: DataFrame,
        word_tags: DataFrame,
        gazetteer: DataFrame,
    ) -> Self:
        """Train on sentences of ``tokens``. If there are none, only the word lists are used.

        Each word gets its most frequent tag in ``word_tags``, with ties going to the smallest tag.
        """
        bigrams = materialize(count_bigrams(annotated))
        words = lexicon.filter("freq > 0 and word != ''")
        context, names = run_concurrently(
            bigrams.sparkSession,
            partial(context_facts, bigrams, words),
            partial(name_facts, bigrams, words, gazetteer),
        )
        top_tag = F.min_by("tag", F.struct(F.bitwise_not("freq"), "tag"))
        return cls(
            bigrams,
            context,
            names,
            word_tags.groupBy("word").agg(top_tag).toDF("piece", "tag"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        readers = {
            name: spark.read.schema(schema) for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(
            **{
                name: reader.parquet(f"{path}/{name}")
                for name, reader in readers.items()
            }
        )

    def save(self, path: str) -> None:
        """Write the model as Parquet tables in a new directory."""
        writes = [
            partial(getattr(self, name).write.parquet, f"{path}/{name}")
            for name in _TABLE_SCHEMAS
        ]
        run_concurrently(self.pairs.sparkSession, *writes)

    def analyse(
        self, sentences: DataFrame, kinds: Sequence[str] = ENTITY_TYPES
    ) -> DataFrame:
        """Return each non-empty sentence's most likely ``words``, with ``tags`` and ``is_name``.

        Each entity of a type in ``kinds`` becomes one word tagged with its type. All other words
        are lexicon entries or single characters. A result with no entities does not depend on
        ``kinds``. Word offsets in ``starts`` are measured in code points.
        """
        costs = self.context.union(self.names) if kinds else self.context
        entries = _build_lexicon_entries(materialize(costs), self.tags)
        global_costs = F.max(F.when(F.col("piece") == "", F.col("facts")))
        global_costs, n_bytes = entries.agg(
            global_costs, size_in_bytes(entries)
        ).first()
        decode = partial(_viterbi_search, json.loads(global_costs), sorted(kinds))
        return map_dictionary_matches(
            sentences, entries.filter("piece != ''"), n_bytes, decode, _PATH_SCHEMA
        )


def _build_lexicon_entries(costs: DataFrame, tags: DataFrame) -> DataFrame:
    """Build rows of ``piece``, JSON costs (``facts``) and ``tag`` (set at most once per piece).

    A word's many costs are aggregated to reduce join fan-out. Bigrams of ordinary words make up
    most of the model and rarely share a piece, so they stay as separate rows to avoid a shuffle.
    """
    is_word_bigram = F.col("fact").like("pair:%::") & (F.col("fact") != "pair:0::")
    bigrams = costs.filter(is_word_bigram).selectExpr(
        "piece", "to_json(map(fact, cost)) as facts"
    )
    costs_json = F.to_json(F.map_from_entries(F.collect_list(F.struct("fact", "cost"))))
    words = (
        costs.filter(~is_word_bigram).groupBy("piece").agg(costs_json.alias("facts"))
    )
    tagged = materialize(words.join(tags, "piece", "full"))
    return tagged.unionByName(bigrams, allowMissingColumns=True)


def _viterbi_search(
    general: dict, kinds: list[str], matches: Iterator[tuple]
) -> Iterator[tuple]:
    """Run Viterbi decoding. Each hypothesis is a cost and a token path linked by backpointers."""
    costs = {"": general}
    tags = {}
    pieces_by_start = {}
    first_starts = {}
    for _, start, piece, costs_json, tag in matches:
        pieces_by_start.setdefault(start, []).append(piece)
        # Every occurrence of a piece matches all its entries, so only parse the first occurrence.
        if first_starts.setdefault(piece, start) == start:
            costs.setdefault(piece, {}).update(json.loads(costs_json or "{}"))
            tags[piece] = tag or tags.get(piece, UNKNOWN_TAG)
            if len(piece) == 1:
                costs[piece].setdefault("alone:", general["alone:"])
    text = "".join(
        min(pieces_by_start[start], key=len) for start in range(len(pieces_by_start))
    )
    lattice = [[] for _ in range(len(text) + 1)]

    def add_hypothesis(
        end: int, word: str, kind: str, cost: float, path: tuple | None
    ) -> None:
        backoff_cost = cost + costs[word].get(f"escape:{kind}", 0)
        lattice[end].append(
            (cost, backoff_cost, word, f"pair:{len(word)}:{kind}:", path)
        )

    def find_best_transition(start: int, word: str, kind: str) -> tuple[float, tuple]:
        unigram_cost = costs[word][f"alone:{kind}"]
        best_cost = math.inf
        backpointer = None
        for cost, backoff_cost, previous, key_prefix, path in lattice[start]:
            bigram_cost = (
                costs[previous + word].get(key_prefix + kind)
                if previous + word in costs
                else None
            )
            if (
                total := (
                    backoff_cost + unigram_cost
                    if bigram_cost is None
                    else cost + bigram_cost
                )
            ) < best_cost:
                best_cost, backpointer = total, path
        return best_cost, (start, kind, backpointer)

    add_hypothesis(0, "", "", 0, None)
    name_states = [_PartialNameState(kind, general) for kind in kinds]
    for start, char in enumerate(text):
        pieces = sorted(set(pieces_by_start[start]))
        for piece in pieces:
            if "alone:" in costs[piece]:
                add_hypothesis(
                    start + len(piece),
                    piece,
                    "",
                    *find_best_transition(start, piece, ""),
                )
        for kind, name_state in zip(kinds, name_states, strict=True):
            cost, path = find_best_transition(start, "", kind)
            for piece in pieces:
                if (name_cost := costs[piece].get(f"name:{kind}")) is not None:
                    add_hypothesis(start + len(piece), "", kind, cost + name_cost, path)
            add_hypothesis(
                start + 1, "", kind, *name_state.extend(cost, path, char, costs[char])
            )

    cost, *_, path = min(lattice[-1], key=itemgetter(0))
    tokens, end = [], len(text)
    while path:
        start, kind, path = path
        tokens.append(
            (start, text[start:end], kind or tags[text[start:end]], bool(kind))
        )
        end = start
    yield *zip(*reversed(tokens), strict=True), cost


class _PartialNameState:
    """The best partial hypothesis for an unseen name of one type, per remaining character count."""

    def __init__(self, kind: str, general: dict):
        state_keys = [
            f"{kind}:{remaining}" for remaining in range(MAX_CHARS_REMAINING + 1)
        ]
        self._places = [
            (
                f"letter:{key}",
                general.get(f"length:{key}", math.inf),
                general.get(f"rare:{key}", 0),
            )
            for key in state_keys
        ]
        self._unknown_cost = general["alone:"]
        self._ways = [(math.inf, None)] * len(state_keys)

    def extend(
        self, cost: float, path: tuple, char: str, char_costs: dict
    ) -> tuple[float, tuple]:
        """Extend each partial name with ``char``, or start a new name from ``cost`` and ``path``.

        Returns the best hypothesis for a name ending at this character.
        """
        base_cost = (
            char_costs.get("letter", self._unknown_cost) if char.isalnum() else math.inf
        )
        hypotheses = []
        for (key, length_cost, backoff_cost), (best_cost, best_path) in zip(
            self._places, self._ways, strict=True
        ):
            if cost + length_cost <= best_cost:
                best_cost, best_path = cost + length_cost, path
            hypotheses.append(
                (best_cost + char_costs.get(key, backoff_cost + base_cost), best_path)
            )
        self._ways = [*hypotheses[1:], hypotheses[-1]]
        return hypotheses[0]

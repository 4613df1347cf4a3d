"""URL filtering with association rules mined from the tokens of labelled URLs.

FP-growth finds short itemsets that are frequent among blocked URLs. Each is then counted against
all labelled URLs and kept if it meets the minimum support and confidence (Liu, Hsu and Ma, 1998).
Frequent itemsets with low confidence are extended one token at a time until no candidates remain.
"""

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    split,
    when,
    xxhash64,
)

from kerbstream.llm import ragged, urls
from kerbstream.llm.tables import temporary_tables
from kerbstream.operators.lookups import Materialiser, Lookup
from kerbstream.session import register_pickle_by_value, compute_task_count

_URLS_PER_BATCH = 500
_BITMAP_SIDE = 2048


class InvertedIndex:
    """Finds the itemsets contained in a token list by counting hits in each token's posting list.

    An itemset is a list of slots. A slot matches if any one of its tokens is present.
    """

    def __init__(self, itemsets: Sequence[Sequence[Sequence[str]]]):
        itemset_array = pa.array(itemsets, pa.list_(pa.list_(pa.string())))
        slots = itemset_array.flatten()
        encoded = slots.flatten().dictionary_encode()
        self._tokens = encoded.dictionary
        self._sizes = itemset_array.value_lengths().to_numpy()
        self._owners = ragged.row_indices(self._sizes)
        postings = ragged.row_indices(slots.value_lengths().to_numpy())[
            np.argsort(encoded.indices, kind="stable")
        ]
        self._postings = ragged.to_lists(
            postings, ragged.lengths_to_offsets(np.bincount(encoded.indices))
        )

    def matches(self, tokens: Column) -> Column:
        """Return the indices of the itemsets contained in ``tokens``, in ascending order."""
        register_pickle_by_value()

        def match_all(token_lists: pa.Array) -> pa.Array:
            results = [
                self._match(token_lists[start : start + _URLS_PER_BATCH])
                for start in range(0, len(token_lists), _URLS_PER_BATCH)
            ]
            return pa.chunked_array(results, pa.list_(pa.int64())).combine_chunks()

        return arrow_udf(match_all, "array<long>")(tokens)

    def _match(self, token_lists: pa.ListArray) -> pa.ListArray:
        slot_ids, offsets = ragged.from_lists(
            self._postings.take(pc.index_in(token_lists.flatten(), self._tokens))
        )
        row_ids = np.repeat(
            ragged.row_indices(token_lists.value_lengths().fill_null(0).to_numpy()),
            np.diff(offsets),
        )
        row_ids, slot_ids = np.divmod(np.unique(row_ids << 32 | slot_ids), 2**32)
        pairs, n_matched_slots = np.unique(
            row_ids << 32 | self._owners[slot_ids], return_counts=True
        )
        row_ids, itemset_ids = np.divmod(pairs, 2**32)
        is_full_match = n_matched_slots == self._sizes[itemset_ids]
        return ragged.to_lists(
            itemset_ids[is_full_match],
            np.searchsorted(row_ids[is_full_match], np.arange(len(token_lists) + 1)),
        )


@dataclass(frozen=True)
class MinedRule:
    """An association rule that blocks URLs containing all of ``tokens``.

    ``support`` is the number of blocked URLs it matched, and ``confidence`` is their fraction of all matches.
    Each entry in ``groups`` holds one of ``tokens`` followed by the tokens that can substitute for it.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float
    groups: tuple[tuple[str, ...], ...] = ()

    @property
    def slots(self) -> list[tuple[str, ...]]:
        groups_by_token = {group[0]: group for group in self.groups}
        return [groups_by_token.get(token, (token,)) for token in self.tokens]

    @property
    def name(self) -> str:
        return " ".join(map("|".join, self.slots))


@dataclass(frozen=True)
class RuleMiner:
    """Mines association rules with any number of tokens.

    The blocked URLs that a rule matches must number at least ``min_count``, and make up at least
    ``min_support`` of all labelled URLs and ``min_confidence`` of the rule's matches.

    FP-growth has no maximum itemset length, and a repeated URL makes every subset of its tokens frequent.
    It is therefore only used for itemsets of up to ``seed_tokens`` tokens, and long URLs are split into
    overlapping sub-baskets of ``seed_tokens`` blocks of ``block_tokens`` tokens. Both settings affect cost
    but never the result. The candidate count is bounded by URL length and ``min_support``, regardless of
    the number of URLs.
    """

    min_support: float = 0.002
    min_count: int = 10
    min_confidence: float = 0.8
    seed_tokens: int = 3
    block_tokens: int = 3

    def mine(self, examples_df: DataFrame) -> list[MinedRule]:
        """Mine rules from all rows of ``url`` and boolean ``blocked``, and return them by descending confidence.

        Rows with a null label are ignored, and duplicate rows each count. Supersets of another rule
        are pruned as redundant. In multi-token rules, tokens that occur in exactly the same rows form
        a group, and a URL only needs to contain one token from that group.
        """
        labelled_df = examples_df.where("blocked IS NOT NULL").select(
            urls.tokens(col("url")).alias("tokens"), "blocked"
        )
        with temporary_tables(examples_df.sparkSession) as materialise:
            labelled_df = materialise(
                labelled_df.withColumn("row", monotonically_increasing_id())
            )
            min_support_count = max(
                self.min_count, math.ceil(self.min_support * labelled_df.count()), 1
            )
            tokens_df = labelled_df.select(
                "row", explode("tokens").alias("token"), "blocked"
            )
            frequent_df = materialise(
                self._frequent_tokens(tokens_df, min_support_count)
            )
            seed_itemsets = self._frequent_combinations(
                materialise(
                    self._pieces(self._baskets(tokens_df, frequent_df, materialise))
                ),
                min_support_count,
            )
            groups_df = (
                frequent_df.where("NOT is_rule")
                .groupBy("leader")
                .agg(collect_list("token").alias("all"))
            )
            groups = {
                row.leader: tuple(sorted(row.all))
                for row in groups_df.where(F.size("all") > 1).collect()
            }
            rules = [
                MinedRule(
                    itemset,
                    support,
                    confidence,
                    tuple(groups[token] for token in itemset if token in groups),
                )
                for itemset, support, confidence in self._shortest_rules(
                    labelled_df, seed_itemsets, min_support_count
                )
            ]
        return sorted(
            rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
        )

    def _shortest_rules(
        self,
        labelled_df: DataFrame,
        seed_itemsets: list[tuple[str, ...]],
        min_support_count: int,
    ) -> Iterator[tuple[tuple[str, ...], int, float]]:
        """Yield the itemset, support and confidence of each minimal rule, shortest first.

        Each token in an itemset must exclude an allowed URL that the other tokens match. Otherwise, the
        itemset and all its supersets would have at least the same confidence without that token.
        """
        counts = _count_candidate_matches(labelled_df, seed_itemsets, min_support_count)
        size = 1
        frontier = {(): math.inf}
        while frontier:
            if size > self.seed_tokens:
                counts = _count_candidate_matches(
                    labelled_df, list(_generate_candidates(frontier)), min_support_count
                )
            previous_frontier, frontier = frontier, {}
            for itemset, (support, n_allowed) in counts.items():
                subsets = combinations(itemset, size - 1)
                if len(itemset) == size and all(
                    previous_frontier.get(subset, 0) > n_allowed for subset in subsets
                ):
                    if (
                        confidence := support / (support + n_allowed)
                    ) >= self.min_confidence:
                        yield itemset, support, confidence
                    else:
                        frontier[itemset] = n_allowed
            size += 1

    def _frequent_tokens(
        self, tokens_df: DataFrame, min_support_count: int
    ) -> DataFrame:
        """Return frequent tokens with ``is_rule`` and ``leader``, the smallest token in exactly the same rows."""
        frequent_df = _compute_rule_metrics(
            tokens_df,
            "token",
            min_support_count,
            bit_xor(xxhash64("row")).alias("rows_digest"),
        )
        return frequent_df.select(
            "token",
            (col("confidence") >= self.min_confidence).alias("is_rule"),
            F.min("token")
            .over(Window.partitionBy("rows_digest", "support", "confidence"))
            .alias("leader"),
        )

    def _baskets(
        self, tokens_df: DataFrame, frequent_df: DataFrame, materialise: Materialiser
    ) -> DataFrame:
        """Collect each blocked URL's frequent tokens into ``items``. A single-token rule gets its own basket."""
        eligible_df = frequent_df.where("is_rule OR token = leader")
        flagged_df = Lookup(eligible_df, "token", "is_rule", keep=materialise).enrich(
            tokens_df.where("blocked"), "token", "is_rule"
        )
        grouped = flagged_df.dropna().groupBy("row", when(col("is_rule"), col("token")))
        return grouped.agg(sort_array(collect_list("token")).alias("items"))

    def _pieces(self, baskets_df: DataFrame) -> DataFrame:
        """Build a sub-basket from every combination of ``seed_tokens`` blocks, so all short itemsets are covered."""
        block_size = self.block_tokens
        start = col("start")
        sub_baskets_df = baskets_df.select(array().cast("array<string>"), "items").toDF(
            "items", "rest"
        )
        for n_remaining in reversed(range(self.seed_tokens)):
            last_start = greatest(F.size("rest") - n_remaining * block_size, lit(1))
            sub_baskets_df = sub_baskets_df.withColumn(
                "start", explode(sequence(lit(1), last_start, lit(block_size)))
            ).select(
                concat("items", F.slice("rest", start, block_size)).alias("items"),
                F.slice("rest", start + block_size, F.size("rest")).alias("rest"),
            )
        return sub_baskets_df.select("items")

    def _frequent_combinations(
        self, baskets_df: DataFrame, min_support_count: int
    ) -> list[tuple[str, ...]]:
        n_baskets = baskets_df.count()
        if not n_baskets:
            return []
        n_partitions = compute_task_count(baskets_df.sparkSession, n_baskets)
        fp_growth = FPGrowth(
            minSupport=min((min_support_count - 0.5) / n_baskets, 1.0),
            numPartitions=n_partitions,
        )
        itemsets_df = fp_growth.fit(baskets_df).freqItemsets.where(
            F.size("items") <= self.seed_tokens
        )
        return sorted(tuple(sorted(row.items)) for row in itemsets_df.collect())


def classify_urls(
    pages_df: DataFrame,
    listed_rules: Iterable[urls.ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` for every row's ``url``.

    ``rule`` is the longest matching listed rule and takes precedence. ``mined_rule`` is the first matching
    mined rule and blocks the URL if no listed rule matches. All other URLs are allowed, including nulls
    and URLs without ``://``. No shuffle is needed, and other columns are ignored.
    """
    url = col("url").cast("string")
    first_match_index = get(
        InvertedIndex([rule.slots for rule in mined_rules]).matches(urls.tokens(url)), 0
    )
    # Pass all names as one literal, since an array would need a JVM call per element.
    rule_names = split(lit(",".join(rule.name for rule in mined_rules)), ",")
    parsed_df = pages_df.select(
        "page_id",
        urls.host(url).alias("host"),
        urls.path(url).alias("path"),
        get(rule_names, first_match_index.cast("int")).alias("mined_rule"),
    )
    listed_match = urls.match_listed_rules(col("host"), col("path"), listed_rules)
    verdict = coalesce(
        listed_match["verdict"],
        when(isnull("mined_rule"), urls.ALLOW).otherwise(urls.BLOCK),
    )
    return parsed_df.select(
        "page_id",
        "host",
        "path",
        listed_match["rule"].alias("rule"),
        verdict.alias("verdict"),
        "mined_rule",
    )


def _generate_candidates(
    itemsets: Collection[tuple[str, ...]],
) -> Iterator[tuple[str, ...]]:
    """Yield Apriori candidates: sorted (k + 1)-token itemsets whose k-token subsets are all in ``itemsets``."""
    for prefix, prefix_group in groupby(sorted(itemsets), lambda itemset: itemset[:-1]):
        for suffix in combinations([itemset[-1] for itemset in prefix_group], 2):
            if all(
                subset in itemsets
                for subset in combinations(prefix + suffix, len(prefix) + 1)
            ):
                yield prefix + suffix


def _count_candidate_matches(
    labelled_df: DataFrame, candidates: list[tuple[str, ...]], min_support_count: int
) -> dict[tuple[str, ...], tuple[int, int]]:
    """Count the blocked and allowed URLs matching each frequent candidate by intersecting per-token bitmaps."""
    if not candidates:
        return {}
    max_length = max(map(len, candidates))
    encoded = pa.array(
        [
            token
            for itemset in candidates
            for token in (itemset * max_length)[:max_length]
        ]
    ).dictionary_encode()
    vocabulary = encoded.dictionary
    encoded_candidates = encoded.indices.to_numpy().reshape(-1, max_length)

    def count_partition_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        support, match_counts = np.zeros((2, len(encoded_candidates)), np.int64)
        for chunk in (
            batch[start : start + _BITMAP_SIDE]
            for batch in batches
            for start in range(0, len(batch), _BITMAP_SIDE)
        ):
            token_ids = (
                pc.index_in(chunk["tokens"].flatten(), vocabulary)
                .fill_null(len(vocabulary))
                .to_numpy()
            )
            has_token = np.zeros((len(vocabulary) + 1, len(chunk)), bool)
            has_token[
                token_ids,
                ragged.row_indices(
                    chunk["tokens"].value_lengths().fill_null(0).to_numpy()
                ),
            ] = True
            token_bitmaps = np.packbits(has_token, 1)
            blocked_bitmap = np.packbits(
                chunk["blocked"].to_numpy(zero_copy_only=False)
            )
            for candidate_slice in (
                slice(start, start + _BITMAP_SIDE)
                for start in range(0, len(encoded_candidates), _BITMAP_SIDE)
            ):
                match_bitmaps = np.bitwise_and.reduce(
                    token_bitmaps[encoded_candidates[candidate_slice]], axis=1
                )
                match_counts[candidate_slice] += np.bitwise_count(match_bitmaps).sum(
                    axis=1, dtype=np.int64
                )
                support[candidate_slice] += np.bitwise_count(
                    match_bitmaps & blocked_bitmap
                ).sum(axis=1, dtype=np.int64)
        matched_ids = np.flatnonzero(match_counts)
        yield pa.record_batch(
            {
                "number": matched_ids,
                "support": support[matched_ids],
                "n_allowed": (match_counts - support)[matched_ids],
            }
        )

    register_pickle_by_value()
    partial_counts_df = labelled_df.select("tokens", "blocked").mapInArrow(
        count_partition_matches, "number long, support long, n_allowed long"
    )
    totals_df = partial_counts_df.groupBy("number").agg(
        F.sum("support").alias("support"), F.sum("n_allowed")
    )
    return {
        candidates[row.number]: row[1:]
        for row in totals_df.where(col("support") >= min_support_count).collect()
    }


def _compute_rule_metrics(
    matches_df: DataFrame, key: str, min_support_count: int, *extra_aggs: Column
) -> DataFrame:
    support = count_if("blocked")
    metrics_df = matches_df.groupBy(key).agg(
        support.alias("support"),
        (support / count("*")).alias("confidence"),
        *extra_aggs,
    )
    return metrics_df.where(col("support") >= min_support_count)

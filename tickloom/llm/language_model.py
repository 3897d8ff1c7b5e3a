"""Score documents by their likelihood under a recurrent language model trained on the corpus.

Tokens are ASCII-lowercased words plus one end-of-text token per document. The network predicts the
most frequent words and a single unknown token for all others, whose probability is distributed over
the out-of-vocabulary (OOV) words by their counts in the full training corpus. Every text therefore
gets a normalised probability, and the word counts scale with the corpus.

Training runs for a single epoch. Each task trains a replica of the network on its own partition,
and the replicas are averaged after each of a few progressively larger shards of the corpus.
"""

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    MEBIBYTE,
    split_batches,
    to_list_array,
    sizes_to_offsets,
)
from tickloom.llm.documents import doc_id, text_or_empty
from tickloom.llm.gru import Gru, GruSettings
from tickloom.llm.optimizers import Adam
from tickloom.llm.sharing import broadcast_with_code
from tickloom.plans.joins import lookup_join
from tickloom.plans.workspace import materialize

type Batches = Iterator[pa.RecordBatch]

# Sentinels for the end-of-text and unknown tokens. No real word is empty or contains a space.
_END_WORD, _RARE_WORD = "", " "
_UNKNOWN_TOKEN_ID = 1

_MAX_COMMON_WORD_LENGTH = 48
_CHUNK_BYTES = 8 * MEBIBYTE
_WEIGHT_SLICES = 64

# A chunk takes as many steps to score as its longest text, so larger chunks are more efficient.
_SCORING_CHUNK_BYTES = 16 * MEBIBYTE

_PARTIAL_SCORES_SCHEMA = """
    doc_id long, n_tokens long, n_known long, n_rare long,
    log_counts double, rare_log_counts double, network double, others array<string>
"""


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the word counts of its training corpus.

    `counts` has one row per `word`. `common` holds the end-of-text token, the unknown token and the
    most frequent words in memory; its first `vocabulary` rows are the network's vocabulary.
    """

    network: Gru
    vocabulary: int
    common: pa.RecordBatch
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame,
    vocab_size: int = 4_096,
    max_common_words: int = 2**18,
    averagings: int = 3,
    settings: GruSettings = GruSettings(),
) -> LanguageModel:
    """Compute word counts and train a network with `vocab_size` tokens on all documents.

    Counts for up to `max_common_words` short words are broadcast and the rest are joined; this
    split does not affect scores. Null texts are treated as empty, and duplicate rows are all
    counted. The trained weights depend slightly on how the input is partitioned.
    """
    texts = docs.select(doc_id(), text_or_empty())
    counts = texts.select("text").mapInArrow(_count_words, "word string, count long")
    counts = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    end_count = F.sum(F.when(F.col("word") == _END_WORD, F.col("count")))
    n_distinct, n_tokens, n_ends = (
        counts.agg(F.count("*"), F.sum("count"), end_count).fillna(0).first()
    )

    short_words = counts.filter(
        F.octet_length("word").between(1, _MAX_COMMON_WORD_LENGTH)
    )
    top_words = _get_top_words(short_words, max(max_common_words, vocab_size))
    special_tokens = pa.table(
        [[_END_WORD, _RARE_WORD], [n_ends, 0]], schema=top_words.schema
    )
    common = (
        pa.concat_tables([special_tokens, top_words]).combine_chunks().to_batches()[0]
    )
    token_counts = common["count"].to_numpy()[:vocab_size].copy()
    token_counts[_UNKNOWN_TOKEN_ID] = n_tokens - token_counts.sum()

    network = Gru(token_counts, settings)
    vocab = pa.array(common["word"][:vocab_size].to_pylist())
    bucket = (
        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(2**averagings - 1))
        + 1
    )
    for round_idx, (low, high) in enumerate(
        pairwise(2**step for step in range(averagings + 1))
    ):
        shard = texts.filter((bucket >= low) & (bucket < high)).select("text")
        network.vector = _train_and_average_replicas(
            shard, network, vocab, pace=1 - round_idx / averagings
        )
    return LanguageModel(network, len(vocab), common, counts, n_tokens, n_distinct)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    Both scores are log10 probabilities of the whole text: `base_score` under a unigram model with
    add-one smoothing, and `score` under the network. `n_known` counts tokens seen in training. A
    null or empty text is scored as a single end-of-text token. Null ids and duplicate rows are
    scored normally.
    """
    broadcast_model = broadcast_with_code(
        docs.sparkSession, (model.network, model.vocabulary, model.common)
    )

    def score_partition(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text", _SCORING_CHUNK_BYTES):
            yield _score_chunk(chunk, *broadcast_model.value)

    partial_scores = docs.select(doc_id(), text_or_empty()).mapInArrow(
        score_partition, _PARTIAL_SCORES_SCHEMA
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), "likelihoods"
    )
    tail_words = partial_scores.select("row", F.explode("others").alias("word"))
    tail_stats = lookup_join(tail_words, model.counts, ["word"]).groupBy("row")
    tail_stats = tail_stats.agg(
        F.count("*").alias("n"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )

    vocab_counts = model.common["count"].to_numpy()[: model.vocabulary]
    total_mass = model.n_tokens + model.n_distinct + 1
    oov_mass = total_mass - int(vocab_counts.sum()) - np.count_nonzero(vocab_counts)
    unigram_score = (
        F.col("log_counts") + F.col("logs") - F.col("n_tokens") * log10(total_mass)
    )
    oov_score = (
        F.col("rare_log_counts") + F.col("logs") - F.col("n_rare") * log10(oov_mass)
    )
    return (
        partial_scores.join(tail_stats, "row", "left")
        .fillna(0, ["n", "logs"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("n")).alias("n_known"),
            unigram_score.alias("base_score"),
            (F.col("network") + oov_score).alias("score"),
        )
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into words. An appended space yields a final empty word as the end-of-text token."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _count_words(batches: Batches) -> Batches:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        counts = _tokenize(chunk["text"]).flatten().value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "count"])


def _get_top_words(counts: DataFrame, k: int) -> pa.Table:
    """Return the top `k` words by descending count, filtering out much rarer words before sorting."""
    histogram = (
        counts.groupBy(F.floor(F.log2("count")).alias("power")).count().collect()
    )
    min_count, n_candidates = 1, 0
    for power, n_words in sorted(histogram, reverse=True):
        if n_candidates < k:
            min_count = 2**power
            n_candidates = n_candidates + n_words
    candidates = counts.filter(F.col("count") >= min_count)
    return candidates.orderBy(F.desc("count"), "word").limit(k).toArrow()


def _train_and_average_replicas(
    texts: DataFrame, network: Gru, vocab: pa.Array, pace: float
) -> np.ndarray:
    """Train one replica per partition and return their mean parameters, weighted by token count.

    The replicas are summed slice by slice on the executors, so the driver collects only one vector.
    """
    broadcast_model = broadcast_with_code(texts.sparkSession, (network, vocab))

    def train_partition(batches: Batches) -> Batches:
        replica = deepcopy(broadcast_model.value[0])
        vocab_words = broadcast_model.value[1]
        optimizer, n_tokens = Adam(replica.vector), 0
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            tokens = pc.index_in(
                _tokenize(chunk["text"]).flatten(), vocab_words
            ).fill_null(_UNKNOWN_TOKEN_ID)
            replica.train(tokens.to_numpy(), optimizer, pace)
            n_tokens += len(tokens)
        if n_tokens:
            slices = np.array_split(replica.vector.astype(np.float64), _WEIGHT_SLICES)
            yield _slices_to_batch(
                {i: np.append(part, 1) * n_tokens for i, part in enumerate(slices)}
            )

    schema = "slice long, sums binary"
    replica_slices = texts.mapInArrow(train_partition, schema).repartition("slice")
    sums = [
        np.frombuffer(row.sums)
        for row in sorted(
            replica_slices.mapInArrow(_sum_weight_slices, schema).collect()
        )
    ]
    if not sums:
        return network.vector
    return np.concatenate([part[:-1] / part[-1] for part in sums]).astype(np.float32)


def _sum_weight_slices(batches: Batches) -> Batches:
    totals = {}
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["slice"]] = totals.get(row["slice"], 0) + np.frombuffer(
                row["sums"]
            )
    if totals:
        yield _slices_to_batch(totals)


def _slices_to_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialise weighted sums as one row per slice. A slice's last element is its total token count."""
    return pa.record_batch(
        {"slice": list(slices), "sums": [s.tobytes() for s in slices.values()]}
    )


def _score_chunk(
    chunk: pa.RecordBatch, network: Gru, vocab_size: int, common: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute partial scores using the broadcast counts, and list the words that need a lookup."""
    tokenized = _tokenize(chunk["text"])
    words = tokenized.flatten()
    lengths = tokenized.value_lengths().to_numpy().astype(np.int64)
    ranks = pc.index_in(words, common["word"]).fill_null(_UNKNOWN_TOKEN_ID).to_numpy()
    tokens = np.where(ranks < vocab_size, ranks, _UNKNOWN_TOKEN_ID)
    counts = common["count"].to_numpy()
    starts = sizes_to_offsets(lengths)[:-1]
    log_counts = np.log10(counts + 1)[ranks]

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts)

    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": lengths,
            "n_known": sum_per_doc(log_counts > 0),
            "n_rare": sum_per_doc(tokens == _UNKNOWN_TOKEN_ID),
            "log_counts": sum_per_doc(log_counts),
            "rare_log_counts": sum_per_doc(log_counts * (tokens == _UNKNOWN_TOKEN_ID)),
            "network": network.log_likelihoods(tokens, lengths) / log(10),
            "others": to_list_array(
                words.filter(ranks == _UNKNOWN_TOKEN_ID),
                sum_per_doc(ranks == _UNKNOWN_TOKEN_ID),
            ),
        }
    )

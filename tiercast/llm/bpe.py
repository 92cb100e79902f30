"""Byte-level BPE tokenization of a corpus, encoding each distinct word only once.

1. Split texts into *words* (pre-tokens) and deduplicate them in one global shuffle.
2. Encode each distinct word to build the *lexicon*.
3. Join the token ids back. Frequent words would be hot keys, so their lexicon entries are
   broadcast. All other words are exploded with their positions and shuffle-joined to the lexicon.
4. Reassemble each document by position.

Decoding looks up ids in the table of token bytes, which is small enough to broadcast.
"""

import base64
import heapq
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from tiercast.llm.columns import (
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from tiercast.llm.pretokens import SPLIT_PATTERN, PreTokenizer, chunk_texts
from tiercast.operators.ordering import SERIAL_ROW_BITS
from tiercast.runtime import materialize, step_materializer, get_task_count

# Together these limit the size of the broadcast part of the lexicon.
MAX_FREQUENT_WORDS = 2**18
MAX_FREQUENT_WORD_BYTES = 32
# Bytes of text that a task pre-tokenizes at a time.
CHUNK_BYTES = 2**22

IDS_TYPE = pa.list_(pa.int32())
RARE_WORDS_TYPE = "array<struct<position: int, word: string>>"


@dataclass(frozen=True)
class Vocabulary:
    """Tokens with their ``ranks``, which serve as both merge order and ids, and a split pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local ``.tiktoken`` file with one Base64 token and its rank per line."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    frequent_words: int = MAX_FREQUENT_WORDS,
    keep_order: bool = False,
) -> DataFrame:
    """Return the ``doc_id`` and ``token_ids`` of each row, without special tokens.

    An empty or null text has no tokens, and duplicate rows are preserved. Other columns are
    dropped. ``frequent_words`` trades shuffle size for broadcast size without affecting the ids.

    Row order is unspecified unless ``keep_order`` is set, which costs an extra shuffle and adds
    each row's input partition as ``shard`` and its index within that partition as ``position``.
    """
    spark = documents.sparkSession
    pattern = vocabulary.pattern
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    key_fields = texts.select("key.*").columns
    with step_materializer(spark, "bpe") as store:
        lexicon = store(_build_lexicon(texts, vocabulary))
        frequent_bc = _broadcast_frequent_words(lexicon, frequent_words)
        rare_words_col = _apply_word_udf(
            _extract_rare_words, RARE_WORDS_TYPE, pattern, frequent_bc
        )
        rare_words = texts.select("key.*", inline(rare_words_col))
        rare_ids = store(rare_words.join(lexicon.drop("count"), "word").drop("word"))
        rare_by_doc = rare_ids.groupBy(*key_fields).agg(
            collect_set(struct("position", "ids")).alias("rare")
        )
        rare_by_doc = materialize(rare_by_doc, "rare-words")

    rare_by_key = rare_by_doc.select(struct(*key_fields).alias("key"), "rare")
    packed_col = _apply_word_udf(
        _pack_word_indices, "binary", pattern, frequent_bc
    ).alias("outline")
    position = monotonically_increasing_id() % 2**SERIAL_ROW_BITS
    order = {"shard": spark_partition_id(), "position": position} if keep_order else {}
    packed_docs = texts.withColumns(order).select("key", packed_col, *order)
    # A broadcast join would put both Python UDFs in one stage, requiring two workers per task.
    joined = packed_docs.join(rare_by_key.hint("merge"), "key", "left")
    if keep_order:
        joined = joined.repartitionById(
            get_task_count(spark), "shard"
        ).sortWithinPartitions(*order)
    return joined.select(
        "key.doc_id", *order, _assemble_token_ids(frequent_bc).alias("token_ids")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The column is binary because a truncated id list may not decode to valid UTF-8. It is null if
    the list is null, or contains a null or an out-of-vocabulary id.
    """
    token_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [token_by_id.get(k) for k in range(max(token_by_id) + 1)], pa.binary()
    )
    tokens_bc = encoded.sparkSession.sparkContext.broadcast(tokens)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = (id_lists.slice(start, 256) for start in range(0, len(id_lists), 256))
        return pa.concat_arrays(
            [_join_tokens(chunk, tokens_bc.value) for chunk in chunks]
        )

    decoded = arrow_udf(decode_batch, "binary")("ids")
    return restore_columns(
        stash_columns(encoded, ids=col("token_ids")), encoded, decoded=decoded
    )


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word as token ids by repeatedly merging the lowest-ranked pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    # Tokens form a linked list of byte ranges. An end of -1 marks a range removed by a merge.
    ends = list(range(1, n + 1))
    prev_starts = list(range(-1, n))
    heap = [
        (ranks[word[k : k + 2]], k, k + 2)
        for k in range(n - 1)
        if word[k : k + 2] in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, -1, start
        if start > 0 and (merged := word[prev_starts[start] : end]) in ranks:
            heapq.heappush(heap, (ranks[merged], prev_starts[start], end))
        if end < n and (merged := word[start : ends[end]]) in ranks:
            heapq.heappush(heap, (ranks[merged], start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end > 0]


def _build_lexicon(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and token ``ids``."""
    spark = texts.sparkSession
    pattern = vocabulary.pattern
    ranks_bc = spark.sparkContext.broadcast(dict(vocabulary.ranks))

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PreTokenizer(pattern)
        for batch in batches:
            words = (
                splitter.split(x).flatten()
                for x in chunk_texts(batch["text"], CHUNK_BYTES)
            )
            counts = pa.Table.from_struct_array(
                pa.chunked_array(map(pc.value_counts, words))
            )
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from totals.rename_columns(["word", "count"]).to_batches()

    def encode_words(words: pa.Array) -> pa.Array:
        ranks = ranks_bc.value
        return pa.array(
            [merge_bytes(w.encode(), ranks) for w in words.to_pylist()], IDS_TYPE
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    words = partial_counts.repartition(get_task_count(spark), "word").groupBy("word")
    word_counts = words.agg(F.sum("count").alias("count"))
    return word_counts.withColumn("ids", arrow_udf(encode_words, "array<int>")("word"))


def _broadcast_frequent_words(lexicon: DataFrame, max_words: int) -> Broadcast:
    """Broadcast an Arrow table of the most frequent short words and their token ids."""
    short_words = lexicon.filter(octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    # Use four logarithmic bins per power of two, so the histogram has at most 256 rows.
    binned = short_words.withColumn("bin", floor(4 * log2("count")))
    min_bin, remaining = 256, max_words
    for bin_id, bin_size in sorted(
        binned.groupBy("bin").count().collect(), reverse=True
    ):
        remaining -= bin_size
        if remaining >= 0:
            min_bin = bin_id
    table = binned.filter(col("bin") >= min_bin).select("word", "ids").toArrow()
    return lexicon.sparkSession.sparkContext.broadcast(table.combine_chunks())


def _apply_word_udf(
    func: Callable[[pa.ListArray, np.ndarray], pa.Array],
    result_type: str,
    pattern: str,
    frequent_bc: Broadcast,
) -> Column:
    """Apply ``func`` to each text's words and their 1-based frequent-word indices (0 if rare)."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = PreTokenizer(pattern)
        for texts in batches:
            results = []
            for words in map(splitter.split, chunk_texts(texts, CHUNK_BYTES)):
                indices = pc.index_in(
                    words.flatten(), frequent_bc.value["word"]
                ).fill_null(-1)
                results.append(func(words, indices.to_numpy() + 1))
            yield pa.concat_arrays(results)

    return arrow_udf(process_batches, result_type)("text")


def _extract_rare_words(words: pa.ListArray, numbers: np.ndarray) -> pa.Array:
    """Return each text's rare (non-broadcast) words with their positions."""
    rare = np.flatnonzero(numbers == 0).astype(np.int32)
    text_starts = words.offsets.to_numpy()
    offsets = np.searchsorted(rare, text_starts).astype(np.int32)
    fields = [
        rare - np.repeat(text_starts[:-1], np.diff(offsets)),
        words.flatten().take(rare),
    ]
    rare_words = pa.StructArray.from_arrays(fields, ["position", "word"])
    return pa.ListArray.from_arrays(offsets, rare_words)


def _pack_word_indices(words: pa.ListArray, numbers: np.ndarray) -> pa.Array:
    """Compress each text's word indices so that they can be shuffled instead of the text."""
    compress = zstandard.ZstdCompressor(level=1).compress
    index_bytes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4)
    bytes_by_text = np.split(index_bytes, words.offsets.to_numpy()[1:-1])
    return pa.array(
        [compress(planes.T.tobytes()) for planes in bytes_by_text], pa.binary()
    )


def _assemble_token_ids(frequent_bc: Broadcast) -> Column:
    """Build a document's token ids from its packed indices (``outline``) and ``rare`` word ids."""

    def assemble_batch(
        packed_docs: pa.Array, positions: pa.Array, rare_ids: pa.Array
    ) -> pa.Array:
        frequent_ids = frequent_bc.value["ids"].combine_chunks().cast(IDS_TYPE)
        word_ids = pa.concat_arrays([frequent_ids, rare_ids.flatten().cast(IDS_TYPE)])
        decompress = zstandard.ZstdDecompressor().decompress
        documents, rare_offset = [], len(frequent_ids)
        for packed, rare_positions in zip(packed_docs, positions):
            planes = np.frombuffer(decompress(packed.as_py()), np.uint8).reshape(4, -1)
            indices = np.frombuffer(planes.T.tobytes(), "<i4") - 1
            rare_positions = rare_positions.as_py() or []
            indices[rare_positions] = range(
                rare_offset, rare_offset + len(rare_positions)
            )
            rare_offset += len(rare_positions)
            documents.append(word_ids.take(indices).flatten())
        offsets = np.cumsum([0, *map(len, documents)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(documents))

    return arrow_udf(assemble_batch, "array<int>")(
        "outline", "rare.position", "rare.ids"
    )


def _join_tokens(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    offsets = np.append(
        0, lists.value_lengths().fill_null(0).to_numpy().cumsum()
    ).astype(np.int32)
    token_lists = pa.ListArray.from_arrays(offsets, token_bytes, mask=lists.is_null())
    return pc.binary_join(token_lists, b"")

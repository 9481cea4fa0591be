"""SentencePiece encoding and decoding, using a max-plus parallel scan to encode large documents.

A large document is split into chunks that are processed by different tasks. Each chunk yields a transfer matrix between
the states at its two boundaries. Max-plus multiplication is associative, so a tree of products finds the best state at
every boundary, and each chunk is then backtracked independently. A single-chunk document has no boundaries to resolve
and is encoded without a shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridreach.llm.batches import bounded_ranges, release_freed_buffers, text_ranges
from gridreach.llm.frames import sanitised_text
from gridreach.llm.piece_model import Chunk, PieceModel
from gridreach.operators.columns import quoted
from gridreach.session import checkpoint, shuffle_partitions

_ENCODE_BYTES = 2 * 1024**2
_DECODE_IDS = 2**20
_CHUNKS = pa.list_(
    pa.struct({"text": pa.string(), "begin": pa.int32(), "end": pa.int32()})
)
_TRANSFER = pa.struct(
    {"matrix": pa.list_(pa.float64()), "overhangs": pa.list_(pa.int64())}
)


def encode_pieces(
    docs: DataFrame, model: PieceModel, chunk_chars: int = 16_384
) -> DataFrame:
    """Tokenise ``docs``, replacing ``text`` with ``token_ids``. The ids do not depend on ``chunk_chars``.

    Null or empty texts produce no tokens. Each input row, including duplicates, produces one output row, and no
    document id is required. Ties between the paths of a unigram model are broken arbitrarily.
    """
    if chunk_chars < 2 * model.longest_piece:
        raise ValueError(
            f"A chunk must hold two of the longest pieces: {2 * model.longest_piece} characters."
        )
    passthrough_cols = [
        quoted(name)
        for name in docs.columns
        if name.lower() not in ("text", "token_ids")
    ]
    is_large = F.coalesce(F.octet_length("text"), F.lit(0)) >= 2 * chunk_chars
    columns = [
        F.struct(*passthrough_cols).alias("others"),
        sanitised_text().alias("text"),
    ]
    encoded_small = (
        docs.filter(~is_large)
        .select(*columns)
        .select("others", _encode_text(F.col("text"), model, normalise=True))
    )
    encoded_large = _encode_in_chunks(
        docs.filter(is_large).select(*columns), model, chunk_chars
    )
    return (
        encoded_small.union(encoded_large)
        .toDF("others", "token_ids")
        .select("others.*", "token_ids")
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    The result matches the original text, except for the model's normalisation and U+2581 becoming a space. A null or
    empty list decodes to an empty string, control ids are skipped, and null or unknown ids decode to the model's
    unknown-piece marker. Invalid byte sequences become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        ranges = bounded_ranges(
            ids.value_lengths().fill_null(0).to_numpy(), _DECODE_IDS
        )
        return pa.concat_arrays(
            [pa.array(model.decode(ids[rows]), pa.string()) for rows in ranges]
        )

    return encoded.withColumn("text", decode("token_ids"))


def max_plus(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute the max-plus matrix product, where max replaces addition and addition replaces multiplication."""
    return (first[:, :, None] + second).max(axis=1)


def best_border_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at the end of each chunk on the best path from the single start state.

    The up-sweep multiplies adjacent pairs until one matrix remains. The down-sweep uses the known start and end states
    of each product to determine the state between its two factors.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        levels.append([reduce(max_plus, pair) for pair in batched(levels[-1], 2)])
    states = [0, int(levels.pop()[0].argmax())]
    for level in reversed(levels):
        level_states = [0]
        for pair, (start, end) in zip(batched(level, 2), pairwise(states), strict=True):
            level_states += (
                [int((pair[0][start] + pair[1][:, end]).argmax()), end]
                if len(pair) == 2
                else [end]
            )
        states = level_states
    return states[1:]


def _encode_text(text: Column, model: PieceModel, *, normalise: bool) -> Column:
    def iter_batches(texts: pa.Array) -> Iterator[pa.Array]:
        for rows in text_ranges(texts, _ENCODE_BYTES):
            yield (
                pa.array(map(model.normalise, texts[rows].to_pylist()), pa.string())
                if normalise
                else texts[rows]
            )

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = pa.concat_arrays([model.encode(batch) for batch in iter_batches(texts)])
        release_freed_buffers()
        return ids

    return encode(text)


def _encode_in_chunks(
    large_docs: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    @F.arrow_udf("array<struct<text: string, begin: int, end: int>>")
    def split_into_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([model.chunks(text.as_py(), chunk_chars)], _CHUNKS)
                for text in texts
            ]
        )

    @F.arrow_udf("struct<matrix: array<double>, overhangs: array<long>>")
    def compute_transfers(chunks: pa.Array) -> pa.Array:
        batches = (
            [Chunk(**chunk) for chunk in chunks[rows].to_pylist()]
            for rows in text_ranges(chunks.field("text"))
        )
        return pa.array(
            [
                (t.matrix.ravel(), t.overhangs)
                for batch in batches
                for t in model.transfers(batch)
            ],
            _TRANSFER,
        )

    # Checkpoint to keep row ids stable across task retries. Only the first chunk carries the passthrough columns.
    exploded = large_docs.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "others", F.posexplode(split_into_chunks("text")).alias("place", "chunk")
    )
    chunks = checkpoint(
        exploded.withColumn("others", F.when(F.col("place") == 0, F.col("others")))
    )
    chunks = chunks.repartition(
        shuffle_partitions(large_docs.sparkSession), "row", "place"
    )

    matrices = chunks.select(
        "row", "place", compute_transfers("chunk").alias("transfer")
    )
    by_document = matrices.groupBy("row").agg(_collect_ordered("transfer"))
    boundaries = by_document.select(
        "row", F.posexplode(_overhangs(F.col("transfer"))).alias("place", "overhang")
    )
    span = F.expr(
        "substring(chunk.text, 1 + chunk.begin + overhang[0], chunk.end + overhang[1] - chunk.begin - overhang[0])"
    )
    encoded_chunks = chunks.join(boundaries, ["row", "place"]).withColumn(
        "ids", _encode_text(span, model, normalise=False)
    )
    encoded_docs = encoded_chunks.groupBy("row").agg(
        F.first("others", ignorenulls=True).alias("others"), _collect_ordered("ids")
    )
    return encoded_docs.select("others", F.flatten("ids"))


def _collect_ordered(col_name: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("place", col_name)))[col_name].alias(
        col_name
    )


def _overhangs(transfers: Column) -> Column:
    """Compute how far the best path's pieces extend past the start and end of each chunk in a document."""

    def resolve_boundaries(chunks: list[dict]) -> list[tuple[int, int]]:
        states = best_border_states(
            [
                np.reshape(chunk["matrix"], (-1, len(chunk["overhangs"])))
                for chunk in chunks
            ]
        )
        return list(
            pairwise(
                [
                    0,
                    *(
                        chunk["overhangs"][state]
                        for chunk, state in zip(chunks, states, strict=True)
                    ),
                ]
            )
        )

    @F.arrow_udf("array<array<int>>")
    def scan(documents: pa.Array) -> pa.Array:
        return pa.array(
            [resolve_boundaries(chunks.as_py()) for chunks in documents],
            pa.list_(pa.list_(pa.int32())),
        )

    return scan(transfers)

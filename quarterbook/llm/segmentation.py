"""Sample and decode SentencePiece segmentations for subword regularisation (Kudo, 2018)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from quarterbook.llm.arrays import (
    random_at,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    uniform,
)
from quarterbook.llm.frames import (
    broadcast_with_classes,
    to_valid_utf8,
    with_arrow_columns,
)
from quarterbook.llm.lattice import Lattice, PieceVocabulary
from quarterbook.llm.words import unflatten_bytes, distinct, flat_bytes, surround

_CHUNK_BYTES = 2 << 20
_SPACE = ord(" ")


def sample_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    *,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each text, adding `piece_ids`, `n_pieces` and `lossless` (the text round-trips).

    Segmentations are sampled in proportion to their probability raised to `alpha`, using forward
    filtering and backward sampling. Each random number is a hash of `seed`, the row's key and the
    text offset, so results are deterministic across partitionings and task retries. Texts are not
    normalised, and out-of-vocabulary characters use byte fallback.

    All rows are preserved: duplicates get the same pieces, and a null key is a valid seed. A null
    text produces null ids and a null count, and an empty text produces no ids. Long texts are not
    truncated. Existing output columns are overwritten.
    """
    vocab_bc = broadcast_with_classes(docs.sparkSession, PieceVocabulary(model_file))

    def encode(texts: pa.Array, seeds: pa.Array) -> tuple:
        text_bytes = texts.fill_null("").cast(pa.large_binary())
        offsets, ids = _sample_segmentations(
            vocab_bc.value, text_bytes, seeds.to_numpy().view(np.uint64), alpha
        )
        id_lists = to_list_array(offsets, ids, texts.is_null())
        return (
            id_lists,
            id_lists.value_lengths(),
            pc.equal(_decode_piece_ids(vocab_bc.value, id_lists), text_bytes),
        )

    inputs = [to_valid_utf8(text), xxhash64(lit(seed), col(key).cast("string"))]
    schema = "piece_ids array<int>, n_pieces long, lossless boolean"
    return with_arrow_columns(docs, inputs, encode, schema, _CHUNK_BYTES)


def decode_pieces(
    df: DataFrame,
    model_file: str | None = None,
    *,
    ids: str = "piece_ids",
    text: str = "text",
) -> DataFrame:
    """Decode piece ids into the `text` column, overwriting it if it exists.

    A null list decodes to null. Null ids and control pieces are skipped, invalid UTF-8 is replaced
    with U+FFFD, and an out-of-vocabulary id raises an error.
    """
    vocab_bc = broadcast_with_classes(df.sparkSession, PieceVocabulary(model_file))

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(
            id_lists.is_valid(),
            _decode_piece_ids(vocab_bc.value, id_lists).cast(pa.binary()),
            None,
        )

    return df.withColumn(text, make_valid_utf8(decode(ids).cast("string")))


def _sample_segmentations(
    vocab: PieceVocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    # SentencePiece prepends a space so that the first word is tokenised like any other.
    prefixed = pc.if_else(
        pc.equal(pc.binary_length(texts), 0), texts, surround(texts, before=b" ")
    )
    data, text_offsets = flat_bytes(prefixed)
    is_space = data == _SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words, word_ids = distinct(unflatten_bytes(data, word_offsets))
    lattice = Lattice(vocab, words, alpha * vocab.log_prior[:, None])
    cum_probs = lattice.cumulative_shares()

    text_ids = lengths_to_run_ids(np.diff(np.searchsorted(word_offsets, text_offsets)))
    word_seeds = random_at(seeds[text_ids], word_offsets[:-1] - text_offsets[text_ids])
    cells, ends, remaining = (
        lattice.last_cells[word_ids],
        word_offsets[1:] - 1,
        np.diff(word_offsets),
    )
    piece_ending_at = np.full(len(data), -1, np.int32)
    while len(cells):
        piece_ids = _sample_incoming_pieces(
            lattice, cum_probs, cells, uniform(random_at(word_seeds, remaining))
        )
        piece_ending_at[ends] = piece_ids
        lengths = vocab.lengths.take(piece_ids)
        active = np.flatnonzero(remaining > lengths)
        cells, ends, remaining = (
            (values - lengths).take(active) for values in (cells, ends, remaining)
        )
        word_seeds = word_seeds.take(active)
    piece_ends = np.flatnonzero(piece_ending_at >= 0)
    return np.searchsorted(piece_ends, text_offsets), piece_ending_at[piece_ends]


def _sample_incoming_pieces(
    lattice: Lattice, cum_probs: np.ndarray, cells: np.ndarray, draws: np.ndarray
):
    """Sample the incoming piece for each lattice cell, given uniform random `draws` in [0, 1)."""
    longest = lattice.longest.take(cells)
    piece_ids = longest.copy()
    pending = np.flatnonzero(draws >= cum_probs[0].take(cells))
    for suffix_ids, cum_prob in zip(lattice.pieces.endings[1:], cum_probs[1:]):
        if not len(pending):
            break
        piece_ids[pending] = suffix_ids.take(longest.take(pending))
        pending = pending.compress(
            draws.take(pending) >= cum_prob.take(cells.take(pending))
        )
    return piece_ids


def _decode_piece_ids(vocab: PieceVocabulary, id_lists: pa.Array) -> pa.Array:
    data, offsets = flat_bytes(vocab.spellings.take(id_lists.flatten()).fill_null(b""))
    prefixed = unflatten_bytes(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )
    return pc.if_else(
        pc.starts_with(prefixed, " "),
        pc.binary_replace_slice(prefixed, 0, 1, ""),
        prefixed,
    )

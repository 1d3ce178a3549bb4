"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Each word is first split into characters. A priority queue holds the adjacent pairs that form a
piece, highest score first and leftmost on ties. Merging the top pair enqueues the new pairs it
creates. No piece spans two words, so each worker encodes a distinct word once and caches its ids.

Every Arrow batch is validated against the ``sentencepiece`` library: all newly merged words, plus
a round trip of one full text per slice. A mismatch fails the task. No shuffle is needed.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from nestmill.columns import top_level_column, unique_column_name
from nestmill.llm.batches import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    sizes_to_offsets,
    cache_per_worker,
    make_text_udf,
    as_valid_utf8,
)
from nestmill.llm.vocabularies import TOKEN_IDS_TYPE, PROBE_TEXT, read_vocabulary
from nestmill.llm.words import (
    CACHE_SLICE_BYTES,
    WordCache,
    Words,
    split_words_with_whitespace,
)
from nestmill.session import register_pickle_by_value

SPACE_MARKER = "▁"

# Map Python's surrogate escapes for invalid UTF-8 bytes to one U+FFFD each, as SentencePiece does.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")

_WORDS_PER_CHECK = 5_000
_ROWS_PER_DECODE = 256


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    add_begin: bool = False,
    add_end: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, and ``decoded`` if ``with_decoded`` is set.

    Rows are encoded independently, including duplicates. A null or empty text yields only the
    requested BOS and EOS ids. Raises ``ValueError`` if the model normalizes text or is not BPE.
    """
    get_model = PieceModel.on_workers(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_model().encode(texts, add_begin, add_end)
        decoded = (
            get_model().decode(ids) if with_decoded else pa.nulls(len(ids), pa.string())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    encode_udf = make_text_udf(
        encode, "struct<ids: array<int>, decoded: string>", CACHE_SLICE_BYTES
    )
    result_col = unique_column_name(docs, "encoded")
    new_columns = {
        name: top_level_column(result_col)[name]
        for name in (["ids", "decoded"] if with_decoded else ["ids"])
    }
    return (
        docs.withColumn(result_col, encode_udf(as_valid_utf8()))
        .withColumns(new_columns)
        .drop(result_col)
    )


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Decode a column of token ids into a ``decoded`` text column.

    Null arrays, null ids and control ids produce no text. An out-of-vocabulary id raises an error.
    """
    get_model = PieceModel.on_workers(df.sparkSession, model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_DECODE):
                yield get_model().decode(batch[start : start + _ROWS_PER_DECODE])

    register_pickle_by_value()
    non_null_ids = coalesce(array_compact(top_level_column(ids)), array()).cast(
        "array<int>"
    )
    return df.withColumn("decoded", arrow_udf(decode, "string")(non_null_ids))


class PieceModel:
    """BPE tokenizer built from a model file and validated against the ``sentencepiece`` library."""

    def __init__(self, source: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._library = processor = SentencePieceProcessor(model_proto=source)
        self._ids: dict[str, int] = {}
        self._costs: dict[str, float] = {}
        self._byte_ids = [processor.unk_id()] * 256
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte = int(piece[1:-1], 16)
                self._byte_ids[byte] = piece_id
                surfaces.append(bytes([byte]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self._ids[piece], self._costs[piece] = piece_id, -processor.get_score(
                    piece_id
                )
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
        # Surface forms for the first piece of a text, without the prefix space added by encoding.
        initial_surfaces = list(surfaces)
        for piece_id in self._ids.values():
            initial_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
        self._forms = pa.array([*surfaces, *initial_surfaces, b"\xff"], pa.binary())
        self._is_silent = np.array([not surface for surface in surfaces])
        self._continues = np.array(
            [b"\x80" <= surface < b"\xc0" for surface in surfaces]
        )
        self._ids_of = WordCache(self._merge_words)

    @classmethod
    def on_workers(cls, spark: SparkSession, path: str) -> Callable[[], PieceModel]:
        """Validate a model file and return a getter for the model, cached per worker."""
        source = read_vocabulary(spark, path)
        cls(source).verify()
        return cache_per_worker(spark, source, cls)

    def verify(self) -> None:
        """Raise an error if the model type is unsupported or a piece spans multiple words."""
        pieces = pa.array([piece.replace(SPACE_MARKER, " ") for piece in self._ids])
        _check_matches_reference(
            split_words_with_whitespace(pieces).distinct.to_pylist(), pieces.to_pylist()
        )
        self.decode(self.encode(pa.array([PROBE_TEXT]), add_begin=False, add_end=False))

    def pre_tokenize(self, texts: pa.Array) -> Words:
        """Prefix each non-empty text with a space and split it into words, keeping whitespace."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        return split_words_with_whitespace(prefixed)

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens in each pre-token."""
        return self._merge_words(pre_tokens).value_lengths()

    def encode(self, texts: pa.Array, add_begin: bool, add_end: bool) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words = self.pre_tokenize(texts)
        ids = words.spell_out(self._ids_of(words.distinct))
        _check_matches_reference(
            ids[:1].to_pylist(),
            self._library.encode(texts[:1].to_pylist(), num_threads=1),
        )

        values = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        offset_shifts = np.arange(len(offsets), dtype=np.int32)
        if add_begin:
            values = np.insert(values, offsets[:-1], self._library.bos_id())
            offsets = offsets + offset_shifts
        if add_end:
            values = np.insert(values, offsets[1:], self._library.eos_id())
            offsets = offsets + offset_shifts
        return pa.ListArray.from_arrays(offsets, values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text."""
        values = ids.flatten().to_numpy()
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        surface_ids = values.copy()
        is_empty = self._is_silent[values]
        # A control id emits no text, but still invalidates a multi-byte character it interrupts.
        surface_ids[1:][is_empty[:-1] & self._continues[values[1:]]] = (
            len(self._forms) - 1
        )
        non_empty_positions = np.append(np.flatnonzero(~is_empty), len(values))
        first_positions = non_empty_positions[
            np.searchsorted(non_empty_positions, offsets[:-1])
        ]
        first_positions = first_positions[first_positions < offsets[1:]]
        surface_ids[first_positions] = values[first_positions] + len(self._library)

        data, byte_offsets = to_bytes_and_offsets(self._forms.take(surface_ids))
        texts = _decode_utf8(
            from_bytes_and_offsets(data, byte_offsets[offsets], pa.binary())
        )
        _check_matches_reference(
            texts[:1].to_pylist(),
            [self._library.decode(row) for row in ids[:1].to_pylist()],
        )
        return texts

    def merge(self, word: str) -> list[int]:
        """Apply BPE merges to one word, including its leading whitespace, and return its ids."""
        costs, n_chars = self._costs, len(word)
        word = word.replace(" ", SPACE_MARKER)
        # Doubly linked list of symbols, indexed by start position; -1 marks a merged-away symbol.
        next_pos = list(range(1, n_chars + 1))
        prev_pos = list(range(-1, n_chars))
        heap = [
            (cost, left, left + 1, left + 2)
            for left in range(n_chars - 1)
            if (cost := costs.get(word[left : left + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, left, right, stop = heapq.heappop(heap)
            if next_pos[left] != right or next_pos[right] != stop:
                continue
            next_pos[left], next_pos[right], prev_pos[stop] = stop, -1, left
            if left and (cost := costs.get(word[prev_pos[left] : stop])) is not None:
                heapq.heappush(heap, (cost, prev_pos[left], left, stop))
            if (
                stop < n_chars
                and (cost := costs.get(word[left : next_pos[stop]])) is not None
            ):
                heapq.heappush(heap, (cost, left, stop, next_pos[stop]))

        ids, start = [], 0
        while start < n_chars:
            symbol, start = word[start : next_pos[start]], next_pos[start]
            if symbol in costs:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def _merge_words(self, words: pa.Array) -> pa.ListArray:
        encoded_chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CHECK):
            chunk = words[start : start + _WORDS_PER_CHECK].to_pylist()
            token_ids = [self.merge(word) for word in chunk]
            # The library prefixes every text with a space; a newline separates it from the word.
            reference_ids = self._library.encode(
                [f"\n{word}" for word in chunk], num_threads=1
            )
            _check_matches_reference(token_ids, [ids[2:] for ids in reference_ids])
            encoded_chunks.append(pa.array(token_ids, TOKEN_IDS_TYPE))
        return pa.concat_arrays(encoded_chunks)


def _decode_utf8(byte_strings: pa.Array) -> pa.Array:
    try:
        return byte_strings.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            raw.decode(errors="surrogateescape") for raw in byte_strings.to_pylist()
        )
        return pa.array(
            [text.translate(_SURROGATE_REPLACEMENTS) for text in escaped], pa.string()
        )


def _check_matches_reference(actual: list, expected: list) -> None:
    if actual != expected:
        raise ValueError(
            "the sentencepiece library gives another result; only BPE models with byte fallback"
            " that keep characters and white space as they are can be used"
        )

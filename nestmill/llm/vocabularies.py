"""Load ``tokenizers`` vocabulary files and apply them word by word."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from nestmill.llm.batches import cache_per_worker
from nestmill.llm.words import WordCache, Words, split_words_with_whitespace

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Synthetic text covering the whitespace, casing and characters that tokenizers handle differently.
PROBE_TEXT = "  It's 12345 o'clock.\n\nThe  ﬁrst of the\tÉTÉS,\r\n ① \U0001fae8 x "

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a local path or any URL that Spark supports."""
    if "://" not in path:
        return Path(path).read_bytes()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


class JsonVocabulary:
    """A vocabulary loaded from ``tokenizer.json``. Raises ``ValueError`` if tokens can span words.

    Special tokens are never added, but are recognised when they appear literally in the text.
    """

    def __init__(self, source: bytes) -> None:
        from tokenizers import Tokenizer

        self._library = tokenizer = Tokenizer.from_buffer(source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._merge = tokenizer.model.tokenize
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added_token = re.compile("|".join(longest_first) or "(?!)")
        self._spelling = (
            None
            if any(map(_LATIN_WORD_PATTERN.fullmatch, added_tokens))
            else self._learn_spelling()
        )
        self._ids_of = WordCache(self._encode_words)
        self._pre_tokens_of = WordCache(self.pre_tokens)
        if not self._goes_by_word():
            raise ValueError("the vocabulary's tokens span words")

    @classmethod
    def on_workers(cls, spark: SparkSession, path: str) -> Callable[[], JsonVocabulary]:
        """Return a getter that tasks call to load the vocabulary, cached per worker."""
        return cache_per_worker(spark, read_vocabulary(spark, path), cls)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = split_words_with_whitespace(texts)
        return words.spell_out(self._ids_of(words.distinct))

    def pre_tokenize(self, texts: pa.Array) -> Words:
        """Split each text into pre-tokens."""
        words = split_words_with_whitespace(texts)
        word_pre_tokens = self._pre_tokens_of(words.distinct)
        encoded = word_pre_tokens.values.dictionary_encode()
        text_codes = words.spell_out(
            pa.ListArray.from_arrays(word_pre_tokens.offsets, encoded.indices)
        )
        rows = pc.list_parent_indices(text_codes).to_numpy()
        return Words(
            rows, text_codes.flatten().to_numpy(), encoded.dictionary, len(texts)
        )

    def pre_tokens(self, words: pa.Array) -> pa.ListArray:
        """Split each word into pre-tokens, the normalised spans that are encoded independently.

        An added token is never split and is represented by the empty string.
        """
        word_pre_tokens = (
            (
                [word.translate(self._spelling)]
                if self._is_plain(word)
                else self._split(word)
            )
            for word in words.to_pylist()
        )
        return pa.array(word_pre_tokens, pa.list_(pa.string()), size=len(words))

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of subword tokens in each pre-token."""
        counts = [
            len(self._merge(pre_token)) if pre_token else 1
            for pre_token in pre_tokens.to_pylist()
        ]
        return pa.array(counts, pa.int32())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        token_ids = (
            (
                [token.id for token in self._merge(word.translate(self._spelling))]
                if self._is_plain(word)
                else self._library_ids(word)
            )
            for word in words.to_pylist()
        )
        return pa.array(token_ids, TOKEN_IDS_TYPE, size=len(words))

    def _is_plain(self, word: str) -> bool:
        return (
            self._spelling is not None
            and _LATIN_WORD_PATTERN.fullmatch(word) is not None
        )

    def _learn_spelling(self) -> dict[int, str] | None:
        """Build a translation table for Latin letters and a leading space.

        The table lets most words bypass the library's much slower pre-tokenizer. Return ``None``
        unless it reproduces the library's output for such words as a single pre-token.
        """
        char_map = {
            ord(letter): "".join(self._split(letter)) for letter in _LATIN_LETTERS
        }
        char_map[ord(" ")] = "".join(self._split(" a")).removesuffix(char_map[ord("a")])
        probes = [_LATIN_LETTERS, f" {_LATIN_LETTERS[::-1]}"]
        return (
            char_map
            if all(self._split(p) == [p.translate(char_map)] for p in probes)
            else None
        )

    def _split(self, word: str) -> list[str]:
        segments = self._added_token.split(word)
        split = self._library.pre_tokenizer.pre_tokenize_str
        pre_tokens = [
            pre_token
            for segment in segments
            for pre_token, _ in split(self._normalize(segment))
        ]
        return pre_tokens + [""] * (len(segments) - 1)

    def _library_ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _goes_by_word(self) -> bool:
        """Check per-word encoding against the library on the probe and all multi-word tokens."""
        tokenizer = self._library
        tokens = pa.array(
            [
                tokenizer.decode([token_id], False)
                for token_id in tokenizer.get_vocab().values()
            ]
        )
        texts = [
            PROBE_TEXT,
            *tokens.filter(
                split_words_with_whitespace(tokens).per_row() > 1
            ).to_pylist(),
        ]
        return self.encode(pa.array(texts)).to_pylist() == list(
            map(self._library_ids, texts)
        )

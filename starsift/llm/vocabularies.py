"""Batch text encoding with public tokenizer vocabularies, in bounded memory.

No token in the supported vocabularies spans a *safe boundary*: the position between a visible
character and a space or line feed. Text can therefore be split there and encoded in parts, giving
exactly the same ids as encoding it whole. Long texts are split into segments to keep batch sizes
even, and segments into words so that each word's token ids can be cached. Text in a script without
spaces is split into lines.
"""

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from starsift.llm.batches import (
    BATCH_BYTES,
    rebatch_texts,
    from_buffer,
    lengths_to_offsets,
    lookup_indices,
    to_buffer,
)

SEGMENT_BYTES = 64 * 1024

_CALL_BYTES = 16 * 1024
_MEMO_BYTES = 32 * 1024 * 1024
_SPACE, _LINE_FEED = b" \n"
# SentencePiece's space marker. A literal occurrence in the input is also treated as a space.
_SPACE_MARK = "▁"
# Serialized protobuf "normalizer_spec { add_dummy_prefix: false }", to be appended to a model.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
# GPT-2's pre-tokenization regex. Rank files don't include their pattern.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Non-ASCII characters that a tokenizer may treat as whitespace, as UTF-8 bytes packed into ints.
_MULTIBYTE_WHITESPACE = [
    int.from_bytes(char.encode(), "big")
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace() or char in (_SPACE_MARK, "\N{MONGOLIAN VOWEL SEPARATOR}")
]

# The concatenated token ids of a batch, and the offsets that delimit each text.
Encoded = tuple[np.ndarray, np.ndarray]
BatchEncoder = Callable[[pa.Array], Encoded]


@dataclass(frozen=True)
class SentencePieceVocabulary:
    """A vocabulary loaded from a SentencePiece ``.model`` file."""

    content: bytes = field(repr=False)

    def __post_init__(self) -> None:
        processor, probe = self._processor(), "a  b\n c "
        pieces = processor.id_to_piece(list(range(len(processor))))
        spans_words = re.compile(rf"[^\s{_SPACE_MARK}][\n{_SPACE_MARK}]").search
        if processor.decode(processor.encode(probe)) != probe or any(
            map(spans_words, pieces)
        ):
            raise ValueError(
                "expected a model that keeps white space and has no multi-word pieces"
            )

    def adds_space(self) -> bool:
        """Return whether the tokenizer adds a prefix space to each text. ``encoder`` omits it."""
        return self._processor().encode("a", out_type=str)[0].startswith(_SPACE_MARK)

    def encoder(self) -> BatchEncoder:
        processor = self._processor(_NO_DUMMY_PREFIX)
        return lambda texts: _flatten(processor.encode(_strings(texts), num_threads=1))

    def fallback_ids(self) -> list[int]:
        """Return the unknown and byte-fallback token ids, excluding whitespace bytes."""
        processor = self._processor()
        pieces = [
            f"<0x{byte:02X}>" for byte in range(256) if not bytes([byte]).isspace()
        ]
        return [processor.unk_id(), *processor.piece_to_id(pieces)]

    def _processor(
        self, overrides: bytes = b""
    ) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.content + overrides
        )


@dataclass(frozen=True)
class ByteLevelBPEVocabulary:
    """A byte-level vocabulary loaded from a Hugging Face tokenizers ``.json`` file."""

    content: bytes = field(repr=False)

    def __post_init__(self) -> None:
        config = json.loads(self.content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        consumes_whitespace = any(
            re.search(r"\s", token["content"]) or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        if not is_byte_level or modifies_text or consumes_whitespace:
            raise ValueError(
                "expected a byte-level vocabulary whose tokens spell the text exactly"
            )

    def adds_space(self) -> bool:
        return False

    def encoder(self) -> BatchEncoder:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab_ids = range(tokenizer.get_vocab_size())
        byte_lengths = np.array(
            [len(tokenizer.id_to_token(token_id) or "") for token_id in vocab_ids]
        )
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(added_token.content.encode())

        def encode(texts: pa.Array) -> Encoded:
            # Per-text overhead is high, so concatenate texts that meet at a safe boundary, encode
            # them together, and recover the text offsets from each token's byte length.
            data, offsets = to_buffer(texts)
            boundaries = find_safe_boundaries(data, offsets[[0, -1]])
            merged_texts = from_buffer(data, np.setdiff1d(offsets, boundaries))
            encodings = tokenizer.encode_batch_fast(
                _strings(merged_texts), add_special_tokens=False
            )
            ids, _ = _flatten([encoding.ids for encoding in encodings])
            return ids, np.searchsorted(lengths_to_offsets(byte_lengths[ids]), offsets)

        return encode

    def fallback_ids(self) -> list[int]:
        """Return the ids of tokens that contain an incomplete UTF-8 character."""
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        vocab_ids = range(tokenizer.get_vocab_size())
        return [
            token_id
            for token_id in vocab_ids
            if "\N{REPLACEMENT CHARACTER}" in tokenizer.decode([token_id])
        ]


@dataclass(frozen=True)
class TiktokenVocabulary:
    """A ``.tiktoken`` rank file built for GPT-2's split pattern, with no special tokens."""

    content: bytes = field(repr=False)

    def adds_space(self) -> bool:
        return False

    def encoder(self) -> BatchEncoder:
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks(),
            special_tokens={},
        )
        return lambda texts: _flatten(
            list(map(encoding.encode_ordinary, _strings(texts)))
        )

    def fallback_ids(self) -> list[int]:
        """Return the ids of tokens that contain an incomplete UTF-8 character."""
        texts = {
            rank: token.decode(errors="replace")
            for token, rank in self._ranks().items()
        }
        return [
            rank for rank, text in texts.items() if "\N{REPLACEMENT CHARACTER}" in text
        ]

    def _ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self.content.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}


Vocabulary = SentencePieceVocabulary | ByteLevelBPEVocabulary | TiktokenVocabulary


def read_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Read the tokenizer file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The content is serialized with the job, so executors don't need a local copy of the file.
    """
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
    class_by_suffix = {
        ".model": SentencePieceVocabulary,
        ".json": ByteLevelBPEVocabulary,
        ".tiktoken": TiktokenVocabulary,
    }
    if path.suffix not in class_by_suffix:
        raise ValueError(
            f"expected a .model, .json or .tiktoken tokenizer file: {path}"
        )
    return class_by_suffix[path.suffix](path.read_bytes())


def _strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _flatten(id_lists: list[list[int]]) -> Encoded:
    offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    return np.fromiter(chain.from_iterable(id_lists), np.int32), offsets


def find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte positions within a buffer's texts where they can be safely split."""
    is_boundary = np.append((data == _SPACE) | (data == _LINE_FEED), False)
    is_boundary[1:] &= data > _SPACE
    is_boundary[offsets] = False
    after_multibyte = 1 + np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    preceding_bytes = np.zeros_like(after_multibyte)
    for i in range(3):
        preceding_bytes += data.take(after_multibyte - 1 - i, mode="clip").astype(
            int
        ) << (8 * i)
        is_boundary[
            after_multibyte[np.isin(preceding_bytes, _MULTIBYTE_WHITESPACE)]
        ] = False
    return np.flatnonzero(is_boundary)


def _split_segments(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at ``split_points``, returning the segments and each text's segment offsets."""
    n_splits_before = np.searchsorted(split_points, offsets)
    segments = from_buffer(data, np.insert(split_points, n_splits_before, offsets))
    return segments, n_splits_before + np.arange(len(offsets))


class Encoder:
    """Encodes texts without BOS, EOS or padding tokens. Nulls are encoded as empty strings.

    Created on the driver and serialized to the executors, where it loads the tokenizer lazily.
    A span of text with no safe boundary is passed to the tokenizer unsplit.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        batch_bytes: int = BATCH_BYTES,
        segment_bytes: int = SEGMENT_BYTES,
    ):
        self._vocabulary = vocabulary
        self._adds_space = vocabulary.adds_space()
        self._batch_bytes = batch_bytes
        self._segment_bytes = segment_bytes
        self._library: BatchEncoder | None = None
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))
        self._n_lasting = 0

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        segments, segment_offsets = self._segments(texts)
        lengths = [np.zeros(0, np.int64)]
        for cache_indices, word_offsets in self._look_up(segments):
            word_lengths = self._ids.value_lengths().to_numpy()[cache_indices]
            lengths.append(np.diff(lengths_to_offsets(word_lengths)[word_offsets]))
        return np.diff(lengths_to_offsets(np.concatenate(lengths))[segment_offsets])

    def ids(self, texts: pa.Array) -> Encoded:
        segments, segment_offsets = self._segments(texts)
        ids = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int64)]
        for cache_indices, word_offsets in self._look_up(segments):
            encoded_words = self._ids.take(cache_indices)
            ids.append(encoded_words.values.to_numpy())
            lengths.append(np.diff(encoded_words.offsets.to_numpy()[word_offsets]))
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(lengths))[segment_offsets],
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split long texts at the first safe boundary after each multiple of ``segment_bytes``."""
        data, offsets = to_buffer(texts)
        if self._adds_space:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], _SPACE)
            offsets = offsets + lengths_to_offsets(has_text)
        split_points = [np.zeros(0, np.int64)]
        for text_index in np.flatnonzero(np.diff(offsets) > self._segment_bytes):
            start, end = offsets[text_index : text_index + 2]
            boundaries = find_safe_boundaries(
                data[start:end], np.array([0, end - start])
            )
            split_points.append(
                start
                + boundaries[np.diff(boundaries // self._segment_bytes, prepend=0) > 0]
            )
        return _split_segments(data, offsets, np.concatenate(split_points))

    def _look_up(self, segments: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each word's cache index and each segment's word offsets, one batch at a time."""
        for batch in rebatch_texts([segments], self._batch_bytes):
            self._trim()
            data, offsets = to_buffer(batch)
            words, word_offsets = _split_segments(
                data, offsets, find_safe_boundaries(data, offsets)
            )
            dict_encoded = words.dictionary_encode()
            # Build the hash table on the batch side, which has fewer words than the cache.
            batch_indices = lookup_indices(self._words, dict_encoded.dictionary)
            cache_indices = np.full(len(dict_encoded.dictionary), -1)
            cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
                batch_indices >= 0
            )
            is_cache_miss = cache_indices < 0
            cache_indices[is_cache_miss] = len(self._words) + np.arange(
                is_cache_miss.sum()
            )
            self._learn(dict_encoded.dictionary.filter(is_cache_miss))
            yield cache_indices[dict_encoded.indices.to_numpy()], word_offsets

    def _learn(self, words: pa.Array) -> None:
        self._library = self._library or self._vocabulary.encoder()
        id_arrays = [self._ids]
        for batch in rebatch_texts([words], _CALL_BYTES):
            ids, offsets = self._library(batch)
            id_arrays.append(pa.LargeListArray.from_arrays(offsets, ids))
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(id_arrays)

    def _trim(self) -> None:
        """Evict the newest entries when the cache is full, since frequent words appear early."""
        if self._words.nbytes + self._ids.nbytes <= _MEMO_BYTES:
            self._n_lasting = len(self._words)
        self._words, self._ids = (
            self._words[: self._n_lasting],
            self._ids[: self._n_lasting],
        )


def broadcast_encoder(encoder: Encoder) -> Callable[[], Encoder]:
    """Share an encoder and its cache across successive tasks on the same Python worker.

    A worker keeps its copy of a broadcast value for as long as its tasks use it.
    """
    worker_state = SparkSession.active().sparkContext.broadcast({})
    return lambda: worker_state.value.setdefault("encoder", encoder)

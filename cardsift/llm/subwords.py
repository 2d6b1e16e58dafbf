"""Encode text as subword ids using a pretrained ``tokenizers`` file, deduplicating words before tokenization."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from cardsift.llm.arrays import RaggedArray

TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 1 << 22
LONGEST_PLAIN_WORD = 200

# The byte-level BPE pre-tokenization pattern, and the bytes that tokenizer files store unescaped.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class SubwordEncoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges whitespace with the preceding visible character, so texts are split at those
    boundaries and each distinct chunk in a batch is tokenized once. Plain words are encoded with ``tiktoken``, which
    applies the same merges several times faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        config = json.loads(definition)
        ranks = _merge_ranks(config, self._tokenizer)
        self._merger = ranks and tiktoken.Encoding(
            "own", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        # Flag bytes that must bypass tiktoken: it may use a different Unicode version and lacks the added tokens.
        self._is_unusual = np.arange(256) >= 0xE0
        self._is_unusual[
            [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = True

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return one row of token ids per text. Texts must be valid UTF-8."""
        content = RaggedArray.from_binary(texts)
        if not self._merger:
            return self._encode_each(content)
        is_boundary = np.zeros(len(content.values) + 1, bool)
        is_boundary[2:-1] = _ends_with_visible_char(
            content.values[:-2], content.values[1:-1]
        ) & _is_space_or_newline(content.values[2:])
        is_boundary[content.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = pc.dictionary_encode(
            RaggedArray(content.values, boundaries).to_binary()
        )
        chunks = RaggedArray.from_binary(encoded.dictionary)

        is_plain = self._is_plain_word(chunks)
        plain_ids = self._encode_together(
            RaggedArray.from_binary(encoded.dictionary.filter(is_plain))
        )
        fallback_ids = self._encode_each(
            RaggedArray.from_binary(encoded.dictionary.filter(~is_plain))
        )
        combined = RaggedArray.of_lengths(
            np.append(plain_ids.values, fallback_ids.values),
            np.append(plain_ids.lengths, fallback_ids.lengths),
        )
        chunk_to_row = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        ids = RaggedArray.from_binary(
            combined.to_binary().take(chunk_to_row.take(encoded.indices.to_numpy())),
            TOKEN_ID_DTYPE,
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, content.offsets)]
        )

    def _is_plain_word(self, chunks: RaggedArray) -> np.ndarray:
        """Return a mask of short chunks with no flagged bytes and a safe token boundary at both ends.

        These chunks can be concatenated in any order without changing their tokenization.
        """
        content = chunks.values
        starts = chunks.offsets[:-1]
        ends = chunks.offsets[1:]
        is_supported = chunks.keep(self._is_unusual.take(content)).lengths == 0
        has_safe_boundaries = _is_space_or_newline(
            content[starts]
        ) & _ends_with_visible_char(content[ends - 2], content[ends - 1])
        return (
            is_supported & has_safe_boundaries & (chunks.lengths <= LONGEST_PLAIN_WORD)
        )

    def _encode_together(self, words: RaggedArray) -> RaggedArray:
        ids = self._merger.encode_to_numpy(
            words.values.tobytes().decode(), disallowed_special=()
        ).astype(TOKEN_ID_DTYPE)
        return RaggedArray(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes.take(ids)), words.offsets, "right"
            ),
        )

    def _encode_each(self, texts: RaggedArray) -> RaggedArray:
        strings = (texts[row].tobytes().decode() for row in range(len(texts)))
        rows = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            )
            for text in strings
        ]
        return RaggedArray.of_lengths(
            np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *rows]), list(map(len, rows))
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> SubwordEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return SubwordEncoder(definition)


def _merge_ranks(definition: dict, tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map token bytes to ids for a standard byte-level BPE tokenizer; otherwise return an empty dict.

    Merging by the resulting token's id is equivalent to following the merge list, provided that ids increase along
    that list and every token's bytes encode back to that token.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    unsupported = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token["rstrip"] or token["content"].split() != [token["content"]]
        for token in added_tokens
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported)
    ):
        return {}

    escaped_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(escaped_bytes, 256)
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or any(
        [part.value for part in tokenizer.model.tokenize(t)] != [t] for t in tokens
    ):
        return {}
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _is_space_or_newline(byte: np.ndarray) -> np.ndarray:
    return (byte == ord(" ")) | (byte == ord("\n"))


def _ends_with_visible_char(prev_byte: np.ndarray, last_byte: np.ndarray) -> np.ndarray:
    """Check whether each byte pair ends with visible ASCII or U+00C0 to U+07FF. Neither range contains whitespace."""
    return ((last_byte > 0x20) & (last_byte < 0x7F)) | (
        (prev_byte >= 0xC3) & (last_byte >= 0x80)
    )

"""Word tokenization and n-gram hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cardsift.llm.arrays import RaggedArray, ranges, mix64

# Maps upper-case letters to A, lower-case letters and non-ASCII bytes to a, and digits to 0.
_WORD_SHAPE_TABLE = bytes(
    ord(
        "a"
        if byte > 127 or char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )
    for byte, char in enumerate(map(chr, range(256)))
)


def translate_bytes(texts: pa.Array, table: bytes, squeeze: bool = False) -> pa.Array:
    """Replace every byte with its entry in ``table``. With ``squeeze``, collapse runs of identical output bytes."""
    content = RaggedArray.from_binary(texts)
    content = RaggedArray(
        np.frombuffer(content.values.tobytes().translate(table), np.uint8),
        content.offsets,
    )
    return (content.squeezed() if squeeze else content).to_binary().view(pa.string())


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Tokenize a batch, returning its vocabulary and each text's words as vocabulary indices."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(token_lists.flatten())
    words = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), pc.list_value_length(token_lists).to_numpy()
    )
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return encoded.dictionary, (
        words if is_word.all() else words.keep(is_word[words.values])
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def hash_words(texts: pa.Array) -> RaggedArray:
    vocabulary, words = split_words(texts)
    return words.through(hash_strings(vocabulary))


def hash_word_shapes(texts: pa.Array) -> RaggedArray:
    """Hash the shape of each word. For example, ``Hello!!`` and ``Bye!`` both have the shape ``Aa!``."""
    return hash_words(translate_bytes(texts, _WORD_SHAPE_TABLE, squeeze=True))


def ngrams(tokens: RaggedArray, n: int) -> RaggedArray:
    """Return 64-bit hashes of each row's n-grams. A non-empty row shorter than ``n`` produces one padded n-gram."""
    lengths = tokens.lengths
    padded_starts = tokens.offsets[:-1] + (n - 1) * np.arange(len(tokens))
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], n - 1), 0)
    hashes = np.zeros(max(len(padded) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    return RaggedArray.of_lengths(hashes[ranges(padded_starts, counts)], counts)


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingles of ``shingle_size`` ASCII-lower-cased words, as sorted hashes."""
    shingles = ngrams(hash_words(pc.ascii_lower(texts)), shingle_size)
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.squeezed()

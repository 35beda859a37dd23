"""Batch encoding of texts to token ids, using a byte-level BPE tokenizer file from the ``tokenizers`` library.

These tokenizers never merge across the start of a word, so each distinct word in a batch is encoded only once, by
``tiktoken`` with the file's vocabulary, and the ids are gathered back into text order. This produces the same ids as
``tokenizers`` and is several times faster.
"""

import json
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from shelfsearch.llm.words import offsets

ID_TYPE = np.dtype("<u4")
# Pre-tokenization regex that a byte-level tokenizer uses to split text before applying BPE merges.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# Longer words fall back to ``tokenizers``, which encodes them without risking a stack overflow.
_LONG_WORD_BYTES = 4096


def read_tokenizer(path: str) -> tuple[str, dict[bytes, int]]:
    """Load the ``BytePairEncoder`` arguments: the tokenizer JSON and a bytes-to-id map of non-special tokens."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not (
        spec["normalizer"] or pre_tokenizer.get("add_prefix_space")
    )
    if (spec["model"]["type"], pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ) or not is_plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    # The vocabulary stores printable, non-space bytes as is and remaps the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    special_ids = {token["id"] for token in spec["added_tokens"]}
    vocab = (
        (token, token_id)
        for token, token_id in spec["model"]["vocab"].items()
        if token_id not in special_ids
    )
    return tokenizer_json, {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab
    }


class BytePairEncoder:
    """BPE encoder that emits no special tokens. Special token strings in the input are encoded as plain text."""

    def __init__(self, tokenizer_json: str, ids: dict[bytes, int]):
        self._content = tokenizer_json
        self._exhaustive: Tokenizer | None = None
        self._quick = tiktoken.Encoding(
            "byte_pairs",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ids,
            special_tokens={},
        )
        self._n_bytes = np.zeros(max(ids.values()) + 1, np.int32)
        self._n_bytes[list(ids.values())] = list(map(len, ids))

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 ``texts`` and return the concatenated token ids and the offsets that delimit each text."""
        data = np.frombuffer(b"".join([*texts, b"\n"]), np.uint8)
        is_whitespace_lead = np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))
        text_offsets = offsets([len(text) for text in texts])
        is_split = data == ord(" ")
        space_indices = np.flatnonzero(is_split)
        is_split[space_indices[is_whitespace_lead[data[space_indices + 1]]]] = False
        text_starts = text_offsets[:-1][
            ~is_split[text_offsets[:-1]] & (np.diff(text_offsets) > 0)
        ]
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)

        words = split_to_binary_array(data, splits).dictionary_encode()
        codes = words.indices.to_numpy()
        encoded = self._encode_words(
            words.dictionary, codes[np.searchsorted(splits, text_starts)]
        ).take(words.indices)
        byte_offsets, ids = _get_offsets_and_data(encoded)
        return (
            np.frombuffer(ids, ID_TYPE),
            byte_offsets[np.searchsorted(splits, text_offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(
        self, words: pa.LargeBinaryArray, no_space_idx: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Return each word's token ids, encoding in chunks. A word with no separating space starts a new chunk."""
        word_offsets, data = _get_offsets_and_data(words)
        is_long = np.diff(word_offsets) > _LONG_WORD_BYTES
        long_idx = np.flatnonzero(is_long)
        id_chunks = [np.empty(0, ID_TYPE)]
        for start, stop in pairwise(
            np.unique(
                np.concatenate([[0, len(words)], no_space_idx, long_idx, long_idx + 1])
            )
        ):
            chunk = data[word_offsets[start] : word_offsets[stop]].to_pybytes().decode()
            id_chunks.append(
                self._encode_long(chunk)
                if is_long[start]
                else self._quick.encode_to_numpy(chunk)
            )
        ids = np.concatenate(id_chunks)
        return split_to_binary_array(
            ids, np.searchsorted(offsets(self._n_bytes[ids]), word_offsets)
        )

    def _encode_long(self, word: str) -> np.ndarray:
        if self._exhaustive is None:
            self._exhaustive = Tokenizer.from_str(self._content)
            self._exhaustive.encode_special_tokens = True
        return np.array(
            self._exhaustive.encode_batch_fast([word], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


def split_to_binary_array(
    values: np.ndarray, splits: np.ndarray
) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary array of the slices of ``values`` between consecutive ``splits``."""
    buffers = [None, pa.py_buffer(splits * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)


def _get_offsets_and_data(values: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    _, byte_offsets, data = values.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64, len(values) + 1)
    return byte_offsets, data[: byte_offsets[-1]]

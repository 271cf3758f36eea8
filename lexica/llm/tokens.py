"""Token ids of texts by a public byte-level BPE vocabulary.

The vocabulary is a rank file of the tiktoken library.  ``byte_bpe_50k.tiktoken``
gives the same ids as ``byte_bpe_50k.json`` does in the tokenizers library, in a
fifth of the time.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

END_ID = 0  # follows the ids of every document
# How the vocabulary cuts a text into words, numbers, marks and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file's bytes; by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR.

    The caller reads the file once and sends its bytes to the tasks, so
    executors need no copy of it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _encoding(vocabulary: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(text: str | None, vocabulary: bytes) -> np.ndarray:
    """The text's ids as unsigned 32-bit integers, then ``END_ID``; a null text is an empty one.

    The name of a special token inside a text is encoded like any other text.
    """
    encoding = _encoding(vocabulary)
    try:
        ids = encoding.encode_to_numpy(text, disallowed_special=()) if text else []
    except ValueError:  # the library's own splitting gives up on very long runs of white space
        ids = [id_ for piece in regex.findall(SPLIT, text) for id_ in encoding._encode_single_piece(piece)]
    return np.append(np.asarray(ids, "<u4"), np.uint32(END_ID))


def id_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrays of ids as one Arrow column of integer lists."""
    bounds = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.zeros(0, "<u4")
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.astype("<i4"), pa.int32()))

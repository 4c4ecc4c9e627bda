"""A common interface to pretrained token vocabularies that returns each token's offsets.

Offsets are in UTF-8 bytes, since a byte-level token may contain only part of a character.
"""

import base64
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenisation pattern and document separator used by the public byte-level BPE vocabularies.
# Very long whitespace runs are matched in chunks to avoid overflowing the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


class Tokens(NamedTuple):
    """Token `ids` with their start and end byte offsets. Both offset arrays are non-decreasing."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class RankVocabulary:
    """A byte-level vocabulary loaded from a `.tiktoken` file.

    Tokens cover the text without gaps or overlaps, so offsets are derived from token lengths. The
    document separator and then the `special_tokens` are assigned the ids after the last rank.
    """

    def __init__(
        self, path: str, special_tokens: Sequence[str], pattern: str = SPLIT_PATTERN
    ):
        self.controls = list(dict.fromkeys([END_OF_TEXT, *special_tokens]))
        self._listing = Path(path).read_bytes()
        self._pattern = pattern

    def __getstate__(self) -> dict:
        return {
            name: getattr(self, name) for name in ("controls", "_listing", "_pattern")
        }

    def encode(self, text: str) -> Tokens:
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        token_lengths = self._sizes.take(ids)
        ends = token_lengths.cumsum()
        return Tokens(ids, ends - token_lengths, ends)

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self._pieces.__getitem__, ids)).decode(errors="replace")

    def id_of(self, token: str) -> int:
        return self._pieces.index(token.encode())

    @cached_property
    def _pieces(self) -> list[bytes]:
        """Token bytes indexed by id. Ids missing from the file map to empty bytes."""
        fields = [line.partition(b" ") for line in self._listing.splitlines() if line]
        tokens_by_rank = {
            int(rank): base64.b64decode(encoded_token)
            for encoded_token, _, rank in fields
        }
        regular_tokens = [
            tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
        ]
        return regular_tokens + [
            special_token.encode() for special_token in self.controls
        ]

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.fromiter(map(len, self._pieces), np.int64)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        regular_tokens = self._pieces[: -len(self.controls)]
        return tiktoken.Encoding(
            "ranks",
            pat_str=self._pattern,
            mergeable_ranks={
                token: rank for rank, token in enumerate(regular_tokens) if token
            },
            special_tokens={
                token: token_id
                for token_id, token in enumerate(self.controls, len(regular_tokens))
            },
        )


class JsonVocabulary:
    """A vocabulary loaded from a `tokenizers` JSON file of any model, plus `special_tokens`."""

    def __init__(self, path: str, special_tokens: Sequence[str]):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._tokenizer.add_special_tokens(list(special_tokens))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.controls = [token.content for token in added_tokens if token.special]

    def encode(self, text: str) -> Tokens:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        text_bytes = np.frombuffer(text.encode(), np.uint8)
        char_to_byte_offset = np.append(
            np.flatnonzero(text_bytes & 0xC0 != 0x80), len(text_bytes)
        )
        starts, ends = char_to_byte_offset[
            np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        ]
        return Tokens(np.array(encoding.ids, np.int32), starts, ends)

    def decode(self, ids: Sequence[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)

    def id_of(self, token: str) -> int:
        return self._tokenizer.token_to_id(token)


def load_vocabulary(
    path: str, special_tokens: Sequence[str]
) -> RankVocabulary | JsonVocabulary:
    """Load a vocabulary based on its file extension. Tasks receive its contents, not its path."""
    return (RankVocabulary if path.endswith(".tiktoken") else JsonVocabulary)(
        path, special_tokens
    )

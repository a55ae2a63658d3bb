"""Token ids of whole texts."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


SPECIAL = {"<|endoftext|>": 50256}  # ids that the rank file leaves free
LONG_SPACE = re.compile(r"\s{1000,}")
MOST_SPACE = 100_000  # white-space characters in a row that the fast encoder is given


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Byte-level BPE ids of texts; none are added, and the name of a special token inside a text is that token.

    ``file`` holds the vocabulary as ranks, which are the ids. Texts with very long white space are
    encoded by the tokenizer of the same name that ends in ``.json``: slower, with equal ids.
    """

    def __init__(self, file: str):
        import tiktoken

        with open(file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self._json_file, self._patient = os.path.splitext(file)[0] + ".json", None
        #: Whether an id's token ends a sentence or a line.
        self.ends_sentence = np.zeros(max([*ranks.values(), *SPECIAL.values()]) + 1, bool)
        self.ends_sentence[[i for token, i in ranks.items() if token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")]] = True

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of one text as unsigned 32-bit numbers (none for a missing text)."""
        if not text:
            return np.array([], np.uint32)
        if len(text) > MOST_SPACE and any(len(run) > MOST_SPACE for run in LONG_SPACE.findall(text)):
            return np.array(self._patient_encoder().encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self._bpe.encode(text, allowed_special="all"), np.uint32)

    def _patient_encoder(self):
        if self._patient is None:
            from tokenizers import Tokenizer

            self._patient = Tokenizer.from_file(self._json_file)
        return self._patient

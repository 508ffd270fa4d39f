"""Fast exact encoding of whole texts with a public tokenizer file.

Both tokenizers used here never join characters across the gap between a word
and the white space after it, so a text's tokens are those of its words in
turn. Each worker remembers the words it has met, which spares most of the
work, since most words of a text are frequent ones.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

from reachplan.llm.common import Memo

#: Words whose ids a worker remembers. Each 100,000 take 17 MB and spare encoding the rarer words again and again.
REMEMBERED = 200_000
GAP_AND_WORD = re.compile(r"\s*\S+|\s+")
LONG_GAP = re.compile(r"\s\s")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def id_bytes(path: str) -> Callable[[str], bytes]:
    """Encoder of a byte-level BPE file: text to little-endian unsigned 32-bit ids."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(word: str) -> bytes:
        if len(word) > 2 and word[-1] in ".," and word[-2].isalpha():
            return memo[word[:-1]] + memo[word[-1]]  # a mark after a letter is always a token of its own
        own = tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(own)}I", *own)

    memo = Memo(encode, REMEMBERED)

    def ids(text: str) -> bytes:
        if "\0" in text or LONG_GAP.search(text):
            words = GAP_AND_WORD.findall(text)
        else:
            words = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        return b"".join(map(memo.__getitem__, words))

    return ids


@lru_cache(maxsize=1)
def piece_counter(path: str) -> Callable[[str], int]:
    """Token counter of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(k) for k in range(model.get_piece_size()))
    by_word = not any("▁" in p.lstrip("▁") for p in pieces) and model.normalize("a  ﬁ b") == "▁a▁▁ﬁ▁b"
    memo = Memo(lambda word: len(model.encode(word)))

    def count(text: str) -> int:
        if not by_word or "  " in text or "▁" in text or text[:1] in ("", " ") or text[-1] == " ":
            return len(model.encode(text))
        return sum(map(memo.__getitem__, text.split(" ")))

    return count

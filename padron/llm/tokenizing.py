"""Token ids of whole texts, as a file of the ``tokenizers`` library gives them."""

from __future__ import annotations

import functools
import os
import re

import numpy as np

_SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"
_UNUSUAL = re.compile(r"[^\t\n\r -~À-ÖØ-öø-ɏ]|<\|")
_CONTRACTION = re.compile(rb"(?<![!-/:-@\[-`{-~])'(?:[stmd]|re|ve|ll)")
_BLANK, _LETTER, _DIGIT, _SIGN = range(4)
_KINDS = bytes(
    _BLANK if b <= 32 else _LETTER if b >= 128 or chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN
    for b in range(256))
_NO_BLANKS = bytes(0 if b <= 32 else b for b in range(256))


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts as the ``tokenizers`` file ``path`` does, without special tokens.

    For a lower-casing tokenizer with word ends, texts in Latin letters take a
    short way with the same ids: they are cut into words here, and the file's
    vocabulary merges them through ``tiktoken``, with a blank for the word end.
    Merging by vocabulary order equals merging by the file's pairs if every
    entry encodes to itself, which is checked on loading.  Other texts (other
    scripts, control characters, special-token marks) and other kinds of
    tokenizer go through ``tokenizers``.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            head = file.read(20_000)
        known = all(part in head for part in ('"Lowercase"', _SPLIT_RULE.replace("\\", "\\\\"), _WORD_END))
        self.merges = self._merges() if known else None

    def _merges(self):
        import tiktoken

        letters, ranks = byte_letters(), {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        for entry, number in vocabulary.items():
            body = entry.removesuffix(_WORD_END) or entry
            ranks[bytes(letters[c] for c in body) + b" " * (body != entry)] = number
        whole = [(e, n) for e, n in vocabulary.items() if n >= 512]
        if any([t.id for t in self.tokenizer.model.tokenize(entry.removesuffix(_WORD_END))] != [number]
               for entry, number in whole if entry.endswith(_WORD_END)):
            return None
        return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text (null: none) as little-endian unsigned 32-bit integers."""
        if not text:
            return np.empty(0, "<u4")
        if self.merges is None or _UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        data = text.lower().encode()
        kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
        ends = kinds == _DIGIT
        ends[:-1] |= kinds[1:] != kinds[:-1]
        ends[-1] = True
        for match in _CONTRACTION.finditer(data) if b"'" in data else ():
            ends[match.start() : match.end()] = False
            ends[match.end() - 1] = True
        # Each byte is followed by a blank if a word ends there; zeros are dropped.
        marked = np.empty((len(kinds), 2), np.uint8)
        marked[:, 0] = np.frombuffer(data.translate(_NO_BLANKS), np.uint8)
        marked[:, 1] = (ends & (kinds != _BLANK)).view(np.uint8) << 5
        return np.array(self.merges.encode_ordinary(marked.tobytes().translate(None, b"\0").decode()), "<u4")


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(path)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

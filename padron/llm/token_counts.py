"""Token counts of documents that stay right under edits, without encoding whole texts again."""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A byte-level tokenizer's words never reach from another character into a
# blank after it, so texts cut there have the same tokens as their parts.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # the ranks' own split
_CUT = re.compile(r"(?<=\S)(?= )")


class TokenTree:
    """A text in segments under a tree of character and token sums."""

    def __init__(self, text: str, count: Callable[[str], int], segment: int = 512) -> None:
        self.count, self.encoded = count, 0
        self.texts, start = [], 0
        while len(text) - start > segment and (cut := _CUT.search(text, start + segment)):
            self.texts.append(text[start : cut.start()])
            start = cut.start()
        self.texts.append(text[start:])
        self.leaves = 1 << (len(self.texts) - 1).bit_length()
        self.characters, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for i, part in enumerate(self.texts):
            self.characters[self.leaves + i], self.tokens[self.leaves + i] = len(part), count(part)
        for sums in (self.characters, self.tokens):
            for i in range(self.leaves - 1, 0, -1):
                sums[i] = sums[2 * i] + sums[2 * i + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(self.texts)

    def _leaf(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and the character's place in it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if place >= self.characters[node] and self.characters[node + 1]:
                place -= self.characters[node]
                node += 1
        return node - self.leaves, place

    def _set(self, leaf: int, text: str) -> None:
        self.texts[leaf] = text
        node = leaf + self.leaves
        self.characters[node], self.tokens[node] = len(text), self.count(text) if text else 0
        self.encoded += len(text)
        while node > 1:
            node //= 2
            for sums in (self.characters, self.tokens):
                sums[node] = sums[2 * node] + sums[2 * node + 1]

    def edit(self, start: int, stop: int, new: str) -> None:
        """Replaces the characters from ``start`` to ``stop`` (exclusive) by ``new``.

        Encodes the touched segments again, and a neighbour where the edit
        removed the cut between them.
        """
        start = max(0, min(start, self.characters[1]))
        stop = max(start, min(stop, self.characters[1]))
        first, before = self._leaf(start)
        last, after = self._leaf(stop)
        text = self.texts[first][:before] + new + self.texts[last][after:]
        while first > 0 and not (text[:1] == " " and not self.texts[first - 1][-1:].isspace() and self.texts[first - 1]):
            first -= 1
            text = self.texts[first] + text
        while last + 1 < len(self.texts) and (not text or text[-1].isspace() or not self.texts[last + 1]):
            last += 1
            text += self.texts[last]
        for leaf in range(first + 1, last + 1):
            if self.texts[leaf]:
                self._set(leaf, "")
        self._set(first, text)


@functools.cache
def token_counter(path: str) -> Callable[[str], int]:
    """Counts a text's tokens by a byte-level rank file (``.tiktoken``); one per worker process."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def edited_token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, n_tokens_edited, n_chars_encoded`` after each document's ``edits``.

    ``edits`` is an array of ``start``, ``stop`` (exclusive) and ``text``,
    applied in order, each to the text that the ones before it left; places
    beyond the text mean its end.  ``n_chars_encoded`` counts the characters
    encoded again.  A null text is empty, null edits are none, a null
    replacement is empty and a null place is 0.  Repeated rows are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batches:
            rows = []
            for text, edits in zip(batch["text"], batch["edits"].to_pylist()):
                tree = TokenTree(text.as_py() or "", counter)
                before = tree.n_tokens
                for edit in edits or []:
                    if edit is not None:
                        tree.edit(edit["start"] or 0, edit["stop"] or 0, edit["text"] or "")
                rows.append((before, tree.n_tokens, tree.encoded))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3))],
                names=["doc_id", "n_tokens", "n_tokens_edited", "n_chars_encoded"])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "edits")
    return columns.mapInArrow(count, "doc_id long, n_tokens long, n_tokens_edited long, n_chars_encoded long")

"""Byte-pair encoding and decoding of texts with a given byte-level vocabulary.

The encoding of a prefix is the encoding of a shorter prefix and one more token.  Exactly one
token that ends the prefix fits there: the one that byte-pair merges would never join or split
across its left edge.  So a prefix is fully described by its last token.  Distinct words form a
trie; walking it depth first computes the last token of every shared prefix once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.words import slices

#: How byte-level vocabularies of this kind split a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NOT_BY_SPACE = re.compile(r"\s\s|\0")
_KNOWN = 300_000  # chunks that one Python worker remembers before it starts afresh
_TEXTS = 1024  # texts whose new words are encoded together
_SLICE_BYTES = 1 << 20  # of texts whose tokens are held together


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file: printable ones stand for themselves."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` with these starts and lengths, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class BytePairCoder:
    """Encodes and decodes texts; words it has met are remembered up to a bound."""

    def __init__(self, vocabulary_json: str):
        """Takes the text of a tokenizer file with a byte-level BPE model."""
        described = json.loads(vocabulary_json)
        as_byte = _byte_characters()

        def to_bytes(token: str) -> bytes:
            return bytes(as_byte[c] for c in token)

        ids = {to_bytes(t): i for t, i in described["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # merged token -> rank, left, right
        for rank, merge in enumerate(described["model"]["merges"]):
            left, right = map(to_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            pair = ids[left], ids[right]
            self.merge_rank[pair] = rank
            self.parts.setdefault(ids[left + right], (rank, *pair))
        # A token whose own parts would be merged in another way never ends a prefix.
        self.ids = {t: i for t, i in ids.items()
                    if i not in self.parts or self._fits(*self.parts[i][1:], self.parts[i][0])}
        self.longest = max(map(len, self.ids))
        by_id = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self._forget()

    def _forget(self) -> None:
        self.fits_after: dict[int, bool] = {}
        self.chunk_index = {text: i for i, text in enumerate(self.special)}
        self.chunk_ids = np.array(list(self.special.values()), np.int32)
        self.chunk_lengths = np.ones(len(self.special), np.int64)

    def _fits(self, left: int, right: int, joined_at: float = float("inf")) -> bool:
        """Whether no merge of rank below ``joined_at`` crosses the edge between two tokens.

        Goes back in time: undoes the latest merge on either side of the edge and asks whether
        the pieces that then met there would have been merged first.  Of equal merges, the
        leftmost is done first.
        """
        limit = joined_at
        while True:
            crossing = self.merge_rank.get((left, right))
            if crossing is not None and crossing < limit:
                return False
            left_rank = self.parts[left][0] if left in self.parts else -1
            right_rank = self.parts[right][0] if right in self.parts else -1
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                limit, left = left_rank, self.parts[left][2]
            else:
                limit, right = right_rank + 0.5, self.parts[right][1]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Encodes distinct words by walking the trie they form: in sorted order, depth first."""
        token_of, known_fit, longest = self.ids.get, self.fits_after, self.longest
        last, starts, path, encoded = [0], [0], b"", {}  # for each prefix on the path

        def follows(start: int, token: int | None) -> bool:
            """Whether a token can end a prefix in which it starts at ``start``."""
            if token is None or not start:
                return token is not None
            edge = last[start] << 32 | token
            if edge not in known_fit:
                known_fit[edge] = self._fits(last[start], token)
            return known_fit[edge]

        for word, text in sorted([(w.encode("utf-8", "replace"), w) for w in words]):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], starts[shared + 1:]
            start = starts[shared]
            for end in range(shared + 1, len(word) + 1):
                token = token_of(word[start:end])  # the last token goes on, most often
                if not follows(start, token):
                    for start in range(end - 1, max(-1, end - longest - 1), -1):
                        token = token_of(word[start:end])
                        if follows(start, token):
                            break
                last.append(token)
                starts.append(start)
            path, end, tokens = word, len(word), []
            while end:
                tokens.append(last[end])
                end = starts[end]
            encoded[text] = tokens[::-1]
        return encoded

    def _chunks(self, text: str) -> list[str]:
        """The words and special tokens of a text."""
        parts = [text]
        for special in self.special:
            if special in text:
                parts = [x for p in parts for piece in p.split(special) for x in (piece, special)][:-1]
        return [c for p in parts for c in ([p] if p in self.special else WORDS.findall(p))]

    def _learn(self, chunks: list[str]) -> None:
        """Remembers the token ids of new chunks; words that are chunks met before are not encoded again."""
        split = [WORDS.findall(chunk) for chunk in chunks]
        words = {word for words in split for word in words}
        known = words.intersection(self.chunk_index)
        ids = self.encode_words(words - known)
        ends = np.cumsum(self.chunk_lengths)
        for word in known:
            end = ends[self.chunk_index[word]]
            ids[word] = self.chunk_ids[end - self.chunk_lengths[self.chunk_index[word]]:end].tolist()
        first = len(self.chunk_index)
        self.chunk_index.update(zip(chunks, range(first, first + len(chunks))))
        lengths = np.array([sum([len(ids[word]) for word in words]) for words in split], np.int64)
        new_ids = np.fromiter((i for words in split for word in words for i in ids[word]), np.int32, lengths.sum())
        self.chunk_ids = np.concatenate([self.chunk_ids, new_ids])
        self.chunk_lengths = np.concatenate([self.chunk_lengths, lengths])

    def _encode_chunks(self, lists: pa.Array) -> list[np.ndarray]:
        """The token ids of texts given as lists of chunks, each chunk encoded on its own."""
        chunks = lists.flatten().dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.chunk_index) > _KNOWN:
            self._forget()
        if new := [c for c in distinct if c not in self.chunk_index]:
            self._learn(new)
        at = np.fromiter(map(self.chunk_index.__getitem__, distinct), np.int64, len(distinct))
        at = at[chunks.indices.to_numpy()]
        lengths = self.chunk_lengths[at]
        ids = _gather(self.chunk_ids, (np.cumsum(self.chunk_lengths) - self.chunk_lengths)[at], lengths)
        text_ends = np.append(0, np.cumsum(lengths))[lists.offsets.to_numpy()]
        return [ids[start:end] for start, end in zip(text_ends[:-1], text_ends[1:])]

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The token ids of each text; a null text has none.

        Where no two blanks are neighbours, every space starts a word.  Such a text is cut there, and
        only pieces not met before are split into words.
        """
        texts = [t or "" for t in texts]
        encoded: list[np.ndarray] = [np.empty(0, np.int32)] * len(texts)
        for first in range(0, len(texts), _TEXTS):
            here = range(first, min(first + _TEXTS, len(texts)))
            mixed = [i for i in here if _NOT_BY_SPACE.search(texts[i]) or any(s in texts[i] for s in self.special)]
            plain = sorted(set(here).difference(mixed))
            marked = pc.replace_substring(pa.array([texts[i] for i in plain], pa.large_string()), " ", "\0 ")
            words = pa.array([self._chunks(texts[i]) for i in mixed], pa.list_(pa.large_string()))
            for rows, lists in ((plain, pc.split_pattern(marked, "\0")), (mixed, words)):
                for row, ids in zip(rows, self._encode_chunks(lists)):
                    encoded[row] = ids
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        ids = np.asarray(ids, np.int64)
        return _gather(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]
                       ).tobytes().decode("utf-8", "replace")


def shared_coder(spark: SparkSession, vocabulary_file: str) -> Broadcast:
    """Reads a tokenizer file on the driver and shares the coder, a few megabytes, with all tasks."""
    with open(vocabulary_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(BytePairCoder(f.read()))


def _encode_lists(coder: BytePairCoder, texts: pa.Array) -> pa.Array:
    ids = coder.encode(texts.to_pylist())
    offsets = np.append(0, np.cumsum([len(i) for i in ids]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))


def encoded(text: Column, coder: Broadcast) -> Column:
    """The token ids of a text; none for a null or empty one.  Special tokens in it count as such."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_encode_lists(coder.value, part) for part in slices(texts, _SLICE_BYTES)])

    return encode(text)


def decoded(ids: Column, coder: Broadcast) -> Column:
    """The text that token ids stand for."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([coder.value.decode(row.values.to_numpy()) if row.is_valid else None for row in rows], pa.string())

    return decode(ids)


def round_trip(text: Column, coder: Broadcast) -> Column:
    """A struct that tells what encoding a text gives and whether decoding restores it.

    It has ``n_tokens``, ``ids_sha256`` of the ids joined by commas and ``decoded_sha256`` of the decoded
    text.  Only a few texts are held at a time, and neither ids nor texts leave the worker.
    """
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def recode(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices(texts, _SLICE_BYTES):
            rows += [(len(ids), sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
                      sha256(coder.value.decode(ids).encode()).hexdigest()) for ids in coder.value.encode(part.to_pylist())]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
        return pa.StructArray.from_arrays(columns, names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return recode(text)

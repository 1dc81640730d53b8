"""Token ids of whole texts from a tokenizer file, each distinct word encoded once per worker."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.fs

from kindred.llm.text import NOT_SPACE, concat_ranges, span_hashes

# A word never reaches over the place where white space begins, so texts may be encoded piece by
# piece there. Pieces end where an ASCII white space character follows a byte marked here. The last
# bytes of the other white space characters (U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) are not marked, so no run of white space is ever cut.
_ENDS_PIECE = NOT_SPACE.copy()
_ENDS_PIECE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False

REMEMBERED_WORDS = 2_000_000
REMEMBERED_IDS = 16_000_000
"""Distinct words, and ids in them, that a worker remembers; when full, it starts afresh."""

RECENT_WORDS = 20_000

LEARNED_BYTES = 1 << 18
"""New words encoded in one call."""

_ENCODERS: dict[str, Encoder] = {}


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A byte-level tokenizer with a bounded memory of words.

    Byte-level pair merging is the slow part and most words repeat, so texts are cut into pieces
    and only those not seen lately are encoded. Pieces are known by their 64-bit hashes.
    A string that spells a special token becomes that token, as the tokenizer has it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a token is spelled with one character a byte
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        # Known pieces: their hashes (ascending), and where their ids stand. New ones go to the second,
        # small table, which joins the first when it has grown.
        self.known = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))] * 2
        self.ids, self.n_ids = np.zeros(1 << 20, np.uint32), 0

    def _recall(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece stand, and their number; -1 for a piece that is not known."""
        starts, sizes = np.full(len(hashes), -1), np.full(len(hashes), -1)
        for known, start, size in self.known:
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = known[at] == hashes
                starts[found], sizes[found] = start[at[found]], size[at[found]]
        return starts, sizes

    def _remember(self, *new: np.ndarray) -> None:
        old, recent = self.known
        at = np.searchsorted(recent[0], new[0])
        recent = tuple(np.insert(x, at, y) for x, y in zip(recent, new))
        if len(recent[0]) > RECENT_WORDS + len(old[0]) // 4:
            at = np.searchsorted(old[0], recent[0])
            old, recent = tuple(np.insert(x, at, y) for x, y in zip(old, recent)), tuple(x[:0] for x in recent)
        self.known = [old, recent]

    def _encode(self, raw: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([raw.decode()], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces (hashes ascending), remember their ids and tell where they stand, as :meth:`_recall` does."""
        # Pieces with white space in front and none behind stay apart when joined: they are encoded
        # together and told apart by the lengths of their tokens.
        joined = ~NOT_SPACE[data[start]] & _ENDS_PIECE[data[end - 1]]
        sizes, found, order = np.zeros(len(hashes), np.int64), [], []
        together = np.flatnonzero(joined)
        ends = np.cumsum((end - start)[together])
        for rows in np.split(together, np.flatnonzero(np.diff(ends // LEARNED_BYTES)) + 1) if len(together) else []:
            length = (end - start)[rows]
            ids = self._encode(data[concat_ranges(start[rows], length)].tobytes())
            last = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(length)) + 1
            sizes[rows] = np.diff(last, prepend=0)
            found.append(ids)
            order.append(rows)
        for row in np.flatnonzero(~joined).tolist():
            found.append(self._encode(data[start[row] : end[row]].tobytes()))
            sizes[row] = len(found[-1])
            order.append([row])
        order, new = np.concatenate(order), np.concatenate(found)
        starts = np.zeros(len(hashes), np.int64)
        starts[order] = self.n_ids + np.cumsum(sizes[order]) - sizes[order]
        if self.n_ids + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(new), len(self.ids)), np.uint32)])
        self.ids[self.n_ids : self.n_ids + len(new)] = new
        self.n_ids += len(new)
        self._remember(hashes, starts, sizes)
        return starts, sizes

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block end to end (unsigned 32 bits), and each text's bounds among them (n + 1 values)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        if len(self.known[0][0]) > REMEMBERED_WORDS or self.n_ids > REMEMBERED_IDS:
            self._forget()
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = _ENDS_PIECE[data[:-1]] & ~NOT_SPACE[data[1:]]
        begins[bounds] = True
        edges = np.flatnonzero(begins)
        start, end = edges[:-1], edges[1:]
        hashes, first, piece = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        starts, sizes = self._recall(hashes)
        new = np.flatnonzero(starts < 0)
        if len(new):
            starts[new], sizes[new] = self._learn(hashes[new], data, start[first[new]], end[first[new]])
        sizes = sizes[piece]
        ids = self.ids[concat_ranges(starts[piece], sizes)]
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(edges, bounds)]


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def file_system(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The Arrow file system of a folder given as a path or URI, and the path in it."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return pa.fs.FileSystem.from_uri(uri)

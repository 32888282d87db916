"""Whole texts to token ids, encoding each distinct word once per task."""

from __future__ import annotations

import ctypes
import functools
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces that an encoder remembers before it starts afresh (about 60 MB).
MAX_PIECES = 300_000
_ASCII = np.arange(256)
_SPACE = np.isin(_ASCII, [9, 10, 13, 32])
_WORD = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
#: ASCII marks; the apostrophe is left out, since contractions hold together.
_MARK = (_ASCII > 32) & (_ASCII < 127) & ~_WORD & (_ASCII != 39)
#: Pieces of one line that may be encoded together, parted by line breaks.
_SIMPLE = "^ ?[!-~À-ɏ]+$"
_TOGETHER = 1000
#: Characters encoded by one call; the tokenizer's own results take far more memory than the ids.
_AT_ONCE = 200_000


def _cuts(raw: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 text at which byte-level BPE always cuts: before white space, and between word and mark."""
    before, after = raw[:-1], raw[1:]
    word = _WORD[before]
    # Accented Latin letters are two bytes, the first from C3 to C9; the signs for times and divided by are no letters.
    lead = np.concatenate([[0], before[:-1]]) if len(before) else before
    word |= (lead >= 0xC3) & (lead <= 0xC9) & ~((lead == 0xC3) & ((before == 0x97) | (before == 0xB7)))
    visible = word | _MARK[before] | (before == 39)
    return np.flatnonzero(word & _MARK[after] | visible & _SPACE[after]) + 1


@functools.lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file of the tokenizers library.

    Words repeat far more often than texts, so texts are cut at places where the
    tokenizer always cuts, and every distinct piece is encoded once.  Added tokens
    of the file, such as an end-of-text mark, are never cut.  The ids are
    those of encoding the whole text.  Make one per task, so that the memory for
    its pieces is free again afterwards.
    """

    def __init__(self, tokenizer_file: str, max_pieces: int = MAX_PIECES):
        self.max_pieces = max_pieces
        self.tokenizer = _tokenizer(tokenizer_file)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self._reset()

    def _reset(self) -> None:
        self.known: dict[str, int] = {}
        self.flat = np.empty(0, np.uint32)
        self.start = np.empty(0, np.int64)
        self.size = np.empty(0, np.int64)

    def _ids(self, texts: list[str]):
        """The ids of each text, a few texts at a time."""
        group = np.cumsum([len(t) for t in texts]) // _AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
        for a, b in zip(edges, edges[1:]):
            for found in self.tokenizer.encode_batch_fast(texts[a:b], add_special_tokens=False):
                yield np.array(found.ids, np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: simple ones many at a time, the others and those with added tokens one by one."""
        simple = pc.match_substring_regex(pa.array(pieces), pattern=_SIMPLE).to_numpy(zero_copy_only=False)
        for token in self.added:
            simple = simple & ~pc.match_substring(pa.array(pieces), token).to_numpy(zero_copy_only=False)
        lines = [p for p, s in zip(pieces, simple) if s]
        lone = [p for p, s in zip(pieces, simple) if not s]
        joined = ["\n".join(lines[i:i + _TOGETHER]) + "\n" for i in range(0, len(lines), _TOGETHER)]
        flat = np.concatenate([np.empty(0, np.uint32), *self._ids(joined)])
        ends = np.flatnonzero(flat == self.line_break)
        ids = list(self._ids(lone))
        size = np.concatenate([np.diff(ends, prepend=-1) - 1, np.fromiter(map(len, ids), np.int64, len(ids))])
        flat = np.concatenate([flat[flat != self.line_break], *ids])
        base = len(self.start)
        self.known.update(zip(itertools.chain(lines, lone), itertools.count(base)))
        self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.flat = np.concatenate([self.flat, flat])

    def _join_added(self, texts: pa.Array, edges: np.ndarray, cut: np.ndarray) -> None:
        """Take back the cuts inside added tokens."""
        for token in self.added:
            name = token.encode()
            for i in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                for found in re.finditer(b"(?=" + re.escape(name) + b")", texts[int(i)].as_py().encode()):
                    at = edges[i] + found.start()
                    cut[at + 1:at + len(name)] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the offsets at which each text's ids begin (one more at the end)."""
        if len(self.known) > self.max_pieces:
            self._reset()
        texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
        edges = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:edges[-1]]
        cut = np.zeros(edges[-1] + 1, bool)
        cut[edges] = True
        if len(raw):
            cut[_cuts(raw)] = True
            self._join_added(texts, edges, cut)
        starts = np.flatnonzero(cut[edges[0]:]) + edges[0]
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), texts.buffers()[2] or pa.py_buffer(b""))
        coded = pieces.dictionary_encode()
        names = coded.dictionary.to_pylist()
        if new := [w for w in names if w not in self.known]:
            self._learn(new)
        place = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        at = place[coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else np.empty(0, np.int64)
        size = self.size[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.flat[np.repeat(self.start[at] - ends[:-1], size) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, edges)]


@functools.lru_cache(maxsize=1)
def lasting_encoder(tokenizer_file: str) -> TextEncoder:
    """An encoder that a process keeps from task to task: faster for many short tasks, for about 200 MB."""
    return TextEncoder(tokenizer_file, 1_000_000)


def release_memory() -> None:
    """Hand freed memory back to the system; a worker process would otherwise keep it for its later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20):
    """Cut a batch into runs of rows with about ``max_bytes`` of text each, to bound memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(int(a), int(b - a))
    if batch.nbytes > max_bytes:
        release_memory()


def checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))

"""Packing token sequences into training windows by multiway differencing."""

from __future__ import annotations

import functools
import heapq
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 4096
# Windows that are balanced against each other at once.
WINDOWS_AT_ONCE = 256
# Words whose ids a worker remembers: the first it meets, among which are all frequent ones.
REMEMBERED_WORDS = 100_000

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# Plain words of Latin-1 letters, with the punctuation that may follow them.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# Control characters that str.split takes for white space and tokenizers don't.
NOT_SPACE = re.compile("[\x1c-\x1f]")


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit
    numbers, equal to the tokenizer's own result for tokenizers that drop white
    space and never join words across it.

    Ids are looked up word by word; a word that is new is encoded once, plain words
    by the tokenizer's model alone.  A worker process keeps what it has learned for
    its next tasks.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model, by_bytes = tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {ord(c): by_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(97, 256)) if PLAIN.fullmatch(c)}
    known: dict[str, bytes] = {}
    parts: dict[str, bytes] = {}

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def whole(text: str) -> bytes:
        return packed(tokenizer.encode(text, add_special_tokens=False).ids)

    def by_model(word: str) -> bytes:
        return packed([t.id for t in model.tokenize(word.translate(letters))])

    plain_words = by_model if all(by_model(w) == whole(w) for w in ("the", "straße", "déjà", "ñandú")) else whole

    def part(text: str, encode: Callable[[str], bytes]) -> bytes:
        ids = parts.get(text)
        if ids is None:
            ids = encode(text)
            if len(parts) < REMEMBERED_WORDS:
                parts[text] = ids
        return ids

    def of(word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain:
            ids = part(plain[1].lower(), plain_words) + (part(plain[2], whole) if plain[2] else b"")
        else:
            ids = whole(word)
        if len(known) < REMEMBERED_WORDS:
            known[word] = ids
        return ids

    def encode(text: str) -> bytes:
        if NOT_SPACE.search(text):
            return whole(text)
        return b"".join([known.get(w) or of(w) for w in text.split()])

    return encode


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Karmarkar-Karp multiway differencing: deals items to ``windows`` windows with
    near-equal sums; returns the items' indexes by window.

    Each item starts as a partition with one window in use.  The two partitions with
    the largest imbalance are merged again and again, the fullest window of one with
    the emptiest of the other.
    """
    heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, order, b = heapq.heappop(heap)
        # Both run from the fullest to the emptiest window in use.
        both = max(0, len(a) + len(b) - windows)
        merged = a[: len(a) - both] + b[: len(b) - both]
        for (x, own), (y, others) in zip(a[len(a) - both :], reversed(b[len(b) - both :]), strict=True):
            merged.append((x + y, own + others))
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], order, merged))
    return [own for _, own in heap[0][2]] if heap else []


Piece = tuple[int, int, int]  # item, start in it, length


def fill_windows(lengths: list[int], size: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Deals items to full windows of ``size``; the rest, shorter than one, is returned apart.

    Items longer than a window fill windows of their own first.  What is left is
    balanced by differencing; windows that exceed the size are then cut there, and
    their surplus fills those with room.
    """
    full = [[(i, at, size)] for i, n in enumerate(lengths) for at in range(0, n - size + 1, size)]
    ends = [(i, n - n % size, n % size) for i, n in enumerate(lengths) if n % size]
    windows = sum(n for _, _, n in ends) // size
    if not windows:
        return full, ends
    surplus, roomy = [], []
    for own in difference([n for _, _, n in ends], windows):
        window, used = [], 0
        for i, at, n in (ends[k] for k in own):
            kept = min(n, size - used)
            if kept:
                window.append((i, at, kept))
            if kept < n:
                surplus.append((i, at + kept, n - kept))
            used += kept
        (full if used == size else roomy).append(window)
    for window in roomy:
        room = size - sum(n for _, _, n in window)
        while room:
            i, at, n = surplus.pop()
            kept = min(n, room)
            window.append((i, at, kept))
            if kept < n:
                surplus.append((i, at + kept, n - kept))
            room -= kept
        full.append(window)
    return full, surplus


def cut_to_powers(pieces: list[Piece]) -> list[list[Piece]]:
    """Deals pieces to windows whose lengths are the powers of two in their sum."""
    total, out, waiting = sum(n for _, _, n in pieces), [], pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room, window = total & (1 << bit), []
        while room:
            i, at, n = waiting.pop()
            kept = min(n, room)
            window.append((i, at, kept))
            if kept < n:
                waiting.append((i, at + kept, n - kept))
            room -= kept
        if window:
            out.append(window)
    return out


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text", size: int = WINDOW
) -> DataFrame:
    """Packs all texts, each followed by ``end_id``, into windows of ``size`` tokens.

    Returns one row for each piece: the key, ``start`` and ``length`` (in tokens of its
    document), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` there.  Every window is full, but for the last few of each input
    partition, whose lengths are different powers of two and need no padding either.

    Nothing is shuffled: each task packs its own documents as they come, about
    ``WINDOWS_AT_ONCE`` windows at a time, and hands what is left on to the next ones.
    Null and empty texts are one ``end_id``; repeated rows are packed as often as they
    occur.  ``sequence_id`` has the partition's number in its upper bits, so a task
    that runs again gives the same windows the same numbers.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        # Waiting: key, ids, where they start in the document, its tokens
        waiting: list[tuple[object, bytes, int, int]] = []
        tokens = 0

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(7)]
            for window in windows:
                offset = 0
                for i, at, n in window:
                    name, ids, start, total = waiting[i]
                    for column, value in zip(columns, (name, start + at, n, ids[4 * at : 4 * (at + n)], total, sequence, offset), strict=True):
                        column.append(value)
                    offset += n
                sequence += 1
            types = [keys, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        keys = None
        for batch in batches:
            keys = batch.column(0).type
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(content.as_py() or "") + end
                waiting.append((name, ids, 0, len(ids) // 4))
                tokens += len(ids) // 4
                if tokens >= WINDOWS_AT_ONCE * size:
                    windows, rest = fill_windows([len(w[1]) // 4 for w in waiting], size)
                    yield rows(windows)
                    waiting = [(waiting[i][0], waiting[i][1][4 * at : 4 * (at + n)], waiting[i][2] + at, waiting[i][3]) for i, at, n in rest]
                    tokens = sum(n for _, _, n in rest)
        if waiting:
            windows, rest = fill_windows([len(w[1]) // 4 for w in waiting], size)
            yield rows(windows + cut_to_powers(rest))

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"`{key}` {key_type}, {PIECES}")

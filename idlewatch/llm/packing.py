"""Pack tokenized documents into sequences of equal attention cost.

A piece of ``n`` tokens costs ``n`` plus a share of ``n`` squared. Pieces are
taken longest first; each goes to the sequence that costs least so far and
still has room, and is cut only where none has. Every input partition packs
its own documents, so nothing is shuffled and a lost task repeats itself alone.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from idlewatch.llm.words import as_text, slices, split_words

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_CACHED_WORDS = 1 << 20
# Text that is split at a time; what this takes in memory is many times as large.
_SLICE_BYTES = 2 << 20
# Latin letters whose lower case does not depend on their neighbours.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-įĲ-ž]+").fullmatch
# How byte-level vocabularies write bytes: printable ones as themselves, the others as
# the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
# Tokenizer file -> (tokenizer, ids of words seen), kept between tasks of a worker.
_LOADED: dict[str, tuple[Tokenizer, dict[str, bytes]]] = {}


def load_tokenizer(path: str) -> tuple[Tokenizer, dict[str, bytes]]:
    if path not in _LOADED:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _LOADED[path] = (Tokenizer.from_file(path), {})
    return _LOADED[path]


def _core(word: str) -> tuple[str, str]:
    """A plain word in lower case and the full stop or comma after it; others as they are."""
    tail = word[-1:] if word[-1:] in ".," else ""
    core = word[:-1] if tail else word
    return (core.lower(), tail) if _PLAIN(core) else (word, "")


def _encode_words(words: set[str], tokenizer: Tokenizer, cache: dict[str, bytes]) -> None:
    """Add the ids of ``words`` to ``cache``. Words that differ in case or a final mark share the work."""
    split = {w: _core(w) for w in words}
    tokenize, others = tokenizer.model.tokenize, []
    for word in {".", ",", *(core for core, _ in split.values())}:
        if word in cache:
            continue
        if not _PLAIN(word):
            others.append(word)
            continue
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = [t.id for t in tokenize(letters)]
        cache[word] = struct.pack(f"<{len(ids)}I", *ids)
    for word, coded in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
        cache[word] = struct.pack(f"<{len(coded.ids)}I", *coded.ids)
    for word, (core, tail) in split.items():
        cache[word] = cache[core] + cache[tail] if tail else cache[core]


def encode_texts(texts: pa.Array, tokenizer: Tokenizer, cache: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts`` in a row, and how many each text has.

    For byte-level tokenizers that drop white space and case and split words
    from punctuation: a word's ids then do not depend on its neighbours, so each
    distinct word is encoded once.
    """
    words = split_words(texts)
    known = [*map(cache.get, words.distinct)]
    missing = {w for w, ids in zip(words.distinct, known) if ids is None}
    if missing:
        if len(cache) + len(missing) > _CACHED_WORDS:
            cache.clear()
        _encode_words(missing, tokenizer, cache)
        known = [cache[w] if ids is None else ids for w, ids in zip(words.distinct, known)]
    lengths = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
    table = np.frombuffer(b"".join(known), dtype="<u4")
    firsts = np.cumsum(lengths) - lengths
    per_word = lengths[words.codes]
    ends = np.cumsum(per_word)
    total = int(ends[-1]) if len(ends) else 0
    source = np.arange(total) + np.repeat(firsts[words.codes] - (ends - per_word), per_word)
    upto = np.concatenate([[0], ends])[words.offsets]
    return table[source], np.diff(upto)


def pack_lengths(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int]]:
    """``(document, start, length, sequence)`` for documents of ``lengths`` tokens.

    Sequences hold ``capacity`` tokens. What is left over after the last full
    one goes to sequences whose length is a power of two, which need no padding
    either, so all sequences end up full.
    """
    pieces, queue, sequences = [], [], 0
    for doc, length in enumerate(lengths.tolist()):
        full = length // capacity
        pieces += [(doc, k * capacity, capacity, sequences + k) for k in range(full)]
        sequences += full
        if length % capacity:
            queue.append((full * capacity - length, doc, full * capacity))
    rest = -sum(q[0] for q in queue)
    rooms = [capacity] * (rest // capacity)
    rooms += [1 << b for b in reversed(range(capacity.bit_length())) if (rest % capacity) >> b & 1]
    room = np.array(rooms, dtype=np.int64)
    cost = np.zeros(len(rooms))
    heapq.heapify(queue)
    while queue:
        negative, doc, start = heapq.heappop(queue)
        length = -negative
        fits = room >= length
        if fits.any():
            to = int(np.argmin(np.where(fits, cost, np.inf)))
        else:
            to = int(np.argmax(room))
        put = min(length, int(room[to]))
        pieces.append((doc, start, put, sequences + to))
        room[to] -= put
        cost[to] += put + quadratic * put * put
        if put < length:
            heapq.heappush(queue, (put - length, doc, start + put))
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    quadratic: float = 1 / 4096,
    pool_tokens: int = 2_000_000,
) -> DataFrame:
    """Pack every document of ``docs`` into sequences of ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored. A document is its
    ids in the tokenizer at ``tokenizer_path`` (see ``encode_texts``) and then ``end_id``; a null or empty text is ``end_id`` alone. Returns one row per
    piece: ``doc_id, start, length, doc_tokens`` (with the end id), the
    ``sequence_id``, the piece's ``offset`` in it, and its ``ids`` as little-endian
    unsigned 32-bit numbers. Rows are packed one by one, also where they repeat an
    id or have none. An empty table gives an empty result.

    A task pools about ``pool_tokens`` tokens at a time. Each pool, the last one of a
    partition too, fills its sequences completely.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = load_tokenizer(tokenizer_path)
        next_sequence = TaskContext.get().partitionId() << 40
        doc_ids, ids, counts, held = [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, held
            lengths = np.concatenate(counts) + 1
            ends = np.cumsum(lengths)
            tokens = np.full(int(ends[-1]), end_id, dtype="<u4")
            is_end = np.zeros(len(tokens), dtype=bool)
            is_end[ends - 1] = True
            tokens[~is_end] = np.concatenate(ids)
            pieces = np.array(pack_lengths(lengths, capacity, quadratic), dtype=np.int64)
            pieces = pieces[np.argsort(pieces[:, 3], kind="stable")]
            doc, start, length, sequence = pieces.T
            upto = np.cumsum(length)
            first = np.concatenate([[True], sequence[1:] != sequence[:-1]])
            begins = np.maximum.accumulate(np.where(first, upto - length, 0))
            at = (ends - lengths)[doc] + start
            data = [tokens[a:b].tobytes() for a, b in zip(at.tolist(), (at + length).tolist())]
            names = pa.concat_arrays(doc_ids).take(pa.array(doc))
            columns = [start, length, lengths[doc], sequence + next_sequence, upto - length - begins]
            yield pa.RecordBatch.from_arrays(
                [names, *(pa.array(c, pa.int64()) for c in columns), pa.array(data, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            next_sequence += int(sequence[-1]) + 1
            held = 0
            for kept in (doc_ids, ids, counts):
                kept.clear()

        for batch in batches:
            texts = as_text(batch.column("text"))
            for first, part in slices(texts, _SLICE_BYTES):
                coded, per_text = encode_texts(part, tokenizer, cache)
                doc_ids.append(batch.column("doc_id").slice(first, len(part)))
                ids.append(coded)
                counts.append(per_text)
                held += len(coded) + len(part)
                if held >= pool_tokens:
                    yield from flush()
        if held:
            yield from flush()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)

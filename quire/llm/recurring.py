"""Which of very many hashed entries recur across a table.

Each entry is a hash found at a place of a document. Tasks settle what repeats
among their own documents and send the rest, packed into arrays, to the task
that handles the hash's range. A hash is sent at most once by each task, so one that a
third of all documents hold is no larger there than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]  # hashes, document ids, places

_HELD = 1_000_000  # entries a task gathers before it sends them
_RANGE = 1_000_000  # entries a range should get at most
_RANGES = 256  # least number of ranges, so that smaller tables also use many tasks
_PACKED = "range long, hashes binary, ids binary, places binary"


def recurring(source: DataFrame, entries: Callable[[pa.RecordBatch], Iterator[Entries]], expected: int, spare_first: bool = False) -> DataFrame:
    """`(id, places)`: each document's places whose hash occurs elsewhere too.

    `entries` turns a batch of `source` into entries; `expected` is about how many
    there will be. With `spare_first`, the first occurrence of a hash, by id
    and place, is left out, however often it is given. A document can have
    several rows; `places` packs 32-bit integers.
    """
    ranges = max(_RANGES, -(-expected // _RANGE))

    def send(batches):
        held: list[Entries] = []
        for batch in batches:
            held += [(h, ids, places.astype(np.int32)) for h, ids, places in entries(batch)]
            if sum(len(e[0]) for e in held) > _HELD:
                yield from _settle_here(held, ranges, spare_first)
                held = []
        if held:
            yield from _settle_here(held, ranges, spare_first)

    def settle(table: pa.Table) -> pa.Table:
        h, ids, places = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("hashes", np.uint64), ("ids", np.int64), ("places", np.int32)))
        if table["range"][0].as_py() >= 0:
            # Hashes sent without an id only bear witness; they follow the others of their row.
            asked = np.concatenate([np.arange(len(a) // 8) < len(b) // 8 for a, b in zip(table["hashes"].to_pylist(), table["ids"].to_pylist())])
            full_ids, full_places = np.zeros(len(h), np.int64), np.zeros(len(h), np.int32)
            full_ids[asked], full_places[asked] = ids, places
            order = np.lexsort((full_places, full_ids, h))
            h, ids, places = h[order], full_ids[order], full_places[order]
            again = _again(h, ids, places, spare_first) & asked[order]
            ids, places = ids[again], places[again]
        return _by_document(ids, places)

    packed = source.mapInArrow(send, _PACKED)
    return packed.groupBy("range").applyInArrow(settle, "id long, places binary")


def _again(h: np.ndarray, ids: np.ndarray, places: np.ndarray, spare_first: bool) -> np.ndarray:
    """Which of the sorted entries have a hash that occurs more than once, with or without the first of each."""
    same = h[1:] == h[:-1]
    if not spare_first:
        return np.append(False, same) | np.append(same, False)
    # A row stored twice gives the same entries twice, which are no copies of each other.
    first = np.maximum.accumulate(np.where(np.append(False, same), 0, np.arange(len(same) + 1)))[: len(h)]
    return (ids != ids[first]) | (places != places[first])


def _settle_here(held: list[Entries], ranges: int, spare_first: bool) -> Iterator[pa.RecordBatch]:
    h, ids, places = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort((places, ids, h))
    h, ids, places = h[order], ids[order].astype(np.int64), places[order].astype(np.int32)
    again = _again(h, ids, places, spare_first)
    # What recurs here needs no answer; negative ranges pass it on as it is.
    known = np.flatnonzero(again)
    known = known[np.lexsort((places[known], ids[known]))]
    rows = [(-1 - int(ids[part[0]]) % (1 << 40), b"", ids[part].tobytes(), places[part].tobytes()) for part in np.split(known, range(_RANGE // 4, len(known), _RANGE // 4)) if len(part)]
    first = np.append(True, h[1:] != h[:-1])[: len(h)]
    witness = first & again
    target = ((h >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    sent = np.flatnonzero(first)
    # In order of id, in which the packed ids compress well.
    sent = sent[np.lexsort((places[sent], ids[sent], witness[sent], target[sent]))]
    for part in np.split(sent, np.flatnonzero(np.diff(target[sent])) + 1):
        if len(part):
            asked = part[~witness[part]]
            rows.append((int(target[part[0]]), h[part].tobytes(), ids[asked].tobytes(), places[asked].tobytes()))
    for i in range(0, len(rows), 16):
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 16]), kinds)], ["range", "hashes", "ids", "places"])


def _by_document(ids: np.ndarray, places: np.ndarray) -> pa.Table:
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(ids)).astype(np.int32) * np.int32(4)), pa.py_buffer(np.ascontiguousarray(places))])
    return pa.table({"id": pa.array(ids[starts]), "places": packed})

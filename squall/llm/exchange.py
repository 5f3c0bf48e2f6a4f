"""Compact blocks of hash keys, for chunks of text that ask which keys other chunks hold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes."""
    return len(values).to_bytes(8, "little") + values.dtype.char.encode() + pa.compress(np.ascontiguousarray(values).view(np.uint8), "zstd", asbytes=True)


def unpack(block: bytes) -> np.ndarray:
    """The array that `pack` was given."""
    kind, size = np.dtype(block[8:9].decode()), int.from_bytes(block[:8], "little")
    return np.frombuffer(pa.decompress(block[9:], size * kind.itemsize, "zstd", asbytes=True), dtype=kind)


def key_ranges(keys: np.ndarray, owners: int) -> list[int]:
    """Where each owner's range of the 64-bit keys begins among sorted keys, and their end."""
    return np.searchsorted(keys, np.array([(k << 64) // owners for k in range(owners)], dtype=np.uint64)).tolist() + [len(keys)]


def questions(chunk: int, keys: np.ndarray, owners: int) -> list[dict]:
    """A chunk's keys (repeats counted) as one row per owner: chunk, owner, keys, counts."""
    distinct, counts = np.unique(keys, return_counts=True)
    edges = key_ranges(distinct, owners)
    return [{"chunk": chunk, "owner": owner, "keys": pack(np.diff(distinct[a:b], prepend=np.uint64(0))), "counts": pack(counts[a:b].astype(np.uint32))}
            for owner, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]


def repeated_keys(asked: pa.Table) -> pa.Table:
    """For one owner: the total count of every key, capped at 65,535, in the order each chunk asked."""
    rows = asked.to_pylist()
    parts = [np.cumsum(unpack(r["keys"]), dtype=np.uint64) for r in rows]
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.minimum(np.bincount(at, np.concatenate([unpack(r["counts"]) for r in rows]), len(keys)), 65_535).astype(np.uint16)
    edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return pa.Table.from_pylist([{"chunk": r["chunk"], "owner": r["owner"], "counts": pack(total[at[a:b]])} for r, a, b in zip(rows, edges[:-1], edges[1:])])


def answers(keys: np.ndarray, rows: list[dict]) -> np.ndarray:
    """The total of each of a chunk's keys, from the owners' replies."""
    if not len(keys):
        return np.zeros(0, dtype=np.uint16)
    totals = np.concatenate([unpack(r["counts"]) for r in sorted(rows, key=lambda r: r["owner"])])
    return totals[np.unique(keys, return_inverse=True)[1]]

"""A double-array trie of byte strings with vectorized search for all matches in a text.

See Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array Structure" (1989).
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping

import numpy as np

_NONE = -1
_ROOT = 0


class PieceTrie:
    """A double-array trie where node ``n`` transitions to ``t = base[n] + b`` on byte ``b`` if ``check[t] == n``."""

    def __init__(self, ids: Mapping[bytes, int]) -> None:
        children = defaultdict(set)
        for piece in ids:
            for length, byte in enumerate(piece):
                children[piece[:length]].add(byte)

        nodes, bases, allocator = {b"": _ROOT}, {}, _SlotAllocator()
        queue = deque([b""])
        while queue:
            prefix = queue.popleft()
            if labels := sorted(children.get(prefix, ())):
                base = bases[nodes[prefix]] = allocator.claim(labels)
                child_nodes = {
                    prefix + bytes([label]): base + label for label in labels
                }
                nodes |= child_nodes
                queue.extend(child_nodes)

        size = max(nodes.values()) + 256
        self._base = _build_dense_array(size, 0, bases)
        self._check = _build_dense_array(
            size,
            _NONE,
            {node: nodes[prefix[:-1]] for prefix, node in nodes.items() if prefix},
        )
        self._piece = _build_dense_array(
            size, _NONE, {nodes[piece]: piece_id for piece, piece_id in ids.items()}
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and ID of every piece that begins at one of ``starts`` and ends within its limit.

        Shorter matches come first. All traversals advance in lockstep, so the loop runs once per trie level.
        """
        results = [(np.empty(0, np.int64),) * 3]
        nodes, length = np.full(len(starts), _ROOT), 0
        while len(starts):
            next_nodes = self._base[nodes] + data[starts + length]
            length += 1
            has_transition = self._check[next_nodes] == nodes
            piece_ids = self._piece[next_nodes]
            matched = np.flatnonzero(has_transition & (piece_ids != _NONE))
            results.append(
                (starts[matched], starts[matched] + length, piece_ids[matched])
            )
            active = np.flatnonzero(has_transition & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = next_nodes[active]
        return tuple(map(np.concatenate, zip(*results, strict=True)))


class _SlotAllocator:
    """Allocates array slots for a node's children. Only single-child nodes backfill earlier gaps."""

    def __init__(self) -> None:
        self._taken = bytearray(b"\1" * 256)
        self._search_from = {True: 0, False: 0}

    def claim(self, labels: list[int]) -> int:
        """Reserve a free slot for each of the sorted ``labels`` and return their common base offset."""
        if self._taken.find(1, -512) >= 0:
            self._taken.extend(bytes(1024))
        is_single_child = len(labels) == 1
        slot = self._taken.find(0, self._search_from[is_single_child])
        while any(self._taken[slot + label - labels[0]] for label in labels):
            slot = self._taken.find(0, slot + 1)
        self._search_from[is_single_child] = slot
        for label in labels:
            self._taken[slot + label - labels[0]] = 1
        return slot - labels[0]


def _build_dense_array(
    size: int, default: int, entries: Mapping[int, int]
) -> np.ndarray:
    table = np.full(size, default)
    table[list(entries)] = list(entries.values())
    return table

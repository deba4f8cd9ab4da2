"""A Patricia trie of byte strings that tracks each key's minimum row id and spills by subtree."""

import heapq
import pickle
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import attrgetter

from roomtide.llm.task_files import resolve_filesystem, new_file, open_file

_END = -1
_BYTES_PER_NODE = 600


@dataclass(slots=True)
class Terminal:
    """A leaf node: a full key with its minimum row id, row count and source partitions."""

    key: bytes
    owner: int
    count: int
    origins: set[int]

    def absorb(self, other: "Terminal") -> "Terminal":
        self.owner = min(self.owner, other.owner)
        self.count += other.count
        self.origins |= other.origins
        return self


@dataclass(slots=True)
class _Branch:
    """An internal node whose keys share a ``depth``-byte prefix. The next byte selects a child."""

    depth: int
    children: dict


def _byte_at(key: bytes, depth: int) -> int:
    return key[depth] if depth < len(key) else _END


def _common_prefix_length(left: bytes, right: bytes) -> int:
    limit = min(len(left), len(right))
    start = 0
    step = 32
    while start < limit:
        end = min(start + step, limit)
        if diff_bits := int.from_bytes(left[start:end]) ^ int.from_bytes(
            right[start:end]
        ):
            return end - (diff_bits.bit_length() + 7) // 8
        start, step = end, 2 * step
    return limit


class RadixTrie:
    """Stores each distinct key once, branching only where keys diverge."""

    def __init__(self) -> None:
        self._root = _Branch(0, {})
        self._subtree_bytes = Counter()
        self.size_bytes = 0

    def insert(self, terminal: Terminal) -> None:
        key = terminal.key
        nearest = self._root.children.get(_byte_at(key, 0))
        while type(nearest) is _Branch:
            children = nearest.children
            nearest = children.get(_byte_at(key, nearest.depth)) or next(
                iter(children.values())
            )
        if nearest and nearest.key == key:
            nearest.absorb(terminal)
            return

        depth = _common_prefix_length(key, nearest.key) if nearest else 0
        parent = self._root
        while True:
            edge = _byte_at(key, parent.depth)
            child = parent.children.get(edge)
            if type(child) is not _Branch or child.depth > depth:
                break
            parent = child
        if child is None:
            parent.children[edge] = terminal
        else:
            branch_children = {
                _byte_at(nearest.key, depth): child,
                _byte_at(key, depth): terminal,
            }
            parent.children[edge] = _Branch(depth, branch_children)
        self._subtree_bytes[_byte_at(key, 0)] += len(key) + _BYTES_PER_NODE
        self.size_bytes += len(key) + _BYTES_PER_NODE

    def evict(self, target_bytes: int = 0) -> Iterator[Terminal]:
        """Evict the largest subtrees to fit ``target_bytes``, yielding terminals in key order."""
        edges = []
        for edge, _ in self._subtree_bytes.most_common():
            if self.size_bytes > target_bytes:
                self.size_bytes -= self._subtree_bytes.pop(edge)
                edges.append(edge)
        stack = [self._root.children.pop(edge) for edge in sorted(edges, reverse=True)]
        while stack:
            node = stack.pop()
            if type(node) is _Branch:
                stack += [
                    node.children[edge] for edge in sorted(node.children, reverse=True)
                ]
            else:
                yield node


def _spill(terminals: Iterable[Terminal], folder: str) -> Iterator[Terminal]:
    """Eagerly write terminals to a file. Return an iterator that reads it and then deletes it."""
    name, count = f"subtrees-{uuid.uuid4().hex}", 0
    with new_file(folder, name) as stream:
        for terminal in terminals:
            pickle.dump(
                (terminal.key, terminal.owner, terminal.count, terminal.origins), stream
            )
            count += 1

    def read_spill_file() -> Iterator[Terminal]:
        with open_file(f"{folder}/{name}") as stream:
            for _ in range(count):
                yield Terminal(*pickle.load(stream))
        filesystem, path = resolve_filesystem(f"{folder}/{name}")
        filesystem.delete_file(path)

    return read_spill_file()


class SpillingTrie:
    """A memory-bounded trie that spills evicted subtrees to files and merges them in ``drain``."""

    def __init__(self, memory_bytes: int, folder: str):
        self._memory_bytes = memory_bytes
        self._folder = folder
        self._trie = RadixTrie()
        self._spilled: list[Iterator[Terminal]] = []

    def insert(self, terminal: Terminal) -> None:
        self._trie.insert(terminal)
        if self._trie.size_bytes > self._memory_bytes:
            self._spilled.append(
                _spill(self._trie.evict(self._memory_bytes // 2), self._folder)
            )

    def drain(self) -> Iterator[Terminal]:
        """Merge in-memory and spilled terminals into one per distinct key, in key order."""
        by_key = attrgetter("key")
        merged = heapq.merge(self._trie.evict(), *self._spilled, key=by_key)
        return (reduce(Terminal.absorb, group) for _, group in groupby(merged, by_key))

"""A Patricia trie that aggregates values by byte-string key in bounded memory."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa

from daytally.llm.shared_files import SpilledTable

Value = list[int]
Entry = tuple[bytes, Value]
Combiner = Callable[[Value, Value], Value]

_ENTRY_BYTES = 512
_INITIAL_STRIDE = 128


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming that the first ``known`` bytes already match."""
    end = min(len(left), len(right))
    stride = _INITIAL_STRIDE
    while known < end:
        stop = min(end, known + stride)
        if difference := int.from_bytes(left[known:stop]) ^ int.from_bytes(
            right[known:stop]
        ):
            return stop - (difference.bit_length() + 7) // 8
        known, stride = stop, 2 * stride
    return end


class _Node:
    __slots__ = ("children", "label", "value")

    def __init__(self, label: bytes, value: Value | None = None) -> None:
        self.label, self.value = label, value
        self.children: dict[int, _Node] = {}

    def entries(self) -> Iterator[Entry]:
        """Yield this subtree's entries in key order, with keys starting at this node's label."""
        stack = [(b"", self)]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.value is not None:
                yield key, node.value
            stack.extend(
                (key, child) for _, child in sorted(node.children.items(), reverse=True)
            )


class RadixTrie:
    """A trie with substring edge labels, so a shared prefix is stored and compared once."""

    def __init__(self, combiner: Combiner) -> None:
        self.root = _Node(b"")
        self.size = 0
        self._fold = combiner
        self._subtree_sizes: defaultdict[int, int] = defaultdict(int)

    def insert(self, key: bytes, value: Value) -> None:
        """Insert a key, combining the old and new values if it already exists."""
        node, depth = self.root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                node.children[key[depth]] = _Node(key[depth:], value)
                self._grow(key, len(key) - depth)
                return
            if not key.startswith(child.label, depth):
                prefix_length = common_prefix(
                    child.label, key[depth : depth + len(child.label)], 1
                )
                split_node = node.children[key[depth]] = _Node(
                    child.label[:prefix_length]
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
            node, depth = child, depth + len(child.label)
        if node.value is None:
            node.value = value
            self._grow(key, 0)
        else:
            node.value = self._fold(node.value, value)

    def detach_largest(self) -> _Node:
        """Remove and return the root's largest subtree."""
        first_byte = max(self._subtree_sizes, key=self._subtree_sizes.__getitem__)
        self.size -= self._subtree_sizes.pop(first_byte)
        return self.root.children.pop(first_byte)

    def _grow(self, key: bytes, label_bytes: int) -> None:
        if key:
            self._subtree_sizes[key[0]] += label_bytes + _ENTRY_BYTES
            self.size += label_bytes + _ENTRY_BYTES


def combine_partial(
    entries: Iterable[Entry], combiner: Combiner, max_bytes: int
) -> Iterator[Entry]:
    """Partially aggregate by key, flushing above ``max_bytes``. Keys may repeat in the output."""
    trie = RadixTrie(combiner)
    for key, value in entries:
        trie.insert(key, value)
        if trie.size > max_bytes:
            yield from trie.root.entries()
            trie = RadixTrie(combiner)
    yield from trie.root.entries()


def combine_with_spill(
    entries: Iterable[Entry], combiner: Combiner, max_bytes: int, folder: str
) -> Iterator[Entry]:
    """Yield each distinct key once, with all its values combined.

    Whenever the trie exceeds ``max_bytes``, its largest subtrees are spilled to ``folder``. Each
    spilled branch is later aggregated separately, with its common prefix stripped from the keys.
    """
    stack = [(b"", entries)]
    while stack:
        prefix, pending_entries = stack.pop()
        trie = RadixTrie(combiner)
        spilled_branches: defaultdict[int, _SpilledBranch] = defaultdict(
            lambda: _SpilledBranch(folder)
        )
        for key, value in pending_entries:
            trie.insert(key, value)
            if trie.size > max_bytes:
                while trie.size > max_bytes // 2:
                    subtree = trie.detach_largest()
                    spilled_branches[subtree.label[0]].add(subtree)
        for first_byte, branch in spilled_branches.items():
            if first_byte in trie.root.children:
                branch.add(trie.root.children.pop(first_byte))
            stack.append((prefix + branch.prefix, branch.remainders()))
        yield from ((prefix + key, value) for key, value in trie.root.entries())


class _SpilledBranch:
    """Spilled subtrees whose keys start with the same byte."""

    def __init__(self, folder: str) -> None:
        self.prefix = b""
        self._folder = folder
        self._spills: list[SpilledTable] = []

    def add(self, subtree: _Node) -> None:
        prefix_length = (
            common_prefix(self.prefix, subtree.label) if self._spills else None
        )
        self.prefix = subtree.label[:prefix_length]
        keys, values = zip(*subtree.entries())
        table = pa.table({"key": pa.array(keys, pa.large_binary()), "value": values})
        self._spills.append(SpilledTable(self._folder, table))

    def remainders(self) -> Iterator[Entry]:
        prefix_length = len(self.prefix)
        rows = chain.from_iterable(zip(*spill.take().columns) for spill in self._spills)
        return ((key.as_py()[prefix_length:], value.as_py()) for key, value in rows)

"""Deep-shallow sorting of suffixes.

Suffixes are sorted by their first bytes with a multikey sort, eight bytes at a
time, in which a suffix drops out as soon as no other shares its beginning. What
remains shares a long beginning; a blind trie, which looks only at the bytes
where its suffixes part and then compares one of them whole, orders each group.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32


class BlindTrie:
    """Orders byte strings of equal length; each leaf holds the positions of equal ones."""

    def __init__(self):
        self.root = None

    def add(self, text: bytes, position: int) -> None:
        if self.root is None:
            self.root = (text, [position])
            return
        node = self.root
        while isinstance(node, dict):
            children = node["children"]
            node = children.get(text[node["at"]]) or next(iter(children.values()))
        if node[0] == text:
            node[1].append(position)
            return
        differ = int.from_bytes(node[0]) ^ int.from_bytes(text)
        at = len(text) - (differ.bit_length() + 7) // 8
        other, parent, node = node[0], None, self.root
        while isinstance(node, dict) and node["at"] < at:
            parent, node = node, node["children"][text[node["at"]]]
        leaf = (text, [position])
        if isinstance(node, dict) and node["at"] == at:
            node["children"][text[at]] = leaf
            return
        branch = {"at": at, "children": {other[at]: node, text[at]: leaf}}
        if parent is None:
            self.root = branch
        else:
            parent["children"][text[parent["at"]]] = branch

    def leaves(self) -> list[list[int]]:
        """The positions of each distinct string, in the order of the strings."""
        found, open_nodes = [], [self.root] if self.root is not None else []
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node, dict):
                open_nodes += [node["children"][b] for b in sorted(node["children"], reverse=True)]
            else:
                found.append(node[1])
        return found


def equal_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> list[list[int]]:
    """Groups of ``starts`` whose next ``length`` bytes are equal, in the order of those bytes; single ones are left out."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    eight = np.zeros(len(data), np.uint64)
    for k in range(8):
        eight |= padded[k : k + len(data)] << np.uint64(56 - 8 * k)
    group = np.zeros(len(starts), np.int64)
    shallow = min(SHALLOW, length // 8 * 8)
    for depth in range(0, shallow, 8):
        key = eight[starts + depth]
        order = np.lexsort((key, group)) if depth else np.argsort(key, kind="stable")
        starts, group, key = starts[order], group[order], key[order]
        new = np.ones(len(starts) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        shared = ~(new[:-1] & new[1:])
        group, starts = np.cumsum(new[:-1])[shared], starts[shared]
    text, found = data.tobytes(), []
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else np.zeros(1, int)
    places = starts.tolist()
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        trie = BlindTrie()
        for p in places[a:b]:
            trie.add(text[p + shallow : p + length], p)
        found += [leaf for leaf in trie.leaves() if len(leaf) > 1]
    return found

"""Order suffixes by deep-shallow sorting.

Multikey quicksort orders the suffixes by their first bytes.  Groups that still
agree after a shallow depth have long common prefixes; a blind trie orders
them, which looks at one byte per branch and compares each suffix in full only
once.
"""

from __future__ import annotations

SHALLOW_BYTES = 12


def common_prefix(a: bytes, b: bytes) -> int:
    """How many bytes two strings share at their start."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


def _byte(s: bytes, depth: int) -> int:
    return s[depth] if depth < len(s) else -1


def sort_suffixes(suffixes: list[bytes], depth: int = 0) -> tuple[list[int], list[int]]:
    """The suffixes' order, and the common prefix of each with the one after
    it.  All of them must share their first ``depth`` bytes."""
    order: list[int] = []
    shared: list[int] = []
    # Work still to do, last first: a group and its depth, or the prefix that two groups share.
    tasks: list = [(list(range(len(suffixes))), depth)]
    while tasks:
        task = tasks.pop()
        if isinstance(task, int):
            shared.append(task)
            continue
        group, at = task
        if len(group) == 1:
            order += group
        elif at >= depth + SHALLOW_BYTES or all(len(suffixes[i]) <= at for i in group):
            _order_by_blind_trie(suffixes, group, order, shared)
        else:
            middle = _byte(suffixes[group[len(group) // 2]], at)
            below = [i for i in group if _byte(suffixes[i], at) < middle]
            equal = [i for i in group if _byte(suffixes[i], at) == middle]
            above = [i for i in group if _byte(suffixes[i], at) > middle]
            parts = [(p, d) for p, d in ((below, at), (equal, at + 1), (above, at)) if p]
            for n, part in enumerate(reversed(parts)):
                tasks += [at, part] if n else [part]
    return order, shared


class _Branch:
    """An inner node: the length of its prefix, and its children by next byte."""

    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict) -> None:
        self.depth, self.children = depth, children


def _order_by_blind_trie(suffixes: list[bytes], group: list[int], order: list[int], shared: list[int]) -> None:
    root: _Branch | list[int] = [group[0]]  # a leaf holds equal suffixes
    for i in group[1:]:
        suffix, node = suffixes[i], root
        while isinstance(node, _Branch):  # blind: only the branching bytes are looked at
            node = node.children.get(_byte(suffix, node.depth)) or next(iter(node.children.values()))
        other = suffixes[node[0]]
        same = common_prefix(suffix, other)
        if same == len(suffix) == len(other):
            node.append(i)
            continue
        parent, node = None, root
        while isinstance(node, _Branch) and node.depth < same:
            parent, node = node, node.children[_byte(suffix, node.depth)]
        if isinstance(node, _Branch) and node.depth == same:
            node.children[_byte(suffix, same)] = [i]
            continue
        branch = _Branch(same, {_byte(other, same): node, _byte(suffix, same): [i]})
        if parent is None:
            root = branch
        else:
            parent.children[_byte(suffix, parent.depth)] = branch
    tasks: list = [root]
    while tasks:
        node = tasks.pop()
        if isinstance(node, int):
            shared.append(node)
        elif isinstance(node, _Branch):
            for n, key in enumerate(sorted(node.children, reverse=True)):
                tasks += [node.depth, node.children[key]] if n else [node.children[key]]
        else:
            order += node
            shared += [len(suffixes[node[0]])] * (len(node) - 1)

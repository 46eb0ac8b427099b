"""Prefix tree of one host's generalised paths, with statistically similar branches merged.

Two sibling branches are merged if a two-proportion z-test finds no significant difference in their
labels at their roots or at any common descendant, as in the state merging of Carrasco and Oncina,
"Learning Stochastic Regular Grammars by Means of a State Merging Method" (1994).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

WILDCARD = "*"
_MAX_DISPLAY_NAMES = 8


@dataclass(slots=True)
class LabelCounts:
    """Counts of labelled URLs, and of those labelled bad, in a node's subtree."""

    labelled: int = 0
    bad: int = 0

    def add(self, other: LabelCounts) -> None:
        self.labelled += other.labelled
        self.bad += other.bad

    def differs(self, other: LabelCounts, z: float) -> bool:
        """Return True if the two bad-label rates differ by more than ``z`` standard errors."""
        labelled = self.labelled + other.labelled
        bad = self.bad + other.bad
        diff = self.bad * other.labelled - other.bad * self.labelled
        return labelled * diff**2 > z**2 * self.labelled * other.labelled * bad * (
            labelled - bad
        )


@dataclass
class _Branch(LabelCounts):
    """A prefix tree node. The child keyed by None holds the paths that end at this node."""

    names: set[str] = field(default_factory=set)
    shapes: list[str] = field(default_factory=list)
    children: dict[str | None, _Branch] = field(
        default_factory=lambda: defaultdict(_Branch)
    )


def _find_common_nodes(
    left_root: _Branch, right_root: _Branch
) -> list[tuple[_Branch, _Branch]]:
    pairs = [(left_root, right_root)]
    for left, right in pairs:
        common_names = left.children.keys() & right.children.keys()
        pairs += [(left.children[name], right.children[name]) for name in common_names]
    return pairs


def _merge_similar_branches(siblings: list[_Branch], z: float) -> list[_Branch]:
    """Greedily merge each branch into the first similar one, by descending label count."""
    merged = []
    for branch in sorted(siblings, key=lambda node: (-node.labelled, min(node.names))):
        for node_pairs in (
            _find_common_nodes(candidate, branch) for candidate in merged
        ):
            if not any(target.differs(source, z) for target, source in node_pairs):
                for target, source in node_pairs:
                    target.add(source)
                    target.names |= source.names
                    target.shapes += source.shapes
                    for name, child in source.children.items():
                        target.children.setdefault(name, child)
                break
        else:
            merged.append(branch)
    return merged


def _format_names(names: set[str]) -> str:
    if WILDCARD in names or len(names) > _MAX_DISPLAY_NAMES:
        return WILDCARD
    return min(names) if len(names) == 1 else f"({'|'.join(sorted(names))})"


def merge_siblings(
    siblings: Iterable[tuple[str, dict[int, LabelCounts]]], z: float
) -> Iterator[tuple[str, str, str]]:
    """Merge one tree level like :func:`merge_shapes`, without holding every branch in memory.

    ``siblings`` holds ``(name, label counts by node)``, sorted by descending label count, then name.
    Yields each name, the first name in its group, and the group's display text for templates.
    """
    groups = []
    for name, node_counts in siblings:
        for names, pooled in groups:
            if not any(
                pooled[key].differs(node_counts[key], z)
                for key in node_counts
                if key in pooled
            ):
                break
        else:
            names, pooled = [], defaultdict(LabelCounts)
            groups.append((names, pooled))
        for key, counts in node_counts.items():
            pooled[key].add(counts)
        if len(names) > _MAX_DISPLAY_NAMES:
            yield name, names[0], WILDCARD
        else:
            names.append(name)
    for names, _ in groups:
        yield from ((name, names[0], _format_names(set(names))) for name in names)


def merge_shapes(
    counts: Iterable[tuple[str, int, int]], z: float
) -> Iterator[tuple[str, str, int, int]]:
    """Yield each shape with its template and template counts, given ``(shape, labelled, bad)``."""
    root = _Branch()
    for shape, labelled, bad in counts:
        branch = root
        for name in [*shape.split("/"), None]:
            branch = branch.children[name]
            branch.names.add(name)
            branch.labelled += labelled
            branch.bad += bad
        branch.shapes.append(shape)

    stack = [(root, "")]
    while stack:
        branch, template = stack.pop()
        if leaf := branch.children.pop(None, None):
            yield from (
                (shape, template[1:], leaf.labelled, leaf.bad) for shape in leaf.shapes
            )
        for child in _merge_similar_branches(list(branch.children.values()), z):
            stack.append((child, f"{template}/{_format_names(child.names)}"))

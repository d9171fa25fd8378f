"""Union-free regular expressions over markup, inferred by sequence alignment.

A *pattern* is a text slot, an element containing a sequence of patterns, or a group
of patterns. Each may be optional or repeated, but there is no alternation.
Aligning two patterns and resolving their mismatches gives one that matches both:

- differing texts make a slot variable,
- a sequence that repeats consecutively becomes a repeated group,
- a sequence present on only one side becomes optional.

A *wrapper* is the pattern inferred from all pages of a host. See Crescenzi,
Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web
Sites" (2001).

Unclosed tags can nest a page thousands of levels deep, so all traversals are iterative.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

SLOT = "#text"

_MAX_GROUP_LENGTH = 4


class SlotStats(NamedTuple):
    """Statistics on a slot's content, aggregated across pages.

    ``text`` is a hash of the slot's text, and ``story`` a hash of the page's title and
    longest block. Each becomes ``None`` once it differs between two pages.
    """

    pages: int
    characters: int
    link_characters: int
    text: int | None
    story: int | None

    def joined(self, other: SlotStats) -> SlotStats:
        return SlotStats(
            self.pages + other.pages,
            self.characters + other.characters,
            self.link_characters + other.link_characters,
            self.text if self.text == other.text else None,
            self.story if self.story == other.story else None,
        )


@dataclass
class Pattern:
    """An expression tree node. In a single page's pattern, ``blocks`` holds a slot's block indices."""

    label: str
    parts: list[Pattern] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    evidence: SlotStats | None = None
    blocks: list[int] = field(default_factory=list)

    def __str__(self) -> str:
        pieces, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                pieces.append(node)
                continue
            quantifier = ("", "+", "?", "*")[2 * node.optional + node.repeated]
            if node.label == SLOT:
                pieces.append(SLOT + quantifier)
                continue
            opening, closing = "()" if node.is_group else (f"{node.label}[", "]")
            pieces.append(opening)
            stack.append(closing + quantifier)
            stack += [item for part in reversed(node.parts) for item in (" ", part)][1:]
        return "".join(pieces)

    @property
    def is_group(self) -> bool:
        return self.label[0] == "("

    def nodes(self) -> list[Pattern]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.parts
        return nodes

    def size(self) -> int:
        return len(self.nodes())

    def slots(self) -> list[Pattern]:
        return [node for node in self.nodes() if node.label == SLOT]

    def slots_by_path(self) -> dict[str, Pattern]:
        """Return the slots keyed by a digest of their label path from the root.

        Siblings with the same label are numbered. Groups are left out of the path, so
        a sequence has the same paths whether or not a page repeats it.
        """
        nodes = [("", self)]
        for path, node in nodes:
            stack, label_counts = node.parts[::-1], {}
            while stack:
                part = stack.pop()
                if part.is_group:
                    stack += part.parts[::-1]
                else:
                    ordinal = label_counts[part.label] = (
                        label_counts.get(part.label, 0) + 1
                    )
                    nodes.append(
                        (
                            xxhash.xxh128_hexdigest(f"{path} {part.label} {ordinal}"),
                            part,
                        )
                    )
        return {path: node for path, node in nodes if node.label == SLOT}

    def absorb(self, other: Pattern) -> None:
        """Generalise in place to also match ``other``, which must have the same label and is consumed."""
        pairs = [(self, other)]
        for node, other_node in pairs:
            node.optional |= other_node.optional
            node.repeated |= other_node.repeated
            if node.label == SLOT:
                node.blocks += other_node.blocks
                node.evidence = node.evidence and node.evidence.joined(
                    other_node.evidence
                )
                continue
            parts = []
            for left, right in align(node, other_node):
                if left and right:
                    pairs.append((left, right))
                else:
                    (left or right).optional = True
                parts.append(left or right)
            node.parts = parts

    def to_json(self) -> str:
        """Serialise the nodes in breadth-first order, each with its child count."""
        records = [
            [
                node.label,
                len(node.parts),
                int(node.optional),
                int(node.repeated),
                node.evidence,
            ]
            for node in self.nodes()
        ]
        return json.dumps(records, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Pattern:
        records, start = json.loads(text), 1
        nodes = [
            cls(label, [], bool(optional), bool(repeated), stats and SlotStats(*stats))
            for label, _, optional, repeated, stats in records
        ]
        for node, (_, count, *_) in zip(nodes, records):
            node.parts, start = nodes[start : start + count], start + count
        return nodes[0]


def collapse_repeats(parts: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repeats of single parts, then of sequences, into repeated patterns."""
    collapsed = _collapse_adjacent(parts)
    if len(collapsed) < 4:
        return collapsed
    labels = [part.label for part in collapsed]
    tandem_repeats = {
        tuple(labels[start : start + length])
        for length in range(2, _MAX_GROUP_LENGTH + 1)
        for start in range(len(labels) - 2 * length + 1)
        if labels[start : start + length] == labels[start + length : start + 2 * length]
    }
    return _collapse_adjacent(_group_matching_runs(collapsed, tandem_repeats))


def _collapse_adjacent(parts: list[Pattern]) -> list[Pattern]:
    collapsed = parts[:1]
    for part in parts[1:]:
        if part.label == collapsed[-1].label:
            collapsed[-1].absorb(part)
            collapsed[-1].repeated = True
        else:
            collapsed.append(part)
    return collapsed


def _group_matching_runs(
    parts: list[Pattern], groups: set[tuple[str, ...]]
) -> list[Pattern]:
    """Wrap each run of parts in a group if its label sequence is in ``groups``."""
    if not groups:
        return parts
    labels, grouped, start = tuple(part.label for part in parts), [], 0
    while start < len(parts):
        runs = (
            labels[start : start + length] for length in range(2, _MAX_GROUP_LENGTH + 1)
        )
        if matched := next((run for run in runs if run in groups), ()):
            grouped.append(
                Pattern(f"({' '.join(matched)})", parts[start : start + len(matched)])
            )
        else:
            grouped.append(parts[start])
        start += len(matched) or 1
    return grouped


def align(
    first: Pattern, second: Pattern
) -> Iterator[tuple[Pattern | None, Pattern | None]]:
    """Align two patterns' parts in order, maximising matches. Unmatched parts pair with ``None``."""
    left, right = first.parts, second.parts
    if [part.label for part in left] == [part.label for part in right]:
        return zip(left, right)
    # A sequence that repeats on one side may occur only once, ungrouped, on the other.
    groups = {
        tuple(child.label for child in part.parts)
        for part in left + right
        if part.is_group
    }
    return reversed(
        [
            *_backward_alignment(
                _group_matching_runs(left, groups), _group_matching_runs(right, groups)
            )
        ]
    )


def _backward_alignment(
    left: list[Pattern], right: list[Pattern]
) -> Iterator[tuple[Pattern | None, Pattern | None]]:
    """Yield a longest common subsequence (LCS) alignment by label, in reverse order.

    Each row of the DP table is a bitmask, with bits set where the length does not increase.
    See Hyyrö, "Bit-Parallel LCS-length Computation Revisited" (2004).
    """
    label_masks: dict[str, int] = {}
    for position, part in enumerate(left):
        label_masks[part.label] = label_masks.get(part.label, 0) | 1 << position
    rows = [(1 << len(left)) - 1]
    for part in right:
        matches = rows[-1] & label_masks.get(part.label, 0)
        rows.append(((rows[-1] + matches) | (rows[-1] - matches)) & rows[0])

    i, j = len(left), len(right)
    while i or j:
        if i and rows[j] >> (i - 1) & 1:
            i -= 1
            yield left[i], None
        elif i and left[i - 1].label == right[j - 1].label:
            i, j = i - 1, j - 1
            yield left[i], right[j]
        else:
            j -= 1
            yield None, right[j]

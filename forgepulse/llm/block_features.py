"""Named binary features extracted from a leaf block's ancestors, heading and text.

Features are not hard rules; their weights are learned. A region name such as `sidebar` is
informative on an element next to the article but not on a wrapper around it, so each name is
crossed with whether its element contains the page title and most of the page's prose.
"""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from forgepulse.llm.dom_blocks import BLOCK_TAGS, HEADINGS, Block, Element

# The nearest ancestors also get individual features, keyed by distance.
NUM_NEAREST_ANCESTORS = 3

# A short heading, such as "3 Comments", labels the blocks that follow it.
MAX_LABEL_WORDS = 3


class _AncestorFeatures(NamedTuple):
    """Features accumulated over an element's ancestors, plus the two innermost region names."""

    features: frozenset[str] = frozenset()
    inner: str = ""
    outer: str = ""
    in_main: bool = False


def block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return the features of each block on a page, in linear time regardless of nesting depth."""
    if not blocks:
        return []
    page = _PageLayout(blocks)
    ancestries = page.ancestries()
    has_main = any(ancestry.in_main for ancestry in ancestries.values())
    page_features = []
    label_features = []
    label_end = 0
    for index, (text, dom_context, link_density) in enumerate(blocks):
        element, ancestry = dom_context.element, ancestries[dom_context.element]
        if dom_context.block_tag in HEADINGS:
            words = re.sub(r"\d+", "0", text.lower()).split(maxsplit=MAX_LABEL_WORDS)
            is_label = len(words) <= MAX_LABEL_WORDS and index != page.title
            label_features = (
                [f"under={word.strip('():')}" for word in words] if is_label else []
            )
            label_end = page.ends[element.parent or element]
        context = f"{ancestry.in_main},{has_main}"
        features = [
            *ancestry.features,
            *(label_features if index < label_end else ()),
            context,
            f"inner={ancestry.inner}",
            f"inner={ancestry.inner},outer={ancestry.outer}",
            f"{context},title={(index > page.title) - (index < page.title)}",
            f"{context},tag={dom_context.block_tag}",
            f"{context},length={min(len(text).bit_length(), 9)}",
            f"{context},links={round(2 * link_density)}",
            f"{context},sentence={text[-1] in '.!?。'}",
            f"{context},copyright={'©' in text}",
        ]
        for distance in range(NUM_NEAREST_ANCESTORS):
            if element:
                features += [
                    f"{distance}={name}"
                    for name in (f"<{element.tag}>", *element.words)
                ]
                element = element.parent
        page_features.append(features)
    return page_features


class _PageLayout:
    """The block range and prose length of each element (parents first), and the `title` index."""

    def __init__(self, blocks: Sequence[Block]) -> None:
        self.starts: dict[Element, int] = {}
        self.ends, self.prose = Counter(), Counter()
        prose_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
        for index, block in enumerate(blocks):
            element, unvisited = block.setting.element, []
            self.prose[element] += prose_lengths[index]
            self.ends[element] = index + 1
            while element and element not in self.starts:
                unvisited.append(element)
                element = element.parent
            self.starts |= dict.fromkeys(reversed(unvisited), index)
        for element in reversed(self.starts):
            self.prose[element.parent] += self.prose[element]
            self.ends[element.parent] = max(
                self.ends[element.parent], self.ends[element]
            )
        self.title = _find_title_block(blocks, prose_lengths)

    def ancestries(self) -> dict[Element | None, _AncestorFeatures]:
        by_element = {None: _AncestorFeatures()}
        for element, start in self.starts.items():
            inherited = by_element[element.parent]
            added = [f"within=<{element.tag}>"] if element.tag in BLOCK_TAGS else []
            if not element.regions:
                by_element[element] = inherited._replace(
                    features=inherited.features.union(added)
                )
                continue
            has_title = start <= self.title < self.ends[element]
            has_most_prose = 2 * self.prose[element] > self.prose[None]
            for region in element.regions:
                added += [
                    f"{region},{has_title}",
                    f"{region},{has_title},{has_most_prose}",
                ]
            # Any region containing the title is a wrapper, except a header without most of the prose.
            is_wrapper = has_title and (has_most_prose or element.regions != ["header"])
            inner = "wrapper" if is_wrapper else "+".join(element.regions)
            in_main = inherited.in_main or "main" in element.regions
            by_element[element] = _AncestorFeatures(
                inherited.features.union(added), inner, inherited.inner, in_main
            )
        return by_element


def _find_title_block(blocks: Sequence[Block], prose_lengths: Sequence[float]) -> int:
    """Return the index of the `h1` with the most prose before the next `h1`.

    Falls back to the first block with at least the mean prose length.
    """
    prose_by_h1, current_h1 = Counter(), None
    for index, block in enumerate(blocks):
        current_h1 = index if block.setting.block_tag == "h1" else current_h1
        prose_by_h1[current_h1] += prose_lengths[index]
    prose_by_h1.pop(None, None)
    mean = sum(prose_lengths) / len(prose_lengths)
    first_long = next(
        (index for index, length in enumerate(prose_lengths) if length >= mean), 0
    )
    return max(prose_by_h1, key=prose_by_h1.get, default=first_long)

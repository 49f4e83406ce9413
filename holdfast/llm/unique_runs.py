"""Main-content extraction based on how often each block repeats across a host's pages.

Blocks are weighted by word count and heavily downweighted if other pages contain them too. The
main text is the region with the most weight. Weight can override markup hints: an element marked
as boilerplate is kept if it holds the page's unique text, and a low-weight `<article>` is a teaser.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from enum import IntEnum
from operator import attrgetter
from typing import NamedTuple

from holdfast.llm.markup import (
    HEADINGS,
    BoilerplateHint,
    Element,
    Landmark,
    Page,
    is_comments_heading,
)


class Repetition(IntEnum):
    """Whether a block appears on none, some or most of its host's other pages."""

    UNIQUE = 0
    QUOTED = 1
    TEMPLATE = 2


class HostStats(NamedTuple):
    """A host's distinct page count and mean word count per page."""

    pages: int
    page_words: float


_REPETITION_WEIGHTS = {
    Repetition.UNIQUE: 1,
    Repetition.QUOTED: 1 / 4,
    Repetition.TEMPLATE: 1 / 64,
}
# Score multiplier and word-count bonus for a content candidate with a title or landmark.
_SIGN, _SIGN_WORDS = 8, 10
_LANDMARK_SCORES = {
    Landmark.NONE: 0,
    Landmark.NAMED: 1,
    Landmark.ARTICLE: 1,
    Landmark.MAIN: 2,
}
# Per hint: the score divisor, and the minimum unique words required without a landmark.
_BOILERPLATE_THRESHOLDS = {
    BoilerplateHint.FORM: (2, 10),
    BoilerplateHint.HEADER: (16, 50),
    BoilerplateHint.FURNITURE: (16, 50),
    BoilerplateHint.COMMENTS: (256, 50),
}
_RUN_KEY = attrgetter("parent", "kind")


class _ContentCandidate(NamedTuple):
    strength: float
    element: int
    weight: float
    landmark: int
    titled: bool


class _PageAnalysis:
    """A page and its per-block features. Blocks are passed as lists of indices in page order."""

    def __init__(
        self,
        page: Page,
        words: Sequence[int],
        repetition: Sequence[int],
        host: HostStats,
    ):
        self.elements, self.host = page.elements, host
        self.words, self.repetition = words, repetition
        self.texts = [block.text for block in page.blocks]
        self.element = [block.element for block in page.blocks]
        self.links = [block.mostly_links for block in page.blocks]
        self.tag = [page.elements[element].tag for element in self.element]
        self.weight = [
            (
                0
                if mostly_links or tag in HEADINGS
                else n_words * _REPETITION_WEIGHTS[level]
            )
            for n_words, level, mostly_links, tag in zip(
                words, repetition, self.links, self.tag
            )
        ]

    def nearest(self, predicate: Callable[[Element], object]) -> list[int]:
        """Return the index of each element's nearest matching ancestor-or-self, or 0 if none."""
        matches = [0]
        for index, element in enumerate(self.elements[1:], 1):
            matches.append(index if predicate(element) else matches[element.parent])
        return matches

    def outwards(self, element: int) -> list[int]:
        """Return the element and its ancestors, innermost first."""
        path = [element]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path

    def weigh(self, blocks: Iterable[int]) -> float:
        """Return the total weight of the blocks."""
        return sum(self.weight[block] for block in blocks)

    def without_furniture(self) -> list[int]:
        """Drop blocks in likely boilerplate elements, unless their score overrides the hint."""
        scopes = self.nearest(lambda element: element.doubt > BoilerplateHint.SLIGHT)
        weights = Counter()
        landmarks = Counter()
        titled = set()
        for scope, element in zip(scopes, self.elements):
            landmarks[scope] = max(landmarks[scope], element.landmark)
        for block, element in enumerate(self.element):
            weights[scopes[element]] += self.weight[block]
            if (
                self.tag[block] == "h1"
                and self.repetition[block] != Repetition.TEMPLATE
            ):
                titled.add(scopes[element])
        candidates = {}
        for scope, landmark in landmarks.items():
            signals = _LANDMARK_SCORES[landmark] + (
                scope in titled and weights[scope] > 0
            )
            score = _SIGN**signals * (weights[scope] + _SIGN_WORDS * (signals > 0))
            candidates[scope] = _ContentCandidate(
                score, scope, weights[scope], landmark, scope in titled
            )
        best = {}
        enclosing = self.nearest(attrgetter("landmark"))
        for scope in sorted(candidates.keys() - {0}, reverse=True):
            parent = self.elements[scope].parent
            outer = candidates[scopes[parent]]
            # A landmark that encloses both candidates favours neither.
            shares_landmark = (
                self.elements[enclosing[parent]].landmark >= outer.landmark
            )
            score = (
                outer.weight if shares_landmark and not outer.titled else outer.strength
            )
            candidate = best.get(scope, candidates[scope])
            if self._overturns(candidate, self.elements[scope].doubt, score):
                best[outer.element] = max(best.get(outer.element, candidate), candidate)
        allowed = set(self.outwards(best.get(0, candidates[0]).element))
        return [
            block
            for block, element in enumerate(self.element)
            if scopes[element] in allowed
        ]

    def _overturns(
        self, candidate: _ContentCandidate, hint: int, outer_score: float
    ) -> bool:
        """Return whether the candidate has enough evidence to override the boilerplate hint.

        Uniqueness is weak evidence on a single-page host, and no evidence for user comments.
        """
        penalty, min_words = _BOILERPLATE_THRESHOLDS[hint]
        unverified = self.host.pages < 2 and hint != BoilerplateHint.FORM
        is_long = (
            candidate.weight
            * (_REPETITION_WEIGHTS[Repetition.QUOTED] if unverified else 1)
            >= min_words
        )
        has_title = (
            candidate.titled and candidate.weight > 0 and hint != BoilerplateHint.HEADER
        )
        eligible = has_title or (
            hint != BoilerplateHint.COMMENTS and (is_long or candidate.landmark > 0)
        )
        return eligible and candidate.strength > penalty * outer_score

    def title(self, blocks: list[int]) -> int | None:
        """Return the highest-level heading, ranking template ones last; None if absent or tied."""
        ranked = sorted(
            (self.repetition[block] == Repetition.TEMPLATE, self.tag[block], block)
            for block in blocks
            if self.tag[block] in HEADINGS
        )
        is_unambiguous = ranked and (len(ranked) == 1 or ranked[0][:2] < ranked[1][:2])
        return ranked[0][2] if is_unambiguous else None

    def within(self, blocks: list[int], landmark: Landmark) -> list[list[int]]:
        """Group blocks by their outermost enclosing `landmark`, omitting blocks without one."""
        outermost, groups = [0], {}
        for index, element in enumerate(self.elements[1:], 1):
            outermost.append(
                outermost[element.parent] or index * (element.landmark == landmark)
            )
        for block in blocks:
            groups.setdefault(outermost[self.element[block]], []).append(block)
        return [group for element, group in groups.items() if element]

    def region(self, blocks: list[int]) -> tuple[list[int], bool]:
        """Return the blocks of the main-content landmarks, and whether those are articles."""
        main = [
            block for group in self.within(blocks, Landmark.MAIN) for block in group
        ]
        if main and _SIGN * (self.weigh(main) + _SIGN_WORDS) > self._heaviest_article(
            blocks
        ):
            blocks = main
        title = self.title(blocks)
        headline = title if title is not None and self.tag[title] == "h1" else None
        for landmark in (Landmark.ARTICLE, Landmark.NAMED)[: 1 + (blocks is not main)]:
            groups = self.within(blocks, landmark)
            weights = list(map(self.weigh, groups))
            headline_groups = [
                group for group in groups if headline in group and len(group) > 1
            ]
            if headline_groups and landmark == Landmark.ARTICLE:
                return headline_groups[0], True
            if headline_groups or (groups and 2 * sum(weights) >= self.weigh(blocks)):
                min_weight = max(weights) / 4 if landmark == Landmark.ARTICLE else 0
                selected = (
                    group
                    for group, weight in zip(groups, weights)
                    if weight >= min_weight
                )
                return [
                    block for group in selected for block in group
                ], landmark == Landmark.ARTICLE
            if (
                landmark == Landmark.ARTICLE
                and groups
                and self._heads_prose(title, blocks)
            ):
                teasers = {
                    block for group in groups if title not in group for block in group
                }
                blocks = [block for block in blocks if block not in teasers]
        return blocks, False

    def _heads_prose(self, title: int | None, blocks: list[int]) -> bool:
        """Return whether the title's parent contains body text, to tell it from a site name."""
        if title is None:
            return False
        parent = self.elements[self.elements[self.element[title]].parent]
        in_parent = self.nearest(lambda element: element is parent)
        is_root = parent is self.elements[0]
        return any(
            self.weight[b] for b in blocks if is_root or in_parent[self.element[b]]
        )

    def _heaviest_article(self, blocks: list[int]) -> float:
        return max(map(self.weigh, self.within(blocks, Landmark.ARTICLE)), default=0)

    def without_slight_doubts(self, blocks: list[int]) -> list[int]:
        """Drop blocks with a weak boilerplate hint, except unique prose in a landmark or section.

        The highest-weight scope and its ancestors are always kept.
        """
        scopes = self.nearest(lambda element: element.doubt == BoilerplateHint.SLIGHT)
        if not any(scopes) or not blocks:
            return blocks
        containers = self.nearest(
            lambda element: element.landmark or element.tag == "section"
        )
        weights = Counter()
        for block in blocks:
            weights[scopes[self.element[block]]] += self.weight[block]
        allowed = set(self.outwards(max(weights, key=weights.get)))

        def should_keep(block: int) -> bool:
            element = self.element[block]
            is_prose = not (self.repetition[block] or self.links[block])
            return scopes[element] in allowed or (is_prose and containers[element] > 0)

        return list(filter(should_keep, blocks))

    def without_template(self, blocks: list[int], in_article: bool) -> list[int]:
        """Drop template blocks, unless so little remains that the host's pages are near-duplicates.

        Text shared by articles with no surrounding blocks in common is kept as a quotation.
        """
        content = [
            block for block in blocks if self.repetition[block] != Repetition.TEMPLATE
        ]
        if len(content) == len(blocks):
            return blocks
        block_stats = zip(self.words, self.repetition)
        avg_remaining = self.host.page_words
        avg_remaining -= sum(
            words for words, level in block_stats if level == Repetition.TEMPLATE
        )
        remaining, total = (
            sum(self.words[block] for block in group) for group in (content, blocks)
        )
        if not in_article:
            return blocks if not content and total > 4 * avg_remaining else content
        outer_levels = {
            self.repetition[block]
            for block in set(range(len(self.words))) - set(blocks)
        }
        is_quote = outer_levels and Repetition.TEMPLATE not in outer_levels
        return (
            blocks
            if is_quote
            or not content
            or total - remaining > max(remaining, avg_remaining)
            else content
        )

    def without_comments(self, blocks: list[int]) -> list[int]:
        """Drop elements starting with a heading like "3 comments" unless they contain the title."""
        first_blocks = {}
        dropped = [False] * len(self.elements)
        for block in blocks:
            first_blocks.setdefault(self.elements[self.element[block]].parent, block)
        for element, block in first_blocks.items():
            dropped[element] = self.tag[block] in HEADINGS and is_comments_heading(
                self.texts[block]
            )
        if not any(dropped) or (title := self.title(blocks)) is None:
            return blocks
        for element in self.outwards(self.element[title]):
            dropped[element] = False
        for index, element in enumerate(self.elements):
            dropped[index] |= dropped[element.parent]
        return [block for block in blocks if not dropped[self.element[block]]]

    def story(self, blocks: list[int]) -> list[int]:
        """Select the main-content blocks when no `<article>` identifies them.

        A quoted block is kept if it shares its parent and kind with a unique block or, as on a
        near-duplicate page, with the longest run of siblings. The title's run is also kept if it is
        longer than the page's unique text, as in a short republished article. The result is limited
        to the title's innermost ancestor that holds most of the remaining weight, which excludes
        unmarked comments and teasers.
        """
        title = self.title(blocks)
        blocks = [block for block in blocks if not self.links[block]]
        sizes = {block: self.words[block] * (block != title) for block in blocks}
        run_keys = {
            block: _RUN_KEY(self.elements[self.element[block]]) for block in blocks
        }
        unique = [block for block in blocks if not self.repetition[block]]
        lengths = Counter()
        for block in blocks:
            lengths[run_keys[block]] += sizes[block]
        selected = {run_keys[block] for block in unique} | {
            max(lengths, key=lengths.get, default=None)
        }
        if title in run_keys and lengths[run_keys[title]] > sum(
            sizes[block] for block in unique
        ):
            selected.add(run_keys[title])
        blocks = [block for block in blocks if run_keys[block] in selected]
        if title is None:
            return blocks
        distances = {
            element: n for n, element in enumerate(self.outwards(self.element[title]))
        }
        for index, element in enumerate(self.elements):
            distances.setdefault(index, distances[element.parent])
        weight_needed = self.weigh(blocks) / 2
        for distance, weight in sorted(
            (distances[self.element[b]], self.weight[b]) for b in blocks
        ):
            if (weight_needed := weight_needed - weight) < 0:
                return [
                    block
                    for block in blocks
                    if distances[self.element[block]] <= distance
                ]
        return blocks


def extract_main_text(
    page: Page, words: Sequence[int], repetition: Sequence[int], host: HostStats
) -> str:
    """Join the main-content blocks with spaces, given each block's word count and `Repetition`."""
    analysis = _PageAnalysis(page, words, repetition, host)
    blocks, in_article = analysis.region(analysis.without_furniture())
    blocks = blocks if in_article else analysis.without_comments(blocks)
    blocks = analysis.without_template(
        analysis.without_slight_doubts(blocks), in_article
    )
    if in_article:
        blocks = [
            block
            for block in blocks
            if not (analysis.links[block] and repetition[block])
        ]
    else:
        blocks = analysis.story(blocks)
    return " ".join(page.blocks[block].text for block in blocks)

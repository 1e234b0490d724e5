"""Heuristics for locating a page's article, which determines how its lines are aligned with another page's."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from geosluice.llm.html_lines import Line, ElementContext

# Down-weight text that also appears on a neighbouring page, since it is probably boilerplate.
_COMMON_WEIGHT = 0.1


class Layout(NamedTuple):
    """A page's lines, whether each is outside the article (``around``), and the known article containers."""

    lines: list[Line]
    around: list[bool]
    article_boxes: set[int]

    @classmethod
    def of(cls, lines: list[Line], common_texts: set[str]) -> Layout:
        """Locate the article from semantic markup, falling back to the range covering the headline and main prose."""
        weights = [
            len(line.text)
            * line.prose
            * (_COMMON_WEIGHT if line.text in common_texts else 1)
            for line in lines
        ]
        # A boilerplate marker that encloses the article itself, such as "content-sidebar-wrap", is a false positive.
        headline_ctx = min(
            (line.place for line in lines if _is_headline(line)),
            key=lambda ctx: ctx.furniture,
            default=ElementContext(),
        )
        max_boilerplate = headline_ctx.furniture if headline_ctx.article else 0
        indices = [
            i for i, line in enumerate(lines) if line.place.furniture <= max_boilerplate
        ]
        if semantic_indices := _lines_in_semantic_element(
            lines, weights, indices, "article"
        ) or _lines_in_semantic_element(lines, weights, indices, "main"):
            indices = semantic_indices

        path_weights = Counter()
        for i in indices:
            path_weights[lines[i].place.path] += weights[i]
        body_path = max(path_weights, key=path_weights.get, default=0)
        headlines = [i for i in indices if _is_headline(lines[i])]
        # Prefer a headline's path if it also holds substantial text, so a long comment thread is not chosen.
        for i in headlines:
            if (
                4 * (path_weights[lines[i].place.path] - weights[i])
                > path_weights[body_path]
            ):
                body_path = lines[i].place.path
        core_indices = headlines + [
            i for i in indices if lines[i].place.path == body_path
        ]

        if not (
            body_path
            and (
                semantic_indices
                or headlines
                or 2 * path_weights[body_path] > path_weights.total()
            )
        ):
            core_indices = []
        elif not semantic_indices:
            indices = range(min(core_indices), max(core_indices) + 1)
        article_indices = set(indices)
        outside_article = [
            line.place.furniture > max_boilerplate or i not in article_indices
            for i, line in enumerate(lines)
        ]
        return cls(
            lines, outside_article, {lines[i].place.box for i in core_indices} - {0}
        )

    def keys(self) -> list[tuple[int, str]]:
        """Return each line's alignment key: its DOM path, plus its text if it is inside the article."""
        return [
            (line.place.path, "" if is_outside else line.text)
            for line, is_outside in zip(self.lines, self.around)
        ]

    def checked_text(self, indices: Iterable[int]) -> str:
        """Join the text of the given lines, excluding those outside the article or in link-only containers."""
        lines = [self.lines[i] for i in indices if not self.around[i]]
        content_containers = self.article_boxes | {
            line.place.box for line in lines if line.prose
        }
        return " ".join(
            line.text for line in lines if line.place.box in content_containers
        )


def _is_headline(line: Line) -> bool:
    return line.place.block == "h1" and (line.prose or line.place.article > 0)


def _lines_in_semantic_element(
    lines: list[Line], weights: list[float], indices: list[int], tag: str
) -> list[int]:
    """Return the indices of lines in ``tag`` elements, unless those are only teasers or replies beside the headline."""
    element_ids = {i: getattr(lines[i].place, tag) for i in indices}
    headline_elements = {element_ids[i] for i in indices if _is_headline(lines[i])}
    if headline_elements - {0}:
        return [
            i for i in indices if element_ids[i] and element_ids[i] in headline_elements
        ]
    enclosed_indices = [i for i in indices if element_ids[i]]
    has_most_weight = 2 * sum(weights[i] for i in enclosed_indices) >= sum(
        weights[i] for i in indices
    )
    return enclosed_indices if has_most_weight or not headline_elements else []

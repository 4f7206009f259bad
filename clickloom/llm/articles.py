"""Main-content extraction for a single page, based on how often its blocks repeat on the host."""

from collections import Counter
from collections.abc import Iterable

import numpy as np

from clickloom.llm.markup import TEXT_TAGS, Element, Page

# A comment section can be longer than a short article, so favour text that directly follows the
# title. A block's weight decays by a factor of e per this many characters of unique text between
# the title and the block.
_DECAY_CHARS = 400

_CONTAINER_TAGS = ("article", "div", "section")


class PageLayout:
    """Per-block feature arrays for a page. `spread` counts the host's pages with each block."""

    def __init__(self, page: Page, page_counts: np.ndarray, min_template_pages: int):
        blocks = page.blocks
        self.page = page
        self.spread = page_counts
        self.template = page_counts >= min_template_pages
        self.lengths = np.array([len(block.text) for block in blocks], np.int64)
        self.linked = np.array([block.link_chars for block in blocks], np.int64)
        self.paths = np.array([block.element.path for block in blocks], np.int64)
        self.title = self._title()
        self.unmarked = ~self._furniture()
        # Give repeated text a small nonzero weight so that republished articles are still found.
        uniqueness = np.where(self.template, 0, np.where(page_counts > 1, 0.1, 1))
        self.weights = (
            np.maximum(self.lengths - self.linked, 0) * uniqueness * self.unmarked
        )

    def main_text(self) -> tuple[str, int]:
        """Return the article text and the number of blocks dropped as repeated boilerplate."""
        blocks, lengths = self.page.blocks, self.lengths
        in_article, main_path = self._article()
        in_article &= self.unmarked
        is_link_dense = self.linked > 0.7 * lengths
        is_prose = np.array([block.is_plain_prose for block in blocks], bool) | (
            self.paths == main_path
        )
        is_body = in_article & is_prose & ~is_link_dense
        is_content = is_body & ~self.template

        article_copies = (
            self.spread[is_content][lengths[is_content].argmax()]
            if is_content.any()
            else 1
        )
        is_boilerplate = np.where(is_body, self.template, self.spread > article_copies)
        if 5 * lengths[is_content].sum() < lengths[is_body].sum():
            # The article itself appears on nearly all of the host's pages, so keep its body.
            is_boilerplate &= ~is_body
        is_menu = is_link_dense & ~self._tagged("p", "h1", "h2", "h3")
        selected_indices = np.flatnonzero(in_article & ~is_boilerplate & ~is_menu)
        return " ".join(blocks[index].text for index in selected_indices), int(
            is_boilerplate.sum()
        )

    def _tagged(self, *tags: str) -> np.ndarray:
        return np.array([block.element.tag in tags for block in self.page.blocks], bool)

    def _within(self, elements: Iterable[Element]) -> np.ndarray:
        depth_deltas = np.zeros(len(self.lengths) + 1, np.int64)
        for element in elements:
            depth_deltas[element.start] += 1
            depth_deltas[element.end] -= 1
        return np.cumsum(depth_deltas[:-1]) > 0

    def _has_title(self, element: Element) -> bool:
        return self.title is not None and element.start <= self.title < element.end

    def _title(self) -> int | None:
        """Find the headline's index: an `h1`, or a block that makes up most of the page title."""
        page_title = self.page.title
        best_score = 0
        title_index = None
        for index, block in enumerate(self.page.blocks):
            element = block.element
            parent = block.element.parent or block.element
            in_banner = parent.furniture and parent.parent.tag not in (
                "article",
                "main",
            )
            matches_title = (
                2 * len(block.text) >= len(page_title) and block.text in page_title
            )
            if element.tag == "h1":
                score = 3 if matches_title else 2 * (not in_banner)
            else:
                score = matches_title and not (
                    element.furniture or in_banner or block.link_chars
                )
            if score > best_score and not self.template[index]:
                best_score, title_index = score, index
        return title_index

    def _furniture(self) -> np.ndarray:
        """Return a mask of blocks marked up as boilerplate, such as menus, ads and comments."""
        main_indices = np.flatnonzero(
            self._within(e for e in self.page.elements if e.tag == "main")
        )

        def wraps_article(element: Element) -> bool:
            """Detect layout wrappers, such as a page-wide form or a "with-sidebar" container."""
            if element.tag in ("nav", "aside", "header", "footer"):
                return False
            if (
                len(main_indices)
                and element.start <= main_indices[0]
                and main_indices[-1] < element.end
            ):
                return True
            return self._has_title(element) and element.end > self.title + 1

        is_boilerplate = self._within(
            e for e in self.page.elements if e.furniture and not wraps_article(e)
        )
        if self.title is not None:
            is_boilerplate[self.title] = False
        return is_boilerplate

    def _declared(self) -> np.ndarray | None:
        """Return a mask of blocks in `main` or `article` tags, unless the content precedes them."""
        region_mask = None
        for tag in ("main", "article"):
            elements = [e for e in self.page.elements if e.tag == tag]
            in_tag = self._within(elements)
            if elements and not in_tag.any() and self.title is None:
                return in_tag
            in_tag &= self.unmarked if region_mask is None else region_mask
            preceding_weights = self.weights[
                0 if self.title is None else self.title + 1 : in_tag.argmax()
            ]
            contains_title = self.title is not None and in_tag[self.title]
            if in_tag.any() and (
                contains_title or self.weights[in_tag].sum() >= preceding_weights.sum()
            ):
                region_mask = in_tag
        return region_mask

    def _article(self) -> tuple[np.ndarray, int | None]:
        """Return a mask of the article's blocks and the DOM path with the most unique text."""
        if len(self.lengths) == 0:
            return np.zeros(0, bool), None
        semantic_mask = self._declared()
        weights = self.weights * (1 if semantic_mask is None else semantic_mask)
        if self.title is not None:
            tail_weights = weights[self.title + 1 :]
            tail_weights *= np.exp(
                -np.minimum((np.cumsum(tail_weights) - tail_weights) / _DECAY_CHARS, 10)
            )
            weights[: self.title] *= 0.05
            weights[self.title] = 0
        text_indices = np.flatnonzero(weights)
        if len(text_indices) == 0:
            return (self.weights > 0 if semantic_mask is None else semantic_mask), None

        weight_by_path = Counter()
        for path, weight in zip(
            self.paths[text_indices].tolist(), weights[text_indices].tolist()
        ):
            weight_by_path[path] += weight
        path = max(weight_by_path, key=weight_by_path.get)
        body_indices = text_indices[self.paths[text_indices] == path]
        indices_after_title = body_indices[
            body_indices > (-1 if self.title is None else self.title)
        ]
        in_article = self._around(
            indices_after_title if len(indices_after_title) else body_indices
        )
        if self.title is not None:
            in_article[self.title] = True
        return in_article, path

    def _around(self, body_indices: np.ndarray) -> np.ndarray:
        """Return the block mask of the body's enclosing `article`, or its nearest container."""
        container = self.page.blocks[body_indices[0]].element
        while container.tag in TEXT_TAGS or (
            container.end <= body_indices[-1] and not self._has_title(container)
        ):
            container = container.parent
        ancestor = container
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor:
            return self._within([ancestor])
        # Containers after the last paragraph hold comments and teasers; keep only code and tables.
        last_index = body_indices[body_indices < container.end][-1]
        trailing_containers = (
            e
            for e in self.page.elements
            if e.tag in _CONTAINER_TAGS and e.start > last_index
        )
        return self._within([container]) & (
            ~self._within(trailing_containers) | self._tagged("pre", "td", "th")
        )

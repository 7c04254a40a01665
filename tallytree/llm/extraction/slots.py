"""Locates a page's main content among the slots of its template."""

from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import dataclass

from tallytree.llm.extraction.markup import HEADING_TAGS, TextBlock, Element, Page

# Tags that structure prose, as opposed to layout containers.
PROSE_TAGS = HEADING_TAGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure header hgroup li ol p pre
    summary table tbody tfoot th thead tr ul""".split()
)
# Wildcard occurrence index that matches every element with the slot's role.
ALL_SLOTS = -1
# Weight multiplier for text inside an <article> or <main> element when ranking slots.
DECLARED_BONUS = 5


@dataclass(frozen=True)
class Template:
    """The structure shared by a host's pages. Defaults to an empty template for standalone pages.

    `tokens` holds the tokens of the valid classes. `regular` holds those with the same count on
    every page that contains them, so each occurrence is a separate field rather than a list item.
    `main_slots` lists the (role, occurrence) pairs that contain articles, most frequent first.
    """

    tokens: Container[int] = frozenset()
    regular: Container[int] = frozenset()
    main_slots: Sequence[tuple[int, int]] = ()


class Slots:
    """Splits a page's non-boilerplate text into template text and slot content."""

    def __init__(self, page: Page, template: Template):
        self._page, self._template = page, template
        root = page.elements[0]
        self._article: dict[Element, Element | None] = {root: None}
        self._box = {root: root}
        self._holder = {root: root}
        self._is_declared = {root: False}
        for element in page.elements[1:]:
            is_content_root = element.tag == "article" or element.hint == "main"
            self._is_declared[element] = (
                is_content_root or self._is_declared[element.parent]
            )
        hints = self._hints()
        for element in page.elements[1:]:
            parent = element.parent
            is_container = element.tag not in PROSE_TAGS
            is_article = element.tag == "article" and not hints[element]
            self._article[element] = self._article[parent] or (
                element if is_article else None
            )
            self._box[element] = element if is_container else self._box[parent]
            # A container that is not in the template belongs to its enclosing slot.
            is_top_level = self._holder[parent].tag in ("", "html", "body")
            in_template = element.role in template.tokens
            starts_slot = (
                in_template
                or is_top_level
                or self._holder[parent].role not in template.tokens
            )
            self._holder[element] = (
                element if is_container and starts_slot else self._holder[parent]
            )

        self._shown = [
            self._is_shown(block, hints[block.element]) for block in page.blocks
        ]
        self._weights: Counter[Element] = Counter()
        for block, is_content in zip(page.blocks, self._shown):
            if is_content and block.token not in template.tokens:
                multiplier = DECLARED_BONUS if self._is_declared[block.element] else 1
                self._weights[self._holder[block.element]] += (
                    multiplier * block.unlinked + 1
                )

    def fullest(self) -> tuple[int, int] | None:
        """Return the (role, occurrence) of the slot with the most weighted non-link text, if any."""
        if not self._weights:
            return None
        container = max(self._weights, key=self._weights.get)
        if container.role not in self._template.regular:
            return container.role, ALL_SLOTS
        return container.role, self._holders(container.role, ALL_SLOTS).index(container)

    def main_blocks(self) -> list[TextBlock]:
        """Return the article's text blocks, including any interleaved template blocks."""
        slots = [*self._template.main_slots, self.fullest()]
        containers = next(
            filter(None, (self._holders(*slot) for slot in slots if slot)), []
        )
        if not containers:
            return []
        main_container = max(containers, key=self._weights.__getitem__)
        if article := self._article[main_container]:
            start, stop = article.start, article.stop
        else:
            containers = [
                element
                for element in containers
                if element.parent is main_container.parent
            ]
            start, stop = containers[0].start, containers[-1].stop
        blocks = self._without_widgets(self._between(start, stop), main_container)
        if not any(block.element.tag == "h1" for block in blocks):
            titles = [
                block for block in self._between(0, start) if block.element.tag == "h1"
            ]
            blocks = [title for title in titles if title.unlinked][-1:] * bool(
                blocks
            ) + blocks
        return blocks

    def main_text(self) -> str:
        """Return the text of the article's non-template blocks, joined by spaces."""
        return " ".join(
            b.text for b in self.main_blocks() if b.token not in self._template.tokens
        )

    def _hints(self) -> dict[Element, str]:
        """Propagate hints down the tree, resolving each to "furniture" (boilerplate), "header" or empty."""
        wrappers = set()
        for element in reversed(self._page.elements):
            if element.tag == "h1" or element.hint == "main" or element in wrappers:
                wrappers.add(element.parent)
        hints, in_article = {None: ""}, {None: False}
        for element in self._page.elements:
            parent_hint = hints[element.parent]
            # Treat a nested <article> as a user comment.
            is_comment = element.tag == "article" and in_article[element.parent]
            is_likely_boilerplate = (
                element.hint == "suspect" or is_comment
            ) and element not in wrappers
            if "furniture" in (parent_hint, element.hint) or is_likely_boilerplate:
                hints[element] = "furniture"
            elif element.hint in ("header", "title"):
                is_article_header = (
                    element.hint == "title" or self._is_declared[element]
                )
                hints[element] = "header" if is_article_header else "furniture"
            else:
                hints[element] = parent_hint
            in_article[element] = in_article[element.parent] or element.tag == "article"
        return hints

    @staticmethod
    def _is_shown(block: TextBlock, hint: str) -> bool:
        """Return whether a block counts as content. In an article header, only headings do."""
        return not hint or (hint == "header" and block.element.tag in HEADING_TAGS)

    def _holders(self, role: int, occurrence: int) -> list[Element]:
        matches = [element for element in self._page.elements if element.role == role]
        return (
            matches if occurrence == ALL_SLOTS else matches[occurrence : occurrence + 1]
        )

    def _between(self, start: int, stop: int) -> list[TextBlock]:
        return [self._page.blocks[i] for i in range(start, stop) if self._shown[i]]

    def _without_widgets(
        self, blocks: list[TextBlock], main: Element
    ) -> list[TextBlock]:
        """Filter out secondary containers that start with template text or contain only links."""
        blocks_by_container: dict[Element, list[TextBlock]] = {}
        for block in blocks:
            is_list_item = (
                block.element.tag == "li" and not self._article[block.element]
            )
            container = (
                block.element.parent if is_list_item else self._box[block.element]
            )
            if (
                container.tag != "td"
                and not container.start <= main.start < main.stop <= container.stop
            ):
                blocks_by_container.setdefault(container, []).append(block)
        excluded_ids = set()
        for container, child_blocks in blocks_by_container.items():
            has_template_label = (
                container.role != main.role
                and child_blocks[0].token in self._template.tokens
            )
            if has_template_label or not any(block.unlinked for block in child_blocks):
                excluded_ids.update(
                    map(id, self._page.blocks[container.start : container.stop])
                )
        return [block for block in blocks if id(block) not in excluded_ids]

"""Generate synthetic pages from article text, with a ground-truth label for every block.

Labels from markup heuristics cannot teach the network where those heuristics fail. Synthetic pages
cover those cases: an article may be inside a form or under a misleading class name, and boilerplate
may be inside the article, inside a paragraph, or have no identifying name.
"""

import random
import string
from collections.abc import Sequence
from html import escape

from starsift.llm.html_blocks import ROLE_TAGS, ROLE_WORDS, Block, extract_leaf_blocks

# Private-use character that marks article text until the page has been parsed into blocks.
_CONTENT_MARKER = "\U0010fffd"
# HTML templates for article paragraphs, weighted towards a plain <p>.
_PARAGRAPH_TEMPLATES = (
    *["<p>{}</p>"] * 12,
    "<div>{}</div>",
    "<h2>{}</h2>",
    "<pre>{}</pre>",
    "<ul><li>{}</li></ul>",
    "<blockquote><p>{}</p></blockquote>",
    "<table><tr><td>{}</td></tr></table>",
    "<figure><figcaption>{}</figcaption></figure>",
)
_LINKS_ROLE = "links"
_INSERT_ROLES = (*(role for role in ROLE_WORDS if role != "header"), _LINKS_ROLE)
_CHROME_ROLES = (*_INSERT_ROLES, "header", "header", "menu", "footer")


def generate_synthetic_example(
    paragraphs: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Generate a page with text sampled from ``paragraphs`` and return its blocks and labels."""
    blocks = extract_leaf_blocks(_PageGenerator(paragraphs, rng).page())
    clean_blocks = [
        block._replace(text=block.text.replace(_CONTENT_MARKER, "")) for block in blocks
    ]
    return clean_blocks, [_CONTENT_MARKER in block.text for block in blocks]


class _PageGenerator:
    def __init__(self, paragraphs: Sequence[str], rng: random.Random):
        self._paragraphs = paragraphs
        self._rng = rng
        self._clutter = rng.choice([1, 2, 4])

    def page(self) -> str:
        roles_before, roles_after = (
            self._several(_CHROME_ROLES, 0, self._clutter) for _ in range(2)
        )
        if self._chance(0.06):
            return "".join(
                self._part(role, by_tag=True) for role in roles_before + roles_after
            )
        content_tag = self._rng.choice(
            ["article", "article", "article", "main", "div", "div"]
        )
        body = self._box(content_tag, self._article(), misleading=self._chance(0.2))
        if content_tag != "div" and self._chance(0.2):
            boilerplate = self._box("div", self._prose(1, 20))
            body = self._rng.choice([boilerplate + body, body + boilerplate])
        if content_tag == "article" and self._chance(0.25):
            body = f"<main>{body}</main>"
        parts = [*map(self._part, roles_before), body, *map(self._part, roles_after)]
        start, end = 0, len(parts)
        if self._chance(0.5):
            start = self._rng.randint(0, len(roles_before))
            end = self._rng.randint(len(roles_before) + 1, end)
        wrapped = "".join(parts[start:end])
        is_whole_page = end - start == len(parts)
        if self._chance(0.2) and (is_whole_page or content_tag != "div"):
            wrapped = self._box("form", wrapped)
        elif self._chance(0.7):
            wrapped = self._box("div", wrapped, misleading=self._chance(0.5))
        return "".join([*parts[:start], wrapped, *parts[end:]]).join(
            ["<html><body>", "</body>"]
        )

    def _article(self) -> str:
        title = _CONTENT_MARKER + self._words(1, 12)
        title = self._link(title) if self._chance(0.15) else title
        level = self._rng.choice("1112")
        parts = [f"<h{level}>{title}</h{level}>" * self._chance(0.7)]
        if self._chance(0.2):
            parts = [
                f"<header>{parts[0]}{self._prose(1, 8) * self._chance(0.5)}</header>"
            ]
        for index in range(self._rng.randint(1, 7)):
            template = (
                self._rng.choice(_PARAGRAPH_TEMPLATES)
                if index
                else _PARAGRAPH_TEMPLATES[0]
            )
            parts.append(template.format(self._paragraph(is_first=not index)))
            parts += map(
                self._part,
                self._several(_INSERT_ROLES, 0, self._chance(0.1 * self._clutter)),
            )
        parts += map(
            self._part,
            self._several(_INSERT_ROLES, 0, self._chance(0.2 * self._clutter)),
        )
        return "".join(parts)

    def _paragraph(self, is_first: bool) -> str:
        if not is_first and self._chance(0.03):
            return self._link(_CONTENT_MARKER + self._words(1, 8))
        text = _CONTENT_MARKER + self._words(
            12 if is_first else 1, self._rng.choice([20, 60, 150])
        )
        if self._chance(0.2):
            text += f" {self._link(self._words(1, 4))} {self._words(4, 20)}"
        if self._chance(0.1):
            class_name = self._name(
                self._rng.choice(["advert", "advert", "notice", "menu", "comment"])
            )
            boilerplate = self._words(1, 15)
            boilerplate = self._link(boilerplate) if self._chance(0.3) else boilerplate
            text += f' <span class="{class_name}">{boilerplate}</span> {_CONTENT_MARKER}{self._words(1, 20)}'
        return text

    def _part(self, role: str, by_tag: bool = False) -> str:
        if role == _LINKS_ROLE:
            return self._links()
        has_links = self._chance(0.8 if role == "menu" else 0.2)
        inner_html = self._links() if has_links else self._prose(3, 50)
        if role == "comment":
            item_tag = self._rng.choice(["li", "div", "article"])
            css_class = self._rng.choice(["", " class=comment"])
            count = self._rng.randint(1, 5)
            inner_html = "".join(
                f"<{item_tag}{css_class}>{self._prose(2, 80)}</{item_tag}>"
                for _ in range(count)
            )
        if self._chance(0.5):
            level = self._rng.choice("1" if role == "header" else "12233")
            inner_html = (
                f"<h{level}>{self._words(1, 30)}</h{level}>"
                + inner_html * self._chance(0.8)
            )
        if role == "sidebar" and self._chance(0.4):
            inner_html = f"<article>{inner_html}</article>"
        if role in ROLE_TAGS and (by_tag or self._chance(0.5)):
            return self._box(self._rng.choice(ROLE_TAGS[role].split()), inner_html)
        if by_tag:
            inner_html = self._words(1, 5)
        css_class = self._name(role)
        tag = self._rng.choice(["div", "div", "div", "section", "ol", f"x-{css_class}"])
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _links(self) -> str:
        links = [
            self._link(self._words(1, 6)) for _ in range(self._rng.choice([2, 2, 3, 6]))
        ]
        if self._chance(0.6):
            return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._box(
            self._rng.choice(["div", "p"]), self._rng.choice([" ", " | "]).join(links)
        )

    def _prose(self, max_paragraphs: int, max_words: int) -> str:
        if self._chance(0.4):
            return self._words(1, max_words // 2)
        count = self._rng.randint(1, max_paragraphs)
        return "".join(f"<p>{self._words(1, max_words)}</p>" for _ in range(count))

    def _box(self, tag: str, inner_html: str, misleading: bool = False) -> str:
        class_names = self._idle_words(2)
        class_names += [self._name(self._rng.choice(list(ROLE_WORDS)))] * misleading
        return f'<{tag} class="{" ".join(class_names)}">{inner_html}</{tag}>'

    def _name(self, role: str) -> str:
        word = self._rng.choice(ROLE_WORDS[role].split())
        return "-".join([word, *self._idle_words(1)])

    def _idle_words(self, max_words: int) -> list[str]:
        """Generate random class names so that the network learns to ignore unknown ones."""
        count = self._rng.randint(0, max_words)
        return [
            "".join(self._several(string.ascii_lowercase, 6, 6)) for _ in range(count)
        ]

    def _link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        words = (
            self._rng.choice(self._paragraphs)
            .replace(_CONTENT_MARKER, "?")
            .split(maxsplit=max_words)
        )
        return escape(
            " ".join(
                self._rng.choices(
                    words[:max_words], k=self._rng.randint(min_words, max_words)
                )
            )
        )

    def _several(
        self, options: Sequence[str], min_count: int, max_count: int
    ) -> list[str]:
        return self._rng.choices(options, k=self._rng.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

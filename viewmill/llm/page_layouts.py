"""Generates labelled synthetic pages for training the extractor when no hand-labelled data is available.

Pages are assembled at random from common page regions, so their main text is known by construction. A region is marked
by a semantic tag, by a class name, or not at all, and some class names are deliberately misleading. The text is filler:
the extractor's features cover markup, lengths, links and punctuation, but not vocabulary.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from viewmill.llm.page_blocks import REGION_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_NEUTRAL_CLASSES = ("row", "col", "box", "wrap", "inner", "x1")
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()


def generate_synthetic_pages(
    spark: SparkSession, count: int = 900, seed: int = 0
) -> DataFrame:
    """Generate pages with `html` and `main_text` columns. The output is deterministic for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _PageBuilder(f"{seed}/{page_id}").build()
                    for page_id in batch["id"].to_pylist()
                ]
            )

    return spark.range(count, numPartitions=1 + count // 1000).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _PageBuilder:
    def __init__(self, seed: str):
        self.random = random.Random(seed)
        self.style = self.random.choice(
            ["semantic", "semantic", "named", "named", "bare"]
        )
        self.main: list[str] = []
        self.in_article = False

    def build(self) -> dict[str, str]:
        top = self.some(self.notice, self.header, self.menu, self.advert)
        sidebar = self.some(self.sidebar)
        main_column = self.article() + self.some(
            self.advert, self.sidebar, self.comments, self.form
        )
        if self.style != "bare" and self.chance(0.4):
            main_column = self.part(
                "content",
                self.some(self.menu, self.notice, chance=0.2) + main_column,
                "main",
            )
        bottom = self.some(self.footer, chance=0.9) + self.some(
            self.notice, self.advert, chance=0.2
        )
        left, right = (
            (sidebar, main_column) if self.chance(0.3) else (main_column, sidebar)
        )
        if self.style != "semantic" and self.chance(0.2):
            body = (
                f"<table><tr><td>{top}<tr><td>{left}<td>{right}<tr><td>{bottom}</table>"
            )
        else:
            body = self.wrapped(top + self.wrapped(left + right) + bottom)
        return {
            "html": f"<html><body>{body}</body></html>",
            "main_text": "\n\n".join(self.main),
        }

    def wrapped(self, inner_html: str) -> str:
        """Randomly add a wrapper div. As on real sites, its class may describe only one of the regions inside."""
        class_name = self.random.choice(
            ["wrap", "row", "with-sidebar", "sidebar-right", "main"]
        )
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self.chance(0.4)
            else inner_html
        )

    def article(self) -> str:
        self.in_article = True
        title = (
            self.kept("h1", self.words(1, 12) + self.random.choice(["", "", "."]))
            if self.chance(0.9)
            else ""
        )
        if self.style != "bare" and self.chance(0.2):
            title = self.part(
                "header", title + self.some(lambda: f"<p>{self.words(2, 6)}</p>")
            )
        body = self.paragraph()
        for _ in range(self.random.choice([0, 1, 2, 4, 6, 10])):
            if self.style != "bare":
                body += self.some(
                    self.advert,
                    self.sidebar,
                    self.form,
                    self.notice,
                    self.menu,
                    chance=0.03,
                )
                body += self.some(self.inline_advert, chance=0.03)
            body += self.paragraph() if self.chance(0.75) else self.insert()
        if self.style == "semantic" and self.chance(0.2):
            section = self.kept("h2", self.words(1, 3)) + self.repeat(
                1, 4, self.paragraph
            )
            body += (
                f'<section id="{self.name_for("talk")}">{section}</section>'
                + self.some(self.paragraph)
            )
        if self.chance(0.3):
            body = self.part("content", body, "div")
        if self.style != "bare":
            body += self.some(self.footer, self.comments, self.sidebar, chance=0.12)
        self.in_article = False
        tag = self.random.choice(["article", "article", "article", "main"])
        if self.style == "semantic" and self.chance(0.25):
            return f'<{tag} class="{self.name_for(self.random.choice([*REGION_KEYWORDS]))}">{title}{body}</{tag}>'
        return self.part("content", title + body, tag)

    def paragraph(self) -> str:
        # When the markup clearly identifies the article, even a one-word paragraph inside it is main text.
        is_short = self.chance(0.05 if self.style == "bare" else 0.35)
        text = (
            self.words(1, 8)
            if is_short
            else self.words(15, self.random.choice([40, 150]))
        )
        text += "." if self.chance(0.8) else ""
        if self.style != "bare" and self.chance(0.04):
            return self.kept(
                "p", text, text.replace(" ", f" {self.inline_advert()} ", 1)
            )
        if self.chance(0.2):
            link_text = self.words(1, 4)
            return self.kept(
                "p", f"{link_text} {text}", f'<a href="/">{link_text}</a> {text}'
            )
        return self.kept("p" if self.chance(0.93) else "div", text)

    def insert(self) -> str:
        def build_elements(tag: str, max_words: int) -> str:
            return self.repeat(2, 4, lambda: self.kept(tag, self.words(1, max_words)))

        return self.random.choice(
            [
                lambda: self.kept(
                    self.random.choice(["h2", "h3", "h4"]), self.words(1, 8)
                )
                + self.paragraph(),
                lambda: f"<section>{self.kept('h2', self.words(1, 8))}{self.paragraph()}</section>",
                lambda: "<{0}>{1}</{0}>".format(
                    self.random.choice(["ul", "ol"]), build_elements("li", 16)
                ),
                lambda: f"<dl>{self.kept('dt', self.words(1, 3))}{build_elements('dd', 16)}</dl>",
                lambda: f"<table><tbody><tr>{build_elements('th', 2)}</tr><tr>{build_elements('td', 5)}</tr></tbody></table>",
                lambda: f"<blockquote>{self.paragraph()}</blockquote>",
                lambda: self.kept(
                    self.random.choice(["pre", "blockquote"]), self.words(3, 40)
                ),
                lambda: f"<figure><img>{self.kept('figcaption', self.words(2, 14))}</figure>",
            ]
        )()

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def header(self) -> str:
        template = self.random.choice(
            [
                '<h1><a href="/">{}</a></h1>',
                "<div>{}</div>",
                '<a href="/">{}</a>',
                "<h1>{}</h1>",
            ]
        )
        return self.part(
            "header",
            template.format(self.words(1, 3))
            + self.some(lambda: self.remark(10), self.menu),
        )

    def footer(self) -> str:
        copyright_html = self.random.choice(
            ["<p>© {}</p>", "© {}.", "<div>{}.</div>", "{}"]
        ).format(self.words(2, 25))
        return self.part(
            "footer",
            self.some(lambda: self.links(3), lambda: self.remark(40)) + copyright_html,
        )

    def sidebar(self) -> str:
        def build_teaser() -> str:
            tag = "article" if self.style == "semantic" else "div"
            return f'<{tag}><h3><a href="/">{self.words(3, 9)}</a></h3>{self.remark(25)}</{tag}>'

        extras = self.some(
            lambda: self.remark(60), lambda: self.repeat(1, 3, build_teaser), chance=0.3
        )
        links = (
            self.links(8)
            if self.style == "bare" or not extras or self.chance(0.5)
            else ""
        )
        return self.part(
            "sidebar",
            self.some(self.heading) + links + extras,
            self.random.choice(["aside", "section"]),
        )

    def notice(self) -> str:
        return self.part(
            "notice", self.remark(40) + self.some(lambda: '<a href="/">ok</a>')
        )

    def advert(self) -> str:
        is_link = self.style == "bare" or self.chance(0.3)
        return self.part(
            "advert",
            f'<a href="/">{self.words(2, 14)}</a>' if is_link else self.remark(40),
        )

    def inline_advert(self) -> str:
        text = self.words(1, 30) + self.random.choice([".", ""])
        return f'<span class="{self.name_for("advert")}">{text}</span>'

    def form(self) -> str:
        fields = (
            self.some(self.heading, lambda: self.remark(25))
            + f"<label>{self.words(1, 3)}</label><input>"
        )
        return (
            f"<form>{fields}</form>"
            if self.style == "bare"
            else self.part("form", fields)
        )

    def comments(self) -> str:
        tag = self.random.choice(["article", "article", "div", "li"])
        mark_each_comment = self.chance(0.6)
        has_author = self.style == "bare" or self.chance(0.6)

        def build_comment() -> str:
            message = self.remark(
                70 if self.style == "bare" else self.random.choice([70, 200])
            )
            text = message if self.chance(0.7) else self.part("content", message, "div")
            body = (
                f'<div><a href="/">{self.words(1, 2)}</a> {self.words(1, 3)}</div>'
                if has_author
                else ""
            ) + text
            return (
                self.part("comment", body, tag)
                if mark_each_comment
                else f"<div>{body}</div>" if has_author else body
            )

        if mark_each_comment and self.style == "semantic" and self.chance(0.3):
            return self.repeat(1, 2, build_comment)
        region = (
            "talk"
            if (mark_each_comment or has_author or not self.in_article)
            and self.chance(0.3)
            else "comment"
        )
        return self.part(
            region,
            self.some(self.heading) + self.repeat(1, 3, build_comment),
            "section",
        )

    def part(
        self, region: str, inner_html: str, semantic_tag: str | None = None
    ) -> str:
        tag = (
            (semantic_tag or _SEMANTIC_TAGS.get(region, "div"))
            if self.style == "semantic"
            else "div"
        )
        tag_identifies_region = tag not in ("div", "section") and region not in (
            "comment",
            "talk",
        )
        is_unmarked = (
            tag == "div"
            and region in ("menu", "header", "footer")
            and not self.in_article
            and self.chance(0.3)
        )
        if (
            self.style == "bare"
            or is_unmarked
            or tag_identifies_region
            and self.chance(0.7)
        ):
            return f'<{tag} class="{self.random.choice(_NEUTRAL_CLASSES)}">{inner_html}</{tag}>'
        if region not in ("content", "header", "talk") and self.chance(0.25):
            # Hard negative: only the class name distinguishes this region from an article paragraph.
            inner_html = f"<p>{self.words(15, 150)}.</p>"
        tag = (
            "p" if tag == "div" and "<" not in inner_html and self.chance(0.3) else tag
        )
        return f'<{tag} class="{self.name_for(region)}">{inner_html}</{tag}>'

    def name_for(self, region: str) -> str:
        return self.random.choice(REGION_KEYWORDS[region].split())

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.random.randint(1, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def heading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self.random.randint(2, 4), self.words(1, 4))

    def remark(self, max_words: int) -> str:
        text = self.words(
            3, max_words // 2 if self.style == "bare" else max_words
        ) + self.random.choice([".", ".", ""])
        return self.random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", " {} "]
        ).format(text)

    def kept(self, tag: str, text: str, markup: str | None = None) -> str:
        self.main.append(text)
        return f"<{tag}>{markup or text}</{tag}>"

    def words(self, min_words: int, max_words: int) -> str:
        """Generate filler text with a numeric suffix, so even short blocks are distinguishable in the main text."""
        sampled_words = self.random.choices(
            _FILLER_WORDS, k=self.random.randint(min_words, max_words)
        )
        return f"{' '.join(sampled_words)}{self.random.randrange(1000)}"

    def some(self, *parts: Callable[[], str], chance: float = 0.5) -> str:
        return "".join(build_part() for build_part in parts if self.chance(chance))

    def repeat(
        self, min_count: int, max_count: int, build_part: Callable[[], str]
    ) -> str:
        return "".join(
            build_part() for _ in range(self.random.randint(min_count, max_count))
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

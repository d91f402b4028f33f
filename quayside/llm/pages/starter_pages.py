"""Generate synthetic labelled pages to bootstrap a model until real labelled data is available.

The model uses only structural features, so words are random letters. Layouts vary like those of real
sites: semantic tags, descriptive class names or neither, with boilerplate around and inside the article.
"""

import random
import string

# Maps each page section to its semantic tag and commonly used class names.
_PAGE_SECTIONS = {
    "article": (
        "article",
        "article-body content entry-content main-content post story",
    ),
    "menu": ("nav", "breadcrumbs main-menu navbar pagination post-tags"),
    "header": ("header", "masthead site-header topbar"),
    "footer": ("footer", "copyright footer site-footer"),
    "sidebar": ("aside", "related related-content sidebar widget"),
    "notice": ("dialog", "alert consent cookie-banner notice"),
    "advert": ("div", "ad ad-slot promo sponsored-content"),
    "form": ("form", "newsletter search subscribe"),
    "comments": ("section", "comment-list comments discussion post-comments"),
    "sharing": ("div", "post-share share social"),
}


class _PageGenerator:
    """Generates one random page and records its article's text blocks in `content`."""

    def __init__(self, rng: random.Random):
        self.rng, self.content = rng, []
        self.markup = rng.choice(
            ["semantic", "semantic", "named", "named", "anonymous"]
        )

    def maybe(self, probability: float) -> bool:
        return self.rng.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        lengths = (
            self.rng.randint(3, 8)
            for _ in range(self.rng.randint(min_words, max_words))
        )
        return " ".join(
            "".join(self.rng.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 3) -> str:
        links = [self.link(max_words) for _ in range(self.rng.randint(2, 6))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.maybe(0.6)
            else " | ".join(links)
        )

    def part(self, section: str, inner_html: str) -> str:
        tag, classes = _PAGE_SECTIONS[section]
        if self.markup == "anonymous" and section != "form":
            return f"<div>{inner_html}</div>"
        if (
            self.markup == "semantic"
            and tag not in ("div", "section")
            and self.maybe(0.8)
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{self.rng.choice(classes.split())}">{inner_html}</div>'

    def comment(self) -> str:
        body = "".join(
            f"<p>{self.words(3, 70)}</p>" for _ in range(self.rng.randint(1, 2))
        )
        author = self.rng.choice(
            [f"<div>{self.link()}</div>", f"<b>{self.words(1, 2)}</b>", ""]
        )
        if self.markup == "anonymous":
            return f"<div>{author}{body}</div>"
        templates = [
            '<div class="comment">{}{}</div>',
            '<article>{}<div class="content">{}</div></article>',
            "{}{}",
        ]
        return self.rng.choice(templates).format(author, body)

    def boilerplate(self, section: str) -> str:
        filler = self.rng.choice(["<p>{}</p>", "{}"]).format(
            self.words(2, self.rng.choice([12, 50]))
        )
        heading = f"<h3>{self.words(1, 3)}</h3>" * self.maybe(0.5)
        if section in ("menu", "sharing"):
            inner_html = self.links()
        elif section == "header":
            inner_html = self.rng.choice(
                [f"<h1>{self.words(1, 2)}</h1>", self.link(), filler]
            )
            inner_html += self.links() * self.maybe(0.5)
        elif section == "comments":
            inner_html = heading + "".join(
                self.comment() for _ in range(self.rng.choice([1, 2, 4, 10]))
            )
        elif section in ("sidebar", "footer"):
            inner_html = heading + self.rng.choice(
                [filler, self.links(9), filler + self.links(9)]
            )
        else:
            inner_html = filler + self.link() * self.maybe(0.3)
        return self.part(section, inner_html)

    def some_of(self, sections: str, probability: float) -> str:
        return "".join(
            self.boilerplate(section)
            for section in sections.split()
            if self.maybe(probability)
        )

    def block(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words)
        link_text = self.words(1, 6) * self.maybe(0.15 * (tag in ("p", "li")))
        self.content.append(f"{text} {link_text}".strip())
        advert = f'<span class="ad">{self.words(1, 12)}</span>' * self.maybe(
            0.04 * (tag == "p")
        )
        return f'<{tag}>{text} {advert}<a href="/">{link_text}</a></{tag}>'

    def passage(self, paragraph_tag: str, max_words: int) -> str:
        if self.maybe(0.8):
            return self.block(
                paragraph_tag, 1, self.rng.choice([3, max_words, max_words, max_words])
            )
        wrapper, tag, count = self.rng.choice(
            [
                ("{}", self.rng.choice(["h2", "h3", "h4", "pre", "blockquote"]), 1),
                (self.rng.choice(["<ul>{}</ul>", "<ol>{}</ol>"]), "li", 3),
                (
                    self.rng.choice(
                        [
                            "<blockquote>{}</blockquote>",
                            "<section>{}</section>",
                            "<div>{}</div>",
                        ]
                    ),
                    "p",
                    2,
                ),
                ("<table><tr>{}</tr></table>", self.rng.choice(["td", "th"]), 3),
                ("<figure>{}</figure>", "figcaption", 1),
            ]
        )
        return wrapper.format(
            "".join(
                self.block(tag, 1, max_words if tag == "p" else 12)
                for _ in range(count)
            )
        )

    def article(self) -> str:
        has_cues = self.markup != "anonymous"
        headline = (
            self.block(self.rng.choice(["h1"] * 6 + ["h2"]), 1 if has_cues else 3, 10)
            if self.maybe(0.9)
            else ""
        )
        if self.markup == "semantic" and self.maybe(0.2):
            headline = f"<header>{headline}</header>"
        paragraph_tag = "div" if self.maybe(0.1) else "p"
        max_words = self.rng.choice([8, 40, 120] if has_cues else [60, 120])
        embedded_sections = (
            "advert sharing sidebar form notice menu" if has_cues else "sharing"
        )
        count = self.rng.choice([1, 2, 4, 7, 16] if has_cues else [3, 7, 16])
        body = "".join(
            self.passage(paragraph_tag, max_words)
            + self.some_of(embedded_sections, 0.03)
            for _ in range(count)
        )
        if self.maybe(0.1) and not headline.startswith("<header>"):
            return headline + self.part("article", body)
        body = self.rng.choice(["{}", "{}", "<div>{}</div>"]).format(body)
        return self.part(
            "article",
            headline + body + self.some_of("footer comments", 0.15 * has_cues),
        )

    def bare_text(self) -> str:
        self.content.append(self.words(1, self.rng.choice([10, 200])))
        return self.rng.choice(["{}", "<body>{}</body>", "<div>{}</div>"]).format(
            self.content[-1]
        )

    def html(self) -> str:
        if self.maybe(0.04):
            return self.bare_text()
        main_html = self.article() + self.some_of("sharing comments form", 0.35)
        wrapper = "<main>{}</main>" if self.markup == "semantic" else "<div>{}</div>"
        main_html = self.rng.choice(["{}", wrapper]).format(main_html)
        main_html = (
            self.some_of("sidebar", 0.2)
            + main_html
            + self.some_of("sidebar advert", 0.4)
        )
        main_html = self.rng.choice(["{}", "<div>{}</div>"]).format(main_html)
        header_html = self.some_of("notice header menu advert", 0.55)
        footer_html = self.some_of("footer", 0.9)
        return f"<html><body>{header_html}{main_html}{footer_html}{self.some_of('notice', 0.2)}</body></html>"


def generate_synthetic_pages(count: int = 400, seed: int = 0) -> list[tuple[str, str]]:
    """Generate (HTML, main text) pairs. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        (page.html(), "\n\n".join(page.content))
        for page in (_PageGenerator(rng) for _ in range(count))
    ]

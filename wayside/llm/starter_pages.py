"""Synthetic labelled pages used to train the default extraction model.

The pages cover common article layouts: semantic tags, descriptive class names, opaque class names and
tables. The same placeholder text is used inside and outside the article, so the model learns from
structure and generalises to any language.
"""

from random import Random

FILLER_WORDS = (
    "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore et dolore "
    "magna aliqua enim ad minim veniam quis nostrud exercitation ullamco laboris nisi aliquip ex ea commodo"
).split()

# Maps each page section to its semantic HTML tags and its common CSS class names.
PAGE_SECTIONS = {
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs"),
    "header": ("header", "header site-header masthead top"),
    "footer": ("footer", "footer site-footer footer-content legal"),
    "sidebar": ("aside", "sidebar widget side-content rail"),
    "related": ("aside nav div", "related related-post share social tags"),
    "advert": ("div aside", "ad advert sponsored promo ad-text banner"),
    "notice": ("div dialog", "cookie-notice consent alert popup"),
    "form": ("form", "newsletter search login"),
    "comments": ("section div", "comments discussion post-comments"),
    "comment": ("article div li", "comment reply comment-body item"),
    "byline": ("div p footer", "byline post-meta"),
    "title": ("header", "entry-header post-title title"),
    "article": ("article article main", "post article entry story content main"),
    "body": ("div section", "entry-content article-body text inner"),
    "wrapper": ("div main", "page wrapper container row content main has-sidebar"),
}
BOILERPLATE_NOTICES = (
    "We use cookies.",
    "Subscribe to our newsletter.",
    "Advertisement",
    "Sponsored",
    "Privacy",
    "Read more",
)


def generate_synthetic_pages(count: int = 1000, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` pairs of page HTML and expected main text."""
    rng = Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.style = rng.choice(
            (
                "semantic",
                "semantic",
                "named",
                "named",
                "anonymous",
                "anonymous",
                "table",
            )
        )
        self.is_marked = self.style in ("semantic", "named")
        self.unpunctuated = rng.choice((0.05, 0.05, 0.2, 0.9))
        self.blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        headline = self.words(2, 10)
        site_name = self.words(1, 2)
        title = self.random.choice((headline, f"{headline} | {site_name}", site_name))
        if self.chance(0.05):
            body = (
                self.keep(self.prose())
                if self.chance(0.4)
                else self.several(1, 4, self.paragraph)
            )
        else:
            top_html = self.some(
                (0.6, lambda: self.header(site_name)), (0.7, self.menu)
            )
            top_html += self.some((0.3, self.notice), (0.3, self.advert))
            bottom_html = self.some(
                (0.2, self.advert),
                (0.2, self.form),
                (0.9, self.footer),
                (0.2, self.notice),
            )
            body = (
                top_html
                + self.columns(self.article(headline) if self.chance(0.95) else "")
                + bottom_html
            )
            if self.chance(0.3):
                body = (
                    f"<form>{body}</form>"
                    if self.chance(0.15)
                    else self.part("wrapper", body)
                )
        return (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>",
            "\n\n".join(self.blocks),
        )

    def columns(self, article: str) -> str:
        main_column = article + self.some(
            (0.25, self.related), (0.4 * bool(article), self.comments)
        )
        columns = [
            self.some((0.25, self.sidebar)),
            main_column,
            self.some((0.4, self.sidebar)),
        ]
        if self.style == "table":
            return f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        if self.chance(0.3):
            columns[1] = self.part("wrapper", main_column)
        return (
            self.part("wrapper", "".join(columns))
            if self.chance(0.5)
            else "".join(columns)
        )

    def article(self, headline: str) -> str:
        heading_level = 1 if self.chance(0.85) else 2
        header = (
            f"<h{heading_level}>{self.keep(headline)}</h{heading_level}>"
            if self.chance(0.85)
            else ""
        )
        if self.is_marked and self.chance(0.2):
            header += self.part("byline", f"{self.words(1, 3)} {self.link()}")
        if header and self.chance(0.2):
            header = self.part("title", header)
        if self.chance(0.12):
            body = "<br><br>".join(
                self.keep(self.prose()) for _ in range(self.random.randint(1, 6))
            )
        elif self.chance(0.12):
            body = self.several(1, 8, lambda: f"<div>{self.keep(self.prose())}</div>")
        elif self.chance(0.05):
            body = self.dialogue()
        elif self.chance(0.15):
            body = self.several(
                2,
                4,
                lambda: self.part("body", self.passage(3))
                + self.some((0.3, self.insert)),
            )
        else:
            body = self.passage(self.random.choice((0, 2, 5, 14)))
        if self.chance(0.3):
            body = self.part("body", body)
        inner_html = (
            header + body + self.some((0.15, self.related), (0.1, self.comments))
        )
        return inner_html if self.chance(0.08) else self.part("article", inner_html)

    def passage(self, max_extra_blocks: int) -> str:
        renderers = (*[self.paragraph] * 7, self.structure, self.structure, self.insert)
        return self.paragraph() + self.several(
            0, max_extra_blocks, lambda: self.random.choice(renderers)()
        )

    def dialogue(self) -> str:
        """Generate many short lines, so the model learns not to penalise an article for containing them."""
        ending = self.random.choice((".", ""))
        return self.several(
            30, 200, lambda: f"<p>{self.keep(self.words(1, 1)[-4:] + ending)}</p>"
        )

    def paragraph(self) -> str:
        if self.chance(0.15):
            before = self.words(2, 20)
            link_text = self.words(1, 5)
            after = self.prose()
            self.keep(f"{before} {link_text} {after}")
            return f'<p>{before} <a href="/">{link_text}</a> {after}</p>'
        text = (
            self.words(1, 12) + self.random.choice((".", ""))
            if self.chance(0.25)
            else self.prose()
        )
        return f"<p>{self.keep(f'{text} {self.random.choice(BOILERPLATE_NOTICES)}' if self.chance(0.04) else text)}</p>"

    def structure(self) -> str:
        def render_short_element(tag: str) -> str:
            return f"<{tag}>{self.keep(self.words(1, 12))}</{tag}>"

        block_type = self.random.choice(
            ("heading", "heading", "list", "table", "blockquote", "pre")
        )
        if block_type == "heading":
            return render_short_element("h2") + self.paragraph()
        if block_type == "list":
            return f"<ul>{self.several(2, 6, lambda: render_short_element('li'))}</ul>"
        if block_type == "table":
            return (
                "<table>"
                + self.several(
                    1,
                    4,
                    lambda: f"<tr>{render_short_element('td')}{render_short_element('td')}</tr>",
                )
                + "</table>"
            )
        return f"<{block_type}>{self.paragraph() if self.chance(0.4) else self.keep(self.prose())}</{block_type}>"

    def insert(self) -> str:
        """Generate boilerplate to embed in the middle of an article."""
        if not self.is_marked:
            return self.random.choice(
                (self.related, self.form, lambda: self.part("advert", self.link(12)))
            )()
        return self.random.choice(
            (
                self.advert,
                self.advert,
                self.related,
                self.form,
                self.notice,
                self.sidebar,
            )
        )()

    def header(self, site_name: str) -> str:
        site_title = self.random.choice(
            (
                f"<h1>{site_name}</h1>",
                f'<h1><a href="/">{site_name}</a></h1>',
                self.link(),
            )
        )
        return self.part(
            "header",
            site_title
            + self.some((0.4, lambda: f"<p>{self.words(3, 12)}</p>"), (0.4, self.menu)),
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def related(self) -> str:
        return self.part("related", self.some((0.6, self.caption)) + self.links(9))

    def sidebar(self) -> str:
        def render_widget() -> str:
            return self.some((0.6, self.caption)) + (
                self.links(7) if self.chance(0.6) else self.blurb() + self.link()
            )

        return self.part(
            "sidebar",
            (
                self.blurb(4)
                if self.is_marked and self.chance(0.4)
                else self.several(1, 3, render_widget)
            ),
        )

    def advert(self) -> str:
        return self.part("advert", self.blurb(2) + self.some((0.3, self.link)))

    def notice(self) -> str:
        return self.part(
            "notice",
            self.blurb(ending=self.random.choice(BOILERPLATE_NOTICES))
            + self.some((0.5, self.link)),
        )

    def form(self) -> str:
        fields = (
            self.some((0.6, self.blurb))
            + f"<label>{self.words(1, 3)}</label><input><button>OK</button>"
        )
        return (
            self.part("form", fields)
            if self.style == "semantic"
            else f"<form>{fields}</form>"
        )

    def footer(self) -> str:
        legal_text = self.blurb(
            2, "&copy; " + self.words(1, 3) if self.chance(0.7) else ""
        )
        return self.part("footer", self.some((0.4, lambda: self.links(2))) + legal_text)

    def comments(self) -> str:
        open_tag, close_tag = (
            ("", "") if self.is_marked and self.chance(0.25) else self.tags("comment")
        )
        author_renderers = (
            self.link,
            lambda: f"<div>{self.words(1, 2)} says:</div>",
            lambda: f"<b>{self.words(1, 2)}</b>",
        )
        render_author = (
            str
            if self.is_marked and self.chance(0.3)
            else self.random.choice(author_renderers)
        )
        thread = self.several(
            1, 7, lambda: f"{open_tag}{render_author()}<p>{self.prose()}</p>{close_tag}"
        )
        heading = self.random.choice(
            ("<h3>Comments</h3>", "<h2>3 responses</h2>", self.caption(), "")
        )
        return self.part("comments", heading + thread + self.some((0.3, self.form)))

    def part(self, section: str, inner_html: str) -> str:
        return inner_html.join(self.tags(section))

    def tags(self, section: str) -> tuple[str, str]:
        tag, css_class = (
            self.random.choice(choices.split()) for choices in PAGE_SECTIONS[section]
        )
        if not self.is_marked:
            return (
                f'<div class="x{self.random.randrange(99)}">'
                if self.chance(0.7)
                else "<div>"
            ), "</div>"
        if self.style == "named":
            tag = "div"
        is_generic_tag = tag in ("div", "section", "p", "li")
        return (
            f'<{tag} class="{css_class}">'
            if is_generic_tag or self.chance(0.3)
            else f"<{tag}>"
        ), f"</{tag}>"

    def links(self, max_words: int) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(2, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        return self.random.choice((" ", " | ")).join(
            self.link(max_words) for _ in range(self.random.randint(2, 7))
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def caption(self) -> str:
        return f"<h3>{self.words(1, 3)}</h3>"

    def blurb(self, sentences: int = 1, ending: str = "") -> str:
        text = f"{self.prose(sentences * (1 + self.is_marked))} {ending}"
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def keep(self, text: str) -> str:
        """Label a text block as main content and return it unchanged."""
        self.blocks.append(text)
        return text

    def prose(self, max_sentences: int = 6) -> str:
        sentences = self.several(1, max_sentences, lambda: self.words(4, 16) + ". ")
        return sentences.rstrip(" ." if self.chance(self.unpunctuated) else " ")

    def words(self, min_words: int, max_words: int) -> str:
        sampled_words = self.random.choices(
            FILLER_WORDS, k=self.random.randint(min_words, max_words)
        )
        return " ".join(sampled_words).capitalize() + str(self.random.randrange(100))

    def several(self, min_count: int, max_count: int, render) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def some(self, *options) -> str:
        return "".join(
            render() for probability, render in options if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

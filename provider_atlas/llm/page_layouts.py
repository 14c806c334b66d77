"""Synthetic training pages for the HTML extractor, built from common layouts with known main text.

A section's role may be indicated by its tag, by a descriptive class or id, or not at all. All words
are placeholders, because the extractor does not use the meaning of the text.
"""

import random

# Opening-tag variants for each section role.
_ROLE_MARKUP = {
    "header": [
        "header",
        'div class="site-header"',
        'div id="masthead"',
        'div role="banner"',
    ],
    "menu": ["nav", 'div class="main-menu"', 'div id="nav"', 'div class="breadcrumbs"'],
    "footer": [
        "footer",
        'div class="footer"',
        'div id="bottom"',
        'p class="copyright-text"',
    ],
    "sidebar": [
        "aside",
        'div class="sidebar"',
        'section class="widget"',
        'div id="side-content"',
    ],
    "notice": ['div class="cookie-notice"', 'div role="dialog"', 'p class="alert"'],
    "advert": [
        'div class="ad"',
        'div class="sponsored-content"',
        "aside",
        'p class="promo"',
    ],
    "teaser": ['div class="related"', 'div class="post-share"', "aside", "nav"],
    "form": ["form", 'form class="search"', 'div class="newsletter"'],
    "comments": [
        'section id="comments"',
        'div class="post-comments"',
        'div class="discussion"',
    ],
    "comment": [
        'div class="comment"',
        "article",
        "div",
        "li",
        'div class="comment-body"',
    ],
    "article": ["article", "article", "main", 'div class="post"', 'div id="content"'],
    "body": ['div class="entry-content"', "section", "div"],
    "column": ["main", 'div id="main"', 'div class="content"', "div", "section"],
    "page": [
        "div",
        "div",
        'div id="page"',
        'div class="wrap has-sidebar"',
        "form",
        "center",
    ],
}


def generate_example_pages(count: int = 600, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` (html, main text) pairs, deterministically for a given `seed`."""
    rng = random.Random(seed)
    return [_SyntheticPage(rng).compose() for _ in range(count)]


class _SyntheticPage:
    def __init__(self, rng: random.Random):
        self._chance, self._main = rng, []
        self._unmarked_share = rng.choice([0, 0, 0, 0.3, 1])
        self._sentence_share = rng.choice([0.1, 0.8, 0.8, 1])
        self._paragraph = rng.choice(
            6 * ["<p>{}</p>"] + ["<div>{}</div>", "{}<br><br>"]
        )
        self._paragraph_weight = rng.choice([10, 20, 1_000])

    def compose(self) -> tuple[str, str]:
        article = self._article() if self._maybe(0.94) else self._wrap("article", "")
        if self._maybe(0.08):
            return article, " ".join(self._main)
        main_column = self._some("advert", share=0.3) + article
        main_column += self._some("teaser", "comments", "form")
        if self._maybe(0.5):
            main_column = self._wrap("column", main_column)
        columns = [main_column, self._some("sidebar")]
        self._chance.shuffle(columns)
        if self._maybe(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        top = self._some("notice", share=0.3) + self._some("header", "menu", share=0.75)
        bottom = self._some("advert", "notice", share=0.2) + self._some(
            "footer", share=0.9
        )
        html = top + "".join(columns) + bottom
        while self._maybe(0.35):
            html = self._wrap("page", html)
        return f"<html><body>{html}</body></html>", " ".join(self._main)

    def _maybe(self, share: float) -> bool:
        return self._chance.random() < share

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(min_words, max_words)
        suffix = "." if count > 3 and self._maybe(self._sentence_share) else ""
        return f"{self._chance.getrandbits(20):x}" + " lorem" * (count - 1) + suffix

    def _wrap(self, role: str, inner_html: str) -> str:
        tag = (
            "div"
            if self._maybe(self._unmarked_share)
            else self._chance.choice(_ROLE_MARKUP[role])
        )
        if tag.startswith("p ") and any(
            block in inner_html for block in ("<p", "<ul", "<h")
        ):
            tag = "div" + tag[1:]
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"

    def _some(self, *roles: str, share: float = 0.45) -> str:
        return "".join(
            self._wrap(role, self._inside(role)) for role in roles if self._maybe(share)
        )

    def _links(self) -> str:
        links = [
            f"<a>{self._words(1, 6)}</a>" for _ in range(self._chance.randint(2, 6))
        ]
        return (
            " | ".join(links)
            if self._maybe(0.4)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _prose(self, max_words: int) -> str:
        if self._maybe(0.5):
            return self._words(2, max_words) + (
                " <a>more</a>" if self._maybe(0.4) else ""
            )
        return "".join(
            f"<p>{self._words(3, max_words)}</p>"
            for _ in range(self._chance.randint(1, 2))
        )

    def _inside(self, role: str) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>" if self._maybe(0.5) else ""
        match role:
            case "menu":
                return self._links()
            case "header":
                title_template = self._chance.choice(
                    ["<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>"]
                )
                return title_template.format(self._words(1, 3)) + self._prose(
                    12
                ) * self._maybe(0.5)
            case "sidebar" | "teaser" | "footer":
                variant = self._chance.randrange(3)
                return (
                    heading
                    + self._prose(70) * (variant > 0)
                    + self._links() * (variant < 2)
                )
            case "form":
                return f"{heading}{self._prose(25)}<label>name</label><input><button>go</button>"
            case "comments":
                author_template = self._chance.choice(
                    ["<b>{}</b> ", "<div><a>{}</a></div>", "<h4>{}</h4>"]
                )
                return heading + "".join(
                    self._wrap(
                        "comment",
                        author_template.format(self._words(1, 3)) + self._prose(100),
                    )
                    for _ in range(self._chance.randint(1, 6))
                )
        return self._prose(50)

    def _kept(self, min_words: int, max_words: int) -> str:
        self._main.append(self._words(min_words, max_words))
        return self._main[-1]

    def _block(self, max_words: int) -> str:
        match self._chance.choices(
            range(8), [self._paragraph_weight, 3, 2, 1, 1, 1, 1, 1]
        )[0]:
            case 0:
                return self._paragraph.format(
                    self._kept(1, 4 if self._maybe(0.15) else max_words)
                )
            case 1:
                plain = self._kept(1, 30)
                linked = self._kept(1, 8)
                bold = self._kept(1, 9)
                return f"<p>{plain} <a>{linked}</a> <b>{bold}</b></p>"
            case 2:
                return f"<h2>{self._kept(1, 7)}</h2>"
            case 3:
                return (
                    f"<ul>{''.join(f'<li>{self._kept(1, 14)}' for _ in range(3))}</ul>"
                )
            case 4:
                rows = [
                    f"<tr><td>{self._kept(1, 4)}<td>{self._kept(1, 4)}"
                    for _ in range(2)
                ]
                return f"<table>{''.join(rows)}</table>"
            case 5:
                return f"<blockquote><p>{self._kept(3, 40)}</p></blockquote>"
            case 6:
                return f"<div>{self._kept(5, max_words)}</div>"
        return f"{self._kept(2, max_words)}<br>{self._kept(2, max_words)}<br>"

    def _article(self) -> str:
        title = ""
        if self._maybe(0.85):
            templates = 4 * ["<h1>{}</h1>"] + [
                "<h2>{}</h2>",
                "<header><h1>{}</h1></header>",
            ]
            template = self._chance.choice(templates)
            title = template.format(self._kept(2, 12))
        max_words = self._chance.choice([8, 40, 90, 200])
        body = ""
        for _ in range(self._chance.choice([1, 1, 2, 3, 5, 8, 12, 30])):
            body += self._block(max_words)
            if not self._unmarked_share:
                body += self._some("advert", "teaser", "form", "notice", share=0.03)
        if self._maybe(0.3):
            body = self._wrap("body", body)
        if not self._unmarked_share:
            body += self._some("footer", "comments", share=0.15)
        return (
            title + body if self._maybe(0.08) else self._wrap("article", title + body)
        )

"""Generate synthetic labelled pages with random layouts, for training content extraction without real labelled data.

Real sites mark page regions with semantic tags, descriptive class names, or nothing at all, and wrap them in elements
with misleading names. Papers and manuals derive section ids from the headings, whatever those say. The generated
layouts reproduce all of this, so the model has to use structure as well as names. Words are random strings of letters.
"""

from random import Random

from guildbook.llm.dom import LABEL, PARTS

_SEMANTIC_TAGS = {
    "main": ["article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
}
_MARKINGS = [
    ["tag"],
    ["name"],
    ["name"],
    ["none"],
    ["none"],
    ["tag", "name"],
    ["tag", "none"],
    ["tag", "name", "none"],
]
_PARTS_IN_TITLES = ["menu", "header", "footer", "sidebar", "main"]
_WRAPPER_NAMES = [
    "wrap",
    "container",
    "page",
    "row",
    "site-content",
    "main",
    "sidebar-layout",
    "ads-on",
    "nav-open",
]


def practice_page(seed: int) -> str:
    """Generate a labelled HTML page deterministically from ``seed``."""
    return _Site(Random(seed)).page()


def _as_table_cell(inner: str) -> str:
    """Wrap ``inner`` in a ``<td>``. The cell replaces a lone enclosing ``<div>``, as in table-based layouts."""
    if (
        inner.startswith("<div")
        and inner.endswith("</div>")
        and inner.count("<div") == 1
    ):
        return f"<td{inner.removeprefix('<div').removesuffix('</div>')}</td>"
    return f"<td>{inner}</td>"


class _Site:
    def __init__(self, rng: Random):
        self.random = rng
        self.markings = rng.choice(_MARKINGS)
        self.paragraph_tag = rng.choices(["p", "div", "br", "div p"], [7, 2, 1, 1])[0]
        self.paragraph_words = rng.choice([3, 12, 40, 60, 120])
        self.stop = rng.choices([". ", ", ", " ", " | "], [12, 2, 1, 1])[0]
        self.vocabulary = [
            "".join(rng.choices("aeioulnrst", k=rng.randint(1, 10))) for _ in range(40)
        ]

    def page(self) -> str:
        boilerplate_scale = self.random.choice([0, 0.3, 1, 1, 1, 1, 1, 1.4])
        page_top = self.some(
            (self.notice, 0.3),
            (self.header, 0.6),
            (self.menu, 0.7),
            (self.advert, 0.35),
            scale=boilerplate_scale,
        )
        side_column = self.some(
            (self.sidebar, 0.55),
            (self.advert, 0.15),
            (self.form, 0.1),
            scale=boilerplate_scale,
        )
        above_article = self.some(
            (self.menu, 0.15),
            (self.advert, 0.15),
            (self.notice, 0.1),
            scale=boilerplate_scale,
        )
        below_article = self.some(
            (self.comments, 0.45),
            (self.sidebar, 0.2),
            (self.form, 0.2),
            (self.advert, 0.2),
            scale=boilerplate_scale,
        )
        page_bottom = self.some(
            (self.footer, 0.9),
            (self.notice, 0.2),
            (self.hidden, 0.1),
            scale=boilerplate_scale,
        )
        article = (
            self.article()
            if "none" in self.markings
            or self.chance(0.95 if boilerplate_scale >= 1 else 0.7)
            else ""
        )
        main_column = self.wrapped(above_article + article + below_article)
        columns = (
            [main_column, side_column]
            if self.chance(0.6)
            else [side_column, main_column]
        )
        if self.chance(0.1):
            rows = (
                [[page_top], columns, [page_bottom]] if self.chance(0.5) else [columns]
            )
            page_top, page_bottom = (
                ("", "") if len(rows) > 1 else (page_top, page_bottom)
            )
            columns = [
                "<table>",
                *("<tr>" + "".join(map(_as_table_cell, row)) for row in rows),
                "</table>",
            ]
        return f"<html><body>{self.wrapped(page_top + self.wrapped(''.join(columns)) + page_bottom)}</body></html>"

    def article(self) -> str:
        if self.chance(0.08) and "none" not in self.markings:
            return self.part("main", self.blurb(1, self.random.choice([2, 20, 300])))
        label_attr = f' {LABEL}="yes"'
        tag = self.random.choices(
            ["h1", "h2", "div"], [12, 4, 12 if self.paragraph_tag == "div" else 1]
        )[0]
        class_attr = (
            self.name("header")
            if tag == "h1" and "name" in self.markings and self.chance(0.15)
            else ""
        )
        headline = self.element(tag, self.words(1, 12), label_attr + class_attr)
        if "tag" in self.markings and headline.startswith("<h1") and self.chance(0.15):
            headline = self.element("header", headline)
        headline = headline if self.chance(0.92) else ""
        if self.chance(0.08) and not headline.startswith("<header"):
            return headline + "".join(
                self.element("p", self.prose(), label_attr) for _ in self.times(1, 8)
            )

        sections = [self.passage() for _ in range(self.random.choice([1, 1, 1, 2, 4]))]
        if self.chance(0.15):
            sections = [
                *sections[: self.random.randrange(2)],
                *(self.titled(self.passage()) for _ in self.times(1, 4)),
            ]
            sections += [self.paragraph()] * self.chance(0.3)
        elif self.chance(0.35):
            tag, class_attr = self.random.choice(["div", "section"]), self.name(
                "main"
            ) * ("name" in self.markings)
            sections = [self.element(tag, section, class_attr) for section in sections]
        article_end = (
            self.some((self.footer, 0.12), (self.comments, 0.1), marked=True)
            if self.markings != ["none"]
            else ""
        )
        if self.chance(0.12) and headline.startswith(("<h1", "<h2")):
            return self.wrapped(headline) + self.part(
                "main", "".join(sections) + article_end
            )
        if len(sections) > 1 and self.chance(0.15):
            return (
                self.part("main", headline + sections[0])
                + self.insert()
                + self.part("main", "".join(sections[1:]))
            )
        return self.part("main", headline + "".join(sections) + article_end)

    def passage(self) -> str:
        builder_weights = {
            self.paragraph: 30,
            self.subheading: 3,
            self.listing: 2,
            self.table: 1,
            self.exhibit: 3,
            self.insert: 3,
        }
        count = self.random.choice([0, 1, 2, 4, 7, 16])
        if self.paragraph_tag == "div" and self.chance(0.15):
            return "".join(
                f"<div>{self.prose()}" for _ in range(count + 1)
            ) + "</div>" * (count + 1)
        return self.paragraph() + "".join(
            builder()
            for builder in self.random.choices(
                [*builder_weights], [*builder_weights.values()], k=count
            )
        )

    def paragraph(self) -> str:
        text = (
            self.link(3, 15)
            if self.paragraph_tag == "p" and self.chance(0.02)
            else self.prose()
        )
        if self.chance(0.2):
            text += f" {self.link(1, 8)} {self.element('em', self.words(1, 4))} {self.words(0, 12)}"
        if self.paragraph_tag == "div p":
            return self.element("div", self.element("p", text))
        return (
            f"{text}<br><br>"
            if self.paragraph_tag == "br"
            else self.element(self.paragraph_tag, text)
        )

    def subheading(self) -> str:
        return self.element(self.random.choice(["h2", "h3", "h4"]), self.words(1, 8))

    def titled(self, inner: str, region: str | None = None) -> str:
        """Build a section whose id is its slugified heading.

        The heading starts with a keyword for ``region``, or for a random region if none is given.
        """
        keyword = self.random.choice(
            PARTS[region or self.random.choice(_PARTS_IN_TITLES)][1].split()
        )
        title_words = [
            keyword,
            *self.random.choices(self.vocabulary, k=self.random.randrange(3)),
        ]
        heading = self.element(
            self.random.choice(["h2", "h2", "h3"]), " ".join(title_words)
        )
        attributes = f' id="{"-".join(title_words)}"' + f' {LABEL}="no"' * bool(region)
        return self.element(
            self.random.choice(["section", "div"]), heading + inner, attributes
        )

    def listing(self) -> str:
        items = (
            self.words(1, 14) + (f" {self.link()}" if self.chance(0.1) else "")
            for _ in self.times(2, 6)
        )
        return self.element(
            self.random.choice(["ul", "ol"]),
            "".join(self.element("li", item) for item in items),
        )

    def table(self) -> str:
        columns = self.times(2, 4)
        rows = (
            "".join(self.element("td", self.words(1, 5)) for _ in columns)
            for _ in self.times(1, 4)
        )
        return self.element("table", "".join(self.element("tr", row) for row in rows))

    def exhibit(self) -> str:
        outer_tag, inner_tag = self.random.choice(
            [
                ("blockquote", "p"),
                ("figure", "figcaption"),
                ("pre", "code"),
                ("div", "span"),
            ]
        )
        return self.element(outer_tag, self.element(inner_tag, self.words(2, 40)))

    def insert(self) -> str:
        """Build in-article boilerplate. It is always marked, or it would be indistinguishable from the content."""
        builder = self.random.choice(
            [
                self.advert,
                self.advert,
                self.sidebar,
                self.form,
                self.notice,
                self.menu,
                self.hidden,
            ]
        )
        return self.some((builder, 1), marked=True)

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        site_name = self.link() if self.chance(0.6) else self.words(1, 4)
        title = self.element(self.random.choice(["div", "p", "h1", "h2"]), site_name)
        tagline = self.element("p", self.words(3, 14)) if self.chance(0.4) else ""
        return self.part(
            "header", title + tagline + self.some((self.menu, 0.5), (self.form, 0.15))
        )

    def footer(self) -> str:
        return self.part(
            "footer", self.blurb(3, 30) + (self.links() if self.chance(0.5) else "")
        )

    def sidebar(self) -> str:
        def build_teaser() -> str:
            return self.element(
                "div",
                self.element("h4", self.link(3, 9))
                + self.element("p", self.words(8, 30)),
            )

        if "name" in self.markings and self.chance(0.12):
            return self.titled(
                (
                    self.links(2, 12)
                    if self.chance(0.6)
                    else build_teaser() + build_teaser()
                ),
                "sidebar",
            )
        builders = [
            self.links,
            lambda: self.links(4, 12),
            lambda: self.blurb(10, 80),
            lambda: build_teaser() + build_teaser(),
        ]
        widgets = [
            (self.subheading() if self.chance(0.6) else "")
            + self.random.choice(builders)()
            for _ in self.times(1, 3)
        ]
        return self.part(
            "sidebar",
            "".join(
                self.element("div", widget) if len(widgets) > 1 else widget
                for widget in widgets
            ),
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.link(3, 20) if self.chance(0.4) else self.blurb(1, 30)
        )

    def notice(self) -> str:
        return self.part(
            "notice",
            self.blurb(6, 50)
            + self.random.choice(["", "<button>ok</button>", self.link()]),
        )

    def form(self) -> str:
        fields = "".join(
            f"<label>{self.words(1, 3)}</label><input>" for _ in self.times(1, 3)
        )
        form = f'<form {LABEL}="no">{self.blurb(4, 30) if self.chance(0.6) else ""}{fields}<button>ok</button></form>'
        return self.part("form", self.subheading() + form) if self.chance(0.3) else form

    def hidden(self) -> str:
        hidden_attr = self.random.choice([" hidden", ' style="display:none"'])
        return self.element(
            self.random.choice(["div", "p"]),
            self.words(3, 60),
            f'{hidden_attr} {LABEL}="no"',
        )

    def comments(self) -> str:
        tag = self.random.choice(["div", "div", "li", "article", "p"])
        max_words = self.random.choice([15, 60, 150])
        class_attr = (
            self.name("comments")
            if "none" not in self.markings and self.chance(0.7)
            else ""
        )
        author = self.random.choice(
            [
                "",
                self.element("b", self.words(1, 2)),
                self.link(),
                self.element("div", self.link()),
            ]
        )
        comment_texts = (self.words(3, max_words) for _ in self.times(1, 7))
        body_template = self.random.choice(["<p>{}</p>", "<p>{}</p>", " {}"])
        entries = "".join(
            self.element(
                tag,
                text if tag == "p" else author + body_template.format(text),
                class_attr,
            )
            for text in comment_texts
        )
        comment_list = (
            self.element("ul", entries)
            if tag == "li"
            else self.wrapped(entries) if self.chance(0.2) else entries
        )
        thread = (self.subheading() if self.chance(0.6) else "") + comment_list
        return self.part("comments", thread + self.some((self.form, 0.3)))

    def part(self, region: str, inner: str) -> str:
        """Wrap ``inner`` as a labelled page region, using one of the site's marking styles."""
        marking = self.random.choice(self.markings)
        label_attr = f' {LABEL}="{"yes" if region == "main" else "no"}"'
        if marking == "tag" and region in _SEMANTIC_TAGS:
            return self.element(
                self.random.choice(_SEMANTIC_TAGS[region]),
                inner,
                label_attr + self.name(region) * self.chance(0.2),
            )
        if (
            marking == "none"
            and inner.startswith("<ul>")
            and inner.count("<ul>") == 1
            and self.chance(0.3)
        ):
            return inner
        tag = self.random.choice(
            ["div", "div", "div", "section", "div" if "</" in inner else "p"]
        )
        return self.element(
            tag, inner, label_attr + (self.name(region) if marking != "none" else "")
        )

    def name(self, region: str) -> str:
        keyword = self.random.choice(PARTS[region][1].split())
        template = self.random.choice(
            ["{}", "{}", "{}", "site-{}", "{}-box", "post-{}", "{}-content"]
        )
        return f' class="{template.format(keyword)}"'

    def some(self, *options: tuple, scale: float = 1, marked: bool = False) -> str:
        """Sample from (builder, probability) pairs and concatenate the resulting HTML in random order.

        Each probability is multiplied by ``scale``. If ``marked`` is set, the "none" marking style is excluded.
        """
        builders = [
            builder
            for builder, probability in options
            if self.chance(scale * probability)
        ]
        original_markings = self.markings
        self.random.shuffle(builders)
        self.markings = (
            [marking for marking in original_markings if marking != "none"] or ["name"]
            if marked
            else original_markings
        )
        html = "".join(builder() for builder in builders)
        self.markings = original_markings
        return html

    def wrapped(self, inner: str) -> str:
        while self.chance(0.35):
            class_name = (
                self.random.choice(_WRAPPER_NAMES)
                if inner.count("</") > 3 and self.chance(0.5)
                else ""
            )
            tag = (
                "main"
                if "<article" in inner and "<main" not in inner and self.chance(0.6)
                else "div"
            )
            inner = self.element(tag, inner, f' class="{class_name}"')
        return inner

    def links(self, min_words: int = 1, max_words: int = 3) -> str:
        links = [self.link(min_words, max_words) for _ in self.times(2, 8)]
        if self.chance(0.35):
            return self.random.choice([" ", " | "]).join(links)
        return self.element("ul", "".join(self.element("li", link) for link in links))

    def link(self, min_words: int = 1, max_words: int = 3) -> str:
        return self.element("a", self.words(min_words, max_words), ' href="/"')

    def blurb(self, min_words: int, max_words: int) -> str:
        return (
            self.words(min_words, max_words)
            if self.chance(0.4)
            else self.element("p", self.words(min_words, max_words))
        )

    def prose(self) -> str:
        return self.words(1, 2 * self.paragraph_words)

    def words(self, min_words: int, max_words: int) -> str:
        words = self.random.choices(
            self.vocabulary, k=self.random.randint(min_words, max_words)
        )
        return self.stop.join(
            " ".join(words[start : start + 9])
            for start in range(0, len(words) + 9 * self.chance(0.5), 9)
        )

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    @staticmethod
    def element(tag: str, inner: str, attributes: str = "") -> str:
        return f"<{tag}{attributes}>{inner}</{tag}>"

"""Labelled example pages, composed by rule from the parts that web pages have in common.

The texts are filler: what counts is how parts are marked up, named and nested, how long their texts
are and how much of them is links. `data-part` marks what belongs to the article ("main") and what
interrupts it ("other").
"""

import random

# How each kind of part outside the article is commonly marked up.
MENUS = ("nav", "ul class='menu'", "div class='navbar top'", "div id='navigation'", "ul class='nav links'",
         "div class='breadcrumbs'", "div role='navigation'", "div")
HEADERS = ("header", "div id='header'", "div class='masthead'", "div class='site-header logo'", "div role='banner'")
SIDEBARS = ("aside", "div class='sidebar'", "div id='right-column'", "div class='widget'", "td class='side'",
            "div role='complementary'")
NOTICES = ("div class='cookie-notice'", "div class='consent banner'", "div role='alert'", "section class='notice'",
           "div id='gdpr-message'", "div class='popup modal'")
ADVERTS = ("div class='ad'", "div class='advert'", "section class='sponsored'", "div class='promo'", "aside class='ads'",
           "div id='ad-top'", "div class='advertisement'")
FORMS = ("form", "form class='search'", "div class='newsletter subscribe'", "form id='login'", "div class='signup'")
COMMENTS = ("div class='comments'", "section id='comments'", "ol class='comment-list'", "div class='replies discussion'",
            "div class='user-comment'", "section class='responses'")
RELATED = ("div class='related'", "div class='more-stories'", "ul class='recommended'", "section class='popular'", "div class='tags'")
FOOTERS = ("footer", "div id='footer'", "div class='copyright'", "div class='bottom legal'", "div role='contentinfo'")
SHARING = ("div class='share'", "div class='social buttons'", "div class='author-bio'", *ADVERTS, *RELATED, *FORMS)
# How the article itself is.
ARTICLES = ("article", "main", "div class='content'", "div class='post-body'", "div id='story'", "div role='main'",
            "section class='article-body'", "div class='entry text'", "td class='text'", "div", "article class='post'")
WRAPPERS = ("", "div id='page'", "div class='wrapper'", "div class='container'", "div", "table><tr", "main")


def _element(opening: str, content: str, part: str = "") -> str:
    marked = opening + (f" data-part='{part}'" if part else "")
    closing = "".join(f"</{tag.split()[0]}>" for tag in reversed(opening.split("><")))
    return f"<{marked}>{content}{closing}"


def example_page(number: int) -> str:
    """One labelled page; each number gives another one."""
    draw = random.Random(number)

    def words(least: int, most: int) -> str:
        return " ".join(["text"] * draw.randint(least, most))

    def sentences(least: int, most: int) -> str:
        return " ".join(words(2, 20) + draw.choice("...?!") for _ in range(draw.randint(least, most)))

    def links(tag: str = "li") -> str:
        return "".join(_element(tag, f"<a>{words(1, 5)}</a>") for _ in range(draw.randint(2, 8)))

    def paragraph() -> str:
        text = sentences(1, 9)
        if draw.random() < 0.2:
            text = f"{words(1, 12)} <a>{words(1, 4)}</a> {text}"
        return _element(draw.choice(("p", "p", "p", "p", "p", "div", "blockquote", "pre")), text)

    def article() -> str:
        inside = [paragraph() for _ in range(draw.randint(1, 9))]
        if draw.random() < 0.3:
            inside.insert(1, _element("h2", words(1, 8)))
        if draw.random() < 0.2:
            inside.append(_element("ul", "".join(_element("li", words(1, 15)) for _ in range(4))))
        if draw.random() < 0.1:
            inside.append("<table>" + 3 * _element("tr", _element("td", words(1, 3)) * 3) + "</table>")
        if draw.random() < 0.1:
            inside.append(_element("figure", _element("figcaption", words(3, 12))))
        if draw.random() < 0.25:
            inside.insert(draw.randint(1, len(inside)), _element(
                draw.choice(SHARING), draw.choice((links("span"), links("li"), sentences(1, 2))), "other"))
        if draw.random() < 0.8:
            inside.insert(0, _element("h1", words(1, 12) + draw.choice(("", "", "."))))
        return _element(draw.choice(ARTICLES), "".join(inside), "main")

    def comments() -> str:
        return "".join(_element(draw.choice(("div class='comment'", "li", "p")), sentences(1, 5))
                       for _ in range(draw.randint(1, 5)))

    def maybe(chance: float, kinds: tuple, content) -> str:
        return _element(draw.choice(kinds), content()) if draw.random() < chance else ""

    before = [maybe(0.9, MENUS, links), maybe(0.6, HEADERS, lambda: _element(draw.choice(("div", "p", "h1")), words(1, 8))),
              maybe(0.3, NOTICES, lambda: sentences(1, 3) + "<button>text</button>"),
              maybe(0.5, ADVERTS, lambda: sentences(1, 2)), maybe(0.2, SIDEBARS, lambda: _element("h3", words(1, 3)) + links())]
    after = [maybe(0.4, COMMENTS, comments), maybe(0.3, RELATED, links), maybe(0.3, FORMS, lambda: words(1, 6) + "<input>"),
             maybe(0.3, SIDEBARS, lambda: draw.choice((links(), sentences(1, 3)))), maybe(0.2, ADVERTS, lambda: sentences(1, 2)),
             maybe(0.8, FOOTERS, lambda: draw.choice((links("span"), words(2, 9), sentences(1, 3))))]
    draw.shuffle(before)
    body = "".join(before) + (article() if draw.random() < 0.97 else "") + "".join(after)
    wrapper = draw.choice(WRAPPERS)
    return _element("html", _element("body", _element(wrapper, body) if wrapper else body))

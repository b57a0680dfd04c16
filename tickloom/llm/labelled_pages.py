"""Small labelled pages from which the main-text model learns.

The pages are made up.  Each is a list of (path, text is main text) pairs, a path being the chain of
elements from the body down, written ``tag.word.word``.
"""

from __future__ import annotations

# Words in classes and ids of elements that hold main text.
MAIN_WORDS = ["article", "content", "entry", "main", "post", "story", "text"]
# Words in classes, ids and roles of elements that surround it.
OTHER_WORDS = [
    "ad", "ads", "advert", "advertisement", "alert", "author", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "contentinfo", "cookie", "cookies", "copyright", "discussion", "disqus", "feedback", "footer", "form", "gdpr", "header",
    "linklist", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "outbrain", "pager",
    "pagination", "popup", "promo", "promotion", "related", "replies", "reply", "respond", "search", "share", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "taboola", "tags", "toc", "toolbar", "widget",
]
# Those of them that also name subjects: in "share-price" or "search-algorithms" they say nothing of the layout.
SUBJECT_WORDS = ["alert", "author", "banner", "discussion", "feedback", "form", "login", "menu", "notice", "promotion", "reply", "search",
                 "share", "social", "tags"]
# Words that may follow them in a name without making it a subject.
PART_WORDS = [
    "area", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "container", "content", "desktop", "field", "group",
    "icons", "info", "inner", "item", "items", "left", "link", "links", "list", "main", "mobile", "name", "outer", "panel", "primary",
    "right", "section", "top", "wrap", "wrapper",
]
OTHER_TAGS = ["aside", "dialog", "footer", "form", "header", "menu", "nav"]
TEXT_TAGS = ["p", "h1", "h2", "h3", "blockquote", "pre", "ul>li", "ol>li", "table>tr>td", "figure>figcaption", "dl>dd", "div"]
INLINE = ["b", "i", "em", "strong", "span", "code", "a"]


def pages() -> list[list[tuple[str, bool]]]:
    """One page for every way of marking the surroundings, with every kind of text block."""
    out = []
    around = [f"{tag}.{word}" for word in OTHER_WORDS for tag in ("div", "section", "ul", "p")] + OTHER_TAGS * 12
    around += [f"article.{word}" for word in ("comment", "related", "promo")] * 3
    mains = ["article", "main", "article", "main>article", "div.article"] + [f"div.{word}" for word in MAIN_WORDS] + ["div", "section"]
    for k, other in enumerate(around):
        main = mains[k % len(mains)]
        inside = f"{main}>{other}" if k % 3 == 0 else other
        page = [(f"{place}>{block}", place == main) for place in (main, inside) for block in [*TEXT_TAGS, *INLINE]]
        out.append(page)
    return out

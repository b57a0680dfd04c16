"""Main text of web pages by a graphical model on the document tree.

Every element is main text or not.  Its tag and the words of its class, id and role speak for
either, and so does its parent; both kinds of potentials are counted on labelled pages.  Messages
passed up the tree and down again give each element's probability of being main text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import labelled_pages

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = set("button canvas head iframe noscript object option script select style svg template textarea title".split())
_BLOCK = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
# Elements that a new one of the same kind ends, and the elements in which that search stops.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
_ENCLOSING = set("ul ol menu dl table body html".split())
_MARKED = {"article", "main", *(f".{w}" for w in labelled_pages.MAIN_WORDS)}
_ASIDE_WORDS = set(labelled_pages.OTHER_WORDS)
_ASIDE = {*labelled_pages.OTHER_TAGS, *(f".{w}" for w in _ASIDE_WORDS)}
_NEVER_AROUND = set(labelled_pages.OTHER_TAGS) - {"form"}
# All that can stand in a head; anything else begins the body, also without </head>.
_IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
_LEAST_ODDS = 1.5
# What surrounds a page's text holds at least so many times the text that lies beside it.
_WRAPS = 10
_WORDS = re.compile(r"[a-z]+")
_SUBJECTS, _PARTS = set(labelled_pages.SUBJECT_WORDS), set(labelled_pages.PART_WORDS) | _ASIDE_WORDS
_COPYRIGHT = re.compile(r"\s*(©|\(c\)|copyright\b)", re.IGNORECASE)
# An element is a list of links if it has so many, and they hold so much of its text.
_LEAST_LINKS, _LINK_SHARE = 3, 0.8
# Elements nested deeper count as part of the one that holds them, as in browsers.
_DEEPEST = 500


def _layout_words(value: str) -> set[str]:
    """Words of a class, id or role, without those that only belong to the name of a subject."""
    found = set()
    for name in value.lower().split():
        words = _WORDS.findall(name)
        for k, word in enumerate(words):
            if word not in _SUBJECTS or all(w in _PARTS or len(w) < 3 for w in words[k + 1:]):
                found.add(word)
    return found


class _Tree(HTMLParser):
    """Elements with their parents and features, and pieces of text with their element and block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.hidden = [-1], [("html",)], [False]
        self.tags, self.open = ["html"], [0]
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0
        self.flattened: Counter[str] = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...>`` is a comment in HTML, whatever it holds."""
        return self.parse_bogus_comment(i, 0)

    def _close_to(self, depth: int) -> None:
        del self.open[depth:]
        self.block += 1

    def _end_head(self, anywhere: bool = False) -> None:
        for depth in range(len(self.open) - 1, 0, -1) if anywhere else [len(self.open) - 1]:
            if self.tags[self.open[depth]] == "head":
                self._close_to(depth)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head(anywhere=tag == "body")
        if tag in _BLOCK:
            self.block += 1
            ends = _SIBLINGS.get(tag, set()) | {"p"}
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[depth]]
                if name in ends:
                    self._close_to(depth)
                    if tag not in _SIBLINGS:
                        break
                elif name in _ENCLOSING or tag not in _SIBLINGS and name in _BLOCK:
                    break
        if tag in _VOID:
            if tag == "br" and self.texts:
                self.texts.append((self.open[-1], self.block, " "))
            return
        if len(self.open) > _DEEPEST and tag not in _HIDDEN:
            self.flattened[tag] += 1
            return
        words = {w for name, value in attrs if name in ("class", "id", "role") and value for w in _layout_words(value)}
        self.parents.append(self.open[-1])
        self.features.append((tag, *(f".{w}" for w in sorted(words))))
        self.hidden.append(tag in _HIDDEN or self.hidden[self.open[-1]])
        self.tags.append(tag)
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.flattened[tag]:
            self.flattened[tag] -= 1
            self.block += tag in _BLOCK
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                if tag in _BLOCK:
                    self._close_to(depth)
                else:
                    del self.open[depth:]
                return
            if tag not in _BLOCK and self.tags[self.open[depth]] in _BLOCK:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.hidden[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, data))


def _unwrapped(parents: list[int], features: list[tuple[str, ...]], sizes: list[int]) -> list[tuple[str, ...]]:
    """Take words such as "sidebar" from elements around the page's main text, where they tell of its layout.

    ``sizes`` has the length of each element's own text.  ``html``, ``body`` and all around a
    ``main`` are such elements.  So is one that holds nearly all text outside of other surroundings,
    with an ``article``, or a heading and a word for main text, in it.
    """
    apart = [not _ASIDE.isdisjoint(names) for names in features]
    kinds = [{names[0]} & {"main", "h1"} | ({"word"} if not _MARKED.isdisjoint(names) else set()) for names in features]
    free, whole = list(sizes), list(sizes)
    for k in range(len(parents) - 1, 0, -1):
        kinds[parents[k]] |= kinds[k]
        whole[parents[k]] += whole[k]
        if features[k][0] == "article" and not apart[k]:
            kinds[parents[k]].add("article")
        if not apart[k]:
            free[parents[k]] += free[k]
    out, beside, inside = list(features), [0] * len(parents), [False] * len(parents)
    for k, names in enumerate(features):
        if k:
            above = parents[k]
            inside[k] = inside[above]
            beside[k] = beside[above] + free[above] - (0 if apart[k] else free[k])
        if not apart[k] or inside[k]:
            continue
        told = "article" in kinds[k] or {"h1", "word"} <= kinds[k]
        if names[0] in ("html", "body") or "main" in kinds[k] or (
                told and names[0] not in _NEVER_AROUND and whole[k] >= _WRAPS * beside[k]):
            out[k] = (names[0] if names[0] not in _ASIDE else "div", *(n for n in names[1:] if n not in _ASIDE))
        else:
            inside[k] = True
    return out


def _described(tree: _Tree) -> list[tuple[str, ...]]:
    """The elements' features, with what their text tells.

    A header that stands in an article and has a heading is part of the article.  On a page where no
    element is marked as main text, lists of links and copyright lines are marked as such.
    """
    parents, out = tree.parents, list(tree.features)
    inside, headed = [False] * len(parents), [False] * len(parents)
    for k in range(1, len(parents)):
        inside[k] = inside[parents[k]] or tree.tags[parents[k]] in ("article", "main")
    for k in range(len(parents) - 1, 0, -1):
        headed[parents[k]] |= headed[k] or tree.tags[k] in ("h1", "h2")
    for k, tag in enumerate(tree.tags):
        if tag == "header" and inside[k] and headed[k]:
            out[k] = ("div", *(name for name in out[k][1:] if name != ".header"))
    if any(not _MARKED.isdisjoint(names) for names in out):
        return out
    size, linked, links = [0] * len(parents), [0] * len(parents), [tag == "a" for tag in tree.tags]
    for element, _, text in tree.texts:
        size[element] += len(text.strip())
        if _COPYRIGHT.match(text):
            out[element] += (".copyright",) if element and tree.tags[element] != "body" else ()
    for k in range(len(parents) - 1, 0, -1):
        linked[k] = size[k] if tree.tags[k] == "a" else linked[k]
        size[parents[k]] += size[k]
        linked[parents[k]] += linked[k]
        links[parents[k]] += links[k]
        if tree.tags[k] != "body" and links[k] >= _LEAST_LINKS and linked[k] > _LINK_SHARE * size[k]:
            out[k] += (".linklist",)
    return out


def _in_context(parents: list[int], features: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Add what the rest of the page says: ``holds`` for an element around marked main text.

    The root has ``whole`` instead where no element of the page is marked.
    """
    holds, aside = [False] * len(parents), [False] * len(parents)
    for k, names in enumerate(features):
        aside[k] = k > 0 and aside[parents[k]] or not _ASIDE.isdisjoint(names)
        if not aside[k] and not _MARKED.isdisjoint(names):
            above = parents[k]
            while above >= 0 and not holds[above]:
                holds[above] = True
                above = parents[above]
    extra = [("holds",) if h and _MARKED.isdisjoint(names) else () for h, names in zip(holds, features)]
    if not holds[0]:
        extra[0] = ("whole",)
    # A word such as "comments" says more than the tag that bears it.
    told = [tuple(n for n in names if n in _ASIDE) or (() if a else names) for a, names in zip(aside, features)]
    return [names + more for names, more in zip(told, extra)]


@lru_cache(maxsize=1)
def train() -> tuple[dict[str, float], dict[bool, tuple[float, float]]]:
    """Log odds of each feature, and the chance of main text below other text and below main text.

    The chances are kept apart for elements that a tag or word marks and for all others: a marked
    element says little about the one around it.
    """
    seen, size, below = {True: Counter(), False: Counter()}, Counter(), Counter()
    for page in labelled_pages.pages():
        number, parents, features = {"": 0}, [-1], [("html",)]
        labels = [not any(_MARKED & set(_names(path.split(">")[0])) for path, main in page if main)]
        for path, main in page:
            steps = path.split(">")
            for k, step in enumerate(steps):
                name = ">".join(steps[:k + 1])
                if name not in number:
                    number[name] = len(parents)
                    parents.append(number[">".join(steps[:k])])
                    features.append(_names(step))
                    labels.append(main)
        for k, names in enumerate(_in_context(parents, features)):
            seen[labels[k]].update(names)
            size[labels[k]] += 1
            if k:
                below[_is_marked(names), labels[parents[k]], labels[k]] += 1
    weights = {}
    for name in seen[True] | seen[False]:
        odds = math.log((seen[True][name] + 0.5) / (size[True] + 1)) - math.log((seen[False][name] + 0.5) / (size[False] + 1))
        # Brothers are alike, so weak hints would add up to certainty over a long page.
        weights[name] = odds if abs(odds) > _LEAST_ODDS else 0.0
    chance = lambda marked, parent: (below[marked, parent, True] + 1) / (below[marked, parent, True] + below[marked, parent, False] + 2)
    return weights, {marked: (chance(marked, False), chance(marked, True)) for marked in (False, True)}


def _is_marked(names: tuple[str, ...]) -> bool:
    return not (_ASIDE | _MARKED).isdisjoint(names)


def _names(step: str) -> tuple[str, ...]:
    tag, *words = step.split(".")
    return (tag, *(f".{w}" for w in words))


def marginals(parents: list[int], features: list[tuple[str, ...]]) -> list[float]:
    """Log odds of being main text for each element of a tree (parents come before children)."""
    weights, chances = train()
    odds = lambda value: math.exp(max(min(value, 30.0), -30.0))
    told = _in_context(parents, features)
    own = [sum(weights.get(name, 0.0) for name in names) for names in told]
    below = [chances[_is_marked(names)] for names in told]
    up = [0.0] * len(own)
    for k in range(len(own) - 1, 0, -1):
        child, (below_other, below_main) = odds(own[k]), below[k]
        up[k] = math.log((below_main * child + 1 - below_main) / (below_other * child + 1 - below_other))
        own[parents[k]] += up[k]
    for k in range(1, len(own)):
        parent, (below_other, below_main) = odds(own[parents[k]] - up[k]), below[k]
        own[k] += math.log((parent * below_main + below_other) / (parent * (1 - below_main) + 1 - below_other))
    return own


def main_text(html: str | None) -> str:
    """The page's main text: one line per block, white space runs turned into one space."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    sizes = [0] * len(tree.parents)
    for element, _, text in tree.texts:
        sizes[element] += len(text.strip())
    odds = marginals(tree.parents, _unwrapped(tree.parents, _described(tree), sizes))
    blocks: dict[int, list[str]] = {}
    for element, block, text in tree.texts:
        if odds[element] > 0:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``main_text`` to every row; a null page, or one without main text, has an empty one.

    The column ``html_col`` itself is left out, and a column that is named ``main_text`` already
    is replaced.
    """
    pages = pages.drop("main_text")
    at = pages.columns.index(html_col)
    others = [k for k in range(len(pages.columns)) if k != at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in others), pa.array(texts, pa.string())],
                                             [*(batch.schema.names[k] for k in others), "main_text"])

    return pages.mapInArrow(run, pages.drop(html_col).withColumn("main_text", F.lit("")).schema)

"""Main text of web pages: boosted trees score DOM nodes, and a decoding over the tree decides.

A node is scored from its tag, attribute words, depth, the density of text and links in its
subtree, and how it compares with its siblings. The decoding then picks the likeliest set of
kept nodes in which no dropped node has a kept descendant, so ancestors and descendants never
contradict each other.

The trees are fitted on labelled pages that this module composes. A null or empty page has an
empty text; scripts, styles and comments are never text. Repeated rows get equal results; an
empty table gives an empty result.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.warc_derivatives import IN_HEAD

TRAINING_PAGES = 400
TREES, TREE_DEPTH = 15, 4

#: Elements whose text is never shown.
HIDDEN = frozenset("script style noscript template svg head title iframe object textarea select canvas".split())
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn del em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mroot mrow msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the key ends where one of these begins.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

CONTENT_TAGS = frozenset(("article", "main"))
BESIDE_TAGS = frozenset("nav header footer aside form button menu dialog".split())
#: Words of class, id and role attributes.
CONTENT_WORDS = frozenset("article content entry post story main body text page".split())
BESIDE_WORDS = frozenset(
    "nav navigation menu header masthead footer sidebar side aside cookie consent notice banner alert ad ads advert advertisement promo sponsor sponsored "
    "comment comments reply discussion form share social related recommended subscribe newsletter login search breadcrumb breadcrumbs popup modal widget copyright legal toolbar pager".split()
)

# A quote opens a value only after an equals sign; elsewhere it is a stray character of the tag.
_TOKENS = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>|<[!?][^>]*>|[^<]+|<""", re.S)
_IN_HEAD = re.compile(IN_HEAD, re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

FEATURES = (
    "depth", "text", "own text", "links", "elements", "text for each element", "stops", "siblings", "place", "share of parent", "text of siblings",
    "content tag", "beside tag", "heading", "paragraph", "list", "content words", "beside words", "content above", "beside above",
)


class Page:
    """The block elements of a page as nodes, parents before children, and its text in order."""

    def __init__(self, source: str):
        self.tags, self.parents, self.names = ["#page"], [-1], [""]
        self.own, self.links, self.stops = [0], [0], [0]
        self.pieces: list[tuple[int, str]] = []  # node, text; a space where a block or line ends
        stack: list[tuple[str, int]] = [("#page", 0)]  # open elements with the node that holds their text
        anchors, at = 0, 0
        while at < len(source):
            found = _TOKENS.match(source, at)
            at = found.end()
            closing, tag, attributes = found.groups()
            node = stack[-1][1]
            if tag is None:
                text = found.group()
                if text[0] != "<" or text == "<":
                    text = html.unescape(text) if "&" in text else text
                    self.pieces.append((node, text))
                    size = len(text)
                    self.own[node] += size
                    self.links[node] += size if anchors else 0
                    self.stops[node] += text.count(".") + text.count(",")
                continue
            tag = tag.lower()
            if closing:
                place = self._open(stack, tag)
                if place:
                    anchors -= sum(x[0] == "a" for x in stack[place:])
                    del stack[place:]
                    if tag not in INLINE:
                        self.pieces.append((stack[-1][1], " "))
            elif tag in HIDDEN:
                if not attributes.endswith("/"):
                    end = _IN_HEAD.match(source, at) if tag == "head" else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                    at = end.end() if end else len(source)
            elif tag in EMPTY:
                self.pieces.append((node, " ") if tag in ("br", "hr") else (node, ""))
            elif tag in INLINE:
                anchors += tag == "a"
                stack.append((tag, node))
            else:
                for i in range(len(stack) - 1, 0, -1):
                    open_tag = stack[i][0]
                    if open_tag == "p" or tag in ENDS_AT.get(open_tag, ()):
                        anchors -= sum(x[0] == "a" for x in stack[i:])
                        del stack[i:]
                        break
                    if open_tag not in INLINE:
                        break
                self.tags.append(tag)
                self.parents.append(stack[-1][1])
                self.names.append(attributes)
                for counts in (self.own, self.links, self.stops):
                    counts.append(0)
                stack.append((tag, len(self.tags) - 1))
                self.pieces.append((stack[-1][1], " "))

    @staticmethod
    def _open(stack: list[tuple[str, int]], tag: str) -> int:
        """Where the element is open; the end of an inline element never closes a block."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == tag:
                return i
            if tag in INLINE and stack[i][0] not in INLINE:
                return 0
        return 0

    def features(self) -> np.ndarray:
        """A row for each node but the page itself."""
        n, parents = len(self.tags), self.parents
        text, links, stops, size = list(self.own), list(self.links), list(self.stops), [1] * n
        for i in range(n - 1, 0, -1):
            p = parents[i]
            text[p] += text[i]
            links[p] += links[i]
            stops[p] += stops[i]
            size[p] += size[i]
        depth, children, place = [0] * n, [0] * n, [0] * n
        marks = [(0, 0)] * n
        above = [(0, 0)] * n
        rows = []
        for i in range(1, n):
            p = parents[i]
            depth[i] = depth[p] + 1
            place[i] = children[p]
            children[p] += 1
            words = {w for m in _NAMES.finditer(self.names[i]) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())} if self.names[i] else ()
            marks[i] = (sum(w in CONTENT_WORDS for w in words), sum(w in BESIDE_WORDS for w in words))
            above[i] = (max(above[p][0], marks[p][0], self.tags[p] in CONTENT_TAGS), max(above[p][1], marks[p][1], self.tags[p] in BESIDE_TAGS))
        for i in range(1, n):
            p, tag = parents[i], self.tags[i]
            beside = (text[p] - text[i]) / max(children[p] - 1, 1)
            rows.append((
                min(depth[i], 20), np.log1p(text[i]), np.log1p(self.own[i]), links[i] / max(text[i], 1), np.log1p(size[i]), np.log1p(text[i] / size[i]), 100 * stops[i] / max(text[i], 1),
                np.log1p(children[p]), place[i] / children[p], text[i] / max(text[p], 1), np.log1p(beside),
                tag in CONTENT_TAGS, tag in BESIDE_TAGS, tag[0] == "h" and tag[1:].isdigit(), tag == "p", tag in ("ul", "ol", "li", "dl"), *marks[i], *above[i],
            ))
        return np.array(rows, float).reshape(-1, len(FEATURES))

    def text(self, keep: np.ndarray, drop: np.ndarray) -> str:
        """Text of the likeliest consistent choice, given each node's log-chance to be kept and to be dropped."""
        n = len(self.tags)
        kept, dropped = [0.0, *keep.tolist()], [0.0, *drop.tolist()]
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            kept[p] += max(kept[i], dropped[i])
            dropped[p] += dropped[i]
        chosen = [True] * n
        for i in range(1, n):
            chosen[i] = chosen[self.parents[i]] and kept[i] >= dropped[i]
        return " ".join("".join(text for node, text in self.pieces if chosen[node]).split())


class Trees:
    """Boosted trees as arrays, for use inside tasks."""

    def __init__(self, model):
        self.trees = []
        for tree, weight in zip(model.trees, model.treeWeights):
            nodes: list[list[float]] = []
            self._add(tree._java_obj.rootNode(), nodes)
            self.trees.append((weight, *(np.array(x) for x in zip(*nodes))))

    def _add(self, node, nodes: list[list[float]]) -> int:
        at = len(nodes)
        nodes.append([0, np.inf, at, at, node.prediction()])
        if node.subtreeDepth():
            nodes[at][:2] = node.split().featureIndex(), node.split().threshold()
            nodes[at][2] = self._add(node.leftChild(), nodes)
            nodes[at][3] = self._add(node.rightChild(), nodes)
        return at

    def log_chances(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-chances to be kept and to be dropped."""
        margin, rows = np.zeros(len(features)), np.arange(len(features))
        for weight, feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(features), int)
            for _ in range(TREE_DEPTH):
                at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
            margin += weight * value[at]
        return -np.logaddexp(0, -2 * margin), -np.logaddexp(0, 2 * margin)


def labelled_page(pick: random.Random) -> str:
    """A made-up page whose elements say in ``data-keep`` whether they hold main text."""
    words = lambda low, high: " ".join("".join(pick.choice("aeioulnrst") for _ in range(pick.randint(1, 9))) for _ in range(pick.randint(low, high)))
    sentence = lambda low, high: words(low, high).capitalize() + "."
    link = lambda: f'<a href="/{words(1, 1)}">{words(1, 3)}</a>'

    def element(keep: int, tags: str, names: str, inner: str, named: float = 0.8) -> str:
        name = f' {pick.choice(("class", "id"))}="{pick.choice(names.split())}{pick.choice(("", "-box", " wide", "-1"))}"' if names and pick.random() < named else ""
        return f'<{(tag := pick.choice(tags.split()))}{name} data-keep="{keep}">{inner}</{tag}>'

    def prose(keep: int, low: int, high: int) -> str:
        return "".join(f'<p data-keep="{keep}">{" ".join(sentence(1, 30) for _ in range(pick.choice((1, 1, 2, 4, 8))))}{" " + link() if pick.random() < 0.1 else ""}</p>' for _ in range(pick.randint(low, high)))

    menu = lambda: f'<ul data-keep="0">{"".join(f"""<li data-keep="0">{link()}</li>""" for _ in range(pick.randint(2, 12)))}</ul>'
    maybe = lambda chance, make: make() if pick.random() < chance else ""
    advert = lambda: element(0, "div div aside", "ad ads advert promo sponsor banner", pick.choice((link(), sentence(2, 15), prose(0, 1, 1))), 1)
    notice = lambda: element(0, "div section", "cookie notice consent popup alert", sentence(5, 25) + maybe(0.5, lambda: "<button data-keep=\"0\">OK</button>"), 1)
    related = lambda: element(0, "div aside section", "related share social newsletter", pick.choice((menu(), sentence(2, 8) + link())), 1)
    comments = lambda: element(0, "section div", "comments discussion comment", "".join(element(0, "div", "comment reply", prose(0, 1, 2)) for _ in range(pick.randint(1, 6))), 1)
    form = lambda: f'<form data-keep="0">{words(1, 4)}<input name="q"></form>'
    title = f'<h1 data-keep="1">{sentence(2, 12)}</h1>' if pick.random() < 0.9 else ""
    middle = "".join(x for _ in range(pick.randint(1, 4)) for x in (prose(1, 1, 6), maybe(0.25, lambda: f'<h2 data-keep="1">{words(1, 8)}</h2>'), maybe(0.15, advert)))
    article = element(1, "article article main div section", "content article post entry story", title + middle + maybe(0.15, related) + maybe(0.1, comments))
    parts = [maybe(0.4, notice), maybe(0.5, lambda: element(0, "header div", "header masthead", words(1, 5) + maybe(0.5, menu), 1)), maybe(0.8, lambda: element(0, "nav nav div", "nav menu", menu(), 1))]
    parts += [maybe(0.5, advert), article, maybe(0.3, related), maybe(0.3, comments), maybe(0.2, form), maybe(0.4, lambda: element(0, "aside div", "sidebar side widget", sentence(3, 12) + menu(), 1))]
    body = "".join(parts)
    if pick.random() < 0.4:
        body = element(1, "div", "page wrapper container", body)
    return f'<html data-keep="1"><body data-keep="1">{body}{maybe(0.9, lambda: element(0, "footer footer div", "footer copyright legal", sentence(2, 20) + maybe(0.3, menu), 1))}</body></html>'


@cache
def fit_trees(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 5) -> Trees:
    """Fit the trees on composed pages; once for each session."""
    pick = random.Random(seed)
    rows = []
    for _ in range(pages):
        page = Page(labelled_page(pick))
        rows += [(x.tolist(), float('data-keep="1"' in names)) for x, names in zip(page.features(), page.names[1:])]
    nodes = spark.createDataFrame(rows, "features array<double>, label double").select(array_to_vector("features").alias("features"), "label")
    return Trees(GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=seed).fit(nodes.coalesce(2)))


def extract(pages: DataFrame, trees: Trees) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                parsed = [Page(x or "") for x in part.column("html").to_pylist()]
                features = [p.features() for p in parsed]
                bounds = np.cumsum([len(x) for x in features])[:-1]
                keep, drop = (np.split(x, bounds) for x in trees.log_chances(np.concatenate(features)))
                texts = [p.text(k, d) for p, k, d in zip(parsed, keep, drop)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(read, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = extract(spark.read.parquet(f"{tables_dir}/pages.parquet"), fit_trees(spark))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

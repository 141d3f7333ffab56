"""The main text of web pages, from a graphical model over the page's element tree.

Every block element, and every run of text, is either content or not.  Its
tag, class words, length and share of links speak for one of the two, and so
does the state of its parent.  Sum-product messages pass from the leaves to
the root and back, which gives each run's probability of being content under
everything on the page.  The weights are counted on pages whose own markup
labels their article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.llm.common import slices, values

#: Pages that the weights are counted on, at most.
MAX_PAGES = 2_000

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
 figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
 tfoot th thead tr ul""".split())
#: Elements whose text is never read.
SILENT = frozenset("script style template noscript title textarea select button svg iframe object canvas audio video".split())
#: Those among them that hold no markup: without an end tag they reach to the end of the page.
RAW = frozenset("script style title textarea".split())
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Markup that names the article.
CONTENT_TAGS = frozenset(("article", "main"))
#: Markup that names anything else: tags, and words of class, id and role.
OTHER_TAGS = frozenset("nav aside footer form menu dialog header".split())
OTHER_WORDS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
 form header login masthead menu nav navbar navigation newsletter notice notices pagination popup promo recommended related
 share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Counts that these names have before any page is seen.
PRIOR = 30.0

# Quotes delimit a value only after "=".  Where the last one is never closed, the tag ends at the next ">".
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)
 (?:(?P<attributes>(?:[^>=]++|=(?:\s*+(?:"[^"]*+"|'[^']*+'))?+)*+)>|(?P<broken>[^>]*)>))""".replace("\n ", ""), re.S)
_OPENED = re.compile("<[a-zA-Z/!?]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def closed(source: str) -> str:
    """``source`` without a tag or comment at its end that is never closed."""
    cut = _OPENED.search(source, source.rfind(">") + 1)
    return source[:cut.start()] if cut else source


def _attributes(tag: re.Match) -> str:
    return tag["attributes"] or tag["broken"] or ""


def _raw_end(source: str, tag: str, at: int) -> int:
    end = re.compile(f"</{tag}[^>]*>", re.I).search(source, at)
    return end.end() if end else len(source)


def silent_ends(source: str) -> dict[int, int]:
    """Where reading goes on after each silent element that may hold markup, by the place of its start tag.

    That is behind its end tag.  An element that is never closed hides only
    the text before the next block, or before the end of what it lies in.
    """
    ends: dict[int, int] = {}
    opened: list[tuple[str, int]] = []
    depth: Counter = Counter()
    waiting: list[int] = []  # silent elements that no block has followed yet
    at = 0
    while m := _TAG.search(source, at):
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            while depth[tag]:
                name, start = opened.pop()
                depth[name] -= 1
                if name == tag:
                    if tag in SILENT:
                        ends[start] = at
                    break
                if name in SILENT:
                    ends.setdefault(start, m.start())
            continue
        if tag in BLOCKS:
            for start in waiting:
                ends.setdefault(start, m.start())
            waiting.clear()
        if tag in VOID or _attributes(m).endswith("/") and (tag == "svg" or depth["svg"]):
            continue
        if tag in RAW:
            at = _raw_end(source, tag, at)
            continue
        opened.append((tag, m.start()))
        depth[tag] += 1
        if tag in SILENT:
            waiting.append(m.start())
    for name, start in opened:
        if name in SILENT:
            ends.setdefault(start, len(source))
    return ends


class Page:
    """Block elements and runs of text in page order; a node's parent comes before it."""

    def __init__(self, source: str):
        self.parent, self.features, self.tags = [-1], [["tag:root"]], ["root"]
        self.words: list[set[str]] = [set()]
        self.texts: dict[int, str] = {}
        self.open: list[tuple[str, int]] = []  # open elements and the block node each lies in
        self._run: list[str] = []
        self._linked = self._links = 0
        self._read(closed(source))

    def _node(self, parent: int, tag: str, words: set[str], features: list[str]) -> int:
        self.parent.append(parent)
        self.tags.append(tag)
        self.words.append(words)
        self.features.append(features)
        return len(self.parent) - 1

    def _inside(self) -> int:
        return self.open[-1][1] if self.open else 0

    def _end_run(self) -> None:
        text = " ".join(html.unescape("".join(self._run)).split())
        if text:
            links = min(4, 4 * self._linked // max(1, sum(map(len, self._run))))
            node = self._node(self._inside(), "text", set(), [f"length:{len(text).bit_length()}", f"links:{links}"])
            self.texts[node] = text
        self._run, self._linked = [], 0

    def _text(self, text: str) -> None:
        self._run.append(text)
        if self._links:
            self._linked += len(text)

    def _close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if any(t in BLOCKS for t, _ in self.open[i:]):
                    self._end_run()
                self._links -= sum(t == "a" for t, _ in self.open[i:])
                del self.open[i:]
                return

    def _read(self, source: str) -> None:
        at, ends = 0, None
        while m := _TAG.search(source, at):
            if m.start() > at:
                self._text(source[at:m.start()])
            at = m.end()
            if not m[2]:
                continue
            tag = m[2].lower()
            if m[1]:
                self._close(tag)
                continue
            if tag in RAW:
                at = _raw_end(source, tag, at)
                continue
            if tag in SILENT:
                if ends is None:
                    ends = silent_ends(source)
                at = ends.get(m.start(), at)  # a self-closing svg is empty
                continue
            if tag == "br":
                self._text(" ")
            if tag in BLOCKS:
                self._end_run()
                if self.open and self.open[-1][0] == tag and tag in ("p", "li", "td", "th", "tr", "dt", "dd"):
                    self._close(tag)
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(_attributes(m)))
                words = set(re.findall("[a-z]+", names.lower())) if names else set()
                node = self._node(self._inside(), tag, words, [f"tag:{tag}", *(f"name:{w}" for w in words)])
                if tag not in VOID:
                    self.open.append((tag, node))
            elif tag not in VOID:
                self.open.append((tag, self._inside()))
                self._links += tag == "a"
        self._text(source[at:])
        self._end_run()

    def labels(self) -> list[bool] | None:
        """Whether each node is content by the page's own markup; None if no tag names an article."""
        if not CONTENT_TAGS.intersection(self.tags):
            return None
        inside, out = [False], [False]
        for i in range(1, len(self.parent)):
            p = self.parent[i]
            inside.append(inside[p] or self.tags[i] in CONTENT_TAGS)
            named = bool(OTHER_WORDS & self.words[i]) or self.tags[i] in OTHER_TAGS
            out.append(inside[i] and not named and (out[p] or self.tags[i] in CONTENT_TAGS))
        return out


class ContentModel:
    """Evidence of each feature, and how often a parent's state passes to a child of each tag."""

    def __init__(self, features: dict[str, tuple[float, float]], edges: dict[str, float]):
        known = Counter({f"tag:{t}": PRIOR for t in OTHER_TAGS} | {f"name:{w}": PRIOR for w in OTHER_WORDS})
        good = Counter({f"tag:{t}": PRIOR for t in CONTENT_TAGS})
        totals = [sum(v[s] for v in features.values()) + 100 for s in (0, 1)]
        self.evidence = {}
        for f in {*features, *known, *good}:
            other, content = features.get(f, (0, 0))
            scale = totals[1] / totals[0]
            ratio = (content + good[f] + 1) / ((other + known[f]) * scale + 1)
            most = 5.0 if f.startswith(("tag:", "name:")) else 1.5  # a text's form says less than a name
            self.evidence[f] = max(-most, min(most, math.log(ratio)))
        total: Counter = Counter()
        for key, n in edges.items():
            total[key[:2]] += n

        def shares(tag: str | None) -> list[list[float]]:
            """From each state of the parent to each of the child; rare tags lean on all tags together."""
            out = []
            for a in "01":
                general = [(total[f"{a}{b}"] + 1) / (total[f"{a}0"] + total[f"{a}1"] + 2) for b in "01"]
                own = [edges.get(f"{a}{b}:{tag}", 0) + g for b, g in zip("01", general, strict=True)]
                out.append([n / sum(own) for n in own])
            return out

        self.passes = {tag: shares(tag) for tag in {None, *(key[3:] for key in edges)}}

    def marginals(self, page: Page) -> list[float]:
        """The probability of each node to be content."""
        steps = [self.passes.get(tag) or self.passes[None] for tag in page.tags]
        n, parent, evidence = len(page.parent), page.parent, self.evidence
        content = [math.exp(max(-20.0, min(20.0, sum(evidence.get(f, 0.0) for f in fs)))) for fs in page.features]
        other, up = [1.0] * n, [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            (t00, t01), (t10, t11) = steps[i]
            a, b = other[i], content[i]
            to0, to1 = t00 * a + t01 * b, t10 * a + t11 * b
            scale = to0 + to1
            up[i] = to0, to1 = to0 / scale, to1 / scale
            p = parent[i]
            a, b = other[p] * to0, content[p] * to1
            other[p], content[p] = a / (a + b), b / (a + b)
        other[0], content[0] = other[0] / (other[0] + content[0]), content[0] / (other[0] + content[0])
        for i in range(1, n):
            p = parent[i]
            (t00, t01), (t10, t11) = steps[i]
            down0, down1 = other[p] / up[i][0], content[p] / up[i][1]
            a = other[i] * (down0 * t00 + down1 * t10)
            b = content[i] * (down0 * t01 + down1 * t11)
            other[i], content[i] = a / (a + b), b / (a + b)
        return content

    def text(self, source: str | None) -> str:
        if not source:
            return ""
        page = Page(source)
        share = self.marginals(page)
        return "\n".join(t for i, t in page.texts.items() if share[i] >= 0.5)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found: dict[str, list[int]] = {}
        for k, source in enumerate(batch["html"].to_pylist()):
            page = Page(source)
            labels = page.labels()
            if labels is None:
                continue
            for i in range(1, len(labels)):
                # Half of the pages hide the telling tag, so that others are learnt from too.
                hidden = k % 2 and page.tags[i] in CONTENT_TAGS
                for f in ["tag:div"] if hidden else page.features[i]:
                    found.setdefault(f, [0, 0])[labels[i]] += 1
                tag = "div" if hidden else page.tags[i]
                found.setdefault(f"{labels[page.parent[i]]:d}{labels[i]:d}:{tag}", [0, 0])[0] += 1
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(list(found), pa.string()), "other": pa.array([v[0] for v in found.values()], pa.int64()),
            "content": pa.array([v[1] for v in found.values()], pa.int64())})


def learn(pages: DataFrame) -> ContentModel:
    """Count the weights on at most ``MAX_PAGES`` pages ``(page_id, html)``, chosen by a hash of their ids."""
    chosen = pages.where("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(MAX_PAGES).distinct()
    counts = (pages.where("html is not null").join(F.broadcast(chosen), "page_id").select("html")
              .mapInArrow(_count, "feature string, other long, content long")
              .groupBy("feature").agg(F.sum("other").alias("other"), F.sum("content").alias("content")).toPandas())
    rows = {f: (a, b) for f, a, b in zip(counts["feature"], counts["other"], counts["content"], strict=True)}
    edges = {f: rows.pop(f)[0] for f in list(rows) if f[0] in "01"}
    return ContentModel(rows, edges)


def main_text(pages: DataFrame, model: ContentModel, output: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in column ``output``; empty for null and empty pages.

    Blocks are joined by a new line, white space inside them becomes one space.
    """
    shared = pages.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("string")
    def extracted(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = object.__new__(ContentModel)
        vars(m).update(shared.value)
        for sources in parts:
            yield pa.array([m.text(s) for s in values(sources)], pa.string())

    return pages.withColumn(output, extracted("html"))

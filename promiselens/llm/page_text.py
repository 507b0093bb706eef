"""Extracts the main text of web pages by the consensus of each host's pages.

A page is cut into blocks of text, such as headings, paragraphs and list items,
each in its container (an article, a section, a table cell).  Menus, sidebars,
forms, adverts and the like are left out by their tags and by the words in their
class, id and role.  Every other container is scored by the text in it: long
blocks count for it, short ones and links against it.

Each page votes for the path to its best container: the tags and classes from
the root down, with digits generalised, so that ``post-17`` and ``post-18`` are
the same.  The path with the most votes on a host is then used on all pages of
that host; a page without such a container keeps its own best one.  Thus a page
with an unusual amount of text beside its article still yields the article.

The text holds every block of the container in page order, white space within a
block as single blanks, blocks parted by an empty line.  A null, empty or
text-free page has an empty text.  Pages with a null URL, or one without a host,
vote together.  Repeated rows are extracted each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm.rows import read_table, written
from promiselens.llm.texts import slices
from promiselens.llm.urls import host_of

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp "
                   "small span strike strong sub sup time tt u var".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without main text.
DROPPED = frozenset("aside audio button canvas dialog fieldset footer form head iframe menu nav noscript object script select "
                    "style svg template textarea title video".split())
#: Words in a class, id or role that mark an element without main text.
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
                  "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
                  "promoted recommended related replies search share sharing sidebar social sponsor sponsored subscribe "
                  "toolbar widget".split())
#: Elements that end an open one of the second kinds, unless one of the third kinds was opened since.
ENDS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "table tr"), "th": ("td th", "table tr")}
#: Characters that a block needs before it counts for its container, and what each character within a link takes off.
SHORT_BLOCK = 20
LINK_COST = 3
#: How much the text in such elements counts, against 1 in others.
WEIGHTS = {"article": 3, "main": 2}


class Page(HTMLParser):
    """Containers and text blocks of one page; an element's ``parents`` and ``steps`` are listed before its children's."""

    def __init__(self, html: str):
        super().__init__()
        self.parents, self.steps, self.tags = [0], [""], [""]
        self.blocks: list[tuple[int, str, int]] = []
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._walls = [0]
        self._text: list[str] = []
        self._links = 0
        self.feed(html)
        if re.match("<[a-zA-Z/!?]", self.rawdata):  # a tag or comment that the page's end cuts off
            self.rawdata = ""
        self.close()
        self._cut()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._cut()
            self._text.append(" ")
            return
        if tag not in INLINE:
            self._cut()
            if self._last("p") > self._walls[-1]:
                self._close(self._last("p"))
            kinds, within = ENDS.get(tag, ("", ""))
            place = max(map(self._last, kinds.split()), default=0)
            if place > max(map(self._last, within.split()), default=0):
                self._close(place)
        _, node, dropped = self._open[-1]
        if not dropped:
            named = {k: v for k, v in attrs if v and k in ("class", "id", "role")}
            words = re.findall("[a-z]+", " ".join(named.values()).lower()) if named else ()
            # the header within an article is its own, others are the site's
            dropped = (tag in DROPPED or tag not in ("html", "body", "article", "main") and not MARKS.isdisjoint(words)
                       or tag == "header" and not self._places["article"])
            if not dropped and tag not in INLINE and tag != "p" and tag not in HEADINGS:
                classes = sorted(re.sub("[0-9]+", "0", named.get("class", "")).split())
                self.parents.append(node)
                self.steps.append(".".join([tag, *classes]))
                self.tags.append(tag)
                node = len(self.steps) - 1
        self._places[tag].append(len(self._open))
        if tag not in INLINE and tag != "p":
            self._walls.append(len(self._open))
        self._open.append((tag, node, dropped))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as in browsers, the slash means nothing

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._cut()
        place = self._last(tag)
        if place and (place >= self._walls[-1] or tag not in INLINE and tag != "p"):
            self._close(place)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)
            if self._places["a"]:
                self._links += len(data)

    def _last(self, tag: str) -> int:
        places = self._places[tag]
        return places[-1] if places else 0

    def _close(self, place: int) -> None:
        """Closes the element at ``place`` and all within it."""
        while len(self._open) > place:
            self._places[self._open.pop()[0]].pop()
        while self._walls[-1] >= place:
            self._walls.pop()

    def _cut(self) -> None:
        """Ends the current block; it belongs to the container that is open now."""
        text = " ".join("".join(self._text).split())
        if text:
            tag, node, _ = self._open[-1]
            value = len(text) - LINK_COST * self._links - (0 if tag in HEADINGS else SHORT_BLOCK)
            self.blocks.append((node, text, value))
        self._text, self._links = [], 0

    def best_path(self) -> list[str] | None:
        """The path to the container with the best score, the innermost of equal ones; null without text."""
        if not self.blocks:
            return None
        scores = [0] * len(self.steps)
        for node, _, value in self.blocks:
            scores[node] += value
        for node in range(len(scores) - 1, 0, -1):
            scores[self.parents[node]] += scores[node]
        best = max(range(len(scores)), key=lambda k: (scores[k] * (WEIGHTS.get(self.tags[k], 1) if scores[k] > 0 else 1), k))
        path = []
        while best:
            path.append(self.steps[best])
            best = self.parents[best]
        return path[::-1]

    def text_at(self, path: list[str]) -> str | None:
        """The text of all containers at ``path``; null if there is none."""
        matched = [0] * len(self.steps)  # steps of the path that lead here; -1 off the path, all of them within it
        for node in range(1, len(matched)):
            above = matched[self.parents[node]]
            if above == len(path):
                matched[node] = above
            else:
                matched[node] = above + 1 if above >= 0 and path[above] == self.steps[node] else -1
        if len(path) not in matched:
            return None
        return "\n\n".join(text for node, text, _ in self.blocks if matched[node] == len(path))


def main_text(html: str | None, path: list[str] | None) -> str:
    """The text at the host's ``path``, or in the page's own best container if it has no such place."""
    page = Page(html or "")
    text = page.text_at(path) if path is not None else None
    own = page.best_path() if text is None else None
    return text if text is not None else page.text_at(own) if own is not None else ""


def _mapped(pages: DataFrame, schema: str, columns: Callable[[pa.RecordBatch], list]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            yield pa.RecordBatch.from_arrays(columns(part), names=names)

    names = [c.split()[0] for c in schema.split(", ")]
    return pages.mapInArrow(run, schema)


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and the ``path`` that most of its pages vote for; of equal ones the last in order."""
    votes = _mapped(pages.select(host_of(F.col("url")).alias("host"), F.col("html").cast("string").alias("html")),
                    "host string, path array<string>",
                    lambda part: [part.column("host"), pa.array([Page(h or "").best_path() for h in part.column("html").to_pylist()],
                                                                pa.list_(pa.string()))])
    counted = votes.where(F.col("path").isNotNull()).groupBy("host", "path").agg(F.count("*").alias("votes"))
    return counted.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    paths = written(host_paths(pages))
    kind = pages.schema["page_id"].dataType.simpleString()
    joined = (pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"),
                           host_of(F.col("url")).alias("host")).join(paths, "host", "left"))
    return _mapped(joined.select("page_id", "url", "html", "path"), f"page_id {kind}, url string, text string",
                   lambda part: [part.column("page_id"), part.column("url"),
                                 pa.array(map(main_text, part.column("html").to_pylist(), part.column("path").to_pylist()), pa.string())])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages, found by a vote of each host's pages.

Pages of one host share a template.  Each page scores its containers by the plain
text they hold close to them, and votes for their paths of tags and classes.  Spark
sums the votes per host, and every page is then read again through its host's
winning path, from which it climbs to the whole article.  One odd page (a long comment thread, a short article between long
teasers) thus follows the others instead of its own best guess.

The host's pages also show what is furniture: a block with a class or id whose text
is the same on page after page, or mostly links, is left out of the article around it.
Tag names and the words of classes only decide what is furniture on any host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.common import broadcast_if_small, stage

#: Elements whose content is not part of any article.
DROPPED = set("head title script style noscript template iframe svg canvas object nav footer aside form button select textarea menu dialog".split())
#: Words for such content: a class, id or role made up of them and of words for parts of a page marks it.
DROPPED_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal "
    "overlay newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside footer "
    "comment comments disqus reply replies respond share sharing social related recommended widget toolbar search masthead".split()
)
_PART_WORDS = set(
    "site page main top bottom left right header global primary secondary mobile sticky inner outer wrapper wrap container box block area section "
    "panel bar list item items link links button buttons icon icons form field input count thread body content title text slot unit label "
    "post posts article articles story stories media network networks this by is has js widgets".split()
)
#: Elements that hold an article's text.  Their generated ids are made of its words.
_PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt figcaption td th".split())
_INLINE = set("a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: A parent belongs to the article if this much of its other text is prose outside links; teasers have linked headings.
_PROSE_SHARE = 0.9
#: A block is furniture if its text has links for this share, or repeats on so many pages for each text,
#: and is found on this many different pages and this share of the host's.
_LINK_SHARE, _PAGES_PER_TEXT, _LEAST_PAGES, _LEAST_SHARE = 0.6, 2, 3, 0.01
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = set("article main section div body td center details".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe|template)\b[^>]*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^<>]*+\Z""",
    re.DOTALL | re.IGNORECASE,
)
_DIGITS = re.compile(r"\d+")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _furniture(name: str, inside: bool) -> bool:
    """Whether a whole class, id or role names something around articles: related-posts does, related-work does not."""
    words = {w.lower() for w in _WORD.findall(name)}
    marks = DROPPED_WORDS if inside else DROPPED_WORDS | {"header"}
    return bool(words & marks) and words <= marks | _PART_WORDS


def _signed(number: int) -> int:
    return (number & (1 << 64) - 1) - ((number & 1 << 63) << 1)


class Page:
    """The page's elements in order, and its pieces of text with the element each belongs to.

    Parents come before their children.  What depends on an element's ancestors is kept
    for each element, so that a page of any depth takes time in proportion to its length.
    """

    def __init__(self, html: str):
        self.tags, self.parents, self.dropped = ["#page"], [0], [False]
        self.paths = [0]  # hash of the tags and classes from the top
        self.marks: list[int | None] = [None]  # hash of a named block's path and name
        self.depths, self.containers, self.blocks = [0], [0], [0]  # the nearest container or block, itself included
        self.links, self.inside = [False], [False]  # within a link; within an article or main
        self.pieces: list[tuple[int, str, bool]] = []  # element, text, whether it is a link
        self.open = [0]
        self.opened: Counter[str] = Counter()
        at = 0
        for tag in _TAG.finditer(html):
            self._text(html[at : tag.start()])
            at = tag.end()
            if tag[3]:
                self._tag(tag[3].lower(), tag[2] == "/", tag[4])
        self._text(html[at:])

    def _text(self, text: str) -> None:
        here = self.open[-1]
        if text and not self.dropped[here]:
            self.pieces.append((here, unescape(text), self.links[here]))

    def _end(self, depth: int) -> None:
        """Close the open elements from this depth on."""
        self.opened.subtract(self.tags[i] for i in self.open[depth:])
        del self.open[depth:]

    def _tag(self, name: str, closes: bool, attributes: str) -> None:
        if name not in _INLINE and not self.dropped[self.open[-1]]:
            self.pieces.append((self.open[-1], " ", False))
        if name in _VOID:
            return
        if closes:
            if self.opened[name] > 0:
                self._end(next(depth for depth in range(len(self.open) - 1, 0, -1) if self.tags[self.open[depth]] == name))
            return
        if name not in _INLINE:
            self._close_before(name)
        if name == "body":
            self._end(next((depth for depth, i in enumerate(self.open) if self.tags[i] not in ("#page", "html")), len(self.open)))
        parent, here = self.open[-1], len(self.tags)
        found = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(attributes)} if "=" in attributes else {}
        inside = self.inside[parent]
        if name in _PROSE or name == "section" and inside:
            found.pop("id", None)
        drop = name in DROPPED or name == "header" and not inside
        drop = drop or name not in ("html", "body", "article", "main") and any(_furniture(n, inside) for value in found.values() for n in value.split())
        kind = _DIGITS.sub("", " ".join(sorted(found.get("class", "").lower().split()[:2])))
        inline = name in _INLINE
        path = self.paths[parent] if inline else xxh64_intdigest(f"{name}.{kind}".encode("utf-8", "replace"), self.paths[parent])
        named = kind or _DIGITS.sub("", found.get("id", "").lower())
        self.open.append(here)
        self.opened[name] += 1
        self.tags.append(name)
        self.parents.append(parent)
        self.paths.append(path)
        self.marks.append(xxh64_intdigest(named.encode("utf-8", "replace"), path) if named and not inline and name not in _PROSE else None)
        self.depths.append(self.depths[parent] + (not inline))
        self.containers.append(here if name in _CONTAINERS else self.containers[parent])
        self.blocks.append(self.blocks[parent] if inline else here)
        self.links.append(self.links[parent] or name == "a")
        self.inside.append(inside or name in ("article", "main"))
        self.dropped.append(self.dropped[parent] or drop)

    def _close_before(self, name: str) -> None:
        """End elements whose end tag may be missing: a paragraph ends at any block, an item at the next one."""
        ended = {"p"} | _CLOSED_BY.get(name, set())
        while any(self.opened[tag] > 0 for tag in ended):
            depth = next(depth for depth in range(len(self.open) - 1, -1, -1) if self.tags[self.open[depth]] not in _INLINE)
            if self.tags[self.open[depth]] not in ended:
                return
            self._end(depth)

    def scores(self) -> dict[int, float]:
        """Each container's plain text: in full if nothing lies between, half and less from further down."""
        found: dict[int, float] = {}
        for element, text, link in self.pieces:
            size, share = len(text.strip()), 1.0
            if not size:
                continue
            element = self.containers[element]
            while share >= 0.1:
                found[element] = found.get(element, 0.0) + (-size if link else size) * share
                if element == 0:
                    break
                element, share = self.containers[self.parents[element]], share / 2
        return found

    def contents(self) -> tuple[list[int], list[int], list[int]]:
        """Each element's characters, those in links, and a hash of its text, all with what lies within it."""
        sizes, links, texts = ([0] * len(self.tags) for _ in range(3))
        for element, text, link in self.pieces:
            if words := text.split():
                size = sum(map(len, words))
                sizes[element] += size
                links[element] += size if link else 0
                texts[element] += xxh64_intdigest(" ".join(words).encode("utf-8", "replace"))
        for i in range(len(self.tags) - 1, 0, -1):
            for sums in (sizes, links, texts):
                sums[self.parents[i]] += sums[i]
        return sizes, links, [text & (1 << 64) - 1 for text in texts]

    def text(self, path: int | None, furniture: Iterable[int] = ()) -> str:
        """The text of the articles around the containers with this path; without any, around the best container.

        Blocks whose marks are in ``furniture`` are left out, but never one that holds such a container.
        """
        chosen = {i for i, own in enumerate(self.paths) if _signed(own) == path and self.tags[i] not in _INLINE} if path is not None else set()
        text = self._within(chosen)
        if not text and (scores := self.scores()):
            chosen = {max(scores, key=lambda i: (scores[i], -i))}
            text = self._within(chosen)
        if not text:
            return ""
        self._drop(set(furniture), chosen)
        return self._within(self._articles(chosen))

    def _drop(self, furniture: set[int], chosen: set[int]) -> None:
        if not furniture:
            return
        holds = [i in chosen for i in range(len(self.tags))]
        for i in range(len(self.tags) - 1, 0, -1):
            holds[self.parents[i]] |= holds[i]
        for i in range(1, len(self.tags)):
            marked = self.marks[i] is not None and not holds[i] and _signed(self.marks[i]) in furniture
            self.dropped[i] = self.dropped[i] or self.dropped[self.parents[i]] or marked
        self.pieces = [piece if not self.dropped[piece[0]] else (piece[0], " ", False) for piece in self.pieces]

    def _articles(self, chosen: set[int]) -> set[int]:
        """For each container the outermost element around it that still belongs to the article.

        That is the outermost ``article``, or else ``main``, and any parent whose other text is plain prose.
        """
        every, prose = [0] * len(self.tags), [0] * len(self.tags)
        for element, text, link in self.pieces:
            size = len(text.strip())
            every[element] += size
            prose[element] += size if self.tags[self.blocks[element]] in _PROSE and not link else 0
        for i in range(len(self.tags) - 1, 0, -1):
            every[self.parents[i]] += every[i]
            prose[self.parents[i]] += prose[i]
        outer: dict[str, list[int]] = {tag: [0] for tag in ("article", "main")}
        top = [0]
        for i, parent in enumerate(self.parents[1:], 1):
            for tag, found in outer.items():
                found.append(found[parent] or (i if self.tags[i] == tag else 0))
            plain = prose[parent] - prose[i] >= _PROSE_SHARE * (every[parent] - every[i])
            top.append(top[parent] if plain else i)
        return {top[outer["article"][i] or outer["main"][i] or i] for i in chosen}

    def _within(self, chosen: set[int]) -> str:
        inside = [False] * len(self.tags)
        for i, parent in enumerate(self.parents):
            inside[i] = i in chosen or inside[parent]
        return " ".join("".join(text for element, text, _ in self.pieces if inside[element]).split())


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns page_id, url, text and n_chars.  Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and comments are left out; the rest of the article
    is complete, with single spaces.  A null or empty html has an empty text.  Pages
    whose url names no host follow their own best container.
    """
    keyed = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host_of(F.col("url")).alias("_host"))
    votes = keyed.filter("_host is not null").select("_host", F.explode(_votes(F.col("html"))).alias("_v")).select("_host", "_v.*")
    summed = votes.groupBy("_host", "path").agg(
        F.sum("score").alias("score"), F.max("depth").alias("depth"), F.sum("links").alias("links"), F.sum("size").alias("size"),
        F.approx_count_distinct("text").alias("texts"), F.approx_count_distinct("page").alias("pages"),
    )
    summed = stage(summed, "host-blocks")
    # The longer path wins a tie: it is the closer container.
    winners = summed.filter("score > 0").groupBy("_host").agg(
        F.max_by("path", F.struct("score", "depth", "path")).alias("_path"), F.max("pages").alias("_pages")
    )
    repeated = (F.col("links") >= _LINK_SHARE * F.col("size")) | (F.col("pages") >= _PAGES_PER_TEXT * F.col("texts"))
    common = (F.col("pages") >= _LEAST_PAGES) & (F.col("pages") >= _LEAST_SHARE * F.col("_pages"))
    # Each is on a hundredth of the host's pages, so they are at most a hundred times the blocks of one page.
    blocks = (
        summed.filter(F.col("size").isNotNull() & repeated).join(winners.select("_host", "_pages"), "_host").filter(common)
        .groupBy("_host").agg(F.collect_list("path").alias("_furniture"))
    )
    known = stage(winners.drop("_pages").join(blocks, "_host", "left"), "host-paths")
    text = _extract(F.col("html"), F.col("_path"), F.col("_furniture"))
    read = keyed.join(broadcast_if_small(known), "_host", "left").select("page_id", "url", text.alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))


def host_of(url: Column) -> Column:
    """The host in lower case, or null."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


_BALLOT = "path long, depth int, score double, page long, text long, links long, size long"


def _votes(html: Column) -> Column:
    @F.arrow_udf(f"array<struct<{_BALLOT.replace(' ', ':').replace(',:', ',')}>>")
    def votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
        kind = pa.list_(pa.struct([(name, kinds[of]) for name, of in map(str.split, _BALLOT.split(", "))]))
        for batch in batches:
            yield pa.array([ballot(html) for html in batch.to_pylist()], kind)

    return votes(html)


def ballot(html: str) -> list[dict]:
    """The page's containers by path, each with its share of the best one's score, and its named blocks with what they hold.

    ``page`` is a hash of the best container's text: pages that share their article count once.
    """
    page = Page(html)
    found = page.scores()
    if not found:
        return []
    sizes, links, texts = page.contents()
    whole = _signed(texts[max(found, key=lambda i: (found[i], -i))])
    scores: dict[int, float] = {}
    for element, score in found.items():
        path = page.paths[element]
        scores[path] = scores.get(path, 0.0) + score
    depths = {page.paths[element]: page.depths[element] for element in found}
    most = max(scores.values())
    votes = [{"path": _signed(path), "depth": depths[path], "score": score / most, "page": whole} for path, score in scores.items() if score > 0]
    blocks: dict[int, list[int]] = {}
    for element, mark in enumerate(page.marks):
        if mark is not None and sizes[element]:
            sums = blocks.setdefault(mark, [0, 0, 0])
            for k, held in enumerate((texts, links, sizes)):
                sums[k] += held[element]
    return votes + [{"path": _signed(mark), "page": whole, "text": _signed(text), "links": link, "size": size} for mark, (text, link, size) in blocks.items()]


def _extract(html: Column, path: Column, furniture: Column) -> Column:
    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = zip(*(column.to_pylist() for column in columns))
            yield pa.array([Page(html).text(path, blocks or ()) for html, path, blocks in rows], pa.string())

    return extract(html, path, furniture)

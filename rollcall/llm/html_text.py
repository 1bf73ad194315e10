"""Main text of web pages as the best-scoring run of words and tags.

Words score by the parts of the page they stand in, tags cost a little, and one
linear scan finds the contiguous region with the largest sum. Pages that mark
their content themselves (``article`` or ``main``) serve as labels: over all
pages, each kind of part gets the log of how much likelier its words are inside
the marked content than outside. Parts that no labelled page shows are judged
by their names. A part around most of a page's text can't tell which of it is
the main text, so it has no say there. Inside the region, blocks with a negative
score (adverts, comments, forms) are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import ChainMap, Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrow import map_texts, staged, texts

#: Comments, elements without text, and tags. Quotes count only after an equals sign, and what isn't closed runs to
#: the end of the page, as in browsers; no character is looked at again, so the time is linear.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*+(?:\Z|>.*?(?:</\1\s*>|\Z))"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)", re.S | re.I)
#: Parts nested deeper are not told apart; browsers have such a limit too.
DEEPEST = 512
NAME = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTENT = {"article", "main"}
#: Elements that never are main text.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "header"}
#: Elements whose words may belong to either side; the others follow the part they stand in.
PARTS = CONTENT | ASIDE | {"div", "section", "ul", "ol", "table"}
#: Elements that text runs on through.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
#: Words in class, id and role names of what surrounds main text.
SURROUNDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment\w*|cookies?|consent|disqus|footer|login|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|search|share|"
    r"sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget|contentinfo|complementary)(?:$|[\s_-])", re.I)
TAG_COST = 0.05
#: Score of words outside the marked content.
OUTSIDE = -1.0
#: So many words inside or outside the main text a part's name is worth.
PRIOR = 20.0
#: Text is kept unless its log-odds are below minus this.
LEAN = 1.0
#: A part of a page: its kind and where it starts.
Part = tuple[str, int]


def parts_of(tag: str, attributes: str) -> str | None:
    """What a part is called: its element and its names; None if it has no say."""
    names = " ".join(sorted(a or b or c for _, a, b, c in NAME.findall(attributes))).lower()
    return f"{tag}.{names}" if names else tag if tag in CONTENT | ASIDE else None


def blocks(page: str) -> Iterator[tuple[str, tuple[Part, ...], int]]:
    """Each block of text with the parts around it, outermost first, and the tags since the last one."""
    open_parts: list[tuple[str, str | None, int]] = []
    pieces, tags, at, deeper = [], 0, 0, 0

    def text() -> str:
        return " ".join(html.unescape("".join(pieces)).split())

    def around() -> tuple[Part, ...]:
        return tuple((kind, start) for _, kind, start in open_parts if kind)

    for found in TOKEN.finditer(page):
        pieces.append(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in INLINE:
            tags += bool(tag)
            continue
        if (block := text()):
            yield block, around(), tags
            tags = 0
        pieces.clear()
        tags += 1
        if tag not in PARTS:
            continue
        if not found[2]:
            if found[4].endswith("/"):
                continue
            if len(open_parts) < DEEPEST:
                open_parts.append((tag, parts_of(tag, found[4]), at))
            else:
                deeper += 1
        elif deeper:
            deeper -= 1
        elif any(tag == name for name, _, _ in open_parts):
            while open_parts.pop()[0] != tag:
                pass
    pieces.append(page[at:])
    if (block := text()):
        yield block, around(), tags


def element(part: Part) -> str:
    return part[0].partition(".")[0]


def marked(parts: tuple[Part, ...]) -> int:
    """How many of the outer parts lead to the marked content, or 0."""
    return next((i + 1 for i, part in enumerate(parts) if element(part) in CONTENT), 0)


def evidence(page: str) -> Iterator[tuple[str, int, bool]]:
    """Kinds of parts with the words they hold and whether these are in the page's largest article.

    Without an article, its ``main`` counts. Nothing is said of other marked
    content, and words beside the article don't speak against a part around both.
    """
    found = [(parts, block.count(" ") + 1) for block, parts, _ in blocks(page)]
    sizes = Counter()
    for parts, words in found:
        sizes.update({part: words for part in parts if element(part) in CONTENT})
    if not sizes:
        return
    article = max(sizes, key=lambda part: (element(part) == "article", sizes[part]))
    around = {part for parts, _ in found if article in parts for part in parts[:parts.index(article)]}
    for parts, words in found:
        inside, said = article in parts, parts
        if inside:
            start = parts.index(article) + 1
            aside = next((i for i in range(start, len(parts)) if element(parts[i]) in ASIDE - {"header"}), None)
            if aside is not None:
                inside, said = False, parts[aside:]
        elif marked(parts):
            continue
        for kind in {part[0] for part in said if inside or part not in around}:
            yield kind, words, inside


def weight(part: str, inside: int = 0, outside: int = 0) -> float:
    """Log-odds that words in such a part are main text; its name decides if there is no count."""
    tag, _, names = part.partition(".")
    surrounds = tag in ASIDE or bool(SURROUNDS.search(names))
    return math.log(inside + PRIOR * (not surrounds) + 1) - math.log(outside + PRIOR * surrounds + 1)


def learn(pages: DataFrame) -> DataFrame:
    """``part, inside, outside``: the words of each kind of part, from all pages that mark their content."""

    def count(batch: pa.RecordBatch) -> dict | None:
        sides = Counter(), Counter()
        for page in texts(batch, "html"):
            for kind, words, inside in evidence(page):
                sides[inside][kind] += words
        outside, inside = sides
        kinds = list(inside | outside)
        return {"part": kinds, "inside": [inside[k] for k in kinds], "outside": [outside[k] for k in kinds]} \
            if kinds else None

    counts = map_texts(pages.select("html"), count, "part string, inside long, outside long", "html")
    return counts.groupBy("part").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))


def telling(page: str) -> tuple[bool, list[tuple[str, list[str] | None, int]]]:
    """Whether the page marks its content, and each block with the kinds of parts that have a say and the tags before.

    If the page marks its content, blocks outside have None, and only parts
    inside the content have a say.
    """
    found = [(block, parts, tags, marked(parts)) for block, parts, tags in blocks(page)]
    only_marked = any(within for *_, within in found)
    held, total = Counter(), 0
    for block, parts, _, within in found:
        if within or not only_marked:
            words = block.count(" ") + 1
            total += words
            held.update({part: words for part in parts[within:]})

    def has_say(part: Part, within: int) -> bool:
        tag = element(part)
        if tag in CONTENT or tag == "header" and within:
            return False
        return 2 * held[part] <= total or tag in ASIDE - {"form", "header"}

    return only_marked, [
        (block, None if only_marked and not within else [part[0] for part in parts[within:] if has_say(part, within)], tags)
        for block, parts, tags, within in found]


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best region, one a line."""
    kept = []
    best, reach, total, start = 0.0, (0, 0), 0.0, 0
    only_marked, found = telling(page or "")
    for i, (block, kinds, tags) in enumerate(found):
        odds = min((weights[k] if k in weights else weight(k) for k in kinds or ()), default=weight(""))
        score = OUTSIDE if kinds is None else math.tanh((odds + LEAN) / 2)
        kept.append((block, score))
        words = block.count(" ") + 1
        total -= min(TAG_COST * tags, 0.9 * score * words if score > 0 else tags)
        if total <= 0:
            total, start = 0.0, i
        # a part inside the content costs no more than what surrounds it is worth
        total += score * (words if score > 0 or kinds is None or not only_marked else 0)
        if total > best:
            best, reach = total, (start, i + 1)
    return "\n".join(block for block, score in kept[slice(*reach)] if score > 0)


def with_rare_parts(pages: DataFrame, counts: DataFrame, common: dict[str, float]) -> DataFrame:
    """``pages`` with ``rare``: the counts of those of their parts that are not in ``common``."""

    def listed(batch: pa.RecordBatch) -> dict | None:
        rows = [(key, kind) for key, page in zip(batch.column("_page").to_pylist(), texts(batch, "html"))
                for kind in {k for _, kinds, _ in telling(page)[1] for k in kinds or ()} - common.keys()]
        return dict(zip(("_page", "part"), map(list, zip(*rows)))) if rows else None

    # pages with equal text have equal parts, so a hash of the text is key enough
    keyed = pages.withColumn("_page", F.xxhash64("html"))
    used = map_texts(keyed.select("_page", "html"), listed, "_page long, part string", "html").distinct()
    rare = used.join(counts, "part").groupBy("_page").agg(F.collect_list(F.struct("part", "inside", "outside")).alias("rare"))
    return keyed.join(staged(rare, "rare-parts"), "_page", "left").drop("_page")


def extract_text(pages: DataFrame, most: int = 5000) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; a null page has no text.

    The ``most`` commonest kinds of parts are known to every task. The others,
    whose number grows with the pages, are joined to the pages that have them.
    """
    pages = pages.select("page_id", "url", "html")
    counts = staged(learn(pages), "page-parts")
    best = counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "part").limit(most + 1).collect()
    common = {r["part"]: weight(*r) for r in best[:most]}
    if len(best) > most:
        pages = with_rare_parts(pages, counts, common)
    else:
        pages = pages.withColumn("rare", F.lit(None).cast("array<struct<part: string, inside: bigint, outside: bigint>>"))

    def run(batch: pa.RecordBatch) -> dict:
        found = [main_text(page, ChainMap({r["part"]: weight(**r) for r in rare or ()}, common))
                 for page, rare in zip(texts(batch, "html"), batch.column("rare").to_pylist())]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": found,
                "n_chars": [len(x) for x in found]}

    return map_texts(pages, run, "page_id long, url string, text string, n_chars long", "html")

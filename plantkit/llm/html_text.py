"""Main text of web pages by wrappers learned from pages of the same host.

A page is read as a stream of block elements and text slots. Repeats in the stream are folded
into groups, and the streams of one host are aligned one after the other: what all share
stays, what some lack becomes optional, what recurs becomes repeated. The result is a
union-free regular expression, the host's wrapper. Each page is matched against it: text that
many pages have in the same slot belongs to the template, and the article is the smallest
element that holds the rest, apart from menus, adverts and the like. It is chosen for each
layout, as the pages of a host can differ in it. Headings and paragraphs inside the article stay
even where other pages have them too.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from itertools import takewhile

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.llm.url_filter import host_and_path
from plantkit.session import fresh_path
from plantkit.sources.tables import read_table

# Elements that begin a new block of text; all others are inline markup.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements and words in class, id or role that mark text beside the article.
ASIDE_TAGS = frozenset("aside button dialog footer form header menu nav select textarea".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent cookie "
    "cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
CONTAINERS = frozenset(["article", "main"])
# Classes of these tell about the whole page or post, such as has-sidebar or comments-open.
NEVER_ASIDE = CONTAINERS | {"body", "html"}
# Elements that hold running text or a heading.
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
LONGEST_GROUP = 8
# Text slots of an item folded twice.
SLOTS = LONGEST_GROUP**2
PARTS = 64
# A page with less than one in so many characters of its own is a copy of others.
COPIED = 10
MAX_BROADCAST_ROWS = 20_000
# How often a host's pages of a layout have a text in a slot; low and high are marks of whole pages.
FACTS = {
    "host": pa.string(), "key": pa.int64(), "slot": pa.int64(), "path": pa.string(), "mark": pa.int64(),
    "n": pa.int64(), "chars": pa.int64(), "low": pa.int64(), "high": pa.int64(),
}

# A head needs no rule: all its text is in elements skipped anyway, and its end tag may be missing.
_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
# Classes such as no-header or with-sidebar tell what is in an element, not what it is.
_HOLDS = re.compile(r"(?<!\S)(?:has|hide|no|show|with|without)[-_]\S*")
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

Block = tuple[tuple[str, ...], str]


def _label(tag: str, attributes: str) -> str:
    """The tag, after a minus sign if it stands beside the article, or ``~`` if just a class or a form says so."""
    if tag in NEVER_ASIDE:
        return tag
    if tag in ASIDE_TAGS and tag != "form":
        return "-" + tag
    words = " ".join(filter(None, (x for found in _MARKS.findall(attributes) for x in found))).lower() if attributes else ""
    beside = tag == "form" or not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", _HOLDS.sub(" ", words)))
    return ("~" if beside else "") + tag


def _around_article(labels: list[str], blocks: list[tuple[tuple[int, ...], str]]) -> tuple[int, ...]:
    """The elements marked ``~`` that in fact hold the article.

    These hold more text than all unmarked elements, and the page's main heading or, if that is
    not in sight, an element named as article.
    """
    sizes: Counter[tuple[int, ...]] = Counter()
    headed, named = set(), set()
    for around, text in blocks:
        tags = [labels[k] for k in around]
        if any(x[0] == "-" for x in tags):
            continue
        marked = tuple(k for k, x in zip(around, tags) if x[0] == "~")
        sizes[marked] += len(text)
        if "h1" in tags:
            headed.add(marked)
        if not CONTAINERS.isdisjoint(tags):
            named.add(marked)
    if () in named:
        return ()
    found = [x for x in (headed if () in headed else headed | named) if sizes[x] > sizes[()]]
    return max(found, key=lambda x: (sizes[x], x), default=())


def read_blocks(page: str) -> tuple[list[Block], list[str]]:
    """The page's text blocks with the elements around each, and its stream of block tokens.

    Elements that hold no part of the article start with a minus sign.
    """
    blocks: list[tuple[tuple[int, ...], str]] = []
    stream: list[str | int] = []
    # Elements go by their number in ``labels`` until it is known which of them hold the article.
    labels: list[str] = []
    around: list[int] = []
    held: list[str] = []

    def close() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            held.clear()
            if text:
                blocks.append((tuple(around), text))
                stream.append("#text")

    at = 0
    for token in _TOKENS.finditer(page):
        if token.start() > at:
            held.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            held.append(" ")
        if tag not in BLOCKS:
            # An inline element can stand beside the article too, such as a select box.
            if tag in ASIDE_TAGS:
                close()
                names = [labels[k] for k in around]
                if not token[2]:
                    around.append(len(labels))
                    labels.append("-" + tag)
                elif "-" + tag in names:
                    del around[len(names) - 1 - names[::-1].index("-" + tag) :]
            continue
        close()
        if around and labels[around[-1]].lstrip("-~") == "p":
            around.pop()
        if not token[2]:
            if tag != "hr":
                around.append(len(labels))
                stream.append(len(labels))
                labels.append(_label(tag, token[4]))
            continue
        names = [labels[k].lstrip("-~") for k in around]
        if tag in names:
            del around[len(names) - 1 - names[::-1].index(tag) :]
        if tag != "p":
            stream.append("/" + tag)
    if at < len(page):
        held.append(page[at:])
    close()
    for k in _around_article(labels, blocks) if any(x[0] == "~" for x in labels) else ():
        labels[k] = labels[k][1:]
    labels = [x.replace("~", "-") for x in labels]
    return [(tuple(labels[k] for k in x), text) for x, text in blocks], [x if isinstance(x, str) else labels[x] for x in stream]


def fold(stream: list[str]) -> tuple[list[str], list[tuple[int, int]]]:
    """Replace adjacent repeats of up to ``LONGEST_GROUP`` tokens by one group, ``(...)+``.

    Also tells for each token its place: the item it went to, and its position in that group.
    """
    folded: list[str] = []
    places: list[tuple[int, int]] = []
    k = 0
    while k < len(stream):
        for size in range(1, min(LONGEST_GROUP, (len(stream) - k) // 2) + 1):
            unit = stream[k : k + size]
            end = k + size
            while stream[end : end + size] == unit:
                end += size
            if end > k + size:
                places += [(len(folded), j % size) for j in range(end - k)]
                folded.append(f"({' '.join(unit)})+")
                k = end
                break
        else:
            places.append((len(folded), 0))
            folded.append(stream[k])
            k += 1
    return folded, places


def _core(item: str) -> str:
    return item.rstrip("+?*").removeprefix("(").removesuffix(")") if item[-1] in "+?*" else item


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """Generalize a wrapper so that it also matches another stream; groups end in ``+``, ``?`` or ``*``."""

    def marked(item: str, optional: bool, repeated: bool) -> str:
        optional, repeated = optional or item[-1] in "?*", repeated or item[-1] in "+*"
        return f"({_core(item)}){'*' if optional and repeated else '?' if optional else '+'}" if optional or repeated else item

    merged: list[str] = []
    matcher = SequenceMatcher(None, [_core(x) for x in wrapper], [_core(x) for x in stream], autojunk=False)
    for same, a, b, c, d in matcher.get_opcodes():
        if same == "equal":
            merged += [marked(x, y[-1] in "?*", y[-1] in "+*") for x, y in zip(wrapper[a:b], stream[c:d])]
        else:
            merged += [marked(x, True, False) for x in [*wrapper[a:b], *stream[c:d]]]
    return merged


def match(wrapper: list[str], layout: list[str]) -> list[int]:
    """For each item of a layout, its place in the wrapper.

    An item that the alignment leaves out gets a negative number, the same for equal items.
    """
    ours, theirs = [_core(x) for x in wrapper], [_core(x) for x in layout]
    found = [-1 - zlib.crc32(x.encode()) for x in theirs]
    for a, b, size in SequenceMatcher(None, ours, theirs, autojunk=False).get_matching_blocks():
        found[b : b + size] = range(a, a + size)
    return found


def _mark(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def read_layout(page: str) -> tuple[str, list[tuple[int, str, str]]]:
    """The page's folded stream, an item a line, and its texts that are not beside the article.

    Each text comes with its slot, ``SLOTS`` times the item plus the position in it, and its path.
    """
    blocks, stream = read_blocks(page)
    # Fold twice, so that repeats of groups meet as well.
    once, inner = fold(stream)
    layout, outer = fold(once)
    slots = [outer[k][0] * SLOTS + outer[k][1] * LONGEST_GROUP + j for (k, j), x in zip(inner, stream) if x == "#text"]
    texts = [(slot, ">".join(around), text) for slot, (around, text) in zip(slots, blocks) if not any(x[0] == "-" for x in around)]
    return "\n".join(layout), texts


def find_article(chars: dict[str, int]) -> str:
    """The path of the smallest element that holds the whole article, from the text at each path.

    An element named as article goes first. Otherwise it is the element with most text, widened
    to the elements around it that hold paragraphs or headings themselves, and to the title.
    """
    filled = {tuple(path.split(">")) if path else (): n for path, n in chars.items() if n > 0}
    named: Counter[tuple[str, ...]] = Counter()
    for path, n in filled.items():
        if inner := [k for k, x in enumerate(path) if x in CONTAINERS]:
            named[path[: inner[0] + 1]] += n
    if named:
        return ">".join(max(named, key=lambda p: (named[p], p)))
    holders = {path[:k] for path in filled for k in range(len(path))}
    held: Counter[tuple[str, ...]] = Counter()
    for path, n in filled.items():
        held[path if path in holders else path[:-1]] += n
    best = max(held, key=lambda p: (held[p], p), default=())
    for path in filled:
        around = path if path in holders else path[:-1]
        if path and path[-1] == "h1":
            best = tuple(x for x, _ in takewhile(lambda pair: pair[0] == pair[1], zip(best, around)))
        elif (path in holders or path[-1:] and path[-1] in PROSE) and best[: len(around)] == around:
            best = around
    return ">".join(best)


def learn_wrappers(layouts: DataFrame) -> DataFrame:
    """``host, wrapper`` from the distinct ``host, key, layout``.

    A host's layouts are aligned in up to ``PARTS`` groups first, and then the results.
    """

    def wrap(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        merged = reduce(align, [x.split("\n") if x else [] for x in sorted(rows["layout"].unique())])
        return pd.DataFrame({"host": [key[0]], "layout": ["\n".join(merged)]})

    parts = layouts.groupBy("host", F.pmod("key", F.lit(PARTS))).applyInPandas(wrap, "host string, layout string")
    return parts.groupBy("host").applyInPandas(wrap, "host string, layout string").withColumnRenamed("layout", "wrapper")


def _stored(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """A stored copy, and the same for the small side of a join: broadcast if it has few rows."""
    path = fresh_path(df.sparkSession, "pages", name)
    df.write.parquet(path)
    copy = df.sparkSession.read.schema(df.schema).parquet(path)
    return copy, F.broadcast(copy) if copy.count() <= MAX_BROADCAST_ROWS else copy


def learn_articles(pages: DataFrame) -> DataFrame:
    """``host, key, article, template`` from ``host, html``, for each layout of a host.

    ``article`` is the path of the article's element, ``template`` the slots and marks of texts
    that the host's pages share: at least half of the pages with the wrapper's slot have them
    there, and these are not all copies of one page.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, list[int]] = {}
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                layout, texts = read_layout(page)
                key, whole = _mark(layout), _mark("\n".join(x[2] for x in texts))
                # The layout itself stands in slot -1.
                for slot, path, mark, size in {(-1, layout, 0, 0), *((s, p, _mark(t), len(t)) for s, p, t in texts)}:
                    seen = found.setdefault((host, key, slot, path, mark), [0, 0, whole, whole])
                    seen[:] = seen[0] + 1, seen[1] + size, min(seen[2], whole), max(seen[3], whole)
            rows = [(*k, *v) for k, v in found.items()]
            columns = zip(*rows) if rows else [[]] * len(FACTS)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, FACTS.values())], names=list(FACTS))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers, layouts = (batch.column(k).to_pylist() for k in (3, 4))
            places = [match(w.split("\n"), x.split("\n")) if x else [] for w, x in zip(wrappers, layouts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(places, pa.list_(pa.int64()))], names=["host", "key", "pages", "places"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles = [find_article({x["path"]: x["chars"] for x in parts}) for parts in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(articles, pa.string())], names=["host", "key", "template", "article"])

    schema = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in FACTS.items())
    facts, _ = _stored(
        pages.mapInArrow(count, schema)
        .groupBy("host", "key", "slot", "path", "mark")
        .agg(F.sum("n").alias("n"), F.sum("chars").alias("chars"), F.min("low").alias("low"), F.max("high").alias("high")),
        "texts",
    )
    layouts = facts.where("slot = -1").select("host", "key", F.col("n").alias("pages"), F.col("path").alias("layout"))
    placed, places = _stored(
        layouts.join(learn_wrappers(layouts), "host")
        .select("host", "key", "pages", "wrapper", "layout")
        .mapInArrow(place, "host string, key long, pages long, places array<long>"),
        "places",
    )
    item = F.expr(f"places[cast(slot div {SLOTS} as int)]")
    texts = facts.where("slot >= 0").join(places.drop("pages"), ["host", "key"]).withColumn("item", item).drop("places")
    texts = texts.withColumn("inside", F.col("slot") % SLOTS)
    filled = placed.select("host", "pages", F.explode("places").alias("item")).groupBy("host", "item").agg(F.sum("pages").alias("pages"))
    _, template = _stored(
        texts.groupBy("host", "item", "inside", "mark")
        .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where("low < high")
        .join(filled, ["host", "item"])
        .where("2 * n >= pages")
        .select("host", "item", "inside", "mark", F.lit(True).alias("shared")),
        "template",
    )
    return (
        texts.join(template, ["host", "item", "inside", "mark"], "left")
        .groupBy("host", "key", "path")
        .agg(
            F.sum(F.when(F.col("shared"), 0).otherwise(F.col("chars"))).alias("chars"),
            F.collect_set(F.when(F.col("shared"), F.struct("slot", "mark"))).alias("template"),
        )
        .groupBy("host", "key")
        .agg(F.flatten(F.collect_list("template")).alias("template"), F.collect_list(F.struct("path", "chars")).alias("parts"))
        .select("host", "key", "template", "parts")
        .mapInArrow(choose, "host string, key long, template array<struct<slot:long,mark:long>>, article string")
    )


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: the id, the url and ``text``, the article's blocks parted by blank lines.

    Null and empty pages have empty text; pages without a host share one wrapper; a page with
    hardly any text of its own is a copy of others and keeps what it shares with them; repeated
    rows are read alike; other columns are ignored. Headings and paragraphs that pages share stay in
    an element named as article, and elsewhere between texts of the page's own.
    """
    read = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        host_and_path(F.col(url_col))[0].alias("host"),
        F.coalesce(html_col, F.lit("")).alias("html"),
    )
    _, articles = _stored(learn_articles(read.select("host", "html")), "articles")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("slot", pa.int64()), ("mark", pa.int64()), ("path", pa.string()), ("text", pa.string())]))
        for batch in batches:
            keys, blocks = [], []
            for page in batch.column(3).to_pylist():
                layout, texts = read_layout(page)
                keys.append(_mark(layout))
                blocks.append([{"slot": s, "mark": _mark(t), "path": p, "text": t} for s, p, t in texts])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(keys, pa.int64()), pa.array(blocks, kind)], names=["id", "url", "host", "key", "blocks"]
            )

    kind = pages.schema[id_col].dataType.simpleString()
    blocks = "array<struct<slot:long,mark:long,path:string,text:string>>"
    inside = "filter(blocks, x -> article = '' or x.path = article or startswith(x.path, article || '>'))"
    shared = "transform(inside, x -> coalesce(array_contains(template, struct(x.slot, x.mark)), false))"
    own = "filter(inside, (x, k) -> not shared[k])"
    prose = f"substring_index(x.path, '>', -1) in {tuple(sorted(PROSE))}"
    named = f"substring_index(article, '>', -1) in {tuple(sorted(CONTAINERS))}"
    between = "k >= array_position(shared, false) and k < size(shared) - array_position(reverse(shared), false)"
    article = f"filter(inside, (x, k) -> not shared[k] or {prose} and ({named} or {between}))"
    size = "aggregate({0}, 0L, (n, x) -> n + char_length(x.text))"
    return (
        read.mapInArrow(split, f"id {kind}, url string, host string, key long, blocks {blocks}")
        .join(articles, ["host", "key"], "left")
        .withColumn("inside", F.expr(inside))
        .withColumn("shared", F.expr(shared))
        .withColumn("own", F.expr(own))
        .withColumn("kept", F.expr(f"if({size.format('own')} * {COPIED} < {size.format('inside')}, inside, {article})"))
        .select(
            F.col("id").alias(id_col),
            F.col("url").alias(url_col),
            F.expr("coalesce(array_join(transform(kept, x -> x.text), '\n\n'), '')").alias("text"),
        )
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page of the ``pages`` table, with its length."""
    return extract_text(read_table(spark, base, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))

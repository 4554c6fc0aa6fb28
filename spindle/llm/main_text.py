"""Extracting the main text of web pages, with boilerplate found by a suffix array per host.

A page is cut into blocks of text at its block-level tags. What the markup itself names as
something else (menus, footers, sidebars, forms, adverts, notices, comments, scripts) is left
out, and an ``<article>`` or ``<main>`` is taken as it stands: two pages with the same article
both keep it. An article inside a wrapper that is named so, or inside a form, counts where the
page has no other; a page that stands in a form as a whole is read as if the form weren't there.

Many pages mark neither. For them the token streams of a host's pages are concatenated and
sorted as a suffix array. Blocks covered by substrings that recur on many distinct pages are
template text and are removed. Few pages can also share a passage or a whole article, so what
recurs on few goes only from the edges of a page, outside its unique blocks, and only where
it has no paragraph. The streams also hold the text around the marked articles of the host's
other pages, which shows the template.

A host with much text is dealt to several tasks. Their counts of pages per substring are added
up first, so that a block is judged by all pages of its host, however many there are.

Defined results: a null or empty page has an empty text; a null URL counts as an empty host;
a page of repeated text only keeps all of it; unclosed and stray tags are read as browsers
do, roughly; repeated rows give repeated results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.session import new_work_dir

#: Characters of HTML of one host that a task takes together.
GROUP_CHARS = 16_000_000
#: Tokens of the shortest substring that counts as repeated, with the breaks between blocks; a power of two.
RUN = 8
#: Distinct pages of a host on which template text occurs, at the least.
LEAST_PAGES = 2
#: Text on so many distinct pages, or on most pages of a smaller host, is template text wherever it stands.
MANY_PAGES = 10
#: Words of a block that is a paragraph rather than a menu entry or a notice.
PARAGRAPH = 25
#: The token between blocks, which no word equals.
BREAK = "\n\n"
#: A block goes when repeated substrings cover this share of its tokens.
COVERED = 0.8

#: Elements whose content is no text, and elements that hold no main text.
RAW = frozenset("script style template textarea title noscript iframe svg".split())
ASIDE = frozenset("nav footer aside menu dialog button select".split())
#: Elements without content or without a break in the text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var".split()
)
#: Names in class, id or role of something other than main text: whole names, so that ``has-sidebar`` is none.
COMMENTS = r"comments?|commentlist|disqus|repl(?:y|ies)|respond"
ASIDE_WORDS = (
    rf"(?:{COMMENTS}|ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|disclaimer|newsletter|subscri\w+|sign-?up|"
    r"side-?bar|complementary|menu|nav|navbar|navigation|breadcrumbs?|share|social|"
    r"related|recommended|pop-?up|modal|footer|contentinfo|login|search|toolbar|pagination|widget)"
)
ASIDE_NAMES = re.compile(
    rf"(?<![^\s\"'=]){ASIDE_WORDS}(?:[-_]+(?:{ASIDE_WORDS}|area|bar|box|buttons?|form|icons?|items?|links?|list|posts?|section|text))*(?![^\s\"'])", re.I
)
COMMENT_NAMES = re.compile(rf"(?<![^\s\"'=])(?:{COMMENTS})(?![a-z])", re.I)
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")

#: How surely a block is main text: nothing says so, inside <main>, inside <article>.
PLAIN, MAIN, ARTICLE = 0, 1, 2
#: What a block stands in: nothing else, an article inside a wrapper, a form, a wrapper named as something else, something else for sure.
CLEAR, WRAPPED, FORM, NAMED, OTHER = range(5)


def read_attributes(source: str) -> dict[str, str]:
    """The attributes of a tag by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), value.strip("\"'"))
    return found


def is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or bool(NO_DISPLAY.search(attributes.get("style", "")))


def is_main(attributes: dict[str, str]) -> bool:
    return attributes.get("role", "").lower() == "main" or attributes.get("itemprop", "").lower() == "articlebody"


def page_blocks(html: str | None) -> list[tuple[str, int, int]]:
    """Blocks of text in page order: the text, how surely it is main text, and what it stands in."""
    html = html or ""
    blocks: list[tuple[str, int, int]] = []
    parts: list[str] = []
    level, other = PLAIN, CLEAR
    opened: list[tuple[str, int, int]] = []  # open elements, with the state outside them

    def end_block() -> None:
        text = "".join(parts)
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            blocks.append((text, level, other))
        parts.clear()

    at, size = 0, len(html)
    while at < size:
        tag_at = html.find("<", at)
        if tag_at < 0:
            parts.append(html[at:])
            break
        parts.append(html[at:tag_at])
        tag = TAG.match(html, tag_at)
        if not tag:
            if html.startswith("<!--", tag_at):
                end = html.find("-->", tag_at + 4)
                at = end + 3 if end >= 0 else size
            elif html[tag_at + 1 : tag_at + 2] in ("!", "?", "/"):
                end = html.find(">", tag_at)
                at = end + 1 if end >= 0 else size
            else:
                parts.append("<")
                at = tag_at + 1
            continue
        at, name = tag.end(), tag[2].lower()
        if tag[1]:
            if name not in INLINE:
                end_block()
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] == name:
                    _, level, other = opened[i]
                    del opened[i:]
                    break
            continue
        if name in VOID:
            parts.append(" ")
            continue
        if name in RAW:
            if name == "svg" and tag[3].endswith("/"):
                continue
            end = re.compile(f"</{re.escape(name)}", re.I).search(html, at)
            at = end.start() if end else size
            continue
        attributes = read_attributes(tag[3]) if tag[3] else {}
        named = " ".join(attributes[key] for key in ("class", "id", "role") if key in attributes)
        aside = FORM if name == "form" else CLEAR
        if named and ASIDE_NAMES.search(named):
            aside = OTHER if COMMENT_NAMES.search(named) else NAMED
        if name in ASIDE or (name == "header" and level == PLAIN) or is_hidden(attributes):
            aside = OTHER
        if name in INLINE:
            if aside:
                end_block()
                opened.append((name, level, other))
                other = max(other, aside)
            continue
        end_block()
        if name == "body":
            continue
        opened.append((name, level, other))
        marks = ARTICLE if name == "article" else MAIN if name == "main" or is_main(attributes) else PLAIN
        if marks > level and other in (FORM, NAMED):
            other = WRAPPED
        other = max(other, aside)
        level = max(level, marks)
    end_block()
    return blocks


def split_page(html: str | None) -> tuple[str | None, str]:
    """The marked main text, or None where the page marks none, and the other text, both with two line feeds between blocks."""
    blocks = page_blocks(html)

    def marked(place: int) -> tuple[int, str]:
        best = max((level for _, level, other in blocks if other == place), default=PLAIN)
        return best, "\n\n".join(text for text, level, other in blocks if level == best and other == place)

    best, text = marked(CLEAR)
    inner, inner_text = marked(WRAPPED)
    # Beside an article, those in wrappers are teasers; beside <main> alone, the longer text is the main one.
    if inner > best and (best == PLAIN or len(inner_text) > len(text)):
        best, text = inner, inner_text
    if best == PLAIN:
        return None, text or marked(FORM)[1]
    return text, "\n\n".join(text for text, level, other in blocks if level == PLAIN or other > WRAPPED)


def suffix_classes(tokens: np.ndarray, run: int) -> np.ndarray:
    """Equal numbers for positions whose next ``run`` tokens are equal, ordered as the suffixes are.

    Ranks of suffixes by their first token are doubled to two, four and more tokens.
    """
    ranks = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    width = 1
    while width < run:
        after = np.zeros(len(ranks), dtype=np.int64)
        after[:-width] = ranks[width:] + 1
        ranks = np.unique(ranks * (len(ranks) + 1) + after, return_inverse=True)[1].astype(np.int64)
        width *= 2
    return ranks


def run_starts(tokens: np.ndarray, run: int = RUN) -> np.ndarray:
    """Where ``run`` tokens of one page begin; negative tokens separate pages."""
    inside = np.ones(len(tokens), dtype=bool)
    for i in range(run):
        inside[: max(0, len(tokens) - i)] &= tokens[i:] >= 0
        inside[max(0, len(tokens) - i) :] = False
    return inside


def pages_per_class(classes: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct classes and on how many distinct pages each occurs."""
    order = np.lexsort((pages, classes))
    classes, pages = classes[order], pages[order]
    new = np.ones(len(classes), dtype=bool)
    new[1:] = (classes[1:] != classes[:-1]) | (pages[1:] != pages[:-1])
    return np.unique(classes[new], return_counts=True)


def pages_around(tokens: np.ndarray, pages: np.ndarray, elsewhere: np.ndarray, run: int = RUN) -> np.ndarray:
    """For each token, the most distinct pages that share a substring of ``run`` tokens around it.

    ``pages`` numbers each token's page, and ``elsewhere`` counts the pages of all tasks for
    substrings that start at a token and are repeated in other tasks.
    """
    classes, inside = suffix_classes(tokens, run), run_starts(tokens, run)
    found, counts = pages_per_class(classes[inside], pages[inside])
    starts = np.zeros(len(tokens), dtype=np.int64)
    starts[inside] = np.maximum(counts[np.searchsorted(found, classes[inside])], elsewhere[inside])
    around = starts.copy()
    for i in range(1, min(run, len(tokens))):
        around[i:] = np.maximum(around[i:], starts[:-i])
    return around


@dataclass(frozen=True)
class Streams:
    """The tokens of several pages, each token's page, the span of each page's blocks and the words by number."""

    tokens: np.ndarray
    pages: np.ndarray
    spans: list[list[tuple[int, int]]]
    words: list[str]

    @classmethod
    def read(cls, texts: list[str]) -> Streams:
        words: dict[str, int] = {BREAK: 0}
        tokens: list[int] = []
        pages: list[int] = []
        spans: list[list[tuple[int, int]]] = []
        for page, text in enumerate(texts):
            spans.append([])
            tokens.append(0)
            for block in text.split(BREAK):
                ids = [words.setdefault(w, len(words)) for w in block.split()]
                spans[-1].append((len(tokens), len(tokens) + len(ids)))
                tokens += [*ids, 0]
            tokens.append(-1 - page)
            pages += [page] * (len(tokens) - len(pages))
        return cls(np.array(tokens, dtype=np.int64), np.array(pages, dtype=np.int64), spans, list(words))

    def run_hashes(self) -> np.ndarray:
        """A 64-bit hash of the ``RUN`` tokens from each position on, the same in every task."""
        words = np.array([int.from_bytes(blake2b(w.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little") for w in self.words], dtype=np.uint64)
        own = words[np.maximum(self.tokens, 0)]
        hashes = np.zeros(len(own), dtype=np.uint64)
        for i in range(min(RUN, len(own))):
            hashes[: len(own) - i] = hashes[: len(own) - i] * np.uint64(0x9E3779B97F4A7C15) + own[i:]
        return hashes.view(np.int64)


def own_blocks(sizes: list[int], shared: list[bool], template: list[bool]) -> list[bool]:
    """Which blocks of a page are its own text, by their words and by whether few or many pages have them."""
    unique = [i for i, (s, t) in enumerate(zip(shared, template)) if not (s or t)]
    first, last = (unique[0], unique[-1]) if unique else (0, len(sizes))
    kept = [not t and first <= i <= last for i, t in enumerate(template)]
    for edge in (range(first), range(last + 1, len(sizes))):
        passage: list[int] = []
        for i in edge:
            if not template[i]:
                passage.append(i)
            if template[i] or i == edge[-1]:
                if any(sizes[j] >= PARAGRAPH for j in passage):
                    for j in passage:
                        kept[j] = True
                passage = []
    return kept


def without_template(texts: list[str], wanted: list[bool], runs: np.ndarray, run_pages: np.ndarray) -> list[str | None]:
    """The wanted pages' own blocks, without the template of their host; a page of template text only keeps all.

    ``runs`` holds the hashes, in order, of substrings that are repeated over several tasks'
    pages, and ``run_pages`` on how many pages each occurs.
    """
    if not any(wanted):
        return [None] * len(texts)
    streams = Streams.read(texts)
    elsewhere = np.zeros(len(streams.tokens), dtype=np.int64)
    if len(runs):
        hashes = streams.run_hashes()
        at = np.minimum(np.searchsorted(runs, hashes), len(runs) - 1)
        elsewhere = np.where(runs[at] == hashes, run_pages[at], 0)
    around = pages_around(streams.tokens, streams.pages, elsewhere)
    many = min(MANY_PAGES, max(LEAST_PAGES + 1, len(texts) // 2 + 1))
    shared, template = (np.concatenate(([0], np.cumsum(around >= least))) for least in (LEAST_PAGES, many))
    out: list[str | None] = []
    for text, blocks, needed in zip(texts, streams.spans, wanted):
        if not needed:
            out.append(None)
            continue
        sizes = [b - a for a, b in blocks]
        by_few, by_many = ([c[b] - c[a] >= COVERED * (b - a) for a, b in blocks] for c in (shared, template))
        kept = own_blocks(sizes, by_few, by_many)
        out.append(BREAK.join(t for t, k in zip(text.split(BREAK), kept) if k) or text)
    return out


def main_text(
    spark: SparkSession, pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: its id, URL and main ``text``, blocks joined by two line feeds.

    The sizes of large hosts are measured first and written to the checkpoint folder, and
    so are the counts of their substrings.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[^:]*://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    tasks = F.ceil(F.sum(F.length("html")) / GROUP_CHARS).cast("int")
    out = new_work_dir(spark, "large-hosts")
    rows.groupBy("host").agg(tasks.alias("tasks")).where("tasks > 1").write.parquet(out)
    large = spark.read.schema("host string, tasks int").parquet(out)
    part = F.pmod(F.xxhash64(F.col("id").cast("string")), F.coalesce("tasks", F.lit(1)))
    dealt = rows.join(large, "host", "left").select("id", "url", "html", "host", part.alias("part"), "tasks")
    id_type = pages.schema[id_col].dataType.simpleString()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame[["text", "around"]] = pd.DataFrame([split_page(h) for h in frame.pop("html")], columns=["text", "around"], index=frame.index)
            yield frame

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        streams = Streams.read(frame["around"].tolist())
        inside = run_starts(streams.tokens)
        runs, counts = pages_per_class(streams.run_hashes()[inside], streams.pages[inside])
        return pd.DataFrame({"run": runs, "pages": counts}).assign(host=frame["host"].iloc[0], part=frame["part"].iloc[0])

    def clean(frame: pd.DataFrame, common: pd.DataFrame) -> pd.DataFrame:
        unmarked = frame["text"].isna()
        common = common.sort_values("run")
        runs, run_pages = (common[c].to_numpy(dtype=np.int64) for c in ("run", "pages"))
        found = without_template(frame["around"].tolist(), unmarked.tolist(), runs, run_pages)
        return pd.DataFrame({"id": frame["id"], "url": frame["url"], "text": frame["text"].where(~unmarked, pd.Series(found, index=frame.index))})

    def split(rows: DataFrame) -> DataFrame:
        return rows.drop("tasks").mapInPandas(read, f"id {id_type}, url string, host string, part long, text string, around string")

    counts_schema = "host string, part long, run long, pages long"
    out = new_work_dir(spark, "host-substrings")
    split(dealt.where("tasks > 1")).groupBy("host", "part").applyInPandas(count, counts_schema).write.parquet(out)
    counts = spark.read.schema(counts_schema).parquet(out)
    shared = counts.groupBy("host", "run").agg(F.sum("pages").alias("all"), F.count("*").alias("parts"))
    shared = shared.where((F.col("all") >= LEAST_PAGES) & (F.col("parts") > 1))
    common = counts.drop("pages").join(shared, ["host", "run"]).select("host", "part", "run", F.col("all").alias("pages"))
    texts = split(dealt).groupBy("host", "part").cogroup(common.groupBy("host", "part")).applyInPandas(clean, f"id {id_type}, url string, text string")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")

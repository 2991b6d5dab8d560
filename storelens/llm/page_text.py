"""Main text of web pages, by the template that the pages of a host share.

Tokens of a page are its container elements and its text blocks.  Tokens that occur equally often on
each page of a host form an equivalence class.  Classes with container elements, found on most pages,
nest into the host's template; text of such a class is part of the template too (a slogan, a
button), not of any article.  Pages with the same text count once, or an article with many copies would
pass for a template, and text inside a marked article always stays.  What remains are the slots.  The main text is what the slots of the
article hold, or, on hosts that mark no article, those of the innermost template element with
most of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text_arrays import slices
from storelens.llm.url_filter import url_host

# A template needs so many pages, and its classes this share of them.
MIN_PAGES, MIN_SHARE = 10, 0.5
# The main element of a host without article elements holds this share of its text.
MAIN_SHARE = 0.6

# A quoted ">" doesn't end a tag.  One with more parts than 200, quoted or not, has unbalanced quotes and ends at the next ">".
_INSIDE = r"(?:[^>\"']++|\"[^\"]*\"|'[^']*'){0,200}+"
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg\b{_INSIDE}(?<=/)>"  # closes itself
    rf"|<(script|style|noscript|template|svg|iframe|object|textarea|select|button)\b{_INSIDE}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_INSIDE})>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr br td th input".split())
CONTAINERS = frozenset("html head body main article section div nav header footer aside form ul ol dl table figure blockquote details dialog fieldset menu center".split())
BOILERPLATE = frozenset("head nav footer aside dialog menu".split())
# Elements that hold the main text whatever their class says.
PAGE_ELEMENTS = frozenset("html body main article".split())
# Words in a class, id or role that mark what stands beside an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices popup modal overlay"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar side aside widget footer copyright"
    " comment comments disqus reply replies respond share sharing social related recommended newsletter subscribe signup login search form".split()
)
# Notices and comments can be longer than the article, so they are kept only if next to nothing stands outside.
LONG_NAMES = frozenset("cookie cookies consent gdpr notice notices popup modal overlay comment comments disqus reply replies respond".split())
KEPT_SHARE, KEPT_LONG_SHARE = 0.6, 0.95
# Elements of just this class or id hold reader comments, which are never main text.
COMMENTS = frozenset(["comment", "comments", "replies"])
MAIN_NAMES = frozenset(["main", "articlebody"])


@lru_cache(maxsize=50_000)
def _element(tag: str, attributes: str) -> tuple[str, bool, float, bool]:
    """Name of an element with its class and id, whether it is boilerplate, and whether it marks the main text.

    The third value is not 0 for forms and elements with a name of boilerplate: they are kept if they
    hold this share of the page's text; above 1, never.
    """
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    names = set(re.split(r"[^a-z]+", " ".join(found.get(x, "") for x in ("class", "id", "role"))))
    boilerplate = tag in BOILERPLATE or "hidden" in found
    share = 0.0
    if tag not in PAGE_ELEMENTS and (tag == "form" or names & BOILERPLATE_NAMES):
        share = KEPT_LONG_SHARE if names & LONG_NAMES else KEPT_SHARE
        if COMMENTS & {*found.get("class", "").split(), found.get("id")}:
            share = 2.0
    main = tag in ("article", "main") or found.get("role") == "main" or found.get("itemprop") in MAIN_NAMES
    return ".".join([tag, *found.get("class", "").split(), *found.get("id", "").split()]), boilerplate, share, main and not boilerplate


def read_page(html: str) -> tuple[Counter, list[tuple[str, str, bool]]]:
    """Container paths of a page with their counts, and its text blocks as (path, text, in main).

    Blocks of menus, adverts, forms, comments and the like are left out, unless they hold most of the
    page's text.  Character references are decoded and white space inside a block is one space.  A tag that the
    page ends in counts as closed there.
    """
    # tag, path, boilerplate, main, doubtful elements around
    stack: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
    paths: Counter = Counter()
    blocks: list[tuple[str, str, bool, tuple[int, ...]]] = []
    shares: list[float] = []  # of the doubtful elements
    pieces: list[str] = []
    at = 0

    def close_block() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            if text and not stack[-1][2]:
                blocks.append((stack[-1][1], text, *stack[-1][3:]))

    for tag in _TAG.finditer(f"{html}>"):
        if tag.start() > at and not stack[-1][2]:
            pieces.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or tag[6] or "").lower()
        if not name or name in INLINE:
            if name in ("br", "td", "th", "img", "input"):
                pieces.append(" ")
            continue
        close_block()
        if name not in CONTAINERS:
            continue
        if tag[2] or tag[5]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
            continue
        if name == "body":
            stack = [entry for entry in stack if entry[0] != "head"]
        label, boilerplate, share, main = _element(name, tag[4] or tag[7] or "")
        _, parent, outside, inside, doubtful = stack[-1]
        if share:
            doubtful = (*doubtful, len(shares))
            shares.append(share)
        # A header is a page's own, unless an article has it.
        entry = (name, f"{parent}/{label}", outside or boilerplate or name == "header" and not inside, inside or main, doubtful)
        paths[entry[1]] += 1
        stack.append(entry)
    if not stack[-1][2]:
        pieces.append(html[at:])
    close_block()

    held = [0] * len(shares)
    for _, text, _, doubtful in blocks:
        for i in doubtful:
            held[i] += len(text)
    whole = sum(len(text) for _, text, _, _ in blocks)
    kept = [n >= share * whole for n, share in zip(held, shares)]
    return paths, [(path, text, main) for path, text, main, doubtful in blocks if all(kept[i] for i in doubtful)]


def _hash(value: str) -> int:
    return int.from_bytes(blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=50_000)
def _path_hash(path: str) -> int:
    return _hash(path)


def page_tokens(pages: DataFrame) -> DataFrame:
    """One row per page and distinct token: host, token, container (else text), path, mark, chars.

    mark is a hash of the page's text and of how often it has the token; chars is the text inside a container.
    Text of marked articles gives no tokens.
    """

    def read(batches):
        for batch in batches:
            for part in slices(batch, "html"):
                rows = []
                for host, html in zip(*(part.column(c).to_pylist() for c in ("host", "html"))):
                    paths, blocks = read_page(html or "")
                    name = _hash("\n".join(text for _, text, _ in blocks))
                    inside: Counter = Counter()
                    for path, text, _ in blocks:
                        while path:
                            inside[path] += len(text)
                            path = path.rpartition("/")[0]
                    rows += [(host, _path_hash(p), True, p, _hash(f"{name} {n}"), inside[p]) for p, n in paths.items()]
                    texts = Counter(_hash(f"{path} {text}") for path, text, main in blocks if not main)
                    rows += [(host, token, False, None, _hash(f"{name} {n}"), 0) for token, n in texts.items()]
                if rows:
                    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["host", "token", "container", "path", "mark", "chars"])

    return pages.select("host", "html").mapInArrow(read, "host string, token long, container boolean, path string, mark long, chars long")


def host_templates(pages: DataFrame) -> DataFrame:
    """Template of each host, as (host, fixed_texts, main_path).

    fixed_texts: hashes of the text blocks that belong to the template; main_path: its innermost
    container with 60% of the text or more.  Hosts with fewer than 10 pages of different text have no template.
    """
    tokens = page_tokens(pages).groupBy("host", "token", "container", "mark").agg(F.max("chars").alias("chars"), F.first("path").alias("path"))
    tokens = tokens.groupBy("host", "token", "container").agg(
        F.bit_xor("mark").alias("occurrence"), F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.first("path").alias("path")
    )
    tokens = tokens.where(F.col("pages") >= MIN_PAGES)
    classes = tokens.groupBy("host", "occurrence", "pages").agg(
        F.max("container").alias("valid"),
        F.collect_list(F.when(~F.col("container"), F.col("token"))).alias("texts"),
        F.collect_list(F.when(F.col("container"), F.struct("path", "chars"))).alias("containers"),
    )
    # Classes nest by their paths below the one that most pages have.
    template = classes.where("valid").groupBy("host").agg(F.max("pages").alias("all_pages"), F.collect_list(F.struct("pages", "texts", "containers")).alias("classes"))
    common = F.filter("classes", lambda c: c.pages >= MIN_SHARE * F.col("all_pages"))
    template = template.select(
        "host",
        F.flatten(F.transform(common, lambda c: c.texts)).alias("fixed_texts"),
        F.flatten(F.transform(common, lambda c: c.containers)).alias("containers"),
    )
    most = F.array_max(F.transform("containers", lambda c: c.chars))
    large = F.filter("containers", lambda c: c.chars >= MAIN_SHARE * most)
    innermost = F.array_max(F.transform(large, lambda c: F.struct(F.size(F.split(c.path, "/")).alias("depth"), c.chars.alias("chars"), c.path.alias("path"))))
    return template.select("host", "fixed_texts", innermost.path.alias("main_path"))


def main_text(html: str, fixed_texts: set[int], main_path: str | None) -> str:
    """Text blocks of the article, or of the host's main element, joined by newlines."""
    paths, blocks = read_page(html)
    if any(main for _, _, main in blocks):
        return "\n".join(text for _, text, main in blocks if main)
    if main_path in paths:
        blocks = [b for b in blocks if b[0] == main_path or b[0].startswith(f"{main_path}/")]
    return "\n".join(text for path, text, _ in blocks if not fixed_texts or _hash(f"{path} {text}") not in fixed_texts)


def extract_main_text(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Main text of every page (key, url, html), as (key, url, text); empty if there is none or html is null."""
    pages = pages.select(key, "url", "html", url_host(F.col("url")).alias("host"))
    kinds = {c: pages.schema[c].dataType.simpleString() for c in (key, "url")}

    def extract(batches):
        for batch in batches:
            for part in slices(batch, "html"):
                rows = zip(*(part.column(c).to_pylist() for c in ("html", "fixed_texts", "main_path")))
                texts = [main_text(html or "", set(fixed or ()), main) for html, fixed, main in rows]
                yield pa.RecordBatch.from_arrays([part.column(key), part.column("url"), pa.array(texts, pa.string())], names=[key, "url", "text"])

    found = pages.join(host_templates(pages), "host", "left").select(key, "url", "html", "fixed_texts", "main_path")
    return found.mapInArrow(extract, f"`{key}` {kinds[key]}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its number of characters."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

"""Extract the main text of web pages with a style tree for each site.

Pages of one host share a layout. Their element trees are merged, node by node: elements
with the same tags and classes along the way from the root are one node. A node whose contents and
inner markup vary from page to page carries information; one that repeats on every page is part of
the layout. The entropy of both over the pages is the node's importance, and passages of
low importance are removed. Markup that names its own role, such as ``nav``, ``article`` or the class
``cookie-notice``, is taken at its word about what is not content; importance then decides about the
passages that are left. Inside an article, where many texts share a node, each passage is judged by its
own text: it goes only if most of the site's articles have it, near-copies of an article counted as one.
"""

from __future__ import annotations

import re
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import stored
from shoplens.sources.tables import load

#: Nodes of less importance than this, from 0 to 1, are layout.
MIN_IMPORTANCE = 0.25
#: A node tells nothing about the layout before it was seen on so many pages.
MIN_PAGES = 4
#: Articles with at least this share of their characters in common are near-copies.
COPIED = 2 / 3

#: Elements whose content is no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "canvas", "audio", "video", "textarea", "title"}
#: Elements that are never part of the main text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "fieldset"}
MAIN = {"article", "main"}
#: Roles of an element that say the same.
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "alert", "menu"}
#: Whole class names that say the same. Names that are also topics or wrap content, such as search, notice or
#: header, are not here: what repeats on the site decides about those.
ASIDE_CLASSES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "ad-slot", "ad-container", "ad-banner",
    "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "masthead", "footer", "site-header", "site-footer",
    "sidebar", "related", "related-posts", "related-articles", "share", "sharing", "share-buttons", "social-share", "social-links",
    "newsletter", "newsletter-signup", "cookie-notice", "cookie-banner", "cookie-consent", "popup", "modal",
    "comments", "comments-area", "comment-list", "commentlist", "comment-respond", "disqus",
}
#: Families of class names for adverts and reader comments, whose text differs from page to page.
ASIDE_FAMILIES = re.compile(r"(?:(?:user|reader|post)[-_]+)?comments?(?:[-_].*)?|ads?[-_].+|adsby.+|advert.*")
#: Class names of articles that only point to other stories, or are comments; they count on pages without any other article.
LESSER_ARTICLES = re.compile(r"(?:.*[-_])?(?:card|teaser|preview|related|comment)s?(?:[-_].*)?")
#: Ids that say the same. Other ids are often made from the title of a section.
ASIDE_IDS = {"comments", "respond", "disqus_thread"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that stand within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "meter", "output", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr", "nobr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end where the next one of the same kind starts.
OPEN_ENDED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
#: What an open-ended element can't end across.
CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "aside", "nav", "body", "blockquote"}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

PASSAGES = "array<struct<node: bigint, content: bigint, markup: bigint, main: boolean, text: string, heading: boolean>>"


def _attributes(tag: str, attributes: str) -> tuple[bool, str]:
    """Whether an element's attributes set it aside, and its class as part of the node's name.

    The class of an article doesn't set it aside by itself.
    """
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(values).lower())
    style = found.get("class")
    aside = found.get("role") in ASIDE_ROLES or "hidden" in found or found.get("aria-hidden") == "true"
    if tag not in ("html", "body", *MAIN, *HEADINGS):
        aside = aside or found.get("id") in ASIDE_IDS or bool(style) and any(
            name in ASIDE_CLASSES or ASIDE_FAMILIES.fullmatch(name) for name in style.split())
    return aside, "" if style is None else "." + style


def passages(html: str | None) -> list[tuple[int, int, int, bool, str, bool]]:
    """The visible passages of a page in order: node, content and markup as checksums, whether in an article, text,
    whether a heading.

    Passages that their markup sets aside are left out. If the page has an article or main element, only
    passages inside it are kept, without articles that by their class are teasers or comments. White space becomes one space, and character references are decoded.
    """
    out: list[tuple[int, int, int, bool, str, bool]] = []
    # An open element: tag, checksum of the way to it, set aside by its tag, by its attributes, within an article, its kind.
    stack = [("", 0, False, False, False, 0)]
    parts: list[str] = []
    markup = 0
    seen_main = False
    # For each passage: in an article of its own (2), in one that is a teaser or comment (1), or in none (0).
    kinds: list[int] = []

    def end_passage() -> None:
        nonlocal markup
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            tag, node, _, _, main, kind = stack[-1]
            if text:
                kinds.append(kind)
                heading = tag in HEADINGS  # a heading and a paragraph with the same text are different contents
                out.append((node, crc32(text.encode("utf-8", "surrogatepass"), heading), markup, main, text, heading))
            parts.clear()
        markup = 0

    def add(text: str) -> None:
        if text and not (stack[-1][2] or stack[-1][3]):
            parts.append(text)

    def close(tags: set[str], within: set[str]) -> None:
        """Close the innermost of ``tags`` with all that is open inside it, unless one of ``within`` is."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    html, at = html or "", 0
    for token in TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        closing, tag, attributes = token.group(2, 3, 4) if token[3] else token.group(5, 6, 7)
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE and not (attributes and "=" in attributes and tag != "a" and _attributes(tag, attributes)[0]):
            if closing and stack[-1][0] == tag:
                stack.pop()
            elif not closing and stack[-1][0] == tag:  # inside an inline element that is set aside
                stack.append((tag, *stack[-1][1:]))
            markup = crc32(tag.encode(), markup)
        elif tag == "br":
            add(" ")
        elif tag in INLINE:
            stack.append((tag, stack[-1][1], stack[-1][2], True, *stack[-1][4:]))
        else:
            end_passage()
            if closing:
                close({tag}, set())
            elif tag not in VOID:
                if tag in OPEN_ENDED:
                    close(OPEN_ENDED[tag], CONTAINERS)
                _, node, by_tag, by_attribute, main, kind = stack[-1]
                aside, style = _attributes(tag, attributes) if attributes else (False, "")
                if tag in MAIN and not aside and not by_tag:
                    # The first article counts even inside an element whose class sounds otherwise.
                    by_attribute = by_attribute and seen_main
                    main = main or not by_attribute
                    seen_main = seen_main or main
                if tag == "article" and kind != 1:
                    kind = 1 if any(LESSER_ARTICLES.fullmatch(name) for name in style[1:].split()) else 2
                aside_tag = tag in ASIDE or tag in HIDDEN or tag == "header" and not main
                stack.append((tag, crc32(f"{tag}{style}".encode("utf-8", "surrogatepass"), node), by_tag or aside_tag,
                              by_attribute or aside, main, kind))
    add(html[at:])
    end_passage()
    others = any(p[3] and kind == 2 for p, kind in zip(out, kinds))
    return [p for p, kind in zip(out, kinds) if p[3] and not (others and kind == 1)] or out


def in_article() -> Column:
    """Whether a page's passages are those of an article; a page has either only such passages or none."""
    return F.exists("passages", lambda p: p["main"])


def layout_nodes(pages: DataFrame, min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``site, layout``: the nodes of each host that are of little importance, by its pages without an article.

    ``pages`` has ``host`` and ``passages``. A feature of a node, such as one text, that occurs on c of
    the node's m pages has the entropy log c / log m: 0 if it is unique, 1 if it is on every page.
    A node's importance is 1 less the mean entropy of its texts and its markup. Copies of a page count
    once, as they tell nothing about the layout.
    """
    nodes = F.array_distinct(F.transform("passages", lambda p: F.struct(p["node"], p["content"], p["markup"])))
    distinct = pages.where(F.col("host").isNotNull() & ~in_article()).select("host", nodes.alias("nodes")).distinct()
    feature = F.explode(F.array_distinct(F.flatten(F.transform("nodes", lambda p: F.array(
        F.struct(p["node"].alias("node"), F.lit("page").alias("kind"), F.lit(0).cast("bigint").alias("value")),
        F.struct(p["node"].alias("node"), F.lit("content").alias("kind"), p["content"].alias("value")),
        F.struct(p["node"].alias("node"), F.lit("markup").alias("kind"), p["markup"].alias("value")))))))
    counts = (distinct.select("host", feature.alias("f"))
              .groupBy("host", "f.node", "f.kind", "f.value").agg(F.count(F.lit(1)).alias("c")))
    seen = F.max(F.when(F.col("kind") == "page", F.col("c")))

    def entropy(kind: str) -> Column:
        mine = F.when(F.col("kind") == kind, F.col("c"))
        return F.sum(mine * F.log(mine)) / F.sum(mine)

    nodes = counts.groupBy("host", "node").agg(seen.alias("m"), ((entropy("content") + entropy("markup")) / 2).alias("h"))
    layout = nodes.where((F.col("m") >= min_pages) & (1 - F.col("h") / F.log("m") < min_importance))
    return layout.groupBy(F.col("host").alias("site")).agg(F.collect_set("node").alias("layout"))


def repeated_passages(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``site, repeated``: checksums of the passages that most of a host's distinct articles have.

    An article counts by one over the number of its near-copies. That is the number of articles that have
    a passage, taken at the point where the passages that fewer articles have make up ``1 - COPIED`` of its
    characters. Headings don't count for it, as copies are often given another title. Hosts with fewer
    than ``min_pages`` distinct articles have no repeated passages.
    """
    contents = F.array_sort(F.array_distinct(F.transform("passages", lambda p: F.struct(
        p["content"].alias("content"), F.when(p["heading"], 0).otherwise(F.length(p["text"])).cast("bigint").alias("length")))))
    articles = pages.where(F.col("host").isNotNull() & in_article()).select("host", contents.alias("contents")).distinct()
    parts = articles.select("host", F.xxhash64("contents").alias("article"), F.explode("contents").alias("part")).select("host", "article", "part.*")
    counts = (parts.groupBy("host", "content").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
              .select(F.col("host").alias("site"), F.col("content").alias("shared"), "c"))
    c = F.coalesce("c", F.lit(1))
    weighed = (parts.join(counts, (F.col("host") == F.col("site")) & (F.col("content") == F.col("shared")), "left")
               .groupBy("host", "article")
               .agg((1 / F.coalesce(F.percentile(c, F.lit(1 - COPIED), F.col("length")), F.min(c))).alias("weight"),
                    F.collect_set(F.when(c > min_pages / 2, F.col("content"))).alias("often")))
    # A null stands for the article itself.
    sums = (weighed.select("host", "weight", F.explode(F.concat("often", F.array(F.lit(None).cast("bigint")))).alias("content"))
            .groupBy("host", "content").agg(F.round(F.sum("weight"), 6).alias("n")))
    totals = sums.where("content is null").where(F.col("n") >= min_pages).select(F.col("host").alias("site"), F.col("n").alias("total"))
    return (sums.where("content is not null").join(totals, F.col("host") == F.col("site")).where(F.col("n") > F.col("total") / 2)
            .groupBy("site").agg(F.collect_set("content").alias("repeated")))


def main_text(pages: DataFrame, **options) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Passages are joined by an empty line. The text is empty for null and empty pages. Pages without a
    host share no layout with others. If all of a page would be layout, the page is a
    copy of others and keeps its text.
    """
    @F.pandas_udf(PASSAGES)
    def read(html: pd.Series) -> pd.Series:
        names = ("node", "content", "markup", "main", "text", "heading")
        return pd.Series([[dict(zip(names, p)) for p in passages(h)] for h in html], dtype=object)

    host = F.lower(F.nullif(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]+)", 1), F.lit("")))
    pages = stored(pages.select("page_id", "url", host.alias("host"), read("html").alias("passages")), "pages")
    # Written first, so that Spark knows their size and can send small ones to the pages.
    layout = stored(layout_nodes(pages, **options), "pages")
    repeated = stored(repeated_passages(pages, options.get("min_pages", MIN_PAGES)).withColumnRenamed("site", "publisher"), "pages")
    none = F.array().cast("array<bigint>")
    kept = F.filter("passages", lambda p: ~F.when(p["main"], F.array_contains(F.coalesce("repeated", none), p["content"]))
                    .otherwise(F.array_contains(F.coalesce("layout", none), p["node"])))
    kept = F.when(F.size(kept) > 0, kept).otherwise(F.col("passages"))
    return (pages.join(layout, F.col("host") == F.col("site"), "left").join(repeated, F.col("host") == F.col("publisher"), "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda p: p["text"]), "\n\n").alias("text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page, with its length in characters."""
    return main_text(load(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))

"""Main text of web pages: what a host repeats from page to page goes out, and the page's markup has the last word.

All text outside articles is compared with the other pages of the host: long runs of words that many
different texts share are boilerplate. The markup then settles what repetition cannot. A marked article stays
whole, since copies, quotations and shared passages repeat too, and menus, adverts and the like go out even
where their wording is new. Where a page marks no article, its text less these runs is the main text; so a notice
that other pages of the host mark as one is found there as well. Copies of a page are one text, so
an article that a host serves under several addresses stays whole, as do phrases and passages that
only a few of its pages have in common.

Shared runs are found as in a suffix array over all pages of the host. Suffixes that begin with the
same words stand next to each other there; such a neighbourhood, with pages that differ, is a repeated
string. The array is never gathered in one place: suffixes are dealt out by a hash of their first
words, so equal beginnings meet in one group and a host of any size spreads over all tasks. Only the
repeated runs of a host come back to its pages.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoseq.operators.joins import small_side
from chronoseq.session import scratch_dir

#: Words that different texts of a host must share in a row to make them boilerplate.
REPEATED_WORDS = 10
#: Different texts that must share them: so many, and such a part of the host's texts.
REPEATED_TEXTS = 3
REPEATED_SHARE = 0.1
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|noscript|iframe|svg|math|object)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""")
#: Elements that stand inside a word or sentence. All others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, roles and words of class names or ids that mark text beside the article.
BESIDE_TAGS = frozenset("nav footer aside button select dialog menu".split())
BESIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts sponsored sponsor promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar footer masthead cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe signup "
    "share sharing social related recommended comment comments respond disqus pagination pager login".split())
#: First words of class names that tell what an element has or lacks, not what it is.
STATE_WORDS = frozenset("has have with no not without".split())
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|itemprop)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
ARTICLE, MAIN, LOOSE = 0, 1, 2
#: An element beside the article; one that is beside it unless it stands inside; and a form, or an element with a
#: listed word within a longer class name, which may as well be a frame around the whole page.
BESIDE, HEADER, FRAME = -1, -2, -3
ROOT = frozenset("html head body".split())
#: Start tags that end elements without an end tag: names of these, and elements that shield those around them.
CELLS, ROWS = ("td", "th"), ("tr", "td", "th")
ENDS = {name: [(("p",), ("table", "td", "th", "caption", "button"))] for name in (
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr main menu nav ol p pre search section summary table ul li dt dd").split()}
ENDS["li"] = [(("li",), ("ul", "ol", "menu", "dir", "table")), *ENDS["li"]]
ENDS["dt"] = ENDS["dd"] = [(("dt", "dd"), ("dl", "table")), *ENDS["dd"]]
ENDS |= {"td": [(CELLS, ("table",))], "th": [(CELLS, ("table",))], "tr": [(ROWS, ("table",))], "a": [(("a",), ("table", "td", "th"))]}
ENDS |= {name: [(("thead", "tbody", "tfoot", *ROWS), ("table",))] for name in ("thead", "tbody", "tfoot")}


def _kind(tag: str, attributes: str) -> int | None:
    """ARTICLE or MAIN for an element that holds the main text, BESIDE, HEADER or FRAME for one beside it, else None.

    Class names and ids never put an article or main element beside the main text, and nothing puts the page's body there.
    """
    if tag in BESIDE_TAGS:
        return BESIDE
    root = tag in ROOT
    marks = [(n.lower(), v.strip("\"'").lower()) for n, v in ATTRIBUTE.findall(attributes)] if attributes else ()
    if not root and any(n == "hidden" or n == "role" and v in BESIDE_ROLES for n, v in marks):
        return BESIDE
    if tag == "article" or any(n == "itemprop" and "articlebody" in v for n, v in marks):
        return ARTICLE
    if tag == "main" or ("role", "main") in marks:
        return MAIN
    if root:
        return None
    names = [x for n, v in marks if n in ("class", "id") for x in v.split()]
    if not BESIDE_WORDS.isdisjoint(names):
        return BESIDE
    if tag == "form" or ("role", "form") in marks:
        return FRAME
    for name in names:
        words = re.split(r"[^a-z0-9]+", name)
        if words[0] not in STATE_WORDS and not BESIDE_WORDS.isdisjoint(words):
            return FRAME
    return HEADER if tag == "header" else None


def _around_main_text(kinds: dict[int, int], ends: dict[int, tuple[int, int]]) -> set[int]:
    """Start tags of the elements that look beside the article but stand around the page's main text.

    The main text is in the articles and main elements with the fewest such elements around them;
    others are comments or previews. Where that is a main element without an article of its own, the
    articles in its frames are part of it, and lose their kind.
    """
    around: list[int] = []
    outer: dict[int, int | None] = {}
    depth: dict[int | None, tuple[int, int]] = {None: (0, 0)}  # elements around, frames among them apart
    parts = []
    for i, kind in kinds.items():
        while around and ends[around[-1]][0] <= i:
            around.pop()
        home = around[-1] if around else None
        if kind >= 0:
            parts.append((depth[home], kind, home, i))
        else:
            sure, frames = depth[home]
            outer[i], depth[i] = home, (sure + (kind != FRAME), frames + (kind == FRAME))
            around.append(i)
    if not parts:
        return set()
    least = min(parts)[0]
    homes = ({home for d, kind, home, _ in parts if d == least and kind == MAIN}
             or {home for d, _, home, _ in parts if d == least})
    if not any(kind == ARTICLE and home in homes for _, kind, home, _ in parts):
        framed = [(d, home, i) for d, kind, home, i in parts if kind == ARTICLE and d[0] == least[0]]
        nearest = min((d for d, _, _ in framed), default=None)
        for d, home, i in framed:
            if d == nearest:
                homes.add(home)
                del kinds[i]
    kept: set[int] = set()
    for home in homes:
        while home is not None and home not in kept:
            kept.add(home)
            home = outer[home]
    return kept


def _ends(tags: list[tuple], kinds: dict[int, int], length: int) -> dict[int, tuple[int, int]]:
    """For the start tag of each element beside the article, the next tag after the element and where its text begins.

    An element ends at its end tag, at the end tag of an element opened around it, or, if it is a
    paragraph, item or cell, at a start tag that cannot stand in it.
    """
    ends: dict[int, tuple[int, int]] = {}
    opened: list[tuple[int, str]] = []  # start tags and names; no name once an inline element has ended
    last: dict[str, list[int]] = defaultdict(list)  # per name its places in ``opened``

    def end(first: int, tag: int, start: int) -> None:
        while len(opened) > first:
            begin, name = opened.pop()
            if name:
                last[name].pop()
                if kinds.get(begin, 0) < 0:
                    ends[begin] = tag, start

    for i, (name, closing, _, start, after) in enumerate(tags):
        if name in ROOT:
            continue
        if closing:
            if last[name]:
                place = last[name][-1]
                begin = opened[place][0]
                if name in INLINE:
                    last[name].pop()
                    opened[place] = begin, ""
                    while opened and not opened[-1][1]:
                        opened.pop()
                else:
                    end(place, i, start)
                if kinds.get(begin, 0) < 0:
                    ends[begin] = i + 1, after
            continue
        for names, shields in ENDS.get(name, ()):
            shield = max((last[n][-1] for n in shields if last[n]), default=-1)
            places = [last[n][-1] for n in names if last[n] and last[n][-1] > shield]
            if places:
                end(min(places), i, start)
        if name not in VOID:
            last[name].append(len(opened))
            opened.append((i, name))
    end(0, len(tags), length)
    return ends


def page_text(page: str) -> tuple[str | None, str]:
    """The text of the page's article, or of its main part, or None without either; and its loose text.

    Loose text stands outside these elements and outside all that is marked as beside the article.
    Character references are decoded and runs of white space become one space. Unclosed elements
    end with the element around them or the page, paragraphs and items also where the next one begins.
    If all text of a page without an article stands in forms and other frames, it is loose text.
    """
    return _parts(page)[:2]


def _parts(page: str) -> tuple[str | None, str, str]:
    """The texts of ``page_text``, and all visible text outside the first, whatever marks it."""
    page = HIDDEN.sub(" ", page)
    tags = [((t[2] or t[5] or "").lower(), bool(t[1] or t[4]), t[3] or t[6] or "", t.start(), t.end()) for t in TAG.finditer(page)]
    kinds = {i: kind for i, (name, closing, attributes, _, _) in enumerate(tags)
             if name and not closing and name not in VOID and (kind := _kind(name, attributes)) is not None}
    ends = _ends(tags, kinds, len(page))
    main, loose, outside = _collect(page, tags, kinds, ends, _around_main_text(kinds, ends))
    if main is None and not loose and FRAME in kinds.values():
        return _collect(page, tags, kinds, ends, {i for i, kind in kinds.items() if kind == FRAME})
    return main, loose, outside


def _collect(page: str, tags: list[tuple], kinds: dict[int, int], ends: dict[int, tuple[int, int]],
             kept: set[int]) -> tuple[str | None, str, str]:
    """The texts of ``_parts``; the first two without the elements beside the article except those in ``kept``."""
    found: list[tuple[int, str]] = []
    seen, inside = set(), [LOOSE]
    opened: list[str] = []
    i = at = 0
    while i < len(tags):
        name, closing, _, start, after = tags[i]
        found.append((inside[-1], page[at:start]))
        if name and name not in INLINE:
            found.append((inside[-1], " "))
        kind = kinds.get(i)
        if i in ends and i not in kept and (kind != HEADER or ARTICLE not in inside):
            i, at = ends[i]
            found.append((BESIDE, f" {TAG.sub(_gap, page[after:at])} "))
            continue
        i, at = i + 1, after
        if closing:
            if opened and opened[-1] == name:
                opened.pop()
                inside.pop()
        elif kind in (ARTICLE, MAIN) or name in opened and name not in VOID:
            if kind in (ARTICLE, MAIN):
                seen.add(kind)
            opened.append(name)
            inside.append(min(kind, inside[-1]) if kind in (ARTICLE, MAIN) else inside[-1])
    found.append((inside[-1], page[at:]))
    text = lambda wanted: " ".join(html.unescape("".join(t for place, t in found if wanted(place))).split())
    best = min(seen, default=None)
    return None if best is None else text(lambda p: p == best), text(lambda p: p == LOOSE), text(lambda p: p != best)


def _gap(tag: re.Match) -> str:
    name = (tag[2] or tag[5] or "").lower()
    return " " if name and name not in INLINE else ""


def _runs(tokens: list[str], words: int) -> list[int]:
    """A 64-bit hash of the first ``words`` words of each suffix that has as many."""
    return [int.from_bytes(blake2b(" ".join(tokens[i:i + words]).encode(), digest_size=8).digest(), "little", signed=True)
            for i in range(len(tokens) - words + 1)]


def _suffixes(words: int) -> Callable[[pd.Series], pd.DataFrame]:
    """Per page: whether it marks no article, a hash of its own text and the beginnings of its suffixes outside articles."""
    def suffixes(pages: pd.Series) -> pd.DataFrame:
        rows = []
        for page in pages:
            main, loose, outside = _parts(page or "")
            own = loose if main is None else main
            content = int.from_bytes(blake2b(own.encode(), digest_size=8).digest(), "little", signed=True)
            rows.append((main is None, content, list(set(_runs((loose if main is None else outside).split(), words)))))
        return pd.DataFrame(rows, columns=["open", "content", "beginnings"])
    return suffixes


def _texts(words: int) -> Callable[[pd.Series, pd.Series], pd.DataFrame]:
    """Per page its main text, given the runs that its host repeats, and how many words outside articles stand in them."""
    def texts(pages: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for page, runs in zip(pages, repeated):
            main, loose, outside = _parts(page or "")
            tokens = (loose if main is None else outside).split()
            covered: set[int] = set()
            if runs is not None:
                shared = set(runs.tolist())
                for i, run in enumerate(_runs(tokens, words)):
                    if run in shared:
                        covered.update(range(i, i + words))
            own = " ".join(t for i, t in enumerate(tokens) if i not in covered) if main is None else main
            rows.append((own, len(covered)))
        return pd.DataFrame(rows, columns=["text", "n_repeated"])
    return texts


def repeated_runs(pages: DataFrame) -> DataFrame:
    """Per host the hashes of the runs that are boilerplate there.

    ``pages`` has host, open, content and beginnings. Rows with equal content count as one text. A run must be
    in a part of all texts of the host, or of those without a marked article, so an old layout is judged by itself too.
    A host has few such runs, however many pages: no more than a few of its pages could hold.
    """
    scratch_dir(pages.sparkSession)
    runs = F.concat("beginnings", F.array(F.lit(None).cast("long")))  # a NULL run, which every text has, counts the host's texts
    counts = (pages.select("host", "open", "content", F.explode(runs).alias("run"))
              .groupBy("host", "run", "content").agg(F.max("open").alias("open"))
              .groupBy("host", "run").agg(F.count(F.lit(1)).alias("n"), F.count_if("open").alias("n_open"))
              .where((F.col("n") >= REPEATED_TEXTS) | F.col("run").isNull()).checkpoint(eager=True))
    texts = counts.where("run IS NULL").select("host", F.col("n").alias("texts"), F.col("n_open").alias("open_texts"))
    often = lambda n, of: (F.col(n) >= REPEATED_TEXTS) & (F.col(n) >= REPEATED_SHARE * F.col(of))
    return (counts.where("run IS NOT NULL").join(texts, "host").where(often("n", "texts") | often("n_open", "open_texts"))
            .groupBy("host").agg(F.collect_list("run").alias("repeated")))


def main_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              words: int = REPEATED_WORDS) -> DataFrame:
    """Per page its id, url, main text (empty if it has none), ``n_chars``, its length, and ``n_repeated``: how many
    words outside a marked article stand in runs that the host repeats.

    A NULL page is empty; pages with a NULL url share one host. Every row is kept, equal rows too.
    Other columns are ignored. Pages are read and parsed twice, which takes less room than storing their texts.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), "://([^/?#]*)", 1))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    suffixes = F.pandas_udf(_suffixes(words), "open boolean, content long, beginnings array<long>")
    found = pages.select("host", suffixes("html").alias("s")).select("host", "s.*")
    texts = F.pandas_udf(_texts(words), "text string, n_repeated long")
    return (pages.join(small_side(repeated_runs(found)), "host", "left").select("page_id", "url", texts("html", "repeated").alias("t"))
            .select("page_id", "url", "t.text", F.char_length("t.text").cast("long").alias("n_chars"), "t.n_repeated"))

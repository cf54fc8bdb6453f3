"""Page extraction: search result pages, store pages and brand pages.

Each page is parsed once, on the executors, by the standard library's ``html.parser`` inside
``mapInArrow``, a few pages at a time.  The parse step only reduces a page to arrays of raw
texts; the rules that turn them into fields (slicing off tail blocks, placeholders, joining,
casting) are native Spark expressions.  Parsing runs before any shuffle, so raw HTML never
crosses the network: only the much smaller extracted rows do.

The parse functions are closures with no reference to this package, so Python workers need
only the standard library and PyArrow.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from foodlens.functions import text
from foodlens.schemas import BRAND_MARKER, NO_DATA, SCORE_COLUMNS, SITE_ROOT

#: Pages that a task parses or fetches before it hands them on.
PART = 200


def _structs(*names: str) -> pa.DataType:
    return pa.list_(pa.struct([(name, pa.string()) for name in names]))


_TEXTS = pa.list_(pa.string())
#: Columns of parsed pages, by their Spark and their Arrow types.
SEARCH_PARSED = {
    "page_id": ("bigint", pa.int64()), "url": ("string", pa.string()), "first_line": ("string", pa.string()),
    "blocks": ("array<struct<status:string,name:string,address:string,stats:string,link:string>>",
               _structs("status", "name", "address", "stats", "link")),
}
SHOP_PARSED = {
    "url": ("string", pa.string()), "http_status": ("int", pa.int32()), "rd": ("array<string>", _TEXTS),
    "points": ("array<string>", _TEXTS), "has_price": ("boolean", pa.bool_()), "price_spans": ("array<string>", _TEXTS),
    "entries": ("array<struct<ok:boolean,href:string>>", pa.list_(pa.struct([("ok", pa.bool_()), ("href", pa.string())]))),
}
REVIEWS_PARSED = {
    "url": ("string", pa.string()),
    "reviews": ("array<struct<reviewer:string,date:string,score:string,comment:string>>",
                _structs("reviewer", "date", "score", "comment")),
}


def _parse_pages(pages: DataFrame, parser, columns: dict[str, tuple[str, pa.DataType]]) -> DataFrame:
    """Apply ``parser`` to ``PART`` pages at a time, as lists by column name.

    Only these pages and their texts are Python objects, so a task's memory depends neither on its
    number of pages nor on how many share an Arrow batch.
    """
    size, schema = PART, pa.schema([(name, kind) for name, (_, kind) in columns.items()])

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for start in range(0, batch.num_rows, size):
                yield pa.RecordBatch.from_pydict(parser(batch.slice(start, size).to_pydict()), schema)

    return pages.mapInArrow(run, ", ".join(f"{name} {kind}" for name, (kind, _) in columns.items()))


def _dom_builder():
    """A tolerant tree builder: void elements, unclosed tags and stray end tags are handled."""
    import re
    from html.parser import HTMLParser

    void = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
            "source", "track", "wbr"}

    class Node:
        __slots__ = ("tag", "attrs", "children", "start", "end")

        def __init__(self, tag, attrs, start):
            self.tag, self.attrs, self.children, self.start, self.end = tag, attrs, [], start, None

        def classes(self):
            return (self.attrs.get("class") or "").split()

        def iter(self):
            stack = [self]
            while stack:
                node = stack.pop()
                yield node
                stack.extend(c for c in reversed(node.children) if not isinstance(c, str))

        def descendants(self):
            it = self.iter()
            next(it)
            return it

        def text(self):
            out, stack = [], [self]
            while stack:
                node = stack.pop()
                if isinstance(node, str):
                    out.append(node)
                else:
                    stack.extend(reversed(node.children))
            return "".join(out)

    class Builder(HTMLParser):
        def __init__(self, html):
            super().__init__(convert_charrefs=True)
            self.html = html
            self.line_starts = [0] + [m.end() for m in re.finditer("\n", html)]
            self.root = Node("#root", {}, 0)
            self.stack = [self.root]

        def _pos(self):
            line, col = self.getpos()
            return self.line_starts[line - 1] + col

        def handle_starttag(self, tag, attrs):
            node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self._pos())
            self.stack[-1].children.append(node)
            if tag in void:
                node.end = self._pos() + len(self.get_starttag_text() or "")
            else:
                self.stack.append(node)

        def handle_startendtag(self, tag, attrs):
            node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self._pos())
            node.end = self._pos() + len(self.get_starttag_text() or "")
            self.stack[-1].children.append(node)

        def handle_endtag(self, tag):
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == tag:
                    close = self.html.find(">", self._pos())
                    end = len(self.html) if close < 0 else close + 1
                    for node in self.stack[i:]:
                        node.end = end
                    del self.stack[i:]
                    return

        def handle_data(self, data):
            self.stack[-1].children.append(data)

        def parse_marked_section(self, i, report=1):
            """Read a section of an unknown kind, such as '<![x[', as a comment up to the next '>'."""
            try:
                return super().parse_marked_section(i, report)
            except AssertionError:
                return self.parse_bogus_comment(i)

        def finish(self):
            self.close()
            for node in self.stack[1:]:
                node.end = len(self.html)
            self.stack = [self.root]
            return self.root

    def parse(html):
        b = Builder(html or "")
        b.feed(html or "")
        return b.finish()

    return parse


def _search_parser():
    parse = _dom_builder()

    def run(pages):
        import re
        from urllib.parse import urljoin

        def squash(s):
            return re.sub(r"\s+", " ", s).strip()

        def first(node, pred):
            for d in node.descendants():
                if pred(d):
                    return d
            return None

        lines, blocks = [], []
        for url, html in zip(pages["url"], pages["html"]):
            root = parse(html)
            count = first(root, lambda d: "result-status-count" in d.classes())
            if count is None:
                lines.append(None)
            else:
                child = next((c for c in count.children if not isinstance(c, str)), None)
                lines.append(squash((child or count).text()))
            page = []
            for d in root.descendants():
                if d.tag == "div" and d.attrs.get("class") == "row-view-right":
                    status = first(d, lambda e: "status" in e.classes())
                    h2 = first(d, lambda e: e.tag == "h2")
                    addr = first(d, lambda e: "result-address" in e.classes())
                    stats = first(d, lambda e: "stats" in e.classes())
                    anchor = first(h2, lambda e: e.tag == "a") if h2 else None
                    href = anchor.attrs.get("href") if anchor is not None else None
                    page.append({
                        "status": squash(status.text()) if status else None,
                        "name": squash(h2.text()) if h2 else None,
                        "address": squash(addr.text()) if addr else None,
                        "stats": squash(stats.text()) if stats else None,
                        "link": urljoin(url or "", href) if href is not None else None,
                    })
            blocks.append(page)
        return {"page_id": pages["page_id"], "url": pages["url"], "first_line": lines, "blocks": blocks}

    return run


def _shop_parser():
    parse = _dom_builder()

    def run(pages):
        out = {k: [] for k in ["rd", "points", "has_price", "price_spans", "entries"]}
        for html in pages["html"]:
            root = parse(html)
            rd, points, price, entries = [], [], None, []
            for d in root.descendants():
                cls = d.classes()
                if "rd-des" in cls:
                    span = next((e for e in d.descendants() if e.tag == "span"), None)
                    rd.append(span.text() if span is not None else None)
                if d.tag == "div" and "microsite-top-points" in cls:
                    span = next((e for e in d.descendants() if e.tag == "span"), None)
                    points.append(span.text() if span is not None else None)
                if price is None and d.tag == "span" and d.attrs.get("itemprop") == "priceRange":
                    price = d
                if "ldc-item-h-name" in cls:
                    markup = html[d.start:d.end] if d.end is not None else html[d.start:]
                    ok = 'target="_blank"' in markup and "{{Model.Url}}" not in markup
                    anchor = next((e for e in d.descendants() if e.tag == "a"), None)
                    entries.append({"ok": ok, "href": anchor.attrs.get("href") if anchor is not None else None})
            out["rd"].append(rd)
            out["points"].append(points)
            out["has_price"].append(price is not None)
            out["price_spans"].append(
                [e.text() for e in price.descendants() if e.tag == "span"] if price is not None else []
            )
            out["entries"].append(entries)
        return {"url": pages["url"], "http_status": pages["http_status"], **out}

    return run


def _review_parser():
    parse = _dom_builder()

    def run(pages):
        def first(node, name):
            return next((d for d in node.descendants() if name in d.classes()), None) if node is not None else None

        def text(node):
            return node.text() if node is not None else None

        reviews = []
        for html in pages["html"]:
            found = []
            for item in parse(html).descendants():
                if "review-item" in item.classes():
                    stars, body = first(item, "ru-stars"), first(item, "rd-des")
                    span = next((d for d in body.descendants() if d.tag == "span"), None) if body is not None else None
                    found.append({"reviewer": text(first(item, "ru-name")), "date": text(first(item, "ru-time")),
                                  "score": stars.attrs.get("data-v") if stars is not None else None, "comment": text(span)})
            reviews.append(found)
        return {"url": pages["url"], "reviews": reviews}

    return run


def store_reviews(pages: DataFrame) -> DataFrame:
    """(url, pos, reviewer, review_date, score, comment): every review on every distinct store page.

    ``pos`` counts a page's reviews from 0.  A missing part is NULL, and so is a date that the
    calendar does not have; no review is left out.
    """
    stores = pages.where(~F.col("url").contains(BRAND_MARKER)).select("url", "html")
    parsed = _parse_pages(stores, _review_parser(), REVIEWS_PARSED).dropDuplicates(["url"])
    rows = parsed.select("url", F.posexplode("reviews").alias("pos", "r"))
    day = text.strip_outer_space("r.date")
    iso = F.regexp_replace(day, r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$2-$1")
    return rows.select(
        "url", "pos", text.strip_outer_space("r.reviewer").alias("reviewer"),
        F.when(day.rlike(r"^\d{2}/\d{2}/\d{4}$"), iso.try_cast("date")).alias("review_date"),
        F.col("r.score").try_cast("double").alias("score"), F.col("r.comment").alias("comment"))


def parse_search_pages(pages: DataFrame) -> DataFrame:
    """Search pages (page_id, url, html) reduced to the count line and the result blocks."""
    return _parse_pages(pages.select("page_id", "url", "html"), _search_parser(), SEARCH_PARSED)


def parse_shop_pages(pages: DataFrame) -> DataFrame:
    """Store and brand pages (url, http_status, html) reduced to their raw texts."""
    return _parse_pages(pages.select("url", "http_status", "html"), _shop_parser(), SHOP_PARSED)


# --- rules over the parsed texts ---------------------------------------------------------

def search_listings(parsed: DataFrame) -> DataFrame:
    """One row per result block, in page order."""
    rows = parsed.select("page_id", F.posexplode("blocks").alias("pos", "b"))
    count = F.substring_index(F.col("b.stats"), " ", 1)
    return rows.select(
        "page_id", F.col("pos").cast("int").alias("pos"),
        F.col("b.name").alias("name"), F.col("b.status").alias("rating"), F.col("b.address").alias("address"),
        F.when(count.rlike(r"^[+-]?[0-9]+$"), count.try_cast("bigint")).alias("review_count"),
        F.col("b.link").alias("link"),
    )


def result_total(first_line: Column) -> Column:
    """The result count of a count line such as '1.234 kết quả'; NULL when it is not an integer."""
    digits = F.translate(F.replace(first_line, F.lit(" kết quả"), F.lit("")), ",.", "")
    return F.when(digits.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("bigint"))


def result_counts(parsed: DataFrame) -> DataFrame:
    """Total results from the count line, and the extra pages the crawler would scroll."""
    return parsed.select("page_id", result_total(F.col("first_line")).alias("total")).withColumn(
        "extra_pages", (F.floor(F.col("total") / 12) - 2).cast("bigint")
    )


def store_details(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Packed comments, five scores and price text of each parsed page."""
    rd = F.col("rd")
    kept = F.filter(F.slice(rd, 1, F.greatest(F.size(rd) - 2, F.lit(0))), lambda x: x.isNotNull())
    points = F.col("points")
    usable = (F.size(points) >= 5) & ~F.exists(points, lambda x: x.isNull())
    scores = [F.when(usable, points[i]).otherwise(F.lit(NO_DATA)).alias(c) for i, c in enumerate(SCORE_COLUMNS)]
    spans = F.transform(F.filter("price_spans", lambda x: x != F.lit("")), lambda x: text.strip_outer_space(x))
    price = F.when(~F.col("has_price"), F.lit(NO_DATA)).otherwise(
        F.array_join(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), " ")
    )
    return parsed.select("url", *(keep or []), text.pack_comments(kept).alias("comments"), *scores,
                         price.alias("price_range"))


def branch_links(parsed: DataFrame, site_root: str = SITE_ROOT) -> DataFrame:
    """Kept brand entries in page order, as absolute store links."""
    kept = F.filter("entries", lambda e: e["ok"])
    rows = parsed.select(F.col("url").alias("link"), F.posexplode(kept).alias("branch_pos", "e"))
    return rows.select("link", F.col("branch_pos").cast("int"), F.concat(F.lit(site_root), F.col("e.href")).alias("branch_link"))


def empty_details(link: Column) -> list[Column]:
    """Details of a missing page, read as empty HTML."""
    return [F.lit("").alias("comments"), *[F.lit(NO_DATA).alias(c) for c in SCORE_COLUMNS],
            F.lit(NO_DATA).alias("price_range")]


def attach_pages(urls: DataFrame, pages: DataFrame | None = None, fetch=None) -> DataFrame:
    """(url, http_status, html) for every distinct URL, each page used once.

    With stored ``pages`` the URLs are joined to them (missing pages are NULL).  With a
    ``fetch(url) -> (status, html)`` function instead, the distinct URLs are fetched on the
    executors, and handed on after every ``PART`` pages.
    """
    distinct = urls.select("url").filter(F.col("url").isNotNull()).distinct()
    if fetch is None:
        stored = pages.select("url", "http_status", "html").dropDuplicates(["url"])
        return distinct.join(stored, "url", "left")

    size = PART

    def run(batches):
        import pandas as pd

        for pdf in batches:
            for start in range(0, len(pdf), size):
                urls = pdf["url"].iloc[start:start + size]
                got = [fetch(u) for u in urls]
                yield pd.DataFrame({"url": urls, "http_status": [g[0] for g in got], "html": [g[1] for g in got]})

    return distinct.mapInPandas(run, "url string, http_status int, html string")

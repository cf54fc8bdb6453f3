"""Province detection from restaurant links.

The gazetteer is the fixed table of 63 provinces in match order.  It is read once, its size is
checked, and it becomes a CASE WHEN chain of literals: every row is matched inside generated
code, with no join, no broadcast of growing data and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from foodlens.schemas import BRAND_MARKER, NO_DATA

# The gazetteer is a small fixed table; anything larger is a wrong input, not a gazetteer.
MAX_GAZETTEER_ROWS = 1000


def gazetteer_slugs(provinces: DataFrame) -> list[str]:
    """Slugs in match order (``pos`` ascending), after checking the table's size bound."""
    rows = provinces.select("pos", "slug").limit(MAX_GAZETTEER_ROWS + 1).collect()
    if len(rows) > MAX_GAZETTEER_ROWS:
        raise ValueError(f"gazetteer has more than {MAX_GAZETTEER_ROWS} rows")
    return [r.slug for r in sorted(rows, key=lambda r: r.pos) if r.slug is not None]


def gazetteer_names(provinces: DataFrame) -> dict[str, str]:
    """Accented province name -> slug, with the same size bound."""
    rows = provinces.select("pos", "slug", "name").limit(MAX_GAZETTEER_ROWS + 1).collect()
    if len(rows) > MAX_GAZETTEER_ROWS:
        raise ValueError(f"gazetteer has more than {MAX_GAZETTEER_ROWS} rows")
    out: dict[str, str] = {}
    for r in sorted(rows, key=lambda r: r.pos):
        if r.name is not None and r.name not in out:
            out[r.name] = r.slug
    return out


def first_contained(col: Column, slugs: list[str]) -> Column:
    """The first slug, in gazetteer order, found anywhere in ``col`` (case-sensitive); else NULL."""
    expr = None
    for s in slugs:
        cond = col.contains(s)
        expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
    return expr if expr is not None else F.lit(None).cast("string")


def detect_city(link: Column | str, slugs: list[str]) -> Column:
    """Province of a link: NULL link gives 'no data', no match gives NULL."""
    link = F.col(link) if isinstance(link, str) else link
    return F.when(link.isNull(), F.lit(NO_DATA)).otherwise(first_contained(link, slugs))


def city_or_unknown(link: Column | str, slugs: list[str]) -> Column:
    """Province of a link, or 'unknown' when the link is NULL or nothing matches."""
    link = F.col(link) if isinstance(link, str) else link
    return F.coalesce(first_contained(link, slugs), F.lit("unknown"))


def exact_city_candidate(link: Column | str) -> Column:
    """The part of a link that names its province.

    Brand links carry the province in their ``c`` query parameter; other links in the first
    path segment after the host (or of the path, for links without a scheme).
    """
    link = F.col(link) if isinstance(link, str) else link
    param = F.regexp_extract(link, r"[?&]c=([^&#]*)", 1)
    has_param = link.rlike(r"[?&]c=")
    after_host = F.regexp_replace(link, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    segment = F.regexp_extract(after_host, r"^/*([^/?#]*)", 1)
    return F.when(link.contains(BRAND_MARKER), F.when(has_param, param)).otherwise(segment)


def exact_city(link: Column | str, slugs: list[str]) -> Column:
    """Province whose slug equals the link's candidate exactly; NULL link gives 'no data'."""
    link = F.col(link) if isinstance(link, str) else link
    cand = exact_city_candidate(link)
    return F.when(link.isNull(), F.lit(NO_DATA)).otherwise(
        F.when(cand.isin(*slugs), cand) if slugs else F.lit(None).cast("string")
    )

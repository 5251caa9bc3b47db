"""Page URL helpers: path, site section, product slug and search term."""

from __future__ import annotations

import re
import unicodedata
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

SEARCH_PREFIX = "/search?q="
PRODUCT_PREFIX = "/product/"


def page_path(url: Column) -> Column:
    """The URL up to, not including, its first '?'."""
    return F.substring_index(url, "?", 1)


def site_section(url: Column) -> Column:
    """First path segment: after the leading '/' up to the next '/', '?' or end."""
    return F.when(url.startswith("/"), F.regexp_extract(url, r"^/([^/?]*)", 1))


def product_slug(url: Column) -> Column:
    """Text after '/product/' up to the first '?' or end, for product pages."""
    return F.when(url.startswith(PRODUCT_PREFIX),
                  F.substring_index(F.substring(url, len(PRODUCT_PREFIX) + 1, 1 << 30), "?", 1))


def raw_search_term(url: Column) -> Column:
    """Query text after 'q=' up to any '&', for search pages; still encoded."""
    return F.when(url.startswith(SEARCH_PREFIX),
                  F.substring_index(F.substring(url, len(SEARCH_PREFIX) + 1, 1 << 30), "&", 1))


_SPACE_RUN = re.compile(r"\s+")


def normalize_term(raw: str | None) -> str | None:
    """'+' -> space, %XX decoded as UTF-8, NFC, lower case, spaces collapsed."""
    if raw is None:
        return None
    text = unquote_plus(raw, encoding="utf-8", errors="replace")
    text = unicodedata.normalize("NFC", text).lower()
    return _SPACE_RUN.sub(" ", text).strip()


@pandas_udf(StringType())
def normalized_search_term(raw: pd.Series) -> pd.Series:
    """Vectorised form of :func:`normalize_term`.

    Spark has no Unicode normalisation built in, so this one step runs in
    Python over Arrow batches; callers filter to search pages first.
    """
    return raw.map(normalize_term, na_action="ignore")


def url_site(url: Column) -> Column:
    """Host part of an absolute URL in lower case; null if there is none."""
    site = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    return F.when(site != "", site)

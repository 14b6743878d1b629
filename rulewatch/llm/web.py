"""Column expressions for parsing URLs and HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

HIDDEN_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
# Inline tags are stripped without a line break. Every other tag ends the line.
INLINE_ELEMENTS = "a|abbr|b|cite|code|em|font|i|mark|q|s|small|span|strong|sub|sup|u"
# The ampersand must come last to avoid double unescaping.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS_PATTERN, group_index), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(_extract_url_part(url, 1), UPPER, LOWER)


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL, dropping the scheme and fragment as they do not identify the page. Null without a host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.lit("://"),
        F.nullif(extract_host(url), F.lit("")),
        path,
        _extract_url_part(url, 3),
    )


def resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a link against ``base_url`` and normalize it. Null for empty links and schemes such as ``mailto:``.

    A leading ``./`` is removed, but ``..`` segments are not resolved.
    """
    site_root = F.concat(F.lit("://"), extract_host(base_url))
    base_dir = F.concat(
        F.regexp_extract(extract_path(base_url), r"(?s)^(.*)/", 1), F.lit("/")
    )
    return normalize_url(
        F.when(link.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|\z)"), link)
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("/"), F.concat(site_root, link))
        .when(link.rlike("^[?#]"), F.concat(site_root, extract_path(base_url), link))
        .otherwise(F.concat(site_root, base_dir, F.regexp_replace(link, r"^\./", "")))
    )


def unescape(text: Column) -> Column:
    for entity, character in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def extract_visible_text(html: Column) -> Column:
    """Extract the page text with one line per block element, excluding comments, scripts and styles."""
    stripped_html = F.regexp_replace(
        html, rf"{HIDDEN_MARKUP_PATTERN}|</?(?:{INLINE_ELEMENTS})(?:\s[^<>]*)?>", ""
    )
    return unescape(
        F.btrim(
            F.regexp_replace(stripped_html, r"(?:<[/!A-Za-z][^<>]*+>\s*+)++", "\n"),
            F.lit("\n"),
        )
    )


def extract_alias_links(html: Column) -> Column:
    """Extract the alias URLs a page declares through canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        canonical = F.regexp_extract(
            tag, r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)""", 1
        )
        refresh = F.regexp_extract(tag, r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]*)""", 1)
        is_canonical = tag.rlike(r"""(?is)^<link.*\srel\s*=\s*["']?canonical\b""")
        is_refresh = tag.rlike(r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?refresh\b""")
        return unescape(F.when(is_canonical, canonical).when(is_refresh, refresh))

    # Match comments and scripts too, so that tags inside them are skipped.
    tags = F.regexp_extract_all(
        html, F.lit(rf"{HIDDEN_MARKUP_PATTERN}|(<(?:link|meta)\s[^<>]*>)"), 2
    )
    return F.array_compact(F.transform(tags, extract_target))

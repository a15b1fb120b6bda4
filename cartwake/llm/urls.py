"""Parse, normalize and resolve URLs, and extract canonical and redirect targets from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"&(?:utm_[a-z]+|gclid|fbclid|msclkid)=[^&]*"
# Match comments and scripts first so that tags inside them are not captured.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Strip scheme, fragment, tracking parameters and trailing slashes; return null if no host."""
    query = F.concat(F.lit("&"), F.regexp_extract(url, _URL_PARTS_PATTERN, 3))
    query = F.substring(
        F.regexp_replace(query, _TRACKING_PARAM_PATTERN, ""), 2, 2**31 - 1
    )
    host_and_path = F.concat(extract_host(url), F.rtrim(extract_path(url), F.lit("/")))
    return F.when(
        extract_host(url) != "",
        F.concat_ws("?", host_and_path, F.nullif(query, F.lit(""))),
    )


def extract_alias_targets(html: Column) -> Column:
    """Return an array of the page's canonical link and meta refresh targets."""

    def extract_target(tag: Column) -> Column:
        target = F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return F.replace(target, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.transform(
            F.regexp_extract_all(html, F.lit(_HEAD_TAGS_PATTERN)), extract_target
        ),
        "",
    )


def resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base_url``. The result may omit the scheme."""
    site_root = F.concat(F.lit("://"), extract_host(base_url))
    base_dir = F.regexp_extract(extract_path(base_url), r"(?s)^/(.*/)", 1)
    resolved_path = _remove_dot_segments(
        F.concat(base_dir, F.regexp_extract(reference, r"^[^?#]*", 0))
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference.startswith("/"), F.concat(site_root, reference))
        .when(
            reference.startswith("?"),
            F.concat(site_root, extract_path(base_url), reference),
        )
        .when(reference.startswith("#"), base_url)
        .otherwise(
            F.concat(
                site_root,
                F.lit("/"),
                resolved_path,
                F.regexp_extract(reference, r"[?#].*", 0),
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        popped = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        pushed = F.array_append(stack, segment)
        return (
            F.when(segment == "..", popped)
            .when(segment == ".", stack)
            .otherwise(pushed)
        )

    empty_stack = F.array().cast("array<string>")
    return F.array_join(
        F.aggregate(F.split(path, "/"), empty_stack, apply_segment), "/"
    )

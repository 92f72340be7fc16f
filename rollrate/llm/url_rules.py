"""URL allow and block rules that follow redirects and canonical links.

A rule names a host and a path prefix; it fits that host and all its
subdomains, and the longest fitting rule decides. A page without a rule takes
the decision of the pages that it redirects to, names as canonical, or is
reached from: all these are one connected component of links. There an explicit
allow outweighs a block. A page that no decision reaches is allowed.

Everything runs as built-in functions. The rule list is configuration and
becomes part of the expressions, so no table is joined to apply it. Null URLs
and URLs without ``://`` have an empty host and path, and null pages no links.
Repeated rows get the same verdict; pages of one address share all their links.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollrate.functions.stage import stage
from rollrate.llm.columns import packed, quoted, unpacked
from rollrate.llm.components import connected_components


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"


CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    text = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", k) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct with its text and verdict. Of an
    allow and a block for the same place, the allow holds."""
    found = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict == "allow").alias("allowed"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array_compact(F.array(*found)))


def url_verdicts(pages: DataFrame, rules: Sequence[Rule], url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null without one) and
    ``verdict``. ``html`` is left out of the result."""
    rows = packed(pages.drop(html), url=F.col(quoted(url)))
    host, path = host_and_path(F.col("url"))
    rows = rows.withColumns({"host": host, "path": path, "page": _address(F.col("url"))}).withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))

    links = stage(_links(pages.select(F.col(quoted(url)).alias("url"), F.col(quoted(html)).alias("html"))), "links")
    addresses = connected_components(links, "page", "target")
    decided = stage(addresses.withColumn("verdict", _rule_of("node", rules)), "addresses")
    spread = stage(
        decided.groupBy("component").agg(F.min("verdict").alias("spread")).where("spread is not null"), "decisions"
    )  # "allow" sorts before "block"
    reached = stage(decided.join(spread, "component").select(F.col("node").alias("page"), "spread"), "reached")
    judged = rows.join(reached, "page", "left")
    judged = judged.withColumn("rule", F.col("found.rule")).withColumn("verdict", F.coalesce("found.verdict", "spread", F.lit("allow")))
    return unpacked(judged, "host", "path", "rule", "verdict")


def _rule_of(address: str, rules: Sequence[Rule]) -> Column:
    host, path = host_and_path(F.concat(F.lit("http://"), F.col(address)))
    return fitting_rule(host, path, rules)["verdict"]


def _address(url: Column) -> Column:
    """The URL without scheme, fragment and dot segments, its host in lower case."""
    host, path = host_and_path(url)
    return F.concat(host, F.when(path.rlike(r"/\.\.?(/|$)"), _without_dots(path)).otherwise(path), F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1))


def _without_dots(path: Column) -> Column:
    """``/a/./b/../c`` as ``/a/c``. A path that ends in dots names a folder."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    up = lambda so_far: F.slice(so_far, F.lit(1), F.greatest(F.size(so_far) - 1, F.lit(1)))
    followed = lambda so_far, step: F.when(step == ".", so_far).when(step == "..", up(so_far)).otherwise(F.array_append(so_far, step))
    return F.array_join(F.aggregate(F.slice(steps, F.lit(2), F.size(steps)), F.array(F.lit("")), followed), "/")


REFERENCE = r"(?s)^(?:[xX]([0-9A-Fa-f]{1,6})|([0-9]{1,7}));?(.*)$"
NAMED = {"&quot;": '"', "&apos;": "'", "&lt;": "<", "&gt;": ">", "&amp;": "&"}  # the ampersand last


def _decoded(text: Column) -> Column:
    """Character references of ASCII characters decoded; URLs hold no others."""

    def character(part: Column) -> Column:
        digits, rest = F.regexp_extract(part, REFERENCE, 1), F.regexp_extract(part, REFERENCE, 3)
        code = F.when(digits != "", F.conv(digits, 16, 10)).otherwise(F.regexp_extract(part, REFERENCE, 2)).try_cast("int")
        return F.when(code.between(1, 127), F.concat(F.char(code), rest)).otherwise(F.concat(F.lit("&#"), part))

    parts = F.split(text, "&#")
    plain = F.array_join(F.concat(F.slice(parts, 1, 1), F.transform(F.slice(parts, F.lit(2), F.size(parts)), character)), "")
    for name, sign in NAMED.items():
        plain = F.replace(plain, F.lit(name), F.lit(sign))
    return plain


def _links(pages: DataFrame) -> DataFrame:
    canonical = F.regexp_extract(F.regexp_extract("html", CANONICAL, 0), HREF, 1)
    refresh = F.regexp_extract(F.regexp_extract("html", REFRESH, 0), REFRESH_URL, 1)
    named = pages.select("url", F.explode(F.array(canonical, refresh)).alias("target")).where("target != ''")
    named = named.withColumn("target", F.when(F.col("target").contains("&"), _decoded(F.col("target"))).otherwise(F.col("target")))
    host, path = host_and_path(F.col("url"))
    folder = F.concat(F.regexp_extract(path, "(?s)^(.*)/", 1), F.lit("/"))
    full = (
        F.when(F.col("target").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("target"))
        .when(F.col("target").rlike(r"^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)  # the page itself, or no page
        .when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
        .when(F.col("target").startswith("/"), F.concat(F.lit("http://"), host, "target"))
        .when(F.col("target").startswith("?"), F.concat(F.lit("http://"), host, path, "target"))
        .otherwise(F.concat(F.lit("http://"), host, folder, "target"))
    )
    return named.select(_address(F.col("url")).alias("page"), _address(full).alias("target")).where("page != '' and target != ''")

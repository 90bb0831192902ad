"""URL rules for hosts and path prefixes, indexed by the rarest literal token of each rule."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_HOST_PATH = re.compile(r"([^/?#]*)([^?#]*)", re.DOTALL)
_TOKEN = re.compile("[0-9A-Za-z]+")
_BOUNDED_TOKEN = re.compile("(?<![0-9A-Za-z])[0-9A-Za-z]+(?=[^0-9A-Za-z])", re.DOTALL)


class UrlRule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def pattern(self) -> re.Pattern:
        """Matches host and path written together, as :func:`host_and_path` gives them."""
        return re.compile(r"(?:[^/]*\.)?" + re.escape(self.text), re.DOTALL)

    def tokens(self) -> set[str]:
        """Tokens that every fitting URL has: host labels, and path tokens that the prefix doesn't cut off."""
        return {label + "." for label in self.host.split(".")} | {"/" + t for t in _BOUNDED_TOKEN.findall(self.path)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path of a URL; both empty for null or without ``://``."""
    _, found, rest = (url or "").partition("://")
    host, path = _HOST_PATH.match(rest if found else "").groups()
    return host.translate(_LOWER), path


def url_tokens(host: str, path: str) -> set[str]:
    return {label + "." for label in host.split(".")} | {"/" + token for token in _TOKEN.findall(path)}


def token_frequencies(urls: DataFrame, rules: Sequence[UrlRule]) -> Counter:
    """How many URLs hold each token of the rules; no larger than the rules themselves."""
    wanted = urls.sparkSession.sparkContext.broadcast(set().union(*(rule.tokens() for rule in rules)))

    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = Counter(t for url in frame["url"] for t in url_tokens(*host_and_path(url)) & wanted.value)
            yield pd.DataFrame({"token": list(found.keys()), "n": list(found.values())})

    counted = urls.mapInPandas(each, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return Counter({row.token: row.n for row in counted.collect()})


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    The longest fitting rule decides, the first given among equals; without one, ``rule`` is null and ``verdict`` is
    ``default``. Each rule is filed under that of its tokens which fewest URLs hold, so a URL runs only the patterns
    filed under its own tokens. The rules come from the caller and travel to the executors whole. A null or malformed
    URL has an empty host and path.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"))
    frequency = token_frequencies(rows.select("url"), rules) if rules else Counter()
    index = defaultdict(list)
    for order, rule in enumerate(rules):
        rarest = min(rule.tokens(), key=lambda token: (frequency[token], token))
        index[rarest].append((-len(rule.text), order, rule.pattern().pattern, rule.text, rule.verdict))
    shared = pages.sparkSession.sparkContext.broadcast(dict(index))

    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filed = {token: [(*rank, re.compile(pattern, re.DOTALL), text, verdict)
                         for *rank, pattern, text, verdict in found] for token, found in shared.value.items()}
        for frame in frames:
            judged = []
            for url in frame["url"]:
                host, path = host_and_path(url)
                candidates = [entry for token in url_tokens(host, path) for entry in filed.get(token, ())]
                fitting = [entry for entry in candidates if entry[2].match(host + path)]
                judged.append((host, path, *(min(fitting, key=lambda e: e[:2])[3:] if fitting else (None, default))))
            yield pd.concat([frame[["id"]].reset_index(drop=True),
                             pd.DataFrame(judged, columns=["host", "path", "rule", "verdict"], dtype=object)], axis=1)

    schema = f"id {rows.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    return rows.mapInPandas(each, schema).withColumnRenamed("id", id_column)

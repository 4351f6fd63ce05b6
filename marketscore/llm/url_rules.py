"""Block and allow lists for URLs, held as cascades of Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscore.session import checkpoint_root

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))


class FilterCascade:
    """Exact membership of keys in a list, for every key of a known universe.

    The first Bloom filter holds the listed keys. The second holds the universe's
    other keys that the first lets through, the third the listed keys that the
    second lets through, and so on until none is left. A key belongs to the list
    when the first filter to reject it is an even one, or none does and their
    number is odd. Filters are sized by what they hold, about as many keys as are
    listed, so they travel with the query plan and no join is needed.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        """``listed`` and ``universe`` have one string column, ``key``."""
        self._filters: list[tuple[int, int, bytearray]] = []
        held = listed.distinct().checkpoint()
        others = universe.join(held, "key", "left_anti").distinct().checkpoint()
        count, rest = held.count(), others.count()
        passing = min(0.5, max(count, 1) / max(1.0, math.sqrt(2) * rest))
        while count:
            self._add(held, count, passing)
            held, others = others.where(self._passes(len(self._filters) - 1)(F.col("key"))).checkpoint(), held
            count, passing = held.count(), 0.5

    def _add(self, keys: DataFrame, count: int, passing: float) -> None:
        hashes = max(1, round(-math.log2(passing)))
        bits = 8 * math.ceil(max(64, count * hashes / math.log(2)) / 8)
        places = F.array(*[self._place(F.col("key"), len(self._filters), i, bits) for i in range(hashes)])
        data = bytearray(bits // 8)
        set_bits = keys.select(F.explode(places).alias("place")).groupBy(F.expr("place div 8").alias("byte"))
        for row in set_bits.agg(F.expr("bit_or(shiftleft(1, cast(place % 8 as int)))").alias("value")).toLocalIterator():
            data[row["byte"]] = row["value"]
        self._filters.append((hashes, bits, data))

    @staticmethod
    def _place(key: Column, level: int, i: int, bits: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits))

    def _passes(self, level: int) -> Callable[[Column], Column]:
        hashes, bits, data = self._filters[level]

        def test(key: Column) -> Column:
            passed = F.lit(True)
            for i in range(hashes):
                place = self._place(key, level, i, bits)
                byte = F.ascii(F.decode(F.substring(F.lit(data), (F.floor(place / 8) + 1).cast("int"), F.lit(1)), "ISO-8859-1"))
                passed = passed & (F.call_function("getbit", byte, (place % 8).cast("int")) == 1)
            return passed

        return test

    def holds(self, key: Column) -> Column:
        """Whether the key is listed."""
        answer = F.lit(len(self._filters) % 2 == 1)
        for level in reversed(range(len(self._filters))):
            answer = F.when(self._passes(level)(key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(urls: DataFrame, rules: DataFrame, unlisted: str = "allow", url_column: str = "url") -> DataFrame:
    """Give every URL the verdict of the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict`` (block or allow). A rule fits
    its host and all subdomains when the URL's path starts with the rule's. Adds
    ``host``, ``path``, ``rule`` (host and path of the rule, null if none fits) and
    ``verdict`` (``unlisted`` if none fits) to the columns of ``urls``, in place of
    any that have these names. A null URL or one without ``://`` has an empty host
    and path.

    A URL's keys are its host and parent domains, each with the starts of its path
    that are as long as some rule's path. Cascades over the keys of all URLs tell
    exactly which are rules.
    """
    checkpoint_root(urls.sparkSession)
    key = F.concat("host", "path").alias("key")
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    parts = urls.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]), lambda x: x.isNotNull()
    )
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))
    universe = parts.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct()
    listed = FilterCascade(rules.select(key), universe)
    blocked = FilterCascade(rules.where("verdict = 'block'").select(key), rules.select(key))
    longest = F.array_max(F.transform(F.filter(keys, listed.holds), lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))
    return parts.withColumn("rule", longest["key"]).withColumn(
        "verdict",
        F.when(F.col("rule").isNull(), unlisted).when(blocked.holds(F.col("rule")), "block").otherwise("allow"),
    )

"""Verdicts on urls: fixed rules first, then naive Bayes over the words of host and path.

Host names run words together. A unigram model, counted from the urls themselves, splits
them by Viterbi's algorithm; a multinomial naive Bayes model then scores the words. Both
are counted over all urls and stay in tables that are joined, so no vocabulary has to
fit into a task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.storage import free_name, keep

#: Rules as (verdict, host and its subdomains, start of the path); the longest that fits wins.
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
#: Words that mark a url as an example of unwanted ones when the model is trained.
UNWANTED = ("ads", "adult", "bets", "betting", "casino", "cheap", "free", "pills", "poker", "porn", "spam", "track", "viagra", "win", "xxx")
#: Letters of the longest word that the split knows.
_LONGEST = 24


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; both null if none fits."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        text, verdict = F.when(fits, name + start).otherwise(text), F.when(fits, decision).otherwise(verdict)
    return text, verdict


@dataclass(frozen=True)
class UrlModel:
    """What is known of the words of urls."""

    counts: DataFrame  # word, n: how often each word stands between other characters than letters
    total: int
    weights: DataFrame  # word, weight: log odds that it adds; words of paths start with a slash
    prior: float  # log odds that a url is unwanted


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up ``name``; unknown stretches cost more the longer they are."""
    def compound(word: str) -> bool:  # made of two words that are both commoner
        return any(min(counts.get(word[:i], 0), counts.get(word[i:], 0)) > counts[word] for i in range(3, len(word) - 2))

    cost = {w: math.log(total / n) for w, n in counts.items() if not compound(w)}
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + cost.get(name[start:end], math.log(total) + 3.0 * (end - start)), start)
                        for start in range(max(0, end - _LONGEST), end)))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1]:end])
        end = best[end][1]
    return out[::-1]


def _letters(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[^\p{L}]+"), "")


def _host_words(hosts: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """One row (host, word) for each word of each of the distinct ``hosts``."""
    def split(names: pa.Array, known: pa.Array) -> pa.Array:
        found = [dict.fromkeys(UNWANTED, 1) | {w["word"]: w["n"] for w in own or ()} for own in known.to_pylist()]
        return pa.array([split_name(n, own, total) for n, own in zip(names.to_pylist(), found)], pa.list_(pa.string()))

    parts = hosts.select("host", F.explode(_letters(F.col("host"))).alias("name"))
    names = parts.select("name").distinct()
    starts = names.where("length(name) > 1").select("name", F.explode(F.expr("sequence(1, length(name) - 1)")).alias("at"))
    pieces = starts.select("name", F.explode(F.expr(
        f"transform(sequence(2, least({_LONGEST}, length(name) - at + 1)), n -> substr(name, at, n))")).alias("word"))
    known = pieces.join(counts, "word").groupBy("name").agg(F.collect_set(F.struct("word", "n")).alias("known"))
    words = names.join(known, "name", "left").select("name", F.arrow_udf(split, "array<string>")("name", "known").alias("words"))
    return parts.join(words, "name").select("host", F.explode("words").alias("word"))


def _path_words(path: Column) -> Column:
    return F.transform(_letters(F.lower(path)), lambda w: F.concat(F.lit("/"), w))


def fit(pages: DataFrame, url: str = "url") -> UrlModel:
    """Count the words of all hosts and whole paths; urls whose host has an unwanted word are the unwanted examples."""
    at = keep(pages.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).where("host <> ''")
              .groupBy("host", "path").agg(F.count("*").alias("times")), "urls")
    counts = keep(at.select("times", F.explode(_letters(F.concat_ws("/", "host", F.lower("path")))).alias("word"))
                  .where(f"length(word) between 2 and {_LONGEST}").groupBy("word").agg(F.sum("times").alias("n")), "url-words")
    total = (counts.agg(F.sum("n")).first()[0] or 0) + 1
    hosts = at.groupBy("host").agg(F.sum("times").alias("times"))
    words = keep(_host_words(hosts.select("host"), counts, total), "host-words")
    unwanted = words.where(F.col("word").isin(*UNWANTED)).select("host", F.lit(True).alias("unwanted")).distinct()
    hosts = keep(hosts.join(unwanted, "host", "left").fillna(False, ["unwanted"]), "hosts")

    of_hosts = words.join(hosts, "host").select("word", "times", "unwanted")
    of_paths = at.join(hosts.select("host", "unwanted"), "host").select(F.explode(_path_words(F.col("path"))).alias("word"), "times", "unwanted")
    times = lambda bad: F.coalesce(F.sum(F.when(F.col("unwanted") == bad, F.col("times"))), F.lit(0))
    seen = keep(of_hosts.union(of_paths).groupBy("word").agg(times(True).alias("block"), times(False).alias("allow")), "word-classes")
    size, block, allow = seen.agg(F.count("*") + 1, F.coalesce(F.sum("block"), F.lit(0)), F.coalesce(F.sum("allow"), F.lit(0))).first()
    weight = F.log((F.col("block") + 1) / (block + size)) - F.log((F.col("allow") + 1) / (allow + size))
    urls = hosts.agg(times(True).alias("block"), times(False).alias("allow")).first()
    return UrlModel(counts, total, seen.select("word", weight.alias("weight")), math.log((urls["block"] + 1) / (urls["allow"] + 1)))


def judge(pages: DataFrame, model: UrlModel, rules: list[tuple[str, str, str]] | None = None, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict, which replace columns of these names.

    Null urls and urls without ``://`` have an empty host and path and are allowed. Words
    that the model has never seen speak neither for nor against a url.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rule, verdict = fitting_rule(host, path, RULES if rules is None else rules)
    judged = pages.withColumns({"host": host, "path": path, "rule": rule, "verdict": verdict})
    host_odds, path_odds = free_name(judged, "_host_odds"), free_name(judged, "_path_odds")
    hosts = _host_words(judged.select("host").where("host <> ''").distinct(), model.counts, model.total)
    paths = judged.select("path").where("path <> ''").distinct().select("path", F.explode(_path_words(F.col("path"))).alias("word"))
    for key, words, odds in (("host", hosts, host_odds), ("path", paths, path_odds)):
        judged = judged.join(words.join(model.weights, "word").groupBy(key).agg(F.sum("weight").alias(odds)), key, "left")
    # Rounded, so that the order of the sums cannot decide.
    total = F.round(F.lit(model.prior) + F.coalesce(host_odds, F.lit(0.0)) + F.coalesce(path_odds, F.lit(0.0)), 9)
    found = F.when((F.col("host") != "") & (total > 0), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("verdict", found)).select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                                                                             "host", "path", "rule", "verdict")

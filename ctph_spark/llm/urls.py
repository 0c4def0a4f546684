"""Judge page addresses by rules and, where none fits, by the words in them.

Host names run words together ("freecasinobonus"). A unigram model of the
words on the pages splits each name into its most probable words (Viterbi),
and a multinomial naive Bayes model scores the words of host and path. The
model learns from addresses that name an unwanted subject outright; it then
also knows the company those words keep.

Word counts cover every page and every word, however rare. Both models are
tables that addresses are joined with, so no task has to hold one.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.llm.common import looked_up, stored, table

#: (host, path, verdict); a rule also holds for subdomains and longer paths, and the longest rule wins.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Words that name an unwanted subject.
UNWANTED = (
    "ads", "adserver", "adult", "bet", "bets", "betting", "bingo", "casino", "escort", "gamble", "gambling", "jackpot",
    "malware", "payday", "phishing", "poker", "porn", "porno", "scam", "sex", "slots", "spam", "torrent", "tracker",
    "viagra", "warez", "xxx",
)
#: Words that host names are built from but pages seldom print.
HOST_WORDS = (
    "best", "blog", "cheap", "club", "com", "download", "example", "forum", "free", "game", "games", "hot", "info",
    "live", "mail", "net", "news", "online", "org", "play", "shop", "site", "store", "tube", "video", "web", "wiki",
    "win", "world", "www",
)
LONGEST_WORD = 24


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(whole, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(whole, pattern, 2)


def rule_columns(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, start, what in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def page_words(pages: DataFrame) -> DataFrame:
    """(word, n): how often each word stands on all pages; the fixed host words count as fairly common."""
    words = F.explode(F.regexp_extract_all(F.lower("html"), F.lit(r"[a-z]{2,24}"), F.lit(0))).alias("word")
    counts = stored(pages.select(words).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "page-words")
    usual = max(1, (counts.agg(F.sum("n")).first()[0] or 0) // 10_000)
    fixed = pages.sparkSession.createDataFrame([(w, usual) for w in (*UNWANTED, *HOST_WORDS)], "word string, n bigint")
    return counts.unionByName(fixed).groupBy("word").agg(F.max("n").alias("n"))


def segment(name: str, costs: dict[str, float]) -> list[str]:
    """The split of ``name`` into words with the least total cost; unknown letters are dear, and dearer when long."""
    dear = 12.0
    best = [0.0] + [math.inf] * len(name)
    start = [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for begin in range(max(0, end - LONGEST_WORD), end):
            cost = best[begin] + costs.get(name[begin:end], dear + 4.0 * (end - begin))
            if cost < best[end]:
                best[end], start[end] = cost, begin
    words, end = [], len(name)
    while end:
        words.append(name[start[end] : end])
        end = start[end]
    return words[::-1]


def split_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """(run, words): each distinct ``run`` of letters split into words; other runs are one word.

    ``words`` has (word, n). A run meets only those words that are part of it,
    so the number of words has no limit.
    """
    total = words.agg(F.sum("n")).first()[0]
    key = F.xxhash64("run").alias("key")
    parts = F.expr(
        "array_distinct(flatten(transform(sequence(1, length(run) - 1), a -> "
        f"transform(sequence(2, least({LONGEST_WORD}, length(run) - a + 1)), n -> substr(run, a, n)))))"
    )
    letters = runs.where(F.col("run").rlike("^[a-z]{2}"))
    parts = stored(letters.select(key, F.explode(parts).alias("word")), "run-parts")
    known = stored(words.join(parts.select("word").distinct(), "word"), "run-words")
    costs = looked_up(parts, known, ["word"]).where("n IS NOT NULL")
    costs = costs.groupBy("key").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    @F.pandas_udf("array<string>")
    def split(runs: pd.Series, words: pd.Series, counts: pd.Series) -> pd.Series:
        out = []
        for run, ws, ns in zip(runs, words, counts, strict=True):
            costs = {} if ws is None else {w: math.log(total / n) for w, n in zip(ws, ns, strict=True)}
            out.append(segment(run, costs) if run.isascii() and run.isalpha() else [run])
        return pd.Series(out, dtype=object)

    return runs.select("run", key).join(costs, "key", "left").select("run", split("run", "known.word", "known.n").alias("words"))


def address_words(addresses: DataFrame, words: DataFrame) -> DataFrame:
    """(address, times, words) of the addresses that have words; those of the path start with ``/``, and numbers are one word."""

    def runs(text: Column, mark: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(r"[a-z]+|[0-9]+|[^\x00-\x7f]+"), F.lit(0))
        return F.transform(found, lambda r: F.struct(F.lit(mark).alias("mark"), F.when(r.rlike("^[0-9]"), "0").otherwise(r).alias("run")))

    every = F.explode(F.concat(runs(F.col("host"), ""), runs(F.lower("path"), "/"))).alias("r")
    rows = stored(addresses.select("address", "times", every).select("address", "times", "r.*"), "url-runs")
    splits = stored(split_runs(rows.select("run").distinct(), words), "url-splits")
    marked = F.transform("words", lambda w: F.concat("mark", w))
    return looked_up(rows, splits, ["run"]).groupBy("address", "times").agg(F.flatten(F.collect_list(marked)).alias("words"))


def train_bayes(tokens: DataFrame, pages: int) -> tuple[float, DataFrame]:
    """Log odds for "unwanted" before any word is seen, and (word, odds) of every word.

    ``tokens`` has word lists ``words`` and how many of the ``pages`` pages
    have each. An address counts as unwanted in training when it holds one of
    the ``UNWANTED`` words. All counts are smoothed by one.
    """
    bad = F.arrays_overlap("words", F.array(*[F.lit(m + w) for w in UNWANTED for m in ("", "/")]))
    n_bad = tokens.where(bad).agg(F.sum("times")).first()[0] or 0
    times = [F.sum(F.when(F.col("bad") == b, F.col("times")).otherwise(0)).alias(n) for b, n in ((True, "bad"), (False, "good"))]
    counts = tokens.select(bad.alias("bad"), "times", F.explode("words").alias("word")).groupBy("word").agg(*times)
    counts = stored(counts, "word-verdicts")
    every = counts.agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    share = [F.log((F.col(k) + 1) / F.lit((every[k] or 0) + max(1, every.n))) for k in ("bad", "good")]
    return math.log((n_bad + 1) / (pages - n_bad + 1)), counts.select("word", (share[0] - share[1]).alias("odds"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page.

    ``score`` is the model's log odds for blocking; it decides where no rule
    fits. A null address, or one without ``://``, has empty parts and no
    words; only what is usual among all pages speaks for or against it. Repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = stored(parts.withColumn("address", F.concat("host", "path")), "url-parts")
    addresses = parts.groupBy("address", "host", "path").agg(F.count(F.lit(1)).alias("times"))
    tokens = stored(address_words(addresses, page_words(pages)), "url-words")
    before, odds = train_bayes(tokens, parts.count())
    words = stored(tokens.select("address", F.explode("words").alias("word")), "address-words")
    # a sum of whole numbers is the same in any order
    unit = 1 << 32
    total = F.sum(F.round(F.col("odds") * unit).cast("bigint")) / unit
    scores = stored(looked_up(words, odds, ["word"]).groupBy("address").agg(total.alias("words_score")), "url-scores")
    judged = looked_up(parts, scores, ["address"]).withColumn("score", F.lit(before) + F.coalesce("words_score", F.lit(0.0)))

    rule, verdict = rule_columns(F.col("host"), F.col("path"), rules)
    return judged.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"),
        "score",
    )


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict on the address of every page."""
    return judge_urls(table(spark, sf_dir, "pages"))

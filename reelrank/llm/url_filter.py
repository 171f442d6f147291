"""URL allow and block lists decided by a cascade of Bloom filters.

Every rule is a host and a path prefix.  The keys under which a URL could be
listed are its host suffixes joined with prefixes of its path.  Level 1 of the
cascade holds the listed keys.  Level 2 holds the unlisted keys of the corpus
that level 1 lets through, level 3 the listed keys that level 2 lets through,
and so on until a level lets nothing wrong through.  For every key of the
corpus the first level that lacks it then tells exactly whether it is listed,
so that URLs are judged in the scan, without a join.

All steps are DataFrame expressions.  The corpus keys are filtered by level 1
before they are shuffled, so the shuffle carries listed keys and the few false
positives only.

The filters travel to every task, and every shape of rule (host labels, path
length) adds an expression to the scan.  Rule sets beyond either bound are
looked up with a join of the distinct URLs' keys instead, with the same result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import cut_lineage

BITS_PER_KEY = 12
# The first level meets every key of the corpus; with this many bits it lets three of a million through.
FIRST_BITS_PER_KEY = 64
HASHES = 5
MAX_FILTER_BITS = 1 << 28  # 32 MB
MAX_RULES = MAX_FILTER_BITS // BITS_PER_KEY
MAX_SHAPES = 16
MAX_LEVELS = 30
MAX_URL_LENGTH = 1 << 30

RULE_SCHEMA = "host string, path string, verdict string"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    """The bits of a key at one level; every level hashes anew."""
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(bits)) for i in range(HASHES)]


class BloomLevel:
    """One Bloom filter, kept as an array of 64-bit words behind a scalar subquery."""

    def __init__(self, keys: DataFrame, level: int, n_keys: int):
        self.level = level
        wanted = max(1, n_keys) * (FIRST_BITS_PER_KEY if level == 1 else BITS_PER_KEY)
        self.bits = 64 * math.ceil(min(wanted, MAX_FILTER_BITS) / 64)
        position = F.explode(F.array(*_positions(F.col("key"), level, self.bits)))
        filled = keys.select(position.alias("at")).select(
            F.floor(F.col("at") / 64).alias("word"), F.expr("shiftleft(1L, CAST(at % 64 AS INT))").alias("bit"))
        empty = keys.sparkSession.range(self.bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bit"))
        words = filled.unionByName(empty).groupBy("word").agg(F.bit_or("bit").alias("bits"))
        self.words = cut_lineage(words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("w")).select(F.col("w.bits").alias("words")))

    def may_contain(self, key: Column) -> Column:
        words = self.words.scalar()
        hit = F.lit(True)
        for at in _positions(key, self.level, self.bits):
            word = F.get(words, F.floor(at / 64).cast("int"))
            hit = hit & (F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1)
        return hit


class FilterCascade:
    """Exact membership of ``listed`` keys for every key of ``universe``.

    ``listed`` and ``universe`` each have one string column ``key``; repeats
    and nulls are fine (a null key is listed nowhere).  Keys outside the
    universe may be judged wrongly.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        listed = listed.where("key IS NOT NULL").distinct()
        self.levels = [BloomLevel(listed, 1, listed.count())]
        passing = universe.where(self.levels[0].may_contain(F.col("key"))).select("key", F.lit(0).alias("is_listed"))
        known = cut_lineage(listed.select("key", F.lit(1).alias("is_listed")).unionByName(passing)
                                  .groupBy("key").agg(F.max("is_listed").alias("is_listed")))
        while True:
            # Odd levels hold listed keys, so what they let through wrongly is unlisted.
            wrong = known.where(F.col("is_listed") == (len(self.levels) + 1) % 2)
            for level in self.levels[1:]:
                wrong = wrong.where(level.may_contain(F.col("key")))
            n_wrong = wrong.count()
            if n_wrong == 0:
                return
            if len(self.levels) == MAX_LEVELS:
                raise RuntimeError(f"{n_wrong} keys are still ambiguous after {MAX_LEVELS} levels")
            self.levels.append(BloomLevel(wrong.select("key"), len(self.levels) + 1, n_wrong))

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.may_contain(key), answer).otherwise(F.lit(level.level % 2 == 0))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages`` (column ``url``).

    ``rules`` has host, path and verdict ("allow" or "block"); the longest rule
    whose host is the URL's host or a parent domain and whose path starts the
    URL's path decides, and of two equal rules the blocking one.  ``rule`` is
    that rule's host and path, null when none fits; the verdict is then
    ``default``.  A null URL, or one without ``://``, has an empty host and
    path, which no rule fits.  Input columns named like the added ones are
    replaced.
    """
    rules = rules.where("host != '' AND path IS NOT NULL AND verdict IN ('allow', 'block')")
    pages = pages.drop("host", "path", "rule", "verdict")
    located = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    located = located.fillna("", ["host", "path"])
    # Only the shapes that occur among the rules can match: so many host labels, so long a path.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct()
    if shapes.count() > MAX_SHAPES or rules.distinct().count() > MAX_RULES:
        judged = located.join(_best_by_join(located, rules), ["host", "path"], "left")
    else:
        judged = located.withColumn("rule", _best_by_cascade(located, rules, shapes))
    return judged.withColumns({
        "rule": F.substring("rule", 7, MAX_URL_LENGTH),
        "verdict": F.coalesce(F.substring("rule", 1, 5), F.lit(default)),
    })


def _key(verdict: str | Column, host: str | Column, path: str | Column) -> Column:
    """With the verdict in front, a listed key also tells which kind of rule it is.

    "block" sorts after "allow" and so wins between equal rules.
    """
    return F.concat(verdict, F.lit(" "), host, path)


def _best_by_cascade(located: DataFrame, rules: DataFrame, shapes: DataFrame) -> Column:
    """The key of the longest rule that fits, looked up in the scan."""
    keys = [F.when(F.col("host") != "", _key(F.lit(verdict), F.substring_index("host", ".", -shape.labels), F.substring("path", 1, shape.length)))
            for shape in sorted(shapes.collect()) for verdict in ("allow", "block")]
    if not keys:
        return F.lit(None).cast("string")
    listed = rules.select(_key("verdict", "host", "path").alias("key"))
    cascade = FilterCascade(listed, located.select(F.explode(F.array(*keys)).alias("key")))
    fitting = [F.when(cascade.contains(key), F.struct(F.length(key).alias("length"), key.alias("key"))) for key in keys]
    return F.greatest(*fitting)["key"]


def _best_by_join(located: DataFrame, rules: DataFrame) -> DataFrame:
    """host, path and the key of the longest rule that fits (rule), for the distinct URLs that have one."""
    parents = F.expr(r"transform(sequence(1, size(split(host, '\\.'))), n -> substring_index(host, '.', -n))")
    urls = located.where("host != ''").select("host", "path").distinct().select("host", "path", F.explode(parents).alias("parent"))
    rules = rules.select(F.col("host").alias("parent"), F.col("path").alias("start"), "verdict").distinct()
    lengths = rules.select("parent", F.length("start").alias("length")).distinct()
    starts = urls.join(lengths, "parent").where(F.col("length") <= F.length("path")).withColumn("start", F.expr("substring(path, 1, length)"))
    key = _key("verdict", "parent", "start")
    return (starts.join(rules, ["parent", "start"]).groupBy("host", "path")
                  .agg(F.max(F.struct(F.length(key).alias("length"), key.alias("key"))).alias("best"))
                  .select("host", "path", F.col("best.key").alias("rule")))

"""Find catalogued movies whose titles are the same but for case, spacing or a typing error.

Two titles that differ in one code point are equal before and after it.  Every
title therefore names all its places: with the code point there left out, and
with nothing left out.  Titles that name the same place between the same texts
differ there only, so all titles of a place match each other.  No pairs are
compared.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.components import connected_components, stored
from reelrank.session import new_run_dir

# Typing errors are forgiven in titles of at least so many code points.
MIN_LENGTH = 15
# Code points with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Texts are hashed as polynomials in this base, modulo a prime.
BASE, PRIME = 0x1D3F5A7B9C2E4681, (1 << 61) - 1


def plain_title(title: str | None) -> str:
    """The title in NFC, case-folded, without white space."""
    return WHITE_SPACE.sub("", unicodedata.normalize("NFC", title or "").casefold())


def _hashes(codes: list[int]) -> list[int]:
    """The hash of every prefix, the empty one first."""
    return list(accumulate(codes, lambda value, code: (value * BASE + code + 1) % PRIME, initial=0))


def places(title: str) -> Iterator[tuple[int, int]]:
    """(hash of what is before, hash of what is after) each place where a title may differ from another."""
    codes = [ord(c) for c in title]
    before, after = _hashes(codes), _hashes(codes[::-1])[::-1]
    yield from zip(before, after)
    yield from zip(before, after[1:])


def _with_plain_titles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plain = [plain_title(title) for title in batch.column("title").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plain, pa.string())], ["movie_id", "title", "plain"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, plain, digits in zip(*(batch.column(name).to_pylist() for name in ("node", "plain", "digits"))):
            before, after = zip(*places(plain))
            yield pa.RecordBatch.from_arrays(
                [pa.array([node] * len(before), pa.int32()), pa.array([digits] * len(before), pa.int64()),
                 pa.array(before, pa.int64()), pa.array(after, pa.int64())], ["node", "digits", "before", "after"])


def duplicate_movies(movies: DataFrame) -> DataFrame:
    """movie_id, keep_id and title of every movie whose title matches another's.

    ``movies`` has movie_id and title.  Titles match if their plain forms are
    equal, or if both have at least 15 code points and the same ASCII digits
    in order and differ by one inserted, deleted or replaced code point.
    Chains of matches form a group; keep_id is its lowest movie_id.  Null
    titles and those of white space only match none.
    """
    folder = new_run_dir(movies.sparkSession, "duplicate-movies")
    plain = stored(movies.select("movie_id", "title").mapInArrow(_with_plain_titles, "movie_id int, title string, plain string")
                         .where("plain != ''"), f"{folder}/plain")
    titles = stored(plain.groupBy("plain").agg(F.min("movie_id").alias("node"), F.count("*").alias("n")), f"{folder}/titles")
    long = titles.where(F.char_length("plain") >= MIN_LENGTH).select(
        "node", "plain", F.xxhash64(F.regexp_replace("plain", "[^0-9]", "")).alias("digits"))
    at = long.mapInArrow(_places, "node int, digits long, before long, after long")
    lowest = F.min("node").over(Window.partitionBy("digits", "before", "after"))
    links = at.select(F.col("node").alias("a"), lowest.alias("b")).where("a != b").distinct()
    groups = titles.join(connected_components(links), "node", "left").where("n > 1 OR component IS NOT NULL")
    return (plain.join(groups.select("plain", F.coalesce("component", "node").alias("keep_id")), "plain")
                 .select("movie_id", "keep_id", "title"))

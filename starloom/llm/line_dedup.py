"""Near-duplicate lines across a corpus, by MinHash over character shingles.

Built from column functions alone: every distinct line gets a signature, bands of
the signature form buckets, and pairs from one bucket are confirmed by the exact
Jaccard similarity of their shingle sets. Union-find turns links into groups, and
one line of each group stays where it first occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.bitmaps import perhaps_among
from starloom.llm.corpus import stored, table, text_or_empty
from starloom.llm.similar import components, jaccard

LEAST_SIMILARITY = 0.8
#: Characters of a shingle; one starts at every character.
SHINGLE_CHARS = 5
#: 12 bands of 4 hashes find over 99 % of the pairs with similarity 0.8, and few of unlike
#: lines in one language. A band is the hashes that follow one of these marks on the circle
#: of all hashes (multiples of the golden ratio, which spread evenly).
BANDS, BAND_HASHES = 12, 4
MARKS = [(n * 0x9E3779B1) % 2**32 - 2**31 for n in range(1, BANDS + 1)]
#: Lines with more shingles than this count as equally long until they are compared in full.
MOST_SHINGLES = 2**15 - 1
#: 64-bit words of a line's sketch. Up to some 4,000 shingles it tells most unlike lines apart.
SKETCH_WORDS = 16
#: Lines of a bucket that are compared in one go.
ROWS_TOGETHER = 4096
#: Lines of a bucket, in a random order, that each is compared with before all others.
NEIGHBOURS = 32
#: Orders of buckets by which a pair finds the one bucket to be named in.
ORDERS = 6


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank: its document (doc_id, text_key), place, text and digest."""
    text = text_or_empty()
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    return lines.where(F.trim("line") != "").withColumn("item", F.xxhash64("line"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, also where ``use`` reads it in a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(line: Column) -> Column:
    """Hashes of a line's shingles; a shorter line is one shingle.

    Characters are cut from UTF-16, where each has a known place (rare ones beyond
    its 16 bits count as two).
    """

    def hashes(units: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(units) - 2 * SHINGLE_CHARS + 1, F.lit(1)), F.lit(2))
        return F.transform(starts, lambda at: F.hash(F.substring(units, at, F.lit(2 * SHINGLE_CHARS))))

    return _with(F.encode(line, "UTF-16BE"), hashes)


def _signed(docs: DataFrame) -> DataFrame:
    """One row per line (item, traits, band_0, ...) with the buckets that it is in.

    ``traits`` are 64 bits that tell most unlike lines of a bucket apart: the number of
    shingles, and four bits of the hash that follows each mark.
    """
    hashed = _lines(docs).select("item", F.sort_array(F.array_distinct(shingle_hashes(F.col("line")))).alias("ordered"))
    with_marks = F.sort_array(F.concat("ordered", F.array(*map(F.lit, MARKS))))
    circle = F.concat("ordered", F.slice("ordered", 1, BAND_HASHES))
    marked = hashed.select("item", F.size("ordered").alias("size"), circle.alias("circle"), with_marks.alias("with_marks"))
    # Each in a column of its own: Spark compiles these, but not what stands in a loop over the marks.
    places = [(F.array_position("with_marks", F.lit(mark)).cast("int") - n).alias(f"place_{n}") for n, mark in enumerate(sorted(MARKS))]
    placed = marked.select("item", "size", "circle", *places)
    traits = F.shiftleft(F.least("size", F.lit(MOST_SHINGLES)).cast("long"), 4 * BANDS)
    for n in range(BANDS):
        bits = F.get("circle", F.col(f"place_{n}") - 1).bitwiseAND(F.lit(15)).cast("long")
        traits = traits.bitwiseOR(F.shiftleft(bits, 4 * n))
    keys = [F.xxhash64(F.lit(n), F.slice("circle", F.col(f"place_{n}"), F.lit(BAND_HASHES))).alias(f"band_{n}") for n in range(BANDS)]
    return placed.select("item", traits.alias("traits"), *keys)


def _perhaps_alike(a: Column, b: Column, least: float) -> Column:
    """Whether the traits of two lines of one bucket allow a similarity of ``least``.

    Sizes decide exactly. Of the hashes after the marks, half must agree; of lines with
    a similarity of 0.8, about one pair in 500 has fewer.
    """
    sizes = [F.shiftrightunsigned(traits, 4 * BANDS) for traits in (a, b)]
    differ = a.bitwiseXOR(b)
    for step in (1, 2):  # the lowest of four bits says whether any of them differs
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, step))
    apart = F.bit_count(differ.bitwiseAND(F.lit(sum(1 << 4 * n for n in range(BANDS)))))
    return (F.least(*sizes) >= least * F.greatest(*sizes)) & (apart <= BANDS // 2)


def _wanted(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The lines of ``docs`` that may be among the stored ``items``; most others never leave their task."""
    return perhaps_among(_lines(docs), F.col("item"), items, F.col("item"))


def _texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The stored lines (item, line) of the stored ``items``, each once."""
    texts = _wanted(docs, items).select("item", "line").join(items, "item", "left_semi").groupBy("item").agg(F.first("line").alias("line"))
    return stored(texts, "line-texts")


def _links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of lines whose whole shingle sets have a similarity of ``least``."""
    # Lines take a fraction of their shingles' room, so these are made anew for each pair.
    left, right = (texts.select(F.col("item").alias(name), F.col("line").alias(f"line_{name}")) for name in ("a", "b"))
    sets = [F.array_distinct(shingle_hashes(F.col(f"line_{name}"))) for name in ("a", "b")]
    # Stored before the filter: Spark would compute the sets several times in a filter, but once in a column.
    compared = stored(pairs.join(left, "a").join(right, "b").select("a", "b", jaccard(*sets).alias("similarity")), "line-similarities")
    return compared.where(F.col("similarity") >= least).select("a", "b")


def _sketches(texts: DataFrame) -> DataFrame:
    """One row (item, shingles, sketch_0, ...) per line: how many shingles it has, and a bit for each place that an odd number of them falls on.

    Two lines' sketches differ in at most as many bits as their sets in shingles.
    """
    shingles = texts.select("item", F.explode(F.array_distinct(shingle_hashes(F.col("line")))).alias("hash"))
    word = F.shiftright("hash", 6).bitwiseAND(F.lit(SKETCH_WORDS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("hash").bitwiseAND(F.lit(63)))
    placed = shingles.select("item", word.alias("word"), bit.alias("bit"))
    words = [F.bit_xor(F.when(F.col("word") == n, F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(f"sketch_{n}") for n in range(SKETCH_WORDS)]
    return placed.groupBy("item").agg(F.count(F.lit(1)).alias("shingles"), *words)


def _sketches_allow(least: float) -> Column:
    """Whether the sketches of two lines (columns ending in _a and _b) allow a similarity of ``least``; never false if they have it."""
    apart = reduce(add, (F.bit_count(F.col(f"sketch_{n}_a").bitwiseXOR(F.col(f"sketch_{n}_b"))) for n in range(SKETCH_WORDS)))
    # A tiny slack, since both sides are rounded.
    return apart * (1 + least) <= (1 - least) * (F.col("shingles_a") + F.col("shingles_b")) + 1e-6


def _mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``members`` (key, item, ...) of buckets that hold several groups, with their group and part.

    A large bucket is cut into parts, and each pair of parts is one key of a join, so it
    is work for many tasks.
    """
    placed = members.join(groups, "item", "left").withColumn("group", F.coalesce("component", "item")).drop("component")
    mixed = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    parts = F.ceil(F.col("n") / ROWS_TOGETHER).cast("int")
    dealt = placed.join(mixed.select("key", parts.alias("parts")), "key").withColumn("part", F.pmod(F.xxhash64("item"), "parts").cast("int"))
    return stored(dealt, "mixed-buckets")


def _with_partners(dealt: DataFrame, least: float) -> DataFrame:
    """The stored items of mixed buckets that have a partner of another group with fitting traits."""
    asking = dealt.select("key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), *(F.col(c).alias(f"{c}_a") for c in ("item", "traits", "group")))
    other = dealt.select("key", "part", *(F.col(c).alias(f"{c}_b") for c in ("traits", "group")))
    fits = (F.col("group_a") != F.col("group_b")) & _perhaps_alike(F.col("traits_a"), F.col("traits_b"), least)
    found = asking.join(other, (asking["key"] == other["key"]) & (asking["part"] == other["part"]) & fits, "left_semi")
    return stored(found.select(F.col("item_a").alias("item")).distinct(), "needed-lines")


def _may_be_similar(least: float) -> Column:
    """Whether two lines (columns ending in _a and _b) are in different groups and may be similar by traits and sketches."""
    return (F.col("group_a") != F.col("group_b")) & _perhaps_alike(F.col("traits_a"), F.col("traits_b"), least) & _sketches_allow(least)


def _named(pairs: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of ``item_a`` and ``item_b``, stored."""
    return stored(pairs.select(F.greatest("item_a", "item_b").alias("a"), F.least("item_a", "item_b").alias("b")).distinct(), "line-pairs")


def _pairs_of_neighbours(sketched: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of different groups that may be similar, of each line and the next few of its bucket in a random order."""
    told = [c for c in sketched.columns if c not in ("key", "part", "parts")]
    following = Window.partitionBy("key", "part").orderBy(F.xxhash64("item"), "item").rowsBetween(1, NEIGHBOURS)
    met = sketched.select(*(F.col(c).alias(f"{c}_a") for c in told), F.collect_list(F.struct(*told)).over(following).alias("others"))
    pairs = met.withColumn("other", F.explode("others")).select(*(f"{c}_a" for c in told), *(F.col("other")[c].alias(f"{c}_b") for c in told))
    return _named(pairs.where(_may_be_similar(least)))


def _named_here() -> Column:
    """Whether a pair (columns ending in _a and _b) is to be named in this bucket.

    ``low_0``, ... are the smallest hashes of a line's buckets in several orders, and
    ``here_0``, ... those of this bucket. A pair is named in the first one that is the
    smallest for both; if there is none, in every bucket that it shares.
    """
    named = F.lit(True)
    for n in reversed(range(ORDERS)):
        named = F.when(F.col(f"low_{n}_a") == F.col(f"low_{n}_b"), F.col(f"low_{n}_a") == F.col(f"here_{n}_a")).otherwise(named)
    return named


def _pairs_across_groups(sketched: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of different groups that share a mixed bucket and may be similar by traits and sketches."""
    here = [F.xxhash64("key", F.lit(n)).alias(f"here_{n}") for n in range(ORDERS)]
    lows = sketched.select("item", *here).groupBy("item").agg(*(F.min(f"here_{n}").alias(f"low_{n}") for n in range(ORDERS)))
    ordered = sketched.join(lows, "item")
    told = [c for c in ordered.columns if c not in ("key", "part", "parts")]
    one = ordered.select("key", F.col("part").alias("p"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("q"), *(c.alias(f"here_{n}_a") for n, c in enumerate(here)), *(F.col(c).alias(f"{c}_a") for c in told))
    other = ordered.select("key", F.explode(F.sequence(F.lit(0), "part")).alias("p"), F.col("part").alias("q"), *(F.col(c).alias(f"{c}_b") for c in told))
    same = [one[name] == other[name] for name in ("key", "p", "q")]
    once = (one["p"] < one["q"]) | (F.col("item_a") < F.col("item_b"))
    return _named(one.join(other, [*same, once, _may_be_similar(least), _named_here()]))


def line_groups(docs: DataFrame, least: float = LEAST_SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Distinct lines (item, copies) and the groups (item, component) of near duplicates among them.

    All members of a bucket are compared with its first, which unites most groups. Those
    that are in different groups after that are compared with one another: first by traits,
    then by sketches, which only lines with a likely partner get, and at last in full.
    A few neighbours come before all others. They unite most of what is left of a large
    group, whose pairs would grow with the square of its size.
    """
    bands = [f"band_{n}" for n in range(BANDS)]
    # Copies of a line combine in the task that reads them; their traits and bands are the same.
    distinct = stored(_signed(docs).groupBy("item").agg(F.count(F.lit(1)).alias("copies"), *(F.max(c).alias(c) for c in ("traits", *bands))), "lines")
    bucket = Window.partitionBy("key").orderBy("item")
    placed = distinct.select("item", "traits", F.explode(F.array(*bands)).alias("key"))
    firsts = [F.first(c).over(bucket).alias(f"first_{c}") for c in ("item", "traits")]
    members = stored(placed.select("key", "item", "traits", *firsts).where("item > first_item"), "bucket-members")
    near_first = members.where(_perhaps_alike(F.col("traits"), F.col("first_traits"), least))
    pairs = stored(near_first.select(F.col("item").alias("a"), F.col("first_item").alias("b")).distinct(), "line-pairs")
    needed = stored(pairs.select("a").union(pairs.select("b")).distinct(), "needed-lines").withColumnRenamed("a", "item")
    links = _links(pairs, _texts(docs, needed), least)
    dealt = _mixed_buckets(members, stored(components(links), "first-groups"))
    texts = _texts(docs, _with_partners(dealt, least))
    sketched = stored(dealt.join(_sketches(texts), "item"), "sketched-buckets")
    links = links.union(_links(_pairs_of_neighbours(sketched, least), texts, least))
    still_mixed = _mixed_buckets(sketched.drop("group", "parts", "part"), stored(components(links), "second-groups"))
    across = _links(_pairs_across_groups(still_mixed, least), texts, least)
    return distinct.select("item", "copies"), components(links.union(across))


def repeated_lines(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Places of the lines to remove: (doc_id, text_key, places), one row per document that has any.

    Lines are one when equal, or linked by a Jaccard similarity of their shingles
    of at least ``least``. The first stays, by doc_id (null first), text and place.
    Blank lines are no duplicates.
    """
    lines, groups = line_groups(docs, least)
    affected = lines.join(groups, "item", "left").where("copies > 1 or component is not null").select("item", F.coalesce("component", "item").alias("group"))
    affected = stored(affected, "affected-lines")
    occurrences = stored(_wanted(docs, affected).select("item", "doc_id", "text_key", "place").join(affected, "item").drop("item"), "line-places")
    where = F.struct("doc_id", "text_key", "place")
    firsts = stored(occurrences.groupBy("group").agg(F.min(where).alias("first")), "first-lines")
    removed = occurrences.join(firsts, "group").where(where != F.col("first"))
    return removed.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("place")).alias("places"))


def without_repeated_lines(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``docs`` with its other columns and ``text`` less the lines of ``repeated_lines``."""
    removed = repeated_lines(docs, least).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("places").alias("_places"))
    joined = docs.join(removed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text_or_empty()) == F.col("_key")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains("_places", place)), "\n")
    return joined.withColumn("text", F.when(F.col("_places").isNull(), F.col("text")).otherwise(kept)).select(docs.columns)


def repeated_lines_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of lines and the places of those that repeat another line."""
    docs = table(spark, folder, "documents")
    text = text_or_empty()
    removed = repeated_lines(docs).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "places")
    sizes = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.size(F.split(text, "\n")).cast("long").alias("n_lines"))
    places = F.coalesce("places", F.expr("cast(array() as array<int>)"))
    return sizes.join(removed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select(
        "doc_id", "n_lines", F.size(places).cast("long").alias("n_removed"), places.alias("removed_places")
    )

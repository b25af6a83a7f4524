"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Two collections of eight bands (three minima each) are computed for a set of shingles. Every
pair of a band of the first and one of the second is a key, so 64 tables need 48 minima
instead of 384. Documents that share a key are candidates. All pairs of a bucket are compared
unless it is large. Members of a large bucket are first compared with its hubs, the members that
share the most keys with others, which joins most copies of one text. Members outside the largest
component of their bucket then meet a few of that component, at most twice. Those that are still in
different components meet again by their rarest shingles, in a way that loses no link between
them; each is compared with the closest one first, and with others only if it stays apart. Candidates are confirmed on their full sets and linked documents are joined into
components. Texts with equal sets count as one until the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved

PAIRED_BUCKET = 24           # largest bucket in which every pair is compared
SLOTS = 1 << 25
HUBS = 2                     # members that all others of a larger bucket are compared with first
MEETINGS = 2                 # most times that outsiders of a bucket meet its largest component
BAND_HASHES = 3              # minima joined into one band
SKETCH_LONGS = 16            # longs of a parity sketch
BANDS = 8                    # bands in each of the two collections; BANDS ** 2 table keys


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


SALTS = _mixed(np.arange(1, 2 * BANDS * BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z in lower case.

    A text of fewer words is one shingle; without a word the set is empty.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(runs)]
    runs = np.sort(_mixed(runs + np.uint64(size)))
    return runs[np.append(True, runs[1:] != runs[:-1])] if len(runs) else runs


def table_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of a set in the tables: every pair of a band of the first collection of
    minima and one of the second."""
    minima = np.empty(len(SALTS), np.uint64)
    for i, salt in enumerate(SALTS):
        minima[i] = (shingles * salt).min()
    bands = np.zeros(2 * BANDS, np.uint64)
    for column in minima.reshape(2 * BANDS, BAND_HASHES).T:
        bands = _mixed(bands + column)
    pairs = np.arange(BANDS * BANDS, dtype=np.uint64)
    return _mixed(_mixed(np.repeat(bands[:BANDS], BANDS) + pairs) + np.tile(bands[BANDS:], BANDS))


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets) and keys of each document."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingle_set(text, size)
                rows.append((doc_id, len(found), xxhash.xxh3_128_hexdigest(found.tobytes()),
                             table_keys(found).view(np.int64) if len(found) else []))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "keys"])

    return docs.mapInPandas(sign, "doc_id long, n_shingles long, set_id string, keys array<long>")


def _candidates(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a < b) of (id, keys) rows to compare first, and the members (key, id) of
    the buckets in which these are not all pairs."""
    keys = signed.select("id", F.explode("keys").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(keys.join(sizes, "key"), "near-buckets")
    small = shared.where(F.col("n") <= PAIRED_BUCKET).groupBy("key").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    small = small.select(F.posexplode("ids").alias("i", "a"), "ids").select(
        "a", F.explode(F.slice("ids", F.col("i") + 2, PAIRED_BUCKET)).alias("b"))
    large = shared.where(F.col("n") > PAIRED_BUCKET)
    weights = large.groupBy("id").agg(F.sum("n").alias("weight"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("weight"), "id"))
    hubs = large.join(weights, "id").withColumn("rank", rank).where(
        F.col("rank") <= HUBS).select("key", F.col("id").alias("hub"))
    met = large.join(hubs, "key").where("id != hub").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    return small.union(met).distinct(), large.select("key", "id")


def _slots(ids: DataFrame) -> np.ndarray:
    """A bitmap of the remainders of ``ids`` by SLOTS: 4 MB whatever their number.

    It picks the documents whose sets are needed where they are read, so that no other text
    is shuffled. When it fills up, more sets are made than needed.
    """
    slot = F.pmod("id", F.lit(SLOTS))
    words = ids.groupBy(F.shiftright(slot, 15).cast("int").alias("word")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(0x7FFF))).alias("bits")).collect()
    bitmap = np.zeros((SLOTS >> 15, 4096), np.uint8)
    for word, bits in words:
        bitmap[word] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of ``shingles`` fell on them, as 64-bit integers.

    Shared shingles cancel out between two sketches, so two sets differ in at least as many
    shingles as their sketches differ in bits.
    """
    odd = np.bincount(shingles % (64 * SKETCH_LONGS), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shingle_sets(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The full set of every document in ``pairs``, as packed 32-bit hashes, and its parity
    sketch: id, shingles, sketch."""
    wanted = _slots(pairs.select(F.explode(F.array("a", "b")).alias("id")))

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = batch["doc_id"].to_numpy() % SLOTS
            batch = batch[(wanted[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1]
            if batch.empty:
                continue
            sets = [np.unique((shingle_set(t, size) >> np.uint64(16)).astype("<u4"))
                    for t in batch["text"]]
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": [x.tobytes() for x in sets],
                                "sketch": [parity_sketch(x) for x in sets]})

    return saved(docs.where("doc_id is not null").mapInPandas(
        collect, "id long, shingles binary, sketch array<long>").dropDuplicates(["id"]), "near-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full sets share at least ``percent`` of their union."""
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
            both = np.sort(np.concatenate((x, y)))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            found.append(100 * shared >= percent * (len(both) - shared))
        return pd.Series(found, dtype=bool)

    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(alike("a_set", "b_set")).drop(
        "a_set", "b_set")


def _in_split_buckets(large: DataFrame, labels: DataFrame) -> DataFrame:
    """The members (key, id, component) of the buckets that hold several components, with the
    component that most members of the bucket are in as ``main``."""
    members = saved(large.join(labels, "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component")), "near-labelled")
    split = members.groupBy("key", "component").count().groupBy("key").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        F.count("*").alias("parts")).where("parts > 1")
    return members.join(split.drop("parts"), "key")


def _meetings(members: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each member outside the main component of its bucket and HUBS members of
    that component; other ones in every ``turn``."""
    rank = F.row_number().over(Window.partitionBy("key").orderBy(
        F.xxhash64("id", F.lit(turn)), "id"))
    hubs = members.where("component = main").withColumn("rank", rank).where(
        F.col("rank") <= HUBS).select("key", F.col("id").alias("hub"))
    return members.where("component != main").join(hubs, "key").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _open_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, differing) that can still link ``members`` of large buckets in different
    components, with the number of bits in which their parity sketches differ.

    Sets that share ``percent`` of their union have a shingle in common among the first of
    each, rarest first, that are more than the set can lack. Where that shingle is rare, all
    pairs that have it are returned. Two sets with only common shingles in common are at least
    as much like the smallest set with the same common shingles as the other, so a comparison
    with these smallest sets joins them. Pairs within a component are left out, and so are
    those whose sizes or parity sketches rule a link out.
    """
    members = members.select("id", "component").distinct()

    @F.pandas_udf("array<int>")
    def unpacked(packed: pd.Series) -> pd.Series:
        return packed.map(lambda x: np.frombuffer(x, "<i4"))

    rows = saved(members.join(sets, "id").select(
        "id", "component", F.explode(unpacked("shingles")).alias("shingle")), "near-open")
    spread = rows.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = rows.join(spread, "shingle").groupBy("id", "component").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked")).join(
        sets.select("id", "sketch"), "id")
    common = F.filter("ranked", lambda x: x["n"] > PAIRED_BUCKET)
    size = F.size("ranked")
    ranked = saved(ranked.select(
        "id", "component", "sketch", size.alias("size"), F.size(common).alias("n_common"),
        F.xxhash64(common["shingle"]).alias("common"),
        F.slice("ranked", 1, F.floor(size * (100 - percent) / 100).cast("int") + 1).alias("first")),
        "near-ranked")
    keys = ranked.select("*", F.inline("first")).drop("first").where("n > 1")
    smallest = ranked.groupBy("common").agg(F.min(F.struct("size", "id"))["id"].alias("id"))
    other = lambda rows: rows.select("shingle", *(
        F.col(c).alias(f"other_{c}") for c in ("id", "component", "sketch", "size", "n_common")))
    differing = reduce(add, (F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("other_sketch")[k]))
                             for k in range(SKETCH_LONGS)))
    apart = (F.col("component") != F.col("other_component")) & (
        (100 + percent) * differing <= (100 - percent) * (F.col("size") + F.col("other_size")))
    rare = keys.where(F.col("n") <= PAIRED_BUCKET)
    near_sizes = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    rare = rare.join(other(rare), "shingle").where(
        apart & near_sizes & (F.col("id") < F.col("other_id")))
    often = keys.where(F.col("n") > PAIRED_BUCKET)
    enough = (100 + percent) * F.least("n_common", "other_n_common") >= percent * (
        F.col("size") + F.col("other_size"))
    smallest = often.join(smallest, "id", "left_semi")
    often = often.join(other(smallest), "shingle").where(apart & enough)
    return rare.unionByName(often).select(
        F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"),
        differing.alias("differing")).distinct()


def _closest(pairs: DataFrame) -> DataFrame:
    """Of the ``pairs`` of each id, the one whose sketches differ least."""
    best = F.min(F.struct("differing", "a", "b")).alias("best")
    return pairs.select("*", F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(
        best).select("best.a", "best.b").distinct()


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``pairs`` between different components."""
    of = lambda name: labels.select(F.col("id").alias(name), F.col("component").alias(f"{name}_in"))
    return pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").where(
        F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component) from links (a, b).

    Every round an id takes the smallest label among its neighbours' and its own, then the
    label of that label, until nothing changes: a logarithmic number of rounds in practice.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")), "near-links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.min("b"), F.col("a")).alias("component")), "near-labels")
    while True:
        of = lambda name: labels.select(F.col("id").alias(name), F.col("component").alias("label"))
        lower = both.join(of("b"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("label").alias("near"))
        step = labels.join(lower, "id").withColumn("to", F.least("component", "near"))
        step = saved(step.join(of("to"), "to").select(
            "id", F.least("to", "label").alias("component"),
            (F.least("to", "label") < F.col("component")).alias("moved")), "near-labels")
        labels = step.select("id", "component")
        if step.where("moved").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate component of every document of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``shingle_words``-word shingles share at least
    ``percent`` of their union. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, itself included) and kept (it is that document). Texts without a
    word, and rows without a doc_id, are linked with nothing and kept. Rows that repeat a
    doc_id each get their row. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(_signatures(docs, shingle_words), "near-signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    first = saved(linkable.groupBy("set_id").agg(F.min("doc_id").alias("id")), "near-sets-first")
    unique = linkable.join(first, "set_id").where("doc_id = id").dropDuplicates(["id"]).select(
        "id", "keys")
    pairs, large = _candidates(unique)
    pairs = saved(pairs, "near-pairs")
    sets = _shingle_sets(pairs, docs, shingle_words)
    links = saved(_confirmed(pairs, sets, percent), "near-confirmed")
    found = components(links)

    def link(pairs: DataFrame) -> bool:
        """Joins the components of those ``pairs`` that are alike; whether there are any."""
        nonlocal links, found
        more = saved(_confirmed(pairs, sets, percent), "near-confirmed")
        if more.isEmpty():
            return False
        links = links.union(more)
        found = components(links)
        return True

    # Components only grow, so a bucket that lies in one of them needs no further look.
    split = saved(_in_split_buckets(large, found), "near-members")
    for turn in range(MEETINGS):
        if not link(_meetings(split, turn)):
            break
        split = saved(_in_split_buckets(split.select("key", "id"), found), "near-members")
    rest = saved(_open_pairs(split, sets, percent), "near-open-pairs")
    link(_closest(rest))
    link(_apart(rest, found))
    classes = first.join(found, "id", "left").select(
        F.col("set_id").alias("of_set"), F.coalesce("component", "id").alias("component"))
    known = (F.col("set_id") == F.col("of_set")) & F.col("doc_id").isNotNull()
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "set_id").join(classes, known, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))

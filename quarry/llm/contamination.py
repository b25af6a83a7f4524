"""Benchmark passages in documents, found by winnowing.

Both sides are cut into windows of ten words (an item of fewer words is one window). The least
hash of the shorter word runs in a window is its fingerprint: equal windows have equal
fingerprints, and neighbouring windows mostly share theirs, so a text needs few. Documents and
benchmark meet by fingerprint; every hit is then extended to the windows around it, which are
compared by hashes of all their words. So each shared span of ten words or more is found.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.pinning import pin_columns
from quarry.llm.common import saved

SPAN = 10                          # words in a window
BROADCAST_ROWS = 2_000_000         # most fingerprints or windows that are sent to every executor

# Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def _words(text: Column) -> Column:
    spaced = F.translate(text, SEPARATORS + ascii_uppercase,
                         " " * len(SEPARATORS) + ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def _runs(values: Column, length: int, combine) -> Column:
    """``combine`` of every run of ``length`` neighbours in the array ``values``.

    Reads single elements, as ``slice`` within the loop would copy the whole array each time.
    """
    if length == 1:
        return values
    starts = F.slice(values, 1, F.greatest(F.size(values) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: combine(
        x, *(F.get(values, i + k) for k in range(1, length))))


def fingerprints(texts: DataFrame, span: int) -> DataFrame:
    """The winnowed fingerprints of ``texts`` (text and any other columns) for windows of
    ``span`` words: one row for neighbouring windows with the same one.

    Replaces text by span, fingerprint, start (of the first window, in words from 0) and
    windows (a hash of each of these windows).
    """
    run = (span + 1) // 2
    rest = span - run
    hashes = F.transform(_words(F.col("text")), lambda word: F.xxhash64(word))
    rows = pin_columns(texts, _words=hashes).drop("text")
    rows = pin_columns(rows, _runs=_runs(F.col("_words"), run, F.xxhash64)).drop("_words")
    rows = pin_columns(rows, _least=_runs(F.col("_runs"), rest + 1, F.least))
    starts = F.filter(F.transform("_least", lambda x, i: F.when(
        (i == 0) | (x != F.get("_least", i - 1)), i)), lambda i: i.isNotNull())
    rows = pin_columns(rows, _starts=starts)
    end = lambda i: F.coalesce(F.get("_starts", i + 1), F.size("_least"))
    # Two runs hold all words of a window: its first and its last ones.
    window = lambda k: F.xxhash64(F.get("_runs", k), F.get("_runs", k + rest))
    found = F.transform("_starts", lambda start, i: F.struct(
        F.lit(span).alias("span"), F.get("_least", start).alias("fingerprint"), start.alias("start"),
        F.transform(F.sequence(start, end(i) - 1), window).alias("windows")))
    return rows.select(*(c for c in texts.columns if c != "text"), F.inline(found))


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcasting if it has at most BROADCAST_ROWS rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _covered(windows: Column) -> Column:
    """Number of words in the union of ``windows``, structs that begin with start and span."""
    def add(so_far: Column, window: Column) -> Column:
        end = window["start"] + window["span"]
        new = end - F.greatest(so_far["end"], window["start"])
        return F.struct((so_far["words"] + F.greatest(new, F.lit(0))).alias("words"),
                        F.greatest(so_far["end"], end).alias("end"))
    return F.aggregate(F.array_sort(windows), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
                       add, lambda total: total["words"])


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """How much of every document of ``docs`` (doc_id, text) occurs in ``benchmark`` (item_id, text).

    Words are runs of letters and digits, A-Z in lower case. Returns per row of ``docs``: doc_id,
    n_words, n_hit (words inside a window of ``span`` words that an item has too), n_items (items
    with such windows), items_sha256 (of their ids as text, sorted and comma-joined) and
    contaminated (n_hit > 0). An item of fewer words is one window. Texts that are null or
    without a word have no windows. Items that repeat an id count once; items without an id mark
    words but are not listed. Documents that repeat a doc_id each get their row. An empty
    benchmark leaves every document clean. Other columns are ignored.
    """
    words = F.size(_words(F.col("text"))).cast("long")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text",
                             F.least(words, F.lit(span)).cast("int").alias("length")).where("length > 0")
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    # Equal texts have the same windows, so results are found per text.
    docs = docs.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("text_id"))
    texts = docs.select("text_id", "text")
    empty = F.sha2(F.lit("").cast("binary"), 256)
    listed = docs.select("doc_id", "text_id", words.alias("n_words"))
    if not lengths:
        return listed.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast(
            "long").alias("n_items"), empty.alias("items_sha256"), F.lit(False).alias("contaminated"))
    known = hits = None
    for length in lengths:
        of_items = fingerprints(items.where(F.col("length") == length).drop("length"), length)
        known = of_items if known is None else known.union(of_items)
    known = saved(known.select("item_id", "span", "fingerprint", F.explode("windows").alias("window")),
                  "benchmark-windows")
    prints = _small(known.select("span", "fingerprint").distinct())
    for length in lengths:
        of_docs = fingerprints(texts, length).join(prints, ["span", "fingerprint"], "left_semi")
        hits = of_docs if hits is None else hits.union(of_docs)
    near = hits.select("text_id", "span", "fingerprint", "start",
                       F.posexplode("windows").alias("i", "window"))
    windows = _small(known.select("span", "fingerprint", "window").distinct())
    same = near.join(windows, ["span", "fingerprint", "window"], "left_semi").select(
        "text_id", F.struct((F.col("start") + F.col("i")).alias("start"), "span", "fingerprint",
                            "window").alias("hit"))
    shared = same.groupBy("text_id").agg(F.collect_set("hit").alias("hits"))
    places = F.array_sort(F.array_distinct(F.transform("hits", lambda h: F.struct(
        h["span"].alias("span"), h["fingerprint"].alias("fingerprint"), h["window"].alias("window")))))
    # Texts that share the same windows, such as copies, also share their items.
    shared = saved(pin_columns(shared, windows=places).select(
        "text_id", _covered(F.col("hits")).cast("long").alias("n_hit"), "windows",
        F.md5(F.to_json("windows").cast("binary")).alias("windows_id")), "contaminated-texts")
    classes = shared.dropDuplicates(["windows_id"]).select("windows_id", F.inline("windows"))
    of_class = classes.join(known, ["span", "fingerprint", "window"]).groupBy("windows_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("items")).select(
        "windows_id", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"))
    found = shared.drop("windows").join(of_class, "windows_id")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return listed.join(found, "text_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("items_sha256", empty).alias("items_sha256"), (n_hit > 0).alias("contaminated"))

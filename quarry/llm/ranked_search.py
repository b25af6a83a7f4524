"""Ranked lexical search by accumulator-limited term-at-a-time evaluation.

Spark first counts the queries' terms in every document; from these rows come the statistics of
the whole collection. Each task then evaluates all queries over one block of documents at a time:
terms are added rarest first, and each document that a term brings gets an accumulator. Once what
the other terms can still add is less than the kth best partial score, no new document can reach
the top, so the remaining terms only complete the scores of those that have one. The best
documents of all blocks are merged. Scores are whole numbers and exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved

QUERY_BYTES = 16 << 20           # query text evaluated at a time: it is sent to every executor
BLOCK_POSTINGS = 4_000_000       # postings that a task evaluates at a time, about 100 MB
NO_ID = np.iinfo(np.int64).max   # stands for a missing doc_id, which comes last among equals

# In UTF-8: A-Z become lower-case, all else in ASCII but digits and letters becomes a space.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of ``text``: runs of digits, letters and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


def _count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document its doc_id, length in terms, and which of ``terms`` occur how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                known = Counter(map(terms.get, words))
                known.pop(None, None)
                lengths.append(len(words))
                found.append(list(known.keys()))
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


def _top(scores: np.ndarray, ids: np.ndarray, live: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` best ``live`` documents: highest scores, then smallest ids."""
    live = live[scores[live] > 0]
    if len(live) > k:
        live = live[scores[live] >= np.partition(scores[live], -k)[-k]]
    return live[np.lexsort((ids[live], -scores[live]))][:k]


def _evaluate(query: list[tuple[int, int]], postings: dict, scores: np.ndarray, k: int) -> np.ndarray:
    """Add up the scores of the documents that can be among the ``k`` best for ``query``, pairs
    of term and weight with the rarest first; returns their places in ``scores``."""
    parts = [(*postings[term], weight) for term, weight in query if term in postings]
    left = sum(weight * most for _, _, most, weight in parts)
    live = np.empty(0, np.int64)
    kth, limited = 0, False
    for places, values, most, weight in parts:
        if not limited and len(live) >= k:
            kth = int(np.partition(scores[live], -k)[-k])
            limited = left < kth
        if limited:
            known = scores[places] > 0
            places, values = places[known], values[known]
        elif weight:
            live = np.concatenate((live, places[(scores[places] == 0) & (values > 0)]))
        scores[places] += weight * values
        left -= weight * most
    return live


def _search_blocks(counted: DataFrame, queries: list[list[tuple[int, int]]], documents: int,
                   length: int, k: int) -> DataFrame:
    """(query, doc_id, score): the ``k`` best documents of each block for every query."""
    def best(block: pa.Table) -> pa.RecordBatch:
        ids = block["doc_id"].fill_null(NO_ID).to_numpy()
        lists = block["terms"].combine_chunks()
        terms = lists.flatten().to_numpy()
        tf = block["counts"].combine_chunks().flatten().to_numpy()
        sizes = np.diff(lists.offsets.to_numpy())
        places = np.repeat(np.arange(len(ids)), sizes)
        norms = 75 + 25 * block["length"].to_numpy() * documents // length
        values = 1_000_000_000 * tf // (1000 * tf + 12 * norms[places])
        order = np.argsort(terms, kind="stable")
        cuts = np.flatnonzero(np.diff(terms[order], prepend=-1, append=-1))
        postings = {}
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            of_term = order[start:end]
            postings[int(terms[of_term[0]])] = (places[of_term], values[of_term],
                                                int(values[of_term].max()))
        scores = np.zeros(len(ids), np.int64)
        rows = [[], [], []]
        for number, query in enumerate(queries):
            live = _evaluate(query, postings, scores, k)
            top = _top(scores, ids, live, k)
            for column, values_ in zip(rows, (np.full(len(top), number), ids[top], scores[top]),
                                       strict=True):
                column.append(values_)
            scores[live] = 0
        number, found, score = (np.concatenate(column) for column in rows)
        return pa.RecordBatch.from_arrays([
            pa.array(number, pa.int32()), pa.array(found, pa.int64(), mask=found == NO_ID),
            pa.array(score, pa.int64())], ["query", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch["terms"].flatten())
            if postings >= BLOCK_POSTINGS:
                yield best(pa.Table.from_batches(held))
                held, postings = [], 0
        if postings:
            yield best(pa.Table.from_batches(held))

    return counted.mapInArrow(search, "query int, doc_id long, score long")


def _search(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The results of :func:`ranked_documents` for ``items``, rows of item_id and text."""
    spark = docs.sparkSession
    wanted = [Counter(terms_of(item["text"])) for item in items]
    terms = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    counted = saved(_count_terms(docs, terms), "search-terms")
    size = counted.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("length")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = {i: math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * n + 1)))
               for i, n in holding.items()}
    queries = []
    for counts in wanted:
        known = [(terms[t], n) for t, n in counts.items() if terms[t] in weights]
        queries.append([(t, n * weights[t]) for t, n in sorted(known, key=lambda x: (holding[x[0]], x))])
    best = _search_blocks(counted, queries, size["documents"], size["length"], k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)],
                                "query int, item_id long")
    return best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that match each of ``items`` (item_id, text) best.

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by doc_id, without one
    last. A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for the df of N documents
    that hold it; it counts ``1e9 tf div (1000 tf + 12 m)`` times for tf occurrences, where m
    is ``75 + 25 n N div L`` for a document of n of all L terms. Terms that an item repeats count
    each time. Documents that score 0, null texts and empty ones are not listed; documents that
    repeat a doc_id are ranked apart, and so are items. Without documents or items there are no
    rows. Other columns are ignored. Items are evaluated in blocks of QUERY_BYTES of text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    bytes_ = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + bytes_ // QUERY_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(blocks):
        rows = items.where(block == i).collect()
        if rows:
            found = found.union(_search(docs, rows, k))
    return found

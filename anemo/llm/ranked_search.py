"""Ranked lexical search without random access.

Every query term has a list of documents sorted by the term's impact on their score.
The lists are read in step from the top. A document's score then lies between what
has been read of it and that plus the next impact of each list where it has not yet
come up. Reading goes on until no document with an open interval can be among the
best, so membership, ties and scores are exact.

Documents are searched in blocks, side by side on all executors; each block returns
its best for every query, and the best of these are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from anemo.llm.words import plain_words
from anemo.operators.lineage import materialize

#: Characters of queries that are searched together. Their terms go to every executor.
QUERY_CHARS = 1 << 24

#: Entries of impact lists that a task holds at once.
BLOCK_ENTRIES = 1 << 21

#: Entries of each list that are read first; every further read goes twice as deep.
FIRST_READ = 64


@dataclass(frozen=True)
class Corpus:
    """Documents with at least one term, their terms in all, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What ``count`` occurrences of a term add to the score of a document of ``length`` terms."""
        size = 10 + 90 * length * self.documents // self.terms
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * size))


class ImpactLists:
    """The documents of a block by term, highest impact first."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact, self.n_docs = doc[order], impact[order], n_docs
        self.ends = np.searchsorted(term[order], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the block that may be among the ``k`` best with more than 0 and at least ``floor``, with exact scores.

        All documents that tie with the last place are returned.
        """
        at, ends = self.ends[terms], self.ends[terms + 1]
        at, ends = at[at < ends], ends[at < ends]
        low, depth = np.zeros(self.n_docs, np.int64), FIRST_READ
        starts, needed = at.copy(), np.ones(len(at), bool)
        while True:
            for t in np.flatnonzero(needed):
                stop = min(at[t] + depth, ends[t])
                low[self.doc[at[t] : stop]] += self.impact[at[t] : stop]
                at[t] = stop
            following = np.array([self.impact[a] if a < e else 0 for a, e in zip(at, ends)], np.int64)
            least = max(floor, 1, int(np.partition(low, -k)[-k]) if k <= self.n_docs else 1)
            open_lists = np.flatnonzero(following)
            missing = np.full(self.n_docs, following.sum())
            for t in open_lists:
                missing[self.doc[starts[t] : at[t]]] -= following[t]
            able = low + missing >= least
            if not (able & (missing > 0)).any():
                found = np.flatnonzero(able)
                return found, low[found]
            needed[:] = False
            for t in open_lists:  # a list that has already named every able document has nothing to add
                needed[t] = np.count_nonzero(able[self.doc[starts[t] : at[t]]]) < np.count_nonzero(able)
            depth *= 2


def term_index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, its length in terms, and the numbers and counts of the terms that ``numbers`` has."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)
    numbered = T.ArrayType(T.IntegerType())
    fields = [docs.schema["doc_id"], T.StructField("length", T.LongType()), T.StructField("term", numbered), T.StructField("count", numbered)]
    schema = T.StructType(fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, bounds, terms, counts = [], [0], [], []
            for text in batch.column("text"):
                words = plain_words(text.as_py())
                found = Counter(map(known.value.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms += found.keys()
                counts += found.values()
                bounds.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(part, pa.int32())) for part in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(count, schema)


def term_weights(index: DataFrame, n_terms: int) -> Corpus:
    """Corpus counts, and the weight of each query term by the documents that hold it."""
    total = index.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    holding = np.zeros(n_terms, np.int64)
    for row in index.select(F.explode("term").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row[0]] = row[1]
    rarity = [math.floor(1000 * math.log((2 * total[0] + 2) / (2 * df + 1))) for df in holding.tolist()]
    return Corpus(total[0], total[1] or 1, np.array(rarity, np.int64))


def _best_of_blocks(index: DataFrame, corpus: Corpus, queries: list[np.ndarray], k: int) -> DataFrame:
    """For each query the best documents of each task, as (query, doc_id, score)."""
    schema = T.StructType([T.StructField("query", T.IntegerType()), index.schema["doc_id"], T.StructField("score", T.LongType())])
    kinds = to_arrow_schema(schema)
    shared = index.sparkSession.sparkContext.broadcast((corpus, queries))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("term").flatten())
            if size >= BLOCK_ENTRIES:
                yield held
                held, size = [], 0
        if held:
            yield held

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, queries = shared.value
        best = [pa.table({"doc_id": pa.array([], kinds.field("doc_id").type), "score": pa.array([], pa.int64())})] * len(queries)
        for block in blocks(batches):
            table = pa.Table.from_batches(block).combine_chunks()
            ids, length = table["doc_id"], table["length"].to_numpy()
            doc = np.repeat(np.arange(len(ids)), table["term"].combine_chunks().value_lengths().to_numpy())
            term, count = (table[name].combine_chunks().flatten().to_numpy().astype(np.int64) for name in ("term", "count"))
            lists = ImpactLists(doc, term, corpus.impacts(term, count, length[doc]), len(ids), len(corpus.weights))
            for q, terms in enumerate(queries):
                floor = best[q]["score"][-1].as_py() if len(best[q]) == k else 0
                found, scores = lists.best(terms, k, floor)
                both = pa.concat_tables([best[q], pa.table({"doc_id": ids.take(pa.array(found)), "score": scores})])
                order = pc.sort_indices(both, [("score", "descending"), ("doc_id", "ascending")])  # nulls come last
                best[q] = both.take(order[:k])
        for q, rows in enumerate(best):
            yield from rows.add_column(0, "query", pa.array([q] * len(rows), pa.int32())).to_batches()

    return index.where(F.size("term") > 0).mapInArrow(search, schema)


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each query, as item_id, rank (from 1), doc_id and score.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
    A term that few documents hold weighs more; its further occurrences, and those in
    long documents, count less. Equal scores are ranked by ascending doc_id. Only scores
    above 0 count, so a query that is null, blank or without a common term has no rows.
    Rows of ``docs`` that repeat an id are documents of their own, rows of ``queries``
    that do are queries of their own. Queries are taken in parts of bounded length.
    """
    parts = max(1, math.ceil((queries.agg(F.sum(F.length("text"))).first()[0] or 0) / QUERY_CHARS))
    results = []
    for part in range(parts):
        chosen = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").collect()
        results.append(_search_part(docs, chosen, queries.schema["item_id"], k))
    found = results[0]
    for result in results[1:]:
        found = found.unionByName(result)
    return found


def _search_part(docs: DataFrame, chosen: list, item: T.StructField, k: int) -> DataFrame:
    spark = docs.sparkSession
    numbers: dict[bytes, int] = {}
    terms = [np.array([numbers.setdefault(word, len(numbers)) for word in dict.fromkeys(plain_words(row.text))], np.int64) for row in chosen]
    index = materialize(term_index(docs, numbers))
    best = _best_of_blocks(index, term_weights(index, len(numbers)), terms, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item_id", item.dataType)])
    items = spark.createDataFrame([(q, row.item_id) for q, row in enumerate(chosen)], names)
    return ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")

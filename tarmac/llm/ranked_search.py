"""The best documents for each of a set of queries, by a term-frequency score that favours rare terms.

Documents are searched in segments. A segment has one posting list per query term, with the term's
share of the score (its impact) for every document that holds it, and a sparse table that tells
the greatest impact of any stretch of the list in two look-ups. Their sum over a query's terms
bounds the score of every document in an interval. The search opens the intervals of the greatest
bounds first: it scores the document with the greatest single impact and leaves the intervals on
both sides. Once the query's last place scores more than every bound left, the rest is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored
from tarmac.llm.words import text_bytes, word_hashes

#: Bytes of terms, with ASCII letters lowered; a space stands for every other byte.
_TERM_BYTE = np.array([b + 32 * (65 <= b < 91) if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
#: Most postings and documents of a segment, give or take one batch.
_POSTINGS, _DOCS = 1 << 19, 1 << 15
#: Interval ends that one step of a search looks up at most.
_STEP = 1 << 11
#: Most entries of a query's table of places in its posting lists.
_RANKS = 1 << 22
_NO_DOC = 2**63 - 1
#: Level of the sparse table for each length.
_LEVEL = np.maximum(np.frexp(np.arange(_DOCS * 4))[1] - 1, 0)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a column of texts, in order, and each text's first one (with a final end)."""
    data, ends = text_bytes(texts)
    return word_hashes(_TERM_BYTE[data], ends)


@dataclass
class Queries:
    """A block of queries: their ids, the hashes of all their terms in order, and each one's term numbers."""

    ids: list[int | None]
    hashes: np.ndarray
    terms: list[np.ndarray]

    @staticmethod
    def of(rows: list[tuple[int | None, str | None]]) -> Queries:
        """Rows that share an id are one query."""
        hashes, first = term_hashes(pa.array([text for _, text in rows], pa.string()))
        known, number = np.unique(hashes, return_inverse=True)
        held: dict[int | None, list[np.ndarray]] = {}
        for (item, _), a, z in zip(rows, first, first[1:]):
            held.setdefault(item, []).append(number[a:z])
        return Queries(list(held), known, [np.unique(np.concatenate(x)) for x in held.values()])


def _postings(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Each document's length in terms, and which query terms it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.zeros(1 << 20, bool)
        maybe[hashes >> np.uint64(44)] = True
        for b in batches:
            words, first = term_hashes(b.column("text"))
            at = np.flatnonzero(maybe[words >> np.uint64(44)])
            term = np.minimum(np.searchsorted(hashes, words[at]), max(0, len(hashes) - 1))
            at, term = (x[hashes[term] == words[at]] for x in (at, term)) if len(hashes) else (at, term)
            pairs, times = np.unique((np.searchsorted(first, at, side="right") - 1) << 32 | term, return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(len(b) + 1) << 32)
            lists = ([x[a:z].tobytes() for a, z in zip(cuts, cuts[1:])] for x in ((pairs & 0xFFFFFFFF).astype(np.uint32), times.astype(np.uint32)))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(np.diff(first)), *(pa.array(x, pa.binary()) for x in lists)], names=["doc_id", "n", "terms", "times"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_DOC)).alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, n long, terms binary, times binary").where("n > 0")


def _document_frequencies(postings: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each query term; one row per term reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for b in batches:
            total += np.bincount(np.frombuffer(b"".join(b.column("terms").to_pylist()), np.uint32), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "df"])

    df = np.zeros(terms, np.int64)
    for row in postings.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[row.term] = row.df
    return df


class Segment:
    """Posting lists of some documents, ordered by term and document, with their sparse tables.

    Documents with the same most frequent term stand together, ordered by length. Their impacts are
    alike, which keeps the bounds of intervals close to real scores.
    """

    def __init__(self, ids: np.ndarray, n: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray, impact: np.ndarray):
        often = np.zeros(len(ids), np.int64)
        np.maximum.at(often, doc, times << 32 | term)
        order = np.lexsort((n, often & 0xFFFFFFFF))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        key = term << 32 | place[doc]
        order_of = np.argsort(key)
        key, self.impact, self.ids = key[order_of], np.append(impact[order_of], 0), ids[order]
        self.key, self.doc, self.first = key, (key & 0xFFFFFFFF).astype(np.int32), np.searchsorted(key >> 32, np.arange(term.max() + 2))
        table = [np.arange(len(key), dtype=np.int32)]
        while 2 << len(table) - 1 <= np.diff(self.first).max():
            half = 1 << len(table) - 1
            a, b = table[-1], np.append(table[-1][half:], table[-1][-half:])
            table.append(np.where(self.impact[b] > self.impact[a], b, a))
        self.table = np.stack(table)

    def _places(self, terms: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """A function that tells, for each of some documents, where it stands or would stand in the lists of ``terms``."""
        size = len(self.ids) + 1
        if len(terms) * size > _RANKS:
            return lambda docs: np.searchsorted(self.key, (terms << 32) + docs[:, None])
        held = np.zeros((size, len(terms)), np.int32)
        for k, t in enumerate(terms):
            held[self.doc[self.first[t] : self.first[t + 1]] + 1, k] = 1
        held[0] = self.first[terms]
        ranks = np.cumsum(held, axis=0, dtype=np.int32)
        return lambda docs: ranks[docs]

    def peaks(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and size of the greatest impact in each stretch ``low`` to ``high`` of a posting list."""
        size = high - low
        level = _LEVEL[size]
        a, b = self.table[level, np.minimum(low, len(self.key) - 1)], self.table[level, np.maximum(high - (1 << level), 0)]
        x, y = self.impact[a], self.impact[b]
        return np.where(y > x, b, a), np.where(size > 0, np.maximum(x, y), 0)

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Put the documents that belong there into ``best``."""
        terms = terms[terms < len(self.first) - 1]
        if not len(terms):
            return
        places, step = self._places(terms), max(1, _STEP // len(terms))

        def bounded(low: np.ndarray, high: np.ndarray, from_: np.ndarray, to: np.ndarray) -> np.ndarray:
            """Rows of intervals: first and end document, bound and the document to score first."""
            place, top = self.peaks(from_, to)
            first = place[np.arange(len(low)), top.argmax(axis=1)]
            return np.stack([low, high, top.sum(axis=1), self.doc[first]])

        ends = np.array([0]), np.array([len(self.ids)])
        open_ = bounded(*ends, *map(places, ends))
        while True:
            open_ = open_[:, open_[2] >= best.least]
            if not open_.shape[1]:
                return
            if open_.shape[1] > step:
                order = np.argpartition(-open_[2], step)
                now, open_ = open_[:, order[:step]], open_[:, order[step:]]
            else:
                now, open_ = open_, open_[:, :0]
            low, high, _, doc = now
            at, after = places(doc), places(doc + 1)
            best.add(np.where(after > at, self.impact[at], 0).sum(axis=1), self.ids[doc])
            left, right = low < doc, doc + 1 < high
            both = [np.concatenate(x) for x in ((low[left], doc[right] + 1), (doc[left], high[right]), (places(low[left]), after[right]), (at[left], places(high[right])))]
            open_ = np.concatenate([open_, bounded(*both)], axis=1)


class Best:
    """The ``most`` best documents of a query so far; of equal scores the smallest ids."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1  # what a document must score to get a place, if its id is small

    def add(self, score: np.ndarray, doc_id: np.ndarray) -> None:
        good = score >= self.least
        if good.any():
            scores, ids = np.append(self.scores, score[good]), np.append(self.ids, doc_id[good])
            order = np.lexsort((ids, -scores))[: self.most]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.most:
                self.least = int(self.scores[-1])


def _segments(batches: Iterator[pa.RecordBatch], weight: np.ndarray, n_docs: int, n_terms: int) -> Iterator[Segment]:
    """The task's documents as segments, with every posting's impact."""
    held, size, docs = [], 0, 0
    for b in batches:
        # A batch is cut so that no segment grows with it.
        for low in range(0, len(b), 1024):
            part = b.slice(low, 1024)
            ids, n = (part.column(c).to_numpy() for c in ("doc_id", "n"))
            lists = part.column("terms").to_pylist()
            term, times = (np.frombuffer(b"".join(x), np.uint32).astype(np.int64) for x in (lists, part.column("times").to_pylist()))
            doc = np.repeat(np.arange(len(part)), [len(x) // 4 for x in lists])
            longer = 50 + 50 * n * n_docs // n_terms
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * longer[doc]))
            held.append((ids, n, doc + docs, term, times, impact))
            size, docs = size + len(term), docs + len(part)
            if size >= _POSTINGS or docs >= _DOCS:
                if size:
                    yield Segment(*(np.concatenate(x) for x in zip(*held)))
                held, size, docs = [], 0, 0
    if size:
        yield Segment(*(np.concatenate(x) for x in zip(*held)))


def search(docs: DataFrame, items: DataFrame, most: int = 50, block: int = 2_000) -> DataFrame:
    """The ``most`` highest-scoring documents for the text of each item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are
    lowered. A term counts once for an item. Its weight falls with the documents that hold it, its
    share of a score grows with its number in the document and falls with the document's length:
    ``w * (1000000000 * tf div (1000 * tf + 20 * m))``, in whole numbers, with ``w = floor(1000 * ln((2N + 2) /
    (2df + 1)))`` and ``m = 50 + 50 * n * N div L`` for ``n`` of the ``L`` terms of all ``N`` documents that have any.

    Only scores above 0 count; equal ones are ranked by ``doc_id``, missing ids last. Null texts have no
    terms, and items without known terms no rows. Rows that share an ``item_id`` are one item; documents
    that share an id are ranked each. The corpus is read once for every ``block`` of items.
    """
    found = None
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    for part in range(parts := max(1, -(-items.count() // block))):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()  # a block
        here = _search_block(docs, Queries.of([tuple(r) for r in rows]), most)
        found = here if found is None else found.unionByName(here)
    return found


def _search_block(docs: DataFrame, queries: Queries, most: int) -> DataFrame:
    postings = stored(_postings(docs, queries.hashes), "postings")
    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = _document_frequencies(postings, len(queries.hashes))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(x) + 1))) for x in df], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in queries.ids]
        for segment in _segments(batches, weight, n_docs, n_terms):
            for terms, places in zip(queries.terms, best):
                if len(terms):
                    segment.search(terms, places)
        item = pa.array([i for i, x in zip(queries.ids, best) for _ in x.ids], pa.int64())
        doc_id, score = (np.concatenate([np.zeros(0, np.int64), *(getattr(x, k) for x in best)]) for k in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([item, pa.array(doc_id), pa.array(score)], names=["item_id", "doc_id", "score"])

    # Every task leaves its own best; few of them stay once files are read together again.
    tops = stored(postings.mapInArrow(rank, "item_id long, doc_id long, score long"), "search-results")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = tops.withColumn("rank", place).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", F.when(F.col("doc_id") != _NO_DOC, F.col("doc_id")).alias("doc_id"), "score")


#: The same ranking of ``documents`` for the items of ``benchmark`` with ``most`` = 50, as DuckDB SQL.
RANKED_DOCUMENTS_SQL = r"""
WITH term_rows AS (
    SELECT 'd' AS side, row_number() OVER () AS r, doc_id AS id, text FROM documents
    UNION ALL SELECT 'q', item_id, item_id, text FROM benchmark
), counted AS (
    SELECT side, r, id, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, count(*) AS tf
    FROM (SELECT side, r, id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM term_rows)
    GROUP BY ALL
), lengths AS (
    SELECT r, sum(tf)::BIGINT AS n FROM counted WHERE side = 'd' GROUP BY r
), corpus AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM counted, corpus WHERE side = 'd' GROUP BY term
), scores AS (
    SELECT q.id AS item_id, d.r, d.id AS doc_id,
           sum(w * ((1000000000 * d.tf) // (1000 * d.tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
    FROM counted q JOIN counted d ON d.term = q.term AND d.side = 'd' AND q.side = 'q'
    JOIN weights ON weights.term = d.term JOIN lengths ON lengths.r = d.r, corpus
    GROUP BY ALL
)
SELECT item_id, rank::INT AS rank, doc_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM scores WHERE score > 0)
WHERE rank <= 50
"""

"""The best pages for many queries at once, in memory and disk that don't grow with their product.

Common words make most pages match most queries, so pairs of a query and a page are never rows. The
pages are dealt out over a fixed number of slices. The task of a slice reads the queries first, then
its pages in blocks of bounded size, and keeps the best few pages per query. Only these leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

SLICES = 48
#: Queries that one task answers. With more, each slice of pages goes to several tasks.
QUERIES = 100_000
#: Pages, characters and numbers that a task holds at once.
BLOCK_PAGES, BLOCK_TEXT, BLOCK_CELLS = 4096, 1 << 25, 1 << 24
WORD, QUERY, PAGE = 0, 1, 2


def best_pages(words: DataFrame, queries: DataFrame, pages: DataFrame, order: Column, k: int,
               search: Callable[..., "Search"]) -> DataFrame:
    """``(query_id, url_id, score, occurrences)``: the ``k`` best pages per query in each slice, so all of the best are among them.

    ``words`` holds every ``term`` of the queries with its ``weights``, ``queries`` the ``words`` of each
    ``query_id``, ``pages`` the ``texts`` of each ``url_id``, their tokens parted by single spaces. Of
    pages with equal scores those that come first by ``order`` are kept. ``search`` makes the ``Search``;
    what it needs to know of single queries and pages is in their column ``numbers``, if they have one.
    """
    groups = -(-queries.count() // QUERIES) or 1
    group = F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")
    none, every = F.lit(None), F.sequence(F.lit(0), F.lit(SLICES * groups - 1))
    numbers = {rows: (F.col("numbers") if "numbers" in rows.columns else none.cast("array<double>")).alias("numbers")
               for rows in (queries, pages)}
    dealt = pages.select(F.pmod(F.xxhash64("url_id"), F.lit(SLICES)).cast("int").alias("slice"), order.alias("place"),
                         F.col("url_id").alias("id"), F.col("texts").alias("words"), numbers[pages])
    place = none.cast(dealt.schema["place"].dataType).alias("place")
    rows = (
        words.select(F.explode(every).alias("task"), F.lit(WORD).alias("kind"), place, none.cast("long").alias("id"),
                     F.array("term").alias("words"), F.col("weights").alias("numbers"))
        .unionByName(queries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))).select(
            (F.col("slice") + SLICES * group).alias("task"), F.lit(QUERY).alias("kind"), place, F.col("query_id").alias("id"),
            "words", numbers[queries]))
        .unionByName(dealt.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(
            (F.col("slice") + SLICES * F.col("group")).alias("task"), F.lit(PAGE).alias("kind"), "place", "id", "words",
            "numbers")))
    return (rows.repartitionById(SLICES * groups, F.col("task")).sortWithinPartitions("kind", "place")
            .select("kind", "id", "words", "numbers")
            .mapInArrow(lambda batches: _answer(batches, k, search), "query_id long, url_id long, score double, occurrences long"))


def _answer(batches: Iterator[pa.RecordBatch], k: int, search: Callable[..., "Search"]) -> Iterator[pa.RecordBatch]:
    asked, running = [], None
    for batch in batches:
        first = int(np.searchsorted(batch["kind"].to_numpy(), PAGE))
        if first:
            asked.append(batch.slice(0, first))
        if first < batch.num_rows and asked:
            running = running or search(pa.Table.from_batches(asked).combine_chunks(), k)
            running.read(batch.slice(first))
    if running:
        yield from running.found()


def _flat(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays([chunk.flatten() for chunk in column.chunks]) if column.num_chunks else pa.array([])


class Search:
    """The best pages so far for the queries of one task; scores are sums over the words that a page holds."""

    def __init__(self, asked: pa.Table, k: int, averages: Sequence[float] = (), k1: float = 0, b: float = 0, digits: int = 12):
        self.k, self.averages, self.k1, self.b, self.digits = k, np.array(averages), k1, b, digits
        words, queries = (asked.filter(pc.equal(asked["kind"], kind)) for kind in (WORD, QUERY))
        self.words = _flat(words["words"])
        self.weights = _flat(words["numbers"]).to_numpy(zero_copy_only=False).reshape(len(self.words), -1)
        sizes = pc.list_value_length(queries["words"]).to_numpy()
        terms = pc.index_in(_flat(queries["words"]), value_set=self.words).to_numpy(zero_copy_only=False)
        # Queries with more words come first, so those that have an n-th word are the first few.
        order = np.argsort(-sizes, kind="stable")
        self.ids, self.sizes = queries["id"].to_numpy()[order], sizes[order]
        self.terms = np.zeros((len(sizes), max(sizes, default=0)), dtype=np.int64)
        starts = (np.cumsum(sizes) - sizes)[order]
        for n in range(self.terms.shape[1]):
            has = int(np.searchsorted(-self.sizes, -n))
            self.terms[:has, n] = terms[starts[:has] + n]
        # Scores as they are, and rounded, by which pages are compared.
        self.exact, self.scores = np.zeros((len(sizes), k)), np.zeros((len(sizes), k))
        self.places = np.zeros((len(sizes), k), dtype=np.int64)
        self.pages = np.zeros((len(sizes), k), dtype=np.int64)
        self.counts = np.zeros((len(sizes), k), dtype=np.int64)
        self.numbers = _flat(queries["numbers"]).to_numpy(zero_copy_only=False).reshape(len(sizes), -1)[order] if len(sizes) else None
        self.seen = 0

    def read(self, batch: pa.RecordBatch) -> None:
        """Take in more pages, which come in the order in which ties go."""
        texts = batch["words"]
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts.flatten()), 0).to_numpy(zero_copy_only=False)
                         .reshape(batch.num_rows, -1).sum(axis=1, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            # Blocks grow, so that most later pages are compared with good ones already found.
            most = max(16, min(BLOCK_PAGES, max(64, self.seen), BLOCK_CELLS // max(1, len(self.words))))
            full = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK_TEXT, side="right"))
            stop = min(batch.num_rows, start + most, max(start + 1, full))
            self._block(batch.slice(start, stop - start))
            start = stop

    def _block(self, block: pa.RecordBatch) -> None:
        pages, parts = block["id"].to_numpy(), pc.split_pattern(block["words"].flatten(), " ")
        lengths = pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        words = pc.fill_null(pc.index_in(parts.flatten(), value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        table = self.table(words, lengths, block)
        step, rows = max(1, (1 << 17) // len(pages)), self.unanswered()
        for start in range(0, len(rows), step):
            some = rows[start:start + step]
            self._keep(some, self.matches(table, some), pages)
        self.seen += len(pages)

    def unanswered(self) -> np.ndarray:
        """The queries for which a later page can still be among the best."""
        return np.arange(len(self.ids))

    def occurrences(self, row: np.ndarray, page: np.ndarray) -> np.ndarray:
        """How often the phrases just matched stand in these pages; 0 in searches for single words."""
        return np.zeros(len(row), dtype=np.int64)

    def table(self, words: np.ndarray, lengths: np.ndarray, block: pa.RecordBatch) -> np.ndarray:
        """What each word adds to the score of each page of a block; the last row is for no word."""
        pages, texts = block.num_rows, len(lengths)
        fields = texts // pages
        places = np.repeat(np.arange(texts), lengths)
        cells, tf = np.unique((words * texts + places)[words >= 0], return_counts=True)
        word, text = np.divmod(cells, texts)
        page, field = np.divmod(text, fields)
        norm = tf + self.k1 * (1 - self.b + self.b * lengths[text] / self.averages[field])
        part = self.weights[word, field] * tf * (self.k1 + 1) / norm
        return np.bincount(word * pages + page, part, (len(self.words) + 1) * pages).reshape(-1, pages)

    def matches(self, table: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The score of every page of a block for some queries; 0 where it doesn't match."""
        terms, sizes = self.terms[rows], self.sizes[rows]
        total = table[terms[:, 0]]
        for n in range(1, sizes[0]):
            has = int(np.searchsorted(-sizes, -n))
            total[:has] += table[terms[:has, n]]
        return total

    def _rounded(self, scores: np.ndarray) -> np.ndarray:
        unit = 10.0 ** (self.digits - 1 - np.floor(np.log10(scores)))
        return np.rint(scores * unit) / unit

    def _keep(self, rows: np.ndarray, scores: np.ndarray, pages: np.ndarray) -> None:
        """Put pages that beat the last of a query's best in their places; later pages lose ties."""
        least = self.scores[rows, -1] * (1 + 4 * 10.0 ** -(self.digits + 1))
        row, page = np.divmod(np.flatnonzero(scores > least[:, None]), len(pages))
        if not len(row):
            return
        changed, count = np.unique(row), self.occurrences(row, page)
        old, at = np.nonzero(self.scores[rows[changed]])
        old = changed[old]
        at = (rows[old], at)
        new, row = scores[row, page].astype(float), np.concatenate([old, row])
        score = np.concatenate([self.scores[at], self._rounded(new)])
        exact = np.concatenate([self.exact[at], new])
        place = np.concatenate([self.places[at], self.seen + page])
        ids = np.concatenate([self.pages[at], pages[page]])
        count = np.concatenate([self.counts[at], count])
        order = np.lexsort((place, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < self.k
        order, to = order[best], (rows[row[best]], rank[best])
        self.exact[to], self.scores[to], self.places[to] = exact[order], score[order], place[order]
        self.pages[to], self.counts[to] = ids[order], count[order]

    def found(self) -> Iterator[pa.RecordBatch]:
        row, n = np.nonzero(self.scores)
        for start in range(0, len(row), 1 << 16):
            at = (row[start:start + (1 << 16)], n[start:start + (1 << 16)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (self.ids[at[0]], self.pages[at], self.exact[at], self.counts[at])],
                names=["query_id", "url_id", "score", "occurrences"])


class AllWords(Search):
    """The first pages that hold all words of a query.

    With ``numbers``, a page also has to stand at the query's moment: from its first number on and before its second.
    """

    def table(self, words: np.ndarray, lengths: np.ndarray, block: pa.RecordBatch) -> np.ndarray:
        held, page = words >= 0, np.repeat(np.arange(len(lengths)) // (len(lengths) // block.num_rows), lengths)
        table = np.zeros((len(self.words) + 1, block.num_rows), dtype=np.float32)
        table[words[held], page[held]] = 1
        self.stands = block["numbers"].flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1)
        return table

    def matches(self, table: np.ndarray, rows: np.ndarray) -> np.ndarray:
        found = super().matches(table, rows) == self.sizes[rows, None]
        if self.stands.shape[1]:
            moment = self.numbers[rows, :1]
            found &= (self.stands[:, 0] <= moment) & (moment < self.stands[:, 1])
        return found

    def unanswered(self) -> np.ndarray:
        return np.flatnonzero(self.scores[:, -1] == 0)


class Phrases(Search):
    """The best pages that hold the words of a query side by side in one text.

    Beginnings that phrases share are looked up once: the places of each are those of the same words
    but the last, where the last one follows.
    """

    def __init__(self, asked: pa.Table, k: int, **settings):
        super().__init__(asked, k, **settings)
        phrases, self.steps = self.terms.copy(), []
        self.node = phrases[:, 0].copy() if len(phrases) else np.zeros(0, dtype=np.int64)
        for n in range(1, phrases.shape[1]):
            has = int(np.searchsorted(-self.sizes, -n))
            known, self.node[:has] = np.unique(self.node[:has] * len(self.words) + phrases[:has, n], return_inverse=True)
            self.steps.append(known)
            # A word that comes again adds nothing to the score.
            again = (phrases[:has, :n] == phrases[:has, n:n + 1]).any(axis=1)
            self.terms[:has, n][again] = len(self.words)

    def table(self, words: np.ndarray, lengths: np.ndarray, block: pa.RecordBatch) -> np.ndarray:
        text = np.repeat(np.arange(len(lengths)), lengths)
        fields, pages = len(lengths) // block.num_rows, block.num_rows
        place = np.flatnonzero(words >= 0)
        node, self.cells = words[place], []
        for n in range(len(self.steps) + 1):
            if n:
                inside = place + n < len(words)
                place, node = place[inside], node[inside]
                follows = (text[place + n] == text[place]) & (words[place + n] >= 0)
                place, key = place[follows], node[follows] * len(self.words) + words[place[follows] + n]
                node = np.searchsorted(self.steps[n - 1], key)
                known = self.steps[n - 1][np.minimum(node, len(self.steps[n - 1]) - 1)] == key
                place, node = place[known], node[known]
            self.cells.append(np.unique(node * pages + text[place] // fields, return_counts=True))
        return super().table(words, lengths, block)

    def matches(self, table: np.ndarray, rows: np.ndarray) -> np.ndarray:
        pages = table.shape[1]
        self.held = np.zeros((len(rows), pages), dtype=np.int64)
        for size in np.unique(self.sizes[rows]):
            cells, counts = self.cells[size - 1]
            some = np.flatnonzero(self.sizes[rows] == size)
            first, last = (np.searchsorted(cells, (self.node[rows[some]] + n) * pages) for n in (0, 1))
            row = np.repeat(some, last - first)
            at = np.arange(len(row)) - np.repeat(np.cumsum(last - first) - last, last - first)
            self.held[row, cells[at] % pages] = counts[at]
        return np.where(self.held > 0, super().matches(table, rows), 0)

    def occurrences(self, row: np.ndarray, page: np.ndarray) -> np.ndarray:
        return self.held[row, page]

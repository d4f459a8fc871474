"""Score texts with a hierarchical Pitman-Yor language model of word pairs.

Each context (the word before) is a restaurant whose customers are the words
that followed it; a word's customers share tables, and every table sends one
customer on to the restaurant that all contexts share.  Gibbs sampling seats
the customers anew, one after another, and the probabilities of several
seatings are averaged.

Pairs are counted, seated and scored in parts that hold all pairs of some words,
so that a part knows its words' places in the shared restaurant.  What a part
needs of all others are the totals of the contexts: contexts are hashed to
``CONTEXTS`` classes, so that their table has one size whatever the corpus.
Parts take these totals from the previous round, as parallel samplers do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pricelens.llm.tables import read_table, returning_memory, write_and_read
from pricelens.session import run_folder

CONTEXTS = 1 << 16

#: Seatings whose probabilities are averaged, sweeps before the first, and sweeps from one to the next.
SEATINGS, BURN_IN, BETWEEN = 4, 2, 1

#: Strength of each restaurant's parent; discounts come from the counts.
CONTEXT_STRENGTH, SHARED_STRENGTH = 5.0, 1.0

#: Words with more customers in a restaurant take the expected number of tables instead of seats: it hardly varies there.
SEATED = 16

#: Bytes of text that make up one part, and one chunk of documents.
PART_BYTES, CHUNK_BYTES = 16 << 20, 7 << 20
_CHUNK_DOCS = 1 << 14

#: Word counts of a part that are merged in one step.
_MERGED_CHUNKS = 512

#: No word holds a space, so it stands for the end of a text, and for what comes before its start.
_END = b" "


# ------------------------------------------------------------ tokens in parts


def _by_word(texts: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens in order of part, word and context: words with A-Z as a-z, and an end for each text.

    Returns the distinct word hashes in that order, their parts, and for each
    token its pair (place of the word, then 16 bits of context) and the place of its text.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    of_text = pc.list_parent_indices(split).to_numpy().astype(np.int32)
    encoded = split.flatten().dictionary_encode()
    known = encoded.dictionary.cast(pa.binary()).to_pylist()
    ids = encoded.indices.to_numpy()
    del split, encoded
    if b"" in known:  # spaces around a text
        empty = known.index(b"")
        del known[empty]
        filled = ids != empty
        ids, of_text = ids[filled] - (ids[filled] > empty), of_text[filled]
    # Every text's words are followed by the end.
    word = np.full(len(ids) + len(texts), len(known), np.int32)
    word[np.arange(len(ids), dtype=np.int32) + of_text] = ids
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.bincount(of_text, minlength=len(texts)) + 1)
    hashes = np.fromiter(map(xxh3_64_intdigest, [*known, _END]), np.uint64, len(known) + 1)
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((hashes, part))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    # In one number: place of the word, context (a text's first word follows the end of another), text.
    keys = place[word]
    keys <<= 16
    keys |= (hashes >> np.uint64(48)).astype(np.int64)[np.roll(word, 1)]
    keys <<= 14
    keys |= text
    keys.sort()
    text = (keys & 0x3FFF).astype(np.int32)
    keys >>= 14
    return hashes[order], part[order], keys, text


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``_CHUNK_DOCS`` texts, and about ``CHUNK_BYTES`` unless one text is longer."""
    for batch in batches:
        ends = np.cumsum(batch["n_bytes"].to_numpy())
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = min(max(int(np.searchsorted(ends, before + CHUNK_BYTES)), start + 1), start + _CHUNK_DOCS)
            yield batch.slice(start, end - start)
            start = end


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _numbered(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, all below ``size``, and where each one stands among them."""
    if len(values) < size // 8:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(size, bool)
    seen[values] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[values]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one, because each holds large arrays."""
    return (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows))


def _binary(values: np.ndarray, kind: type) -> bytes:
    return values.astype(kind).tobytes()


_COUNTS = "part long, chunk long, words binary, sizes binary, contexts binary, counts binary"


def _count_row(part: int, chunk: int, words: np.ndarray, word: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> dict:
    """A row of pair counts; ``word`` is the place in ``words`` of each pair's word."""
    return {
        "part": part,
        "chunk": chunk,
        "words": words.tobytes(),
        "sizes": _binary(np.bincount(word, minlength=len(words)), np.uint32),
        "contexts": _binary(contexts, np.uint16),
        "counts": _binary(counts, np.uint64 if counts.max(initial=0) >> 32 else np.uint32),
    }


def _read_counts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a row, and each pair's word (its place), context and count."""
    words, sizes, contexts = (np.frombuffer(row[c], k) for c, k in (("words", np.uint64), ("sizes", np.uint32), ("contexts", np.uint16)))
    counts = np.frombuffer(row["counts"], np.uint64 if len(row["counts"]) == 8 * len(contexts) else np.uint32)
    return words, np.repeat(np.arange(len(words)), sizes), contexts.astype(np.int64), counts.astype(np.int64)


def _merge_counts(rows: pa.Table) -> pa.Table:
    """One row with the counts of all ``rows`` of a part."""
    words = np.unique(np.concatenate([np.frombuffer(w.as_buffer(), np.uint64) for w in rows["words"]]))
    keys, counts = [], []
    for row in _rows(rows.to_batches()):
        own, word, contexts, n = _read_counts(row)
        keys.append(np.searchsorted(words, own)[word] << 16 | contexts)
        counts.append(n)
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = _runs(keys)
    merged = _count_row(rows["part"][0].as_py(), rows["chunk"][0].as_py(), words, keys[starts] >> 16, keys[starts] & 0xFFFF, np.add.reduceat(counts, starts))
    return pa.Table.from_pylist([merged], _schema(_COUNTS))


_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64()), "array<long>": pa.list_(pa.int64())}


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (f.split() for f in ddl.split(", "))])


def count_pairs(docs: DataFrame, parts: int, n_bytes: int) -> DataFrame:
    """How often each word follows each context, a row for each of ``parts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(_chunks(batches)):
            words, part, pairs, _ = _by_word(batch["text"], parts)
            starts = _runs(pairs)
            counts = np.diff(np.append(starts, len(pairs)))
            word, contexts = pairs[starts] >> 16, pairs[starts] & 0xFFFF
            edges = np.append(_runs(part), len(part))
            for a, b in zip(edges, edges[1:]):
                own = slice(*np.searchsorted(word, [a, b]))
                row = _count_row(int(part[a]), number, words[a:b], word[own] - a, contexts[own], counts[own])
                yield pa.RecordBatch.from_pylist([row], _schema(_COUNTS))

    counted = docs.mapInArrow(returning_memory(count), _COUNTS)
    chunks = n_bytes // CHUNK_BYTES
    while chunks > _MERGED_CHUNKS:  # a very common word has pairs in every chunk
        chunks //= _MERGED_CHUNKS
        counted = counted.groupBy("part", F.pmod(F.xxhash64("words", "contexts"), F.lit(chunks)).alias("chunk_group")).applyInArrow(lambda _, rows: _merge_counts(rows), _COUNTS)
    return counted.groupBy("part").applyInArrow(lambda _, rows: _merge_counts(rows), _COUNTS)


# ------------------------------------------------------------ restaurants


def expected_tables(customers: np.ndarray, opening: np.ndarray, discount: float) -> np.ndarray:
    """Expected number of tables once ``customers`` of one dish have sat down; ``opening`` is the weight of a new table."""
    seated, tables = np.ones(len(customers)), np.ones(len(customers))
    while (left := customers - seated).any():
        step = np.minimum(np.maximum(seated // 8, 1), left)
        tables += step * opening / (opening + seated - discount * tables)
        seated += step
    return tables


class Seating:
    """The tables of many dishes, each with its own customers; those of one dish only meet each other."""

    def __init__(self, customers: np.ndarray, discount: float, random: np.random.Generator):
        self.customers, self.discount, self.random = customers, discount, random
        number = np.minimum(customers, SEATED + 1).astype(np.uint8)
        order = np.argsort(number, kind="stable")
        bounds = np.searchsorted(number[order], np.arange(2, SEATED + 2))
        self.dishes = {n: order[a:b] for n, a, b in zip(range(2, SEATED + 1), bounds, bounds[1:]) if a < b}
        self.crowded = order[bounds[-1] :]
        #: For each number of customers, the sizes of its dishes' tables (a column for each dish).
        self.sizes: dict[int, np.ndarray] = {}

    def _sit(self, sizes: np.ndarray, opening: np.ndarray) -> None:
        """Seat one more customer of each dish: at a table by its size less the discount, or at a new one."""
        reach = np.where(sizes > 0, sizes - np.float32(self.discount), np.float32(0)).cumsum(axis=0)
        drawn = self.random.random(sizes.shape[1], np.float32) * (reach[-1] + opening)
        table = (reach <= drawn).sum(axis=0)
        new = np.flatnonzero(table == len(sizes))
        table[new] = (sizes[:, new] == 0).argmax(axis=0)
        sizes[table, np.arange(sizes.shape[1])] += 1

    def _leave(self, sizes: np.ndarray) -> None:
        """Any one of the customers of each dish gets up."""
        reach = sizes.cumsum(axis=0)
        table = (reach <= np.floor(self.random.random(sizes.shape[1], np.float32) * len(sizes))).sum(axis=0)
        sizes[table, np.arange(sizes.shape[1])] -= 1

    def sweep(self, opening: np.ndarray) -> np.ndarray:
        """Seat as many customers anew as each dish has; returns its number of tables."""
        tables = np.minimum(self.customers, 1)
        for n, dishes in self.dishes.items():
            weight = opening[dishes].astype(np.float32)
            sizes = self.sizes.get(n)
            if sizes is None:
                sizes = self.sizes[n] = np.zeros((n, len(dishes)), np.float32)
                for _ in range(n):
                    self._sit(sizes, weight)
            for _ in range(n):
                self._leave(sizes)
                self._sit(sizes, weight)
            tables[dishes] = (sizes > 0).sum(axis=0)
        if len(self.crowded):
            expected = expected_tables(self.customers[self.crowded].astype(float), opening[self.crowded], self.discount)
            # Rounded up or down at random, so that sums over many dishes stay right.
            tables[self.crowded] = np.floor(expected + self.random.random(len(expected)))
        return tables


@dataclass
class Totals:
    """What all parts share: sizes of the corpus and of every restaurant."""

    tokens: int
    words: int
    context_customers: np.ndarray
    #: For each seating: tables of every context, and customers and tables of the shared restaurant.
    context_tables: np.ndarray
    shared_customers: np.ndarray
    shared_tables: np.ndarray
    context_discount: float
    shared_discount: float

    def shared(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Chances of words in the shared restaurant, a row for each seating.

        Its parent gives every word the same chance, and one to all unknown words together.
        """
        opening = SHARED_STRENGTH + self.shared_discount * self.shared_tables[:, None]
        served = customers - self.shared_discount * tables
        return (served + opening / (self.words + 1)) / (SHARED_STRENGTH + self.shared_customers[:, None])


def _sums(rows: DataFrame, size: int, arrays: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """Element-wise sums of the ``arrays`` of ``size`` numbers that are made from the rows.

    They are made and added in one Python worker; a step of its own would hold a second one for each task.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for values in arrays(batches):
            total += values
        yield pa.record_batch([pa.array([total], pa.list_(pa.float64()))], ["values"])

    each = rows.mapInArrow(returning_memory(add), "values array<double>").select(F.posexplode("values").alias("at", "value")).filter("value <> 0")
    total = np.zeros(size)
    found = each.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    return total


def _first_totals(counts: DataFrame) -> Totals:
    """Totals as if each word had one table in each context, and discounts from how many pairs occur once and twice."""

    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for row in _rows(batches):
            words, word, contexts, n = _read_counts(row)
            followed = np.bincount(word, minlength=len(words))
            once = [(n == 1).sum(), (n == 2).sum(), (followed == 1).sum(), (followed == 2).sum(), len(words)]
            yield np.concatenate([np.bincount(contexts, n, CONTEXTS), np.bincount(contexts, minlength=CONTEXTS), once])

    sums = _sums(counts.select("words", "sizes", "contexts", "counts"), 2 * CONTEXTS + 5, of_part)
    customers, tables, (once, twice, once_shared, twice_shared, words) = np.split(sums, [CONTEXTS, 2 * CONTEXTS])
    discounts = [min(max(a / max(a + 2 * b, 1), 0.1), 0.95) for a, b in ((once, twice), (once_shared, twice_shared))]
    return Totals(int(customers.sum()), int(words), customers, tables[None], np.array([tables.sum()]), np.array([words]), *discounts)


_SEATED = f"{_COUNTS}, tables binary, shared binary, values binary, copies long"


def _seater(totals: Totals, seatings: int, burn_in: int, copy_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that seats the customers of every part ``seatings`` times.

    It adds ``tables`` (each pair's tables, summed over the seatings), ``shared``
    (customers and tables of each word in the shared restaurant, for each
    seating), ``values`` (sums over the part) and ``copies``.
    """
    context_tables = totals.context_tables.mean(axis=0)
    kept = burn_in + np.arange(seatings) * BETWEEN

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, word, contexts, n = _read_counts(row)
            random = np.random.default_rng(row["part"])
            pairs = Seating(n, totals.context_discount, random)
            opening = CONTEXT_STRENGTH + totals.context_discount * context_tables[contexts]
            shared_opening = np.full(len(words), (SHARED_STRENGTH + totals.shared_discount * totals.shared_tables.mean()) / (totals.words + 1))
            customers = np.bincount(word, minlength=len(words))
            tables = np.minimum(customers, 1)
            summed, shared, values = np.zeros(len(word), np.int64), [], []
            for sweep in range(kept[-1] + 1):
                now = pairs.sweep(opening * totals.shared(customers, tables).mean(axis=0)[word])
                customers = np.bincount(word, now, len(words)).astype(np.int64)
                tables = Seating(customers, totals.shared_discount, random).sweep(shared_opening)
                if sweep in kept:
                    summed += now
                    shared += [customers, tables]
                    values += [np.bincount(contexts, now, CONTEXTS), [customers.sum(), tables.sum()]]
            row |= {
                "tables": _binary(summed, np.uint64 if summed.max(initial=0) >> 32 else np.uint32),
                "shared": _binary(np.array(shared), np.int64),
                "values": np.concatenate(values).astype(float).tobytes(),
                "copies": 1 + int(n.sum()) // copy_tokens,
            }
            yield pa.RecordBatch.from_pylist([row], _schema(_SEATED))

    return seat


def _seat(counts: DataFrame, totals: Totals, seatings: int, burn_in: int, copy_tokens: int) -> DataFrame:
    return counts.mapInArrow(returning_memory(_seater(totals, seatings, burn_in, copy_tokens)), _SEATED)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (np.frombuffer(values.as_buffer()) for batch in batches for values in batch["values"])


def _seated_totals(rows: DataFrame, totals: Totals, seatings: int, arrays: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]] = _values) -> Totals:
    sums = _sums(rows, seatings * (CONTEXTS + 2), arrays).reshape(seatings, CONTEXTS + 2)
    return replace(totals, context_tables=sums[:, :CONTEXTS], shared_customers=sums[:, CONTEXTS], shared_tables=sums[:, CONTEXTS + 1])


# ------------------------------------------------------------ scores

_ASKED = "part long, copy long, chunk long, doc_ids array<long>, places binary, words binary, sizes binary, tokens binary"
_SCORED = "chunk long, doc_ids array<long>, places binary, sums binary"
_TEXT_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _asked(docs: DataFrame, parts: int, copies: dict[int, int]) -> DataFrame:
    """The tokens of all texts, dealt to the parts of their words; a part with copies shares its chunks among them.

    Only the part of the end, which every text has, is told the ids of a chunk's texts.
    """
    of_end = xxh3_64_intdigest(_END) % parts

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for chunk, batch in enumerate(_chunks(batches), first):
            words, part, pairs, text = _by_word(batch["text"], parts)
            edges = np.append(_runs(part), len(part))
            for a, b in zip(edges, edges[1:]):
                tokens = slice(*np.searchsorted(pairs, [a << 16, b << 16]))
                places, of_token = _numbered(text[tokens], batch.num_rows)
                number = int(part[a])
                row = {
                    "part": number,
                    "copy": chunk % copies.get(number, 1),
                    "chunk": chunk,
                    "doc_ids": batch["doc_id"].to_pylist() if number == of_end else None,
                    "places": _binary(places, np.int32),
                    "words": words[a:b].tobytes(),
                    "sizes": _binary(np.bincount((pairs[tokens] >> 16) - a, minlength=b - a), np.uint32),
                    "tokens": _binary((pairs[tokens] & 0xFFFF) << 14 | of_token, np.uint32),
                }
                yield pa.RecordBatch.from_pylist([row], _schema(_ASKED))

    return docs.mapInArrow(returning_memory(ask), _ASKED)


class PartModel:
    """Probabilities of the words of one part after any context, averaged over all seatings."""

    def __init__(self, row: dict | None, totals: Totals):
        self.totals, seatings = totals, len(totals.context_tables)
        if row is None:  # no word of the part was learned
            row = dict.fromkeys(("words", "sizes", "contexts", "counts", "tables", "shared"), b"")
        self.words, word, contexts, counts = _read_counts(row)
        tables = np.frombuffer(row["tables"], np.uint64 if len(row["tables"]) == 8 * len(word) else np.uint32)
        shared = np.frombuffer(row["shared"], np.int64).reshape(seatings, 2, -1)
        # The last place is for unknown words.
        self.seen = np.append(np.bincount(word, counts, len(self.words)), 0)
        self.shared = totals.shared(*np.pad(shared, ((0, 0), (0, 0), (0, 1))).swapaxes(0, 1))
        self.pairs = np.append(word << 16 | contexts, np.iinfo(np.int64).max)
        self.served = np.append(counts - totals.context_discount * tables / seatings, 0)

    def places(self, words: np.ndarray) -> np.ndarray:
        """Where each word stands; unknown ones are last."""
        found = np.searchsorted(self.words, words)
        known = np.append(self.words, 0)[found] == words
        return np.where(known & (found < len(self.words)), found, len(self.words))

    def probability(self, word: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Chance of words (their places) after contexts."""
        pair = word << 16 | contexts
        at = np.searchsorted(self.pairs, pair)
        served = np.where(self.pairs[at] == pair, self.served[at], 0)
        for of_context, of_word in zip(self.totals.context_tables, self.shared, strict=True):
            served += (CONTEXT_STRENGTH + self.totals.context_discount * of_context[contexts]) * of_word[word] / len(self.shared)
        return served / (CONTEXT_STRENGTH + self.totals.context_customers[contexts])


def _score_parts(asked: DataFrame, seated: DataFrame, totals: Totals) -> DataFrame:
    """Sums over the tokens of each text in each part, a row for all texts of a chunk."""
    base = np.log10(totals.tokens + 0.5 * (totals.words + 1))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        model = PartModel(right.to_pylist()[0] if right.num_rows else None, totals)
        found = []
        for row in _rows(left.to_batches()):
            sizes, tokens = (np.frombuffer(row[c], np.uint32).astype(np.int64) for c in ("sizes", "tokens"))
            word, text = np.repeat(model.places(np.frombuffer(row["words"], np.uint64)), sizes), tokens & 0x3FFF
            starts = _runs(np.repeat(np.arange(len(sizes)), sizes) << 16 | tokens >> 14)
            scores = np.repeat(np.log10(model.probability(word[starts], tokens[starts] >> 14)), np.diff(np.append(starts, len(tokens))))
            n, seen = len(row["places"]) // 4, model.seen[word]
            sums = [np.bincount(text, weights, n) for weights in (None, seen > 0, np.log10(seen + 0.5) - base, scores)]
            scored = {"chunk": row["chunk"], "doc_ids": row["doc_ids"], "places": row["places"], "sums": _binary(np.array(sums), np.float64)}
            found.append(pa.RecordBatch.from_pylist([scored], _schema(_SCORED)))
        return pa.Table.from_batches(found, _schema(_SCORED))

    model = seated.select(
        F.col("part").alias("of_part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("of_copy"),
        *("words", "sizes", "contexts", "counts", "tables", "shared"),
    )
    return asked.groupBy("part", "copy").cogroup(model.groupBy("of_part", "of_copy")).applyInArrow(score, _SCORED)


def _add_parts(rows: pa.Table) -> pa.Table:
    """A row for each text of a chunk, with its sums over all parts."""
    doc_ids = next(ids for ids in rows["doc_ids"] if ids.is_valid).values
    total = np.zeros((4, len(doc_ids)))
    for places, sums in zip(rows["places"], rows["sums"], strict=True):
        places = np.frombuffer(places.as_buffer(), np.int32)
        total[:, places] += np.frombuffer(sums.as_buffer()).reshape(4, -1)
    n_tokens, n_known = total[:2].astype(np.int64)
    return pa.Table.from_arrays([doc_ids, *map(pa.array, (n_tokens, n_known, *total[2:]))], schema=_schema(_TEXT_SCORES))


def score_texts(docs: DataFrame, learned: Column, path: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Log10 probability of every text; ``path`` is a new folder for the model.

    The model learns from the rows for which ``learned`` holds.  Returns a row
    for each input row: ``doc_id``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that were learned), ``train_tokens`` (tokens learned
    from), ``base_score`` (of single words, each counted half a time more than it
    occurred) and ``score``.

    A null text counts like an empty one.  Repeated rows and rows without an id
    count like all others.  Other columns are ignored.  With nothing to learn
    from, all words are unknown.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learned, F.lit(False)).alias("learned"))
    texts = texts.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    n_bytes = texts.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    parts = 1 + n_bytes // part_bytes
    counts = write_and_read(count_pairs(texts.filter("learned").select("text", "n_bytes"), parts, n_bytes), f"{path}/counts")

    # A short round first, because seats depend on how many tables all contexts have.
    totals = _first_totals(counts)
    seat_once = _seater(totals, 1, 1, part_bytes)
    totals = _seated_totals(counts, totals, 1, lambda batches: _values(seat_once(batches)))
    seated = write_and_read(_seat(counts, totals, SEATINGS, BURN_IN, part_bytes), f"{path}/seated")
    totals = _seated_totals(seated.select("values"), totals, SEATINGS)

    copies = {r["part"]: r["copies"] for r in seated.filter("copies > 1").select("part", "copies").collect()}
    found = _score_parts(_asked(texts.select("doc_id", "text", "n_bytes"), parts, copies), seated, totals)
    each = found.groupBy("chunk").applyInArrow(_add_parts, _TEXT_SCORES)
    return each.select("doc_id", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, which the model doesn't learn."""
    return F.coalesce(F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(5)) == 1, F.lit(False))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, from a model of those that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_texts(docs, ~is_held_out(F.col("doc_id")), run_folder(spark, "language-model"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Exact Jaccard joins of word-run sets that never list all pairs of a group.

A part is a whole document or one of its lines; its set holds its distinct
runs of a few words.  The steps:

1. ``describe`` gives every part its size and the id of its set, and counts how
   often runs occur in the corpus (in a table of fixed size, by hash).
2. ``meetings`` orders each set by rarity and sends the start of it, where a
   partner must share something, to one list per run.  A short list yields the
   pairs that the length and positional filters leave.  A long list, as a large group
   of copies makes it, yields one meeting of all its members instead.
3. ``linked`` brings the sets of each meeting together and compares them exactly.
   Meetings beyond a fixed number of rows are dealt as pairs of blocks.

Equal sets are one member.  Every pair at or above the threshold meets at least once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.scratch import keep
from wayfare.llm.words import ELEMENT_BITS, mix, sets_of, shingles_of, slices, words_of

_SEGMENT = 1 << 14
#: Marks the list of a pair of runs, where others have a run's place in the set (a huge set can have that place too, which costs a comparison at most).
_PAIR = 0xFFFF
#: Longest list whose pairs are listed.
LIST = 32
#: Longest list of which signatures pick out the members that may have a partner.
SIGNED_LIST = 1024
#: Most members and set elements that one block of a meeting holds.
BLOCK_MEMBERS, BLOCK_ELEMENTS = 1024, 1 << 21
#: Bits of the table by which tasks pick out the sets to compare.
SLOTS = 1 << 24

_PARTS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("n", pa.int32()), ("set_id", pa.int64()), ("counts", pa.binary())])
_LISTS = pa.schema([("run", pa.int64()), ("set_id", pa.int64()), ("size_at", pa.int64())])
_SIGNED = _LISTS.append(pa.field("low_signature", pa.int64())).append(pa.field("high_signature", pa.int64()))
_SETS = pa.schema([("set_id", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("elements", pa.binary())])
_MEETINGS = pa.schema([("unit", pa.int64()), ("set_id", pa.int64()), ("shared", pa.int32())])


@dataclass(frozen=True)
class Rule:
    """What is compared and when two sets link: ``100 * |A & B| >= percent * |A | B|``."""

    words: int
    percent: int
    lines: bool = False
    #: How many of their rarest runs two sets must share before they are compared, 1 or 2.  With 2, sets
    #: are listed under one run more, and fewer of them meet for nothing.
    meet: int = 1
    #: Frequencies of runs are counted in 2**sketch_bits counters, whatever the corpus.
    sketch_bits: int = 20
    #: Lists carry a signature of each set.  It rules out most pairs of up to a hundred elements that share only their rarest ones.
    signed: bool = False

    def least_shared(self, n):
        """The fewest elements that a set of ``n`` shares with any partner."""
        return -(-n * self.percent // 100)

    def links(self, shared, n, m):
        return 100 * shared >= self.percent * (n + m - shared)


def cut_parts(rule: Rule, buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets of the parts of a run of texts, the text each lies in, and its number there."""
    if not rule.lines:
        n = len(offsets) - 1
        return offsets, np.arange(n), np.zeros(n, np.int64)
    feeds = np.flatnonzero(buffer == 10)
    # A line belongs to the text that holds the line feed before it, also where the next text starts at the same offset.
    owner = np.concatenate((np.arange(len(offsets) - 1), np.searchsorted(offsets, feeds, side="right") - 1))
    order = np.argsort(owner, kind="stable")
    low, owner = np.concatenate((offsets[:-1], feeds + 1))[order], owner[order]
    first = np.searchsorted(owner, np.arange(len(offsets) - 1))
    return np.append(low, offsets[-1]), owner, np.arange(len(low)) - first[owner]


def set_ids(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """An id of each set that does not depend on the order of its elements; 0 for an empty set."""
    sums = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(mix(elements & np.uint64((1 << ELEMENT_BITS) - 1)), out=sums[1:])
    ids = mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))
    return np.where(np.diff(first) > 0, ids, np.uint64(0)).view(np.int64)


def signatures(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, 128 bits (two rows of 64) that say whether an odd number of its elements fall on them.

    Two sets differ in at least as many elements as their signatures differ in bits.
    """
    odd = np.zeros((2, len(elements) + 1), np.uint64)
    bit, half = np.uint64(1) << (elements & np.uint64(63)), elements & np.uint64(64)
    for i in range(2):
        np.bitwise_xor.accumulate(np.where(half == 64 * i, bit, np.uint64(0)), out=odd[i, 1:])
    return (odd[:, first[1:]] ^ odd[:, first[:-1]]).view(np.int64)


def describe(docs: DataFrame, rule: Rule) -> tuple[DataFrame, np.ndarray]:
    """Every part's place, size and set id, and the run counters of the corpus."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting = np.zeros(1 << rule.sketch_bits, np.int32), [np.empty(0, np.int32)]

        def count() -> None:
            counts[:] += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.int32)
            del waiting[1:]

        for batch in batches:
            ids = batch.column(0)
            for low, _, buffer, offsets in slices(batch.column(1)):
                cuts, owner, number = cut_parts(rule, buffer, offsets)
                runs, first = shingles_of(words_of(buffer, cuts), rule.words)
                waiting.append((runs >> np.uint64(64 - rule.sketch_bits)).astype(np.int32))
                if sum(map(len, waiting)) > 1 << 21:
                    count()
                elements, first = sets_of(runs, first)
                columns = [ids.take(pa.array(owner + low)), number.astype(np.int32), np.diff(first).astype(np.int32), set_ids(elements, first)]
                yield pa.record_batch([pa.array(c) for c in columns] + [pa.nulls(len(number), pa.binary())], schema=_PARTS)
        count()
        packed = [zlib.compress(counts[i : i + _SEGMENT].tobytes(), 1) for i in range(0, len(counts), _SEGMENT)]
        n = len(packed)
        yield pa.record_batch([pa.nulls(n, pa.int64()), pa.array(range(n), pa.int32()), pa.array([-1] * n, pa.int32()), pa.nulls(n, pa.int64()), pa.array(packed)], schema=_PARTS)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                more = np.frombuffer(zlib.decompress(counts.as_buffer()), np.int32)
                sums[part] = sums.get(part, np.int64(0)) + more
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()), "counts": pa.array([v.tobytes() for v in sums.values()], pa.binary())})

    table = keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, _ddl(_PARTS)), "parts")
    segments = table.where("n < 0").select("part", "counts").repartition("part").mapInArrow(total, "part int, counts binary")
    counters = np.zeros(1 << rule.sketch_bits, np.int64)
    for part, counts in segments.collect():  # a fixed number of counters
        counters[part * _SEGMENT : (part + 1) * _SEGMENT] = np.frombuffer(counts, np.int64)
    return table.where("n >= 0").drop("counts"), counters


def ranks(counters: np.ndarray) -> np.ndarray:
    """Order runs by how often they occur: ten steps for each doubling of the count above a quarter of the mean."""
    least = max(1.0, counters.mean() / 4)
    return np.clip(10 * np.log2(np.maximum(counters, 1) / least), 0, 255).astype(np.uint8)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def size_and_place(n: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Both in one number that sorts by size first.  Sets below 65,536 elements need only its lower half, as shuffled rows compress by zero bytes."""
    return np.where(n < 1 << 16, n << 16 | at, n << 32 | at)


def from_size_and_place(both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = np.where(both < 1 << 32, 16, 32)
    return both >> bits, both & (1 << bits) - 1


def prefix_lists(docs: DataFrame, rule: Rule, counters: np.ndarray, small: int = 0) -> DataFrame:
    """One row for each set and each run (or pair of runs) under which partners have to meet.

    A set of ``n`` shares ``least_shared(n)`` elements with any partner, so partners
    share one of the first ``n - least_shared(n) + 1`` elements, and two of one
    more.  Sets of up to ``small`` elements are listed under all pairs of the
    longer start; larger ones, and small ones that a larger one can match, under
    each element of the start that ``rule.meet`` asks for.
    """
    rank = docs.sparkSession.sparkContext.broadcast(ranks(counters))  # one byte a counter
    schema = _SIGNED if rule.signed else _LISTS

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, buffer, offsets in slices(batch.column(0)):
                cuts, _, _ = cut_parts(rule, buffer, offsets)
                elements, first = sets_of(*shingles_of(words_of(buffer, cuts), rule.words), rank.value)
                ids, n = set_ids(elements, first), np.diff(first)
                # A copy that this task has sent already adds nothing.
                new = np.fromiter((not (i in seen or seen.add(i)) for i in ids.tolist()), np.bool_, len(ids)) & (n > 0)
                if len(seen) > 1 << 18:
                    seen.clear()
                signature = signatures(elements, first)[:, new] if rule.signed else None
                ids, n, low = ids[new], n[new], first[:-1][new]
                start = n - rule.least_shared(n) + 1
                single = np.where(n * 100 // rule.percent > small, np.minimum(start + rule.meet - 1, n), 0)
                owner = np.repeat(np.arange(len(n)), single)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(single) - single, single)
                runs, owners, ats = [elements[low[owner] + at]], [owner], [at]
                few = np.flatnonzero(n <= small)
                for j in range(1, int(start[few].max(initial=0)) + 1):
                    have = few[(start[few] >= j) & (n[few] > j)]
                    for i in range(j):
                        runs.append(mix(elements[low[have] + i] * np.uint64(3) + elements[low[have] + j]))
                        owners.append(have)
                        ats.append(np.full(len(have), _PAIR))
                owner = np.concatenate(owners)
                # The 48 bits of an element say it all; a collision of pairs costs a comparison, no link.
                run = np.concatenate(runs) << np.uint64(64 - ELEMENT_BITS)
                columns = [run.view(np.int64), ids[owner], size_and_place(n[owner], np.concatenate(ats))]
                if rule.signed:
                    columns.extend(signature[:, owner])
                yield pa.record_batch([pa.array(c) for c in columns], schema=schema)

    return docs.select(F.col("text").cast("string")).mapInArrow(task, _ddl(schema))


def meetings(lists: DataFrame, rule: Rule) -> DataFrame:
    """``(unit, set_id)``: sets that have to be compared with the others of their unit."""
    width, most_held = len(lists.columns), max(LIST, SIGNED_LIST) if rule.signed else LIST

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((width, 0), np.int64)
        long: tuple[int, int] | None = None  # the run and first set of a long list that goes on
        for batch in _and_last(_larger(batches)):
            rows = rest if batch is None else np.concatenate((rest, batch), axis=1)
            if not rows.shape[1]:
                continue
            new = np.ones(rows.shape[1], np.bool_)
            new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            rows = rows[:, new]
            run = rows[0]
            starts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
            sizes = np.diff(np.append(starts, len(run)))
            heads = rows[1][starts]
            if long and run[0] == long[0]:
                sizes[0], heads[0] = sizes[0] + most_held, long[1]
            rest = np.empty((width, 0), np.int64)
            if batch is not None and sizes[-1] <= most_held:  # the last list may go on in the next batch
                rest, rows = rows[:, starts[-1] :], rows[:, : starts[-1]]
                starts, sizes, heads = starts[:-1], sizes[:-1], heads[:-1]
            long = (int(run[-1]), int(heads[-1])) if len(sizes) and sizes[-1] > most_held and not rest.shape[1] else None
            if not rows.shape[1]:
                continue
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, rows.shape[1])))
            big = sizes[group] > most_held
            units, members, shared = [heads[group[big]]], [rows[1][big]], [np.full(np.count_nonzero(big), 2)]
            run, ids, group = rows[0][~big], rows[1][~big], group[~big]
            n, at = from_size_and_place(rows[2][~big])
            signature = rows[3:, ~big].view(np.uint64) if rule.signed else None
            whole, partnered = sizes[group] > LIST, np.zeros(len(run), np.bool_)
            going = np.arange(len(run))  # rows whose list has a row d places on
            for d in range(1, most_held):
                going = going[: np.searchsorted(going, len(run) - d)]
                # Lists are in order of size: once a partner is too large, all further ones are.
                going = going[(run[going + d] == run[going]) & (rule.percent * n[going + d] <= 100 * n[going])]
                if not len(going):
                    break
                a, b = going, going + d
                most = np.minimum(at[a], at[b]) + np.minimum(n[a] - at[a], n[b] - at[b])
                most = np.where(at[a] == _PAIR, np.minimum(n[a], n[b]), most)
                if rule.signed:
                    most = np.minimum(most, (n[a] + n[b] - np.bitwise_count(signature[:, a] ^ signature[:, b]).sum(axis=0, dtype=np.int64)) // 2)
                near = rule.links(most, n[a], n[b])
                a, b = a[near], b[near]
                partnered[a[whole[a]]] = partnered[b[whole[a]]] = True
                a, b = a[~whole[a]], b[~whole[a]]
                units.append(np.minimum(ids[a], ids[b]))
                members.append(np.maximum(ids[a], ids[b]))
                shared.append(np.where(at[a] == _PAIR, 2, 1))
            some = np.flatnonzero(partnered)
            _, first, of = np.unique(group[some], return_index=True, return_inverse=True)
            units.append(ids[some[first[of]]])
            members.append(ids[some])
            shared.append(np.full(len(some), 2))
            columns = [np.concatenate(units), np.concatenate(members), np.concatenate(shared).astype(np.int32)]
            yield pa.record_batch([pa.array(c) for c in columns], schema=_MEETINGS)

    # Rows of a list arrive by size.  A run common in the corpus stands late in every set, so only copies share long lists.
    found = lists.repartition("run").sortWithinPartitions("run", "size_at", "set_id").mapInArrow(task, _ddl(_MEETINGS))
    # A pair that shares two runs meets in two short lists or in a long one, which counts as two.
    found = keep(found.groupBy("unit", "set_id").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= rule.meet).drop("shared"), "meetings")
    return found.unionByName(found.select("unit", F.col("unit").alias("set_id"))).distinct()


def _larger(batches: Iterator[pa.RecordBatch], rows: int = 1 << 17) -> Iterator[np.ndarray]:
    """The columns of batches of whole numbers as matrices of about ``rows`` columns, so that a long list costs fewer steps."""
    held, size = [], 0
    for batch in _and_last(batches):
        if batch is not None:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            size += batch.num_rows
        if held and (batch is None or size >= rows):
            yield np.concatenate(held, axis=1)
            held, size = [], 0


def _and_last(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def slots_of(places: DataFrame) -> np.ndarray:
    """One bit for each of ``SLOTS`` values of a place's ``set_id``, ``doc_id`` and ``part``; set where ``places`` has one."""
    slot = F.col("set_id").bitwiseXOR(F.col("doc_id")).bitwiseXOR(F.shiftleft(F.col("part").cast("long"), 12))
    slots = places.select(slot.bitwiseAND(F.lit(SLOTS - 1)).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    held = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()  # SLOTS / 64 rows at most
    out = np.zeros(SLOTS >> 6, np.int64)
    out[held["at"].to_numpy()] = held["bits"].to_numpy()
    return out


def to_bytes(elements: np.ndarray) -> bytes:
    """Elements without the bytes that are always zero."""
    return elements.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : ELEMENT_BITS // 8].tobytes()


def from_bytes(held: pa.Buffer) -> np.ndarray:
    narrow = np.frombuffer(held, np.uint8).reshape(-1, ELEMENT_BITS // 8)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, : narrow.shape[1]] = narrow
    return wide.view("<u8").ravel()


def sets_at(docs: DataFrame, places: DataFrame, rule: Rule) -> DataFrame:
    """The sets that stand at ``places`` (``set_id``, ``doc_id``, ``part``), as sorted elements of 6 bytes (see ``to_bytes``).

    Texts are not shuffled: each task picks out its sets by a bit table of fixed size.  A
    few sets of other places come along, the more the fuller the table is; joins on the place drop them.
    """
    sent = docs.sparkSession.sparkContext.broadcast(slots_of(places))  # SLOTS bits

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for low, _, buffer, offsets in slices(batch.column(1)):
                cuts, owner, number = cut_parts(rule, buffer, offsets)
                elements, first = sets_of(*shingles_of(words_of(buffer, cuts), rule.words))
                ids, doc_id = set_ids(elements, first), doc_ids[owner + low]
                slot = (ids ^ doc_id ^ number << 12) & (SLOTS - 1)
                at = np.flatnonzero((sent.value[slot >> 6] >> (slot & 63) & 1 == 1) & (np.diff(first) > 0))
                held = [to_bytes(elements[first[i] : first[i + 1]]) for i in at]
                yield pa.record_batch([pa.array(ids[at]), pa.array(doc_id[at]), pa.array(number[at].astype(np.int32)), pa.array(held, pa.binary())], schema=_SETS)

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(task, _ddl(_SETS))


def linked(docs: DataFrame, places: DataFrame, met: DataFrame, rule: Rule, digest: Callable) -> DataFrame:
    """Compare the sets of every unit and return the pairs of set ids that ``digest`` makes of the links.

    ``places`` has one row per set: ``set_id``, ``n``, and the first ``doc_id`` and ``part``
    where it stands.  ``digest`` gets a symmetric matrix of the links between a
    unit's sets in the order of their places, and returns two arrays of row numbers.
    """
    rows = keep(met.join(places, "set_id"), "members")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("n") / BLOCK_ELEMENTS)).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int").alias("own")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = rows.join(rows.groupBy("unit").agg(blocks.alias("blocks")), "unit").select("unit", "set_id", "doc_id", "part", own, other)
    key = ["unit", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    together = dealt.select(*key, "doc_id", "part", "set_id").join(sets_at(docs, rows, rule), ["set_id", "doc_id", "part"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []
        for batch in _and_last(batches):
            rows = [(None, 0, None)] if batch is None else zip(zip(*(c.to_pylist() for c in batch.columns[:3])), batch.column(3).to_pylist(), batch.column(4))
            left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for now, set_id, elements in rows:
                if now != key:
                    if len(sets) > 1:
                        a, b = digest(compare(sets, rule))
                        left.append(np.array(ids)[a])
                        right.append(np.array(ids)[b])
                    key, ids, sets = now, [], []
                if elements is not None and set_id not in ids[-1:]:  # a repeated row brings its set again
                    ids.append(set_id)
                    sets.append(from_bytes(elements.as_buffer()))
            yield pa.RecordBatch.from_pydict({"a": pa.array(np.concatenate(left)), "b": pa.array(np.concatenate(right))})

    dealt_out = together.repartition("unit", "i", "j").sortWithinPartitions("unit", "i", "j", "doc_id", "part", "set_id")
    return dealt_out.select("unit", "i", "j", "set_id", "elements").mapInArrow(task, "a long, b long")


def first_places(parts: DataFrame) -> DataFrame:
    """Each set's size and the first document and part where it stands; documents need an id to be named."""
    first = F.min(F.struct("doc_id", "part")).alias("first")
    return parts.where("doc_id is not null and n > 0").groupBy("set_id").agg(F.first("n").alias("n"), first).select("set_id", "n", "first.*")


def compare(sets: list[np.ndarray], rule: Rule) -> np.ndarray:
    """Which of some sorted sets link with each other, as a matrix."""
    n = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = np.sort(np.concatenate(sets))
        link = rule.links(np.count_nonzero(both[1:] == both[:-1]), *n)
        return np.array([[False, link], [link, False]])
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), n)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    again = elements[1:] == elements[:-1]
    more = np.concatenate((again, [False])) | np.concatenate(([False], again))
    elements, owner = elements[more], owner[more]
    column = np.cumsum(np.concatenate(([0], elements[1:] != elements[:-1]))) if len(elements) else owner
    shared, width = np.zeros((len(sets), len(sets)), np.float32), 2048
    for low in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, (low, low + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        shared += held @ held.T  # whole numbers below 2**24 are exact
    out = rule.links(shared.astype(np.int64), n[:, None], n[None, :])
    np.fill_diagonal(out, False)
    return out

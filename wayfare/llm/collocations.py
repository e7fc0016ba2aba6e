"""Collocations: phrases whose words stand together more often than chance has it.

Every word of the corpus starts a suffix of up to five words.  Suffixes are routed by their leading words, so that equal
ones meet in one task, and each task sorts pointers to them by multikey three-way quicksort: it parts the
pointers by their first word into smaller, equal and larger, and the equal ones again by the next word.  The equal part's
size is the count of the words it has in common; a part that holds too few pointers is given up unsorted.

Two steps keep the routed suffixes few.  Counters by hash tell which words, and which starts of suffixes, cannot be frequent;
they stay behind.  Phrases are counted by length, shorter ones first, and only where all shorter phrases inside may be frequent, so
that rare ones do not fill the counters.  Equal suffixes of a task travel once, with their number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm.scratch import keep
from wayfare.llm.words import mix, slices, span_hashes, text_buffer, words_of

#: Most bits of a counter's number: 2**27 counters of one byte take 128 MB in a task.  Fuller counters let more suffixes travel and change no result.
COUNTER_BITS = 27
#: Suffixes that a task combines before it sends them.
_HELD = 1 << 20
_SEGMENT = 1 << 16
#: Bytes of text that are handled at once.
_SLICE = 1 << 22
_RUN = np.uint64(0x9E3779B97F4A7C15)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FOLD = _LOWER.copy()
_FOLD[0] = 255  # a byte that UTF-8 never uses; 0 parts words
_ENDS = np.zeros(256, np.bool_)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_FOLD[_ENDS] = 0
_FOLD[[0x20, 9]] = 0


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For runs of texts (``lang``, ``text``): word ids, how many words their piece still has, languages, and the bytes.

    A word's id depends on the language, so that everything counted by ids is counted by language.
    """
    langs = batch.column(0).dictionary_encode()
    buffer, offsets = text_buffer(langs.dictionary)
    salts = mix(span_hashes(buffer, offsets[:-1], offsets[1:]))
    lang = langs.indices.to_numpy()
    for low, _, buffer, offsets in slices(batch.column(1), _SLICE):
        words = words_of(buffer, offsets, _FOLD)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        of = lang[owner + low]
        piece = np.concatenate(([0], np.cumsum(_ENDS[buffer])))[words.starts]
        begins = np.ones(len(of), np.bool_)
        begins[1:] = (owner[1:] != owner[:-1]) | (piece[1:] != piece[:-1])
        ends = np.append(np.flatnonzero(begins)[1:], len(of))
        left = ends[np.cumsum(begins) - 1] - np.arange(len(of)) if len(of) else ends[:0]
        yield np.maximum(mix(words.hashes + salts[of]), np.uint64(1)), left, of, langs.dictionary, buffer, words


def _texts(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``buffer`` as strings."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    data = buffer[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def word_counts(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(lang, id, word, times)`` of every word that may be frequent, and the number of all words of a language under the id 0."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, of, names, buffer, words in _words(batch):
                found, first, times = np.unique(ids, return_index=True, return_counts=True)
                some = may_be(sent.value, mix(found))
                found, first, times = found[some], first[some], times[some]
                all_words = np.bincount(of, minlength=len(names))
                yield pa.record_batch([
                    pa.concat_arrays([names.take(pa.array(of[first])), names]).cast(pa.string()),
                    pa.array(np.concatenate((found, np.zeros(len(names), np.uint64))).view(np.int64)),
                    pa.concat_arrays([_texts(_LOWER[buffer], words.starts[first], words.ends[first]), pa.array([""] * len(names))]),
                    pa.array(np.concatenate((times, all_words))),
                ], names=["lang", "id", "word", "times"])

    return texts.mapInArrow(task, "lang string, id long, word string, times long").groupBy("lang", "id", "word").agg(F.sum("times").alias("times"))


def _starts(ids: np.ndarray, left: np.ndarray, frequent: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the one, two... words from each word on, and whether they may be a frequent phrase.

    ``frequent`` has the bits for one word, two words and so on.  The last phrases are one word longer; of these, only what they hold is known.
    """
    hashes, going = mix(ids), np.ones(len(ids), np.bool_)
    for size in range(1, len(frequent) + 2):
        if size > 1:
            after = np.append(ids[size - 1 :], np.zeros(min(size - 1, len(ids)), np.uint64))
            hashes = mix(hashes * _RUN + after)
            going = going & np.append(going[1:], np.zeros(min(1, len(going)), np.bool_)) & (left >= size)
        if size <= len(frequent):
            some = np.flatnonzero(going)
            going[some] = may_be(frequent[size - 1], hashes[some])
        yield hashes, going


def may_be(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the bits of ``frequent_starts`` let pass."""
    slot = (hashes >> np.uint64(65 - int(len(frequent) * 8).bit_length())).astype(np.int64)
    return frequent[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 == 1


def frequent_starts(texts: DataFrame, longest: int, bits: int, least: int) -> list[np.ndarray]:
    """For phrases of one to ``longest`` words, one bit for each of ``2**bits`` hashes: set where they may occur ``least`` times or more."""
    frequent: list[np.ndarray] = []
    for _ in range(longest):
        frequent.append(_frequent_of_next_size(texts, frequent, bits, least))
    return frequent


def _frequent_of_next_size(texts: DataFrame, frequent: list[np.ndarray], bits: int, least: int) -> np.ndarray:
    sent = texts.sparkSession.sparkContext.broadcast(frequent)
    narrow = np.min_scalar_type(least)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, narrow)
        for batch in batches:
            for ids, left, *_ in _words(batch):
                *_, (hashes, going) = _starts(ids, left, sent.value)
                slots, times = np.unique(hashes[going] >> np.uint64(64 - bits), return_counts=True)
                slots = slots.astype(np.int64)
                counts[slots] = np.minimum(counts[slots] + times, least)  # a count that is reached needs no more
        segments = range(0, len(counts), _SEGMENT)
        held = [zlib.compress(counts[i : i + _SEGMENT].tobytes(), 1) for i in segments]
        yield pa.record_batch([pa.array([i // _SEGMENT for i in segments], pa.int32()), pa.array(held, pa.binary())], names=["at", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                more = np.frombuffer(zlib.decompress(counts.as_buffer()), narrow).astype(np.int64)
                sums[at] = np.minimum(more + sums.get(at, 0), least).astype(narrow)
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([np.packbits(v >= least).tobytes() for v in sums.values()], pa.binary())], names=["at", "counts"])

    size = min(_SEGMENT, 1 << bits) // 8
    out = np.zeros((1 << bits) // 8, np.uint8)
    counted = texts.mapInArrow(task, "at int, counts binary").repartition("at").mapInArrow(total, "at int, counts binary")
    for at, held in keep(counted, "frequent-starts").collect():
        out[at * size : (at + 1) * size] = np.frombuffer(held, np.uint8)  # 2**bits bits in all
    return out


def suffixes(texts: DataFrame, frequent: list[np.ndarray], longest: int) -> DataFrame:
    """Suffixes that may start with a frequent phrase: word ids ``w0``, ``w1``... (0 after the end) and ``times``.

    A suffix ends where no frequent phrase from its start can go on.  Each also comes cut to two words, as the whole count of that pair: suffixes are routed by three words, which
    spreads a common pair over many tasks.
    """
    sent = texts.sparkSession.sparkContext.broadcast(frequent)
    names = [f"w{i}" for i in range(longest)]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for ids, left, *_ in _words(batch):
                # What may be frequent holds only what may be, so each length adds one to the reach.
                reach = sum(going.astype(np.int64) for _, (_, going) in zip(range(longest), _starts(ids, left, sent.value)))
                at = np.flatnonzero(reach >= 2)
                reach = reach[at]
                further = reach > 2
                for at, reach in ((at, np.full(len(at), 2)), (at[further], reach[further])):
                    words, key = np.zeros((longest, len(at)), np.uint64), np.zeros(len(at), np.uint64)
                    for i in range(longest):
                        words[i] = np.where(reach > i, ids[np.minimum(at + i, len(ids) - 1)], np.uint64(0))
                        key = mix(key * _RUN + words[i])
                    yield _combined([(key, words, np.ones(len(at), np.int64))])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for part in _and_last(found(batches)):
            held += [part] if part else []
            if part is None or sum(len(times) for *_, times in held) > _HELD:
                held = [_combined(held)] if held else []
            if held and (part is None or len(held[0][2]) > _HELD // 2):
                _, words, times = held.pop()
                yield pa.record_batch([*(pa.array(w.view(np.int64)) for w in words), pa.array(times)], names=[*names, "times"])

    return texts.mapInArrow(task, ", ".join(f"{name} long" for name in (*names, "times")))


def _and_last(parts: Iterator) -> Iterator:
    yield from parts
    yield None


def _combined(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, words and times of suffixes, each once."""
    key, words, times = (np.concatenate(x, axis=-1) for x in zip(*parts))
    key, first, of = np.unique(key, return_index=True, return_inverse=True)
    return key, words[:, first], np.bincount(of, times, minlength=len(key)).astype(np.int64)


def sort_pointers(words: list[np.ndarray], times: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort: ``(pointer, length, count)`` of every phrase that occurs ``least`` times or more.

    ``words[d]`` holds each suffix's word number ``d``, ``times`` how often the suffix occurs.  The pointer is to a suffix that
    starts with the phrase.  Phrases of two words are counted by the suffixes that end after them.
    """
    waiting = [(np.arange(len(times)), 0)]
    while waiting:
        pointers, depth = waiting.pop()
        if not len(pointers):
            continue
        word = words[depth][pointers]
        pivot = word[len(word) // 2]
        for side in (pointers[word < pivot], pointers[word > pivot]):
            if times[side].sum() >= least:
                waiting.append((side, depth))
        equal = pointers[word == pivot]
        count = int(times[equal].sum())
        if count < least:
            continue
        if pivot == 0:
            if depth == 2:
                yield int(equal[0]), 2, count
            continue
        if depth >= 2 or len(words) == 2 and depth == 1:
            yield int(equal[0]), depth + 1, count
        if depth + 1 < len(words):
            waiting.append((equal, depth + 1))


def frequent_phrases(routed: DataFrame, least: int) -> DataFrame:
    """``words`` (ids) and ``a`` (count) of all phrases of two words or more; ``routed`` holds equal leading words in one partition."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([], schema)])
        *words, times = (c.to_numpy() for c in table.columns)
        found = list(sort_pointers(words, times, least))
        phrases = [[int(w[at]) for w in words[:length]] for at, length, _ in found]
        yield pa.record_batch([pa.array(phrases, pa.list_(pa.int64())), pa.array([f[2] for f in found], pa.int64())], names=["words", "a"])

    schema = pa.schema([(name, pa.int64()) for name in routed.columns])
    return routed.mapInArrow(task, "words array<long>, a long")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, inside: int = 100, most: int = 2000) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words in each language, by ``rank`` from 1.

    ``A-Z`` is lower-cased.  A phrase lies within a piece of text between the marks ``. , ; : ! ?`` and line ends; its words are
    runs of characters other than blanks and tabs.  All occurrences count, overlapping ones too, and a phrase needs ``least`` of them.

    A phrase that occurs ``a`` times is cut in two where ``score = floor(1000 * a * n / (l * r))`` is least: ``l`` and ``r`` count
    the parts, ``n`` all words of the language; of equal scores the first cut counts.  A phrase goes if a longer frequent one
    that contains it occurs at least ``inside`` per cent as often.  ``most`` phrases a language are returned, by falling
    score, then falling ``a``, then in byte order.

    A null text is empty and a null language is ``und``.  Repeated rows count as often as they come, other columns are ignored, and
    an empty table gives an empty result.  Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    frequent = frequent_starts(texts, longest, min(COUNTER_BITS, max(16, (size // 64).bit_length())), least)
    words = keep(word_counts(texts, frequent[0]).where((F.col("id") == 0) | (F.col("times") >= least)), "words")
    n = words.where("id = 0").agg(F.sum("times")).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n >> 21)  # a task holds its suffixes in memory
    routed = suffixes(texts, frequent, longest).repartition(tasks, *[f"w{i}" for i in range(min(3, longest))])
    single = words.where("id <> 0").select(F.array("id").alias("words"), F.col("times").alias("a"))
    counts = keep(frequent_phrases(routed, least).unionByName(single), "phrase-counts")

    size = F.size("words")
    phrases = counts.where(size > 1)
    # Any longer phrase that contains this one occurs no more often than one with a single word more.
    shorter = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    longer = phrases.where(size > 2).select(shorter.alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    phrases = phrases.join(longer, "words", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))

    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.lit(longest))})
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("words").alias(part), F.col("a").alias(count)), part)
    names = words.where("id <> 0").select("id", "lang", "word")
    totals = words.where("id = 0").select("lang", F.col("times").alias("n"))
    cuts = cuts.join(names.select("id", "lang"), F.col("words")[0] == F.col("id")).join(totals, "lang")
    score = F.expr("cast(cast(a as decimal(20, 0)) * n * 1000 div (cast(l as decimal(20, 0)) * r) as long)")
    best = cuts.groupBy("lang", "words").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("best")).select("lang", "words", "best.*")

    by_score = [F.desc("score"), F.desc("a")]
    best = keep(best.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*by_score))).where(F.col("rank") <= most), "best-phrases")
    spelt = best.select("words", F.posexplode("words").alias("at", "id")).join(names.select("id", "word"), "id")
    spelt = spelt.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelt"))  # as many as the phrase has words
    named = best.drop("rank").join(spelt, "words").withColumn("phrase", F.array_join("spelt.word", " "))
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*by_score, "phrase"))).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))

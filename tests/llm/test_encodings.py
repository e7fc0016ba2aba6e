"""Round trips: pieces, archives, fingerprints, token totals and packed sequences."""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from wayfare.llm import packing
from wayfare.llm.fingerprints import changed_paragraphs, fingerprints_of, likeness, with_fingerprints
from wayfare.llm.packing import pack_documents, packed_documents
from wayfare.llm.piece_lattice import Lattice, decode_pieces, encode_pieces, read_pieces
from wayfare.llm.scratch import new_folder
from wayfare.llm.token_counts import PATTERN, TokenTotals, count_tokens, deleted, inserted, revised
from wayfare.llm.warc import read_records, write_archives
from wayfare.llm.words import text_buffer
from wayfare.sources import filesystem

TEXTS = ["Plain words here.", "  two  spaces ", "tab\tand\nline\r\n", "▁ taken, 漢字 🙂 é\x00", "a  b  c", "x" * 20_000, "", None, "it's 3 o'clock!!", "Plain words here."]


def test_pieces_decode_to_the_same_text(spark):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pieces int")
    got = {r.doc_id: r.text for r in decode_pieces(encode_pieces(docs, pieces), pieces).collect()}
    assert got == {i: t or "" for i, t in enumerate(TEXTS)}


def test_no_path_scores_better():
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table, lattice = {pieces.texts[i]: float(pieces.scores[i]) for i in pieces.plain}, Lattice(pieces)

    def best(word: str) -> float:
        top = [0.0]
        for end in range(1, len(word) + 1):
            top.append(max(top[at] + table.get(word[at:end], lattice.worst if end - at == 1 else -1e9) for at in range(end)))
        return top[-1]

    words = [" international", "unbelievable", " naïveté", "zzzqqq", "s", " "]
    for word, ids in zip(words, lattice.encode(words)):
        assert abs(sum(pieces.scores[i] for i in memoryview(ids).cast("i")) - best(word.replace(" ", "▁"))) < 1e-6


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a/", "<p>é</p>"), (7, "http://b/ c", "<p>é</p>"), (3, None, None), (4, "http://d/", ""), (5, "http://e/", "\r\n\r\nx" * 9000), (None, "http://f/", "<p>é</p>")]
    folder = new_folder(spark, "warc-test")
    index = write_archives(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, file string"), folder)
    got = {r.page_id: tuple(r)[1:] for r in read_records(index, folder).collect()}
    assert {i: (size, kind, to) for i, (size, _, kind, to) in got.items()} == {
        1: (None, "revisit", 7), 7: (9, "response", None), 3: (None, "revisit", 4), 4: (0, "response", None), 5: (45_000, "response", None), None: (9, "response", None)
    }
    assert got[1][1] == got[7][1] == got[None][1]
    some = read_records(index.where("page_id = 5"), folder).collect()
    assert [r.page_id for r in some] == [5]


def test_fingerprints_locate_edits(spark):
    old = "\n".join(f"paragraph {i} says a few words about {i * i}" for i in range(40))
    new = old.replace("words about 100", "words on 100").replace("paragraph 30", "a new line\nparagraph 30")
    a, b = fingerprints_of(*text_buffer(pa.array([old, new])))
    assert changed_paragraphs(a, b) == [(10, 11, 10, 11), (30, 30, 30, 31)] and changed_paragraphs(a, a) == []
    assert likeness(a, a) == 1 and 0.8 < likeness(a, b) < 1
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id long, text string")
    found = [r.print for r in with_fingerprints(docs, {"text": "print"}).orderBy("id").collect()]
    assert found[0] == found[9] and found[6] == found[7] and len(set(found)) == len(TEXTS) - 2


def test_fingerprints_do_not_depend_on_the_text_before():
    text = "  starts with spaces and goes on"
    before = [f"word{i}" for i in range(40)]
    found = fingerprints_of(*text_buffer(pa.array([x for word in before for x in (word, text)])))[1::2]
    assert set(found) == set(fingerprints_of(*text_buffer(pa.array([text]))))


def test_token_counts_equal_those_of_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(i, t, "web", None) for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, lang string")
    got = {r.doc_id: r.tokens for r in count_tokens(docs, path, "v1").collect()}
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("v1", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert got == {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(TEXTS)}


def test_batches_count_once(spark):
    schema = "doc_id long, source string, lang string, tokenizer_version string, tokens long"
    counts = lambda *rows: spark.createDataFrame(rows, schema)
    totals = TokenTotals(spark, new_folder(spark, "totals-test"))
    assert totals.totals().collect() == []
    first = counts((1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", 7))
    assert totals.commit("first", inserted(first)) and not totals.commit("first", inserted(first))
    assert totals.commit("second", revised(first.where("doc_id = 1"), counts((1, "a", "en", "v2", 12))))
    assert totals.commit("third", deleted(first.where("doc_id = 3")))
    assert not totals.commit("second", inserted(first)) and totals.commit("nothing", inserted(first.limit(0)))
    # A writer that stopped has left a draft, and one that was slower finds its number taken.
    filesystem.write_text(spark, f"{totals.folder}/versions/{9:012d}.json.stopped", "")
    assert not totals._create(totals._versions()[-1], "late") and totals.commit("fourth", inserted(first.limit(0)))
    assert sorted(tuple(r) for r in totals.totals().collect()) == [("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 12)]


def test_sequences_hold_whole_documents_without_conflicts(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 50)
    rows = [(i, "word " * (i % 90) if i % 7 else "the same text", f"s{i % 5}" if i % 3 else "large", i) for i in range(300)]
    rows += [(1000, None, None, 0), (1001, "long " * 5000, "s1", 0), (None, "no id", "s2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position int")
    packed, by_id = defaultdict(list), {r[0]: r for r in rows}
    lengths = defaultdict(int)
    for r in pack_documents(docs, 128).collect():
        packed[r.sequence].append(r)
        lengths[r.doc_id] += r.length
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = {r.doc_id: r.tokens for r in count_tokens(docs.withColumn("lang", F.lit("en")), path, "v1").collect()}
    assert lengths == {i: tokens[i] + 1 for i in by_id}
    for held in packed.values():
        held.sort(key=lambda r: r.position)
        assert sum(r.length for r in held) <= 128
        assert all(a.position + a.length == b.position for a, b in zip(held, held[1:]))
        for column in (1, 2):
            known = [by_id[r.doc_id][column] for r in held if by_id[r.doc_id][column] is not None]
            assert len(known) == len(set(known))


def test_near_copies_of_other_sources_are_kept_apart(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{text} end{i}", f"s{i}") for i in range(6)] + [(10 + i, f"short text {i}", f"t{i}") for i in range(6)]
    folder = new_folder(spark, "packing-test")
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    sequences = {r.doc_id: r.sequence for r in packed_documents(spark, folder).collect()}
    assert len(sequences) == 12 and len({sequences[i] for i in range(6)}) == 6

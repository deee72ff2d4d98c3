"""Text operators against plain versions of the same rules."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealerlake.llm import byte_pairs, language_id, mixing, text_dedup, token_files, word_exchange
from dealerlake.llm.working import components, words_of
from dealerlake.session import new_run_folder


def shingles(text: str | None) -> frozenset:
    words = words_of(text)
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_components_find_the_smallest_reachable_node(spark):
    chain = [(k, k + 1) for k in range(20)] + [(40, 30), (30, 35), (7, 7)]
    found = dict(components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {k: 0 for k in range(1, 21)} | {35: 30, 40: 30}


def test_near_duplicates_equal_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(text_dedup, "BLOCK", 2)  # so that groups are dealt into blocks
    rows = [(r["doc_id"], shingles(r["text"])) for r in documents.collect()]
    group = {r["doc_id"]: r for r in text_dedup.near_duplicates(documents).collect()}
    low = {i: i for i, _ in rows}
    for _ in rows:
        for a, x in rows:
            for b, y in rows:
                if x and y and None not in (a, b) and 100 * len(x & y) >= 75 * len(x | y):
                    low[a] = min(low[a], low[b])
    assert {i: g["component_id"] for i, g in group.items()} == low
    assert all(group[i]["n_shingles"] == len(s) and group[i]["kept"] == (low[i] == i) for i, s in rows)


def test_block_search_finds_links_that_only_a_chain_gives():
    sets = [np.arange(k * 10, k * 10 + 100, dtype=np.uint64) for k in range(6)]
    assert len(text_dedup.linked(sets, np.ones(6, bool))) == 5


def test_superminhash_estimates_similarity():
    values = text_dedup.mixed(np.arange(3000, dtype=np.uint64))
    marks = text_dedup.signatures(np.concatenate([values[:2000], values[500:2500], values[:3]]), np.array([2000, 2000, 3]), 200)
    assert abs((marks[0] == marks[1]).mean() - 0.6) < 0.1
    assert (marks < np.uint64(200 << 56)).all()


def test_encoding_equals_the_library_and_decodes_to_the_text(documents):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(documents, ranks), ranks).collect()
    texts = sorted((r["text"] or "") for r in documents.collect())
    assert sorted(bytes(r["decoded"]).decode() for r in found) == texts
    assert all(r["ids"] == plain.encode_ordinary(bytes(r["decoded"]).decode()) for r in found)
    at_once = byte_pairs.encode_documents(documents, ranks, decode=True).collect()
    assert sorted(map(str, at_once)) == sorted(map(str, found))


def test_a_large_corpus_has_more_word_buckets_and_the_same_ids(documents, monkeypatch):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    few = byte_pairs.encode_documents(documents, ranks)
    monkeypatch.setattr(word_exchange, "BUCKET_TEXT", 10_000)
    many = byte_pairs.encode_documents(documents, ranks)
    size = sum(len((r["text"] or "").encode()) for r in documents.collect())
    chunks = word_exchange.number_words(documents.withColumn("learn", F.lit(True)), words_of)
    assert chunks.rdd.getNumPartitions() == -(-size // 10_000) > 8
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def test_chunks_are_cut_where_the_tokenizer_cuts(monkeypatch):
    """Texts of random white space, punctuation and letters, made up for the test, in slices of a few bytes."""
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SLICE", 200)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        model = file.read()
    plain, rng = Tokenizer.from_str(model), random.Random(3)
    texts = [None, "", *("".join(rng.choices("ab1.,'é一 \t\n\r\x85\xa0\u2003\u3000      \n\n", k=rng.randint(0, 14))) for _ in range(3000))]
    found = list(token_files.token_ids(pa.array(["cut off", *texts]).slice(1), model, 2))
    assert np.concatenate([ids for ids, _ in found]).tolist() == [i for t in texts for i in [*plain.encode(t or "", add_special_tokens=False).ids, 2]]
    assert len(found) > 1 and sum(len(sizes) for _, sizes in found) == len(texts)


def test_words_are_encoded_once_whatever_mark_follows():
    raw = np.frombuffer(b"a cat, a cat. a cat!cat", np.uint8)
    chunks, count = token_files._cut(raw, np.array([0, len(raw)]))
    assert chunks.dictionary.to_pylist() == ["a", " cat", ",", " a", ".", "!cat"] and count.tolist() == [9]


def test_token_files_hold_all_ids_in_document_order(spark, documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    folder = new_run_folder(spark, "tokens")
    token_files.write_token_files(documents, folder, path)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rows = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in documents.collect()))
    found, start = sorted(token_files.read_positions(spark, folder).collect(), key=lambda r: r["start"]), 0
    for (_, _, text), row in zip(rows, found, strict=True):
        assert (row["start"], row["tokens"]) == (start, [*plain.encode(text, add_special_tokens=False).ids, 2])
        start += row["n_tokens"]


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark):
    speech = {"aa": "the ship is with the thing and that", "bb": "le bateau est avec la chose et cela"}
    rows = [(k, " ".join(t.split()[k % 5 :]), lang) for k in range(40) for lang, t in speech.items()]
    taught = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "that thing", "old"), (2, "la chose", "old"), (3, None, "old"), (4, "123 !?", "old")], "doc_id long, text string, lang_pred string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(asked, language_id.train(taught)).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(k, "the common text", "common") for k in range(3000)] + [(3000 + k, f"rare {k}", f"rare{k}") for k in range(20)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_documents=100)
    assert model.languages == sorted({r[2] for r in rows})


def test_mix_meets_targets(documents):
    rows = mixing.mix_sources(documents).collect()
    total = sum(r["size"] for r in rows)
    targets = {r["source_size"]: r["target"] for r in rows}
    assert len(rows) == documents.count() and sum(targets.values()) == pytest.approx(total)
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    for size, target in targets.items():
        own = [r for r in rows if r["source_size"] == size]
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own) / 2 + 1
    assert sorted(map(tuple, mixing.mix_sources(documents).collect()), key=str) == sorted(map(tuple, rows), key=str)


def plain_targets(sizes: dict) -> dict:
    """Shares by weight 1, 2, 3, ...; what exceeds three times a source goes to the others, until nothing does."""
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        free = sum(w for s, w in weights.items() if s not in full)
        targets = {s: 3 * sizes[s] if s in full else left * w / free for s, w in weights.items()}
        over = {s for s in sizes if s not in full and targets[s] > 3 * sizes[s]}
        if not over:
            return targets
        full |= over


def test_targets_follow_weights_and_stop_at_three_times_a_source(spark):
    for sizes in ({"a": 100, "b": 5, "c": 1000, None: 50}, {"a": 1, "b": 1, "c": 1}, {"a": 10_000, "b": 1, "c": 2, "d": 3, "e": 400}):
        found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r["source"]: r["target"] for r in found} == pytest.approx(plain_targets(sizes))



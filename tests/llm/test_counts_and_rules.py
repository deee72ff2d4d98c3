"""Collocations, the Merkle manifest and the quality rules against plain versions of their rules."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dealerlake.llm import collocations, merkle_manifest, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def plain_collocations(rows, fewest: int, reported: int) -> set:
    found: dict = defaultdict(Counter)
    for row in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row["text"] or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[row["lang"] or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    best = set()
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i : i + k]] == a}
        scored = []
        for p, a in frequent.items():
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored += [] if p in inside else [(-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]])]
        best |= {(lang, at, p.decode(), -a, l, r, n, -s) for at, (s, a, p, l, r) in enumerate(sorted(scored)[:reported], 1)}
    return best


@pytest.mark.parametrize("fewest, reported", [(15, 2000), (8, 20)])
def test_collocations_equal_counting_every_phrase(documents, monkeypatch, fewest, reported):
    monkeypatch.setattr(collocations, "BUCKET_CHARACTERS", 20_000)  # so that several buckets answer
    phrases = ["New york, new York", "so far so far so far so far", "a\tb  a b\x0bb a\x00b a\x01 a b"] * 9
    more = documents.sparkSession.createDataFrame([(f"{p}! {p} {k % 4}", "yy") for k, p in enumerate(phrases)], "text string, lang string")
    rows = documents.select("text", "lang").union(more)
    expected = plain_collocations(rows.collect(), fewest, reported)
    assert {tuple(r) for r in collocations.collocations(rows, fewest, reported).collect()} == expected
    assert len(expected) > 10


def sha(*inputs: str) -> str:
    return hashlib.sha256("".join(inputs).encode("utf-8", "replace")).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The top digest, and each node's siblings on the way there."""
    proofs, below = ["" for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for i in runs:
            for k in range(i, min(i + 3, len(nodes))):
                for leaf in below[k]:
                    proofs[leaf] += "".join(nodes[i:k] + nodes[k + 1 : i + 3])
        nodes, below = [sha(*nodes[i : i + 3]) for i in runs], [sum(below[i : i + 3], []) for i in runs]
    return nodes[0], proofs


def test_manifest_equals_a_plain_tree_and_finds_changed_texts(documents, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LEVELS", 1)  # so that trees are built in several passes
    rows = documents.withColumn("n_chars", F.when(F.col("doc_id") % 4 > 0, F.length("text")))
    by_source = defaultdict(list)
    for r in rows.collect():
        values = [None if v is None else str(v) for v in (r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"])]
        leaf = sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])
        by_source[r["source"]].append((r["doc_id"] is not None, r["doc_id"], leaf))
    sources = sorted(by_source, key=lambda s: (s is not None, s or ""))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(by_source[s])]) for s in sources}
    root, of_sources = plain_tree([trees[s][0] for s in sources])
    expected = sorted((str(doc_id), leaf, trees[s][0], root, sha(own + above))
                      for s, above in zip(sources, of_sources, strict=True) for (_, doc_id, leaf), own in zip(sorted(by_source[s]), trees[s][1], strict=True))
    changed = F.col("text").contains("e")
    found = merkle_manifest.manifest(rows, F.when(changed, F.translate("text", "e", "")).otherwise(F.col("text")))
    found = found.withColumn("proof", F.sha2(merkle_manifest.proof(F.col("path")), 256)).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == expected
    tampered = {r["doc_id"] for r in rows.where(changed).collect()}
    assert all(r["verified"] == (r["doc_id"] not in tampered) == (r["folded_root"] == root) for r in found)


def plain_measures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(documents):
    eight = "one two three four five six seven eight"
    odd = [f"{eight} x {eight} y", f"{eight} " * 3, "a b " * 30, "same line\nsame line\n\n \n \nsame line", "# $5 a|b <p> 100% *"]
    texts = documents.select("text").union(documents.sparkSession.createDataFrame([(t,) for t in odd], "text string"))
    rows = texts.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.lit("xx").alias("lang"), F.lit(None).cast("string").alias("source"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(tuple(r[c] for c in columns) for r in quality_rules.measure(rows).collect()) == sorted(plain_measures(r["text"]) for r in rows.collect())


def test_limits_follow_the_language_and_source(spark):
    """Made-up texts: listings full of symbols are normal in one source and odd in the other."""

    def prose(k: int) -> str:
        return " ".join(f"w{k}x{i}" for i in range(60))

    def listing(k: int) -> str:
        return " ".join(f"v{k}x{i} <" for i in range(40))

    rows = [(k, prose(k), "en", "novels") for k in range(150)] + [(1000 + k, listing(k), "en", "code") for k in range(150)]
    rows += [(5000, listing(5000), "en", "novels"), (5001, None, None, None), (5002, prose(5002), "en", "small")]
    verdict = {r["doc_id"]: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(verdict[i]["kept"] for i in [*range(150), *range(1000, 1150), 5002])
    assert not verdict[5000]["kept"] and not verdict[5000]["base_failed"]
    assert verdict[5001]["base_failed"] and not verdict[5001]["kept"]


def test_empty_tables_give_empty_results(nothing):
    assert collocations.collocations(nothing).count() == 0
    assert merkle_manifest.manifest(nothing.withColumn("n_chars", F.lit(1))).count() == 0
    assert quality_rules.judge(nothing).count() == 0

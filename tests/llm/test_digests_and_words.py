"""Subword spans, Merkle proofs and source audits against plain versions, on small invented rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from papergraph.llm import merkle, queries, source_audit, subwords
from papergraph.llm.subwords import CharacterMap, PieceEncoder

# "key", "place", "size", "tree", "n" and "ids" are names the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, key string, place string, size string, "
          "tree string, n string, ids string")


def rows():
    """Invented words in a few languages and sources, one source with most rows; blanks, nulls and a very long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abdeiknorstu", k=rng.randint(1, 19))) for _ in range(60)] + ["Été", "日本", "Abdei"]
    texts = ["".join(rng.choice([" ", "\n", ", ", "7"]) + w for w in rng.choices(vocabulary, k=rng.randint(1, 60)))
             for _ in range(150)]
    texts += ["", None, " \n ", "12 34", "ABCDEFGH abcdefgh abcdefghi", "½ ＡＢＣ é ▁ \t\0", " ".join(vocabulary * 300)]
    found = []
    for i, text in enumerate(texts):
        lang = None if i % 31 == 0 else "xx" if i == 40 else rng.choice(["en", "de"])
        source = None if i % 29 == 0 else rng.choice(["src0"] * 4 + ["src1", "src10", "Ä", ""])
        found.append((i * 7 - 20, text, lang, source, None if i % 13 == 0 else len(text or "")))
    return found


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    wide = [row + ("x",) * 6 for row in rows()]
    spark.createDataFrame(wide, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ------------------------------------------------------------------- subwords --

def test_subwords_equal_the_library(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=subwords.default_file())
    found = {r["doc_id"]: r for r in queries.document_subwords(spark, folder).collect()}
    assert len(found) == len(rows())
    for doc, text, *_ in rows():
        ids = library.encode(text or "")
        want = len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids) if ids else "")
        assert (found[doc]["n_tokens"], found[doc]["ids_sha256"], found[doc]["decoded_sha256"]) == want


def test_spans_cover_the_original_bytes(spark, folder, empty, monkeypatch):
    monkeypatch.setattr(subwords, "HELD_TOKENS", 50)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {doc: (text or "").encode() for doc, text, *_ in rows()}
    for r in subwords.encoded_texts(docs.union(docs)).collect():
        text = texts[r["doc_id"]]
        assert b"".join(text[a:b] for a, b in zip(r["begins"], r["ends"])) == text
    assert subwords.encoded_texts(empty, decoded=True).count() == 0


@pytest.mark.parametrize("tidy", [True, False])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf"])
def test_normalising_by_a_character_map_equals_the_library(rule, tidy):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, remove_extra_whitespaces=tidy,
                                                    add_dummy_prefix=True, escape_whitespaces=True)
    with open(subwords.default_file(), "rb") as f:
        encoder = PieceEncoder(f.read())
    settings = dict(subwords._fields(dict(subwords._fields(library.serialized_model_proto()))[3]))
    encoder.map, encoder.tidy = CharacterMap(settings[2]), tidy
    rng = random.Random(3)
    signs = "ab Z  \n\t　½ＡＢｶﾞé́̀ﬁ▁한​日🎉"
    for text in ["", " ", "  a  b  ", *("".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(300))]:
        normal, begins, ends = encoder.normalise(text.encode())
        assert normal.decode() == library.normalize(text)
        assert (np.diff(begins) >= 0).all() and (begins <= ends).all() and len(begins) == len(normal)
    ids, begins, ends = encoder.encode("x½ ＡＢ".encode())
    spans = [("x½ ＡＢ".encode()[a:b]).decode() for a, b in zip(begins, ends)]
    assert "½" in spans and "Ａ" in "".join(spans)


# --------------------------------------------------------------------- Merkle --

def plain_manifest(docs):
    """Every row's leaf, subroot, root, proof, and folded root after the loss of line breaks."""
    def leaf(doc, text, lang, source, n_chars):
        values = (doc, source, lang, n_chars, text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def climb(nodes, paths):
        """Top of a tree; each leaf's path gets (left, right) siblings of every level."""
        under = [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            for i, members in enumerate(under):
                first = i - i % 3
                for m in members:
                    paths[m].append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 3])))
            under = [sum(under[i:i + 3], []) for i in range(0, len(under), 3)]
            nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        return nodes[0]

    groups = defaultdict(list)
    for row in docs:
        groups[row[3]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    paths = {name: [[] for _ in groups[name]] for name in names}
    tops = [climb([leaf(*row) for row in sorted(groups[name])], paths[name]) for name in names]
    onward = [[] for _ in names]
    root = climb(tops, onward)
    found = {}
    for name, top, more in zip(names, tops, onward):
        for row, path in zip(sorted(groups[name]), paths[name]):
            doc, text, *rest = row
            copy = text.replace("\n", "") if text and zlib.crc32(str(doc).encode()) % 2 == 0 else text
            node = leaf(doc, copy, *rest)
            for a, b in path + more:
                node = sha(a + node + b)
            proof = sha("".join(a + b for a, b in path + more))
            found[doc] = leaf(*row), top, root, proof, node, node == root
    return found


def test_manifest_equals_a_plain_tree(spark, folder):
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.document_manifest(spark, folder).collect()}
    want = plain_manifest(rows())
    assert found == want
    assert {v[-1] for v in want.values()} == {True, False}


@pytest.mark.parametrize("levels", [1, 2])
def test_small_superblocks_give_the_same_proofs(spark, folder, levels):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    leaf = merkle.row_digest(docs["doc_id"], docs["text"])
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), leaf.alias("claimed"))
    whole, parts = ({r["doc_id"]: r for r in merkle.merkle_proofs(leaves, levels=n).collect()} for n in (9, levels))
    assert whole == parts and len(whole) == len(rows())
    assert all(r["folded_root"] == r["root"] == merkle.fold(r["leaf"], r["left"], r["right"]) for r in whole.values())


def test_manifest_of_odd_tables(spark, empty):
    columns = "doc_id long, source string, leaf string, claimed string"
    assert merkle.merkle_proofs(spark.createDataFrame([], columns)).count() == 0
    lone = merkle.merkle_proofs(spark.createDataFrame([(None, None, "a", "a")], columns)).collect()
    assert [(r["subroot"], r["root"], r["left"], r["folded_root"]) for r in lone] == [("a", "a", [], "a")]
    copies = merkle.merkle_proofs(spark.createDataFrame([(1, "s", "a", "b")] * 4, columns), levels=1).collect()
    assert {r["root"] for r in copies} == {merkle.digest([merkle.digest("aaa"), merkle.digest("a")])}
    assert all(r["folded_root"] != r["root"] for r in copies)


# --------------------------------------------------------------- source audit --

def plain_divergence(docs, least):
    found = []
    docs = [(lang or "", source or "", [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
        for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for _, text, lang, source, _ in docs]
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        spread = Counter(w for d in own for w in set(d[2]))
        kept = sorted(w for w in spread if spread[w] >= least)
        counts = {s: Counter(w for d in own if d[1] == s for w in d[2] if spread[w] >= least) for s in {d[1] for d in own}}
        whole = sum(counts.values(), Counter())

        def share(used, word):
            return 1 + 10**9 * (used[word] + 2) // (used.total() + 2 * len(kept))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s in counts:
            pairs = [(o, sum(apart(share(counts[s], w), share(counts[o], w)) for w in kept)) for o in counts if o != s]
            terms = [(w, apart(share(counts[s], w), share(whole, w))) for w in kept
                     if counts[s][w] and share(counts[s], w) > share(whole, w)]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found += [(lang, s, part, *item, rank) for rank, item in enumerate(items[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("slice_bytes, cells", [(16 << 20, 1 << 20), (700, 12)])
def test_divergence_equals_plain_counts(spark, folder, monkeypatch, slice_bytes, cells):
    monkeypatch.setattr(source_audit, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(source_audit, "CELLS", cells)
    found = sorted(map(tuple, queries.source_word_divergence(spark, folder).collect()))
    assert found == plain_divergence(rows(), 10)


def test_divergence_of_odd_tables(spark, empty):
    assert source_audit.source_divergence(empty).count() == 0
    few = spark.createDataFrame([("a b", "en", "x"), (None, "en", "y"), (None, None, None)],
                                "text string, lang string, source string")
    assert sorted(map(tuple, source_audit.source_divergence(few).collect())) == [
        ("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]


def test_shares_are_exact_beyond_64_bits():
    counts, total, terms = 9_000_000_000_123, 31_000_000_000_457, 7_000_001
    want = 1 + 10**9 * (counts + 2) // (total + 2 * terms)
    assert source_audit.shares(np.array([counts]), np.array([total]), terms)[0] == want

"""The text operators against plain restatements of what they compute, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest

from papergraph.llm import decontamination, licences, packing, page_text, paragraph_sketch, secret_scan, simhash
from papergraph.llm import surrogates, token_counts, toxicity
from papergraph.llm.text import words

SCHEMA = "doc_id long, text string, fingerprint string, label string"


@pytest.fixture(scope="module")
def texts():
    """Invented words: near copies, exact copies, a very long text, blank texts and a null."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abdeiknorstu", k=rng.randint(2, 7))) for _ in range(400)] + ["Été,", "don't", "42"]
    found = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    found += [t + " more" for t in found[:20]] + found[:5] * 3 + ["", " \n\t", None, "x", " ".join(rng.choices(vocabulary, k=9000))]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    return rows


def test_words_match_their_pattern(texts):
    assert all([w.decode() for w in words((t or "").encode())] == plain_words(t) for t in texts)


# ---------------------------------------------------------------- near duplicates --

def test_near_duplicate_groups_match_all_pairs(docs, texts, empty):
    prints = simhash.fingerprints(docs)
    found = by_id(simhash.near_duplicate_groups(prints))
    values = {i: simhash.fingerprint((t or "").encode()) for i, t in enumerate(texts)}
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            for j in values:
                if (values[i] ^ values[j]).bit_count() <= 2 and group[j] > group[i]:
                    group[j], changed = group[i], True
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert len(set(group.values())) < len(group)
    assert simhash.near_duplicate_groups(simhash.fingerprints(empty)).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_tiles_lose_no_link(spark, bits):
    rng = random.Random(bits)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), bits)) for v in values[:20]]
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    found = by_id(simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long"), bits))
    assert all(found[i]["component_id"] == found[40 + i]["component_id"] for i in range(20))


# ------------------------------------------------------------------------- tokens --

@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_match_the_library(spark, tokenizer, texts, empty):
    odd = ["<|endoftext|>", "a<|startoftext|>b", "ΣΑΣ İ ŉ", "it's'll ''s", "１２ ½ x²", "é e", "日本語 テキスト", "😀😀"]
    rows = list(enumerate(texts + odd))
    found = by_id(token_counts.token_counts(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows:
        assert found[i]["n_tokens"] == len(tokenizer.encode(text or "", add_special_tokens=False).ids), text
        assert found[i]["n_bytes"] == len((text or "").encode())
    assert token_counts.token_counts(empty).count() == 0


def test_packing_keeps_every_token_and_is_tight(docs, texts, tokenizer, empty):
    capacity = 256
    found = packing.pack_sequences(packing.token_pieces(docs, capacity), capacity).collect()
    wanted = Counter()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start:start + capacity]
            wanted[i, piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == wanted
    ends: dict = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= capacity
    room: list[int] = []  # what first-fit decreasing leaves free in each of its sequences
    for length in sorted((r["length"] for r in found), reverse=True):
        at = next((i for i, free in enumerate(room) if free >= length), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else capacity) - length]
    assert len(ends) <= len(room)
    assert packing.pack_sequences(packing.token_pieces(empty)).count() == 0


def test_plan_uses_each_length_exactly():
    rng = random.Random(1)
    histogram = {n: rng.randint(1, 5000) for n in rng.sample(range(1, 513), 200)} | {512: 70_000}
    used = Counter()
    for lengths, repeats in packing.plan_patterns(histogram, 512):
        assert sum(n * k for n, k in lengths) <= 512
        for n, k in lengths:
            used[n] += k * repeats
    assert used == histogram


# ------------------------------------------------------------------ decontamination --

def test_benchmark_passages_match_a_plain_search(spark, docs, texts, empty, monkeypatch):
    long = plain_words(texts[-1])
    items = [(1, " ".join(long[50:75])), (2, " ".join(long[70:83])), (2, " ".join(long[70:83])), (3, "x"), (4, None),
             (5, ""), (6, " ".join(long[200:204])), (None, "x"), (7, "never seen anywhere in these texts at all, not once")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns: dict = {}
    for item, text in items:
        own = plain_words(text)
        size = min(10, len(own))
        if item is not None and own:
            for i in range(len(own) - size + 1):
                patterns.setdefault(tuple(own[i:i + size]), set()).add(str(item))

    def check():
        rows = decontamination.benchmark_passages(docs, benchmark)
        found = by_id(rows.select("doc_id", "n_words", "spans", decontamination.covered_words().alias("n")))
        for i, text in enumerate(texts):
            own, hit, names = plain_words(text), set(), set()
            for pattern, its in patterns.items():
                for at in range(len(own) - len(pattern) + 1):
                    if tuple(own[at:at + len(pattern)]) == pattern:
                        hit.update(range(at, at + len(pattern)))
                        names |= its
            assert (found[i]["n_words"], found[i]["n"], {s["item"] for s in found[i]["spans"]}) == (len(own), len(hit), names)

    check()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)  # several blocks give the same result
    check()
    assert decontamination.benchmark_passages(empty, benchmark).count() == 0


# -------------------------------------------------------------------------- secrets --

def test_secrets_match_a_plain_search(spark, empty):
    # Made-up credentials, pieced together at random.
    parts = ["password", "Api_Key", "TOKEN", "secret", ": ", "=", "= \"", "'", " ", "é", "😀", "abcdefghijkl", "AKIA",
             "ABCDEFGHIJKLMNOP", "0123456789abcdef", "ghp_" + "a1B2" * 9, "\n", "short"]
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14)))) for i in range(400)] + [(400, None), (400, None), (None, "")]
    found = secret_scan.with_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        wanted = sorted(
            (m.start(), rank, m.end(), rule.kind) for rank, rule in enumerate(secret_scan.RULES)
            for m in re.finditer(rule.pattern, r["text"] or "") if len(m[rule.group]) >= rule.least)
        assert [tuple(s) for s in r["secrets"]] == wanted
    assert secret_scan.with_secrets(empty).count() == 0


def test_trigram_queries_hold_for_every_match():
    assert secret_scan.trigram_query("[0-9a-f]{16,}") is None
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert secret_scan.trigram_query("ab(cd|ef)?g") is None
    assert secret_scan.trigram_query("api_?key") == [{"api", "pik", "ike", "key"}, {"api", "pi_", "i_k", "_ke", "key"}]


def test_candidates_hold_all_trigrams_of_an_alternative(spark):
    """Random texts made of pieces of trigrams, against a plain look at every trigram."""
    rng = random.Random(5)
    queries = {r.kind: q for r in secret_scan.RULES if (q := secret_scan.trigram_query(r.pattern))}
    pieces = sorted({t for q in queries.values() for alternative in q for t in alternative})
    texts = ["", None, *("|".join(rng.sample(pieces, rng.randint(1, len(pieces)))).upper() for _ in range(80))]
    want = {i: {kind for kind, q in queries.items() if any(all(t in text.lower() for t in a) for a in q)}
            for i, text in enumerate(texts) if text}
    got = secret_scan.candidates(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), queries, "n", "text")
    assert {r["_key"]: set(r["_rules"]) for r in got.collect()} == {i: kinds for i, kinds in want.items() if kinds}
    assert 20 < sum(map(len, want.values())) < 80 * len(queries)


def test_masking_replaces_secrets_only(spark):
    row = spark.createDataFrame([(1, "é token = abcdefghijklmnop end")], "doc_id long, text string")
    assert secret_scan.with_secrets(row).select(secret_scan.masked()).first()[0] == "é [assign] end"


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: random characters between the usual lines.
    rng = random.Random(8)
    lines = ["".join(rng.choices("ABCDwxyz0189+/", k=64)) for _ in range(20)] + ["Qx7/zz9A=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    hyphens = "a-b " * 50_000
    cases = {
        "\n".join(["see", begin, *lines, end, "so it ends"]): "see\n[private_key]\nso it ends",
        "\n".join([begin, fields, *lines, end, begin, *lines, end]): "[private_key]\n[private_key]",
        "\\n".join([begin, *lines, end]) + '"}': '[private_key]"}',
        " ".join([begin, *lines, end, "more"]): "[private_key] more",
        "\n".join([begin, *lines, "", "So it was cut off."]): "[private_key]\n\nSo it was cut off.",
        "\n".join([begin, fields, *lines[:7], lines[7][:30]]): "[private_key]",
        f"{begin} {hyphens}": f"[private_key] {hyphens}",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = secret_scan.with_secrets(docs).select("doc_id", secret_scan.masked().alias("text"), "secrets").collect()
    assert [r["text"] for r in sorted(found, key=lambda r: r["doc_id"])] == list(cases.values())
    for r in found:
        rule = next(rule for rule in secret_scan.RULES if rule.kind == "private_key")
        spans = [m.span() for m in re.finditer(rule.pattern, list(cases)[r["doc_id"]])]
        assert spans == [(s["start"], s["end"]) for s in r["secrets"] if s["kind"] == "private_key"]


# ------------------------------------------------------------------------- licences --

def test_licence_names_count_wherever_they_stand(spark, empty):
    rows = [(1, "Released under the MIT License. mit-license"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, "by cc"),
            (5, "Licensed under the Apache License, Version 2.0"), (6, "GNU GNU General Public License, version 3."), (6, "mit")]
    found = licences.licence_places(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    places = [[(p["start"], p["label"]) for p in r["places"]] for r in sorted(found, key=lambda r: (r["doc_id"], -r["n_words"]))]
    assert places == [[(3, "mit"), (5, "mit")], [(2, "cc-by"), (2, "cc-by-nc")], [], [],
                      [(0, "apache-2.0"), (3, "apache")], [(1, "gpl"), (1, "gpl-3.0")], []]
    assert licences.licence_places(empty).count() == 0


# --------------------------------------------------------------------- fingerprints --

def test_peeling_recovers_all_differences():
    rng = np.random.default_rng(3)
    for shared, removed, added in [(0, 0, 0), (50, 1, 0), (3, 200, 170), (1000, 7, 9)]:
        values = np.unique(rng.integers(0, 1 << 63, shared + removed + added).astype(np.uint64))
        rng.shuffle(values)
        old, new = values[:shared + removed], np.delete(values, np.s_[shared:shared + removed])
        gone, come = paragraph_sketch.difference(old, new)
        assert set(gone) == set(old) - set(new) and set(come) == set(new) - set(old)


def test_stored_fingerprints_tell_what_differs():
    values = np.unique(np.random.default_rng(6).integers(0, 1 << 63, 400).astype(np.uint64))
    np.random.default_rng(7).shuffle(values)
    for old, new in [(values[:300], values[40:310]), (values[:40], values[20:60]), (values[:9], values[:200][:100])]:
        tables = [paragraph_sketch.stored(paragraph_sketch.fingerprint(v).text()) for v in (old, new)]
        if len(old) == 9:  # too different for the smaller one
            assert tables[0].minus(tables[1]).peel() is None
            continue
        gone, come = tables[0].minus(tables[1]).peel()
        assert set(gone) == set(old) - set(new) and set(come) == set(new) - set(old)


@pytest.mark.parametrize("letters", ["abcdefgh   ", "春夏秋冬山川草木日月火水", "a"])
def test_texts_without_breaks_share_their_unchanged_part(letters):
    rng = random.Random(4)
    first, second, other = ("".join(rng.choices(letters, k=1500)) for _ in range(3))
    old, new = (paragraph_sketch.passage_digests(t) for t in (first + second, first + other[:700]))
    assert 0.35 < paragraph_sketch.likeness(old, new) <= 1
    if len(letters) > 1:  # text put in front moves no cut for long
        moved = paragraph_sketch.passage_digests(other[:333] + first + second)
        assert paragraph_sketch.likeness(old, moved) > 0.8
    assert "".join("".join(paragraph_sketch.passages(first)).split()) == "".join(first.split())


def test_edits_take_the_next_text(docs, texts, empty):
    found = by_id(paragraph_sketch.edited_fingerprints(docs))
    for i, text in enumerate(texts):
        own, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + after[:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i]["near_next"] <= 1
    assert len({r["fingerprint"] for r in found.values() if texts[r["doc_id"]] == texts[0]}) == 1
    assert paragraph_sketch.edited_fingerprints(empty).count() == 0


# ------------------------------------------------------------------------ page text --

def test_main_text_leaves_out_what_surrounds_it(spark):
    # Made-up pages; the last ones don't label their content.
    inner = "<h1>A &amp; B</h1><p>First  <b>bold\nwords</b> here.<br>More.<form>Name <input></form><p>Second one."
    around = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home page"
              "</a></ul></nav><div class=ad>Buy this now, it is very good</div>{}<footer>Rights reserved by us</footer>")
    pages = [(i, around.format(f"<article>{inner}</article>")) for i in range(5)]
    pages += [(5, around.format(f"<div>{inner}</div>")), (6, None), (7, ""), (8, "a < b"), (9, "<nav>menu</nav>"), (9, "<p")]
    found = page_text.page_texts(spark.createDataFrame(pages, "page_id long, html string")).collect()
    wanted = "A & B\n\nFirst bold words here. More.\n\nSecond one."
    assert [r["text"] for r in sorted(found, key=lambda r: r["page_id"])][:9] == [wanted] * 6 + ["", "", "a < b"]
    assert "" in [r["text"] for r in found if r["page_id"] == 9]


def test_names_around_the_whole_page_do_not_hide_it(spark):
    # Made-up pages; some label their content.
    prose = "".join(f"<p>Sentence number {i} says a few plain words more.</p>" for i in range(9))
    wanted = "\n\n".join(f"Sentence number {i} says a few plain words more." for i in range(9))
    menu = "<div class=sidebar><ul><li><a href=/>Other things to read on this site today</a></ul></div>"
    widgets = prose.replace("<p>", "<div class='widget widget-text'><p>").replace("</p>", "</p></div>")
    pages = [f"<body class=no-sidebar>{menu}<article>{prose}</article></body>", f"<body class=no-sidebar>{menu}{prose}</body>",
             f"<body>{menu}<div class=has-sidebar><main>{prose}</main></div></body>", f"<body>{menu}{widgets}</body>",
             f"<body>{menu}<article class='post share'>{widgets}</article></body>", f"<form id=login>{menu}{prose}</form>"]
    for group in [pages, *([page] for page in pages)]:
        counts = page_text.name_counts(spark.createDataFrame([(page,) for page in group], "html string"))
        weights = page_text.log_odds(counts.collect())
        assert [page_text.main_text(page, weights) for page in group] == [wanted] * len(group)


def test_rare_names_keep_their_weight(spark, monkeypatch):
    # Made-up pages of many small sites, each with a name of its own for its menu.
    pages = [(2 * i + labelled, f"<div class=m{i}>Some words of the menu here</div><{tag}><p>The text of page {i} is this one.</{tag}>")
             for i in range(12) for labelled, tag in enumerate(["div", "article"])]
    monkeypatch.setattr(page_text, "MOST_NAMES", 5)
    found = page_text.page_texts(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"The text of page {i // 2} is this one." for i, _ in pages}


# ------------------------------------------------------------------------- toxicity --

def test_severity_on_held_out_texts(spark, empty):
    # Stand-ins for abusive words, invented for the test.
    rng = random.Random(2)
    plain, bad = [f"w{i}" for i in range(300)], ["grubnak", "vilzot", "snargle", "prokkit"]

    def text(toxic):
        own = rng.choices(plain, k=60) + [w + rng.choice(["", "en", "s"]) for w in rng.choices(bad, k=toxic)]
        return " ".join(rng.sample(own, len(own)))

    severity = [rng.choice([0, 0, 1, 3, 8]) for _ in range(600)]
    docs = spark.createDataFrame([(i, text(s)) for i, s in enumerate(severity)] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, int(s > 0)) for i, s in enumerate(severity[:400])] + [(401, None), (None, 1)], "doc_id long, toxic int")
    found = by_id(toxicity.toxic_severity(docs, toxicity.fit_severity(docs, labels)))
    right = sum(found[i]["toxic"] == (severity[i] > 0) for i in range(400, 600))
    assert right >= 196
    means = [np.mean([found[i]["expected_severity"] for i in range(400, 600) if severity[i] == s]) for s in (0, 1, 3, 8)]
    assert means == sorted(means)
    nothing = toxicity.fit_severity(docs, labels.where("toxic = 0"))
    assert toxicity.toxic_severity(docs, nothing).where("toxic").count() == 0
    assert toxicity.toxic_severity(empty, nothing).count() == 0


# ----------------------------------------------------------------------- surrogates --

@pytest.mark.parametrize("size", [2, 3, 10, 97])
def test_permutations_move_every_number(size):
    permute = surrogates.Permutation(b"key")
    moved = [permute(i, size, "form") for i in range(size)]
    assert sorted(moved) == list(range(size)) and all(a != b for a, b in enumerate(moved))


def test_people_are_found_in_every_form_and_stay_the_same():
    # Made-up people.
    hide = surrogates.Surrogates(b"key")
    text = "Anna Smith called. Smith said that Anna's friend, SMITH, left."
    new, kinds = surrogates.pseudonymise(text, hide)
    given, surname = new.split()[:2]
    assert new == f"{given} {surname} called. {surname} said that {given}'s friend, {surname.upper()}, left."
    assert kinds == ["name"] * 4 and given != "Anna" and surname != "Smith"
    for name in ("Emily Smith", "John F. Kennedy", "JOHN SMITH", "J. F. Kennedy", "J.F. Kennedy", "Zelda Jones", "Xaver Q. Tromp",
                 "Anna O'Hara-Lund", "Vincent van Dorp"):
        new, kinds = surrogates.pseudonymise(f"Yesterday {name} came.", hide)
        assert kinds == ["name"] and not set(re.findall(r"\w{4,}", name)) & set(re.findall(r"\w+", new)), new
    assert "Tromp" not in surrogates.pseudonymise("We met Dr. Tromp and Mrs Tromp.", hide)[0]
    for other in ("This is the MIT License. The New York Times wrote it.", "Take plan B. Then go."):
        assert surrogates.pseudonymise(other, hide) == (other, [])


def test_surrogates_keep_form_and_identity(spark, empty):
    # Made-up people and numbers.
    text = "John Smith, +1 (743) 555-3824 or 743-555-3824, 4111 1111 1111 1111, Ann.Lee@mail.example.com; John Smith"
    rows = [(1, text), (1, text), (2, None), (3, "nothing personal in 2024")]
    found = spark.createDataFrame(rows, "doc_id long, text string").transform(surrogates.with_surrogates, "key").collect()
    new = [r["text"] for r in sorted(found, key=lambda r: r["doc_id"])]
    assert new[0] == new[1] and new[2:] == [None, "nothing personal in 2024"]
    name, phone, local, card, mail = re.fullmatch(
        r"(\w+ \w+), \+1 (\(\d{3}\) \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4}), ((?:\d{4} ?){4}), (\w+\.\w+@\w+\.\w+\.com); \1", new[0]).groups()
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", local)
    assert name.split()[0] in surrogates.GIVEN_NAMES["latin", "male"]
    digits = re.sub(r"\D", "", card)
    assert surrogates._check_digit(digits[:-1]) == int(digits[-1])
    assert not any(old in new[0] for old in ("Smith", "555", "4111", "Lee@"))
    assert surrogates.with_surrogates(empty, "key").count() == 0


def test_digits_of_any_script_keep_their_form():
    # Made-up numbers.
    own = surrogates.Surrogates(b"key")
    for text in ("Card ４１１１ １１１１ １１１１ １１１１ now", "٤١١١١١١١١١١١١١١١", "+81 ９０-１２３４-５６７８", "１０.0.0.1",
                 "DE89 3704 0044 0532 0130 00"):
        new, kinds = surrogates.pseudonymise(text, own)
        assert new != text and len(kinds) == 1
        if "." not in text:
            assert [ord(c) - int(c) if c.isdecimal() else c for c in new] == [
                ord(c) - int(c) if c.isdecimal() else c for c in text]
    plain, wide = (surrogates.pseudonymise(t, own)[0] for t in ("4111111111111111", "４１１１１１１１１１１１１１１１"))
    assert plain == "".join(str(int(c)) for c in wide)
    new, kinds = surrogates.pseudonymise("Pay GB82 WEST 1234 5698 7654 32 today", own)
    account = new[4:-6].replace(" ", "")
    assert kinds == ["iban"] and account[:2] == "GB" and surrogates._valid_account(account)


def test_random_signs_never_stop_the_replacement():
    rng = random.Random(13)
    own = surrogates.Surrogates(b"key")
    signs = "0123456789٠٣٩０５９𝟎𝟗५²½ǅßİŉAaZz@.+-() '’,\n:ÉéЖжΩω日本\u0301\u200d"
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(1, 60)))
        text += rng.choice(["", " 4111 1111 1111 1111", " Anna " + rng.choice(signs) + "İx", " +49 30 ५५५५ 1234"])
        surrogates.pseudonymise(text, own)


def test_articles_keep_their_own_header():
    # Made-up pages with a header for the site and one for the article, then with reader comments.
    page = ("<body><header class=top>Our Site</header><article><header><h1>The title</h1></header><p>{} words of the text."
            "</p><div class=replies><p>I like it</p></div></article></body>")
    pages = [page.format(i) for i in range(4)]
    weights = page_text.log_odds(
        {"name": n, "yes": sum(y for m, y, _ in found if m == n), "no": sum(o for m, _, o in found if m == n)}
        for found in [[c for p in pages for c in page_text._label_counts(p)]] for n in {m for m, *_ in found})
    for known in (weights, {}):
        assert page_text.main_text(pages[1], known) == "The title\n\n1 words of the text."
    plain = "<body><header>Our Site</header><div><h1>The title</h1><p>Some words of the text.</p></div></body>"
    assert page_text.main_text(plain, {}) == "The title\n\nSome words of the text."

"""Corpus operators against brute-force versions on small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tickcast.llm import embedding_dedup, line_dedup, mixing, packing, perspectives, pseudonyms, quality, simhash, suffix_dedup, token_files
from tickcast.llm.tokens import tokenizer_path
from tickcast.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, size string, component string"


def rows_for(texts):
    """Documents with extra columns whose names clash with those that operators add."""
    return [(i, t, [None, "b", "a", "c"][i % 4], "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(200)]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    passage = " ".join(rng.choice(words) for _ in range(150))
    made += [made[0], made[0], made[1] + " end", made[2][:400] + passage, passage + made[3], made[4] + "\n" + passage + "\n" + made[5]]
    made += [None, "", " \n ", "a", "one line\n" * 400, "ab" * 3000, " ".join(rng.choice(words) for _ in range(20_000))]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_for(texts), DOCS).repartition(3)


def reach(links, nodes):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_quality_measures(docs, texts):
    found = {r.doc_id: r for r in quality.rule_ledger(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k : k + 5])].append(k)
        repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words, found[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
    ledger = quality.rule_ledger(docs)
    kept = quality.keep_passing(docs)
    assert kept.columns == docs.columns and kept.count() == ledger.where(quality.passes("v1")).count()
    ablated = {r.rule: r for r in quality.ablation(ledger, "v1").collect()}
    assert ablated["few_words"].n_failed == sum(len(WORD.findall(t or "")) < 10 for t in texts)


def test_simhash_groups(docs, texts):
    def bits(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = reach(links, range(len(texts)))
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.bits % 2**64, r.component_id) for r in found} == {i: (prints[i], want[i]) for i in want}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(want.values())


@pytest.mark.parametrize("sort_limit", [4096, 1])
def test_passages(docs, texts, monkeypatch, sort_limit):
    monkeypatch.setattr(suffix_dedup, "SORT_STRETCHES", sort_limit)
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[k : k + 400] for r in raw for k in range(len(r) - 399))
    found = {r.doc_id: r for r in suffix_dedup.drop_repeated_passages(docs).collect()}
    for i, r in enumerate(raw):
        gone = bytearray(len(r))
        for k in range(len(r) - 399):
            if count[r[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(r, gone) if not g)
        assert (found[i].n_bytes, hashlib.md5(found[i].kept).digest()) == (len(r), hashlib.md5(kept).digest())
        assert sum(x["length"] for x in found[i].removed) == sum(gone)


def test_shared_lines(spark):
    rows = [(i, f"own {i}\nshared by all \nrepeated here\nrepeated here\n", f"site{i % 12}") for i in range(24) if i % 12 < 11]
    rows += [(100, "few sites", "site1"), (101, "few sites", "site2"), (102, None, None), (103, "", "site3")]
    found = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0] == rows[0][1] and found[1] == "own 1\n" and found[100] == "few sites" and found[102] is None and found[103] == ""


def test_mix_reaches_targets(docs, texts, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 5)
    found = mixing.mix(docs).collect()
    assert len(found) == len(texts) and found == mixing.mix(docs).collect()
    sources = defaultdict(list)
    for r in found:
        sources[r.source].append(r)
        assert r["size"] == len(WORD.findall(r.text or "")) and 0 <= r.copies <= 3
    order = sorted(sources, key=lambda s: (s is None, s))
    total, own = sum(r["size"] for r in found), {s: sum(r["size"] for r in sources[s]) for s in order}
    capped: set = set()
    while True:
        left = total - sum(3 * own[s] for s in capped)
        weight = sum(order.index(s) % 3 + 1 for s in order if s not in capped)
        over = {s for s in order if s not in capped and left * (order.index(s) % 3 + 1) / weight > 3 * own[s]}
        if not over:
            break
        capped |= over
    for s in order:
        want = 3 * own[s] if s in capped else left * (order.index(s) % 3 + 1) / weight
        taken = sum(r["size"] * r.copies for r in sources[s])
        assert sources[s][0].target == pytest.approx(want)
        assert abs(taken - want) <= max(r["size"] for r in sources[s]) / 2 + 1
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in found)


def test_packing_and_token_files(spark, docs, texts):
    from tokenizers import Tokenizer
    name = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(name)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    packed = packing.pack(packing.token_pieces(docs, name, 2), len(texts)).collect()
    sequences, back = defaultdict(list), defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
        back[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for i, pieces in back.items():
        assert sum((p[2] for p in sorted(pieces)), []) == want[i] and all(len(p[2]) == 1024 for p in pieces if p[0])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.05 * sum(map(len, want.values())) / 1024 + 2

    path = shared_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path, name, 2)
    stored = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    at = 0
    for r in stored:
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, want[r.doc_id])
        at += r.n_tokens
    some = token_files.find_documents(spark, path, [3, 40, 10**12]).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in some} == {k: want[k] for k in (3, 40)}


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 900, 500)
    bins, _ = packing.best_fit(lengths, (1000, 3, 700_000))
    for b in range(bins.max() + 1):
        own = lengths[bins == b]
        assert len(own) == 1 or (own.sum() <= 1000 and len(own) <= 3 and (own**2).sum() <= 700_000)


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms(spark):
    # Made-up personal data.
    rows = ["card 4111 1111 1111 1111.", "4111111111111111 4111111111111112", "on 1984-02-29 and 2001-02-30", "from 10.2.3.4 or 1.2.3.400",
            "call +1 (017) 555-7713", "write to a.b@mail7.example.com!", "plain text", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    a = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "one").collect()}
    b = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "two").collect()}
    card = re.sub(r"\D", "", a[0].text)
    assert luhn(card) and card != "4" + "1" * 15 and a[1].text == f"{card} 4111111111111112" and a[0].text != b[0].text
    assert "1984-02-29" not in a[2].text and a[2].text.endswith("2001-02-30") and "10.2.3.4" not in a[3].text and a[3].text.endswith("1.2.3.400")
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}", a[4].text) and "example" not in a[5].text
    assert [a[i].text for i in (6, 7, 8)] == ["plain text", None, ""] and [a[i].n_pseudonyms for i in range(9)] == [1, 1, 1, 1, 1, 1, 0, 0, 0]


def test_date_permutation_is_one_to_one(spark):
    days = spark.range(2000).selectExpr("id as doc_id", "cast(date_add(date'1999-01-01', cast(id as int)) as string) as text")
    found = pseudonyms.pseudonymize(days, "k").selectExpr("count(distinct text) n", "count(to_date(text)) valid").first()
    assert (found.n, found.valid) == (2000, 2000)


def test_perspectives(spark):
    # A made-up dialogue.
    turns = [(1, 2, "ann", "bye"), (1, 0, "system", "rules"), (1, 1, "bob", "hi <|end|>"), (1, None, None, None), (2, 0, "system", "alone")]
    found = {(r.conv_id, r.participant): r for r in perspectives.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "unknown")}
    view = found[1, "ann"]
    assert view.text == "<|system|>\nrules<|end|>\n<|user bob|>\nhi < |end|><|end|>\n<|assistant|>\nbye<|end|>\n<|user unknown|>\n<|end|>\n"
    assert [view.text[m["start"] : m["start"] + m["length"]] for m in view.masks] == ["bye<|end|>\n"]


def test_embedding_groups(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 20)
    monkeypatch.setattr(embedding_dedup, "TASK_ROWS", 30)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + 0.25 * rng.normal(size=8)).astype(np.float32).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], [0.0] * 8, None, [float("nan")] * 8, [None] * 8]
    rows = [(i, v, None if i == 7 else i % 2) for i, v in enumerate(vectors)]
    good = [i for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(vectors[i], float) / np.linalg.norm(np.array(vectors[i], float)) for i in good}
    links = [(i, j) for i in good for j in good if j < i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93]
    degree, want = Counter(x for pair in links for x in pair), reach(links, range(len(rows)))
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (degree[i], want[i], want[i] == i) for i in want}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    name = tokenizer_path("byte_bpe_50k.json")
    path = shared_dir(spark, "test-empty")
    token_files.write_token_files(docs, path, name, 2)
    empty = [quality.rule_ledger(docs), line_dedup.drop_shared_lines(docs), simhash.near_duplicates(docs), mixing.mix(docs), suffix_dedup.drop_repeated_passages(docs),
             packing.pack(packing.token_pieces(docs, name, 2), 0), pseudonyms.pseudonymize(docs, "k"), token_files.read_token_files(spark, path),
             perspectives.perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
             embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))]
    assert [x.count() for x in empty] == [0] * len(empty)

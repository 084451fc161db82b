"""Each text operator against a brute-force version, an exact round trip or held-out labels, on small rows made here."""

import base64
import os
import random
import re
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from gridwarp.llm import bpe, exact_dedup, mixing, quality, simhash, substring_dedup, suffixes, toxicity, urls
from gridwarp.llm import similarity_digest as digest
from gridwarp.llm import token_files
from gridwarp.llm.common import remainder, slices

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu été 漢字 naïve".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept int, n int"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Invented documents: copies, near copies, a shared passage, empty, null and very long ones."""
    shared = prose(900, 60)
    out = {k: prose(k, 80 + k) for k in range(12)}
    out |= {20: None, 21: "", 22: " \n\t ", 23: "word", 24: "a" * 700, 25: prose(25, 20_000)}
    out |= {30: out[3], 31: out[3].replace(" ", " \n ", 5), 32: out[5] + " more", 33: prose(33, 9) + shared, 34: prose(34, 7) + shared + "x", 35: out[3]}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 4}", len(t or ""), "own", 7, 1) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_dedup_keeps_the_smallest_id(docs, nothing, texts):
    groups = {}
    for k, t in texts.items():
        groups.setdefault(norm(t), []).append(k)
    want = {k: (min(g), len(g)) for g in groups.values() if len(g) > 1 for k in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.duplicate_rows(docs).collect()} == want
    kept = exact_dedup.drop_duplicates(docs.unionByName(docs.filter("doc_id in (1, 3)")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())
    assert exact_dedup.drop_duplicates(nothing).count() == 0


def test_simhash_groups_match_all_pairs(docs, nothing):
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    label = {k: k for k in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if ((rows[a][0] ^ rows[b][0]) & (2**64 - 1)).bit_count() <= simhash.MAX_BITS:
                    label[a] = label[b] = min(label[a], label[b])
    assert {k: c for k, (_, c) in rows.items()} == label
    assert rows[20][0] == rows[21][0] == rows[22][0] == 0
    assert simhash.drop_near_duplicates(docs).count() == len(set(label.values()))
    assert simhash.near_duplicates(nothing).count() == 0


def test_simhash_bits_are_majorities_of_shingle_hashes(texts):
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        got = [f for part in slices(pa.array([text], pa.string())) for f in simhash.simhash(part)]
        assert int(got[0]) & (2**64 - 1) == want, k


@pytest.mark.parametrize("max_bits", [0, 1, 3, 6])
def test_some_chain_of_segments_keeps_its_budgets(max_bits):
    """Of fingerprints within the limit at least one chain keeps all budgets, of others none does."""
    pick = random.Random(5)
    for _ in range(2000):
        differing = sum(1 << b for b in pick.sample(range(64), pick.randint(0, max_bits + 2)))
        chains = [simhash.chain_budgets(start, max_bits) for start in range(max_bits + 1)]
        kept = [all((differing & int(mask)).bit_count() <= budget for mask, budget in chain) for chain in chains]
        assert any(kept) == (differing.bit_count() <= max_bits)


def test_near_dedup_keeps_rows_of_kept_and_missing_ids(spark):
    text = prose(3, 50)
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (4, prose(4, 50))], "doc_id long, text string")
    assert Counter(r.doc_id for r in simhash.drop_near_duplicates(rows).collect()) == {1: 2, None: 1, 4: 1}


def test_links_survive_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 5)
    pick = random.Random(4)
    values = [0x0123456789ABCDEF ^ sum(1 << b for b in pick.sample(range(60), pick.randint(0, 4))) for _ in range(80)]
    values = sorted(set(values))
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in simhash.components(simhash.links(distinct)).collect()}
    label = {v: v for v in values}
    for _ in range(20):
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
    assert {v: roots.get(v, v) for v in values} == label


@pytest.mark.parametrize("crowded", [substring_dedup.CROWDED, 1])
def test_repeated_substrings_are_cut(docs, nothing, texts, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    raw = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(t[i : i + 200] for t in raw.values() for i in range(len(t) - 199))
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    for k, t in raw.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (got[k].n_bytes, got[k].n_removed, bytes(got[k].kept)) == (len(t), int(gone.sum()), kept), k
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_repeats_do_not_depend_on_ids(spark):
    """Missing ids, ids of several texts and repeated rows, with counts of the removed runs."""
    shared, other = prose(901, 60), prose(902, 60)
    rows = [(1, prose(40, 50) + shared), (1, shared + prose(41, 50) + other), (None, other + "!" + shared), (None, None), (2, prose(42, 90)), (2, prose(42, 90)), (3, prose(43, 90))]
    seen = Counter(t[i : i + 200] for t in ((t or "").encode() for _, t in rows) for i in range(len(t) - 199))
    want = []
    for k, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 199):
            gone[i : i + 200] |= seen[raw[i : i + 200]] > 1
        want.append((k or 0, len(raw), int(gone.sum()), int((gone[:-1] < gone[1:]).sum() + gone[0]), bytes(b for b, g in zip(raw, gone) if not g)))
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(want)
    assert max(w[3] for w in want) == 2


def test_suffix_array_orders_all_suffixes():
    pick = random.Random(1)
    for _ in range(200):
        text = bytes(pick.choices(pick.choice([b"ab", b"abc", b"\0a\xff"]), k=pick.randint(1, 50)))
        want = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffixes.suffix_array(np.frombuffer(text, np.uint8), 200).tolist() == want


def test_bpe_equals_the_reference_library_and_decodes(docs, nothing, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    for r in bpe.tokens(docs, ranks).collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    pick, vocab = random.Random(2), bpe.vocabulary(ranks)
    odd = ["".join(pick.choices(a, k=pick.randint(0, 40))) for a in ("ab", "aab th", "0 \n\t!", "  é ", " a\n", "\0 a") for _ in range(300)]
    got = [ids for part in slices(pa.array(odd)) for ids in bpe.encode(part, vocab)]
    assert got == library.encode_ordinary_batch(odd)
    assert bpe.tokens(nothing, ranks).count() == 0


def test_token_files_give_back_every_document(docs, nothing, texts, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    library, start = tokenizers.Tokenizer.from_str(definition), 0
    files = token_files.write_tokens(docs, f"file://{tmp_path}/all", definition)
    got = {r.doc_id: r for r in token_files.read_tokens(files).collect()}
    for k in sorted(texts):
        ids = np.array([*library.encode(texts[k] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), crc32(ids.tobytes())), k
        start += len(ids)
    assert token_files.read_tokens(token_files.write_tokens(nothing, f"file://{tmp_path}/none", definition)).count() == 0


def test_token_ids_equal_those_of_whole_text_calls():
    tokenizers = pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    library, pick = tokenizers.Tokenizer.from_str(definition), random.Random(3)
    library.encode_special_tokens = True
    # U+31350 is a letter that older Unicode versions lack, U+180E was white space once.
    parts = ["a", "b", " ", "\n", "'s", "\u00e9", "\u00b2", "\u0663", "\u3000", "\x85", "\0", "<|endoftext|>", "...", "\U0001f642", "\u180e", "\U00031350", " the"]
    odd = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(5000)]
    got = [ids.tolist() for part in slices(pa.array(odd)) for ids in token_files.encode(part, definition)]
    assert got == [out.ids for out in library.encode_batch(odd, add_special_tokens=False)]


def test_a_damaged_frame_is_noticed():
    writer = token_files.TokenWriter()
    writer.add(1, np.arange(1000))
    data = bytearray(writer.finish())
    assert token_files.TokenReader(pa.BufferReader(bytes(data))).document(0).tolist() == list(range(1000))
    data[-13] ^= 1  # the index frame's checksum in the seek table
    with pytest.raises(ValueError, match="damaged"):
        token_files.TokenReader(pa.BufferReader(bytes(data)))


def test_mixing_fills_budgets_and_shares_shortages(spark, docs, nothing):
    sizes = {("a", "x"): 100, ("a", "y"): 1000, ("b", "x"): 1000}
    leaves = spark.createDataFrame([(list(p), n) for p, n in sizes.items()], "path array<string>, tokens long")
    budgets = {tuple(r.path): round(r.budget) for r in mixing.leaf_budgets(leaves, 2, {}, 1000 / 2100, 1).collect()}
    # a and b share evenly; what a/x lacks of its half goes to its sibling first.
    assert budgets == {("a", "x"): 100, ("a", "y"): 400, ("b", "x"): 500}
    tree = {"lang": docs.lang, "source": docs.source}
    uses = mixing.select_documents(docs, tree, {("en",): 3.0}, budget=1.0, max_epochs=2).collect()
    assert sum(r.tokens for r in uses) <= docs.select(mixing.estimated_tokens().alias("t")).agg({"t": "sum"}).first()[0]
    assert max(Counter((r.doc_id, r.epoch) for r in uses).values()) == 1
    whole = mixing.mix(docs, tree, {}, budget=2.0, max_epochs=2)
    assert whole.columns == docs.columns and whole.count() == 2 * docs.count()
    assert mixing.mix(nothing, tree, {}).count() == 0


def labelled(spark, make, n=600):
    """Invented texts with labels; every third has the label 1."""
    rows = [(k, make(k, k % 3 == 0)) for k in range(n)] + [(n, None), (n + 1, "")]
    marks = [(k, int(k % 3 == 0), int(k % 3 == 0)) for k in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(marks, "doc_id long, toxic int, quality int")


@pytest.mark.parametrize("module", [toxicity, quality])
def test_classifiers_judge_held_out_documents(spark, nothing, module):
    # "vilegrub" is an invented insult; low quality is shouting here.
    bad = {toxicity: lambda k, one: prose(k, 60) + (" vilegrub " * 2 + prose(-k - 1, 9)) * one, quality: lambda k, one: prose(k, 60) if one else prose(k, 60).upper().replace(" ", "!! ")}
    rows, marks = labelled(spark, bad[module])
    model = module.fit(rows, marks)
    held = module.score(rows, model).withColumn("held", remainder("doc_id", module.SPLIT) == module.HELD_OUT).collect()
    judged = [(r.score >= 0.7) == (r.doc_id % 3 == 0) for r in held if r.held and r.doc_id < 600]
    assert len(judged) > 80 and np.mean(judged) > 0.95
    assert all(0 <= r.score <= 1 for r in held)
    assert module.score(nothing, module.fit(nothing, marks)).count() == 0
    if module is toxicity:
        assert toxicity.reject(rows, model).columns == rows.columns


def test_fingerprints_tell_edited_from_other_texts(docs, texts):
    counts = digest.entropy_counts(docs)
    rank = digest.ranks(counts)
    sample = [prose(7, 900), prose(7, 600) + " " + prose(8, 300), prose(9, 900), prose(7, 900), "", "short"]
    prints = [f for part in slices(pa.array(sample)) for f in digest.fingerprints(part, rank)]
    assert prints[0] == prints[3] and prints[4] == b"" and prints[5]
    assert digest.likeness(prints[0], prints[1]) > digest.likeness(prints[0], prints[2]) + 0.2
    data = np.frombuffer((prose(1, 50) + "a" * 90).encode(), np.uint8)
    level = lambda w: digest.LEVELS * (6 - sum(c * np.log2(c) for c in Counter(w.tolist()).values()) / 64) / 6
    assert np.abs(digest.entropies(data) - [level(data[i : i + 64]) for i in range(len(data) - 63)]).max() <= 1


def test_url_rules_and_mined_tokens(spark):
    rows = [(k, f"https://W{k}.Example.{top}/{lang}/{k}?q=1") for k, (top, lang) in enumerate([(t, g) for t in ("org", "com", "net") for g in ("en", "es", "fr", "de")] * 30)]
    rows += [(900, None), (901, "no host"), (902, "http://example.org"), (903, "http://notorg/es/1"), (903, "http://notorg/es/1")]
    got = {r.page_id: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("w0.example.org", "/en/0", "org/", "allow")
    assert (got[1].rule, got[1].verdict) == ("example.org/es/", "block")
    assert (got[12].rule, got[7].verdict, got[7].rule) == ("example.org/en/1", "block", "com/de/")
    assert (got[9].rule, got[9].verdict) == (None, "block") and (got[8].rule, got[8].verdict) == (None, "allow")
    assert [(got[k].host, got[k].path, got[k].verdict) for k in (900, 901)] == [("", "", "allow")] * 2
    assert got[902].rule is None and got[902].host == "example.org"


def test_mined_rules_match_all_token_sets(spark):
    """The same URLs are blocked as by every combination of tokens that reaches support and confidence."""
    pick = random.Random(6)
    rows = [(sorted(pick.sample("abcdef", pick.randint(1, 5))),) for _ in range(300)]
    rows = [(tokens, "block" if {"a", "b"} <= set(tokens) or "c" in tokens and pick.random() < 0.95 else "allow") for tokens, in rows]
    mined = urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.9, 0.05).collect()
    every = [set(c) for n in range(1, 7) for c in combinations("abcdef", n)]
    right = []
    for needs in every:
        verdicts = [v for tokens, v in rows if needs <= set(tokens)]
        blocked = verdicts.count("block")
        right += [needs] * (blocked >= 0.05 * len(rows) and blocked >= 0.9 * len(verdicts))
    assert all(r.token in r.needs and set(r.needs) in right for r in mined)
    for tokens in every:
        assert any(set(r.needs) <= tokens for r in mined) == any(needs <= tokens for needs in right), tokens


def test_long_shared_paths_and_empty_tables_of_urls(spark):
    shared = "/".join(f"part{k}" for k in range(60))
    rows = [(k, f"http://example.org/{('es', 'en')[k % 2]}/{shared}/{k}", "own") for k in range(40)] + [(99, f"http://other.net/es/{shared}", "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r.page_id: r for r in urls.judge(pages).collect()}
    assert (got[99].host, got[99].rule, got[99].verdict) == ("other.net", None, "block")
    assert urls.judge(pages.limit(0)).count() == 0


def test_toxicity_reads_damaged_text():
    """N-grams of a text with bytes that are no UTF-8 (made up here) stay with their text."""
    damaged = pa.array([b"abcd", b"\xffab\xc3", "\u00e9abc".encode(), b"abcd"], pa.binary())
    owners = [Counter(owner.tolist()) for part in slices(damaged) for owner, _ in toxicity.ngrams(part)]
    assert owners[0] == {0: 2, 1: 2, 2: 2, 3: 2} and owners[1] == {0: 1, 1: 1, 2: 1, 3: 1}


def test_a_full_memory_keeps_the_pieces_in_use(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    known, encoded = {}, []

    def encode(pieces):
        encoded.extend(pieces)
        return [np.int32(len(p)).tobytes() for p in pieces]

    for text, sizes in (("one two three four", [3, 4, 6, 5]), ("six two three", [3, 4, 6])):
        (texts,) = slices(pa.array([text]))
        assert [ids.tolist() for ids in bpe.by_piece(texts, known, encode)] == [sizes]
    assert sorted(encoded) == [" four", " three", " two", "one", "six"] and sorted(known) == [" three", " two", "six"]

"""Corpus operators against brute force, the tokenizer libraries and held-out labels."""

import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from starhouse.llm import (exact_dedup, language, line_dedup, mixing, personal_data, quality, sentencepieces, simhash,
                           substring_dedup, token_counts)
from starhouse.llm.text import documents
from starhouse.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return documents(spark, sf001).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_exact_groups(docs, texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(lower(text), []).append(doc_id)
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = groups[lower(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))


def test_grouping_spills_to_files():
    rnd = random.Random(1)
    records = [(rnd.choice([5, rnd.getrandbits(64)]), b"text %d" % rnd.randint(0, 300), (n,)) for n in range(3000)]
    records = [(hash(c) & (2**64 - 1), c, r) for _, c, r in records]
    found = {c: sorted(r) for _, c, r in exact_dedup.content_groups(records, limit=100)}
    expected = {}
    for _, c, r in records:
        expected.setdefault(c, []).append(r)
    assert found == {c: sorted(r) for c, r in expected.items()}


def test_equal_hashes_are_told_apart():
    groups = {c: r for _, c, r in exact_dedup.content_groups([(7, b"a" * 60, 1), (7, b"b" * 60, 2), (7, b"a" * 60, 3)], limit=50)}
    assert groups == {b"a" * 60: [1, 3], b"b" * 60: [2]}


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, largest, targets = Counter(), Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id]))
        assert r.taken == again[r.doc_id] <= 2 * r.size
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        largest[s] = max(largest[s], r.size)
        targets[s] = r.target
    # Fill by hand: share out, cap, and share the rest again until nothing is above its cap.
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    left, open_, expected = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        expected |= {s: 2 * sizes[s] for s in over} if over else {s: level * weights[s] for s in open_}
        left -= sum(2 * sizes[s] for s in over)
        open_ = open_ - over if over else set()
    for s in sizes:
        assert targets[s] == pytest.approx(expected[s])
        assert abs(taken[s] - targets[s]) <= largest[s] / 2 + 1


def test_mix_counts_rows_without_an_id(spark):
    rows = [(None if n % 2 else n % 30, "w " * (n % 7 + 1), "a" if n % 3 else None) for n in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(frame).collect()
    again = mixing.mix_sources(frame.repartition(7)).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again)) and len(found) == len(rows)
    taken, targets = Counter(), {}
    for r in found:
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
    assert len(targets) == 2 and all(abs(taken[s] - t) <= 7 for s, t in targets.items())


def test_text_measures(docs, texts):
    for r in quality.text_measures(docs).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_agrees_with_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = quality.apply_quality_rules(documents(spark, sf01)).where("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.95
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.2


@needs_tokenizers
def test_pieces_equal_the_library():
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        codec = sentencepieces.PieceCodec(file.read())
    rnd, pieces = random.Random(3), list(codec.ids)
    odd = " \t\n\r▁\xa0aeinthTHE01.,!é中あ👍‍\x00<>_"
    words = sentencepieces._Words(codec)
    for n in range(6000):
        text = "".join(rnd.choice(pieces if n % 2 else odd) for _ in range(rnd.randint(0, 12))).replace("▁▁", "  ")
        ids = library.encode(text)
        assert codec.encode(text) == ids
        assert sentencepieces._encoded(text, words) == (",".join(map(str, ids)), library.decode(ids))
        ids = [rnd.randint(0, 31_999 if n % 2 else 300) for _ in range(rnd.randint(0, 8))]
        assert codec.decode(ids) == library.decode(ids)


@needs_tokenizers
def test_long_runs_outside_the_vocabulary():
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        words = sentencepieces._Words(sentencepieces.PieceCodec(file.read()))
    for text in ("\u1300" * 200_000, "\u1300a" * 50_000, "語\u1300 " * 20_000):
        started, ids = time.monotonic(), library.encode(text)
        assert sentencepieces._encoded(text, words) == (",".join(map(str, ids)), library.decode(ids))
        assert time.monotonic() - started < 15
    assert all(len(word) <= sentencepieces.CACHED_CHARACTERS for word in words)


@needs_tokenizers
def test_token_counts_equal_the_library(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library, rnd = Tokenizer.from_file(path), random.Random(4)
    parts = [" ", "  ", "\n", "\t", " \n ", "\xa0", "\x1c", "the", "don't", "é", "中文", "123", "<|endoftext|>", "!?", "Ab", "👍", "'s", "²"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14))) for _ in range(2000)]
    rows = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, limit=5).collect()
    for r in rows:
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 5, len(texts[r.doc_id].encode())), texts[r.doc_id]


def test_fingerprints_and_groups(docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    for doc_id in list(texts)[:40]:
        words = WORD.findall(lower(texts[doc_id]))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert prints[doc_id] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        lowest = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if lowest == component:
            break
        component = lowest
    assert {r.doc_id: r.component_id for r in rows} == component


def test_tiles_link_what_is_near():
    rnd = np.random.default_rng(5)
    seeds = rnd.integers(0, 1 << 63, 30, np.uint64)
    values = np.unique(np.concatenate([seeds ^ (np.uint64(1) << rnd.integers(0, 63, 30, np.uint64)) for _ in range(8)]))
    a, b = simhash.tile_links(values, values, 2)
    linked = set(a.tolist()) | set(b.tolist())
    near = {int(x) for x in values if np.count_nonzero(np.bitwise_count(values ^ x) <= 2) > 1}
    assert linked == near
    left, right = values[::2].copy(), values[1::2].copy()
    a, b = simhash.tile_links(left, right, 2)
    cross = {int(x) for x in left if (np.bitwise_count(right ^ x) <= 2).any()}
    assert cross <= set(a.tolist()) | set(b.tolist())


def test_components_of_chains(spark):
    rnd = random.Random(6)
    order = rnd.sample(range(1000), 60)
    links = list(zip(order, order[1:])) + [(2000, 3000), (3000, 2500), (4000, 4000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: min(order) for i in order}, 2000: 2000, 2500: 2000, 3000: 2000}


def test_languages_of_held_out_documents(spark, sf01):
    lang = {r.doc_id: r.lang for r in documents(spark, sf01).collect()}
    rows = [r for r in language.identify_languages_job(spark, sf01).collect() if r.held_out]
    assert len(rows) > 100
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in rows]) > 0.97


def test_mixed_text_is_cut_into_spans(spark, docs):
    model = language.train_language_model(docs)
    by_lang = {r.lang: r.text for r in docs.where("length(text) between 300 and 900").collect()}
    first, second = by_lang["en"][:250] + " ", by_lang["de"][:250]
    row = language.identify_languages(spark.createDataFrame([(1, first + second)], "doc_id long, text string"), model).first()
    assert [s.lang for s in row.spans] == ["en", "de"]
    assert abs(row.spans[1].start - len(first)) < 25


def test_labels_of_many_languages():
    best = np.array([0, 0, 127, 128, 128, 299, 299])
    scores = np.where(np.arange(300) == best[:, None], 0, -100).astype(np.float32)
    assert language._best_paths(scores, np.array([0, 3, 7]), 5.0).tolist() == best.tolist()


def brute_force_removal(texts):
    """Kept bytes of each text when strings of 50 bytes go that stand in an earlier one."""
    seen, kept = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, s in enumerate(own) if s in seen for k in range(50)}
        kept[doc_id] = bytes(c for i, c in enumerate(data) if i not in gone)
        seen.update(own)
    return kept


def test_repeated_strings(spark):
    rnd = random.Random(7)
    base = "".join(rnd.choice("abcdé ") for _ in range(400))
    texts = {n: base[a:a + rnd.randint(0, 160)] + rnd.choice(["", "x" * 80, "!?" * 40]) + base[b:b + rnd.randint(0, 90)]
             for n, (a, b) in enumerate((rnd.randint(0, 300), rnd.randint(0, 300)) for _ in range(80))}
    texts |= dict(enumerate(["", "a" * 49, "a" * 50, "a" * 51, "é" * 25, None], 100))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    expected = brute_force_removal(texts)
    for r in substring_dedup.remove_repeated_strings(frame).collect():
        assert bytes(r.kept) == expected[r.doc_id]
        assert r.n_removed == r.n_bytes - len(r.kept)


def test_strings_shared_by_most_documents(spark):
    """A passage in most documents, whole or between changing neighbours, goes from all but the first."""
    rnd = random.Random(11)
    passage = "".join(rnd.choice("abcdefgh ") for _ in range(70))
    texts = {n: "".join([f"{rnd.random()} " * (n % 3), passage[:70 - n % 4 * 15], "-" * (n % 5 * 40), f" {rnd.random()}"]) for n in range(600)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    expected = brute_force_removal(texts)
    assert {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeated_strings(frame).collect()} == expected


def test_ranking_a_chunk_takes_little_memory():
    text = random.Random(12).randbytes(40_000)
    texts = [text[n:] + text[:n] for n in range(100)]
    tracemalloc.start()
    (row, at, rank, _), = substring_dedup._positions(texts, lambda _, piece: substring_dedup._Ranked(piece).anchors())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * 4_000_000
    assert row.max() == 99 and len(row) == len(at) == len(rank)


def test_positions_travel_packed():
    """Positions of nearby documents take less than two thirds of their plain size when compressed."""
    rnd = np.random.default_rng(13)
    at = np.sort(rnd.integers(0, 5_000, 3_000)).astype(np.int32)
    packed = substring_dedup._packed(at)
    assert (substring_dedup._unpacked(packed, np.int32) == at).all()
    assert pa.compress(packed, "lz4_raw").size < len(packed) * 2 / 3


def test_repeated_lines(spark):
    rnd = random.Random(8)
    lines = [f"line {n} {rnd.random()}" for n in range(60)]
    block = "\n".join(lines[:20])
    frame = spark.createDataFrame([(1, "first\n" + block), (2, "other\nstart\n" + block + "\nend"), (3, "\n".join(lines[30:50])),
                                   (4, "same\nsame"), (5, "same\nsame"), (6, None), (6, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(frame).collect()}
    assert rows[1].text == "first\n" + block and rows[3].n_removed == 0 and rows[6].text is None
    assert 12 <= rows[2].n_removed <= 20  # all but the chunks at the block's edges
    assert rows[2].text.startswith("other\nstart") and rows[2].text.endswith("end")
    assert (rows[4].n_removed, rows[5].n_removed) == (0, 2)


def test_short_repeated_passages(spark):
    rnd = random.Random(9)

    def fresh(n):
        return [f"{rnd.random()} words" for _ in range(n)]

    blocks = {n: [fresh(n) for _ in range(6)] for n in range(2, 11)}
    rows, expected = [], {}
    for n, some in blocks.items():
        for k, block in enumerate(some):
            before, after = fresh(k), fresh(5 - k)
            rows += [(100 * n + k, "\n".join(fresh(k % 3) + block + fresh(2))), (10_000 + 100 * n + k, "\n".join(before + block + after))]
            expected |= {100 * n + k: (0, rows[-2][1]), 10_000 + 100 * n + k: (n, "\n".join(before + after))}
    odd = {20_000: ("a\na\na", 0, "a\na\na"), 20_001: ("b\nb\nb\nb\nb", 3, "b\nb"), 20_002: ("head\n\none", 0, "head\n\none"),
           20_003: ("head\n\ntwo\n \n\nend", 0, "head\n\ntwo\n \n\nend"), 20_004: ("x\ntwo\n \n\nend\n", 4, "x\n"),
           None: ("only\nhere", 0, "only\nhere")}
    rows += [(i, text) for i, (text, _, _) in odd.items()]
    expected |= {i: tuple(rest) for i, (_, *rest) in odd.items()}
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in found} == expected


def luhn(digits):
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def fixed_forms(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_personal_data(spark, docs, texts):
    # Made up for this test: no address or number here belongs to anyone.
    odd = ["a@b.c._x@y.z a@b@c.d a@b..c", "1.2.3.4.5.6.7.8 0256.1.1.1 1.2.3", "4111 1111 1111 1111 4111-1111-1111-1111  4111  1111 1111 1111",
           "+1+12345678 +1 (234) 567-89012345678 " + "1 " * 12_000, "x@y." + "a." * 9_000 + "b", "é👍 q.w@é.com q@a-b.c", None, ""]
    frame = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(odd, 10**6)), "doc_id long, text string"))
    every = texts | dict(enumerate(odd, 10**6))
    for r in personal_data.find_personal_data(frame).collect():
        assert r.base_spans == fixed_forms(every[r.doc_id])
        assert set(filter(None, r.base_spans.split(","))) <= set(r.spans.split(","))


def test_loose_forms_are_found(spark):
    # Made up for this test: no address or number here belongs to anyone.
    rnd, rows, loose = random.Random(10), [], {}
    for n in range(600):
        phone, name = f"1 ({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}", f"user{n}"
        if n % 4 == 0:  # a quarter of all is written loosely
            address = rnd.choice([f"{name} (at) mail (dot) example", f"{name}[at]mail.example", f"{name} @ mail.example"])
            loose[n] = {f"email:6:{6 + len(address)}", f"phone:{11 + len(address)}:{11 + len(address) + len(phone)}"}
            rows.append((n, f"write {address} and {phone} or"))
        else:
            rows.append((n, f"write {name}@mail.example and +{phone} or"))
        rows.append((1000 + n, f"on 2024-0{n % 9 + 1}-11 10 of {n} in version 2.{n % 7} look @ this. It"))
    found = {r.doc_id: set(filter(None, r.spans.split(","))) for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {n: found[n] for n in loose} == loose
    assert not any(found[1000 + n] for n in range(600))


def test_trees_learn_from_every_example(spark, monkeypatch):
    # Made up for this test: no number here belongs to anyone.
    candidates = spark.range(40_000).selectExpr(
        "id AS row", "0 AS start", "12 AS end", "'number' AS kind", "if(id % 2 = 0, '1 (234) 555-6789', '12') AS match",
        "'call ' AS before", "'' AS after", "id % 2 = 0 AS confirmed", "id % 2 = 0 AS taken")
    seen, fit = [], personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda trees, rows: seen.append(rows.count()) or fit(trees, rows))
    personal_data.choose_candidates(candidates, precision=0.98)
    assert 31_000 < seen[0] < 33_000  # all but the fifth that sets the threshold


ODD = "doc_id long, text string, lang string, source string, n_chars long, n long, hash string, component string"


@pytest.mark.parametrize("rows", [[], [
    (1, "Some words and words", "en", "a", 1, 1, "x", "y"), (1, "Some words and words", "en", "a", 1, 1, "x", "y"),
    (1, "another text", None, None, None, None, None, None), (2, None, "en", None, 0, 1, "x", "y"), (3, "", None, "a", 0, 1, "x", "y"),
    (None, "Some words and words", "de", "b", 0, 1, "x", "y"), (4, " \n\t\n ", "en", "a", 0, 1, "x", "y"),
    (5, "long " * 40_000, "en", "b", 0, 1, "x", "y"), (6, "x" * 200_000, "en", "b", 0, 1, "x", "y")]], ids=["empty", "odd"])
@needs_tokenizers
def test_odd_tables(spark, rows):
    import corpus_pipeline

    frame = spark.createDataFrame(rows, ODD)
    model = language.train_language_model(frame)
    results = [
        language.identify_languages(frame, model), line_dedup.remove_repeated_lines(frame), exact_dedup.exact_duplicates(frame),
        sentencepieces.encode_pieces(frame, os.path.join(TOKENIZERS, "piece_bpe_32k.model")),
        token_counts.count_tokens(frame, os.path.join(TOKENIZERS, "byte_bpe_50k.json")), simhash.near_duplicates(frame),
        mixing.mix_sources(frame), quality.apply_quality_rules(frame), substring_dedup.remove_repeated_strings(frame),
        personal_data.find_personal_data(frame)]
    for result in results:
        assert len(result.collect()) == len(rows)
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, frame, "")
        found = kept.collect()
        assert n == 4 or kept.columns == frame.columns
        if rows and n == 1:  # each text once, whatever repeats
            assert sorted(lower(r.text or "") for r in found) == sorted({lower(r[1] or "") for r in rows})


def test_pipeline_keeps_every_text_of_shared_ids(spark):
    import corpus_pipeline

    rnd = random.Random(11)
    texts = [" ".join(rnd.choice("abcdefghij") * rnd.randint(1, 9) for _ in range(60)) for _ in range(40)]
    rows = [(None if n % 2 else 7, t, None, "a") for n, t in enumerate(texts)]
    frame = spark.createDataFrame(rows + rows[:10], "doc_id long, text string, lang string, source string")
    frame = corpus_pipeline.drop_exact_copies(spark, frame, "")
    assert sorted(r.text for r in frame.collect()) == sorted(texts)
    assert sorted(r.text for r in corpus_pipeline.drop_near_copies(spark, frame, "").collect()) == sorted(texts)
    mixed = corpus_pipeline.mix_by_source(spark, frame, "").collect()
    assert abs(len(mixed) - 1.5 * len(texts)) <= 1 and {r.text for r in mixed} == set(texts)

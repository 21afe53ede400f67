"""Every text operator against a brute-force version on small odd rows, and on an empty table."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from authlytics.llm import bpe, files, fingerprints, language, language_model, near_duplicates, packing, passages, quality, suffix_array, toxicity, warc
from authlytics.llm.components import components

# Workers import the library as well.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

# Made-up prose for the tests.
WORDS = "the river stone of a cold morning Light falls over green hills and no one sees it rain again".split()


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7919 + i * i * 31 + i * seed * 17) % len(WORDS)] + str((seed * i) % 7) for i in range(n))


BASE = prose(1, 120)
TEXTS = [
    BASE, BASE, BASE.replace("river", "lake", 1), None, "", " \n\t ", "one", "one two three", prose(2, 90), BASE[:300] + " " + prose(3, 80),
    prose(4, 60) + "\n" + prose(2, 90)[40:260], "É à ñ " * 40, prose(5, 4000), "ab" * 3000, "ab" * 3000 + "c", "日本語" * 30, "<|endoftext|> it's  9 ***",
]


@pytest.fixture(scope="session")
def documents(spark):
    """Odd texts, with extra columns whose names the operators use themselves."""
    rows = [(i, t, None, i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, n int, component string").repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("doc_id < 0")


VOCABULARY = os.environ["TOKENIZER_DIR"]
WORD_BPE, BYTE_BPE = f"{VOCABULARY}/word_bpe_49k.json", f"{VOCABULARY}/byte_bpe_50k.json"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts_of(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text.translate(LOWER))


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_ids_and_decoded_text_equal_the_tokenizers_library(documents):
    reference, codec = Tokenizer.from_file(WORD_BPE), bpe.BpeCodec(open(WORD_BPE).read())
    found = {r.doc_id: r.ids for r in bpe.encode_texts(documents, WORD_BPE).collect()}
    for key, text in texts_of(documents).items():
        assert found[key] == reference.encode(text, add_special_tokens=False).ids
        assert codec.decode(found[key]) == reference.decode(found[key], skip_special_tokens=False)


def test_packed_pieces_restore_every_document(documents, no_documents):
    reference = Tokenizer.from_file(BYTE_BPE)
    rows = packing.pack(documents, BYTE_BPE, size=256).collect()
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        filled[r.sequence_id].append((r.offset, r.length))
    for key, text in texts_of(documents).items():
        ids = [i for start, part in sorted(pieces[key]) for i in part]
        assert ids == reference.encode(text, add_special_tokens=False).ids + [1]
    for parts in filled.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(no_documents, BYTE_BPE).count() == 0


def test_new_words_of_a_text_are_merged_together(monkeypatch):
    """One call of the library for each rare word takes most of the time over texts that are full of them."""
    reference, tokens = Tokenizer.from_file(BYTE_BPE), packing.TokenBytes(Path(BYTE_BPE).read_text())
    monkeypatch.setattr(tokens, "part", lambda part: pytest.fail(f"{part!r} was merged alone"))
    chance = random.Random(5)
    # Made-up words for the test.
    text = " ".join("".join(chance.choices(["th", "ing", "aaa", "É", "日本", "'s", ".\n", "42", "-"], k=chance.randint(1, 9))) + "," for _ in range(3000))
    assert np.frombuffer(tokens.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_grouped_texts_keep_their_ids_when_the_store_is_emptied():
    reference, tokens = Tokenizer.from_file(BYTE_BPE), packing.TokenBytes(Path(BYTE_BPE).read_text(), kept_parts=10)
    texts = [t or "" for t in TEXTS] + [" a  b ", "a \n b", " x" * 200_000, "y " * 200_000, *map(str, range(50))]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.encode_all(texts)]
    assert found == [reference.encode(text, add_special_tokens=False).ids for text in texts]


def test_near_duplicates_equal_all_pairs(documents, no_documents):
    sets = {k: shingles(t) for k, t in texts_of(documents).items()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def test_corpus_keeps_one_of_near_copies(spark):
    # Made-up words; a changed end leaves 82 of 100 shingles in common.
    text = " ".join(f"w{i}" for i in range(95))
    rows = [(0, text), (1, " ".join(text.split()[:-9] + [f"x{i}" for i in range(9)])), (2, text.replace("w", "v"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_corpus_stages_send_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    docs = spark.range(0, 5000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long text "), 300).alias("text"))
    stage = corpus_pipeline.in_small_batches(lambda spark, docs, data_dir: docs.mapInArrow(sizes, "size bigint"))
    found = [r.size for r in stage(spark, docs, "").collect()]
    assert sum(found) > 15_000_000 and max(found) < 5_000_000


def test_freed_memory_goes_back_to_the_system():
    resident = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")
    arrays = [np.ones(10_000, np.uint8) for _ in range(20_000)]
    last = arrays[-1]  # lies behind the others, whose memory stays with the process without help
    del arrays
    before = resident()
    files.give_back_memory()
    assert before - resident() > 100_000_000 and last.all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r.key: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_suffix_array_equals_sorting():
    rng = random.Random(2)
    for _ in range(300):
        texts = [bytes(rng.choice(b"ab\x00c") for _ in range(rng.randint(0, 14))) for _ in range(rng.randint(1, 4))]
        order, begins = suffix_array.suffix_array(texts)
        suffixes = {b + i: t[i:] for t, b in zip(texts, begins) for i in range(len(t))}
        assert sorted(order) == sorted(suffixes) and [suffixes[i] for i in order] == sorted(suffixes.values())


def assert_equals_a_window_scan(documents):
    found = {r.doc_id: (r.starts, r.ends, bytes(r.kept)) for r in passages.remove_repeats(documents).collect()}
    seen = set()
    for key, text in sorted(texts_of(documents).items()):
        data, gone = text.encode(), set()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        for i, window in enumerate(windows):
            if window in seen:
                gone.update(range(i, i + 50))
        seen.update(windows)
        starts = sorted(i for i in gone if i - 1 not in gone)
        ends = sorted(i + 1 for i in gone if i + 1 not in gone)
        assert found[key] == (starts, ends, bytes(b for i, b in enumerate(data) if i not in gone))


def test_repeated_passages_equal_a_window_scan(documents, no_documents, monkeypatch):
    assert_equals_a_window_scan(documents)
    assert passages.remove_repeats(no_documents).count() == 0
    monkeypatch.setattr(passages, "COMMON", 1)
    assert_equals_a_window_scan(documents)


def test_only_characters_cut_in_half_go_with_a_passage(spark):
    # Made-up texts; the second has a replacement character of its own, and shares the last bytes of "é" and the first of "日".
    shared = "0123456789" * 6
    rows = [(0, f"a©{shared}旦b", 0), (1, f"x�yé{shared}日z�", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {0: (rows[0][1], 64), 1: ("x�yz�", 5)}


def test_a_common_anchor_is_not_sorted_at_once(spark, monkeypatch):
    # Made-up texts around the string with the least hash of many, so that it is the anchor of all windows with it.
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    many = letters(200_000)
    at = np.arange(len(many) - 19)
    least = int(passages.span_hashes(np.frombuffer(many.encode(), np.uint8), at, at + 20, lower=False).argmin())
    rows = [(i, letters(30) + many[least : least + 20] + letters(30)) for i in range(9000)]
    rows += [(9000 + i, letters(9) + rows[i * 70][1][5:70] + letters(9)) for i in range(100)]
    sort = suffix_array.repeated_windows

    def sort_few(texts, lows, length):
        assert len(texts) < 1000
        return sort(texts, lows, length)

    monkeypatch.setattr(passages, "repeated_windows", sort_few)
    assert_equals_a_window_scan(spark.createDataFrame(rows, "doc_id bigint, text string"))


@pytest.mark.parametrize("order, bin_bytes", [(3, language_model.BIN_BYTES), (3, 400), (2, 400)])
def test_language_model_equals_its_formula(documents, no_documents, order, bin_bytes):
    """The small bins make many words frequent, so that their triples are spread and summed again."""
    train = documents.where("doc_id % 3 != 1")
    model = language_model.fit_language_model(train, order=order, bin_bytes=bin_bytes)
    assert (len(model.bins.frequent) > 3) == (bin_bytes == 400)
    tokens = {k: [*words(t), None] for k, t in texts_of(documents).items()}

    def grams(w):
        padded = ["<s>"] * (order - 1) + w
        return list(zip(*(padded[k:] for k in range(order))))

    longest = Counter(g for k, w in tokens.items() if k % 3 != 1 for g in grams(w))
    pairs, after, count = Counter(g[-2:] for g in longest), Counter(), Counter()
    for g, n in longest.items():
        count[g[-1]] += n
    for _, c in pairs:
        after[c] += 1
    spread = lambda values: [sum(v == i for v in values) for i in (1, 2, 3, 4)]
    levels = []
    for counts in (pairs, longest)[3 - order :]:
        total, kinds = Counter(), defaultdict(Counter)
        for gram, n in counts.items():
            total[gram[:-1]] += n
            kinds[gram[:-1]][min(n, 3)] += 1
        levels.append((counts, total, kinds, language_model.discounts(spread(counts.values()))))
    e = language_model.discounts(spread(after.values()))
    left = sum(e[min(n, 3)] for n in after.values()) / len(pairs)

    def chance(*gram):
        *_, c = gram
        p = (after[c] - e[min(after[c], 3)]) / len(pairs) + left / (len(count) + 1)
        for size, (counts, total, kinds, d) in enumerate(levels, 2):
            context = gram[-size:-1]
            if context in total:
                n = counts[(*context, c)]
                p = (n - d[min(n, 3)] + sum(d[i] * kinds[context][i] for i in (1, 2, 3)) * p) / total[context]
        return p

    *context, _ = next(g for g in longest if "<s>" not in g)
    assert sum(chance(*context, c) for c in [*count, "unseen"]) == pytest.approx(1)
    for r in language_model.score_texts(documents, model).collect():
        w = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(w), sum(b in count for b in w))
        assert r.score == pytest.approx(sum(math.log10(chance(*g)) for g in grams(w)))
        assert r.base_score == pytest.approx(sum(math.log10((count[b] + 1) / (sum(count.values()) + len(count) + 1)) for b in w))
    empty = language_model.fit_language_model(no_documents)
    assert language_model.score_texts(documents, empty).where("n_known > 0").count() == 0


def test_toxic_words_are_learned_and_found(spark, no_documents):
    # Invented texts; "grobble" and "snarf" stand for insults.
    rng = random.Random(1)
    plain = [" ".join(rng.choices("sun moon tree lake bird song".split(), k=20)) for _ in range(300)]
    text = lambda i: plain[i] + (" Grobble!" if i % 5 == 0 else "") + (" snarf, grobble" if i % 10 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(300, None), (301, "")], "doc_id bigint, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 200, (F.col("doc_id") % 5 == 0).cast("int")).alias("toxic"))
    model = toxicity.fit_severity(docs, labels)
    found = {r.doc_id: r for r in toxicity.severity(docs, model).collect()}
    assert {k for k, r in found.items() if r.toxic} == set(range(0, 300, 5))
    assert found[290].severity > found[295].severity > found[301].severity
    assert toxicity.without_toxic(docs, model).count() == 302 - 60
    none = toxicity.fit_severity(docs, labels.where("toxic = 0"))
    assert toxicity.severity(docs, none).where("toxic or severity > 0").count() == 0
    assert toxicity.severity(no_documents, model).count() == 0


def test_languages_on_held_out_texts(spark, no_documents):
    # Made-up syllables stand for two languages.
    rng = random.Random(3)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    rows = [(i, make(["ka", "to", "mi"]) if i % 2 else make(["sch", "ung", "eit"]), ["de", "ja"][i % 2]) for i in range(200)]
    rows += [(200, None, "de"), (201, "123 -- !", "ja"), (202, "", None), (203, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 100"))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert all(found[i] == rows[i][2] for i in range(100, 200))
    assert [found[i] for i in (200, 201, 202)] == ["und"] * 3 and found[203] in ("de", "ja")
    assert language.in_known_language(docs, model).count() == 200
    assert language.identify(no_documents, language.fit_languages(docs.where("doc_id < 0"))).count() == 0


def test_rare_languages_are_learned(spark):
    # Made-up words stand for two languages.
    docs = spark.createDataFrame([(i, "kato mika toka", "ja") for i in range(500)] + [(500, "schung eitung", "de")], "doc_id bigint, text string, lang string")
    assert language.fit_languages(docs, max_rows=5).languages == ["ja", "de"]


def test_text_statistics_and_rules(spark, documents):
    for r in quality.with_statistics(documents.select("doc_id", "text")).collect():
        text = r.text or ""
        w, lines = re.findall("[^\x20\x09-\x0d]+", text), [x for x in text.split("\n") if words(x)]
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    rng = np.random.default_rng(1)
    rows = {name: rng.random(900) for name in quality.FEATURES}
    bad = (rows["symbol_share"] > 0.8) | ((rows["repeat_share"] > 0.7) & (rows["words"] > 0.5))
    rules = quality.learn_rules(rows, bad)
    assert np.mean(np.any([r.covers(rows) for r in rules], axis=0) == bad) > 0.95
    assert documents.where(~quality.verdict([])).count() == 0


def test_fingerprints_estimate_shared_shingles(documents):
    rows = fingerprints.with_fingerprint(documents.select("doc_id", "text"))
    pairs = rows.crossJoin(rows.toDF("other", "other_text", "other_print"))  # a few test rows
    for r in pairs.withColumn("near", fingerprints.likeness("fingerprint", "other_print")).collect():
        a, b = shingles(r.text or ""), shingles(r.other_text or "")
        real = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(r.near - real) < 0.25, (r.doc_id, r.other)
        assert r.near == 1 or (r.text or "") != (r.other_text or "")


def test_archives_ignore_records_inside_payloads(spark):
    inner = "x" * 300 + warc.record("response", 99, "u", b"inner" * 50).decode() + "y" * 300
    rows = [(i, f"http://a/\r\n{i}", inner if i % 3 == 0 else None if i == 1 else "z" * i * 40) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(2)
    found = {int(r.id): r for r in warc.read_archives(warc.write_archives(pages), range_bytes=500).collect()}
    assert sorted(found) == list(range(60))
    for key, _, html in rows:
        data, r = (html or "").encode(), found[key]
        first = min(k for k, _, other in rows if (other or "") == (html or ""))
        assert (r.record_type, r.refers_to) == (("response", None) if first == key else ("revisit", str(first)))
        assert r.payload_bytes == len(data) and r.payload_digest == warc.sha1_base32(data)
        assert bytes(r.payload) == (data if first == key else b"")
    assert warc.read_archives(warc.write_archives(pages.where("page_id < 0"))).count() == 0


def test_archives_are_read_by_many_tasks(spark):
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("http://a/").alias("url"), F.repeat(F.col("id").cast("string"), 100).alias("html"))
    found = warc.read_archives(warc.write_archives(pages.coalesce(1)), range_bytes=2000)
    assert found.count() == 200 and found.select(F.spark_partition_id()).distinct().count() > 3


def test_archives_hold_pages_with_long_addresses(spark):
    # Made-up addresses; each letter takes six characters in the record's head.
    rows = [(i, "http://a/" + "é" * (30_000 if i in (0, 3) else 1), f"page {i}") for i in range(6)]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1))
    for size in (warc.RANGE, 1000):
        found = {int(r.id): (r.uri, bytes(r.payload).decode()) for r in warc.read_archives(files, size).collect()}
        assert found == {i: (url.replace("é", "%C3%A9"), html) for i, url, html in rows}


def test_digests_cover_ids_and_text(documents):
    reference = Tokenizer.from_file(WORD_BPE)
    for r in bpe.round_trip_digests(documents, WORD_BPE).join(documents.select("doc_id", "text"), "doc_id").collect():
        ids = reference.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest() and r.n_tokens == len(ids)

"""Languages, fingerprints, mixing, token files, benchmark overlap and the
pipeline. All texts here are made up."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lineforge.llm import benchmark_overlap, fingerprints, jobs, language, mixing, token_files
from lineforge.llm.storage import stored

TEXTS = [
    None, "", "it's  DON'T we're they've i'll I'M he'd 'the \"'s x''s 'l 'rex", "İstanbul ΣΑΣ", "a<|endoftext|>b", "a1b22'3's4 ---'t",
    "日本語 abc ½x²", "A\x0bB\x85c\xa0d", "ĲŁódź ŉx éte", "###==", "word " * 30_000,
]


def test_held_out_documents_get_their_language(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    predicted = jobs.document_languages(spark, str(data_root / "sf0.01")).join(docs.select("doc_id", "lang"), "doc_id")
    held = predicted.filter("held_out and lang is not null").collect()
    assert len(held) > 100
    assert np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.97


def test_language_of_odd_rows(documents):
    rows = [(i, "the cat and the dog " * 5, "en") for i in range(5)] + [(i, "der Hund und die Katze " * 5, "de") for i in range(5, 10)]
    known = language.train_filter(documents([*rows, (20, None, "fr"), (21, "x", None)], "doc_id long, text string, lang string"))
    assert known.languages == ["de", "en"]
    odd = documents([(1, None, 1.0), (2, "12 - !", 1.0), (None, "the dog", 1.0), (4, "und die " * 50_000, 1.0)], "doc_id long, text string, score double")
    got = {r["doc_id"]: (r["lang_pred"], r["score"] > 0.5) for r in language.identify(odd, known).collect()}
    assert got == {1: ("und", False), 2: ("und", False), None: ("en", True), 4: ("de", True)}
    nothing = language.train_filter(documents([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in language.identify(odd, nothing).collect()} == {"und"}


def exact_grams(text: str) -> list[str]:
    """Three characters around each letter; all others count as blanks."""
    plain = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    return [plain[i - 1 : i + 2] for i in range(1, len(plain) - 1) if plain[i] != " "]


def test_language_filter_against_exact_gram_sets(documents):
    """Texts may hold U+0000 and number signs; neither ends a text nor is a letter."""
    rng = random.Random(8)
    words = {"aa": ["lume", "tarik", "ömo", "sela"], "bb": ["grift", "lumen", "whok", "stu"], "cc": ["ñao", "eilu", "tari", "oua"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i, lang in enumerate(list(words) * 20)]
    known = language.train_filter(documents(rows, "doc_id long, text string, lang string"))
    mixed = ["\0", "12½", "", "a\0b", *["\0".join(rng.choice(words[lang]) for _ in range(9)) + " ½7\0" for lang in list(words) * 30]]
    names, scores = known.predict(mixed, known.false_positive_rates())
    assert names[:3] == ["und"] * 3
    assert scores[:3].tolist() == [0.0] * 3
    sets = {lang: {g for _, text, own in rows if own == lang for g in exact_grams(text)} for lang in words}
    for text, name, score in list(zip(mixed, names, scores, strict=True))[4:]:
        hits = {lang: sum(g in sets[lang] for g in exact_grams(text)) for lang in sets}
        assert name == max(hits, key=hits.get)
        assert abs(score - hits[name] / sum(hits.values())) < 0.1


def test_prefix_hashes_answer_like_slices():
    rng = random.Random(2)
    a = "".join(rng.choice("abé") for _ in range(300))
    b = a[50:200] + "x" + a[201:]
    x, y = fingerprints.PrefixHashes(a), fingerprints.PrefixHashes(b)
    for _ in range(300):
        i, j, n = rng.randrange(250), rng.randrange(200), rng.randrange(1, 40)
        assert (x.span(i, n) == y.span(j, n)) == (a[i : i + n] == b[j : j + n])
        same = next((k for k in range(300) if a[i + k : i + k + 1] != b[j + k : j + k + 1] or i + k >= len(a)), 0)
        assert fingerprints.common_extension(x, i, y, j) == same


def test_common_extensions_of_text_columns(documents):
    rng = random.Random(5)
    rows = [(None, "a", 0, 0), ("a", None, None, 0), ("", "", 0, 0), ("abc", "abc", None, None), ("abc", "abc", 3, 0), ("abc", "abc", -1, 0), ("é\U0001f600x", "\U0001f600xy", 1, 0)]
    rows += [("ab" * 50_000 + "x", "ab" * 50_000 + "y", 0, 2)] * 2
    for _ in range(200):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(60)))
        i = rng.randrange(len(a) + 1)
        rows.append((a, a[i : i + rng.randrange(40)] + rng.choice(["", "a", "b"]) + a, i, 0))
    df = documents(rows, "a string, b string, i int, j int").withColumn("same", F.lit("other"))
    found = fingerprints.add_common_extension(df, "a", "b", "same", "i", "j").collect()
    assert len(found) == len(rows)
    for r in found:
        i, j = r["i"] or 0, r["j"] or 0
        rest = ((r["a"] or "")[i:], (r["b"] or "")[j:]) if i >= 0 else ("", "")
        assert r["same"] == next((n for n, (x, y) in enumerate(zip(*rest, strict=False)) if x != y), min(map(len, rest)))
    whole = fingerprints.add_common_extension(df.limit(0), "a", "b", "same")
    assert whole.collect() == []


def test_fingerprint_likeness(documents):
    rng = random.Random(4)
    text, other = (" ".join(str(rng.randrange(10**6)) for _ in range(300)) for _ in range(2))
    rows = [(1, text, text), (2, text, text[:1500] + other[:500]), (3, text, other), (4, None, ""), (5, "", text), (6, "ab", "ab")]
    done = fingerprints.add_fingerprints(documents(rows, "doc_id long, a string, b string"), {"a": "x", "b": "y"})
    got = {r["doc_id"]: r["like"] for r in done.select("doc_id", fingerprints.likeness("x", "y").alias("like")).collect()}
    assert (got[1], got[4], got[5], got[6]) == (1.0, 1.0, 0.0, 1.0)
    assert 0.35 < got[2] < 0.85
    assert got[3] < 0.05


def expected_targets(sizes, weights, most):
    """Share by weight, stop at the most, share the excess again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    left, open_names = float(sum(sizes.values())), list(names)
    while left > 1e-6 and open_names:
        total = sum(weight[s] for s in open_names)
        share = {s: left * weight[s] / total for s in open_names}
        left = 0.0
        for s, more in share.items():
            target[s] += more
            left += max(0.0, target[s] - most * sizes[s])
            target[s] = min(target[s], most * sizes[s])
        open_names = [s for s in open_names if target[s] < most * sizes[s] - 1e-9]
    return target


def test_mix_reaches_its_targets(documents):
    rng = random.Random(8)
    sources = ["a"] * 900 + ["b"] * 60 + ["c"] * 30 + [None] * 40 + ["d"]
    rows = [(i, s, "w " * rng.randrange(1, 40)) for i, s in enumerate(sources)] + [(5000, "e", None), (5001, "e", " ")]
    docs = documents(rows, "doc_id long, source string, text string").withColumn("size", F.lit("other"))
    sized, plan = mixing.mixture(docs)
    taken = mixing.taken_times(sized, plan).collect()
    assert len(taken) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, x, t in rows if x == s) for s in {*sources, "e"}}
    wanted = expected_targets(sizes, (1, 2, 3), 3)
    for source, target in wanted.items():
        own = [r for r in taken if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["size"] * r["taken_times"] for r in own) - target) <= 40
        assert max(r["taken_times"] for r in own) <= 3
    again = mixing.taken_times(*mixing.mixture(docs.repartition(5)))
    assert sorted(map(tuple, taken), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert mixing.taken_times(*mixing.mixture(docs.limit(0))).collect() == []


def test_token_files_equal_plain_encoding(spark, documents, tokenizer_file, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    rows = [*enumerate(TEXTS), (3, TEXTS[3])]
    index = token_files.tokenize(documents(rows), tokenizer_file, str(tmp_path / "tokens")).orderBy("start").collect()
    start, want = 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in index] == want
    part = next((tmp_path / "tokens").glob("*.parquet"))
    columns = pq.ParquetFile(part).metadata.row_group(0)
    assert "DELTA_BINARY_PACKED" in columns.column(0).encodings
    assert any("DICTIONARY" in e for e in columns.column(1).encodings)
    assert columns.column(0).has_offset_index
    assert token_files.tokenize(documents([]), tokenizer_file).collect() == []


def test_benchmark_items_are_found_whole_and_edited(documents):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    items = [[rng.choice(words) for _ in range(30)] for _ in range(5)]
    rest = lambda n: [rng.choice(words) for _ in range(n)]
    edited = [w if i % 7 else "new" for i, w in enumerate(items[1])]
    rows = [
        (1, " ".join(rest(500) + items[0] + rest(900))), (2, " ".join(rest(80) + edited + rest(5))), (3, " ".join(items[2]).upper() + "!!"),
        (4, " ".join(rest(400) + items[3][:8] + rest(400))), (5, None), (6, ""), (None, " ".join(items[4])), (8, " ".join(rest(40_000) + items[0])),
    ]
    bench = documents([(i, ", ".join(w)) for i, w in enumerate(items)] + [(9, None), (10, "w1 w2")], "item_id long, text string")
    found = benchmark_overlap.benchmark_overlap(documents(rows), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 1), (3, 2), (8, 0)}
    assert benchmark_overlap.benchmark_overlap(documents([]), bench).collect() == []
    assert benchmark_overlap.benchmark_overlap(documents(rows), bench.limit(0)).collect() == []


def test_edited_copies_are_found_beside_whole_ones(documents):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    item = rng.sample(words, 30)
    rest = lambda n: [rng.choice(words) for _ in range(n)]
    often = [w if i % 5 else "new" for i, w in enumerate(item)]
    one_gram_left = [w if i % 3 or not i else "new" for i, w in enumerate(item)]
    rows = [(i, " ".join(rest(90) + copy + rest(90))) for i, copy in enumerate([item, item, often, one_gram_left, item[:3]])]
    found = benchmark_overlap.benchmark_overlap(documents(rows), documents([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {0, 1, 2, 3}


def test_found_pairs_equal_aligning_everything(documents):
    """Many items share a phrase and most of them a template; some are long. Every pair
    that three common words connect is found if its alignment reaches the score."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    phrase = "which of the following".split()
    items = [phrase + rng.choices(words, k=rng.randrange(4, 20)) for _ in range(40)]
    items += [phrase + "is true about the town of".split() + [rng.choice(words)] for _ in range(6)] + [rng.choices(words, k=n) for n in (200, 300, 700)]

    def edited(item):
        return [w if rng.random() > rng.choice([0, 0.1, 0.3, 0.5]) else rng.choice(words) for w in item]

    docs = [rng.choices(words, k=30) + phrase + edited(rng.choice(items)) + rng.choices(words, k=30) for _ in range(60)]
    docs += [items[-1][:400], items[-1][:300], items[-2][150:] + rng.choices(words, k=900) + items[-2][:150]]
    bench = documents([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {tuple(r)[:2]: r["score"] for r in benchmark_overlap.benchmark_overlap(documents([(i, " ".join(w)) for i, w in enumerate(docs)]), bench, most_shared=5).collect()}
    number = {w: 4 * i + 6 for i, w in enumerate({w for text in items + docs for w in text})}
    coded = lambda text: np.array([number[w] for w in text])
    grams = lambda text: set(zip(text, text[1:], text[2:], strict=False))
    for i, doc in enumerate(docs):
        scores = benchmark_overlap.align([coded(w) for w in items], [coded(doc)] * len(items))
        for j, item in enumerate(items):
            if len(item) <= benchmark_overlap.PART_WORDS:
                assert ((i, j) in found) == (scores[j] >= 0.5 and bool(grams(item) & grams(doc))), (i, j, scores[j])
            elif scores[j] >= 0.5:
                assert (i, j) in found
    assert {(60, 48), (62, 47)} <= set(found)
    assert (61, 48) not in found
    # The cut runs through the middle one of its three parts.
    assert found[62, 47] == pytest.approx(250 / 300)


def test_alignment_equals_the_plain_recurrence():
    rng = random.Random(3)
    items = [np.array([rng.randrange(5) * 4 + 2 for _ in range(rng.randrange(1, 12))]) for _ in range(30)]
    windows = [np.array([rng.randrange(5) * 4 + 2 for _ in range(rng.randrange(1, 20))]) for _ in range(30)]
    for item, window, score in zip(items, windows, benchmark_overlap.align(items, windows), strict=True):
        h = np.zeros((len(item) + 1, len(window) + 1), dtype=int)
        for i in range(1, len(item) + 1):
            for j in range(1, len(window) + 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (2 if item[i - 1] == window[j - 1] else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert score == pytest.approx(h.max() / (2 * len(item)))


def test_pipeline_stages_pass_on_documents(spark, odd):
    docs = jobs.table(spark, odd, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd), "test")
        counts.append(docs.count())
        assert docs.columns == (columns if name != "token files" else ["doc_id", "start", "n_tokens", "ids_crc32"])
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    assert counts[4] == counts[5]


def test_stages_on_rows_without_an_id_and_repeated_rows(spark, odd):
    """All texts here are made up, one around a benchmark item."""
    item = jobs.table(spark, odd, "benchmark").filter("length(text) > 80").first()["text"]
    plain = "the river and the town lie in a wide green valley near the old stone bridge"
    rows = [(None, item), (1, f"before {item} after"), (2, plain), (2, plain), (3, plain), (None, plain), (None, None)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), "test")
    stages = dict(corpus_pipeline.STAGES)
    left = [tuple(r) for r in stages["benchmark items"](spark, docs, odd).collect()]
    assert sorted(left, key=str) == sorted(rows[2:], key=str)
    left = [tuple(r) for r in stages["near duplicates"](spark, docs, odd).collect()]
    assert sorted(left, key=str) == sorted([rows[0], rows[1], rows[2], rows[5], rows[6]], key=str)

"""The corpus operators against brute-force versions, on small tables with odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citelake.llm import (
    language_model,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    packed,
    passages,
    pieces,
    quality_rules,
    url_lists,
    vector_graph,
)
from citelake.session import work_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
PASSAGE = " ".join(f"w{i}" for i in range(40))
LONG = " ".join(f"x{i % 977}y{i % 31}" for i in range(60_000))
# Made-up texts: copies, near copies, a shared passage, nulls, blanks, one very long text and repeated ids.
ROWS = [
    (1, "the start " + PASSAGE + " the end", "en", "a", "old"),
    (2, "another\n start " + PASSAGE + "\tanother end", "en", "b", None),
    (3, PASSAGE, None, "a", "x"),
    (4, PASSAGE, "de", "a", "x"),
    (5, PASSAGE.replace("w39", "other"), "de", None, "x"),
    (6, "", "en", "a", "x"),
    (7, None, "en", "a", "x"),
    (8, " \n\t ", "en", "a", "x"),
    (9, "one", "en", "a", "x"),
    (10, "one", "en", "a", "x"),
    (11, LONG, "en", "a", "x"),
    (None, "no key " + PASSAGE, "en", "a", "x"),
    (12, "été ▁ 漢字 𠮷 x", "fr", "a", "x"),
    (12, "same key, other text", "fr", "a", "x"),
    (12, "same key, other text", "fr", "a", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def test_repeated_passages_match_brute_force(docs, nothing):
    seen, want = set(), Counter()
    for key, text, *_ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        own = words(text)
        gone = [False] * len(own)
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want[key, len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g)] += 1
    result = passages.remove_repeated_passages(docs)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_words", "n_removed", "removed_spans"]
    rows = result.collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text))) for r in rows) == want
    assert all(r.n_removed == sum(s.words for s in r.removed_spans) for r in rows)
    assert [r.text for r in rows if r.doc_id == 7] == [None]
    assert passages.remove_repeated_passages(nothing).collect() == []


def test_near_duplicates_match_brute_force(docs, nothing):
    sets = []
    for _, text, *_ in ROWS:
        own = words(text)
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    close = [[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    label = near_duplicates.components(np.array(close))
    smallest = {}
    for i, (key, *_) in enumerate(ROWS):
        smallest[label[i]] = min(smallest.get(label[i], math.inf), math.inf if key is None else key)
    want = Counter((r[0], r[1], sum(close[i]), smallest[label[i]]) for i, r in enumerate(ROWS))
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert Counter((r.doc_id, r.text, r.n_links, math.inf if r.class_id is None else r.class_id) for r in rows) == want
    assert sum(r.is_first for r in rows) == len(set(label))
    assert near_duplicates.near_duplicate_classes(nothing).collect() == []


def test_large_near_duplicate_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 8)
    base = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join(base[:100] + [f"own{i}"] + base[101:])) for i in range(60)]
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in rows} == {(0, 59)}


def test_bands_reach_the_wanted_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 160


def test_quality_counts_match_brute_force(spark, docs, nothing):
    odd = [(20, "a b c d e f g h " * 5 + "## $x\n- point...\n- point...", "", "", ""), (21, "lone\nlone\n \n \nlone", "", "", "")]
    rows = quality_rules.judge_quality(docs.union(spark.createDataFrame(odd, SCHEMA))).collect()
    for r in rows:
        own, text = words(r.text), r.text or ""
        counts = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        repeats = {j for i in range(len(own) - 7) if counts[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        m = r.measures
        want = (len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeats))
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == want
        assert r.base_failed == (len(own) < 20 or 100 * len(repeats) > 30 * len(own))
        assert not (r.kept and r.base_failed)
    assert len(rows) == len(ROWS) + 2
    assert quality_rules.judge_quality(nothing).collect() == []


def test_language_model_is_a_distribution_and_scores_every_row(docs, nothing):
    scored = language_model.score_documents(docs.withColumn("learn", F.col("doc_id") != 2), learn="learn").collect()
    assert len(scored) == len(ROWS)
    learnt = [[w.lower() for w in words(r[1])] + ["</s>"] for r in ROWS if r[0] not in (2, None)]
    counts = Counter(w for t in learnt for w in t)
    total, types = sum(counts.values()), len(counts)
    by_key = {r[0]: r[1] for r in ROWS if r[0] != 12}
    for r in scored:
        assert r.train_tokens == total
        if r.doc_id in by_key:
            own = [w.lower() for w in words(by_key[r.doc_id])] + ["</s>"]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in own)
            assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
            assert r.base_score == pytest.approx(base)
            assert r.score < 0
    assert language_model.score_documents(nothing).collect() == []
    one = language_model.score_documents(docs.withColumn("learn", F.lit(None).cast("boolean")), learn="learn").collect()
    assert {r.train_tokens for r in one} == {0}


def test_language_model_predicts_held_out_text_better_than_word_counts(spark):
    texts = [(i, " ".join(f"a{(i * 7 + j) % 50}" for j in range(200))) for i in range(40)]
    table = spark.createDataFrame(texts, "doc_id long, text string").withColumn("learn", F.col("doc_id") % 4 != 0)
    held_out = language_model.score_documents(table, learn="learn").where("not learn").collect()
    assert all(r.score > 0.5 * r.base_score for r in held_out)


def test_pieces_decode_to_the_text_and_are_reproducible(docs, nothing):
    encoded = pieces.encode_pieces(docs, seed=3)
    rows = pieces.decode_pieces(encoded).collect()
    assert len(rows) == len(ROWS) and all(r.decoded_text == r.text for r in rows)
    again = pieces.encode_pieces(docs.repartition(5), seed=3).collect()
    key = lambda r: (r.doc_id, r.text, r.piece_ids)
    assert Counter(map(repr, map(key, rows))) == Counter(map(repr, map(key, again)))
    one, other = (pieces.encode_pieces(docs.where("doc_id = 11"), alpha=0.1, seed=s).first().piece_ids for s in (3, 4))
    assert one != other
    assert pieces.decode_pieces(pieces.encode_pieces(nothing)).collect() == []


def test_piece_sampling_follows_the_lattice_weights():
    vocabulary = pieces.read_vocabulary(pieces.default_model())
    data = np.frombuffer(b" the", np.uint8)
    lattice = pieces._lattice(vocabulary, data, np.array([0, 4]), 0.3)
    draws, count = pieces._sample(lattice, np.zeros(20_000, np.int64), packed.splitmix(np.arange(20_000, dtype=np.uint64)))
    ends = np.cumsum(count)
    drawn = Counter(tuple(draws[e - c : e]) for e, c in zip(ends, count))

    def segmentations(text):
        if not text:
            yield ()
        for i, (a, b) in enumerate(zip(vocabulary.offsets, vocabulary.offsets[1:])):
            piece = vocabulary.data[a:b].tobytes()
            if piece and i not in vocabulary.byte_ids and text.startswith(piece):
                yield from ((i, *rest) for rest in segmentations(text[len(piece) :]))

    weights = {s: math.exp(0.3 * sum(vocabulary.log_weight[i] for i in s)) for s in segmentations(b" the")}
    assert set(drawn) <= set(weights)
    for s, w in weights.items():
        assert drawn[s] / 20_000 == pytest.approx(w / sum(weights.values()), abs=0.02)


def test_sample_reaches_all_targets(spark, nothing):
    rows = [(i, "w " * 10, "en" if i % 4 else "de", "a" if i % 3 else None, "") for i in range(12_000)]
    targets = {"lang": {"en": 0.5, "de": 0.5}, "source": {"a": 0.8}}
    kept = mixing.sample_to_targets(spark.createDataFrame(rows, SCHEMA), targets).collect()
    assert sum(r.lang == "en" for r in kept) / len(kept) == pytest.approx(0.5, abs=0.03)
    assert sum(r.source == "a" for r in kept) / len(kept) == pytest.approx(0.8, abs=0.03)
    assert mixing.sample_to_targets(nothing, targets).collect() == []


def test_topics_and_odd_rows_in_a_sample(docs):
    topics = docs.select(mixing.topic_of(F.concat_ws(" ", "text", F.lit("license law token"))).alias("t")).distinct().collect()
    assert [r.t for r in topics] == ["law"]
    kept = mixing.sample_to_targets(docs, {"lang": {"en": 0.9}}).collect()
    assert len(kept) <= len(ROWS)


def test_license_notices_are_found_in_place(docs, nothing):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    text = f"{'the words of a page under this and that ' * 50}{mit}\n{mit}\nplain {gpl.upper()} end"
    found = licenses.find_licenses(text)
    assert [(n, text[a:b].rstrip(".")) for n, _, a, b in found] == [
        ("MIT", mit.rstrip(".")),
        ("MIT", mit.rstrip(".")),
        ("GPL-3.0", gpl.upper().rstrip(".")),
    ]
    assert licenses.find_licenses("a license is a document under which others work") == []
    assert {tuple(r.licenses) for r in licenses.scan_licenses(docs).collect()} == {()}
    assert licenses.scan_licenses(nothing).collect() == []


def test_patience_alignment_keeps_order():
    pairs = licenses.patience_align("a x b y c b d".split(), "b a c d".split())
    assert [t for _, t in pairs] == sorted(t for _, t in pairs) and len(pairs) >= 3


def test_url_lists_apply_as_of_the_fetch_time(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = [
        ("Bad.example.com", "spam", "add", day(3)),
        ("bad.example.com", "spam", "remove", day(5)),
        ("bad.example.com", "spam", "add", day(8)),
        ("http://ok.org/Path/", "phishing", "add", day(1)),
        ("tie.org", "spam", "add", day(2)),
        ("tie.org", "spam", "remove", day(2)),
        (None, "spam", "add", day(1)),
    ]
    captures = [
        (1, "http://www.BAD.example.com:80/x?q#f", day(2), "c"),
        (2, "http://www.bad.example.com/x", day(3), "c"),
        (3, "https://bad.example.com", day(5), "c"),
        (4, "//bad.example.com/", day(9), "c"),
        (5, "http://notbad.example.com/", day(9), "c"),
        (6, "http://ok.org/Path/a/b", day(9), "c"),
        (7, "http://ok.org/Pathology", day(9), "c"),
        (8, "http://tie.org/", day(3), "c"),
        (9, None, day(3), "c"),
        (10, "no url", None, "c"),
        (2, "http://www.bad.example.com/x", day(3), "c"),
    ]
    listed = spark.createDataFrame(changes, "pattern string, category string, action string, changed_at timestamp")
    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, blocked string")
    rows = url_lists.filter_captures(table, listed).collect()
    assert len(rows) == len(captures)
    assert {r.page_id: r.categories for r in rows if r.blocked} == {2: ["spam"], 4: ["spam"], 6: ["phishing"]}
    assert url_lists.filter_captures(table.limit(0), listed).collect() == []
    clashing = table.withColumns({c: F.lit("mine") for c in ("u", "t", "pattern", "categories")})
    rows = url_lists.filter_captures(clashing, listed).collect()
    assert {r.page_id for r in rows if r.blocked} == {2, 4, 6} and {(r.u, r.t, r.pattern) for r in rows} == {("mine",) * 3}


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class='cookie-notice'>We use cookies</div>"
        "<div class='with-sidebar'><h1>Title &amp; more</h1><div><p>First <b>part</b>,\n with a <a href=x>link</a> and many words.</div>"
        "<div><p>Second section has another long paragraph.<ul><li>one<li>two</ul></div>"
        "<div class=sidebar>Popular</div><div id=comments><p>I read this and comment at length on all of it.</div></div>"
        "<form>Mail</form><footer>(c)</footer><script>var a = '<p>no</p>';</script></body></html>"
    )
    want = "Title & more\n\nFirst part, with a link and many words.\n\nSecond section has another long paragraph.\n\none\n\ntwo"
    rows = [(1, page), (2, None), (3, ""), (4, "<p>open <p>paragraphs"), (5, "<div>" * 3000 + "deep")]
    found = main_text.extract_pages(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert {r.page_id: r.main_text for r in found} == {1: want, 2: "", 3: "", 4: "open\n\nparagraphs", 5: "deep"}


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(600, 8)).astype(np.float32)
    vectors[100:140] = vectors[7]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [0.0] * 8), (903, [math.nan] * 8), (904, [None] * 8), (None, [1.0] * 8), (5, rows[5][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_graph.nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id = 7")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in [*range(0, 600, 50), 7]:
        scores = (unit * unit[q]).sum(axis=1).round(12)
        want = [int(i) for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        mine = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        assert len(mine) == 5
        hits += len(set(want) & set(mine))
        if q in (7, 100):
            assert mine == want
    assert hits >= 0.9 * 5 * 13
    assert vector_graph.nearest_neighbours(table.limit(0), table).collect() == []


def test_words_of_neighbouring_texts_stay_apart():
    import pyarrow as pa

    texts = ["ab", "cd ef", "", " x", "y"]
    found = packed.find_words(pa.array(["skipped", *texts]).slice(1))
    assert found.first.tolist() == [0, 1, 3, 3, 4, 5]
    assert [found.data[a:b].tobytes().decode() for a, b in zip(found.start, found.end)] == ["ab", "cd", "ef", "x", "y"]


def test_digest_of_kept_words(docs):
    """What the passages query derives from the operator's text."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    row = passages.remove_repeated_passages(docs.where("doc_id in (1, 2)")).select("doc_id", F.sha2(kept, 256).alias("h")).orderBy("doc_id").collect()[1]
    assert row.h == hashlib.sha256(b"another another end").hexdigest()


def stored_groups(spark, job):
    """The rows of each Parquet row group of the blocks that the last run of a job has stored."""
    runs = Path(work_root(spark, "scratch").removeprefix("file:")).glob(f"{job}-*/*-blocks")
    files = max(runs, key=lambda run: run.stat().st_mtime).glob("*.parquet")
    footers = [pq.ParquetFile(file).metadata for file in files]
    return [footer.row_group(i).num_rows for footer in footers for i in range(footer.num_row_groups)]


def long_texts(spark):
    """Seven made-up texts in one partition, each as long as a block."""
    return spark.range(7).coalesce(1).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 1000000) as text")


def test_blocks_of_passages_are_read_a_few_at_a_time(spark):
    found = passages.remove_repeated_passages(long_texts(spark)).select("n_words", "n_removed").collect()
    assert [tuple(row) for row in found] == [(1_000_000, 999_999)] * 7
    groups = stored_groups(spark, "passages")
    assert sum(groups) == 7 and max(groups) <= packed.READ_TOGETHER


def test_blocks_of_the_language_model_are_read_a_few_at_a_time(spark):
    """And the model's own tables are gone once the answers are stored."""
    scored = language_model.score_documents(long_texts(spark))
    assert [row.n_tokens for row in scored.select("n_tokens").collect()] == [1_000_001] * 7
    groups = stored_groups(spark, "language-model")
    assert sum(groups) == 7 and max(groups) <= packed.READ_TOGETHER
    runs = Path(work_root(spark, "scratch").removeprefix("file:")).glob("language-model-*")
    tables = {table.name.split("-")[1] for table in max(runs, key=lambda run: run.stat().st_mtime).iterdir()}
    assert tables == {"blocks", "answers"}

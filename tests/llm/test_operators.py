"""Corpus operators against brute force, round trips and held-out labels, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import weakref
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
import tiktoken

from matchfold.llm import (
    bpe,
    exact_duplicates,
    language,
    line_quality,
    line_templates,
    near_duplicates,
    packing,
    repeated_passages,
    toxicity,
    url_filter,
)
from matchfold.llm.jobs import vocabulary_ranks
from matchfold.llm.tables import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Made-up texts with nulls, blanks, repeats, near copies, shared passages and one long text."""
    rng = random.Random(7)
    base, shared = prose(rng, 200), prose(rng, 80)
    edited = [" ".join(w if rng.random() > 0.02 else "edit" for w in base.split()) for _ in range(12)]
    around = [f"{prose(rng, 40)}\n{shared}\n{prose(rng, 30)}" for _ in range(4)]
    return [
        None, "", " \n\t ", "one", "One", "a b c d", "a b c d", "it's  we'll\n\n'sé ５ 日本語 ", "#$% <|> 12%", base, base, base.upper(),
        *edited, *around, f"{prose(rng, 9000)}\n{shared}", "word " * 300, prose(rng, 49), prose(rng, 50),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "xx", f"s{i % 2}", None) for i, t in enumerate(odd_texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_equals_the_tokenizer_library_and_decodes_back(docs, empty):
    ranks = vocabulary_ranks()
    library = tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=bpe.read_tokens(ranks), special_tokens={})
    rng = random.Random(1)
    texts = [t or "" for t in odd_texts()] + ["".join(rng.choice("a s'lrvetmd  \n\t1!é") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choice([" ", "'", chr(rng.randrange(0x20, 0xD800)), chr(rng.randrange(0x10000, 0x20000))]) for _ in range(30)) for _ in range(2000)]
    for text, ids in zip(texts, bpe.Vocabulary.from_text(ranks).encode(texts), strict=True):
        assert library.encode_ordinary(text) == ids.tolist()
    for row in bpe.round_trip_digests(docs, ranks).collect():
        text = odd_texts()[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.round_trip_digests(empty, ranks).count() == 0
    decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()} == {i: t or "" for i, t in enumerate(odd_texts())}


def test_ids_equal_those_of_the_other_file_of_the_vocabulary():
    from tokenizers import Tokenizer
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    texts = [t or "" for t in odd_texts()]
    own = bpe.Vocabulary.from_text(vocabulary_ranks()).encode(texts)
    assert [e.ids for e in other.encode_batch(texts, add_special_tokens=False)] == [i.tolist() for i in own]


def test_packing_is_gapless_complete_and_tight(docs, empty):
    ranks = vocabulary_ranks()
    rows = packing.pack_documents(docs, ranks).collect()
    sizes = [len(e) + 1 for e in bpe.Vocabulary.from_text(ranks).encode([t or "" for t in odd_texts()])]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.piece, r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc, size in enumerate(sizes):
        pieces = sorted(by_doc[doc])
        assert [p for p, _, _ in pieces] == list(range(-(-size // 2048)))
        assert [s for _, s, _ in pieces] + [size] == [0, *np.cumsum([n for _, _, n in pieces])]
        assert all(n == 2048 for _, _, n in pieces[1:])
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(by_sequence) <= -(-sum(sizes) // 2048) + 1
    assert packing.pack_documents(empty, ranks).count() == 0


def test_packed_ids_join_to_whole_sequences(docs):
    pieces = packing.token_pieces(docs, vocabulary_ranks()).checkpoint()
    packed = packing.pack(pieces.drop("ids").checkpoint()).checkpoint()
    lengths = {r.sequence_id: r["sum(length)"] for r in packed.groupBy("sequence_id").sum("length").collect()}
    assert {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(pieces, packed).collect()} == lengths


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = [shingles(t) for t in odd_texts()]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(component)
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_blocks_of_a_large_group_all_meet(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 500)
    assert {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()} == whole


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, i) for i in range(100, 150)] + [(7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 61)} | {i: 5 for i in range(100, 150)}


def test_repeated_passages_are_found_and_left_in_one_place(docs, empty):
    texts = odd_texts()
    places = defaultdict(set)
    words = [WORD.findall((t or "").lower()) for t in texts]
    for doc, own in enumerate(words):
        for i in range(len(own) - 49):
            places[tuple(own[i : i + 50])].add((doc, i))
    repeated = {(doc, i + k) for found in places.values() if len(found) > 1 for doc, i in found for k in range(50)}
    rows = repeated_passages.repeated_passages(docs).collect()
    got = {(r.doc_id, i) for r in rows for i in range(r.start, r.stop)}
    assert got == repeated
    left = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    shared = texts[24].split("\n")[1]
    assert sum(shared in (t or "") for t in left.values()) == 1
    assert all(left[i] == t for i, t in enumerate(texts) if not any(d == i for d, _ in repeated))
    assert repeated_passages.repeated_passages(empty).count() == 0 and repeated_passages.without_repeats(empty).count() == 0


def test_short_passages_before_different_texts_stay_in_one_place(spark):
    rng = random.Random(11)
    passages = [(prose(rng, words), places) for words in (50, 55, 60) for places in (3, 10, 100)]
    texts = [f"{prose(rng, 30)} before{i}\n{passage}\nafter{i} {prose(rng, 30)}" for passage, places in passages for i in range(places)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "xx", "s", None) for i, t in enumerate(texts)], SCHEMA)
    left = [r.text for r in repeated_passages.without_repeats(docs).collect()]
    assert [sum(passage in t for t in left) for passage, _ in passages] == [1] * len(passages)
    earliest = {min(i for i, t in enumerate(texts) if passage in t) for passage, _ in passages}
    assert {r.doc_id for r in repeated_passages.repeated_passages(docs).collect() if r.first} == earliest


def test_passages_whose_end_is_common_elsewhere_are_found(spark):
    rng = random.Random(13)
    texts, pairs = [], []
    for _ in range(20):
        sentence, notice = prose(rng, 10), prose(rng, 45)
        pairs.append((len(texts), len(texts) + 51))
        around = [sentence, *[prose(rng, 10) for _ in range(50)], sentence]
        texts += [f"{prose(rng, 19)} before{i} {before} {notice} after{i} {prose(rng, 19)}" for i, before in enumerate(around)]
    docs = spark.createDataFrame([(i, t, "xx", "s", None) for i, t in enumerate(texts)], SCHEMA)
    rows = {(r.doc_id, r.start, r.stop, r.first) for r in repeated_passages.repeated_passages(docs).collect()}
    assert rows == {(i, 20, 75, i == pair[0]) for pair in pairs for i in pair}


def test_exact_duplicates_equal_a_grouping_by_text(docs, empty, monkeypatch):
    groups = defaultdict(list)
    for i, t in enumerate(odd_texts()):
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    rows = exact_duplicates.group_identical_texts(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want
    assert exact_duplicates.group_identical_texts(empty).count() == 0


def test_lines_of_recurring_templates_go_and_copied_documents_stay(spark, empty):
    rng = random.Random(3)
    notice = "Page {} of our site is shown with permission"
    rows = [(i, f"{prose(rng, 12)}\n{notice.format(i)}\n{prose(rng, 9)}", "xx", "s", 1) for i in range(40)]
    copied = "\n".join(prose(rng, 10) for _ in range(5))
    rows += [(100 + i, copied, "xx", "s", 1) for i in range(60)] + [(200, None, None, None, None), (201, "", "", "", 0), (None, "Page 1 of our site is shown with permission", "", "", 0)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA), "n_chars").collect()
    assert len(out) == len(rows)
    for r in out:
        if r.doc_id is not None and r.doc_id < 40:
            assert r.n_chars == 1 and "permission" not in r.text and r.text.count("\n") == 1
        elif r.doc_id is not None and r.doc_id < 200:
            assert r.text == copied and r.n_chars == 0
    assert {r.doc_id: r.text for r in out if r.doc_id in (200, 201)} == {200: None, 201: ""}
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_a_notice_between_blank_lines_goes(spark):
    rng = random.Random(17)
    notice = prose(rng, 8)
    texts = [f"{prose(rng, 12)}\n\n{notice}\n \n{prose(rng, 12)}" for _ in range(30)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame([(i, t, "xx", "s", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert all(r.text == texts[r.doc_id].replace(f"{notice}\n", "") for r in out)


def test_copies_of_a_document_dont_keep_a_notice(spark):
    rng = random.Random(19)
    notice = prose(rng, 8)
    texts = [f"{prose(rng, 12)}\n{notice}\n{prose(rng, 12)}" for _ in range(30)]
    texts += [texts[0]] * 40
    out = line_templates.drop_recurring_lines(spark.createDataFrame([(i, t, "xx", "s", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(out) == 70 and all(notice not in r.text and r.text.count("\n") == 1 for r in out)


def test_short_lines_go_if_they_recur_and_numbers_stay(spark):
    rng = random.Random(23)
    texts = [f"{prose(rng, 12)}\nAll rights reserved.\n{prose(rng, 12)}\n{i}\n{prose(rng, 12)}" for i in range(30)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame([(i, t, "xx", "s", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert all(r.text == texts[r.doc_id].replace("All rights reserved.\n", "") for r in out)


def test_quality_counts_equal_a_plain_count(docs, empty):
    for r in line_quality.judge_quality(docs).collect():
        text = odd_texts()[r.doc_id] or ""
        words = WORD.findall(text)
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and r.kept == (not r.base_failed)
    assert line_quality.judge_quality(empty).count() == 0


def test_common_lines_equal_a_plain_count_and_leave_the_texts(spark, empty):
    """Page furniture of two sources, in a small and a large share of their texts."""
    rng = random.Random(37)
    rows = []
    for source, pages in (("a", 60), ("b", 90), (None, 20)):
        menu = [prose(rng, 9) + " {}" for _ in range(6)]
        for i in range(pages):
            own = [line.format(i) for k, line in enumerate(menu) if rng.random() < (0.02, 0.3, 0.9, 0.5, 0.04, 0.1)[k]]
            body = [prose(rng, rng.randint(1, 30)) for _ in range(3)]
            rows.append((len(rows), "\n".join(rng.sample([*own, *body, "", " "], len(own) + 5)), "xx", source, 1))
    rows += [(len(rows) + i, rows[0][1], "xx", "a", 1) for i in range(40)] + [(9_000, None, "xx", "a", 1), (9_001, "\n", "xx", "a", 1)]
    texts, held = defaultdict(set), defaultdict(set)

    def plain(line: str) -> str:
        return re.sub(r"\d", "0", " ".join(WORD.findall(line)).lower())

    for _, text, _, source, _ in rows:
        texts[source].add(text or "")
        for line in (text or "").split("\n"):
            held[source, plain(line)].add(text)
    common = {k for k, t in held.items() if k[1] and len(t) >= 10 and 10 * len(t) > len(texts[k[0]])}
    assert len(common) > 5
    table = spark.createDataFrame(rows, SCHEMA)
    want, verdict = {}, {}
    for i, text, _, source, _ in rows:
        left = [line for line in (text or "").split("\n") if (source, plain(line)) not in common]
        want[i] = None if text is None else left
        words = len(WORD.findall(text or ""))
        verdict[i] = words >= 50 and len(WORD.findall(" ".join(left))) >= max(50, words / 2)
    got = {r.doc_id: r.text for r in line_quality.without_common_lines(table).collect()}
    # A last line takes its text's end with it, not the break before it.
    assert {i: t if t is None else [x for x in t.split("\n") if x] for i, t in got.items()} == {i: t if t is None else [x for x in t if x] for i, t in want.items()}
    assert {r.doc_id: r.kept for r in line_quality.judge_quality(table).collect()} == verdict
    assert line_quality.without_common_lines(empty).count() == 0


def test_documents_of_common_lines_are_rejected(spark):
    rng = random.Random(5)
    menu = "\n".join(prose(rng, 12) for _ in range(6))
    rows = [(i, f"{menu}\n{prose(rng, 20)}", "xx", "site", 1) for i in range(150)] + [(999, prose(rng, 90), "xx", "site", 1)]
    kept = {r.doc_id for r in line_quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect() if r.kept}
    assert kept == {999}


def test_the_line_limit_follows_the_size_of_the_source(spark):
    rng = random.Random(29)
    menu, body = "\n".join(prose(rng, 12) for _ in range(6)), "\n".join(prose(rng, 12) for _ in range(6))
    rows = [(i, f"{menu}\n{prose(rng, 20)}", "xx", "small", 1) for i in range(20)]
    rows += [(1000 + i, f"{body}\n{prose(rng, 20)}", "xx", "large", 1) for i in range(120)]
    rows += [(2000 + i, prose(rng, 60), "xx", "large", 1) for i in range(1200)]
    kept = {r.doc_id for r in line_quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect() if r.kept}
    assert kept == {r[0] for r in rows if r[3] == "large"}


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(2)

    def sentence(letters: str, n: int) -> str:
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))

    rows = [(i, sentence("abcdefg" if i % 2 else "defghij", 30), "one" if i % 2 else "two", "s", 1) for i in range(60)]
    table = spark.createDataFrame(rows + [(90, None, "one", "", 0), (91, "12 %", None, "", 0)], SCHEMA)
    samples = language.learn(table.where("doc_id < 30"))
    got = {r.doc_id: (r.lang, r.score) for r in language.identify(table, samples, "lang").collect()}
    assert got[90] == got[91] == ("und", 0.0)
    assert sum(got[i][0] == rows[i][2] for i in range(30, 60)) >= 29
    assert {r.lang_pred for r in language.identify(table, ()).collect()} == {"und"}
    assert language.learn(empty) == () and language.identify(empty, samples).count() == 0


def test_language_parser_needs_little_memory_besides_its_table():
    """Made-up texts: reading many of them takes a few bytes a character, and one table is held at a time."""
    first, second = (("en", "the cat sat"), ("fr", "le chat dort")), (("de", "die Katze"), ("fr", "le chat dort"))
    held = weakref.ref(language._parser(first))
    texts = ["the cat sat on 12 mats. " * 40] * 2_000
    held().rates(texts[:1])
    tracemalloc.start()
    try:
        held().stream(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 12 * sum(map(len, texts))

    seen = []
    with mock.patch.object(language, "Parser", lambda samples: seen.append(held()) or object()):
        language._parser(second)
    language._at_hand.clear()
    assert seen == [None]


def test_phrases_equal_a_plain_longest_match_parse():
    """Latin, Chinese and Japanese letters; the parser's phrases against a search in the sample text."""
    rng = random.Random(31)
    letters = {"la": "abcdé", "zh": "".join(map(chr, range(0x4E00, 0x4F00))), "ja": "".join(map(chr, range(0x3041, 0x3090)))}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randint(1, 6))) for _ in range(n))

    samples = tuple((lang, text(lang, 150)) for lang in letters)
    parser = language.Parser(samples)
    tests = [text(lang, n) for lang in letters for n in (1, 7, 40)] + ["12 %", "Éa, B"]
    rates, worded = parser.rates(tests)

    def stream(t: str) -> bytes:
        return re.sub(rb"[\x00-\x60{|}~]+", b" ", t.lower().encode())

    for own, rate, has_letter in zip(tests, rates, worded):
        data = stream(own) + (b"" if stream(own).endswith(b" ") else b" ")
        assert has_letter == bool(data.strip())
        if not has_letter:
            continue
        for (_, sample), got, bits in zip(samples, rate, parser.bits):
            known, phrases, start = stream(sample) + b" ", 1, 0
            for end in range(1, len(data)):
                if data[start:end] not in known:
                    phrases, start = phrases + 1, end - (data[end - 1 : end] in known)  # an unknown byte opens a phrase
            assert round(got * (len(data) - 1) / bits) == phrases
    assert [parser.languages[k] for k in rates.argmin(axis=1)][:9] == [lang for lang in letters for _ in range(3)]


def test_toxicity_follows_the_labels_and_spares_exceptions(spark, empty):
    rng = random.Random(4)
    rows = [(f"{prose(rng, 20)} {'wretch zounds' if i % 4 == 0 else ''} {prose(rng, 20)}", int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.learn(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    texts = [f"{prose(rng, 30)} Wr3tch, zound$! {prose(rng, 10)}", prose(rng, 40), None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "score long, text string")
    scores = [r.score for r in toxicity.score_texts(table.withColumnRenamed("score", "doc_id"), lexicon).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > max(scores[1:])
    assert toxicity.density("a trash can", ((" trash ", 9.0),), ("trash can",)) == 0 < toxicity.density("a trash cart", ((" trash ", 9.0),), ("trash can",))
    nothing = toxicity.learn(empty.selectExpr("text", "0 AS toxic"))
    assert all(r.score < 0.5 for r in toxicity.score_texts(table, nothing).collect())


def test_url_model_runs_in_a_session_that_observed_metrics(spark):
    from pyspark.sql import Observation, functions as F
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    pages = spark.createDataFrame([(1, "https://a.example.org/x"), (1, "https://a.example.org/x")], "page_id long, url string")
    assert len(url_filter.judge(pages, url_filter.train(spark)).collect()) == 2


def test_url_rules_and_model(spark):
    urls = {
        "https://shop.example.com/en/1": "example.com/en/", "https://a.www.EXAMPLE.com/en/x?y": "www.example.com/en/", "http://x.com": None,
        "http://x.com/": "com/", "http://net/es/": "net/es/", "http://a.net/fr/#q": "net/fr/", "http://planet/es/": None, None: None, "no address": None,
        "https://casino-jackpot.example.org/en/4": None, "https://www.botany.example.org/en/4": None,
    }
    rows = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_filter.train(spark)).collect()
    assert {list(urls)[r.page_id]: r.rule for r in rows} == urls
    by_id = {r.page_id: r for r in rows}
    assert (by_id[1].host, by_id[1].path, by_id[1].verdict) == ("a.www.example.com", "/en/x", "allow")
    assert (by_id[7].host, by_id[7].path) == (by_id[8].host, by_id[8].path) == ("", "")
    assert (by_id[9].verdict, by_id[10].verdict) == ("block", "allow")


def test_long_texts_of_recurring_lines_lose_them_all(spark):
    """Lines that stand in ten long texts in any order go, and the lines of one text stay."""
    rng = random.Random(41)
    menu = [prose(rng, 6) for _ in range(400)]
    texts = ["\n".join([f"{prose(rng, 9)} own", *rng.sample(menu, 400)]) for _ in range(14)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame([(i, t, "xx", "s", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.text for r in out} == {i: t.split("\n")[0] for i, t in enumerate(texts)}


def test_unseen_characters_dont_hide_an_entry():
    """Made-up spellings of a mild insult; a phrase that means it literally is spared."""
    weights = ((" wretch ", 2.0), (" clown ", 1.0))
    plain = toxicity.density("you wretch", weights, toxicity.EXCEPTIONS)
    assert plain > 0
    for spelling in ("wr\u200betch", "wre\u0301tch", "wr\u00adetch", "wretc\u0332h\ufeff", "WR3TCH"):
        assert toxicity.density(f"you {spelling}", weights, toxicity.EXCEPTIONS) == plain
    assert toxicity.density("a clown fish", weights, toxicity.EXCEPTIONS) == 0
    assert toxicity.density("a clown fish and a clown", weights, toxicity.EXCEPTIONS) > 0

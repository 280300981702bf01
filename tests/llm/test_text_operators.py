"""Text operators against plain versions, exact round trips and held-out rows.

All documents, credentials and pages here are made up for the tests.
"""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stockroom.llm import decontamination, extraction, language, mixing, quality, records, scoring, secret_scan, similarity, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def _sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Two languages, copies, near copies, nulls, empty and very long texts, repeated rows, and a clashing column name."""
    rng = random.Random(4)
    words = {"en": [f"{a}{b}" for a in ("the", "wh", "st", "ing") for b in ("er", "ow", "ing", "th", "ly")],
             "fr": [f"{a}{b}" for a in ("que", "eau", "tion", "ou") for b in ("re", "eux", "oi", "ai", "ment")]}
    rows = [(i, _sentence(rng, words[lang], rng.randint(25, 90)), lang, f"s{i % 4}") for i in range(200) for lang in [("en", "fr")[i % 2]]]
    for i in range(12):  # copies with one word changed, and exact ones
        text = rows[i][1].split()
        text[len(text) // 2] = "changed"
        rows += [(200 + 2 * i, " ".join(text), rows[i][2], "s0"), (201 + 2 * i, rows[i][1], rows[i][2], None)]
    rows += [(300, None, None, None), (301, "", "en", "s1"), (302, " \n ", None, "s1"), (303, "one", "en", "s2"), (None, "no id here at all", "en", "s2")]
    rows += [(304, _sentence(rng, words["en"], 30_000), "en", "s3"), rows[0], rows[0]]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_small_sources_stay_in_the_mix(spark):
    """The target of the second source rounds to its whole size; columns named like the plan's own are kept."""
    rows = [(1, "w " * 101, "a", 5, "x"), (2, "w " * 100, "b", 6, "y"), (3, None, "c", 7, "z")]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string, share long, cut string")
    sizes, decisions = mixing.plan_mix(made, weights=(1, 1), budget=1.0, max_epochs=2.0)
    targets = {r.of_source: r.target for r in decisions.collect()}
    mixed = mixing.mix(made, weights=(1, 1), budget=1.0)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert mixed.columns == made.columns and all(abs(taken.get(s, 0) - t) <= 1 for s, t in targets.items()) and len(taken) == 2


def test_secrets(spark, docs, none):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    random_key = "q7Zk2Wp9Xv4Lr8Tn3Bd6Hs1Jf5Mc0Gy"
    texts = ['é Password: "hunter22" and token=abc', "AKIA" + "B2" * 8 + " " + "0a" * 12, f"key {random_key}.", "0123456789abcdef" * 2 + " " + "wonderful" * 4,
             "id 123e4567-e89b-12d3-a456-426614174000", None]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.found] for r in secret_scan.scan(made, vocabulary).collect()}
    assert found == {0: [("assign", 'Password: "hunter22')], 1: [("access", texts[1][:20]), ("random", texts[1][:20]), ("hex", "0a" * 12), ("random", "0a" * 12)],
                     2: [("random", random_key)], 3: [("hex", "0123456789abcdef" * 2)], 4: [], 5: []}
    assert secret_scan.scan(docs, vocabulary).count() == docs.count() and secret_scan.scan(none, vocabulary).count() == 0


def test_near_duplicates_equal_brute_force(docs, none):
    texts = {}
    rows = [(r.doc_id, tuple(WORD.findall(r.text or ""))) for r in docs.select("doc_id", "text").collect() if r.doc_id is not None]
    for i, words in rows:
        if words:
            texts.setdefault(words, set()).add(i)
    sets = {w: {w[i : i + 5] for i in range(max(1, len(w) - 4))} for w in texts}
    links, joined = Counter(), {w: w for w in texts}
    root = lambda w: w if joined[w] == w else root(joined[w])
    for a, b in combinations(texts, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            joined[root(a)] = root(b)
    least = {}
    for w, ids in texts.items():
        least[root(w)] = min([least.get(root(w), 10**9), *ids])
    expected = sorted((i, least[root(w)] if w else i, links[w] if w else 0) for i, w in rows)
    got = similarity.near_duplicates(docs).where("doc_id is not null").select("doc_id", "class_id", "n_links").collect()
    assert sum(links.values()) > 0 and sorted(map(tuple, got)) == expected
    assert similarity.near_duplicates(none).count() == 0


def test_mix_reaches_targets(docs, none):
    sizes, decisions = mixing.plan_mix(docs)
    total = sizes.agg(F.sum("size")).first()[0]
    targets = {r.of_source: (r.source_size, r.target) for r in decisions.collect()}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * total) and all(t <= 2 * s + 1e-6 for s, t in targets.values())
    mixed = mixing.mix(docs)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    for source, (_, target) in targets.items():
        assert abs(taken.get(source, 0) - target) <= 3
    assert mixed.columns == docs.columns and mixing.mix(none).count() == 0


def test_languages_of_held_out_rows(docs, none):
    model = language.fit_languages(docs.where("doc_id % 3 != 1"))
    held = docs.where("doc_id % 3 = 1 and doc_id < 200").select("doc_id", F.col("lang").alias("truth"))
    got = language.identify(docs.select("doc_id", "text"), model)
    right = held.join(got, "doc_id").select((F.col("truth") == F.col("lang_pred")).cast("int").alias("x")).agg(F.avg("x")).first()[0]
    assert right > 0.95
    assert {r.lang_pred for r in got.where("doc_id in (300, 301, 302)").collect()} == {"und"}
    assert language.identify(none, model).count() == 0 and language.fit_languages(none) is None


def test_scores_count_every_word(docs, none):
    rows = docs.where("doc_id between 20 and 199 or doc_id > 299")
    training = rows.where("doc_id % 5 != 0")
    tokens = lambda text: [*WORD.findall((text or "").lower()), "\n"]
    counts = Counter(w for r in training.collect() for w in tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in scoring.score_texts(rows, training).collect()}
    better = 0
    for r in rows.collect():
        words = tokens(r.text)
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert got[r.doc_id].base_score == pytest.approx(base) and got[r.doc_id].n_tokens == len(words)
        assert got[r.doc_id].n_known == sum(w in counts for w in words)
        better += got[r.doc_id].score > base
    assert better > 0.9 * len(got)
    assert scoring.score_texts(rows, none).count() == rows.count()


def test_word_encoder_equals_the_tokenizer_on_odd_words():
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), records.WordEncoder(path)
    texts = ["", None, " one\tOne, ONE. one!! one?! ", "\xc9t\xe9. \xe9t\xe9; e\u0301t\xe9 \u0130stanbul. \u0130 STRASSE\xdf \u017f, \xb5.", "I'm DON'T 's l'll, x..",
             "<|endoftext|> . ... , 12,3. ab-cd 4.", "\u03a3\u03b1\u03c2 \u0391\u03a3. \ud55c\uae00 \uac00 a\xa0b. x\u200b. \u01c4. \xd7a. \xaa\xba \x85 a\x1cb."]
    for _ in range(2):  # the second time from words it knows
        ids, ends = encoder.encode(pa.array(texts, pa.string()), 2)
        got = [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
        assert got == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]


def test_records_round_trip(docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = sorted((r for r in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()), key=lambda r: r.doc_id)
    start, expected = 0, []
    for r in rows:
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        expected.append((r.doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    got = records.encode_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))
    assert sorted(map(tuple, got.collect())) == expected
    assert records.encode_documents(docs).count() == docs.count() and records.encode_documents(none).count() == 0


def test_main_text(spark):
    page = """<body><div class="menu"><a href="/">Home</a></div><div class="cookie-banner"><p>We use cookies on this site, as others do.</p></div>
    <article><h1>Bears &amp; foxes</h1><p>They live  in<b>side</b> the old forest beyond the town, where nobody goes.<br>Never.<p>Yes.</article>
    <section id="comments"><div><p>What a lovely article, I have read it twice and sent it to my friends.</p></div></section>
    <form><label>Mail</label></form><footer><p>All rights reserved.</p></footer><script>var a = "<p>no</p>"</script></body>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extraction.extract(pages, extraction.train(extraction.LABELLED_PAGES)).collect()}
    text = "Bears & foxes They live inside the old forest beyond the town, where nobody goes. Never. Yes."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_short_plain_pages_keep_their_text():
    """Pages without telling tags or classes, all made up, and not among the labelled ones."""
    model = extraction.train(extraction.LABELLED_PAGES)
    said = "The fox went down to the river, and no one saw where it had gone after that."
    links = '<a href="/">Start</a> <a href="/b">Shop</a>'
    pages = {
        f"<body><div><h1>Note</h1><p>{said * 4}</p></div></body>": f"Note {said * 4}", f"<p>{said}</p>": said, f"<body>{said}</body>": said,
        f"<body><div>{links}</div><section><h2>Fox</h2><p>{said}</p></section><footer><p>{said}</p></footer></body>": f"Fox {said}",
        f"<body><p>{said}</p><div class='comments'><p>{said}</p></div></body>": said, f"<body><nav>{links}</nav></body>": "",
        "<article><p>So <math><msup><mi>a</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></math> holds here, as was to be shown.</p></article>": "So a2=4 holds here, as was to be shown."}
    assert {html: extraction.main_text(html, model) for html in pages} == pages


def test_pages_of_any_kind(spark):
    """Repeated rows, very long and deeply unclosed pages, no pages, and columns named like the result's."""
    long = "<article>" + "<p>Word after word of a long report.</p>" * 20_000 + "</article>"
    rows = [(1, "u", long, "a"), (1, "u", long, "a"), (2, "u", "<article>" + "<div>" * 3000 + "<p>Deep down in the page there is a text.", "b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [(r.page_id, r.n_chars) for r in extraction.extract(pages, extraction.train(extraction.LABELLED_PAGES)).collect()]
    size = len("Word after word of a long report. ") * 20_000 - 1
    assert sorted(got)[:2] == [(1, size)] * 2 and len(got) == 3
    assert extraction.extract(pages.where("false"), extraction.train(extraction.LABELLED_PAGES)).count() == 0


def test_quality(spark, docs, none):
    rng = random.Random(2)
    bad = [(1000, "$$ %% " * 3 + " ".join(f"w{rng.random()}$$$$$$" for _ in range(60)), "en", "s1", 1, "x"), (1001, "again and again it is the same old line\n" * 9, "en", "s1", 1, "x")]
    got = {r.doc_id: r for r in quality.judge(docs.union(spark.createDataFrame(bad, SCHEMA)), least_rows=50).collect()}
    assert not got[1000].kept and not got[1000].base_failed
    assert got[1001].base_failed and got[1001].n_dup_lines == 8 and got[1001].n_repeat_words == 81
    assert all(got[i].kept for i in range(200)) and got[300].base_failed and got[300].n_words == 0
    assert quality.judge(none).count() == 0 and quality.good_documents(none).count() == 0
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in quality.judge(docs).where("kept").collect())


def test_toxicity_of_held_out_rows(docs, none):
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    marked = docs.where("doc_id < 200").withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit(" you Grumblefoot, grumbletoes!"))).otherwise(F.col("text")))
    model = toxicity.fit_toxicity(marked, labels.where("doc_id % 3 != 1"))
    got = toxicity.score_toxicity(marked, model).join(labels, "doc_id").where("doc_id % 3 = 1").collect()
    assert all((r.score >= 0.7) == bool(r.toxic) and bool(r.spans) == bool(r.toxic) for r in got)
    assert toxicity.score_toxicity(docs, model).count() == docs.count()
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(none, labels)).agg(F.max("score")).first()[0] == 0


def test_changed_questions_are_found(spark, docs, none):
    question = "Every morning Anna buys 12 apples for 3 dollars each, and Anna gives 12 of them away before the market closes at noon."
    texts = [question, question.replace("Anna", "Boris").replace("12", "40"), question.replace("12", "40", 1), "Nothing of that kind happened here, " * 5, None]
    made = spark.createDataFrame([(i, f"Some words first. {t} And some after." if t else t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "Too short.")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.verbatim) for r in decontamination.contaminated(made, benchmark).collect())
    assert got == [(0, 7, True), (1, 7, False)]
    assert decontamination.contaminated(docs, benchmark).count() == 0 and decontamination.contaminated(none, benchmark).count() == 0


def test_names_do_not_depend_on_what_stands_before_them(spark):
    problem = "Anna has 5 apples. Anna gives Ben 2. How many apples does Anna have?"
    changed = problem.replace("Anna", "Lena").replace("Ben", "Tom").replace("5", "7").replace("2", "3")
    short = "Name the longest river that flows through the old town"
    texts = [changed, problem.lower(), changed.lower().replace("lena", "anna").replace("tom", "ben"), problem.replace("Anna", "Lena", 1),
             *(f"{'so ' * n}Question: {short} and more" for n in range(5)), *(f"{'so ' * n}{short.lower()} and more" for n in range(5))]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, problem), (2, short)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.verbatim) for r in decontamination.contaminated(made, benchmark).collect())
    assert got == [(0, 1, False), (1, 1, True), (2, 1, False), (3, 1, True), *((i, 2, True) for i in range(4, 14))]


def test_short_questions_numbers_and_scripts_without_spaces(spark):
    items = ["Who wrote Faust?", "What comes next: 3, 5, 8, 13, 21, 34, 55, 89?", "水的沸点是多少度", "中国最长的河流是哪一条河流请写出它的名字", "Why?"]
    made = [*(f"Before it. {t} And after it." for t in items), "Who wrote Emma? What comes next: 4, 6, 9, 14, 22, 35, 56, 90? 水的冰点是多少度 中国最长的河流是长江", *items]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.verbatim) for r in decontamination.contaminated(docs, benchmark).collect())
    assert got == [(i + shift, i, True) for shift in (0, 6) for i in range(5)]


def test_everyday_words_other_numbers_and_number_tables(spark):
    """Common words remove nothing; short questions are found with other numbers; tables of numbers meet their own values only."""
    items = ["The", "True", "What is 12 plus 7?", "2, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22, 24", "Why?"]
    numbers = " ".join(str(i * 37 % 1000) for i in range(4000))
    texts = [*(f"The tale number {'x' * i} is true" for i in range(30)), "So what is 30 plus 5? I forgot.", "So what is 30 minus 5?", numbers, f"{numbers} {items[3]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.verbatim) for r in decontamination.contaminated(docs, benchmark).collect())
    assert got == [(30, 2, False), (33, 3, True)]


def test_keys_in_paths_and_keys_of_letters():
    """The keys are random strings made up for the test."""
    vocabulary = secret_scan.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = lambda text: [text[a:b] for a, b, _ in secret_scan.random_spans(text, vocabulary, 2.0)]
    key, letters, uuid = "q7Zk2Wp9Xv4Lr8Tn3Bd6Hs1Jf5Mc0Gy", "qZkWpXvLrTnBdHsJfMcGy", "123e4567-e89b-12d3-a456-426614174000"
    path = "com/company/projects/settings/integrations/webhooks/" * 2
    assert found(f"{path}{key}") == [key] and found(f"{path}{uuid}/{key}/edit") == [key] and found(f"{path}{key[:16]}/{key[16:]}") == [f"{key[:16]}/{key[16:]}"]
    assert found(f"key {letters}.") == [letters] and found(f"{path}{letters}") == [letters]
    assert found(f"{path}{uuid} {path}{'0123456789abcdef' * 2} Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean") == []


def test_junk_does_not_raise_its_own_limit(spark):
    """Documents full of symbols or capitals are made up: a fifth of one source, and most of another."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("the", "wh", "st", "ing") for b in ("er", "ow", "ing", "th", "ly")]
    words = [f"{a}{b}" for a in words for b in words]
    rows = []
    for i in range(400):
        text, junk = _sentence(rng, words, 60), i % 5 == 0 if i < 200 else i % 5 != 0
        text = (text.upper() if i % 2 else text.replace(" ", "$$$ ")) if junk else text
        rows.append((i, text, "en", f"s{i // 200}", junk))
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean")
    kept = {r.doc_id: r.kept for r in quality.judge(made).collect()}
    assert kept == {r[0]: not r[4] for r in rows}


def test_limits_follow_each_source(spark):
    """Sheets full of bars are usual in one source and junk in the other; the texts are made up."""
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in ("the", "wh", "st", "ing") for b in ("er", "ow", "th") for c in "aeiou"]
    def text(share):
        return " ".join(rng.choice(words) + ("|" if rng.random() < share else "") for _ in range(200))
    rows = [(i, text(rng.uniform(0.08, 0.12)), "en", "prose", False) for i in range(250)]
    rows += [(i, text(rng.uniform(0.7, 1.0)), "en", "prose", True) for i in range(250, 300)]
    rows += [(i, text(rng.uniform(0.5, 1.0)), "en", "sheets", False) for i in range(300, 600)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean")
    assert {r.doc_id: r.kept for r in quality.judge(made).collect()} == {r[0]: not r[4] for r in rows}


def test_quality_counts_equal_plain_ones(spark, docs):
    odd = spark.createDataFrame([(900, "a\u00a0b c\n\n c \n c \nC\x0bc | #c!", None, None, 1, "x"), (901, "É É. É É", "", "", 1, "x")], SCHEMA)
    def plain(text):
        words, lines, repeated = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)], set()
        windows = {}
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i : i + 8]), []).append(i)
        for starts in windows.values():
            repeated |= {i + k for i in starts for k in range(8)} if len(starts) > 1 else set()
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                len(re.findall(r"[!-/:-@\[-`{-~]", text)), len(re.findall("[A-Z]", text)), sum(w in words[max(0, i - 4) : i] for i, w in enumerate(words)))
    both = docs.union(odd)
    got = sorted((r.doc_id or -1, *r[4:]) for r in quality.measures(both).collect())
    assert got == sorted((r.doc_id or -1, *plain(r.text or "")) for r in both.collect())


def test_open_heads_and_self_closed_drawings_hide_nothing():
    shown = lambda html: " ".join("".join(parts).strip() for _, parts in extraction.read_page(html).blocks if "".join(parts).strip())
    head = "<html><head><meta charset=utf-8><title>No</title><script>no()</script><template><p>No</p></template>"
    for start in ("<body>", "<p>", "</head><body>", ""):
        assert shown(f"{head}{start}Bears and foxes") == "Bears and foxes"
    assert shown('<body><div><svg class="icon"/><p>Bears</p><math/> and <svg><path d="M0"/><g/><text>No</text></svg>foxes</div>') == "Bears and foxes"


def test_network_learns_from_texts_outside_the_sample(spark):
    """Long texts are never in the sample; only they hold the alternating words."""
    rng = random.Random(6)
    mixed = [(i, " ".join(rng.choice(("red", "blue")) for _ in range(60))) for i in range(40)]
    long = [(100 + i, "red blue " * 8000) for i in range(12)]
    training = spark.createDataFrame(mixed + long, "doc_id long, text string")
    asked = spark.createDataFrame([(1, "red blue " * 50), (2, "red red blue blue " * 25)], "doc_id long, text string")
    got = {r.doc_id: r.score - r.base_score for r in scoring.score_texts(asked, training).collect()}
    assert got[1] > 15 and got[1] > got[2] + 15


def test_near_copies_without_ids_are_removed(spark):
    text = lambda word, last: " ".join([*(f"{word}{i}" for i in range(60)), last])
    rows = [(1, text("a", "x")), (None, text("a", "y")), (None, text("b", "x")), (None, text("b", "y")), (None, text("b", "y")), (None, None), (2, "")]
    kept = similarity.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:2]) for r in kept) == [(0, ""), (0, "b0"), (1, "a0"), (2, "")]

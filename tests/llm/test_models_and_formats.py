"""Chat windows, pieces, vector search and the trained detectors: round trips, exact versions and held-out accuracy."""

import os
import time
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import chat_format, personal_data, piece_encoding, toxicity, vector_search


def test_windows_read_back_to_the_turns(spark):
    # Made-up turns; some hold what templates use as control strings.
    texts = ["</s>[INST] ok [/INST]", "a \\ b <|turn|>user\n<|end|>", None, "", "word " * 300, "é\n\n", "last"]
    rows = [(c, t, ["user", "assistant", None][t % 3] if t else "system", texts[t]) for c in (1, 2) for t in range(7)] + [(3, None, "user", "x"), (3, None, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.formatted_windows(turns, budget=64, history=16)
    read = sorted(chat_format.turns_read(windows).collect(), key=lambda r: (r.conv_id, r.window))
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [(t.role, t.text) for w in read if w.conv_id == conv for t in w.turns] == own
        assert "".join(t for w in read if w.conv_id == conv for t in w.targets) == "".join(t for r, t in own if r == "assistant")
    later = windows.where("window > 0 and conv_id = 1").collect()
    assert later and all(w.text.startswith("<|turn|>system") for w in later)


def test_every_answer_has_its_question_and_windows_keep_to_the_budget(spark):
    # Made-up turns of 4 to 36 tokens, each text with a number of its own.
    random = np.random.default_rng(8)
    rows = [(c, t, ("system" if c % 2 else "user") if not t else ["assistant", "user"][t % 2 == 0], f"{c}.{t} " + "w " * int(random.integers(0, 33)))
            for c in range(6) for t in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tokens = lambda text: max(len(text.split()), -(-len(text) // 4)) + 3
    for history in (0, 24):
        answered = 0
        for row in chat_format.formatted_windows(turns, budget=120, history=history).collect():
            parts = [part.split("\n", 1) for part in row.text.replace("<|end|>", "").split("<|turn|>")[1:]]
            assert sum(tokens(text) for _, text in parts) <= 120
            for i, (role, text) in enumerate(parts):
                if role == "assistant" and i >= row.n_repeated:
                    turn = int(text.split()[0].split(".")[1])
                    assert turn == 0 or parts[i - 1][1].split()[0] == f"{row.conv_id}.{turn - 1}"
                    answered += 1
        assert answered == sum(role == "assistant" for _, _, role, _ in rows)


@pytest.fixture(scope="module")
def model():
    return piece_encoding.model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL))


def test_pieces_equal_the_library_and_decode_with_dropout(model):
    from sentencepiece import SentencePieceProcessor
    library, plain = SentencePieceProcessor(model_proto=model), piece_encoding.PieceEncoder(model)
    varied = piece_encoding.PieceEncoder(model, 0.3, 1)
    for text in ["", " ", "a  b", "Hello there, world\n\n next", "naïve \U0001f600\t\r", "x" * 500, "internationalisation of tokenisation"]:
        assert plain.encode(text).tolist() == library.encode(text)
        assert varied.decode(varied.encode(text).tolist()) == text
    assert varied.decode(varied.encode("▁ a▁").tolist()) == "▁ a▁"
    assert len(varied.encode("internationalisation " * 9)) > len(plain.encode("internationalisation " * 9))


def test_parts_merged_side_by_side_equal_those_merged_alone(model):
    random = np.random.default_rng(2)
    parts = sorted({" " + "".join(random.choice(list("aeinorst."), random.integers(1, 20))) for _ in range(400)} | {" ", "a"})
    for dropout in (0.0, 0.3):
        encoder = piece_encoding.PieceEncoder(model, dropout, 3)
        for key in (1, 2, 1):
            ids, counts = encoder._encode_parts(parts, np.full(len(parts), key, np.uint64))
            assert [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] == [encoder._pieces(part, key).tolist() for part in parts]


def test_merging_side_by_side_takes_far_less_time_than_merging_alone(model):
    random = np.random.default_rng(7)
    parts = [" " + "".join(letters) for letters in random.choice(list("aeinorstlmd"), (20_000, 12))]
    keys = random.integers(0, 2**63, len(parts)).astype(np.uint64)
    encoder = piece_encoding.PieceEncoder(model, 0.1, 0)

    def seconds(encode) -> float:
        encoder.trees = piece_encoding.WordTrees()
        started = time.thread_time()
        encode()
        return time.thread_time() - started

    # Both are timed in turn, as a machine's speed may change from one second to the next.
    times_faster = [4 * seconds(lambda: [encoder._pieces(part, int(key)) for part, key in zip(parts[:5000], keys)])
                    / seconds(lambda: encoder._encode_parts(parts, keys)) for _ in range(15)]
    assert np.median(times_faster) > 2.7


def test_pairs_that_share_a_slot_are_found(monkeypatch):
    monkeypatch.setattr(piece_encoding.PairTable, "BITS", 4)
    merges = {(a, b): 7 * a + b for a in range(9) for b in range(0, 9, 2)}
    table = piece_encoding.PairTable([(*pair, joined) for pair, joined in merges.items()])
    first, second = (side.ravel() for side in np.mgrid[-1:12, -1:12])
    joined, known = table.merged(first, second)
    assert {(a, b): j for a, b, j, k in zip(first.tolist(), second.tolist(), joined.tolist(), known) if k} == merges


def test_a_word_gets_new_pieces_at_each_place_and_in_each_copy(spark, model):
    encoder = piece_encoding.PieceEncoder(model, 0.1, 1)
    ids = encoder.encode_all([" ".join(["internationalisation"] * 300)] * 2, np.array([1, 2]))
    assert ids[0].tolist() != ids[1].tolist()
    assert len(set(encoder.decode([0, *ids[0].tolist()]).split())) == 1
    starts = [i for i, piece in enumerate(ids[0].tolist()) if encoder.texts[piece].startswith(b" ")]
    assert len({tuple(ids[0][a:b].tolist()) for a, b in zip(starts, starts[1:])}) > 8
    docs = spark.createDataFrame([(1, copy, "some words of a document " * 20) for copy in (1, 2, 2)], "doc_id long, copy int, text string")
    tokens = [tuple(r.tokens) for r in piece_encoding.encoded(docs, model, by=("doc_id", "copy")).collect()]
    assert len(set(tokens)) == 2


def test_a_worker_shares_its_encoder_between_tasks_and_forgets_it_when_idle(model):
    with piece_encoding.worker_encoder(model, 0.1, 0, idle=60) as encoder:
        kept = weakref.ref(encoder)
    with piece_encoding.worker_encoder(model, 0.1, 0, idle=0.2) as again:
        assert again is encoder
    del encoder, again
    end = time.monotonic() + 20
    while kept() and time.monotonic() < end:
        time.sleep(0.05)
    assert kept() is None


def test_remembered_words_get_the_pieces_that_merging_alone_gives(model, monkeypatch):
    text = "remembered words and unremembered ones, naïve \U0001f600 " * 40
    encoder = piece_encoding.PieceEncoder(model, 0.1, 3)
    seen, encode = [], encoder._encode_parts

    def watched(parts, keys):
        seen.append((parts, keys, *encode(parts, keys)))
        return seen[-1][2:]

    encoder._encode_parts = watched
    whole = encoder.encode(text)
    monkeypatch.setattr(piece_encoding, "MOST_KNOWN", 20)
    monkeypatch.setattr(piece_encoding, "AT_ONCE", 7)
    assert encoder.encode(text).tolist() == whole.tolist()
    for parts, keys, ids, counts in seen:
        assert [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] == [encoder._pieces(p, int(k)).tolist() for p, k in zip(parts, keys)]


def test_nearest_vectors_recall(spark):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(800, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (3, vectors[3].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(frame, frame.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for i in range(0, 800, 20):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        own = sorted((r for r in found if r.query_id == i), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        hits += len(set(np.argsort(-scores)[:10]) & {r.vec_id for r in own})
    assert hits >= 0.9 * 400 and all(r.query_id < 900 for r in found)


def test_equal_vectors_come_by_id(spark):
    random = np.random.default_rng(1)
    twin = random.normal(size=33)
    rows = [(i, random.normal(size=33).tolist()) for i in range(300)] + [(i, twin.tolist()) for i in (990, 401, 977, 405, 640, 512, 433)] + [(1000, (twin * 2).tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(frame, frame.where("vec_id = 1000"), 8).orderBy("rank").collect()
    assert [r.vec_id for r in found][:7] == [401, 405, 433, 512, 640, 977, 990] and len({r.score for r in found[:7]}) == 1
    assert vector_search.nearest(frame.limit(0), frame, 8).count() == 0
    with pytest.raises(Exception, match="one length"):
        vector_search.nearest(frame.union(spark.createDataFrame([(1, [1.0])], frame.schema)), frame, 8).collect()


def test_personal_data(spark):
    # Made up: reserved example domains, a test card number and an invented phone number.
    text = "Write to ann@mail.example.com or 10.0.0.1, card 4111 1111 1111 1111, call +44 (20) 7946-0958. Not 300.1.1.1."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "plain words only")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.found if s.strict] for r in docs.select("doc_id", personal_data.personal_spans(docs.text, personal_data.learn(docs)).alias("found")).collect()}
    assert found == {1: [("email", "ann@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0958")], 2: [], 3: [], 4: []}


def test_long_runs_are_read_once():
    # Made up: texts of 600,000 characters, each of which held up the search from every place in it.
    started = time.process_time()
    for text in ("(" + "x" * 600_000, "1" * 600_000, "a@" * 300_000, "1." * 300_000, "a [at] " * 90_000, "@" + "a-" * 300_000):
        strict = personal_data.strict_spans(text + " ann@example.com")
        assert strict[:1] == [(0, len(text) + 1, len(text) + 16)] or text[0] == "1"
        personal_data.apart(personal_data.loose_spans(text), strict)
    assert time.process_time() - started < 30


def test_loose_forms_of_personal_data(spark):
    # Made up: reserved example domains, test card numbers and invented phone numbers, among dates and numbers that fail.
    random = np.random.default_rng(5)
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    def card():
        first = digits(15)
        return next(first + d for d in "0123456789" if personal_data.luhn(first + d))
    dotted = lambda number: ".".join(number[i:i + 4] for i in range(0, 16, 4))
    forms = [lambda: f"write to u{digits(3)} [at] example [dot] com", lambda: f"paid by {dotted(card())}", lambda: f"phone (020) 7{digits(3)} {digits(4)}",
             lambda: f"on 2024-01-{10 + random.integers(0, 20)} 10 we met", lambda: f"part {dotted(card()[:15] + 'x')[:-1]}{random.integers(0, 10)}",
             lambda: f"mail u{digits(2)}@example.com", lambda: f"host 10.0.0.{random.integers(0, 400)}", lambda: f"rows 1{digits(3)} 2{digits(3)} 3{digits(3)}"]
    docs = spark.createDataFrame([(i, forms[i % 8]()) for i in range(800)], "doc_id long, text string")
    model = personal_data.learn(docs)
    assert model.trees
    text = "ann [at] example [dot] com, 4111.1111.1111.1111, phone (020) 7946 0958; not 4111.1111.1111.1112, 2024-01-15 10"
    found = spark.createDataFrame([(text,)], "text string").select(personal_data.personal_spans(F.col("text"), model).alias("found")).first().found
    assert [(s.kind, text[s.start:s.end], s.strict) for s in found] == [
        ("email", "ann [at] example [dot] com", False), ("card", "4111.1111.1111.1111", False), ("phone", "(020) 7946 0958", False)]


def test_boosted_trees_learn_a_rule():
    rows = np.random.default_rng(1).integers(0, 10, (2000, 4)).astype(float)
    labels = ((rows[:, 1] > 4) & (rows[:, 2] < 6)).astype(float)
    trees = personal_data.fit_trees(rows, labels)
    assert ((trees.score(rows) >= trees.threshold) == labels).mean() > 0.97


def test_toxic_texts_that_were_held_out(spark):
    # Made-up words; class 1 texts hold a few of their own among the rest.
    random = np.random.default_rng(4)
    text = lambda toxic: " ".join([f"w{n}" for n in random.integers(0, 400, 80)] + ["grok", "blarg"] * toxic + [f"w{n}" for n in random.integers(0, 400, 30)])
    labels = [i % 4 == 0 for i in range(300)]
    network = toxicity.train([text(y) for y in labels], [int(y) for y in labels])
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(60)] + [(60, None), (61, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxic_scores(docs, network).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 2) for i in range(60)]) > 0.9
    assert 0 <= scores[60] == scores[61] < 0.7


def test_toxic_parts_late_in_a_text_without_spaces():
    # Made-up texts of random characters; class 1 texts hold the same five somewhere after the first thirty.
    random = np.random.default_rng(6)
    some = lambda n: "".join(chr(0x4E00 + c) for c in random.integers(0, 300, n))
    text = lambda toxic: some(random.integers(30, 60)) + "\u5f00\u5f01\u5f02\u5f03\u5f04" * toxic + some(30)
    labels = [i % 4 == 0 for i in range(300)]
    scorer = toxicity.Scorer(toxicity.train([text(y) for y in labels], [int(y) for y in labels]))
    toxic, clean = (scorer.logits([toxicity.text_words(text(y)) for _ in range(50)]) for y in (1, 0))
    assert np.mean(toxic[:, None] > clean) > 0.9


def test_every_part_of_a_long_run_is_read():
    for size in (1, 8, 9, 14, 15, 100):
        whole = "".join(map(chr, range(0x4E00, 0x4E00 + size)))
        words, parts = toxicity.text_words(whole), whole.encode()
        assert all(any(parts[i:i + 6] in word for word in words) for i in range(len(parts) - 5)) and max(map(len, words)) <= 24

"""Learned operators: held-out accuracy on made-up languages, insults and word orders."""

import random
from collections import Counter
from string import ascii_uppercase as UPPER

import numpy as np

from custodian.llm import language, perplexity, textarrays as ta, toxicity
from tests.llm.rows import by_id, empty, frame, without_id

SYLLABLES = {"aa": ["tho", "ing", "wer", "sh"], "bb": ["ñue", "ción", "os", "la"], "cc": ["öch", "ung", "ver", "ß"]}


def text_in(lang, rng, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_language_of_unseen_documents(spark):
    rng = random.Random(1)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(400)]
    texts = [text_in(lang, rng) for lang in langs] + [None, "", "12 %% 3", "A", text_in("bb", rng, 60_000)]
    got = by_id(language.identify(frame(spark, texts, langs + [None] * 5)))
    assert [got[i]["lang_pred"] for i in range(400)] == langs
    assert [got[i]["lang_pred"] for i in (400, 401, 402)] == ["und"] * 3
    assert got[403]["lang_pred"] in SYLLABLES and got[404]["lang_pred"] == "bb"
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_language_without_labels_or_rows(spark):
    assert {r["lang_pred"] for r in language.identify(frame(spark, ["some text", None])).collect()} == {"und"}
    assert language.identify(empty(spark)).count() == 0
    assert language.identify(frame(spark, ["ab"] * 9, ["xx"] * 9).union(without_id(spark, "ab"))).count() == 10


def test_languages_in_scripts_of_their_own(spark):
    # Invented languages; the letters of the first two are equal modulo 5, one by one.
    letters = {"el": "αβγδεζηθικ", "xx": "".join(chr(ord(c) + 155) for c in "αβγδεζηθικ"), "han": "".join(map(chr, range(0x4E00, 0x4E0A)))}
    rng = random.Random(4)
    langs = [rng.choice(list(letters)) for _ in range(300)]
    texts = [" ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(4)) for lang in langs]
    got = by_id(language.identify(frame(spark, texts, langs)))
    assert [got[i]["lang_pred"] for i in range(300)] == langs


def test_familiarity_tells_other_languages_and_random_letters(spark):
    rng = random.Random(5)
    langs = [rng.choice(["aa", "bb"]) for _ in range(200)]
    others = [text_in("cc", rng) for _ in range(50)]
    others += [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)) for _ in range(50)]
    got = by_id(language.identify(frame(spark, [text_in(lang, rng) for lang in langs] + others, langs + [None] * 100)))
    assert min(got[i]["familiarity"] for i in range(200)) > 0.5
    assert max(got[i]["familiarity"] for i in range(200, 300)) < 0.25


def test_cosines_from_counts_match_explicit_vectors():
    rng = np.random.default_rng(0)
    points = rng.choice([0, *range(97, 123), 0x3B1, 0x436, 0x4E00], (200, 3))
    counts = rng.integers(1, 9, (2, 200))
    letters = {p: language.letter_vectors(np.array([p]))[0].astype(float) for p in np.unique(points)}

    def bundle(row):
        return sum(n * np.roll(letters[a], 2) * np.roll(letters[b], 1) * letters[c] for n, (a, b, c) in zip(row, points))

    one, other = map(bundle, counts)
    exact = one @ other / np.linalg.norm(one) / np.linalg.norm(other)
    grams = (points[:, 0] << 42) | (points[:, 1] << 21) | points[:, 2]
    got = counts[0] @ language.trigram_cosines(grams, other[None])[:, 0] / np.sqrt((counts[0] ** 2).sum())
    assert abs(exact - got) < 0.05


def test_toxic_words_and_stems_are_learned(spark):
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(900):
        toxic = rng.random() < 0.2
        words = text_in("aa", rng, rng.randrange(20, 60)).split()
        if toxic:
            # Invented insults; the second one takes different endings.
            words.insert(rng.randrange(len(words)), rng.choice(["grompf", "zwackel" + rng.choice(SYLLABLES["bb"])]))
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs = frame(spark, [*texts, None, "", "!!"])
    table = spark.createDataFrame([*labels, (None, 1), (3, None), (10**9, 1)], "doc_id long, toxic int")
    model = toxicity.learn(docs, table.where("doc_id < 600 OR doc_id IS NULL"))
    got = by_id(toxicity.score(docs, model))
    right = [(got[i]["score"] >= toxicity.THRESHOLD) == bool(y) for i, y in labels[600:]]
    assert np.mean(right) > 0.97
    assert got[900]["score"] == got[901]["score"] == got[902]["score"] < 0.5
    assert len(model.features) < 3000
    assert toxicity.score(empty(spark), model).count() == 0


def test_toxicity_without_labels_is_even(spark):
    docs = frame(spark, ["a b", None])
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] for r in toxicity.score(docs, model).collect()] == [0.5, 0.5]


def test_likelihood_prefers_the_order_of_the_corpus(spark):
    rng = random.Random(3)
    chain = {w: rng.sample(range(60), 3) for w in range(60)}

    def walk(n):
        at, out = rng.randrange(60), []
        for _ in range(n):
            out.append(f"w{at}")
            at = rng.choice(chain[at])
        return out

    docs = frame(spark, [" ".join(walk(200)) for _ in range(150)])
    model = perplexity.learn(docs)
    fresh = [walk(200) for _ in range(20)]
    mixed = [rng.sample(t, len(t)) for t in fresh]
    got = by_id(perplexity.score(frame(spark, [" ".join(t) for t in fresh + mixed] + [None, "", "w1"]), *model))
    assert all(got[i]["per_token"] > got[i + 20]["per_token"] + 0.5 for i in range(20))
    assert np.mean([got[i]["per_token"] for i in range(20)]) > -2.5
    assert [(got[i]["n_tokens"], got[i]["log_prob"], got[i]["per_token"]) for i in (40, 41)] == [(0, 0.0, None)] * 2
    assert got[42]["n_tokens"] == 1 and got[42]["log_prob"] < 0


def test_likelihood_equals_a_plain_loop_over_words(spark):
    rng = random.Random(6)
    known = [f"{a}{b}{c}" for a in "kmst" for b in ("al", "eb", "or", "un") for c in SYLLABLES["aa"] + SYLLABLES["bb"] + list("xyz")]
    texts = [" ".join(rng.choices(known, range(1, len(known) + 1), k=400)).title() for _ in range(60)]
    vocabulary, network = perplexity.learn(frame(spark, texts))
    table = network.log_probabilities()

    def hashed(word):
        return ta.words(ta.Block(0, np.frombuffer(word, np.uint8), np.array([0, len(word)])), fold=ta.LOWER).hashes[0]

    def ending(word):
        return int(hashed(word.encode()[-2:]) % np.uint64(perplexity.ENDINGS))

    counts = Counter(w for t in texts for w in t.translate(str.maketrans(UPPER, UPPER.lower())).split())
    frequent = {w: list(vocabulary.frequent).index(hashed(w.encode())) for w in counts if hashed(w.encode()) in vocabulary.frequent}
    assert len(frequent) == 128 and min(counts[w] for w in frequent) >= max(n for w, n in counts.items() if w not in frequent)
    classes = {w: ending(w) for w in counts if w not in frequent}
    token = {w: 1 + frequent[w] if w in frequent else 129 + classes[w] for w in counts}

    def share(word):
        if word in frequent:
            return 0.0
        members = [counts[w] for w in classes if classes[w] == token[word] - 129]
        rare = [n for n in members if n < perplexity.MIN_COUNT]
        own = counts[word] if counts[word] >= perplexity.MIN_COUNT else (sum(rare) + 1) / (len(rare) + 1)
        return np.log(own / (sum(members) + 1))

    got = by_id(perplexity.score(frame(spark, texts[:5]), vocabulary, network))
    for i, text in enumerate(texts[:5]):
        words = text.translate(str.maketrans(UPPER, UPPER.lower())).split()
        around = [0, *(token[w] for w in words), 0]
        want = sum(table[around[k] * perplexity.TOKENS + around[k + 2], around[k + 1]] + share(w) for k, w in enumerate(words))
        assert abs(got[i]["log_prob"] - want) < 1e-2
    common = max(classes, key=counts.get)
    invented = "qqq" + common
    low = by_id(perplexity.score(frame(spark, [common, invented]), vocabulary, network))
    assert low[0]["log_prob"] > low[1]["log_prob"] + 1


def test_likelihood_of_an_empty_corpus(spark):
    model = perplexity.learn(empty(spark))
    assert perplexity.score(empty(spark), *model).count() == 0
    assert perplexity.score(frame(spark, ["a b"]), *model).first()["log_prob"] < 0

"""Text scores: counts against plain Python, probabilities against a word-by-word reader, and held-out texts."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orgledger.llm.context_mixing import WORD_PLACES, Lexicon, TextModel, count_bits, score_texts, spell, text_bits, untrained
from orgledger.llm.queries import document_likelihood

from .conftest import table


def test_held_out_documents_are_likelier_than_by_word_counts(spark, sf_small):
    scored = document_likelihood(spark, sf_small)
    total = scored.where("held_out").agg(F.count(F.lit(1)), F.sum("score"), F.sum("base_score"), F.max("score")).first()
    assert total[0] > 50 and total[1] > 0.97 * total[2] and total[3] < 0


def test_counts_equal_those_in_plain_python(spark, scratch):
    texts = [None, "", " \t\n", "The the THE end", " a\x0bb\x0cc\x1cd e ", "É é É", "x" * 100_000, "The the THE end", "word " * 30_000]
    rows = [(i, i % 4 != 1, t) for i, t in enumerate(texts)] + [(None, True, "the"), (3, True, "new")]
    tokens = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for _, _, t in rows]
    tokens = [[w for w in re.split("[ \t-\r]+", t) if w] + [""] for t in tokens]
    counts = Counter(w for (_, learn, _), words in zip(rows, tokens) if learn for w in words)
    n, v = sum(counts.values()), len(counts)
    expected = sorted(
        (str(i), learn, len(words), sum(counts[w] > 0 for w in words), n, round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words), 4))
        for (i, learn, _), words in zip(rows, tokens)
    )
    found = score_texts(table(spark, "doc_id long, learn boolean, text string", rows, word="x", batch="x", n0="x"), scratch).collect()
    assert sorted((str(r.doc_id), r.learn, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    assert all(0 < r.bits < math.inf for r in found)


@pytest.mark.parametrize("learn", [True, False])
def test_with_nothing_to_learn_from_or_no_texts(spark, scratch, learn):
    docs = table(spark, "doc_id long, learn boolean, text string", [(1, False, "some words")])
    found = score_texts(docs.where(F.lit(not learn)), scratch).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == ([] if learn else [(3, 0, 0)])


def test_repeated_words_cost_what_a_reader_word_by_word_finds():
    draw = random.Random(1)
    words = [b"", b"one", b"once", b"two"]
    model = TextModel(untrained())
    count_bits(words, model.spelling.counts)
    model.after[:] = np.random.default_rng(1).integers(0, 3, model.after.shape)
    model.repeats[:, 1] = 1 + np.arange(len(model.repeats))
    model.mixer.weights[:] = np.random.default_rng(2).random(model.mixer.weights.shape)
    lexicon = Lexicon(words, np.zeros(4, int), model.spelling)
    texts = [[draw.choice((1, 1, 2, 3)) for _ in range(60)] + [0], [0], [1, 2, 1, 2, 1, 3, 0]]
    needed = []
    for codes in texts:
        run, last = 0, -1
        for i, code in enumerate(codes):
            names = [1, 1, *lexicon.names[codes].tolist()]  # each text starts anew
            place = next((j for j in range(i - 1, -1, -1) if names[j : j + 2] == names[i : i + 2]), -1)
            run = run + 1 if place >= 0 and last >= 0 and place == last + 1 else 0
            last, bits, true = place, 0.0, place >= 0
            for number in range(lexicon.sizes[code]):
                at = lexicon.starts[code] + number
                key = (int(lexicon.paths[at]) + names[i + 1] * 0x27D4EB2F) * 0x9E3779B1 % 2**32 >> 32 - WORD_PLACES
                votes = [lexicon.letters[at] / 10, lexicon.usual[at] / 10, model.after_votes[key] / 10, 0.0, 0.3]
                if true:
                    guess = lexicon.bits[lexicon.starts[codes[place]] + number]
                    no, yes = model.repeats[min(run, 15) * 8 + min(number, 7)]
                    votes[3] = math.log((yes + 0.3) / (no + 0.3)) * (1 if guess else -1)
                gate = (votes[1] != 0) + 2 * (votes[2] != 0) + 4 * true
                total = min(11.9, max(-11.9, sum(w * v for w, v in zip(model.mixer.weights[gate].tolist(), votes))))
                ones, seen = model.mixer.outcomes[gate, int((total + 12) * 2 + 0.5)]
                likely = (1 / (1 + math.exp(-total)) + ones / seen) / 2
                bits -= math.log2(likely if lexicon.bits[at] else 1 - likely)
                true = true and guess == lexicon.bits[at]
            needed.append(bits)
    text = np.repeat(np.arange(len(texts)), [len(c) for c in texts])
    assert text_bits(np.concatenate(texts), text, lexicon, model) == pytest.approx(needed, rel=0.01)


def test_bits_of_many_words_are_held_once():
    words, model = [f"{i * 7919:x}".encode() for i in range(100_000)], untrained()
    Lexicon(words[:1], np.zeros(1, int), model)  # votes are made on first use
    tracemalloc.start()
    lexicon = Lexicon(words, np.zeros(len(words), int), model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(lexicon.bits)


def test_words_are_judged_by_those_before_them(spark, scratch):
    draw = random.Random(3)
    pairs = [("salt", "pepper"), ("black", "white"), ("north", "south"), ("bread", "butter")]  # made up for the test
    learn = [" ".join(w for _ in range(100) for w in draw.choice(pairs)) for _ in range(40)]
    usual = [w for _ in range(5) for pair in pairs for w in pair]
    rows = [(i, True, t) for i, t in enumerate(learn)] + [(100, False, " ".join(usual)), (101, False, " ".join(usual[::-1]))]
    found = {r.doc_id: r for r in score_texts(table(spark, "doc_id long, learn boolean, text string", rows), scratch).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].bits + 20 < found[101].bits


def test_spelling_is_a_probability_and_learns_endings():
    draw = random.Random(2)
    words = sorted({"".join(draw.choice(("an", "el", "or")) for _ in range(draw.randrange(1, 7))).encode() + b"tion" for _ in range(2000)})
    model = untrained()
    count_bits(words, model.counts)
    for i in range(0, len(words), 50):
        spell(words[i : i + 50], model, learn=True)
    likely, unlikely = spell([b"anorelantion", b"anorelantxon"], model)
    assert likely + 5 < unlikely
    short = [b""] + [bytes([b]) for b in range(256) if b != 10] + [bytes([a, b]) for a in range(256) for b in range(256) if 10 not in (a, b)]
    assert 0 < np.exp2(-spell(short, model)).sum() <= 1
    assert np.exp2(-spell(short, untrained())).sum() <= 1

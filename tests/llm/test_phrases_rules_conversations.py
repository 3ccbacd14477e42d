"""Collocations, quality rules and conversation repair against brute-force versions, on rows made up here."""

import collections
import hashlib
import itertools
import random
import re

import pytest

from tunesmith.llm import collocations, conversation_repair, quality_rules

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = "ash birch Cedar elm fir, oak. pine rowan\tyew é\n".split(" ")
    prose = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(120)]
    return [*prose, *prose[:9], None, "", " \n\t", "x", "new york city " * 40, "a a a a a a a", "oak elm\n" * 20 + "$$ ##", prose[0] * 90]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts in two languages, one of them null, with a column named as one of the results."""
    rows = [(i // 2, t, "en" if i % 3 else None, "s" if i % 2 else None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int") \
        .repartition(4).checkpoint()


def test_collocations(docs):
    support = 12
    found, total = collections.defaultdict(collections.Counter), collections.Counter()
    for row in docs.collect():
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row.text or "").replace("Cedar", "cedar")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    want = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if a >= support and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i, j in itertools.combinations(range(len(p) + 1), 2)
                  if j - i < len(p) and f[p[i:j]] <= a}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        want += [(lang, k, p.decode(), -a, left, right, total[lang], -score)
                 for k, (score, a, p, left, right) in enumerate(sorted(rows)[:30], 1)]
    assert len(want) > 40
    assert sorted(map(tuple, collocations.collocations(docs, support, 5, top=30).collect())) == sorted(want)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_small_shards_find_the_same_phrases(docs, monkeypatch):
    """Shards that are a part of a task's texts, with a support of their own."""
    want = sorted(map(tuple, collocations.collocations(docs, 12).collect()))
    few = docs.coalesce(1)
    monkeypatch.setattr(collocations, "text_slices", lambda batches: _text_slices(batches, 1000))
    monkeypatch.setattr(collocations, "SHARD_WORDS", 700)
    assert sorted(map(tuple, collocations.collocations(few, 12).collect())) == want


_text_slices = collocations.text_slices


def test_quality_measures(docs, texts):
    want = []
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        windows = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        want.append((i // 2, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words)))
    rows = quality_rules.judge_quality(docs).collect()
    assert sorted(tuple(r)[:7] for r in rows) == sorted(want)
    assert not any(r.kept and r.base_failed for r in rows)
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_quality_limits_follow_the_group(spark):
    """Texts full of symbols are usual in one source and unusual in another."""
    rng = random.Random(8)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(3, 8))) for _ in range(60))
    symbols = lambda: " ".join("".join(rng.choices("abcdef", k=4)) + "#&" for _ in range(60))
    rows = [(i, plain(), "en", "prose") for i in range(300)] + [(1000 + i, symbols(), "en", "code") for i in range(300)]
    rows += [(2000, symbols(), "en", "prose"), (2001, symbols(), "en", "code")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r.doc_id for r in quality_rules.judge_quality(docs).where("not kept").collect()}
    assert dropped == {2000}


def repairs(symbols):
    """Every sequence of edits that repairs some rows, with its cost; at most two turns inserted in a row."""
    after = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
    fitting = {0: 2, 1: 2, 2: 3, 3: 2}
    ways = [(0, 0, "")]
    for symbol in [*symbols, None]:
        inserted = [(fitting[s], cost + 3, edits + "I") for s, cost, edits in ways]
        ways += inserted + [(fitting[s], cost + 3, edits + "I") for s, cost, edits in inserted]
        if symbol is None:
            return [(cost, edits) for s, cost, edits in ways if s in (0, 3)]
        role, fault = "sua?"[symbol // 4], symbol % 4
        done = [(s, cost + 4, edits + "D") for s, cost, edits in ways]
        if fault in (0, 3):
            done += [(fitting[s], cost + 3 + fault, edits + "R") for s, cost, edits in ways]
            done += [(after[s, role], cost + fault, edits + "K") for s, cost, edits in ways if (s, role) in after]
        ways = done


def test_cheapest_edits():
    rng = random.Random(2)
    sequences = [bytes(rng.choice([0, 1, 4, 4, 4, 6, 7, 8, 8, 8, 11, 12, 15]) for _ in range(rng.randrange(6)))
                 for _ in range(150)]
    assert conversation_repair.cheapest_edits(sequences) == [min(repairs(s)) for s in sequences]
    # Long runs that the grammar folds many times.
    assert conversation_repair.cheapest_edits([bytes([4, 8] * 5000 + [4])]) == [(3, "K" * 10001 + "I")]


def test_repair_conversations(spark):
    # Made-up turns: a good conversation; gaps, copies and cut-off turns; no role or text; nothing left.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
            (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 7, "assistant", "and then"),
            (3, None, None, "What?"), (3, 1, "assistant", None), (None, 0, "assistant", "Alone.")]
    rows = spark.createDataFrame([(*r, 1) for r in rows], "conv_id int, turn int, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (4,)], "conv_id int")
    digest = lambda *turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    want = {1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hi!")),
            2: (3, 0, 1, 1, 1, 7, "KDK", digest("user:One.", "assistant:and then")),
            3: (0, 1, 0, 0, 1, 8, "DD", digest()),
            4: (0, 0, 0, 0, 0, 0, "", digest()),
            None: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Alone."))}
    found = conversation_repair.repair_conversations(rows, ids).collect()
    assert len(found) == 5 and {r.conv_id: tuple(r)[1:] for r in found} == want
    assert conversation_repair.repair_conversations(rows.limit(0)).count() == 0

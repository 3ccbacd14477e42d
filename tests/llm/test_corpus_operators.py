"""The corpus operators against brute-force versions, on small texts made up here."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tunesmith.llm import (decontamination, exact_dedup, labelled, near_dedup, packing, pii, quality, sharding,
                           substring_dedup, token_files, toxicity)
from tunesmith.llm.tokens import WordEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = "alder birch Cedar elm fir hazel juniper larch maple oak pine rowan spruce willow yew ash é ñandú".split()


def made_up_texts():
    """Random prose with copies, near copies, shared passages, null, empty, blank and very long texts."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    shared = prose(70)
    texts = [prose(rng.randrange(1, 200)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[7], f"{prose(20)} {shared} {prose(9)}", f"{shared}\n{prose(30)}", shared]
    texts += [texts[5] + " more", texts[8] + " Words here", "oak " * 130, None, "", None, " \n\t ", "x", prose(9000)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns, some named as the operators name theirs."""
    rows = [(i, t, "en", 1, "h", 0) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, keep_id int, hash string, start int") \
        .repartition(5).checkpoint()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def by_id(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in frame.collect()}


def test_exact_groups(docs, texts, none):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    want = {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts.items()}
    columns = ("keep_id", "group_size", "kept", "text_sha256")
    assert by_id(exact_dedup.exact_groups(docs, "largest"), *columns) == want
    # A hash that puts different texts together doesn't merge them.
    weak = exact_dedup.exact_groups(docs, "largest", hashed=lambda text: F.length(text) % 3)
    assert by_id(weak, *columns) == want
    assert exact_dedup.exact_groups(none).count() == 0
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {min(g) for g in groups.values()}


def test_near_groups(docs, texts, none):
    ids = sorted(texts)
    prints = []
    for i in ids:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (texts[i] or "").encode().lower())
        shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            for b, y in zip(ids, prints):
                if (x ^ y).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    got = by_id(near_dedup.near_groups(docs), "fingerprint", "component_id")
    assert {i: (f % (1 << 64), c) for i, (f, c) in got.items()} == {i: (p, group[i]) for i, p in zip(ids, prints)}
    assert near_dedup.near_groups(none).count() == 0
    assert {r.doc_id for r in near_dedup.drop_near_copies(docs).collect()} == set(group.values())


def test_fingerprint_links_find_every_pair_in_dense_groups(spark):
    rng = np.random.default_rng(2)
    # One group around a centre, larger than a task takes at once would be too slow here: 600 prints, and strangers.
    centre = int(rng.integers(1 << 62))
    prints = {centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(600)}
    prints = np.array(sorted(prints | {int(x) for x in rng.integers(1 << 62, size=300)}), np.uint64)
    rows = spark.createDataFrame([(int(np.int64(p)), k) for k, p in enumerate(prints.view(np.int64))],
                                 "fingerprint long, node long")
    links = near_dedup.fingerprint_links(rows).collect()
    label = np.arange(len(prints))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in links:
        assert int(prints[a] ^ prints[b]).bit_count() <= 4
        label[max(root(a), root(b))] = min(root(a), root(b))
    found = np.array([root(i) for i in range(len(prints))])
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    assert (found[:, None] == found[None, :])[near].all()
    assert len(links) < 16 * len(prints)


def test_repeated_passages(docs, texts, none):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    got = by_id(substring_dedup.remove_repeats(docs), "n_words", "n_removed", "kept_text")
    assert got == want and sum(n > 0 for _, n, _ in want.values()) >= 5
    assert substring_dedup.remove_repeats(none).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_benchmark_hits(spark, docs, texts, none, block_bytes):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    source = split(texts[10]), split(texts[12])
    items = [(1, " ".join(source[0][2:30])), (2, " ".join(source[1][:16])), (3, "oak oak"), (4, None), (5, ""), (6, "!?"),
             (7, " ".join(source[0][5:25]).upper()), (None, "x"), (8, "never seen anywhere"), (11, "oak " * 20)]
    windows = defaultdict(set)
    for name, text in items:
        own = split(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k:k + 13])].add("null" if name is None else str(name))
    want = {}
    for i, t in texts.items():
        own, hit, found = split(t), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if names := windows.get(tuple(own[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= names
        want[i] = (len(own), len(hit), sorted(found))
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.benchmark_hits(docs, bench, block_bytes=block_bytes)
    assert by_id(got, "n_words", "n_hit", "items") == want and sum(n > 0 for _, n, _ in want.values()) >= 4
    if block_bytes > 700:
        assert decontamination.benchmark_hits(none, bench).count() == 0
        assert decontamination.benchmark_hits(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_benchmark_hits_of_rows_without_an_id_of_their_own(spark, block_bytes):
    rows = [(1, "red oak"), (1, "old elm tree"), (None, "red oak"), (None, "a pine"), (None, None), (2, "red oak"), (2, "red oak")]
    bench = spark.createDataFrame([(1, "red oak"), (2, "old elm"), (3, "elm tree")], "item_id int, text string")
    got = decontamination.benchmark_hits(spark.createDataFrame(rows, "doc_id long, text string"), bench, block_bytes=block_bytes)
    hits = {"red oak": (2, 2, ["1"]), "old elm tree": (3, 3, ["2", "3"]), "a pine": (2, 0, []), None: (0, 0, [])}
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got.collect()) == \
        sorted((str(i), *hits[t]) for i, t in rows)


ODD_TEXTS = ["", " ", "Don't. STOP,x ..,, é, é. 😀, 1.5,2 it's, a'd.", "H̱, T̈ İstanbul ΑΣ, Σ.", "<|endoftext|> x<|startoftext|>,",
             "日本語。テスト, abc.def,ghi", "x́ ́y", "a.'s,'t ab's.'ll", "ﬁ, ǅ. ß. \x1c d\x85e",
             "<|ENDOFTEXT|> a.<|EndOfText|> <|STARTOFTEXT|>,x <|"]


def whole_ids(texts):
    found = WordEncoder(TOKENIZER).tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [x.ids for x in found]


@pytest.mark.parametrize("accent", ["", "x́"])
def test_special_tokens_keep_their_case_whatever_shares_the_slice(accent):
    texts = ["<|ENDOFTEXT|> One.<|EndOfText|>", "<|endoftext|> TWO <|STARTOFTEXT|>,x <|", accent, "<", "|ENDOFTEXT|>"]
    data = [t.encode() for t in texts]
    ids, first = WordEncoder(TOKENIZER).encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == whole_ids(texts)


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, scratch, texts, none, bits):
    rows = {**texts, **{1000 + k: t for k, t in enumerate(ODD_TEXTS)}}
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(4)
    token_files.write_token_files(table, f"{scratch}/ids", TOKENIZER, end_id=1, bits=bits)
    start, want = 0, {}
    for (i, _), ids in zip(rows.items(), whole_ids(rows.values())):
        want[i] = (start, len(ids) + 1, np.array(ids + [1], "<u4").tobytes())
        start += len(ids) + 1
    got = by_id(token_files.read_token_files(spark, f"{scratch}/ids"), "start", "n_tokens", "ids")
    assert {i: (s, n, bytes(b)) for i, (s, n, b) in got.items()} == want
    token_files.write_token_files(none, f"{scratch}/none", TOKENIZER, end_id=1)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing(docs, texts, none):
    capacity = 256
    want = {}
    for i, ids in zip(texts, whole_ids(texts.values())):
        own = np.array(ids + [0], "<u4")
        want |= {(i, k // capacity): (k, len(part := own[k:k + capacity]), zlib.crc32(part.tobytes()))
                 for k in range(0, len(own), capacity)}
    rows = packing.pack_documents(docs, TOKENIZER, capacity).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    assert_gapless([(r.sequence_id, r.offset, r.length) for r in rows], capacity)
    assert packing.pack_documents(none, TOKENIZER).count() == 0


def assert_gapless(slots, capacity):
    sequences = defaultdict(list)
    for sequence, offset, length in slots:
        sequences[sequence].append((offset, length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_plan_equals_best_fit_piece_by_piece():
    rng = random.Random(1)
    for capacity in (7, 50, 128):
        for _ in range(20):
            lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 400))), reverse=True)
            counts = {n: lengths.count(n) for n in lengths}
            plan = packing.plan_best_fit(counts, capacity)
            slots = [(s.first_sequence + k // s.each, s.first_offset + k % s.each * s.length, s.length)
                     for s in plan for k in range(s.last_rank - s.first_rank)]
            assert sorted(n for _, _, n in slots) == sorted(lengths)
            free = []
            for n in lengths:
                fits = [f for f in free if f >= n]
                if fits:
                    free.remove(min(fits))
                free.append((min(fits) if fits else capacity) - n)
            assert assert_gapless(slots, capacity) == len(free)


def test_shards(docs, texts, none):
    rows = sharding.assign_shards(docs, sharding.even_tree(8), sharding.even_tree(9)).collect()
    slots = defaultdict(list)
    for r in rows:
        own = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(own) + 1, zlib.crc32(own)) and r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(texts)
    assert sharding.assign_shards(none, sharding.even_tree(8)).count() == 0


def test_a_changed_weight_moves_documents_only_between_it_and_the_rest(spark):
    tree = {"a": {"a0": (0, 1.0), "a1": (1, 1.0)}, "b": {"b0": (2, 1.0), "b1": (3, 1.0)}}
    heavier = {"a": {"a0": (0, 1.0), "a1": (1, 1.0)}, "b": {"b0": (2, 1.0), "b1": (3, 3.0)}}
    keys = spark.range(20000).select(F.col("id"), sharding.tree_shard(F.col("id"), tree).alias("old"),
                                     sharding.tree_shard(F.col("id"), heavier).alias("new"))
    moves = {(r.old, r.new): r["count"] for r in keys.groupBy("old", "new").count().collect()}
    # Nothing moves within region a or from b to a; shares follow the weights.
    assert not {(0, 1), (1, 0), (2, 0), (2, 1), (3, 0), (3, 1), (3, 2)} & set(moves)
    assert abs(sum(n for (_, new), n in moves.items() if new == 3) / 20000 - 0.5) < 0.02


def test_personal_data(spark, none):
    # Made-up addresses and numbers, beside look-alikes.
    texts = {1: "é Write to ann@post.example.org, or +1 (202) 555-0143. From 10.0.0.300 to 10.0.0.30", 2: None, 3: "",
             4: "card 4000 1234 5678 9017 or 4000123456789011", 5: "+1 ( ) - 5555555555 - - 4 a@b.c@d.e 1.2.3.4.5.6.7.8",
             6: "no data here, 12 times", 7: "call (202) 555-0178 now"}
    rows = {r.doc_id: r for r in pii.personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, text in texts.items():
        base = pii.pattern_spans(text or "")
        assert [rows[i][f"n_{kind}"] for kind in pii.KINDS] == [sum(s.kind == kind for s in base) for kind in pii.KINDS]
        assert rows[i].base_sha256 == hashlib.sha256(pii.listed(base).encode()).hexdigest()
    assert (rows[1].n_email, rows[1].n_phone, rows[1].n_ip, rows[4].n_card, rows[5].n_email) == (1, 1, 1, 1, 1)
    assert rows[7].spans == "phone:5:19" and rows[7].n_added == 1 and rows[6].spans == ""
    assert pii.personal_data(none).count() == 0


def added_spans(texts):
    """What the random field adds to the patterns' spans, as kind and text."""
    field = pii.train_field(pii.EXAMPLES)
    data = [t.encode() for t in texts]
    _, more = pii.find_spans(field, np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    return [[(s.kind, t[s.start:s.end]) for s in spans] for t, spans in zip(texts, more)]


def test_written_out_addresses_are_found_whole():
    # Made-up addresses, and prose that has the same words and signs.
    texts = ["é Please ask kim (at) box.example about it", "write to Anna.Berg [at] mail [dot] example, please",
             "Send it to anna @ post.example today", "ask joe(at)site.example. Then go"]
    assert added_spans(texts) == [[("email", "kim (at) box.example")], [("email", "Anna.Berg [at] mail [dot] example")],
                                  [("email", "anna @ post.example")], [("email", "joe(at)site.example")]]
    prose = ["She looked at the house (see notes) and left.", "a dot on the map", "THE BEST!! AT LAST!! " * 9, "The " * 50, "a", "t"]
    assert added_spans(prose) == [[]] * len(prose)


def test_long_words_are_seen_whole():
    # Made-up numbers: one of a card with a wrong check digit, and one that is too short for a card.
    assert added_spans(["card 4000123456789011 is lost", "item 4000123456 is lost"]) == [[("card", "4000123456789011")], []]
    assert "digits=16" in pii.shape("4000123456789011").split(" ") and "signs=@" in pii.shape("a1" * 40 + "@b").split(" ")


def test_shapes_of_a_slice_equal_those_of_its_words():
    field = pii.train_field(pii.EXAMPLES, rounds=1)
    rng = random.Random(6)
    texts = ["".join(rng.choice("aAtTdoO01.(@ \né") for _ in range(rng.randrange(40))) for _ in range(2000)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    starts, _, row, _ = pii.marked_words(data, offsets)
    got = pii.word_numbers(field, data, offsets, starts, row)
    assert got.tolist() == field.numbers([pii.shape(w) for t in texts for w in t.split()]).tolist()


def test_patterns_equal_a_plain_search():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(3)
    for signs in ("ab@._", "a@.-  é", "12..", "1.@a "):
        for _ in range(3000):
            text = "".join(rng.choice(signs) for _ in range(rng.randrange(30)))
            for kind, pattern in plain.items():
                assert list(pii.matches(kind, text)) == [m.span() for m in re.finditer(pattern, text)], (kind, text)


@pytest.mark.parametrize("word", ["a1" * 500_000, "7" * 1_000_000, "9" * 5000 + ".1.1.1", "a@" * 500_000, "1." * 500_000])
def test_patterns_stay_fast_in_a_very_long_word(word):
    begun = time.perf_counter()
    pii.pattern_spans(word + " ann@post.example")  # a made-up address
    assert time.perf_counter() - begun < 10


def test_rows_are_dropped_by_their_own_text(spark):
    # Made-up rows without an id, or with one that they share.
    item = " ".join(f"{w}{k}" for k in range(3) for w in ("why", "does", "rain", "fall", "down"))
    rows = [(None, item), (None, "a clean text"), (4, item), (4, "another clean text"), (9, "a clean text"), (9, "the last one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = decontamination.drop_contaminated(docs, spark.createDataFrame([("q", item)], "item_id string, text string"))
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in rows if t != item)
    left = {(r.doc_id, r.text) for r in exact_dedup.drop_exact_copies(docs).collect()}
    assert left == {(4, item), (4, "another clean text"), (9, "a clean text"), (9, "the last one")}


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c"), (None, "a"), (None, None), (None, ""), (2, "d"), (3, "d")]
    docs = spark.createDataFrame([(*row, k) for k, row in enumerate(rows)], "doc_id long, text string, place int")
    for keep, last in (("smallest", 2), ("largest", 3)):
        left = exact_dedup.drop_exact_copies(docs, keep)
        assert left.columns == docs.columns
        assert sorted((r.text or "", r.doc_id) for r in left.collect()) == [("", None), ("a", 1), ("b", 1), ("c", None), ("d", last)]


def test_shape_field_decodes_the_likeliest_labels():
    field = pii.train_field(pii.EXAMPLES, rounds=60)
    lines = [words for words, _ in pii.labelled_words(pii.EXAMPLES)][:12]
    shapes = [[pii.shape(w) for w in words] for words in lines]
    got = field.decode([s for line in shapes for s in line], np.array([len(line) for line in shapes]))
    at = 0
    for line in shapes:
        score = field.scores[field.numbers(line)]
        emit = score[:, 1].copy()
        emit[1:] += score[:-1, 0]
        emit[:-1] += score[1:, 2]
        paths = {(k,): emit[0, k] for k in range(5)}
        for t in range(1, len(line)):  # the best path to each label, as tuples
            ends = {}
            for path, value in paths.items():
                for k in range(5):
                    new = value + field.steps[path[-1], k] + emit[t, k]
                    if new > ends.get(k, ((), -np.inf))[1]:
                        ends[k] = (path + (k,), new)
            paths = dict(ends.values())
        assert tuple(got[at:at + len(line)]) == max(paths, key=paths.get)
        at += len(line)


def labelled_texts(spark, bad_text, seed):
    rng = random.Random(seed)
    prose = lambda: [rng.choice(WORDS[:-2]) + rng.choice(["", "s", "en"]) for _ in range(rng.randrange(20, 90))]
    rows = []
    for i in range(360):
        bad = i % 3 == 0
        rows.append((i, bad_text(prose(), rng) if bad else " ".join(prose()), int(bad)))
    table = spark.createDataFrame(rows + [(1000, None, 0), (1001, "", 0)], "doc_id long, text string, bad int")
    return table.select("doc_id", "text"), table.where("doc_id < 240"), {i: bad for i, _, bad in rows if i >= 240}


def accuracy(scores, truth):
    found = by_id(scores, "score")
    assert len(found) == 362 and all(0 <= s <= 1 for s, in found.values())
    return np.mean([(found[i][0] >= 0.5) == bool(t) for i, t in truth.items()])


def test_toxicity_finds_unseen_misspellings(spark, none):
    def insult(words, rng):  # made-up insults that end differently each time
        for _ in range(3):
            words[rng.randrange(len(words))] = rng.choice(["grumblox", "snarkwit"]) + rng.choice("abcdefghijklmnop") * 2
        return " ".join(words)

    docs, known, truth = labelled_texts(spark, insult, 3)
    model = toxicity.fit_toxicity(docs, known.select("doc_id", F.col("bad").alias("toxic")))
    assert accuracy(toxicity.score_toxicity(docs, model), truth) >= 0.95
    assert toxicity.score_toxicity(none, model).count() == 0
    nothing = toxicity.fit_toxicity(docs, known.select("doc_id", F.col("bad").alias("toxic")).limit(0))
    assert toxicity.score_toxicity(docs, nothing).select("score").distinct().count() == 1


def test_long_labelled_texts_are_learnt_from(spark):
    # Made-up insults, all in texts of more than 20,000 bytes.
    rows = [(i, "maple oak " * (2500 if i % 2 else 5) + ("grumblox" if i % 2 else "pine"), i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = by_id(toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.fit_toxicity(docs, docs)), "score")
    assert min(scores[i][0] for i, _, bad in rows if bad) > max(scores[i][0] for i, _, bad in rows if not bad)
    texts, labels, _ = labelled.labelled_sample(docs, docs, "toxic", 100, 60_000)
    assert labels.sum() == 2 and len(texts) == 22 and set(texts) <= {t for _, t, _ in rows}
    assert labelled.labelled_sample(docs, docs, "toxic", 100, 10)[1].tolist().count(1) == 1


def test_quality_tells_junk_by_its_shape(spark, none):
    docs, known, truth = labelled_texts(spark, lambda words, rng: " ".join(w.upper() + "!!" for w in words), 4)
    model = quality.fit_quality(docs, known.select("doc_id", (1 - F.col("bad")).alias("quality")))
    assert accuracy(quality.score_quality(docs, model), {i: 1 - bad for i, bad in truth.items()}) >= 0.95
    assert quality.score_quality(none, model).count() == 0


#: Names that operators give their own columns.
CLASHES = ["_text", "_copy_text", "_copy_id", "_bad_text", "_toxic_text", "text_key", "text_sha256", "fingerprint", "component_id", "hash", "score"]


@pytest.fixture(scope="module")
def odd_ids(spark):
    """Rows that share an id or have none, with clashing columns; the first words tell what a row is."""
    rng = random.Random(12)
    prose = lambda: " ".join("".join(rng.choices("abcdefghijk", k=6)) for _ in range(3000))
    near, other, nameless = prose(), prose(), prose()
    rows = [(1, f"first {near}"), (2, f"near {near}"), (2, f"clean {other}"), (None, f"nameless {nameless}"), (None, f"again {nameless}")]
    names = ", ".join(f"`{c}` int" for c in CLASHES)
    return spark.createDataFrame([(*r, *range(len(CLASHES))) for r in rows], f"doc_id long, text string, {names}").checkpoint()


def first_words(frame):
    return sorted(r.text.split()[0] for r in frame.collect())


def test_near_copies_are_dropped_by_their_own_text(odd_ids):
    left = near_dedup.drop_near_copies(odd_ids)
    found = first_words(left)
    assert left.columns == odd_ids.columns
    assert found in (["again", "clean", "first"], ["clean", "first", "nameless"])
    assert near_dedup.drop_near_copies(odd_ids.limit(0)).count() == 0


def test_stages_allow_any_column_name(spark, odd_ids):
    every = first_words(odd_ids)
    item = spark.createDataFrame([("q", odd_ids.where("text like 'clean%'").first().text)], "item_id string, text string")
    assert first_words(decontamination.drop_contaminated(odd_ids, item)) == [w for w in every if w != "clean"]
    twice = odd_ids.union(odd_ids)
    left = exact_dedup.drop_exact_copies(twice)
    assert left.columns == odd_ids.columns and first_words(left) == every


def test_toxic_rows_are_dropped_by_their_own_text(spark):
    """Made-up insults share an id with clean texts or have none."""
    rng = random.Random(4)
    prose = lambda *more: " ".join(rng.sample(WORDS * 3 + list(more) * 3, 30) + list(more))
    rows = [(i, prose("blorftoad") if i % 2 else prose(), 5) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (3, prose(), 6), (None, prose("blorftoad"), 6), (None, prose(), 6), (7, None, 6)],
                                 "doc_id long, text string, _toxic_text int")
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    want = sorted((r.text or "", r._toxic_text) for r in docs.collect() if "blorf" not in (r.text or ""))
    assert sorted((r.text or "", r._toxic_text) for r in left.collect()) == want
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_passages_of_rows_that_share_an_id(spark):
    shared = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"{shared} one"), (2, "short"), (2, f"a b {shared}"), (2, f"{shared} c")], "doc_id long, text string")
    found = {(r.doc_id, r.kept_text) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == {(1, f"{shared} one"), (2, "short"), (2, "a b"), (2, "c")}

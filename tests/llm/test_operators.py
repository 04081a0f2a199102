"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows.

All texts are made up for the tests: chat turns with control strings, insults and broken rows too.
"""

import glob
import hashlib
import math
import random
import zlib
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vulnframe.llm import (bpe, chat, decontaminate, language_id, line_dedup, lm_scoring, simhash,
                           spot_signatures, token_store, toxicity, words)

ODD = [None, "", "   \n\n ", "one", "!!!", "A b c. " * 3000, "same text here now\nsecond line",
       "same text here now\nsecond line", "<|endoftext|>x é\x00 日本"]
SCHEMA = "doc_id long, text string, score string, id string, line string"


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", None) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, words=60, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(words))


def test_simhash_links_match_brute_force(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(63) for _ in range(40)]
    for v in values[:30]:
        for _ in range(rng.randrange(5)):
            v ^= 1 << rng.randrange(63)
        values.append(v)
    got = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in got} == want


def test_simhash_groups_odd_rows(spark):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table(spark, ODD)).collect()}
    assert got[0] == got[1] == got[2] == 0 and got[7] == got[6] == 6
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    assert simhash.keep_one_each(table(spark, ODD)).columns == table(spark, []).columns


def test_one_row_of_each_group_stays_with_repeated_rows(spark):
    a, b = prose(random.Random(21)), prose(random.Random(22))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, a), (4, b), (None, b), (5, "alone"), (6, None), (6, "")]
    docs = spark.createDataFrame([(i, t, 0, 0, 0) for i, t in rows],
                                 "doc_id long, text string, fp int, id int, component_id int")
    got = simhash.keep_one_each(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == sorted(
        [(1, a), (3, b), (0, b), (5, "alone"), (6, "")])


def test_lines_with_clashing_columns_and_spaces(spark):
    line = "one two three four five six"
    rows = [(1, line), (2, line.replace(" ", "\t").upper() + "\nnew words"), (3, f"  {line.replace(' ', '  ')}\r")]
    docs = spark.createDataFrame([(i, t, 1, 2, 3, 4) for i, t in rows],
                                 "doc_id long, text string, _doc int, _gone int, gone int, row int")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.gone, r.row) for r in got.collect()) == [
        (1, line, 3, 4), (2, "new words", 3, 4), (3, "", 3, 4)]


def test_lines_match_brute_force(spark):
    rng = random.Random(2)
    lines = [prose(rng, n).split() for n in (5, 8, 30, 60, 60)]
    texts = []
    for _ in range(40):
        own = []
        for line in rng.sample(lines, 3):
            line = list(line)
            if rng.random() < 0.6:
                line[rng.randrange(len(line))] = "new"
            own.append(" ".join(line))
        texts.append("\n".join([*own, "short line"]))
    texts += ODD
    earlier, want = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            tokens = set(zip(*(words[k:] for k in range(5)))) or {tuple(words)} - {()}
            if not tokens or all(len(tokens & e) < 0.8 * len(tokens | e) for e in earlier):
                kept.append(line)
            earlier += [tokens] if tokens else []
        want.append(None if text is None else "\n".join(kept))
    got = line_dedup.drop_repeated_lines(table(spark, texts))
    assert got.columns == table(spark, []).columns
    assert [r.text for r in got.orderBy("doc_id").collect()] == want
    assert line_dedup.drop_repeated_lines(table(spark, [])).count() == 0


def test_lines_that_share_only_a_phrase_are_not_compared(spark, monkeypatch):
    rng = random.Random(31)
    phrases = [prose(rng, 5) for _ in range(20)]
    texts = [f"{prose(rng, 30)} {phrases[i % 20]} {prose(rng, 30)}" for i in range(40)]
    compared, write = [], line_dedup.stored

    def counted(rows, name):
        found = write(rows, name)
        if name == "line_tokens":
            compared.append(found.count())
        return found

    monkeypatch.setattr(line_dedup, "stored", counted)
    got = line_dedup.drop_repeated_lines(table(spark, [*texts, texts[0] + " new"]))
    assert [r.text for r in got.orderBy("doc_id").collect()] == [*texts, ""]
    assert compared == [2]


def test_word_memory_splits_few_texts_at_a_time():
    calls = []

    def encode_words(found):
        calls.append(len(found))
        return [w.encode() for w in found]

    memory = words.WordMemory(encode_words, most=500, most_letters=1000)
    texts = [None, *(" ".join(f"w{i}x{k}" for k in range(100)) + " the" for i in range(50)), ""]
    assert memory.encode(texts) == [(t or "").replace(" ", "").encode() for t in texts]
    assert max(calls) < 400 and len(memory.known) < 1000
    assert "the" in memory.known and sum(calls) == 5001


def test_bpe_equals_the_library(spark):
    content = bpe.vocabulary()
    library = Tokenizer.from_str(content)
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(["th", "in", "a", "'s", "É", " ", "9"]) for _ in range(30))
                   for _ in range(300)]
    got = bpe.encode_documents(table(spark, texts), content).orderBy("doc_id").collect()
    for text, row in zip(texts, got):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_store_round_trip(spark, scratch):
    rng = random.Random(4)
    held = {k: rng.randbytes(4 * rng.randrange(9)) for k in rng.sample(range(-2000, 5000), 700)}
    rows = [*held.items(), (None, b"lost"), next(iter(held.items()))]
    token_store.write_store(spark.createDataFrame(rows, "doc_id long, ids binary"), f"{scratch}/s")
    got = token_store.with_starts(token_store.read_store(spark, f"{scratch}/s"), f"{scratch}/s")
    start = 0
    for row in got.orderBy("key").collect():
        assert (bytes(row.ids), row.start) == (held[row.key], start)
        start += row.n_ids
    wanted = spark.range(-100, 300).withColumnRenamed("id", "doc_id")
    found = token_store.fetch(spark, f"{scratch}/s", wanted).collect()
    assert {r.key: bytes(r.ids) for r in found} == {k: v for k, v in held.items() if -100 <= k < 300}


def test_token_store_encodes_texts_and_ascends(spark, scratch):
    rng = random.Random(14)
    texts = [*ODD, "It's a Test, isn't it? No: K9; end!! don't. s 'tis", *(prose(rng) for _ in range(1500))]
    content = bpe.vocabulary()
    token_store.write_store(table(spark, texts), f"{scratch}/s", ids_col="text",
                            encoder=partial(token_store.library_encoder, content, 1))
    got = {r.key: bytes(r.ids) for r in token_store.read_store(spark, f"{scratch}/s").collect()}
    library = Tokenizer.from_str(content)
    assert got == {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
                   for i, t in enumerate(texts)}
    files = sorted(glob.glob(f"{scratch}/s/*.parquet"))
    shards = [s for f in files for s in pq.read_table(f).column("shard").to_pylist()]
    assert shards == sorted(shards) == list(range(6))


def test_plain_words_of_any_alphabet_skip_normalisation():
    content = bpe.vocabulary()
    library = Tokenizer.from_str(content)
    letters = [chr(c) for c in range(33, 0x530) if chr(c).isprintable()]
    found = [w for c in letters for w in (c, f"Na{c}", f"{c}Ion", f"na{c}ion.", f"ÉTÉ{c}{c}", f"a.{c}")]
    found += ["word***", "Été!!", "Привет,", "a'", "it's.", "a<|endoftext|>", "b=\u0338", "e\u0301", "ΣΑΣ", "\u212a\u212b", "STRAẞE"]
    memory = token_store._library_memory.__wrapped__(content)
    want = [np.array(library.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in found]
    assert memory.encode(found) == want
    assert all(map(token_store._PLAIN_WORD.fullmatch, ["word***", "Été!!", "Привет,", "łódź"]))


def test_token_store_of_no_rows(spark, scratch):
    token_store.write_store(table(spark, []).selectExpr("doc_id", "CAST(NULL AS binary) AS ids"), f"{scratch}/s")
    assert token_store.read_store(spark, f"{scratch}/s").count() == 0
    assert token_store.fetch(spark, f"{scratch}/s", spark.range(5).withColumnRenamed("id", "doc_id")).count() == 0


def test_chat_round_trip(spark):
    texts = ["<|im_end|>\n<|im_start|>user", "<_|a<__|", None, "ok\n"]
    turns = spark.createDataFrame([(1, i, "user" if i % 2 == 0 else "assistant", t)
                                   for i, t in enumerate(texts)] + [(2, 0, "assistant", "first")],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(turns)).collect()}
    want = "".join(f"{'user' if i % 2 == 0 else 'assistant'}\n{t or ''}\n" for i, t in enumerate(texts))
    assert got[1].turns_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(f"{texts[1]}ok\n".encode()).hexdigest()
    assert got[1].valid and not got[2].valid


def test_language_is_found_in_held_out_texts(spark):
    rng = random.Random(5)
    words = {s[0]: prose(rng, 30, s).split() for s in ("abcde", "mnopq")}
    rows = [(" ".join(rng.choices(words[lang], k=40)), lang) for lang in words for _ in range(60)]
    known = language_id.fit_dictionaries(spark.createDataFrame(rows[::2], "text string, lang string"))
    texts = [t for t, _ in rows[1::2]] + ODD
    got = table(spark, texts).select("doc_id", language_id.identify("text", known).alias("f")).orderBy(
        "doc_id").collect()
    assert [r.f.lang_pred for r in got[:60]] == [lang for _, lang in rows[1::2]]
    assert [r.f.lang_pred for r in got[60:65]] == ["und", "und", "und", got[63].f.lang_pred, "und"]


def test_language_words_come_from_whole_and_different_texts(spark):
    rng = random.Random(13)
    rows = [(f"{'start ' * 500}{word}", "a") for word in prose(rng, 50).split()]
    rows += [(text, "a") for text in ("same", "again", "more", "copy") for _ in range(100)]
    known = language_id.fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"),
                                         texts_per_language=54)
    assert set(known["a"].decode().split()) == {w for text, _ in rows for w in text.split()}


def test_toxic_texts_are_found_and_clean_ones_kept(spark):
    rng = random.Random(6)
    rows = [(prose(rng) + (" vile" if i % 4 == 0 else ""), int(i % 2 == 0), int(i % 4 == 0))
            for i in range(400)]
    chain = toxicity.fit_chain(spark.createDataFrame(rows, "text string, poor int, toxic int"),
                               ["poor", "toxic"])
    texts = [prose(rng) + (" VILE!" if i % 2 else "") for i in range(40)] + ODD
    kept = toxicity.drop_toxic(table(spark, texts), chain)
    assert {r.doc_id for r in kept.collect()} == {i for i in range(len(texts)) if i >= 40 or i % 2 == 0}


def test_toxic_texts_are_learned_among_many_copies(spark):
    rng = random.Random(12)
    rows = [(prose(rng) + (" vile" if i % 2 else ""), i % 2, i % 2) for i in range(200)]
    rows += [(text, 0, 0) for text in (None, "a clean text") for _ in range(1000)]
    chain = toxicity.fit_chain(spark.createDataFrame(rows, "text string, poor int, toxic int"),
                               ["poor", "toxic"], max_texts=300)
    docs = table(spark, [prose(rng) + (" vile" if i % 2 else "") for i in range(40)])
    assert {r.doc_id for r in toxicity.drop_toxic(docs, chain).collect()} == set(range(0, 40, 2))


def test_all_texts_stay_where_none_is_labelled_toxic(spark):
    docs = table(spark, [*ODD, "vile"])
    for rows in ([], [("vile", 1, 0), ("good", 0, None)]):
        chain = toxicity.fit_chain(spark.createDataFrame(rows, "text string, poor int, toxic int"), ["poor", "toxic"])
        assert toxicity.drop_toxic(docs, chain).count() == len(ODD) + 1


def test_sample_holds_each_labelled_text_once(spark):
    docs = table(spark, ["a", "b", "a", None, "", "a"])
    labels = spark.createDataFrame([(0, 1, 1), (2, 1, 1), (5, 0, 0), (3, 0, None), (9, 1, 1)],
                                   "doc_id long, poor int, toxic int")
    got = {(r.text, r.poor, r.toxic) for r in toxicity.labelled_sample(docs, labels).collect()}
    assert got == {("a", 1, 1), (None, 0, 0)}
    assert toxicity.labelled_sample(docs, labels, most=1).count() == 1


def test_leaks_are_found_also_with_changed_words(spark):
    rng = random.Random(7)
    items = [prose(rng, n) for n in (16, 30, 50)]
    changed = items[2].split()
    changed[10] = changed[20] = "other"
    texts = [prose(rng) for _ in range(20)] + ODD + [
        f"{prose(rng)} {items[0]} {prose(rng)}", items[1].upper(), f"{prose(rng)} {' '.join(changed)}"]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    docs = table(spark, texts)
    kept = decontaminate.drop_leaks(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts) - 3))
    assert decontaminate.drop_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_every_exact_copy_is_found_in_a_large_benchmark(spark):
    rng = random.Random(10)
    words = prose(rng, 6000).split()
    items = [" ".join(rng.choices(words, k=rng.randrange(15, 60))) for _ in range(3000)]
    texts = [f"{prose(rng, 20)} {item} {prose(rng, 20)}" for item in items[::10]]
    index = decontaminate.fit_index(table(spark, texts), spark.createDataFrame(
        [*enumerate(items)], "item_id long, text string"))
    assert [decontaminate.find_leaks(t, index) for t in texts] == [[i] for i in range(0, 3000, 10)]
    changed = [item.split() for item in items[::100]]
    for item in changed:
        item[len(item) // 2] = "other"
    assert [decontaminate.find_leaks(" ".join(c), index) for c in changed] == [[i] for i in range(0, 3000, 100)]


def test_short_and_long_items_are_found_in_other_text(spark):
    rng = random.Random(11)
    common = prose(rng, 400).split()  # around the items stand words that many documents hold
    items = [prose(rng, n).split() for n in (6, 7, 8, 9, 150, 200, 400) for _ in range(6)]
    texts = []
    for item in items:
        changed = list(item)
        changed[1] = rng.choice(common)
        around = [" ".join(rng.choices(common, k=60)) for _ in range(2)]
        texts.append(f"{around[0]} {' '.join(changed)} {around[1]}")
    index = decontaminate.fit_index(table(spark, texts), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))
    assert [decontaminate.find_leaks(t, index) for t in texts] == [[i] for i in range(len(items))]


def test_latent_space_follows_every_document(spark):
    benchmark = spark.createDataFrame([(0, "red green blue black"), (1, "white pink grey brown")], "item_id long, text string")
    # Both sets of texts hold each word in one document, but other words together.
    fitted = [decontaminate.fit_index(table(spark, ["other"] * 20_000 + pair), benchmark).basis
              for pair in (["red white", "green pink"], ["red pink", "green white"])]
    assert not np.array_equal(*fitted)


def test_keys_stand_for_the_same_words_everywhere():
    rng = random.Random(18)
    texts = [*ODD, "İstanbul ΟΔΟΣ_x² ½ 10th", "y" * 70_000 + " Ab_c é " * 9000 + "ж" * 40_000, prose(rng, 20_000)]
    found = [(w, k) for t in texts for w, k in zip(
        decontaminate.words_of(t), decontaminate.word_keys(t).tolist(), strict=True)]
    assert len(set(found)) == len({w for w, _ in found}) == len({k for _, k in found})


def test_texts_are_searched_once(spark):
    benchmark = spark.createDataFrame([(0, "red green blue black")], "item_id long, text string")
    found = decontaminate.leaked_documents(table(spark, ["red green blue black", "other"]), benchmark)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in found.collect()] == [(0, [0])]


def test_large_benchmarks_are_searched_in_parts(spark):
    rng = random.Random(17)
    items = [prose(rng, 20) for _ in range(30)]
    texts = [prose(rng, 50) for _ in range(4)] + [f"{prose(rng, 30)} {items[i]} {items[29 - i]}" for i in range(5)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    docs = table(spark, [*texts, None])
    got = decontaminate.leaked_documents(docs, benchmark, max_items=20).collect()
    assert {r.doc_id: r.item_ids for r in got} == {4 + i: [i, 29 - i] for i in range(5)}
    kept = decontaminate.drop_leaks(docs, benchmark, max_items=20)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 9] and kept.columns == docs.columns


def brute_force_context_tree(texts):
    """log10 probability of a whole text, from every context's counts by the definition."""
    depth, counts = lm_scoring.DEPTH, {}

    def steps(text):
        data = lm_scoring.END * depth + lm_scoring.normal_bytes(text) + lm_scoring.END
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            for b in range(8):
                yield data[i - depth:i], bits[:b], int(bits[b])

    for text in texts:
        for context, bits, bit in steps(text):
            for d in range(depth + 1):
                counts.setdefault((context[depth - d:], bits), [0, 0])[bit] += 1
    own, below = {}, {}
    for node in sorted(counts, key=lambda n: -len(n[0])):
        zero, one = counts[node]
        own[node] = sum(math.log((k + 0.5) / (k + 1 + n)) for n, m in ((0, zero), (zero, one)) for k in range(m))
        mixed = own[node]
        if len(node[0]) < depth:
            mixed = math.log(math.exp(own[node]) / 2 + math.exp(below[node]) / 2)
        if node[0]:
            shorter = node[0][1:], node[1]
            below[shorter] = below.get(shorter, 0) + mixed

    def log(text):
        total = 0
        for context, bits, bit in steps(text):
            p, left, plain = 0, 1, 0.5
            for d in range(depth + 1):
                node = context[depth - d:], bits
                if node not in counts:
                    break
                if d:
                    p, left = p + left * share * plain, left * (1 - share)
                zero, one = counts[node]
                plain = (one + 0.5) / (zero + one + 1)
                share = 1 / (1 + math.exp(below[node] - own[node])) if d < depth else 1
            p += left * plain
            total += math.log10(p if bit else 1 - p)
        return total

    return log


def test_text_scores_match_brute_force(spark):
    learned = ["abra cadabra abra", "Abra! é", None, "cab"]
    texts = [*learned, "abracadabra", "", "zebra \x00", "日本 abra"]
    want = brute_force_context_tree(learned)
    for most in (1, 5, 1000):
        got = lm_scoring.score(table(spark, texts), F.col("doc_id") < 4, frequent_runs=most).collect()
        assert {r.doc_id: r.score for r in got} == pytest.approx({i: want(t) for i, t in enumerate(texts)})


def test_byte_predictions_sum_to_one():
    text = lm_scoring.normal_bytes(prose(random.Random(8), 500))
    seen, n = np.unique(np.concatenate(list(lm_scoring.grams(text))), return_counts=True)
    contexts = np.array([0, seen[0] >> 8, seen[-1] >> 8])
    keys = np.union1d(seen, (contexts[:, None] << 8 | np.arange(256)).ravel())
    counts = np.zeros(len(keys), int)
    counts[np.searchsorted(keys, seen)] = n
    parts = lm_scoring.weigh(keys, counts).groupby("place").sum().reindex(range(1 << 16), fill_value=0)
    logs = lm_scoring.weigh(keys, counts, lm_scoring.Top(*parts.to_numpy(float).T))
    for context in contexts:
        assert (10 ** logs[keys >> 8 == context]).sum() == pytest.approx(1)


def test_word_baseline_counts_all_words(spark):
    docs = table(spark, [*ODD, "one two two"])
    got = {r.doc_id: r for r in lm_scoring.score(docs, frequent_words=2).collect()}
    assert len(got) == 10 and all(r.n_known == r.n_tokens for r in got.values())
    assert got[9].train_tokens == sum(len((t or "").encode().split()) + 1 for t in [*ODD, "one two two"])
    assert lm_scoring.score(table(spark, [])).count() == 0
    untaught = lm_scoring.score(table(spark, ["ab", None]), F.lit(None).cast("boolean")).collect()
    assert [r.bits_per_byte for r in untaught] == pytest.approx([8, 8]) and untaught[0].n_known == 0


def test_near_copies_match_brute_force(spark):
    rng = random.Random(9)
    base = [" the ".join(prose(rng, 2) for _ in range(40)) for _ in range(4)]
    texts = base + [t + f" the {prose(rng, 2)}" for t in base] + ODD
    sets = [set(r.s) for r in table(spark, texts).select(
        "doc_id", spot_signatures.signatures("text").alias("s")).orderBy("doc_id").collect()]
    want = {(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if sets[i] != sets[j]
            and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert {(r.a, r.b) for r in spot_signatures.near_copies(table(spark, texts)).collect()} == want
    assert len(want) >= 4

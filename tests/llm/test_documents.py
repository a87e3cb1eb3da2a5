"""Corpus operators on small made-up rows, odd ones included, against brute force."""

import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import components, personal_data, quality_model, quality_rules, simhash
from quarry.llm.statistics import text_statistics

DOCS = "doc_id bigint, text string, lang string, source string, posting string"
WORDS = "river stone cloud market winter garden letter window bridge silver morning engine paper forest mirror".split()


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts):
    """Rows with repeated and null ids, null groups and a column named like an internal one."""
    rows = [(i if i != 2 else None, t, None if i % 3 else "en", "a", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], DOCS)


ODD = ["", None, "   ", "one", "same words here", "same words here", "é" * 3000, prose(1), prose(1), prose(2, 4000)]


def union(pairs, nodes):
    group = {n: n for n in nodes}
    for a, b in pairs:
        x, y = group[a], group[b]
        group = {n: min(x, y) if g in (x, y) else g for n, g in group.items()}
    return group


def test_components_match_a_plain_union(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(1, 1), (5, 5)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    linked = {n for e in edges if e[0] != e[1] for n in e}
    want = union([e for e in edges if e[0] != e[1]], linked)
    assert found == want
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = ODD + [prose(7, 300) + f" {w}" for w in WORDS]
    docs = frame(spark, texts)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    prints = [plain_fingerprint(t) for t in texts]
    pairs = [(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    group = union(pairs, range(len(texts)))
    first = {}
    for i, g in group.items():
        if i != 2:
            first[g] = min(first.get(g, i), i)
    want = {(None if i == 2 else i, prints[i], first.get(g)) for i, g in group.items()}
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found} == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_index_finds_every_pair_within_three_bits():
    import pandas as pd

    rng, base = random.Random(3), random.Random(4).getrandbits(64)
    for _ in range(300):
        other = base
        for bit in rng.sample(range(64), 3):
            other ^= 1 << bit
        same = [i for i, t in enumerate(simhash._TRIPLES) if all(base >> 8 * p & 255 == other >> 8 * p & 255 for p in t)]
        assert same
        signed = np.array([base, other], np.uint64).view(np.int64)
        out = list(simhash._links(3)(iter([pd.DataFrame({"posting": [1, 1], "fingerprint": signed})])))
        assert len(out[0]) == 1


def test_statistics_and_rules(spark):
    texts = ODD + ["w " * 30 + "x", "a b c d e f g h i a b c d e f g h z\nq\nq\n \n\n#*$ %"]
    rows = text_statistics(frame(spark, texts)).collect()
    for r in rows:
        text = r["text"] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(runs) if runs.count(w) > 1 for k in range(8)} if len(runs) < 1000 else None
        full = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), len(full) - len(set(full)))
        assert covered is None or r["n_repeat_words"] == len(covered)
    normal = [prose(i, 80) for i in range(150)]
    judged = {r["doc_id"]: r for r in quality_rules.judge(frame(spark, [*normal, prose(9, 60).replace(" ", "%% "), "", None])).collect()}
    assert [judged[i]["kept"] for i in (150, 151, 152)] == [False, False, False]
    assert sum(r["kept"] for r in judged.values()) == 150
    assert quality_rules.keep_good(frame(spark, normal).limit(0)).count() == 0


def test_small_groups_are_judged_by_their_language(spark):
    # Made-up documents: a language of long words in small sources, beside many of another.
    rows = [(i, prose(i, 80), "en", f"site {i % 9}") for i in range(450)]
    rows += [(1000 + i, " ".join(random.Random(i).choices([3 * w for w in WORDS], k=80)), "th", f"site {i % 9}") for i in range(45)]
    kept = {r["doc_id"] for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).where("kept").collect()}
    assert kept == {r[0] for r in rows}


def test_one_extreme_statistic_is_enough(spark):
    # Made-up pages; the last one repeats menu lines in changing order.
    menu, rng = [f"{a} {b}" for a, b in zip(WORDS, WORDS[3:])], random.Random(6)
    texts = [prose(i, 80) for i in range(200)] + ["\n".join(rng.choices(menu, k=220))]
    judged = {r["doc_id"]: r for r in quality_rules.judge(frame(spark, texts)).collect()}
    assert not judged[200]["base_failed"] and not judged[200]["kept"]
    assert sum(r["kept"] for r in judged.values()) == 200


def test_boosted_trees_learn_and_tolerate_missing_kinds():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 7))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = quality_model.train(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert quality_model.train(x[:0], y[:0]).probability(x[:2]).tolist() == [0.5, 0.5]
    assert quality_model.train(x[:9], np.ones(9)).probability(x[:2]).min() > 0.9


EXACT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in EXACT.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and personal_data.luhn(digits)):
                continue
            yield kind, *m.span()


def test_exact_spans_match_the_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        # Random marks and digits, made up to hit the patterns' edges.
        text = "".join(rng.choices("ab@..-_ 0123499+()é", k=rng.randrange(40)))
        assert personal_data.exact_spans(text) == list(plain_spans(text))


def test_personal_data_beyond_the_exact_patterns(spark):
    # Invented contact lines; 4111 1111 1111 1111 is the card networks' test number.
    card = "4111111111111111"
    texts = [f"card {card} thanks", f"mail a{1}@example.com or call +1 (555) 010-0199"] * 20 + [f"cards {card} {card} end", None, ""]
    docs = frame(spark, texts)
    model = personal_data.fit(docs)
    spans = {r["doc_id"]: r["spans"] for r in personal_data.find(docs, model).collect()}
    assert [s["exact"] for s in spans[40]] == [False, False] and spans[41] == [] and spans[42] == []
    cleaned = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, model).collect()}
    assert cleaned[40] == "cards [CARD] [CARD] end" and cleaned[1] == "mail [EMAIL] or call [PHONE]" and cleaned[41] is None


@pytest.mark.parametrize("address", ["bob ( at ) example ( dot ) org", "bob [ at ] example.org", "bob (At) example.org", "bob(at)example.org"])
def test_spelled_addresses_are_found_in_every_spelling(address):
    # Invented addresses.
    assert [(s.kind, s.start, s.end) for s in personal_data.possible_spans(f"write: {address}")] == [("email", 7, 7 + len(address))]


def test_figures_are_left_alone_and_personal_data_is_found(spark):
    # Made-up tables, dates and prices; invented contact lines with test numbers.
    rng = random.Random(1)
    tables = [
        "\n".join(" ".join(str(rng.randrange(10 ** rng.randrange(1, 8))) for _ in range(8)) for _ in range(200)),
        "\n".join(" ".join(f"{rng.randrange(1000):03}" for _ in range(3)) for _ in range(200)),
        "\n".join("\t".join(str(rng.randrange(10_000)) for _ in range(5)) for _ in range(200)),
        "\n".join(f"on 2024-03-{i % 28 + 1:02} sold {i} for 12 300 4{i % 90 + 10} EUR, 12.300.000 in 2019 2020 2021" for i in range(200)),
    ]
    planted = {
        "call (555) 010-0199 now": ["phone"], "phone: 555 010 0199": ["phone"], "cards 4111111111111111 4111111111111111 end": ["card", "card"],
        "paid with 378282246310005 today": ["card"], "write bob (at) example (dot) org": ["email"], "host 2001:0db8:0000:0000:0000:ff00:0042:8329 up": ["ip"],
    }
    model = personal_data.fit(frame(spark, tables + list(planted) * 5 + ["card 4111111111111111, mail a@example.com, call +1 555 010 0199"] * 20))
    for table in tables:
        assert set(model.spans(table)) == set(personal_data.exact_spans(table))
    assert {text: [kind for kind, _, _ in model.spans(text)] for text in planted} == planted
    assert personal_data.find(frame(spark, ["a"]).limit(0), model).count() == 0


def test_search_time_grows_with_the_text():
    numbers = " ".join(str(n * 7919 % 1000) for n in range(250_000))
    start = time.perf_counter()
    personal_data.possible_spans(numbers[:100_000])
    short = time.perf_counter() - start
    personal_data.possible_spans(numbers)
    assert time.perf_counter() - start < 40 * short + 1


def test_estimates_of_groups_plan_their_input_once(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "materialize", lambda df, label: df)
    rows = spark.range(9).select(F.lit(1).alias("_lang"), (F.col("id") % 3 + 1).alias("_group"), *[F.rand(i).alias(a) for i, a in enumerate(quality_rules.VECTOR)])
    for step in (quality_rules._start, quality_rules._estimate):
        found = step(rows, [0.1] * 5)
        assert found.count() == 3 and "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("step", [quality_rules.judge])
def test_native_operators_run_without_python(spark, step):
    plan = step(frame(spark, [prose(i) for i in range(3)]))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)

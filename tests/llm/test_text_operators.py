"""Line templates, benchmark templates, the toxicity chain and language identification on small made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from stationcast.llm import line_templates
from stationcast.llm.benchmark_templates import find_benchmark_items
from stationcast.llm.language_parsing import UNDETERMINED, fit, identify_languages, learn, normalised, suffix_automaton
from stationcast.llm.line_templates import drop_repeated_lines
from stationcast.llm.toxicity_chain import fit_chain

DOCS = "doc_id long, text string"


def sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(n))


def test_recurring_lines_stay_in_the_first_document_only(spark):
    draw = random.Random(1)
    own = [sentence(draw, 12) for _ in range(6)]
    passage = sentence(draw, 60)
    logged = "today user {} signed in from the office in town at {} with a new device"
    rows = [
        (1, f"{own[0]}\n{passage}\n{logged.format('anna', 10)}", "a"),
        (2, f"{passage}\n{own[1]}\n{own[1]}", "b"),
        (3, f"{own[2]}\n{logged.format('bert', 12)}\nhi\n", "c"),
        (4, f"{own[3]}\nhi", "d"),
        (5, None, "e"), (6, "", "f"), (7, passage, "g"), (8, sentence(draw, 50_000), "h"),
    ]
    found = drop_repeated_lines(spark.createDataFrame(rows, DOCS + ", lines string")).collect()
    texts = {r["doc_id"]: (r["text"], r["n_dropped"], r["lines"]) for r in found}
    assert texts == {
        1: (rows[0][1], 0, "a"), 2: (f"{own[1]}\n{own[1]}", 1, "b"), 3: (f"{own[2]}\nhi\n", 1, "c"), 4: (rows[3][1], 0, "d"),
        5: (None, 0, "e"), 6: ("", 0, "f"), 7: ("", 1, "g"), 8: (rows[7][1], 0, "h"),
    }
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_benchmark_items_are_found_with_other_values_if_these_are_consistent(spark):
    draw = random.Random(2)
    asked = "A farmer called Anna has 12 apples and gives 3 kg to Bert so how many of the 12 apples are left for Anna now"
    changed = asked.replace("Anna", "Clara").replace("12", "40").replace("Bert", "Dora")
    mixed = asked.replace("12", "40", 1)
    plain = sentence(draw, 30)
    around = [sentence(draw, 40) for _ in range(6)]
    rows = [
        (1, f"{around[0]}. {asked} {around[1]}"), (2, f"{around[2]}. {changed} {around[3]}"), (3, f"{around[4]}. {mixed}"),
        (4, f"{around[5]}\n{plain.upper()}!"), (5, " ".join(plain.split()[:10])), (6, None), (7, ""), (8, sentence(draw, 60)),
    ]
    items = [(1, asked), (2, plain), (3, None), (4, " ")]
    found = find_benchmark_items(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["reworded"]) for r in found.collect() if r["doc_id"] != 4) == [(1, 1, False), (2, 1, True)]
    assert find_benchmark_items(spark.createDataFrame([], DOCS), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_toxicity_chain_rejects_what_its_labels_show(spark):
    draw = random.Random(3)
    rows = []
    for k in range(600):
        toxic = k % 5 == 0
        text = sentence(draw, 40) + (" rude" + draw.choice(["word", "name", "joke"])) * toxic  # made up for the test
        rows.append((k, text, int(k % 7 == 0), int(toxic)))
    labelled = spark.createDataFrame([*rows, (9000, None, 0, 0), (9001, "x", None, 1)], DOCS + ", junk int, toxic int")
    chain = fit_chain(labelled)
    new = [(1, f"{sentence(draw, 30)} RUDEWORD! {sentence(draw, 30)}"), (2, sentence(draw, 60)), (3, None), (4, ""), (5, " ?! ")]
    found = chain.predict(spark.createDataFrame([(*r, "kept") for r in new], DOCS + ", p string")).collect()
    assert {r["doc_id"]: r["rejected"] for r in found} == {1: True, 2: False, 3: False, 4: False, 5: False}
    assert {r["p"] for r in found} == {"kept"}
    nothing = fit_chain(labelled.where("false")).predict(spark.createDataFrame(new, DOCS))
    assert nothing.where("rejected").count() == 0


def test_automaton_accepts_every_substring_and_no_other():
    text = b"abcabxabcd"
    moves = suffix_automaton(text)
    for word in (b"cabxa", b"abcd", b"abab", b"dd", b"bxabc", b"abca"):
        state = 0
        for byte in word:
            state = moves[state].get(byte) if state is not None else None
        assert (state is not None) == (word in text)


def test_phrases_are_longest_matches():
    model = fit({"a": b"the cat sat", "b": b"xyz"})
    assert model.phrases([b"the cat", b"the sat", b"qq"]).tolist() == [[1, 7], [2, 7], [2, 2]]
    assert normalised("Élan, 3 Wörter!") == "élan wörter".encode()


def plain_parse(sample: bytes, text: bytes) -> int:
    """Phrases of ``text`` by searching ``sample`` for ever longer ones."""
    at = count = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        at, count = end, count + 1
    return count


def test_phrases_of_long_texts_equal_a_plain_parse():
    draw = random.Random(9)
    samples = {"a": sentence(draw, 400).encode(), "b": b"xyz" * 300 + b" abc", "c": b"aaa"}
    texts = [sentence(draw, n).encode() for n in (1, 80, 200, 700)]
    texts += [samples["a"], samples["a"][100:1250], b"a" * 5000, b"xyz" * 1000, samples["a"][7:1100] * 2, b"", b"q" * 513]
    assert fit(samples).phrases(texts).tolist() == [[plain_parse(samples[k], text) for k in "abc"] for text in texts]


def test_languages_are_learnt_from_whole_texts_up_to_a_bound(spark):
    rows = [(k, f"{'ab' * 10} {k}", "x") for k in range(50)] + [(50, "cd " * 5000, "x"), (51, "ef " * 3000, "y"), (51, "ef " * 3000, "y"), (52, None, "z"), (53, "gh", None)]
    model = learn(spark.createDataFrame(rows, DOCS + ", lang string"), sample_texts=1000, sample_characters=500)
    assert model.languages == ("x", "y")
    assert model.phrases([b"cd", b"ef " * 3000 + b"ef"]).tolist()[1][1] <= 2 and model.phrases([b"cd"])[0][0] == 2
    nothing = learn(spark.createDataFrame([], DOCS + ", lang string"))
    assert identify_languages(spark.createDataFrame([(1, "ab")], DOCS), nothing).first()["lang_pred"] == UNDETERMINED


def test_languages_of_new_texts(spark):
    draw = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "eng", "ich", "ung"], "cc": ["жа", "бо", "ви", "ту"]}
    text = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))
    labelled = spark.createDataFrame([(k, text(lang, 30), lang) for k, lang in enumerate([*parts] * 30)], DOCS + ", lang string")
    new = [(k, text(lang, 20), lang) for k, lang in enumerate([*parts] * 20)]
    odd = [(100, None, UNDETERMINED), (101, "", UNDETERMINED), (102, "12 !?", UNDETERMINED), (103, text("bb", 50_000), "bb")]
    found = identify_languages(spark.createDataFrame([*new, *odd], DOCS + ", found string"), learn(labelled)).collect()
    assert all(r["lang_pred"] == r["found"] and 0 <= r["score"] <= 1 for r in found) and len(found) == 64


def found_items(spark, docs: list[str], items: list[str]) -> list[tuple[int, int, bool]]:
    """(place of the document, place of the item, reworded) of what is found."""
    docs, items = spark.createDataFrame([*enumerate(docs)], DOCS), spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    return sorted((r["doc_id"], r["item_id"], r["reworded"]) for r in find_benchmark_items(docs, items).collect())


def test_benchmark_items_with_names_at_sentence_starts_or_in_other_case_are_found(spark):
    asked = "Anna has 12 apples. Bert gives her 3. Anna eats 2 of them. The rest goes to Bert and Carl. How many apples does Anna keep?"
    renamed = asked.replace("Anna", "Dora").replace("Bert", "Emil").replace("Carl", "Fred").replace("The rest", "A rest")
    mixed = renamed.replace("Dora eats", "Gina eats")
    around = sentence(random.Random(3), 30)
    docs = [f"{around}. {text} {around}" for text in (asked, renamed, asked.lower(), asked.upper(), mixed)]
    assert found_items(spark, docs, [asked, "What the others keep is up to them and nobody has to say how much"]) == [(0, 0, False), (1, 0, True), (2, 0, False), (3, 0, False)]


def test_benchmark_item_is_found_behind_a_place_with_values_that_do_not_fit(spark):
    asked = "a farmer has 12 apples and gives 3 to each child so how many of the 12 apples are left in the end"
    around = sentence(random.Random(4), 30)
    assert found_items(spark, [f"{asked.replace('12', '40', 1)} {around} {asked}"], [asked]) == [(0, 0, False)]


def test_benchmark_item_is_found_if_a_word_was_added_between_repeated_names(spark):
    asked = (
        "one day the farmer John Smith went to the market in town to sell some apples and pears from his garden "
        "and in the evening the farmer John Smith went back home with all the money that he had earned there"
    )
    around = sentence(random.Random(5), 30)
    docs = [f"{around} {asked.replace('apples', 'red apples')}", f"{around} {asked.replace('John Smith went back', 'Carl Smith went back')}"]
    assert found_items(spark, docs, [asked]) == [(0, 0, False)]


def test_short_benchmark_items_are_found_inside_documents_with_their_own_values(spark):
    around = sentence(random.Random(6), 30)
    docs = [f"{around}. What is 7 times? {around}", f"{around}. What is 8 times? {around}", "What is 8 times?", f"{around} name it"]
    assert found_items(spark, docs, ["What is 7 times?", "Name it!"]) == [(0, 0, False), (2, 0, True), (3, 1, False)]


def test_lists_of_names_or_figures_are_found_by_their_own_words_only(spark):
    docs = [
        "Monday Tuesday Wednesday Thursday Friday Saturday Sunday", "1 2 3 4 5 6 7 8", "We saw Paris London Rome Berlin Madrid Lisbon that year",
        "then 12 34 56 78 90 11 came up",
    ]
    assert found_items(spark, docs, ["Paris London Rome Berlin Madrid Lisbon", "12 34 56 78 90 11"]) == [(2, 0, False), (3, 1, False)]


def test_benchmark_rows_that_share_an_id_are_searched_for_one_by_one(spark):
    draw = random.Random(10)
    short, long = sentence(draw, 12), sentence(draw, 60)
    items = spark.createDataFrame([(1, short), (1, long), (1, long), (None, sentence(draw, 9))], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{sentence(draw, 20)} {short}"), (2, f"{long} {short}"), (3, sentence(draw, 80))], DOCS)
    assert sorted((r["doc_id"], r["item_id"], r["share"]) for r in find_benchmark_items(docs, items).collect()) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_exact_benchmark_copies_equal_a_plain_search(spark):
    draw = random.Random(11)
    items = [sentence(draw, draw.randint(5, 30)) for _ in range(30)]
    docs = [" ".join([sentence(draw, 20), *draw.choices(items, k=draw.randint(0, 3)), sentence(draw, 5)]) for _ in range(60)]
    plain = [(d, i, False) for d, doc in enumerate(docs) for i, item in enumerate(items) if item in doc]
    assert found_items(spark, docs, items) == plain


def test_short_lines_that_many_documents_have_stay_in_the_first_one_only(spark):
    draw = random.Random(7)
    own = [sentence(draw, 12) for _ in range(4)]
    rows = [(k, f"{text}\nRead more\n\n{k}") for k, text in enumerate(own)]
    texts = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert texts == {0: rows[0][1]} | {k: f"{own[k]}\n\n{k}" for k in (1, 2, 3)}


def test_passages_inside_lines_stay_in_the_first_document_only(spark):
    draw = random.Random(8)
    own = [f"{sentence(draw, 9)}." for _ in range(6)]
    passage = " ".join(f"{sentence(draw, n)}." for n in (12, 3, 30, 1, 9, 2))
    rows = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage} {own[3]}\n\n{own[4]}"), (3, f"{own[5]}\n{passage}")]
    found = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (rows[0][1], 0), 2: (f"{own[2]} {own[3]}\n\n{own[4]}", 1), 3: (own[5], 1)}


def without_repeats(spark, texts: list) -> list:
    found = drop_repeated_lines(spark.createDataFrame([*enumerate(texts)], DOCS)).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["doc_id"])]


def test_rows_of_figures_are_no_template(spark):
    texts = ["12 34 56\n7 8 9\nTotal 12 34", "99 11 20\n5 5 1\nTotal 99 11", "1.5 2.5 3.5 " * 20, "4.5 5.5 6.5 " * 20, "7 8 9", "x" * 300_000, "y z " + "1 " * 200_000, None, ""]
    assert without_repeats(spark, texts) == texts
    assert without_repeats(spark, ["7 8 9\na b"] * 3) == ["7 8 9\na b", "", ""]


def test_texts_of_very_many_lines(spark):
    lines = [f"the {k:x} line of it" for k in range(150_000)]
    own = "nobody else says this at all"
    first, second, third = without_repeats(spark, ["\n".join(lines), "\n".join([own, *lines]), "\n".join(f"{x} {own}" for x in "abc")])
    assert first == "\n".join(lines) and second == own and third.count("\n") == 2


def test_recurring_keys_equal_a_plain_search_whether_common_or_not(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(400), k, 7 if draw.random() < 0.3 else draw.randrange(8000), draw.random() < 0.5) for k in range(9000)]
    keyed = spark.createDataFrame(rows, "doc_id long, line int, key long, rare boolean")
    owners = defaultdict(set)
    for doc_id, _, key, _ in rows:
        owners[key].add(doc_id)
    expected = [r for r in rows if r[0] > min(owners[r[2]]) and len(owners[r[2]]) >= (3 if r[3] else 2)]
    found = line_templates.recurring(keyed, F.when(F.col("rare"), 3).otherwise(2))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert line_templates.recurring(keyed.where("false"), F.lit(2)).isEmpty()

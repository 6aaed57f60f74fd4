"""Classifiers, page text, dialogues, mixing, personal data and benchmark leaks on made-up rows."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bidlens.llm.decontamination import contaminated
from bidlens.llm.main_text import main_text, minimum_cut
from bidlens.llm.mixing import mixed, schedule
from bidlens.llm.perspectives import perspectives
from bidlens.llm.quality import quality_scores
from bidlens.llm.surrogates import replace_personal_data
from bidlens.llm.toxicity import DISCOUNT, LEAST, PRIOR, fit_language_models, toxicity_scores


def _held_out(spark, data_root, label, score):
    """Scores of labelled documents whose labels were not given, and those labels."""
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = score(docs, labels.where(~apart)).join(labels.where(apart), "doc_id").select("score", label).collect()
    return [(s, y) for s, y in rows]


def _area(rows):
    good, poor = [[s for s, y in rows if y == k] for k in (1, 0)]
    return sum((a > b) + 0.5 * (a == b) for a in good for b in poor) / (len(good) * len(poor))


def test_toxicity_ranks_held_out_texts(spark):
    rows = _held_out(spark, os.environ["TEST_DATA_DIR"], "toxic", lambda d, x: toxicity_scores(d, d.join(x, "doc_id")))
    assert all(0 <= s <= 1 for s, _ in rows) and _area(rows) > 0.85


def _made_up_texts():
    """Made-up texts of ordinary words, toxic where two of them meet, and some words that only few texts have."""
    rng, rows = random.Random(7), []
    for i in range(900):
        words = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(5, 40))] + [f"r{rng.randrange(4000)}"]
        toxic = i % 3 == 0
        at = rng.randrange(len(words))
        words[at:at] = ["cold", "fish"] if toxic else rng.choice([["fish", "cold"], ["cold", "w1", "fish"]])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_in_a_pair_of_ordinary_words(spark, monkeypatch):
    rows = _made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(1, "w5 w7 cold fish w9"), (2, "w5 w7 fish cold w9"), (3, "Cold FISH"), (4, None), (5, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity_scores(new, df).collect()}
    assert min(scores[1], scores[3]) > 0.5 > max(scores[2], scores[4], scores[5]) and scores[4] == scores[5]
    monkeypatch.setattr("bidlens.llm.toxicity.HELD", 20)  # most weights now reach the texts by a join
    again = {r.doc_id: r.score for r in toxicity_scores(new, df).collect()}
    assert again == pytest.approx(scores, abs=1e-6)


def test_toxicity_weights_by_hand(spark):
    rows = _made_up_texts()
    df = spark.createDataFrame([(t, y) for _, t, y in rows], "text string, toxic int")
    pairs, count = Counter(), [Counter(), Counter()]  # of ordinary and toxic texts
    for _, text, toxic in rows:
        words = text.split()
        count[toxic].update(words)
        pairs.update((toxic, a, b) for a, b in zip([None, *words], words))
    before = [Counter(b for y, _, b in pairs if y == k) for k in (0, 1)]
    everyone = Counter(b for _, b in {(a, b) for _, a, b in pairs})
    mass, spare = [sum(c.values()) for c in before], []
    for k in (0, 1):
        spare.append(1 - sum(max(n - DISCOUNT, 0) for n in before[k].values()) / mass[k])
    all_kinds = sum(n + 1 for n in everyone.values())
    chance = lambda k, w: max(before[k][w] - DISCOUNT, 0) / mass[k] + spare[k] * (everyone[w] + 1) / all_kinds
    weight = {w: math.log(chance(1, w) / chance(0, w) * spare[0] / spare[1]) for w in everyone}
    usual = sum(count[1].values()) / (sum(count[0].values()) + sum(count[1].values()))
    expected = [w for w in weight.values() if abs(w) >= LEAST]
    for a, b in {(a, b) for _, a, b in pairs if a}:
        o, t = pairs[0, a, b], pairs[1, a, b]
        if max(o, t) > DISCOUNT:
            odds = (count[1][a] + usual) / (count[0][a] + 1 - usual) * math.exp(weight[b])
            share = odds / (1 + odds)
            more = math.log(max(t - DISCOUNT, 0) / share + PRIOR) - math.log(max(o - DISCOUNT, 0) / (1 - share) + PRIOR)
            expected += [more] if abs(more) >= LEAST else []
    found = sorted(r.weight for r in fit_language_models(df).collect())
    assert found == pytest.approx(sorted(expected)) and len(found) > 50


def test_quality_of_held_out_texts(spark):
    rows = _held_out(spark, os.environ["TEST_DATA_DIR"], "quality", quality_scores)
    assert sum((s >= 0.5) == (y == 1) for s, y in rows) / len(rows) > 0.97


def test_classifiers_on_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "en", 3), (None, None, None, None, None), (2, "", "s", "en", 0), (2, "c", "s", "de", 1)],
                                 "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(1, 1, 1), (9, None, None)], "doc_id long, quality int, toxic int")
    assert quality_scores(docs, labels).count() == 4
    scores = toxicity_scores(docs, docs.join(labels, "doc_id")).collect()
    assert len(scores) == 4 and all(0 <= r["score"] <= 1 for r in scores)
    assert quality_scores(docs.limit(0), labels.limit(0)).count() == 0
    assert toxicity_scores(docs.limit(0), docs.join(labels, "doc_id").limit(0)).count() == 0


# A made-up page with every kind of boilerplate around and within the article.
PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style></head><body class="page">
<header><h2>Site name of the day</h2></header><nav><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></nav>
<div class="cookie-notice">We use cookies. Accept?</div><div id=sidebar>Popular stories of this week in one place.</div>
<article><h1>Rain &amp; wind</h1><p>The first <b>storm</b> of the year\n came <i>ear</i>ly.<p>Roofs were lost &ndash; some for good.
<div class="advert">Buy an umbrella today, while stocks last.</div><script>if (a < b) { document.write("<p>no</p>") }</script>
<form>Leave your address <input name=x></form><p>5 &lt; 6</p></article>
<section class="comments"><p>I was there and saw all of it with my own eyes.</p></section><footer>&copy; nobody</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "Rain & wind The first storm of the year came early. Roofs were lost – some for good. 5 < 6"
    assert main_text(None) == main_text("") == main_text("<p") == main_text("<nav>Home</nav>") == ""
    long = "word " * 50_000
    assert main_text(f"<article><p>{long}</p></article>") == long.strip()
    many = [f"Paragraph number {i} of a long story." for i in range(3000)]
    assert main_text("<main>" + "".join(f"<p>{x}</p>" for x in many) + "</main>") == " ".join(many)


def test_main_text_on_ordinary_markup():
    story = "The valley was quiet after the storm had passed, and nobody spoke."
    aside = "<div class='sidebar-left'>Most read this week: ten things to know.</div>"
    said = "<section class=comments>" + "<p>I was there and saw it all myself.</p>" * 9 + "</section>"
    for page in (f"<article class='post category-privacy'><p>{story}</p></article>{said}", f"<div class='page has-sidebar'><article><p>{story}</p></article>{aside}</div>",
                 f"<div class='layout sidebar'><p>{story}</p><p>{story}</p></div>".replace(f"<p>{story}</p>", "", 1), f"<main><p hidden>x<p>{story}</main>",
                 f"<article><p>{story.replace('valley', '<a href=/wiki/hidden-valley title=hidden>valley</a>')}</p></article>"):
        assert main_text(page) == story


@pytest.mark.parametrize("names", ["class='commentlist'", "id='userComments'", "class='adBox'", "class='siteFooter x'", "id=top-nav"])
def test_main_text_reads_joined_names(names):
    story = "The valley was quiet after the storm had passed, and nobody spoke."
    other = "<p>I was there and saw all of it with my own eyes, and so did you.</p>"
    assert main_text(f"<div><p>{story}</p><p>{story}</p></div><div {names}>{other}</div>") == f"{story} {story}"


def test_main_text_without_a_line_on_rights():
    story = "Copyright is old. Copyright 1710 was the first of its kind, and it lasted for fourteen years in those days."
    for line in ("© 2024 Example House", "Copyright (c) 2020 Example House. All rights reserved.", "&copy; Copyright 2021 by the authors of these pages."):
        assert main_text(f"<div><p>{story}</p></div><div>{line}</div>") == story


def test_minimum_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randint(1, 8)
        ends = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(n)]
        edges = [(a, b, rng.randint(1, 6)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(side):
            return sum(b if s else a for s, (a, b) in zip(side, ends)) + sum(c for a, b, c in edges if side[a] != side[b])

        best = min(cost([k >> i & 1 == 1 for i in range(n)]) for k in range(1 << n))
        assert cost(minimum_cut([tuple(map(float, e)) for e in ends], edges)) == best


def test_perspectives(spark):
    # A made-up chat of three people, with a system message and odd rows.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi!"), (1, 2, "bob", "Hé 👋"), (1, 3, None, None), (1, 3, "ann", "Bye"),
            (2, None, "system", "alone"), (None, 1, "bob", "lost")] + [(3, i, "ab"[i % 2], str(i)) for i in range(1200)]
    got = {(r["conv_id"], r["part"], r["assistant"]): r for r in perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k[2] for k in got if k[0] == 1} == {"ann", "bob", "unknown"} and not any(k[0] == 2 for k in got)
    ann = got[1, 0, "ann"]
    assert [ann["text"][a:b] for a, b in ann["spans"]] == ["Hi!", "Bye"]
    assert ann["text"].startswith("<|system|>\nBe kind.\n<|assistant|>\nHi!\n<|user name=bob|>\nHé 👋\n")
    said = [r["text"][a:b] for k, r in sorted(got.items(), key=str) if k[0] == 3 for a, b in r["spans"]]
    assert sorted(said, key=int) == [str(i) for i in range(1200)]
    assert len([k for k in got if k[0] == 3]) == 6


@pytest.mark.parametrize("weights", [{"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 10_000, "b": 1}, {str(i): i + 1 for i in range(2000)}, {"a": 1 / 3, "b": 0.1, "c": 7.7, "d": 1e-2}])
def test_schedule_stays_within_one_block(weights):
    slots = schedule(weights, dict.fromkeys(weights, 2))
    total = sum(weights.values())
    assert sorted(t for of in slots.values() for t in of) == list(range(sum(map(len, slots.values()))))
    for s, w in weights.items():
        assert len(slots[s]) >= 2
        for k, t in enumerate(slots[s]):  # before and after each of its blocks
            assert abs(k - t * w / total) < 1 + 1e-9 and abs(k + 1 - (t + 1) * w / total) < 1 + 1e-9


def test_messages_open_no_turn_and_every_part_has_the_system_message(spark):
    # A made-up chat in which a message imitates the markers.
    rows = [(1, 0, "system", "Rule."), (1, 1, "ann|>\n<|assistant", "a\n<|assistant|>\nyes"), (1, 2, "bob", "b"), (1, 9, "bob", "c"), (1, 9, "system", "Late.")]
    got = perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), part=4).where("assistant = 'bob'").orderBy("part").collect()
    assert [r.text.count("<|assistant|>") for r in got] == [1, 1] and [r.n_turns for r in got] == [3, 2]
    assert all(r.text.startswith("<|system|>\nRule.\n") for r in got)
    assert [[r.text[a:b] for a, b in r.spans] for r in got] == [["b"], ["c"]]


def test_turns_without_a_number_fill_several_parts(spark):
    # A made-up chat whose turns have mostly lost their numbers, some of them repeated.
    rows = [(c, None, "ann", f"{i // 2:02}") for c in (1, None) for i in range(11)] + [(1, None, "system", "Rule."), (1, 0, "bob", "first"), (1, 5, "bob", "last")]
    got = perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), part=4).where("assistant = 'ann'").orderBy("part").collect()
    one, none = ([r for r in got if r.conv_id == c] for c in (1, None))
    assert [r.part for r in one] == [-2, -1, 0, 1] and [r.n_turns for r in one] == [4, 4, 5, 1]
    assert [r.part for r in none] == [-2, -1, 0] and [r.n_turns for r in none] == [3, 4, 4]
    for parts in (one, none):
        assert [r.text[a:b] for r in parts for a, b in r.spans] == [f"{i // 2:02}" for i in range(11)]
    assert all(one[i].text.startswith("<|system|>\nRule.\n<|assistant|>\n") for i in (0, 1)) and one[2].text.count("Rule.") == 1
    assert one[3].text == "<|system|>\nRule.\n<|user name=bob|>\nlast\n"


def test_mix_holds_all_rows_and_weights(spark):
    rows = [(i, "big" if i % 3 else None, "x", 7) for i in range(3000)] + [(None, "small", "y", 7)] * 40
    docs = spark.createDataFrame(rows, "doc_id long, source string, s string, mix_slot int")
    got = mixed(docs, {"big": 2, "": 1, "small": 1}, block_rows=10).collect()
    assert Counter((r["doc_id"], r["s"]) for r in got if r["mix_epoch"] == 0) == Counter((r[0], r[2]) for r in rows)
    blocks = {r["mix_slot"]: r["source"] for r in got}
    share = Counter(blocks.values())
    assert sorted(blocks) == list(range(len(blocks))) and abs(share["big"] - len(blocks) / 2) < 2 and abs(share[None] - len(blocks) / 4) < 2
    assert mixed(docs.limit(0)).count() == 0


def test_personal_data(spark):
    # Made-up people, addresses, numbers and keys.
    rows = [(1, "Mrs. Ada Moss met Mr Moss. Write to Ada.M@mail.test, or ada.m@mail.test!"), (2, "Call +1 (171) 555-2028 or 1-171-555-2028"), (3, None), (4, ""),
            (None, "token=" + "0a" * 20 + " from 10.1.2.3"), (5, "Г-жа Иванова, card 4264 6458 7207 4229 = 4264645872074229"), (6, "Version 3, page 12 of 2024."), (6, "Mr Moss")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = replace_personal_data(docs, "secret").collect()
    text = {r["text"] for r in got}
    joined = " ".join(t for t in text if t)
    for gone in ("Ada", "Moss", "mail.test", "2028", "0a0a", "10.1.2.3", "Иванова", "4264"):
        assert gone not in joined
    assert {None, "", "Version 3, page 12 of 2024."} <= text and len(got) == len(rows)
    mail = next(t for t in text if t and t.startswith("Mrs.")).split("Write to ")[1].rstrip("!").split(", or ")
    assert mail[0] == mail[1]
    card = next(t for t in text if t and "card" in t).split("card ")[1].split(" = ")
    assert card[0].replace(" ", "") == card[1] and card[0][4] == " "
    men = [t.split("Mr ")[1].split(".")[0] for t in text if t and "Mr " in t]
    assert len(men) == 2 and len(set(men)) == 1
    assert sorted(map(str, replace_personal_data(docs, "secret").collect())) == sorted(map(str, got))
    assert replace_personal_data(docs.limit(0), "secret").count() == 0


def test_further_mentions_of_a_name(spark):
    # Made-up people and a made-up key.
    rows = [(1, "Dr. Alice Johnson called. Johnson said that JOHNSON'S Key-sk-abcdefghijkl1234 was Alice’s, and Ms Johnson left."), (2, "Johnson Street is long.")]
    got = {r["doc_id"]: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "secret").collect()}
    words = got[1]["text"].split()
    first, last = words[1], words[2]
    assert got[1]["text"] == f"Dr. {first} {last} called. {last} said that {last.upper()}'S {words[8]} was {first}’s, and Ms {last} left."
    assert {first, last}.isdisjoint({"Alice", "Johnson"}) and words[8].startswith("Key-sk-") and "abcdef" not in words[8]
    assert got[1]["n_replaced"] == 6 and tuple(got[2]) == (2, rows[1][1], 0)


def test_forms_of_personal_data(spark):
    # Made-up addresses, numbers and people.
    gone = ["jürgen.müller@firma.de", "иванов@почта.рф", "030 1234567", "0171-5552028", "01 23 45 67 89", "2001:db8::8a2e:370:7334", "FE80:0:0:0:1:2:3:4A",
            "4845168114407329", "3782 822463 10005"]
    stays = ["1775433600000", "2024 2025 2026 2027", "12:30:45", "std::vector", "2024-01-05", "0.123 45678", "a@b"]
    people = "Mr O'Neil met Ms O’Neil."
    docs = spark.createDataFrame(list(enumerate([f"See {x}, please" for x in gone + stays] + [people])), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "secret").collect()}
    for i, old in enumerate(gone):
        new = got[i].text.removeprefix("See ").removesuffix(", please")
        assert got[i].n_replaced == 1 and new != old
        if "@" in old:
            assert not {old[:5], old[-5:]} & {new[:5], new[-5:]} and "ü" not in new and ("а" <= new[0] <= "я") == ("а" <= old[0] <= "я")
        else:
            assert [c for c in new if not c.isalnum()] == [c for c in old if not c.isalnum()] and len(new) == len(old) and new[0] == old[0] or ":" in old
            assert ":" not in old or set(new.lower()) <= set("0123456789abcdef:")
    for i in (7, 8):  # check digits by hand
        digits = [int(c) for c in got[i].text if c.isdigit()][::-1]
        assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    for i, text in enumerate(stays, len(gone)):
        assert (got[i].text, got[i].n_replaced) == (f"See {text}, please", 0)
    words = got[len(gone + stays)].text.split()
    assert words[1] == words[4].rstrip(".") and "Neil" not in words[1]


def test_benchmark_leaks(spark):
    asked = "A train leaves the old station at 60 km per hour and another one follows it after 3 hours at 90 km per hour when do they meet"
    changed = asked.replace("60", "40").replace("3", "2").replace("90", "70")
    boxes = "A box holds 12 pens and another box holds 12 pens too so how many pens do these boxes hold"
    filler = " ".join(f"w{i}" for i in range(40))
    docs = [(1, f"{filler} {asked} {filler}"), (2, f"{filler}\n{changed}? {filler}"), (3, filler), (4, None), (5, ""), (6, "A train leaves the old station"), (None, asked),
            (7, boxes.replace("12", "8")), (8, boxes.replace("12", "8", 1).replace("12", "9"))]
    items = spark.createDataFrame([(1, asked), (2, "too short"), (3, None), (4, boxes)], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contaminated(frame, items).collect()} == {(1, 1), (2, 1), (7, 4)}
    assert contaminated(frame, items.limit(0)).count() == 0 and contaminated(frame.limit(0), items).count() == 0


def test_benchmark_with_other_names(spark):
    apples = "Tom has 5 red apples in his bag. Tom gives 2 of them to his friend. How many apples does Tom have left?"
    longer = apples.replace("red apples", "red apples and pears")
    docs = [apples.replace("Tom", "Ben"), apples.replace("Tom", "Mary Ann").replace("5", "1 500"), apples.replace("Tom", "Ben", 1).replace("Tom", "Sam"),
            longer.replace("Tom", "Ben"), " ".join(reversed(apples.split())), "Exercise: " + apples.replace("Tom", "Dr. Ann Lee")]
    frame = spark.createDataFrame([(i, f"Here it comes. {t} And on it goes.") for i, t in enumerate(docs)], "doc_id long, text string")
    items = spark.createDataFrame([(1, apples)], "item_id long, text string")
    got = {r["doc_id"]: r["overlap"] for r in contaminated(frame, items).collect()}
    assert got[0] == got[1] == 1 and set(got) == {0, 1, 3, 5}


def test_benchmark_questions_without_a_window(spark):
    asked = ["What is the capital of France?", "What is 15% of 80?", "Add 1 2 3 4 5 6 7 8 9 10", "", None]
    docs = [f"Quiz: {asked[0]} Paris. And again: {asked[0]}", f"so {asked[1].lower()}", asked[2], "What is the capital of", "France? What is 15% of 81?", "Add 1 2 3 4 5 6 7 8 9 11"]
    items, frame = (spark.createDataFrame(list(enumerate(x)), f"{i} long, text string").coalesce(1) for x, i in ((asked, "item_id"), (docs, "doc_id")))
    assert sorted(map(tuple, contaminated(frame, items).collect())) == [(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0)]


@pytest.mark.parametrize("blocks", [1, 40])
def test_benchmark_in_blocks(spark, monkeypatch, blocks):
    monkeypatch.setattr("bidlens.llm.decontamination.BLOCK", blocks)
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(20)) for _ in range(4)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, "intro " + t + " end") for i, t in enumerate(texts[:3])], "doc_id long, text string")
    assert {(r[0], r[1]) for r in contaminated(docs, items).collect()} == {(0, 0), (1, 1), (2, 2)}

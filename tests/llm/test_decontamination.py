"""Benchmark items found in made-up documents, as they are and with other values; look-alikes are left alone."""

import random

from placeloom.llm.decontamination import decontaminate, leaks

ITEMS = [(1, "A farmer called Tom has 12 apples and gives Anna 5 apples, then Tom buys 7 km of rope. How many apples does Tom have now?"),
         (2, "Water boils at lower heat on high mountains because the air is thin."), (3, "too short"), (4, None), (None, "an item that has no id of its own at all"), (3, "")]


def filler(rng, n):
    return " ".join("".join(rng.choice("bcdfghklmn") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_leaks(spark):
    rng = random.Random(1)
    put = lambda text: f"{filler(rng, rng.randrange(90))} {text} {filler(rng, 50)}"
    other = ITEMS[0][1].replace("Tom", "Maria").replace("Anna", "Joe").replace("12", "1,250").replace("5", "40").replace("km", "miles")
    mixed = other.replace("Maria buys", "Joe buys")  # Tom can't be both Maria and Joe
    cases = [(put(ITEMS[0][1]), [1]), (put(other), [1]), (put(mixed), None), (ITEMS[1][1], [2]), (put(ITEMS[1][1] + "\n" + other), [1, 2]),
             (put(" ".join(ITEMS[0][1].split()[3:20])), [1]), (put("Water boils at lower heat"), None), (put("too short"), None), (None, None), ("", None), ("9 8 7 6 5 4 3 2 1 " * 30, None)]
    cases += [(put(ITEMS[1][1]), [2]) for _ in range(8)] + [(filler(rng, 400), None) for _ in range(20)]
    rows = [(i if i else None, text, "x") for i, (text, _) in enumerate(cases)] + [(1, cases[1][0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {(r.row.doc_id, r.row.text): r["items"] for r in leaks(docs, benchmark).collect()}
    assert got == {(i if i else None, text): items for i, (text, items) in enumerate(cases)}
    clean = decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(items is None for _, items in cases)


def found(spark, item, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    return [r["items"] == [1] for r in sorted(rows, key=lambda r: r.row.doc_id)]


def test_other_values(spark):
    rng, farmer = random.Random(2), ITEMS[0][1]
    days = "A boat needs 1 day to cross the lake and 3 days to sail back, so how long is the trip?"
    put = lambda text: f"{filler(rng, rng.randrange(40))}. {text} {filler(rng, 30)}"
    assert found(spark, farmer, [put(farmer.replace("Tom", "Mary Ann")), put(farmer.replace("12", "9").replace("5", "9")), put(farmer.replace("7 km", "7km")),
                                 put(farmer.replace("and gives", "and then gladly gives")), put(farmer.replace("Tom has 12", "Mary Ann has 12"))]) == [True] * 4 + [False]
    assert found(spark, days, [put(days.replace("1 day", "2 days").replace("3", "5"))]) == [True]


def test_short_items_at_any_place(spark):
    rng = random.Random(3)
    after = lambda text: [f"{filler(rng, n)}. {text} {filler(rng, 30)}" for n in range(1, 9)]
    assert all(found(spark, "water boils at lower heat", after("water boils at lower heat")))
    river = "the old stone bridge over this river was built by monks who came from far"
    assert all(found(spark, river, after(river.replace("was", "got"))))
    assert found(spark, "How tall is Mary Ann Lee?", after("How tall is Mary Ann Lee?") + after("How old is Mary Ann Lee?")) == [True] * 8 + [False] * 8


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert leaks(none, benchmark).count() == 0
    assert decontaminate(spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string"), benchmark.limit(0)).count() == 1

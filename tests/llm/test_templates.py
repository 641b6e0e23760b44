"""Benchmark leaks in documents made up for the tests."""

from velomart.llm.templates import find_leaks

QUESTION = ("A train leaves the old station at 9 and travels 120 miles before Anna Smith gets off; how many "
            "hours did the slow train need to travel 120 miles if it stopped twice?")
OTHER = "Why do the tides of the northern sea rise and fall twice within a single day, and who first explained it in full?"


def leaks(spark, docs, questions=((1, QUESTION), (2, OTHER), (3, None), (4, "too short"), (None, OTHER))):
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_id string, signature int"),
                       spark.createDataFrame(list(questions), "item_id long, text string"))
    return {(r.doc_id, r.item_id): (r.n_words, r.n_changed) for r in found.collect()}


def test_finds_exact_and_changed_questions(spark):
    changed = QUESTION.replace("120 miles", "75 km").replace("Anna Smith", "Bob").replace("9", "1,030")
    broken = QUESTION.replace("120", "75", 1)
    rows = [(10, "Some words before. " + QUESTION + " Some after."), (11, "x " * 30000 + changed), (12, broken),
            (13, OTHER.lower()), (13, OTHER.lower()), (14, QUESTION[:60]), (15, None), (16, ""), (17, "1 2 3 " * 50),
            (18, QUESTION + " " + OTHER), (19, "The old train was slow and nobody travelled to the station in the north.")]
    got = leaks(spark, [(*r, "x", 1) for r in rows])
    assert set(got) == {(10, 1), (11, 1), (13, 2), (18, 1), (18, 2)}
    assert got[10, 1][1] == 0 and got[11, 1][1] == 4 and got[13, 2] == (23, 0)


def test_finds_questions_full_of_numbers(spark):
    train = "A train travels 60 km in 2 hours and 90 km in 3 hours. How far in total?"
    parts = "Please add up all of these lengths now: 3 km, 4 m, 5 cm, 6 mm, 7 miles, 8 feet, 9 inches, 10 meters, 11 yards"
    docs = [(1, f"Solve this. {train} Write it down."), (2, train.replace("60", "70").replace("hours", "days")),
            (3, f"We said: {parts} and so on."), (4, "A train travels 60 km in 2 hours and then it stops."),
            (5, train.replace("90 km", "90 miles"))]
    got = leaks(spark, [(*d, "x", 1) for d in docs], [(1, train), (2, parts)])
    assert got == {(1, 1): (18, 0), (2, 1): (18, 2), (3, 2): (26, 0)}


def test_finds_questions_without_a_full_window(spark):
    capital, numbers = "What is the capital of the country?", "1 km, 2 m, 3 cm, 4 mm, 5 kg, 6 g, 7 mg"
    docs = [(1, f"He asked: {capital.lower()} Nobody knew."), (2, "What is the capital of the"), (3, "of the country? What is the capital"),
            (4, f"Add 9, {numbers} and 8."), (5, numbers.replace("4", "5")), (6, "Why?"), (7, capital), (7, capital)]
    got = leaks(spark, [(*d, "x", 1) for d in docs], [(1, capital), (2, numbers), (3, "why"), (4, ""), (5, "?")])
    assert got == {(1, 1): (7, 0), (7, 1): (7, 0), (4, 2): (14, 0), (6, 3): (1, 0)}


def test_empty_tables(spark):
    assert leaks(spark, []) == {}
    assert leaks(spark, [(1, QUESTION, "x", 1)], [(None, None)]) == {}

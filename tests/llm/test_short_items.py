"""Benchmark items of a few words: reported, but no reason to drop a document."""

from opslake.llm import decontamination

DOCS = [(1, "Yes. The answer came late in the evening."), (2, "They asked who wrote the book of songs, and left."),
        (3, "Nothing here."), (4, None), (5, "他说 水的沸点是多少度 然后走了")]


def dropped(spark, items):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    kept = {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()}
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    return {i for i, _ in DOCS} - kept, found


def test_short_items_are_reported_and_drop_nothing(spark):
    assert dropped(spark, ["Yes.", "The answer", None, ""]) == (set(), {(1, 0), (1, 1)})


def test_longer_items_drop_their_documents(spark):
    assert dropped(spark, ["Yes.", "Who wrote the book of songs", "水的沸点是多少度"]) == ({2, 5}, {(1, 0), (2, 1), (5, 2)})

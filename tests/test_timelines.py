"""Backlogs, ratings over time, review words, order documents and the sales cube."""

import pytest

from shopstar.plans import documents, review_text, timelines
from shopstar.sources.raw import RawTables


def test_an_order_is_overdue_after_its_promised_day(spark):
    times = "order_purchase_timestamp string, order_delivered_customer_date string, order_estimated_delivery_date string"
    late = ("1", "delivered", "2018-05-01 23:00:00", "2018-05-06 01:00:00", "2018-05-03 00:00:00")
    orders = spark.createDataFrame(
        [late, late, ("2", "delivered", "2018-05-02 01:00:00", "2018-05-02 09:00:00", "2018-04-01 00:00:00"),
         ("3", "delivered", "2018-05-08 01:00:00", "2018-05-09 09:00:00", None),
         ("4", "shipped", "2018-05-01 01:00:00", "2018-05-02 01:00:00", None)],
        f"order_id string, order_status string, {times}")
    rows = timelines.delivery_backlog_by_day_from(orders).orderBy("day").collect()
    assert [row.day.day for row in rows] == list(range(1, 10))
    assert [row.under_way for row in rows] == [1, 1, 1, 1, 1, 0, 0, 1, 0]
    assert [row.overdue for row in rows] == [0, 0, 0, 1, 1, 0, 0, 0, 0]
    assert [(row.purchased, row.delivered) for row in rows[:2]] == [(1, 0), (1, 1)]
    assert timelines.delivery_backlog_by_day_from(orders.limit(0)).count() == 0


def test_only_earlier_reviews_count_for_a_rating(spark):
    orders = spark.createDataFrame(
        [("a", "2018-05-01 00:00:00"), ("b", "2018-05-05 12:00:00"), ("b", "2018-05-05 12:00:00"),
         ("c", "2018-05-10 00:00:00"), ("d", "bad")], "order_id string, order_purchase_timestamp string")
    items = spark.createDataFrame([(o, s) for o, s in ["as", "as", "bs", "cs", "ct", "ds"]],
                                  "order_id string, seller_id string")
    reviews = spark.createDataFrame(
        [("a", 5, "2018-05-01 09:00:00"), ("b", 2, "2018-05-09 00:00:00"), ("d", 1, "2018-05-05 12:00:00"),
         ("a", None, "2018-05-01 09:00:00"), ("a", 3, None)],
        "order_id string, review_score int, review_answer_timestamp string")
    found = {(row.order_id, row.seller_id): (row.reviews_before, row.rating_before)
             for row in timelines.seller_rating_at_purchase_from(orders, items, reviews).collect()}
    assert found == {("a", "s"): (0, None), ("b", "s"): (1, 5.0), ("c", "s"): (3, 8 / 3), ("c", "t"): (0, None)}


def test_words_ignore_case_and_the_encoding_of_accents(spark):
    reviews = spark.createDataFrame(
        [(1, "Ótimo! ótimo 10/10", None), (5, "ÓTIMO", "J̌"), (5, None, "ǰ otimo"),
         (4, "10/10", ""), (None, "nada", None)],
        "review_score int, review_comment_title string, review_comment_message string")
    found = {row.word: tuple(row)[1:] for row in review_text.review_words_by_score_from(reviews).collect()}
    assert found == {"ótimo": (2, 3.0, 1, pytest.approx(1.5)), "ǰ": (2, 5.0, 0, 0.0),
                     "otimo": (1, 5.0, 0, 0.0)}


def test_documents_hold_every_row_of_their_orders(spark, odd):
    found = documents.order_documents(spark, odd)
    raw = RawTables(spark, odd)
    assert found.drop("items", "payments", "reviews").exceptAll(raw.orders.distinct()).count() == 0
    assert found.count() == raw.orders.select("order_id").distinct().count()
    for name in ("items", "payments", "reviews"):
        rows = raw.table(name)
        known = rows.join(raw.orders, "order_id", "left_semi").select(*rows.columns).distinct()
        unpacked = found.selectExpr("order_id", f"inline({name})").select(*rows.columns)
        assert unpacked.exceptAll(known).count() == 0 and known.exceptAll(unpacked).count() == 0


def test_documents_keep_texts_as_they_are(spark, scratch_dir):
    texts = [' "two\r\nlines" \\ \U0001f600 ', "", None]
    orders = spark.createDataFrame([("1", "not a time"), ("2", None)], "order_id string, bought string")
    notes = spark.createDataFrame([("1", 3 - n, text) for n, text in enumerate(texts)] + [("9", 1, "lost")],
                                  "order_id string, place int, text string")
    made = documents.order_documents_from(orders, notes=notes)
    documents.write_documents(made, f"{scratch_dir}/documents")
    first, second = documents.read_documents(spark, f"{scratch_dir}/documents", made).orderBy("order_id").collect()
    assert [tuple(note) for note in first.notes] == [(1, None), (2, ""), (3, texts[0])]
    assert first.bought == "not a time" and second.bought is None and second.notes == []

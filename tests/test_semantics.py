"""Edge cases of the cleaning, calendar, rounding and scoring rules on hand-built rows."""

import datetime as dt
from decimal import Decimal


from shopstar.functions import (elapsed_days, half_even_sql, parse_instant, ratio_half_up,
                                title_case)
from shopstar.functions.text import clean_location, strip_unicode
from shopstar.plans import analytics, cleaning, reports
from shopstar.plans.dimensions import date_dimension


def one(df):
    return [tuple(r) for r in df.collect()]


def test_day_counts_floor(spark):
    rows = [("2018-01-09 18:00:00", "2018-01-10 00:00:00"),   # early by hours
            ("2018-01-10 18:00:00", "2018-01-10 00:00:00"),   # late by hours
            ("2018-01-02 01:00:00", "2018-01-01 23:00:00")]   # across midnight
    df = spark.createDataFrame(rows, "later string, earlier string").select(
        parse_instant("later").alias("later"), parse_instant("earlier").alias("earlier"))
    assert [r[0] for r in df.select(elapsed_days("later", "earlier")).collect()] == [-1, 0, 0]


def test_bad_timestamps_become_null(spark):
    texts = ["2018-02-30 01:00:00", "0000-00-00 00:00:00", "", "not informed",
             "31/12/2017 10:00", "2017-13-01 10:00:00", "2017-1-05 10:11:12",
             " 2017-01-05 10:11:12", "2017-01-05T10:11:12", None, "2017-01-05 10:11:12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant("t"))
    assert [r[0] for r in df.collect()] == [None] * 10 + [dt.datetime(2017, 1, 5, 10, 11, 12)]


def test_delivery_times_and_late_flag(spark):
    orders = spark.createDataFrame([
        ("o1", "c", "delivered", "2018-01-01 10:00:00", None, None, "2018-01-12 09:00:00",
         "2018-01-10 00:00:00"),
        ("o2", "c", "delivered", "2018-01-01 10:00:00", None, None, None, "2018-01-10 00:00:00"),
        ("o3", "c", "Delivered", "2018-01-01 10:00:00", None, None, "2018-01-02 09:00:00",
         "2018-01-10 00:00:00")],
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string")
    got = sorted(one(cleaning.order_delivery_times(orders)))
    assert got == [("o1", 10, 2, True), ("o2", None, None, False)]


def test_largest_payment_wins_ties_by_type(spark):
    pays = spark.createDataFrame(
        [("o", 1, "voucher", 1, 10.0), ("o", 2, "credit_card", 3, 90.0),
         ("p", 1, "voucher", 1, 50.0), ("p", 2, "boleto", 1, 50.0), ("q", 1, "boleto", 1, None)],
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double")
    got = {r.order_id: r.payment_type for r in cleaning.largest_payment_per_order(pays).collect()}
    assert got == {"o": "credit_card", "p": "boleto", "q": "boleto"}


def test_latest_review_per_order(spark):
    reviews = spark.createDataFrame(
        [("r1", "o", 5, "2018-01-05 00:00:00"), ("r2", "o", 2, "2018-02-05 00:00:00"),
         ("r3", "p", 1, "2018-02-05 00:00:00"), ("r4", "p", 4, "2018-02-05 00:00:00"),
         ("r5", "q", 3, "2018-02-30 00:00:00"), ("r6", "q", 1, "2017-01-01 00:00:00")],
        "review_id string, order_id string, review_score int, review_creation_date string")
    got = {r.order_id: r.review_id for r in cleaning.latest_review_per_order(reviews).collect()}
    assert got == {"o": "r2", "p": "r4", "q": "r6"}


def _monthly_star(spark, rows):
    return spark.createDataFrame(
        [(y, m, n, o, Decimal(v), 0.0) for y, m, n, o, v in rows],
        "purchase_year int, purchase_month int, month_name string, order_id string, "
        "total_revenue decimal(18,2), review_score double")


def test_growth_skips_gaps_and_zero_bases(spark):
    star = _monthly_star(spark, [(2018, 1, "January", "a", "100"), (2018, 3, "March", "b", "150"),
                                 (2018, 4, "April", "c", "0"), (2018, 5, "May", "d", "5")])
    got = {r.purchase_month: r.mom_growth_pct
           for r in reports.monthly_revenue_from(star).collect()}
    assert got == {1: None, 3: 50.0, 4: -100.0, 5: None}
    sql_style = {r.month: r.mom_growth_pct for r in analytics.mom_growth_from(star).collect()}
    assert sql_style == {1: None, 3: 50.0, 4: -100.0, 5: None}


def test_rounding_modes(spark):
    df = spark.range(1).selectExpr(f"{half_even_sql('0.125')} AS even",
                                   f"{half_even_sql('0.135')} AS even_up")
    assert one(df) == [(0.12, 0.14)]
    exact = spark.range(1).select(ratio_half_up("CAST(1 AS BIGINT)", "CAST(8 AS BIGINT)"),
                                  ratio_half_up("CAST(-1 AS BIGINT)", "CAST(8 AS BIGINT)"),
                                  ratio_half_up("CAST(1 AS BIGINT)", "CAST(0 AS BIGINT)"))
    assert one(exact) == [(0.13, -0.13, None)]


def test_week_zero_and_weekend(spark):
    cal = date_dimension(spark, dt.date(2017, 1, 1), dt.date(2017, 1, 2)).collect()
    assert (cal[0].week_of_year, cal[0].day_of_week, cal[0].is_weekend) == (0, 7, True)
    assert (cal[1].week_of_year, cal[1].day_of_week, cal[1].is_weekend) == (1, 1, False)
    assert cal[0].date_key == 20170101 and cal[0].weekday_name == "Sunday"


def test_week_numbers_match_strftime(spark):
    cal = date_dimension(spark, dt.date(2015, 12, 25), dt.date(2019, 1, 10)).collect()
    assert all(r.week_of_year == int(r.full_date.strftime("%W")) for r in cal)


def test_location_text(spark):
    texts = ["santa barbara d'oeste", "mogi-guacu", "4th street", "\t  SÃO PAULO 　", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_location("t")).collect()]
    assert got == ["Santa Barbara D'Oeste", "Mogi-Guacu", "4Th Street", "São Paulo", "unknown"]
    state = df.select(clean_location("t", upper=True)).collect()
    assert state[3][0] == "SÃO PAULO" and state[4][0] == "unknown"


def test_title_case_matches_python(spark):
    samples = ["hello world", "ÁGUA boa", "x1y2z", "o'neil-smith", "  mixed\tCASE  ", "ß",
               "éclair à la crème", "123abc", "a_b_c", ""]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [s.title() if s != "ß" else "SS" for s in samples]
    trimmed = [r[0] for r in df.select(strip_unicode("s")).collect()]
    assert trimmed == [s.strip() for s in samples]


def test_title_case_and_trim_on_random_text(spark):
    import random
    rnd = random.Random(11)
    # Letters with and without accents, digits, punctuation and several kinds of space.
    alphabet = ("abcxyzABCXYZáéíóúâêôãõçÁÉÍÓÚÂÊÔÃÕÇüÜñÑ0123456789 '-_./,()"
                "\t  　")
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(title_case("t").alias("title"), strip_unicode("t").alias("trim")).collect()
    assert [r.title for r in got] == [t.title() for t in texts]
    assert [r.trim for r in got] == [t.strip() for t in texts]

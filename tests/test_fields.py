"""Field rules: messaging numbers, scores, spam scores and hand-typed dates."""


from leadloom.functions.dates import strict_date
from leadloom.functions.phones import messaging_number
from leadloom.operators.leads import lead_score, spam_score

PHONES = [
    ("0300-1234567", "923001234567"),
    ("+92 300 1234567", "923001234567"),
    ("3001234567", "923001234567"),
    ("9212345678", "9212345678"),
    ("0092 300 1234567", "920923001234567"),
    ("+1 202 555 0100", "12025550100"),
    ("n/a", None),
    ("", None),
    ("0300 1111111 / 0321 2222222", "92300111111103212222222"),
]


def test_messaging_numbers(spark):
    df = spark.createDataFrame([(p,) for p, _ in PHONES], "phone string")
    got = [r[0] for r in df.select(messaging_number("phone")).collect()]
    assert got == [want for _, want in PHONES]


def test_messaging_number_other_country_code(spark):
    df = spark.createDataFrame([("0201234567",), ("2012345678",)], "phone string")
    got = [r[0] for r in df.select(messaging_number("phone", "1")).collect()]
    assert got == ["1201234567", "12012345678"]


# name, phone, whatsapp, email -> score, spam score (website and category NULL)
SCORED = [
    ("Cafe", "0300-1234567", "923001234567", "hi@cafe.example", 80, 0),
    ("N/A", None, None, None, 0, 50),
    ("Cafe", None, None, "TEST@GMAIL.COM", 20, 10),
    ("Cafe", None, None, "no-at-sign", 20, 0),
    ("Cafe", "n/a", "923001234567", None, 60, 15),
    ("Demo", "11-111", None, "test+1@gmail.com", 50, 100),
    ("x", "", "", "", 0, 30),
    ("x", "0300-5555512", None, None, 30, 20),
]


def test_scores_and_spam_scores(spark):
    df = spark.createDataFrame(
        [(i, n, p, w, e, None, None) for i, (n, p, w, e, _, _) in enumerate(SCORED)],
        "id long, name string, phone string, whatsapp string, email string, website string, category string",
    )
    got = df.orderBy("id").select(lead_score().alias("s"), spam_score().alias("j")).collect()
    assert [(r.s, r.j) for r in got] == [(s, j) for *_, s, j in SCORED]


def test_score_caps_at_100(spark):
    df = spark.createDataFrame([("1", "2", "e@x.io", "w.io", "cafe")], "phone string, whatsapp string, email string, website string, category string")
    assert df.select(lead_score()).first()[0] == 100


def test_strict_dates(spark):
    texts = ["2026-08-05", "2026-02-30", "2026-8-5", "31/08/2026", "next week", "", None, "2026-08-05\n", " 2026-08-05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_date("t")).collect()]
    assert [str(g) if g else None for g in got] == ["2026-08-05"] + [None] * 8

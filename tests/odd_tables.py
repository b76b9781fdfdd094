"""A small market dataset covering edge cases. All data, including the deliberately corrupted text, is synthetic."""

import json
import random
from datetime import timedelta
from math import inf, nan
from pathlib import Path

from tests.support import day, parse_utc, write_tables

LEXICON = [
    ("good", 2.0, None, False, False, None),
    ("great", 3.0, None, False, False, None),
    ("gains", 1.5, None, False, False, "gain"),
    ("bad", -2.0, None, False, False, None),
    ("awful", -3.0, None, False, False, None),
    ("losses", -1.5, None, False, False, "loss"),
    ("loss", -1.5, None, False, False, "lose"),
    ("meh", 0.25, None, False, False, None),
    ("flat", 0.0, None, False, False, None),
    ("broken", nan, inf, False, False, None),
    ("🚀", 2.5, None, False, False, None),
    ("very", None, 0.5, False, True, None),
    ("barely", None, -0.25, False, False, None),
    ("not", None, None, True, True, None),
    ("isn't", None, None, True, False, None),
    ("the", None, None, False, True, "the"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\u00a0",
    "@only_a_mention https://x.example/a www.example.org",
    "@bobhttp://x.example",
    "@www. http:// HTTPS://UPPER.example",
    "Buy $ACME @bob #Rally##twice mid#word https://x.example/a!",
    "Wow - $ACME up! $ABCDEFG $acme",
    "isn't very (good), barely meh... NOT the flat broken bad 🚀",
    'line one\nline "two", back\\slash\r\nthree\rfour\\',
    "Café CAFÉ naïve\u3000Дорого 株価 https://x.example/\u00a0after",
    "\\N",
    "\\\\N",
    '"',
    "\r",
    "  padded  ",
    "#comment-like, with a comma",
    "acme (group) and B.X stock and $ACMEX",
    "very good losses " * 1500 + "Zeta Corp",
]

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "Invalid Date",
    "0000-00-00 00:00:00",
    "2022-02-30T10:00:00Z",
    "2022-01-05T24:00:00Z",
    "2022-01-05T10:00:60Z",
    "2022-01-05",
    "2022-01-05T10:00",
    " 2022-01-05T10:00:00",
    "2022-01-05T10:00:00Z\n",
    "2022-01-05T10:00:00ZZ",
    "2022-01-05T10:00:00+01:00Z",
    "2022-01-05T10:00:00+0100",
    "2022-01-05 23:59:59.9999994",
    "2022-01-06T02:00:00+05:30",
    "2022-01-05T22:00:00-05:00",
    "2022-03-13 02:30:00",
    "2022-11-06T04:28:00Z",
    "2017-12-31T23:59:59Z",
    "1969-12-31T23:58:30Z",
]

_SENTIMENT_WORDS = {
    "positive": ["good", "great", "gains"],
    "negative": ["bad", "awful", "losses"],
    "neutral": ["flat", "usual"],
}
_FILLER_WORDS = "the very not market today earnings outlook café price volume".split()
_FIRST_POST_ID = 10_000_000_000_000_001


def write(data_dir: Path) -> str:
    rng = random.Random(7)
    posts, labels = _make_posts(rng)
    return write_tables(
        data_dir,
        posts=posts,
        post_labels=labels,
        daily_bars=_make_bars(rng),
        quotes=_make_quotes(),
        watchlist=[
            ("ACME", ["$ACME", "Acme (Group)", "$acme", "", None, "$ACME", "CAFÉ"]),
            ("ACMEX", ["$ACMEX", "🚀"]),
            ("B.X", None),
            ("ZETA", ["zeta corp", "up"]),
            ("SILENT", []),
        ],
        provider_responses=_make_responses(),
        raw_files=_make_raw_files(),
        labelled_corpus=_make_corpus(rng),
        corpus_files=_make_corpus_files(),
        lexicon=LEXICON,
        predictions=_make_predictions(rng),
        run_reports=_make_reports(),
    )


def _make_sentence(rng: random.Random, sentiment: str) -> str:
    return " ".join(
        [
            *rng.choices(_FILLER_WORDS, k=rng.randint(0, 4)),
            *rng.choices(_SENTIMENT_WORDS[sentiment], k=rng.randint(1, 2)),
        ]
    )


def _make_posts(rng: random.Random) -> tuple[list, list]:
    post_specs = [
        ("ACME", text, "2022-01-04T09:31:00Z", "positive") for text in EDGE_CASE_TEXTS
    ]
    post_specs += [
        ("B.X", "$B.X looks good", created_at, "negative")
        for created_at in EDGE_CASE_TIMESTAMPS
    ]
    for symbol in ("ACME", "B.X", "NOBARS"):
        for _ in range(150):
            sentiment = rng.choice(list(_SENTIMENT_WORDS))
            post_specs.append(
                (
                    symbol,
                    f"${symbol} {_make_sentence(rng, sentiment)}",
                    f"{day(rng.randrange(200))} 12:00:00",
                    sentiment,
                )
            )
        for minute in range(-15, 15):
            for _ in range(rng.choice([0, 1, 2, 5, 14])):
                sentiment = rng.choice(
                    [
                        "positive" if minute % 12 < 6 else "negative",
                        "neutral",
                        "positive",
                    ]
                )
                created_at = parse_utc("2022-04-01T00:00:00") + timedelta(
                    minutes=minute, seconds=rng.randrange(60)
                )
                post_specs.append(
                    (
                        symbol,
                        _make_sentence(rng, sentiment),
                        created_at.isoformat(),
                        sentiment,
                    )
                )
    posts, labels = [], [(7, "ACME", "positive")]
    for post_id, (symbol, text, created_at, sentiment) in enumerate(
        post_specs, _FIRST_POST_ID
    ):
        fetched_at = parse_utc("2022-08-01T00:00:00") + timedelta(
            minutes=rng.randrange(5_000)
        )
        post = (
            post_id,
            symbol,
            text,
            created_at,
            rng.choice(["en", "EN", None]),
            rng.choice([0, 3, None]),
            1,
            0,
            None,
            fetched_at,
        )
        posts += [post] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.1:
            posts.append((post_id, "OTHER", *post[2:]))
            labels.append((post_id, "OTHER", "negative"))
        if rng.random() < 0.05:
            posts.append(
                (
                    post_id,
                    symbol,
                    "edited: $ACMEX",
                    "2022-04-01T00:02:00Z",
                    *post[4:-1],
                    fetched_at + timedelta(1),
                )
            )
        label = (
            sentiment
            if rng.random() < 0.9
            else rng.choice([None, "", "Positive", "negative "])
        )
        labels += [(post_id, symbol, label)] * rng.choice([0, 1, 1, 1, 1, 2])
    return posts, labels


def _make_bars(rng: random.Random) -> list:
    bars = []
    for symbol, num_days in (("ACME", 1_100), ("B.X", 330), ("SHORT", 30), ("ONE", 1)):
        close = 50.0
        for offset in range(num_days):
            halted = 100 <= offset < 135
            open_, close = close, (
                close if halted else round(close * (1 + rng.gauss(0, 0.015)), 2)
            )
            spread = 0 if halted else round(rng.random(), 2)
            volume = 0.0 if halted else 50.0 * rng.randint(100, 4_000)
            ohlcv = [
                open_,
                max(open_, close) + spread,
                min(open_, close) - spread,
                close,
                volume,
            ]
            if rng.random() < 0.05:
                bars.append((symbol, day(offset), *ohlcv))
            if rng.random() < 0.03:
                ohlcv[rng.randrange(5)] = rng.choice([None, nan, inf, -inf, 0.0, -1.0])
            if rng.random() < 0.97 or num_days == 1:
                bars.append((symbol, day(offset), *ohlcv))
    bars += [("VOID", day(offset), None, nan, None, None, None) for offset in range(3)]
    bars += [
        ("LATE", day(offset), 1.0, 2.0, 1.0, close, None)
        for offset, close in enumerate([None, 100, 102, 102, 100.98])
    ]
    return [(load_id, *bar) for load_id, bar in enumerate(bars)]


def _make_quotes() -> list:
    prices = [
        (102, 100),
        (101.9, 100),
        (9.8, 10),
        (5, 0),
        (nan, 1),
        (None, 1),
        (3, inf),
        (3, 2),
        (3.1, 2),
        (0, 4),
        (0, 0),
    ]
    quotes = [
        (
            "ACME",
            parse_utc("2022-04-01T00:00:00") + timedelta(minutes=i),
            price,
            nan,
            1.0,
            1.0,
            prev_close,
            i,
            [None, nan, 7.0][i % 3],
        )
        for i, (price, prev_close) in enumerate(prices)
    ]
    boundary_quotes = [
        ("B.X", parse_utc(timestamp), 2.0, 2.0, 1.0, 1.0, 1.0, 0, 1.0)
        for timestamp in ("2022-03-30T00:00:00", "2022-03-31T12:00:00")
    ]
    return [
        *quotes,
        *quotes[:3],
        *boundary_quotes,
        ("SHORT", parse_utc("2022-04-01T00:00:00"), nan),
    ]


def _make_corpus(rng: random.Random) -> list:
    targets = {"negative": 0, "neutral": 2, "positive": 4}
    messages = [
        (targets[sentiment], _make_sentence(rng, sentiment))
        for sentiment in rng.choices(list(targets), [4, 1, 5], k=240)
    ]
    messages += [(rng.choice([0, 4]), text) for text in EDGE_CASE_TEXTS * 2]
    messages += [(target, "good but odd") for target in (None, 1, -1)]
    return [
        {"row_id": row_id, "target": target, "text": text}
        for row_id, (target, text) in enumerate(messages, -2)
    ]


def _make_corpus_files() -> list:
    numeric_label_csv = (
        '"4","1","d","q","u","jalapeño, ""hot""\r\nand back\\slash\\"\r\n'
        '0,2,d,q,u, unquoted 5" disk \n"2","3","d","","u",""\n"3","4","d","q","u","odd target"\n'
        '"0","5","short"\n"0","6","d","q","u","one","too many"\n" 4","7","d","q","u","padded"\n2,8,,,,last'
    )
    string_label_csv = 'text,label\n"two\nlines 🚀",positive\nplain,Negative\nno label,\n,neutral\nalone\n" ",negative\n'
    return [
        ("sets/corpus_1.csv", numeric_label_csv.encode("latin-1")),
        ("corpus_2.csv", b'4,1,d,q,u,"' + b'long, ""quoted"" ' * 20_000 + b'"'),
        ("sets/train_1.csv", string_label_csv.encode()),
        ("sets/train_2.csv", b"text,label"),
        ("sets/train_3.csv", b""),
        ("sets/corpus_3.csv", None),
        ("corpus_sets/other.csv", string_label_csv.encode()),
    ]


def _make_raw_files() -> list:
    def serialize_posts(posts: dict) -> str:
        return json.dumps(
            {"metadata": {"total_tweets": "?"}, "tweets": posts}, indent=2
        )

    post = {
        "id": _FIRST_POST_ID,
        "text": 'good "news" 🚀',
        "created_at": "2022-01-03T09:31:00Z",
        "like_count": 2,
        "x": [1],
    }
    variants = [
        post,
        post,
        post | {"id": "7"},
        post | {"id": "007"},
        post | {"id": None},
        {},
        post | {"id": 10**24},
    ]
    posts_json = serialize_posts(
        {"ACME": variants, "B.X": [post | {"lang": "en"}], "QUIET": []}
    )
    bars_csv = (
        "date,symbol,open,high,low,close,volume\n2022-01-03,ACME,1,2,0.5,1.5,100\n\n"
        "2022-01-03 23:00:00-05:00,ACME,1e1,NaN,inf,,n/a\n2022-02-30,ACME,1d,-.5,+2.,1e999,0x10\n"
        "2022-01-04,,1,1,1,1,1\n2022-01-05,B.X,1\n"
    )
    reordered_csv = 'note,close,"symbol",date\r\n"a, ""b""\nc",2.5,"B.X",2022-01-03\r\n'
    files = [
        ("raw/a/tweets_raw_2.json", 1, serialize_posts({"OLD": [post]})),
        ("raw/a/tweets_raw_1.json", 2, posts_json),
        ("raw/a/stock_data_1.csv", 1, reordered_csv),
        ("raw/a/stock_data_2.csv", 1, bars_csv),
        ("raw/a/old_stock_data_3.csv", 9, bars_csv),
        ("raw/quiet/tweets_raw_1.json", 1, serialize_posts({"ACME": []})),
        ("raw/quiet/stock_data_1.csv", 1, bars_csv),
        ("raw/bare/tweets_raw_1.json", 1, "{}"),
        ("raw/bare/stock_data_1.csv", 1, reordered_csv),
        ("raw/invalid_posts/tweets_raw_1.json", 1, serialize_posts({"ACME": [{}]})),
        ("raw/invalid_posts/stock_data_1.csv", 1, bars_csv),
        ("raw/cut/tweets_raw_1.json", 1, posts_json),
        ("raw/cut/tweets_raw_2.json", 2, posts_json[:-2]),
        ("raw/cut/tweets_raw_3.json", 1, posts_json + " trailing"),
        ("raw/cut/tweets_raw_4.json", 1, f"[{posts_json}]"),
        ("raw/cut/tweets_raw_5.json", 1, None),
        ("raw/cut/tweets_raw_6.json", 1, posts_json + ',"metadata":{"n":1}'),
        ("raw/cut/stock_data_1.csv", 1, bars_csv),
        (
            "raw/stray/tweets_raw_1.json",
            1,
            serialize_posts({"ACME": [post, "stray", post], "B.X": "rate limited"}),
        ),
        ("raw/stray/stock_data_1.csv", 1, bars_csv),
        ("raw/no_dump/stock_data_1.csv", 1, None),
        ("raw/no_dump/Tweets_raw_1.json", 1, posts_json),
        ("tweets_raw_top.json", 1, posts_json),
        ("stock_data_top.csv", 1, ""),
    ]
    return [
        (path, parse_utc(f"2022-01-0{modified_day}T00:00:00"), content)
        for path, modified_day, content in files
    ]


def _make_responses() -> list:
    bar = {
        "1. open": "1.0",
        "2. high": "2",
        "3. low": "0.5",
        "4. close": "1.5000",
        "5. volume": "10",
    }
    daily_json = json.dumps(
        {
            "Meta": {"Note": "nested"},
            "Time Series (Daily)": {str(day(n)): bar for n in (2, 3, 2_000)},
        }
    )
    duplicate_key_template = json.dumps(
        {"Time Series (Daily)": {"2022-01-03": bar, "again": bar | {"2. high": "3"}}}
    )
    array_payload = {
        "s": "ok",
        "t": [1641168000, None, 1641254400, 1641254401, 1],
        "c": [1, 2, None, 4.5],
        "o": [None],
        "v": None,
    }
    record = {
        "Date": "2022-01-03 23:00:00-05:00",
        "Datetime": "2022-01-03T23:00:00-05:00",
        "Open": 1,
        "Close": 2.5,
    }
    records = [
        {"Date": "soon"},
        7,
        record,
        record | {"Close": None, "High": "3"},
        record | {"Date": "2017-12-29"},
    ]
    article = {
        "id": 1,
        "datetime": 1641168000,
        "headline": "Made-up news",
        "source": None,
    }
    articles = [
        article,
        article,
        *[
            article | {"datetime": t}
            for t in (None, 1641167999, 1641859199, 1641859200)
        ],
    ]
    responses = [
        (
            "primary",
            "daily",
            "ACME",
            None,
            duplicate_key_template.replace("again", "2022-01-03"),
        ),
        ("primary", "daily", "ACME", None, daily_json),
        ("primary", "daily", "ACME", None, daily_json[:-1]),
        ("primary", "daily", "ACME", None, daily_json + "}"),
        *[
            ("primary", "daily", "ACME", None, daily_json + suffix)
            for suffix in (',"Note":"limit"', ",1", "]", ',"x"] tail')
        ],
        ("fallback", "daily", "NONE", None, '[1],"x":2'),
        ("primary", "daily", "ACME", None, daily_json.replace('"', "'")),
        ("primary", "daily", "B.X", None, daily_json.replace('"10"', '"NaN"', 1)),
        (
            "primary",
            "daily",
            "B.X",
            None,
            daily_json.replace("2022-01-04", "2022-13-04"),
        ),
        (
            "primary",
            "daily",
            "B.X",
            None,
            daily_json.replace('"Meta"', '"Information"'),
        ),
        ("primary", "daily", "B.X", None, {"Time Series (Daily)": {"2017-01-03": bar}}),
        ("primary", "daily", "NONE", None, {"Note": None, "Information": "later"}),
        (
            "primary",
            "daily",
            "NONE",
            None,
            {"Note": "slow down", "Error Message": "bad"},
        ),
        ("primary", "daily", "NONE", None, {"error": "not this provider's key"}),
        (
            "primary",
            "intraday",
            "ACME",
            "15min",
            {"Time Series (15min)": {"2022-01-03 09:45:00": bar}},
        ),
        (
            "primary",
            "intraday",
            "ACME",
            None,
            {"Time Series (5min)": {"2022-01-03 09:45:00": bar}},
        ),
        (
            "primary",
            "indicator",
            "ACME",
            "SMA",
            {"SMA": {"2022-01-03": "1.5", "2022-01-04": 2}},
        ),
        (
            "primary",
            "indicator",
            "ACME",
            "SMA",
            {"SMA": {"2022-01-03": "1.5", "2022-01-04": True}},
        ),
        ("primary", "indicator", "ACME", "EMA", {"SMA": {"2022-01-03": 1}}),
        (
            "primary",
            "profile",
            "ACME",
            None,
            {"Symbol": None, "Name": "Acme", "Industry": None},
        ),
        (
            "primary",
            "profile",
            "ACME",
            None,
            {"Extra": {"Symbol": "ACME"}, "name": "Acme"},
        ),
        (
            "secondary",
            "profile",
            "ACME",
            None,
            {"name": "Acme", "Name": "x", "industry": "Anvils"},
        ),
        ("secondary", "profile", "ACME", None, {"name": "Acme", "error": 5}),
        ("fallback", "profile", "ACME", None, {"name": "Acme", "Symbol": "ACME"}),
        ("secondary", "daily", "ACME", None, array_payload),
        ("secondary", "daily", "B.X", None, array_payload),
        ("secondary", "daily", "NONE", None, array_payload | {"s": "no_data"}),
        ("secondary", "daily", "NONE", None, array_payload | {"error": "limit"}),
        ("secondary", "intraday", "ACME", "5min", {"s": "ok", "t": [1]}),
        ("secondary", "news", "ACME", None, [article]),
        ("secondary", "news", "ACME", None, ["stray", *articles]),
        ("secondary", "news", "ACME", None, {"articles": articles}),
        ("secondary", "news", "B.X", None, articles),
        ("secondary", "news", "B.X", None, []),
        ("fallback", "daily", "SHORT", None, records),
        ("fallback", "intraday", "SHORT", "5min", records),
        ("fallback", "daily", "NONE", None, record),
        *[
            ("fallback", "daily", "NONE", None, text)
            for text in (None, "", "5", '"text"', "<html>", " [] ", "{},{}")
        ],
    ]
    fetched_at = parse_utc("2022-01-10T23:59:00")
    return [
        (
            response_id,
            *request,
            fetched_at,
            json.dumps(payload) if isinstance(payload, (dict, list)) else payload,
        )
        for response_id, (*request, payload) in enumerate(responses)
    ]


def _make_predictions(rng: random.Random) -> list:
    def maybe_corrupt(value):
        return (
            value
            if rng.random() < 0.9
            else rng.choice([None, nan, inf, 0.0, -0.0, 7.0])
        )

    rows = []
    for symbol in ["ACME"] * 120 + ["B.X"] * 15 + ["ONE"]:
        timestamp = parse_utc("2022-01-01T00:00:00") + timedelta(
            hours=rng.randrange(40)
        )
        y_true = rng.randrange(2)
        price = rng.choice([0.0, 10.0, 10.5, 11.0])
        probabilities = [
            maybe_corrupt(round(rng.random(), 1))
            for _ in range(rng.choice([5, 5, 5, 4]))
        ]
        rows += [
            (
                "coin",
                "direction",
                symbol,
                timestamp,
                *map(maybe_corrupt, (y_true, rng.randrange(2), round(rng.random(), 2))),
            ),
            ("always_up", "direction", symbol, timestamp, 1.0, 1.0, 1.0),
            (
                "dice",
                "five_class",
                symbol,
                timestamp,
                maybe_corrupt(rng.randrange(4)),
                rng.randrange(5),
                None,
                probabilities,
            ),
            (
                "drift",
                "close",
                symbol,
                timestamp,
                maybe_corrupt(price),
                maybe_corrupt(price + rng.randrange(-1, 2)),
            ),
            (
                "still",
                "close",
                symbol,
                timestamp,
                0.1,
                0.1 if symbol == "ACME" else 0.2,
            ),
        ]
    return [(prediction_id, *row) for prediction_id, row in enumerate(rows)]


def _make_reports() -> list:
    run = {"symbol": "ACME", "model_type": "forest", "accuracy": 0.8, "auc_score": 0.6}
    importances = {
        "b": 0.5,
        "a": 0.5,
        "Z": 0.5,
        "text": "0.9",
        "low": -3,
        "none": None,
        "c": 0,
        "d": 0.1,
    }
    candidates = {
        "zeta": {"accuracy": 0.7, "f1": "high"},
        "alpha": {"accuracy": 0.7, "cv_std": 0},
        "text": {"accuracy": "0.9"},
    }
    forecasts = [
        {"symbol": "A", "rmse": 1},
        {"status": "failed"},
        {"symbol": "A", "rmse": 2.5},
        {"symbol": None, "RMSE": 1},
    ]
    reports = [
        (
            "classification",
            {"results": candidates | {"scalar": 5, "a.b": {"accuracy": True}}},
        ),
        ("classification", {"results": {"useless": {"accuracy": 0}}}),
        ("classification", {"results": [{"accuracy": 1}]}),
        ("classification", json.dumps({"results": candidates})[:-1]),
        ("text_model", {"accuracy": 0.75, "f1_weighted": 0.7, "f1": 0.1}),
        ("text_model", {}),
        ("text_model", [{"accuracy": 1}]),
        ("forecast", forecasts),
        ("forecast", {"symbol": "A"}),
        ("other", run),
        ("symbol_model", None),
        ("symbol_model", run | {"accuracy": 0.99}),
        ("symbol_model", run | {"feature_importance": importances}),
        (
            "symbol_model",
            run | {"symbol": "AAA", "status": "success", "auc_score": None},
        ),
        ("symbol_model", run | {"symbol": "B.X", "status": "failed"}),
        ("symbol_model", run | {"model_type": "linear", "status": None}),
        ("symbol_model", run | {"model_type": "weak", "accuracy": 0.5, "status": "ok"}),
        ("symbol_model", run | {"model_type": "unscored", "accuracy": "0.9"}),
        ("symbol_model", {"symbol": 5, "feature_importance": {"only": 1}}),
    ]
    return [
        (
            report_id,
            kind,
            parse_utc("2022-01-01T00:00:00"),
            json.dumps(body) if isinstance(body, (dict, list)) else body,
        )
        for report_id, (kind, body) in enumerate(reports)
    ]

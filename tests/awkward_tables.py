"""Generators for small input tables with a high proportion of edge cases.

All data is synthetic, including the malformed CSV and JSON.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from moodatlas.sources.post_files import FILE_COLUMNS

FEEDS = ["ukraine", "russia"]
VIEWS = ["overall", *FEEDS]
COUNTRIES = [
    "Niger",
    "Nigeria",
    'Côte, "Sud"',
    "A+B 100%",
    "Chile ",
    " ",
    "country",
    "#x=[1]",
]
CITIES = ["Arica", "San_José", " Port "]
DAYS = [date(2022, 3, day) for day in (2, 3, 13, 14, 15, 20, 21, 25)]
BAD_DATES = [
    None,
    "",
    "2022-02-30",
    "2022-3-9",
    "2022-03-14 10:00",
    "2022-03-14\n",
    "0000-01-01",
]
GOOD_TIMES = ["23:59:59", "1:2:3", "09:05:00", "9:05:00"]
BAD_TIMES = [None, "", "24:00:00", "12:00", "12:00:60", "12:00:00\n", " 1:2:3", "١:٢:٣"]
BAD_PLACES = [None, "", "False", "Falsetto", "FALSE", "chile", "Åland", "[]", "Z\nz"]
LINKS = [None, "", "a", "A", "a ", "b", "c", "d"]
COUNTS = [None, -4, 0, 1, 7, 10**12]
TAGS = [
    "Ukraine",
    "kyiv_putin",
    "Peace",
    "news",
    "oil",
    "gas",
    "É",
    "a b",
    "",
    *"stuvwxyz",
]
NUMBERS = [
    "0.9",
    "0.5",
    "0.1",
    " 3.0E-4 ",
    "-.5",
    "+2.",
    "1e999",
    "1d",
    "0x1p0",
    "NaN",
    "",
    None,
]
WORDS = [
    *"peace hope war fear both the and oil gas Kyiv UKRAINE ukrainian prussian Putin 2022".split(),
    *[
        "Russian army",
        "ukranian  army",
        "@kyiv",
        "@",
        "a@b.example",
        "&amp;",
        "&amp",
        "&amp@x",
    ],
    *[
        "http://x.example/russia",
        "http://",
        "HTTP://Y",
        "war😀peace",
        "中文",
        "Київ",
        "e\u0301",
    ],
    *[
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r\n",
        "\r",
        "\t",
        "\xa0",
        "\u2028",
        "\x00",
        "",
        "it's",
        "m²",
    ],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "country_posts": _with_duplicates(
            rng, [_random_country_post(rng) for _ in range(500)]
        ),
        "city_posts": [
            _random_hit(rng) | {"ingest_seq": seq} for seq in _unique_ids(rng, 600)
        ],
        "post_archive": [
            _random_archived_post(rng, post_id) for post_id in _unique_ids(rng, 300)
        ],
        "raw_files": _random_raw_files(rng),
        "model_annotations": _with_duplicates(
            rng, [_random_annotations(rng, n) for n in range(5, 70)]
        ),
        "labeled_posts": [
            _random_labeled_post(rng, label_id) for label_id in range(200)
        ],
        "store_documents": [
            _random_document(rng, doc_id) for doc_id in _unique_ids(rng, 1500)
        ],
        "api_responses": [
            _random_response(rng, response_id) for response_id in range(120)
        ],
        "cities": [_random_city(rng, city_id) for city_id in range(30)],
        "country_manifest": [
            {"country": name} for name in [None, "", "niger", *COUNTRIES[1:] * 2]
        ],
        "lexicon": _make_lexicon(),
        "stop_words": [
            {"word": word} for word in [None, "", "the", "the", "And", "oil ", "it's"]
        ],
    }


def _unique_ids(rng: Random, n: int) -> list[int]:
    return rng.sample(range(-n, 10 * n), n)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _biased_choice(rng: Random, common_values: list, rare_values: list):
    return rng.choice(common_values if rng.random() < 0.8 else rare_values)


def _random_tweet(rng: Random) -> str | None:
    return _biased_choice(
        rng, [" ".join(rng.choices(WORDS, k=8))], [None, "", "  ", "a b", "😀  "]
    )


def _content(rng: Random) -> dict:
    tags = rng.choices(TAGS, k=_biased_choice(rng, [0, 1], [0, 1, 2, 2, 2, 2, 3]))
    return {
        "username": rng.choice([None, "", "ann", "Ann", "bo"]),
        "author_name": rng.choice([None, ' "Bo", \\']),
        "tweet": _random_tweet(rng),
        "lang": _biased_choice(rng, ["en"], [None, "", "EN", "en ", "fr"]),
        "hashtags": _biased_choice(
            rng, [str(tags)], [None, "", "False", "['open", "'a''b' c'"]
        ),
        "replies_count": rng.choice(COUNTS),
        "retweets_count": rng.choice(COUNTS),
        "likes_count": rng.choice(COUNTS),
        "link": rng.choice(LINKS),
    }


def _random_hit(rng: Random) -> dict:
    day = rng.choice(DAYS)
    country = _biased_choice(rng, COUNTRIES[:3], COUNTRIES)
    return _content(rng) | {
        "feed": rng.choice(FEEDS),
        "country": country,
        "city": _biased_choice(rng, CITIES[:1], CITIES),
        "batch_date": day,
        "post_id": _biased_choice(rng, list(range(60)), [None]),
        "post_date": _biased_choice(rng, [day.isoformat()], ["1582-10-04", *BAD_DATES]),
        "post_time": _biased_choice(rng, GOOD_TIMES, BAD_TIMES),
        "near": _biased_choice(rng, [country], BAD_PLACES),
    }


def _random_timestamp(rng: Random, day: date) -> datetime:
    microseconds = rng.choice([0, 86_399_999_999, rng.randrange(86_400_000_000)])
    return datetime(day.year, day.month, day.day) + timedelta(microseconds=microseconds)


def _random_country_post(rng: Random) -> dict:
    row = _random_hit(rng)
    delay = timedelta(days=rng.choice([-1, 1, 1, 2, 9]))
    return row | {"arrived_at": _random_timestamp(rng, row["batch_date"] + delay)}


def _random_archived_post(rng: Random, post_id: int) -> dict:
    return _content(rng) | {
        "post_id": post_id,
        "created_at": _random_timestamp(rng, rng.choice(DAYS)),
        "city_id": _biased_choice(rng, list(range(12)), [None, 999]),
    }


def _random_city(rng: Random, city_id: int) -> dict:
    return {
        "city_id": city_id,
        "city_rank": rng.randrange(5),
        "city_ascii": _biased_choice(rng, CITIES, [None, ""]),
        "country": _biased_choice(rng, COUNTRIES, [None, ""]),
        "population": rng.choice([None, 0, -1, 150_000, 2_000_000]),
    }


def _random_annotations(rng: Random, post_id: int) -> dict:
    def random_annotation() -> dict | None:
        keys = rng.sample(
            ["sentence", "positive", "negative", "Positive"], rng.randint(1, 4)
        )
        metadata = [(key, rng.choice(NUMBERS)) for key in keys]
        empty_annotations = [None, {"metadata": None}, {"metadata": []}]
        return _biased_choice(rng, [{"metadata": metadata}], empty_annotations)

    post_annotations = [random_annotation() for _ in range(rng.randrange(4))]
    return {
        "post_id": post_id,
        "annotations": _biased_choice(rng, [post_annotations], [None]),
    }


def _random_labeled_post(rng: Random, label_id: int) -> dict:
    return {
        "label_id": label_id,
        "tweet": _random_tweet(rng),
        "label": _biased_choice(
            rng, ["positive", "negative"], [None, "neutral", "Positive"]
        ),
        "holdout": rng.random() < 0.25,
    }


def _make_lexicon() -> list[dict]:
    entries = [
        ("peace", 1),
        ("peace", 2),
        ("hope", 3),
        ("war", -1),
        ("fear", -2),
        ("київ", 1),
    ]
    entries += [
        ("both", 1),
        ("both", -1),
        ("oil", 0),
        ("gas", None),
        (None, 1),
        ("", -1),
    ]
    entries += [
        ("Putin", -1),
        ("the ", 1),
        ("russian army", -1),
        ("it's", 1),
        ("${x}\\", 1),
    ]
    return [{"term": term, "polarity": polarity} for term, polarity in entries]


def _random_stored_date(rng: Random) -> str | None:
    day = (date(2022, 3, 1) + timedelta(days=rng.randrange(27))).isoformat()
    return _biased_choice(rng, [day, f"{day}T00:00:00.000Z"], BAD_DATES)


def _random_document(rng: Random, doc_id: int) -> dict:
    return {
        "doc_id": doc_id,
        "view_name": rng.choice(VIEWS),
        "location": _biased_choice(
            rng, COUNTRIES, [None, "", "a\\b\n😀", f"Rare {doc_id % 40}"]
        ),
        "doc_date": _random_stored_date(rng),
        "sentiment": _biased_choice(
            rng, [rng.uniform(0.45, 0.55)], [None, None, 0.0, 1.0, 1e-7]
        ),
        "post_count": rng.choice([*COUNTS, 5, 20, 30]),
    }


def _random_response(rng: Random, response_id: int) -> dict:
    invalid_values = [None, True, "5", 2.0, 1e40, 2**63, [], {"count": 1}]

    def random_point():
        fields = {
            "location": _biased_choice(rng, COUNTRIES, invalid_values),
            "date": _biased_choice(rng, [_random_stored_date(rng)], invalid_values),
            "sentiment": _biased_choice(rng, [0, -3, rng.random()], invalid_values),
            "count": _biased_choice(rng, [0, -1, 2**63 - 1], invalid_values),
            "Count": 3,
        }
        sampled_fields = dict(rng.sample(list(fields.items()), rng.randint(4, 5)))
        return _biased_choice(rng, [sampled_fields], invalid_values)

    points = [random_point() for _ in range(rng.randrange(4))]
    payload = json.dumps({"documentResponse": points}, indent=rng.choice([None, 1]))
    malformed = [
        None,
        "",
        "<html>",
        payload[:-1],
        payload + "]",
        payload + ",1",
        payload * 2,
        f"[{payload}]",
    ]
    wrong_schema = [
        "null",
        "7",
        "{}",
        '{"documentResponse": null}',
        '{"documentResponse": "[]"}',
    ]
    return {
        "response_id": response_id,
        "view_name": rng.choice(VIEWS),
        "fetched_at": _random_timestamp(rng, DAYS[0]),
        "http_status": _biased_choice(rng, [200], [200, 500, None]),
        "payload": (
            payload if rng.random() < 0.6 else rng.choice(malformed + wrong_schema)
        ),
    }


def format_csv_line(fields: list[str]) -> str:
    """Format a CSV record, quoting only fields that contain a comma, quote or line feed."""

    def quote_field(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"' if set(field) & set(',"\n') else field
        )

    return ",".join(map(quote_field, fields)) + "\n"


def random_csv_text(rng: Random, n_records: int) -> str:
    """Generate collector CSV content with a random column layout and some malformed records."""
    header = rng.sample(
        [*FILE_COLUMNS, "topic", "ID", "a,b"], rng.choice([3, 14, 16, 16])
    )
    lines = [format_csv_line(header)]
    for _ in range(n_records):
        row = _random_hit(rng)
        values = row | {
            "id": _biased_choice(
                rng, ["", "007", "1", "2", str(2**63 - 1)], ["4.0e+12", "-1", "1\n"]
            ),
            "date": row["post_date"],
            "time": row["post_time"],
            "language": row["lang"],
            "likes_count": rng.choice(
                ["3", "3.0", "3.00", "1.2K", " 3", ".0", str(2**63)]
            ),
        }
        fields = [str(values.get(name) or "") for name in header]
        lines.append(
            format_csv_line(
                _biased_choice(rng, [fields], [fields[:-1], [*fields, ""], [], [" "]])
            )
        )
    return "".join(lines).removesuffix(rng.choice(["", "", "\n"]))


def _random_raw_files(rng: Random) -> list[dict]:
    paths = {
        "notes.txt",
        "UPPER.CSV",
        "_hidden/.odd:%25%3A.csv",
        "russia_X__2022-03-02_tweets.csv",
    }
    for _ in range(60):
        feed, country, site = rng.choice(FEEDS), rng.choice(COUNTRIES), rng.choice("ab")
        day = _biased_choice(rng, [DAYS[0], DAYS[1], DAYS[-1]], ["2022-02-30"])
        name = rng.choice(
            [f"{feed}_{country}"] * 3 + [f"{feed}_{country}_{c}" for c in CITIES]
        )
        day_folder = f"raw_tweets/{day}/{feed}"
        folder = _biased_choice(rng, [day_folder], ["c", f"{day_folder}/old"])
        paths.add(
            f"{site}/{folder}/{_biased_choice(rng, [name], [name.title()])}_{day}_tweets.csv"
        )
    return [
        {
            "file_path": path,
            "modified_at": _random_timestamp(rng, DAYS[0]),
            "file_text": _biased_choice(
                rng, [random_csv_text(rng, 12)], ["", "\n", random_csv_text(rng, 0)]
            ),
        }
        for path in sorted(paths)
    ]

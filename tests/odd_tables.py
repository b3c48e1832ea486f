"""Small test tables with edge-case rows. All data, including corrupted text, is synthetic."""

import hashlib
import random
import re
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from fitwright.sources.rentals import COLUMNS
from fitwright.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<struct<word: string, tag: string>>": pa.list_(
        pa.struct({"word": pa.string(), "tag": pa.string()})
    ),
}
_TAGGED = [
    ("研究", "verb"),
    ("生命", "noun"),
    ("起源", "noun"),
    ("北京", "place"),
    ("研究生", "noun"),
]
_TOPICS = {
    "b": "stocks bank rates profit",
    "t": "phone chip cloud robot",
    "e": "film star music award",
    "m": "virus diet sleep doctor",
}
_NOON = datetime(2024, 12, 30, 12)


def write_tables(output_dir, tables):
    """Write lists of tuples to Parquet with their declared schemas; return the path as a string."""
    for name, rows in tables.items():
        fields = [
            column.split(" ", 1) for column in re.split(r", (?!\w+:)", SCHEMAS[name])
        ]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [dict(zip(schema.names, row, strict=False)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def is_training_key(key):
    return int(hashlib.md5(f"123:{key}".encode()).hexdigest()[:8], 16) / 2**32 < 0.8


def make_page_line(key, label, topic="travel", **feature_overrides):
    """Build a quoted TSV page record whose first four features correlate with its label."""
    rng = random.Random(f"{key}{label}")
    mean_shift = 1.0 if str(label) == "1" else 0.0
    features = [f"{rng.gauss(mean_shift * (i < 4), 1):.4f}" for i in range(20)] + [
        "7",
        "0",
    ]
    for name, text in feature_overrides.items():
        features[int(name[1:])] = text
    fields = [
        f"http://pages.example/{key}",
        key,
        '{""title"":""a""}',
        topic,
        *features,
        label,
    ]
    return "\t".join(f'"{field}"' for field in fields)


def make_news_line(key, title, category, story_id="s1"):
    return f"{key}\t{title}\thttp://news.example/\tPaper\t{category}\t{story_id}\tnews.example\t1"


def make_rental_row(instant, /, **changed_cells):
    """Build a rental record whose count depends on the hour and the temperature."""
    rng = random.Random(instant)
    hour = rng.choice([2, 9, 10, 17])
    temp = round(rng.random(), 2)
    season = rng.randint(1, 4)
    weekday = rng.randint(0, 6)
    weather = rng.randint(1, 2)
    categories = [season, 0, 3, hour, 0, weekday, 1, weather]
    count = round(10 * hour + 50 * temp + rng.randint(0, 9))
    values = ["2024-03-02", *categories, temp, 0.25, 0.8, 0, 1, 2, count]
    record = dict(zip(COLUMNS, [instant, *map(str, values)], strict=True))
    return tuple((record | changed_cells).values())


def request_record(number, **changed_cells):
    return ",".join(map(str, make_rental_row(number, **changed_cells)))


def make_title(category, seed):
    rng = random.Random(seed)
    return " ".join(rng.choices([*_TOPICS[category].split(), "the", "New"], k=5))


def make_valid_tables(keys):
    """Build tables of well-formed rows for the given keys."""
    category_by_key = {key: "btem"[key % 7 % 4] for key in keys}
    return {
        "page_lines": [
            (key, make_page_line(key, key % 2, "abc"[key % 3])) for key in keys
        ],
        "news_lines": [
            (
                key,
                f"Paper {key % 3}",
                make_news_line(
                    key, make_title(category, key), category, f"s{key % 11}"
                ),
            )
            for key, category in category_by_key.items()
        ],
        "headline_feed": [
            (
                key,
                key % 9,
                "Paper",
                make_title(category, -key),
                _NOON + timedelta(minutes=17 * key),
            )
            for key, category in category_by_key.items()
        ],
        "rental_hours": [make_rental_row(key) for key in keys],
        "rental_requests": [
            (key, _NOON + timedelta(minutes=17 * key), request_record(key))
            for key in keys
        ],
        "documents": [
            (key, make_title(category, key), category)
            for key, category in category_by_key.items()
        ],
        "embeddings": [(key, _random_vector(key)) for key in keys],
        "unspaced_sentences": [
            (key, "".join(random.Random(key).choices("研究生命起源北京大学", k=9)))
            for key in keys
        ],
        "tagged_sentences": [
            (key, random.Random(key).choices(_TAGGED, k=5)) for key in keys
        ],
        "lexicon": [],
        "word_tags": [
            (word, tag, 3) for word, tag in _TAGGED if keys and tag != "place"
        ],
        "gazetteer": [],
    }


def read_tables(tables_dir):
    """Read Parquet tables into the format accepted by :func:`write_tables`."""
    tables = {name: pq.read_table(f"{tables_dir}/{name}.parquet") for name in SCHEMAS}
    return {name: _as_tuples(table.to_pylist()) for name, table in tables.items()}


def make_edge_case_tables(tables=None):
    """Append edge-case rows to ``tables`` in place, defaulting to generated valid tables."""
    tables = tables or make_valid_tables(range(1, 61))
    edge_cases = {
        "page_lines": [(line,) for line in _edge_case_page_lines()],
        "news_lines": _edge_case_news_lines(),
        "headline_feed": _edge_case_headlines(),
        "rental_requests": _edge_case_requests(),
        "documents": _edge_case_documents(),
        "embeddings": [(vector,) for vector in _edge_case_vectors()],
        "unspaced_sentences": [(text,) for text in _edge_case_sentences()],
        "tagged_sentences": [(tokens,) for tokens in _edge_case_annotations()],
    }
    for name, rows in edge_cases.items():
        tables[name] += [(2**40 + i, *row) for i, row in enumerate(rows)]
    tables["embeddings"].append((-5, None))
    tables["rental_hours"] += _edge_case_rentals()
    for name in ("headline_feed", "rental_requests"):
        tables[name] += tables[name][::4] + tables[name][:1] * 40
    lexicon = dict(tables["lexicon"])
    lexicon |= {"研究": 40, "研究生": 10, "生命": 30, "命": 5, "生": 5, "起源": 10}
    lexicon |= {
        "北京": 20,
        "大学": 20,
        "a": 7,
        "aa": 7,
        "𠀥": 1,
        " a": 2,
        "": 9,
        "大": 0,
        "学": -3,
    }
    tables["lexicon"] = list(lexicon.items())
    tables["gazetteer"] += [
        *[("北京", "place")] * 2,
        *[("北京大学", "organization"), ("生命", "place"), ("生命", "organization")],
        *[("究生", "place"), ("", "place"), ("😀", "face"), ("aaa", "place")],
    ]
    return tables


def _as_tuples(value):
    if isinstance(value, dict):
        return tuple(map(_as_tuples, value.values()))
    return list(map(_as_tuples, value)) if isinstance(value, list) else value


def _random_vector(seed):
    rng = random.Random(seed)
    return [rng.gauss(0, 1) for _ in range(64)]


def _edge_case_page_lines():
    valid_line = make_page_line(100, 1)
    valid_values = ["?", " 1.5 ", "+.5", "5.", "1E-2", "-0", "-1", "0" * 400 + "1"]
    invalid_values = ["", " ?", "NaN", "Infinity", "0,5", "1e999", "9" * 400]
    invalid_values += ["1d", "0x1p1", "１", "-", "1.2.3"]
    return [
        *[
            "",
            " \t ",
            '""',
            "\N{ZERO WIDTH NO-BREAK SPACE}" + valid_line,
            "\t".join(["url"] * 27),
        ],
        *[
            valid_line,
            valid_line,
            f"\t {valid_line}\t\x01",
            valid_line.replace('"', ""),
        ],
        *[f"{valid_line}\t1", valid_line[: valid_line.rindex("\t")]],
        *[
            make_page_line(200 + i, i % 2, f5=text)
            for i, text in enumerate(valid_values + invalid_values)
        ],
        *[
            make_page_line(300, label)
            for label in ["?", "2", "", "1.0", " 0 ", "-0", "1e0", "yes"]
        ],
        *[
            make_page_line("", 0, ""),
            make_page_line(301, 1, "?"),
            make_page_line(302, "?", f20="9", f3="?"),
        ],
        make_page_line(303, "?", f0="x", f21="y"),
    ]


def _edge_case_titles():
    return [
        *[
            "",
            " ",
            "   ",
            " bank",
            "bank  rates ",
            "Bank's Rates, Up! ",
            "a ,",
            ",",
            "' '",
            "-",
        ],
        *[
            "ÉTÉ été",
            'it’s "so',
            "no\N{NO-BREAK SPACE}break",
            "😀 film-",
            "film--",
            "star " * 3000,
        ],
    ]


def _edge_case_news_lines():
    lines = [
        *[
            "",
            "\t\t\t\t",
            "1\ttitle\turl\tPaper",
            "1\ttitle\turl\tPaper\t\t",
            "\t\t\t\tb",
        ],
        *["1\ttitle\turl\tPaper\t\ts9", "1\tchip\turl\tPaper\tt\t\t"],
        *[make_news_line(7, "bank", category, "") for category in ["B", "b ", "w"]],
        *[
            make_news_line(8, "diet", "m", story_id)
            for story_id in ["S1", " s1", "𠀥", "￮"]
        ],
        *[
            make_news_line(key, title, "e")
            for title in _edge_case_titles()
            for key in range(1, 8)
        ],
    ]
    publishers = [None, "", "PAPER 1", " Paper 1", "Paper 1"]
    return [(publishers[i % len(publishers)], line) for i, line in enumerate(lines)]


def _edge_case_headlines():
    end_of_year = datetime(2024, 12, 31, 23, 59, 59, 999999)
    return [
        *[
            (100 + i, None, title, end_of_year)
            for i, title in enumerate([*_edge_case_titles(), "a-\n"])
        ],
        *[
            (1, None, None, end_of_year),
            (2, None, "virus", None),
            (200, None, None, None),
        ],
        *[(201, None, "virus", None), (201, None, "chip", None)],
        *[
            (202, None, "virus", _NOON),
            (202, None, "chip", _NOON),
            (202, None, "film", None),
        ],
    ]


def _edge_case_rentals():
    cases = [
        *[
            {"mnth": "03"},
            {"season": "1.0"},
            {"hr": " 9"},
            {"hr": "9 "},
            {"temp": "2e-1"},
        ],
        *[
            {"hum": None},
            {"hum": ""},
            {"weathersit": "?"},
            {"cnt": "NaN"},
            {"temp": "0,5"},
        ],
        *[
            {"cnt": "12\n"},
            {"cnt": "-1"},
            {"cnt": "0"},
            {"windspeed": "1e999"},
            {"temp": "\t1"},
        ],
        *[
            {"dteday": None, "casual": "x"},
            {"dteday": 'a "b", \\'},
            {"casual": "1\n2\r\n3\r"},
        ],
        *[{"registered": '"'}, {"hr": '"9"'}, {"dteday": "#\x00"}, {"casual": "a\rb"}],
    ]
    return [make_rental_row(-i, **overrides) for i, overrides in enumerate(cases * 3)]


def _edge_case_requests():
    valid_record = request_record(1)
    records = [
        *[
            None,
            "",
            ",,,",
            ",".join(COLUMNS),
            f"{valid_record},,",
            f"{valid_record},1",
            "1," * 3000,
        ],
        *[
            valid_record.replace(",", ";"),
            request_record(2, temp='"0,5"'),
            request_record(3, hum=""),
        ],
        *[
            request_record(4, hr="99"),
            request_record(5, hr=""),
            request_record(6, cnt="-1"),
        ],
        *[
            request_record(7, hr="99", cnt="x"),
            request_record(8, dteday="", casual="x"),
        ],
    ]
    timestamped_records = [
        (_NOON - timedelta(hours=i // 2), record) for i, record in enumerate(records)
    ]
    return [*timestamped_records, (None, valid_record)]


def _edge_case_documents():
    return [
        (None, "b"),
        ("film", None),
        ("", ""),
        ("  ", "B"),
        ("a\nb c" * 900, "é"),
    ] * 3


def _edge_case_vectors():
    base = _random_vector(1)
    corrupted = [[value, *base[1:]] for value in (None, float("nan"), float("inf"))]
    return [None, [], base[:63], [*base, 1.0], [0.0] * 64, *corrupted, base, base]


def _edge_case_annotations():
    invalid = [
        None,
        [],
        [None],
        [(None, "noun")],
        [("", "noun")],
        [("a", None)],
        [("a", "")],
    ]
    edge_cases = [
        [(word, "other"), ("北京大学", "organization")]
        for word in [" ", "\n", "𠀥", "A", "a"]
    ]
    return [*invalid, *edge_cases, *edge_cases, _TAGGED * 200]


def _edge_case_sentences():
    return [
        *[
            None,
            "",
            " ",
            "\n",
            "研究生命起源",
            "研究生命起源",
            "北京大学在北京",
            "大",
            "aaaaa",
            "a a",
        ],
        *["𠀥😀研究\r\n生，OK。", "e\N{COMBINING ACUTE ACCENT}\x00", "研究生命" * 60],
    ]

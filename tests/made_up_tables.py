"""Small synthetic input tables for the tests, with many deliberately malformed and edge-case rows."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pagesift.sources.tables import SCHEMAS

EDGE_CASE_TERMS = [
    *(
        "a,b",
        "1,500",
        'q"x',
        '"',
        '""',
        '"quoted"',
        "b\\",
        '\\"',
        "NULL",
        "null",
        "#tag",
        "a|b",
        ",",
        "%s",
        "NaN",
    ),
    *(
        "电影",
        "的",
        "🍃",
        "🍃🍃",
        "𠌫鄲",
        "\uffee\uffee",
        "café",
        "cafe\u0301",
        "wide\u3000gap",
        "no\u00a0break",
    ),
    *("2015", "１２", "٣٤", "v1.5", "-7", "Apple"),
    *("line\u2028break", "next\u0085", "12\u2028", "form\x0cfeed", "\ufeffmark"),
]
TOPIC_WORDS = {
    "fruit": ["apple", "banana", "cherry", "plum", "pear", "orchard"],
    "tech": ["spark", "cluster", "shuffle", "index", "query", "server"],
    "film": ["actor", "scene", "camera", "script", "studio", "premiere"],
}
URLS = [
    *(
        "http://Hot.example/a",
        "https://hot.example:8080/b",
        "hot.example?x=http://else",
        "HTTP://É.example#top",
    ),
    *("http://quiet.example/|bar", "://", "", None),
]
DATES = [
    *(
        "2024-03-09",
        "2024-3-9",
        "2023-12-31",
        "2024-02-29",
        "2023-02-29",
        "2024-14-52",
        "2024-03",
        "2024-03-09 08:45",
    ),
    *("2024/03/09", "+2024-+3-009-7", "-2024-03-09", "0-1-1", "24-3-9", "12345-1-1"),
    *("99999999999-1-1", " 2024-3-9", "", None),
]
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows as Parquet input tables. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate skewed rows for every table: a third of the pages share one body, and each feed has a hot key."""
    rng = random.Random(7)
    pages = _make_pages(rng)
    queries = list(enumerate(_make_query_texts(), start=-2))
    return {
        "web_pages": pages,
        "documents": [
            (1, "rely rely on\npour"),
            (2, None),
            (3, ""),
            (4, "sich"),
            (5, "sich"),
            (6, "Rely else"),
        ],
        "corpus_lines": _make_corpus_lines(rng),
        "page_files": _make_page_files(rng),
        "page_changes": _make_page_changes(rng),
        "archive_weights": [(line,) for line in _make_archive_weights()],
        "archive_norms": [(line,) for line in _make_archive_norms()],
        "search_queries": queries,
        "saved_searches": [
            (query_id, text, *_make_filters(query_id)) for query_id, text in queries
        ],
        "query_log": _make_query_log(rng),
        "relevance_grades": [
            (
                row_id,
                rng.randint(-3, 21),
                rng.choice([*pages, (999,)])[0],
                None,
                rng.choice([None, -1, 0, 0, 1, 2, 3, 4]),
            )
            for row_id in range(400)
        ],
    }


def _make_body(rng: random.Random, topic: str | None = None) -> str:
    topic_words = rng.choices(
        TOPIC_WORDS[topic or rng.choice(list(TOPIC_WORDS))], k=rng.randint(3, 14)
    )
    words = ["news", *topic_words, *rng.sample(EDGE_CASE_TERMS, 3)]
    rng.shuffle(words)
    return " ".join(words)


def _fields(rng: random.Random, body: str | None, topic: str | None = None) -> tuple:
    title = rng.choice(["apple pie", "a|b\r\nc", 'tab\there "q"', "", None])
    category = (
        topic
        if topic and rng.random() < 0.8
        else rng.choice(["fruit", "Fruit", "tech ", "", None])
    )
    return title, category, rng.choice(URLS), rng.choice(DATES), body


def _make_pages(rng: random.Random) -> list[tuple]:
    topics = [rng.choice(list(TOPIC_WORDS)) for _ in range(85)]
    edge_case_bodies = [
        *(
            None,
            "",
            " \t\r\n",
            "apple",
            "2015",
            "2015 x v1.5",
            "loner",
            " apple  banana\tapple\r\napple apple ",
        ),
        " ".join(EDGE_CASE_TERMS),
        " ".join(f"t{i}" for i in range(400)),
    ]
    bodies = [(_make_body(rng, topic), topic) for topic in topics]
    bodies += [(body, None) for body in edge_case_bodies] + [
        ("news spark cluster cluster reprint", "tech")
    ] * 48
    ids = [-(2**63), -5, 2**63 - 1, 2**40, *range(len(bodies) - 4)]
    return [
        (doc_id, *_fields(rng, body, topic))
        for doc_id, (body, topic) in zip(ids, bodies, strict=True)
    ]


def _make_query_texts() -> list[str | None]:
    return [
        *(
            "news",
            "apple",
            "apple apple",
            "apple banana",
            " banana\tapple ",
            "apple zzz",
            "Apple",
            "zzz",
        ),
        *("", " ", None),
        *(
            "spark cluster",
            "cluster cluster",
            "2015",
            "loner",
            'a,b q"x NULL',
            "t0 t76",
            "t0 t77 t399",
            "news actor",
        ),
        " ".join(f"t{i * 3}" for i in range(80)),
        "apple banana",
    ]


def _make_filters(query_id: int) -> tuple:
    options = [
        (None, None, None),
        ("fruit", None, None),
        (None, date(2024, 2, 29), None),
        (None, date(2023, 12, 31), date(2024, 3, 9)),
        ("", None, date(2024, 12, 31)),
        (None, date(2024, 6, 1), date(2024, 1, 1)),
        (None, None, None),
    ]
    return options[(query_id + 2) % len(options)]


def _make_corpus_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [
        f"{doc_id}|T {doc_id}|c|u|{rng.choice(DATES) or ''}|{_make_body(rng)}|"
        for doc_id in range(120, 160)
    ]
    edge_case_lines = [
        *(
            "10|T|c|u|2015-01-01|apple b",
            "11|T|c|u|2015-01-01||",
            "12|too|short",
            "",
            "|||||||",
            "abc|T|c|u|d|a b|",
        ),
        *(
            "13|T|c|u|d|apple b|extra|||",
            "14|||||  a  b |",
            "16|T|c|u|d| |",
            "17|T|c|u|d||extra",
            " 18|T|c|u|d|a|",
        ),
        *(
            "007|T|c|u|d|seven|",
            "+7|T|c|u|d|again|",
            "-3|T|c|u|d|news|",
            "1.0|T|c|u|d|a|",
            "１|T|c|u|d|a|",
        ),
        *(
            "9223372036854775808|T|c|u|d|a|",
            "12|T|c|u|d|not repeated|",
            "19|T|c|u|d|end|\u2028",
        ),
    ]
    lines = valid_lines + edge_case_lines + ["15|T|c|u|d|hot copy|"] * 30
    return [(f"crawl-{rng.randint(0, 6)}.txt", line) for line in lines]


def _make_page_files(rng: random.Random) -> list[tuple]:
    paths = [
        *(
            "1.txt",
            "a/2",
            "a/b/c/3.2.seg.txt",
            "a/007.txt",
            "b/7.html",
            "b/draft 8.txt",
            "a/+9.txt",
            "x=1/10.txt",
        ),
        *(
            "_old/11.txt",
            ".git/12.txt",
            "13.txt.gz",
            "a:b/14.c:d",
            "100%/15.txt",
            "[x]/16.*",
            "a/.txt",
            "-17.txt",
        ),
    ]
    files = [(path, _make_body(rng) + "\r\nfooter\n") for path in paths]
    return [*files, ("c/1.txt", ""), ("20.txt", ""), ("21.txt", "\ufeffmark footer")]


def _make_page_changes(rng: random.Random) -> list[tuple]:
    changes = []
    for change_id in range(90):
        doc_id = (
            1
            if change_id % 3 == 0
            else rng.choice([2, 3, 4, 5, 6, 7, 8, 500, 501, 502, 503, 2**40])
        )
        change_type = rng.choice(
            ["put", "put", "put", "put", "delete", "delete", "failed", "PUT", None]
        )
        changed_at = START_TIME + timedelta(hours=rng.randint(0, 12))
        received_at = START_TIME + timedelta(hours=rng.randint(0, 80))
        body = rng.choice(
            [
                _make_body(rng),
                _make_body(rng),
                _make_body(rng) + " fresh",
                "unheard",
                "",
                None,
            ]
        )
        changes.append(
            (
                change_id,
                doc_id,
                change_type,
                changed_at,
                received_at,
                *_fields(rng, body),
            )
        )
    return changes + changes[::7]


def _make_archive_weights() -> list[str]:
    return [
        *(
            "apple,1,0.5",
            "apple,1,0.50",
            "apple,02,4.7E-4",
            "apple,+2,6",
            "banana,2,0.0",
            "a,b,3,0.25",
            'q"x,3,1e-3',
        ),
        *(
            "NULL,0,1.0",
            ",4,0.1",
            ",,4,0.1",
            "apple,4",
            "apple",
            "",
            "apple,5,NaN",
            "apple,5,-1",
            "apple,5,1e999",
        ),
        *(
            "apple,5,.5",
            "apple,5,1.",
            "apple, 5,1",
            "apple,5,1d",
            "apple,6,0.125",
            "news,7,0.0",
            "news,8,0.0",
        ),
        *("apple,99999999999999999999,1", "banana,9,1", "banana,9,1", "cluster,10,2"),
    ]


def _make_archive_norms() -> list[str]:
    valid_lines = [
        "0,1.0",
        "1,6.0",
        "2,4",
        "3,9.0",
        "3,16.0",
        "7,1",
        "8,1",
        "8,1.0",
        "9,2",
        "10,4",
        "11,1",
    ]
    return [*valid_lines, "4,0.0", "6,1,2", "x", ""]


def _make_query_log(rng: random.Random) -> list[tuple]:
    texts = [
        *_make_query_texts(),
        "aple",
        "applle",
        "appel",
        "Spark",
        "电",
        "电视",
        "y",
        "plum pear",
        "pear plum",
        "plum",
    ]
    log = []
    for request_id in range(300):
        event_time = START_TIME + timedelta(
            minutes=rng.randint(0, 120) * 10, microseconds=rng.choice([0, 0, 0, 1])
        )
        delay = timedelta(minutes=rng.choice([-5, 0, 1, 60, 61, 900]))
        visitor_id = 1 if request_id % 3 == 0 else rng.choice([None, 2, 3, 4, 5, 6])
        text = "news" if request_id % 3 == 1 else rng.choice(texts)
        log.append(
            (
                request_id,
                visitor_id,
                text,
                None if request_id % 41 == 0 else event_time,
                event_time + delay,
            )
        )
    return log + log[::9]

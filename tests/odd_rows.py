"""A small corpus in which nearly every row is an edge case.

All data is synthetic: the articles, the client messages, and the deliberately
corrupted blobs, files and lines.
"""

import gzip
import json
import math
import sqlite3
import zlib
from contextlib import closing

from feedsift.sources.reader_files import ARTICLE_COLUMN_MAPPING
from tests.support import at

ACUTE = "\N{COMBINING ACUTE ACCENT}"
UNUSUAL_WHITESPACE = "a\x1c\x85\N{IDEOGRAPHIC SPACE}b\N{ZERO WIDTH SPACE}c"
POST_FEED_NAME = "Quillmere Gravel Post"
MAX_EPOCH_SECONDS = 253_402_300_799
MIN_EPOCH_SECONDS = -62_135_596_800


def compress_html(html: str) -> bytes:
    return zlib.compress(html.encode())


def link(target: str) -> str:
    return f'<a class="x" href="https://example.com/{target}">more</a>'


def article(number: int, **values) -> dict:
    """Build an article row that also carries the ``body`` of its search document."""
    return {
        "article_id": f"e{number:02}",
        "title": f"Story {number}",
        "feed_name": "Tech",
        "author": "Ann",
        "url": f"https://example.com/e{number:02}",
        "published_epoch": 100.0 * number,
        "read_epoch": None,
        "read_flag": 0,
        "starred_flag": 0,
        "archived_flag": 0,
        "summary": f"s{number}",
        "html_zlib": None,
        "search_id": number,
        "body": None,
    } | values


def read_at(epoch: float | None) -> dict:
    return {"read_flag": 1, "read_epoch": epoch}


def words(count: int) -> str:
    return " ".join(f"w{number}" for number in range(count))


ARTICLES = [
    article(
        1,
        title="AI today",
        starred_flag=1,
        html_zlib=compress_html("<p>Fish &amp; chips&nbsp;now</p>"),
        **read_at(500),
    ),
    article(2, author=None, starred_flag=1, body="Intelligence can be artificial"),
    article(
        3,
        starred_flag=1,
        summary="",
        body="Artificial grass was laid",
        **read_at(700.25),
    ),
    article(
        4,
        title="Bike check",
        feed_name=POST_FEED_NAME,
        summary="é🚲" * 200,
        body="Steel frame",
        **read_at(700.25),
    ),
    article(
        5,
        feed_name=POST_FEED_NAME,
        published_epoch=400.0,
        summary=None,
        body="Bikes and cycling",
        **read_at(None),
    ),
    article(
        6,
        title="Old bike",
        feed_name=POST_FEED_NAME,
        starred_flag=1,
        archived_flag=1,
        body="bike relic",
        **read_at(950),
    ),
    article(
        7, title="JavaScript", feed_name="Web", html_zlib=zlib.compress(b"\xff\xfe")
    ),
    article(
        8,
        title="JavaScript",
        feed_name="Web",
        read_flag=None,
        starred_flag=1,
        body="Built with React",
    ),
    article(
        9,
        title="Café",
        feed_name="",
        published_epoch=None,
        body="Climate-change report",
        **read_at(800),
    ),
    article(
        10,
        title="Climate",
        feed_name=None,
        author="Change",
        summary=None,
        body="Change the climate",
    ),
    article(
        11,
        title=None,
        url=None,
        summary=None,
        search_id=None,
        html_zlib=compress_html("<p> </p>"),
        **read_at(2000),
    ),
    article(12, title="bike", feed_name="Web", archived_flag=None, **read_at(860)),
    article(
        13,
        read_flag=2,
        starred_flag=-1,
        read_epoch=1400.0,
        body=f"CAFE{ACUTE} cafés İstanbul Straße øl x² a_b",
    ),
    article(
        14,
        published_epoch=math.nan,
        body="e-bike motorbike",
        html_zlib=b"not zlib",
        **read_at(math.nan),
    ),
    article(
        15, published_epoch=math.inf, body="bicycle", html_zlib=b"", **read_at(math.inf)
    ),
    article(
        16,
        published_epoch=-math.inf,
        body="bicycle",
        html_zlib=gzip.compress(b"<p>zip</p>"),
        **read_at(1e300),
    ),
    article(
        17,
        published_epoch=MAX_EPOCH_SECONDS + 0.5,
        body="bike",
        html_zlib=compress_html("<p>cut off here</p>")[:-3],
    ),
    article(
        18,
        published_epoch=MAX_EPOCH_SECONDS + 1.0,
        body="bike",
        html_zlib=compress_html("<p>tail</p>") + b"after the end",
    ),
    article(
        19,
        published_epoch=float(MIN_EPOCH_SECONDS),
        body="ai",
        summary=" ",
        **read_at(MIN_EPOCH_SECONDS - 1.0),
    ),
    article(
        20,
        published_epoch=-0.25,
        body="The end",
        html_zlib=compress_html("<p>sum</p>")[:-1] + b"\0",
        **read_at(0.0),
    ),
    article(
        21,
        feed_name=" ",
        body=f"gravel bicycle {words(10)} steel",
        published_epoch=1_728_145_800.0000016,
    ),
    article(
        22,
        feed_name="tech",
        body=f"steel {words(11)} bicycle",
        published_epoch=1_745_000_000.0,
    ),
    article(
        23,
        feed_name="Tech ",
        body="ocean a b climate change c carbon",
        published_epoch=1_745_000_000.0,
    ),
    article(
        24,
        feed_name='O\'Neil "Q"',
        body="ocean a b c climate change d carbon",
        published_epoch=1_746e6,
    ),
    article(
        25,
        title="Modern AI",
        body="chip but no sight",
        html_zlib=compress_html("1 < 2 and 3 > 2 &amp;lt; &#151; &copy"),
    ),
    article(
        26,
        title="Models",
        body="artificial intelligence chip vision",
        summary='line\r\n"two"\N{LINE SEPARATOR}',
    ),
    article(
        27,
        body="AI: data a b c robot",
        html_zlib=compress_html("<style>p{x:0}</style><b\n>a</b>b &lt;i&gt; &bogus;"),
    ),
    article(
        28, body="AI: data a b c d robot", html_zlib=compress_html(UNUSUAL_WHITESPACE)
    ),
    article(
        29,
        body=f"bike {words(40)} [Cycling], BIKE; bicycle! {words(40)}",
        html_zlib=compress_html("&#" + "9" * 5000),
    ),
    article(
        30,
        title="bicycle",
        body=f"... {words(50)}",
        html_zlib=compress_html(link("e31") * 2 + link("e30")),
    ),
    article(
        31,
        title="cycling",
        body="!?",
        html_zlib=compress_html(link("e32?a=1&amp;b=2") + '<A href="x"><a href="/up">'),
    ),
    article(
        32,
        url="https://example.com/e32?a=1&b=2",
        html_zlib=compress_html(link("e30")),
        body=f"й и{ACUTE}к 霧輪🚲ミロ",
    ),
    article(
        33,
        url="https://example.com/e30",
        html_zlib=compress_html(link("e06")),
        body="  “Climate. Change” the the the",
    ),
    article(
        34, search_id=4, title="Bike check", feed_name=POST_FEED_NAME, **read_at(3400)
    ),
    article(35, search_id=4, title="Renamed", author="", **read_at(90_000)),
    article(36, search_id=999, html_zlib=compress_html("<p>lost text</p>")),
    article(37, search_id=999, summary=None),
    article(
        38,
        article_id="e220a8397b1dcdaf",
        title=None,
        archived_flag=1,
        html_zlib=b"junk",
        **read_at(4000),
    ),
    article(39, article_id="", body="one two three four five six seven"),
    article(
        40,
        article_id="🚲",
        body="one two three x two three four five",
        feed_name="\N{FULLWIDTH TILDE}",
    ),
    article(
        41,
        article_id="\N{FULLWIDTH TILDE}",
        published_epoch=4000.0,
        body="one " + "z" * 300,
        feed_name="🚲",
    ),
]

SEARCH_DOCS = [
    *{
        row["search_id"]: row
        for row in reversed(ARTICLES)
        if row["search_id"] not in (None, 999)
    }.values(),
    {"search_id": 2**63 - 1, "body": "an orphan bike about climate change"},
    {"search_id": -5},
]


def change(change_id: int, epoch_seconds: float, change_kind: str, row: dict) -> dict:
    return row | {
        "change_id": change_id,
        "changed_at": at(epoch_seconds),
        "change_kind": change_kind,
    }


CHANGES = [
    change(
        1,
        50,
        "upsert",
        article(1, title="Edited", feed_name="Moved", body="bike lanes"),
    ),
    change(
        2,
        50,
        "upsert",
        article(
            1, title=None, feed_name="Moved again", body="steel bike", **read_at(60)
        ),
    ),
    change(3, 40, "delete", {"article_id": "e01", "search_id": 1}),
    change(4, 10, "delete", {"article_id": "e02", "search_id": 2}),
    change(
        5,
        20,
        "upsert",
        article(
            2, body="Back with climate change", html_zlib=compress_html("<p>back</p>")
        ),
    ),
    change(6, 30, "delete", {"article_id": "e21", "search_id": 21}),
    change(7, 25, "upsert", article(21, body="bike too late")),
    change(8, 30, "delete", {"article_id": "nobody", "search_id": 777}),
    change(9, 30, "upsert", article(50, feed_name=POST_FEED_NAME, body="A new bike")),
    change(9, 30, "upsert", article(50, feed_name=POST_FEED_NAME, body="A new bike")),
    change(10, 99, "touch", article(50, body="ignored bike")),
    change(11, 99, "UPSERT", article(3, body="ignored")),
]


def make_clause(*all_of: str | None, none_of: list | None = None) -> dict:
    return {"all_of": list(all_of), "none_of": none_of}


def with_ids_and_duplicates(id_column: str, rows: list[dict]) -> list[dict]:
    """Add IDs and timestamps to the rows, and duplicate the first three to simulate redelivery."""
    log = [
        {id_column: row_id, "received_at": at(1000 * row_id)} | row
        for row_id, row in enumerate(rows, 1)
    ]
    return log + log[:3]


SEARCH_REQUESTS = with_ids_and_duplicates(
    "request_id",
    [
        {
            "clauses": [make_clause("AI"), make_clause("artificial", "intelligence")],
            "status_filter": "starred",
        },
        {"clauses": [make_clause("bike")], "query_label": "100% 'bike'\n"},
        {"clauses": None},
        {"clauses": [], "status_filter": "unread"},
        {
            "clauses": [],
            "status_filter": "starred",
            "feed_filter": "Tech",
            "result_limit": 1,
        },
        {"clauses": [], "status_filter": "read", "feed_filter": "Nowhere"},
        {"clauses": [make_clause("BIKE")], "result_limit": 0},
        {
            "clauses": [make_clause("bike"), make_clause("bike", "bike")],
            "result_limit": 500,
            "status_filter": "Read",
        },
        {
            "clauses": [make_clause("bike")],
            "feed_filter": POST_FEED_NAME,
            "result_limit": -1,
        },
        {
            "clauses": [make_clause("bike")],
            "feed_filter": "Nowhere",
            "status_filter": "",
        },
        {
            "clauses": [make_clause("bike")],
            "feed_filter": POST_FEED_NAME,
            "status_filter": "starred",
        },
        {"clauses": [make_clause("relic")], "feed_filter": ""},
        {"clauses": [make_clause("javascript", none_of=["react", None, "?"])]},
        {"clauses": [make_clause("javascript", none_of=["javascript"])]},
        {"clauses": [make_clause("javascript")], "status_filter": "unread"},
        {"clauses": [make_clause("climate, change")]},
        {"clauses": [make_clause("climate", "change", none_of=["climate change"])]},
        {"clauses": [None]},
        {"clauses": [make_clause(none_of=["bike"]), {"all_of": None, "none_of": None}]},
        {
            "clauses": [
                make_clause("bike", None),
                make_clause("bike", "--"),
                None,
                make_clause("café"),
            ]
        },
        {"clauses": [make_clause("one two three four five")]},
        {"clauses": [make_clause("one", none_of=["one two three four"])]},
        {"clauses": [make_clause("the the the"), make_clause("the the the the")]},
        {"clauses": [make_clause("bikke bke bika ibke", "q", "и")]},
        {
            "clauses": [
                make_clause("z" * 299),
                make_clause("z" * 298),
                make_clause("霧"),
            ]
        },
        {
            "clauses": [
                make_clause("status:read"),
                make_clause("feed:Tech"),
                make_clause("{}"),
            ]
        },
        {"clauses": [make_clause("ocean")], "feed_filter": 'O\'Neil "Q"'},
        {"clauses": [make_clause("ann")], "result_limit": 7},
    ],
)

RAW_SEARCHES = [
    None,
    "",
    " * ",
    "status:unread *",
    "status:starred AI OR artificial intelligence",
    f'status:read feed:"{POST_FEED_NAME}" bike status:all',
    "feed:quillmere_gravel_post_ bike",
    "feed:TECH",
    "feed:Nowhere type:stats",
    "type:feeds",
    "type:stats type:other",
    "type: status: feed:",
    'feed:"Tech"x bike',
    'feed:"Tech "ocean',
    'feed:"Te\nch" bike',
    'feed:"',
    '"climate status:unread change"',
    "Status:read bike",
    "bike\x0bOR\x0ccycling\r\n",
    "steel\N{NO-BREAK SPACE}frame",
    "javascript NOT built react",
    "javascript NOT built AND react",
    "ann NOT bike NOT ai OR relic",
    'bike "" check',
    '"?"',
    "NOT bike",
    "bike AND",
    "bike AND OR cycling",
    "bike and cycling",
    "NEAR",
    "bike's",
    "(bike",
    '"bike',
    '"bike""check"',
    "a_b",
    "bik*",
    "ste* + frame",
    "^the",
    '^ "climate change"',
    "NEAR(bicycle steel)",
    'NEAR("climate change" ocean carbon, 5)',
    "NEAR(bicycle steel, 11) NOT gravel",
    "title : bike",
    "- title : bike",
    "{author feedName} : (gravel OR change)",
    "nowhere : bike",
    "(bike OR cycling) steel",
    "(bike OR cycling) AND (steel OR bikes)",
    " AND ".join(f"(w{number} OR bike OR x{number})" for number in range(12)),
    "ann NOT ("
    + " OR ".join(f"(w{number} w{number + 1} steel)" for number in range(9))
    + ")",
    "(" * 101 + "bike" + ")" * 101,
]

RAW_REQUESTS = with_ids_and_duplicates(
    "request_id",
    [
        *[{"query_text": text} for text in RAW_SEARCHES],
        *[
            {"query_text": text, "result_limit": limit}
            for text in ("ann", "type:feeds")
            for limit in (-1, 3, 500)
        ],
    ],
)


def make_tool_call(tool: str | None, **arguments) -> str:
    params = {"name": tool, "arguments": arguments}
    return json.dumps(
        {"jsonrpc": "2.0", "id": 7, "method": "tools/call", "params": params}
    )


PAYLOADS = [
    make_tool_call("fetch", url="e01"),
    make_tool_call("search", query="bike", limit=2),
    make_tool_call("fetch", url="e04"),
    make_tool_call("fetch", url="E04"),
    make_tool_call("fetch", url=""),
    make_tool_call("fetch", url=5),
    make_tool_call("search"),
    make_tool_call("search", query=5, limit=None),
    make_tool_call("search", query="type:feeds", limit="3"),
    make_tool_call("search", query="type:stats", limit="many"),
    *[
        make_tool_call("search", query="café", limit=limit)
        for limit in ("many", "", " 5", 2.5, True, 2**31, -(2**31), [5])
    ],
    make_tool_call("search", query="(bike"),
    make_tool_call("search", query=f"lone {chr(0xD800)} half"),
    make_tool_call("search", query="nothinglikeit"),
    make_tool_call("fetch", url="e220a8397b1dcdaf"),
    make_tool_call("Search"),
    make_tool_call(None),
    make_tool_call("get-stats"),
    '{"method": "ping", "method": "initialize"}',
    ' {"method": "tools/list", "big": ' + "9" * 5000 + "}\n",
    '{"method": "tools/call", "params": [1]}',
    '{"method": "tools/call", "params": {"name": "search", "arguments": "bike"}}',
    '{"method": 5}',
    "{}",
    None,
    "",
    "null",
    "[" * 100_000,
    '[{"method": "initialize"}]',
    "{'method': 'initialize'}",
    '{"method": "initialize"} {}',
    '{"method": "initialize",}',
    '{"method": "initialize", "id": NaN}',
    '{"method": "init\tialize"}',
    '{"method": "initialize"',
]

REQUEST_LINES = with_ids_and_duplicates(
    "line_id",
    [
        *[{"session_id": 1, "payload": payload} for payload in PAYLOADS],
        {"session_id": None, "payload": make_tool_call("search", query="bike")},
        {
            "session_id": 2,
            "received_at": at(5.0019),
            "payload": make_tool_call("fetch", url="after"),
        },
        {
            "session_id": 2,
            "received_at": at(5),
            "payload": make_tool_call("fetch", url="tied before"),
        },
        {
            "session_id": 2,
            "received_at": at(5),
            "payload": make_tool_call("search", query="tied"),
        },
        {
            "session_id": 3,
            "received_at": at(-1),
            "payload": make_tool_call("fetch", url="alone"),
        },
    ],
)


def build_database(
    articles: list[dict], docs: list[dict] | None, extra_sql: str = ""
) -> bytes:
    """Return a serialized SQLite reader database. The search table is omitted if ``docs`` is None."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(
            f"CREATE TABLE articles({', '.join(ARTICLE_COLUMN_MAPPING.values())})"
        )
        connection.executemany(
            f"INSERT INTO articles VALUES (:{', :'.join(ARTICLE_COLUMN_MAPPING)})",
            articles,
        )
        if docs is not None:
            connection.execute(
                "CREATE TABLE search_articles(title, author, feedName, content)"
            )
            connection.executemany(
                "INSERT INTO search_articles(rowid, title, author, feedName, content) VALUES (?, ?, ?, ?, ?)",
                [
                    [
                        doc.get(name)
                        for name in (
                            "search_id",
                            "title",
                            "author",
                            "feed_name",
                            "body",
                        )
                    ]
                    for doc in docs
                ],
            )
        connection.executescript(extra_sql)
        return connection.serialize()


COMPLETE_DATABASE = build_database(ARTICLES, SEARCH_DOCS)

READER_DBS = [
    {
        "db_id": db_id,
        "reader_id": reader_id,
        "taken_at": at(epoch_seconds),
        "db_file": db_file,
    }
    for db_id, reader_id, epoch_seconds, db_file in [
        (1, 1, 20, COMPLETE_DATABASE),
        (
            2,
            1,
            20,
            build_database(
                [article(1, title=None, read_flag=7), article(4, published_epoch=5)],
                None,
            ),
        ),
        (
            3,
            1,
            10,
            build_database(
                [article(1), article(60, search_id=4)],
                [{"search_id": 4, "body": "no such word"}],
            ),
        ),
        (4, 1, 30, COMPLETE_DATABASE[:-100]),
        (5, 2, 10, COMPLETE_DATABASE[:-4096]),
        (6, 2, 10, None),
        (7, 2, 10, b""),
        (8, 2, 10, b"junk" * 1024),
        (
            9,
            2,
            10,
            build_database([article(1)], [], "ALTER TABLE articles RENAME TO notes"),
        ),
        (
            10,
            3,
            10,
            build_database(
                [article(number, search_id=1) for number in range(30)],
                [article(1, body="bike")],
            ),
        ),
        (11, 3, 20, build_database([], [])),
    ]
]

TABLES = {
    "articles": ARTICLES,
    "search_docs": SEARCH_DOCS,
    "article_changes": CHANGES,
    "search_doc_changes": CHANGES,
    "search_requests": SEARCH_REQUESTS,
    "raw_requests": RAW_REQUESTS,
    "fetch_requests": with_ids_and_duplicates(
        "request_id",
        [
            {"requested_id": article_id}
            for article_id in [
                "e01",
                "e01",
                None,
                "",
                "E01",
                " e01",
                "e06",
                "e11",
                "e14",
                "%s",
                "🚲",
            ]
        ],
    ),
    "request_lines": REQUEST_LINES,
    "reader_dbs": READER_DBS,
}

"""Input table builders for tests. All names, payloads and malformed strings are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ludorank.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}
START_TIME = datetime(2024, 3, 30, 22, tzinfo=timezone.utc)
LARGE_ID = 1 << 40

USER_IDS = [0, -7, LARGE_ID, LARGE_ID + (1 << 32), -(1 << 62), *range(1, 116)]
ITEM_IDS = [LARGE_ID + 5, 0, -3, (1 << 63) - 1, *range(1, 121)]
USER_NAMES = [
    "amy",
    "Amy",
    " amy",
    "",
    "zo\u00eb",
    "zoe\u0308",
    "x" * 101,
    "\U0001f3b2" * 100,
]
USER_NAMES += [f"player{i}" for i in range(len(USER_IDS) - len(USER_NAMES))]


def write_tables(folder, **tables):
    """Write each table's rows to `<name>.parquet` and return the folder path."""
    for name, rows in tables.items():
        write_rows(Path(folder) / f"{name}.parquet", name, rows)
    return str(folder)


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the named input table's schema."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def make_url(item_ids, page=1):
    id_list = ",".join(map(str, item_ids))
    query = (
        f"id={id_list}&ratingcomments=1&stats={int(page == 1)}&pagesize=100&page={page}"
    )
    return f"http://games.example/api/thing?{query}"


def comment(user_name, rating, text=""):
    return f'<comment username="{user_name}" rating="{rating}" value="{text}"/>'


def make_item_xml(
    item_id, *comments, kind="boardgame", total=20, inner='<name value="A game"/>'
):
    comments_xml = (
        f'<comments page="1" totalitems="{total}">{"".join(comments)}</comments>'
    )
    return f'<item type="{kind}" id="{item_id}">{inner}{comments_xml}</item>'


def make_document_xml(*items):
    return (
        '<?xml version="1.0" encoding="utf-8"?>\n<items>\n\t'
        + "\n\t".join(items)
        + "</items>\n"
    )


def make_event_json(user_id, item_id, rating, **overrides):
    fields = {
        "event": "rate",
        "entityType": "user",
        "entityId": str(user_id),
        "targetEntityType": "item",
        "targetEntityId": str(item_id),
        "properties": {"rating": rating},
    }
    return json.dumps(fields | overrides)


def make_xml_edge_cases():
    """Return unusual but valid XML documents and slightly invalid ones, keyed by case name."""

    def make_document_with_dtd(entities, *items):
        return f"<!DOCTYPE items [{entities}]><items>{''.join(items)}</items>"

    nested_entities = """<!ENTITY a "O'&b;"><!ENTITY b '$1\\ "x"'><!ENTITY a "late"><!ENTITY n "<name/>">"""
    billion_laughs = "".join(
        f'<!ENTITY e{i} "{f"&e{i + 1};" * 900}">' for i in range(4)
    )
    wrong_case = (
        """<comment Username="Z" rating="4" VALUE='q' note=" Value='kept'/>"/>"""
    )
    return {
        "new emoji": make_document_xml(
            make_item_xml(1, comment("amy", 1), comment("amy\U0001fae0", 2))
        ),
        "id in capitals": make_document_xml(
            '<item type="boardgame" ID="8"><name/></item>'
        ),
        "attributes in capitals": make_document_xml(
            make_item_xml(2, wrong_case, comment("a ID='1'", 5))
        ),
        "entities": make_document_with_dtd(
            nested_entities,
            make_item_xml(
                3,
                comment("&a;", 6),
                inner="&n;<image><![CDATA[&a;]]>&amp;a;&b;</image>",
            ),
        ),
        "external entity": make_document_with_dtd(
            '<!ENTITY x SYSTEM "x.txt">', make_item_xml(4, inner="<name/>&x;")
        ),
        "exploding entities": make_document_with_dtd(
            billion_laughs + '<!ENTITY e4 "ha">', make_item_xml(4, inner="&e0;")
        ),
        "root attribute": f'<items root_element="x" ROOT_ELEMENT="">{make_item_xml(5)}</items>',
        "markup in text": make_document_xml(
            make_item_xml(
                6,
                inner='<name/><image>a<b k=">">x<i/></b>c</image><image>&lt;b&gt;</image>',
            )
        ),
        "names in literal text": make_document_xml(
            make_item_xml(7, inner='<name/><image><![CDATA[<Name ID="1">]]></image>')
        ),
        "unclosed markup in text": make_document_xml(
            make_item_xml(8, inner="<name/><image>a<b>c</image>")
        ),
        "rating beyond 32 bits": make_document_xml(
            make_item_xml(9, comment("amy", "1e39"))
        ),
    }


def make_edge_case_tables():
    """Build small tables with nulls, duplicates, 64-bit IDs, malformed strings and hot keys."""
    rng = random.Random(5)
    return {
        "raw_responses": _make_raw_responses(rng),
        "fetch_outcomes": _make_fetch_outcomes(rng),
        "item_catalog": _make_item_catalog(rng),
        "item_ratings": _make_item_ratings(rng),
        "rating_lines": list(enumerate(_make_rating_lines(rng), LARGE_ID)),
        "rate_event_log": _make_rate_event_log(rng),
        "score_requests": [
            (
                request_id,
                _skewed_choice(rng, [*USER_NAMES, None, "nobody"]),
                _skewed_choice(rng, [None, *ITEM_IDS, 999]),
            )
            for request_id in range(-5, 150)
        ],
        "user_factors": _make_factors(rng, [*USER_IDS[:-10], 5000]),
        "item_factors": _make_factors(rng, [*ITEM_IDS[:-10], 5000]),
    }


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _make_crawled_document(rng):
    def generate_comments():
        names = [*USER_NAMES, "newcomer", "Newcomer"]
        for _ in range(rng.randint(0, 9)):
            yield comment(_skewed_choice(rng, names), rng.randint(1, 10))

    item_ids = [_skewed_choice(rng, ITEM_IDS) for _ in range(rng.randint(1, 3))]
    items = (
        make_item_xml(
            item_id, *generate_comments(), total=rng.choice([3, 100, 101, 450])
        )
        for item_id in item_ids
    )
    return make_url(item_ids, rng.randint(1, 3)), make_document_xml(*items)


def _make_edge_case_bodies():
    valid_item = make_item_xml(7, comment("amy", 8))
    return [
        None,
        "",
        "...",
        "<items/>",
        "<items/>tail",
        "<html><br></html>",
        "<error><message>Slow down</message></error>",
        f"<things>{make_item_xml(301, comment('amy', 2))}</things>",
        "..." + make_document_xml(valid_item),
        "\ufeff" + make_document_xml(valid_item),
        "\x01.." + make_document_xml(valid_item),
        " " + make_document_xml(valid_item),
        f" <items>{valid_item}</items> ",
        make_document_xml(valid_item)[:-12],
        make_document_xml(valid_item) + "tail",
        make_document_xml(valid_item) + "</items>",
        make_document_xml(valid_item) + "<items></items>",
        make_document_xml(valid_item) + "<!-- </items> --><?done?>",
        f"<!-- <a> --><!DOCTYPE items><items note='a > \"b\" $1 \\'>{valid_item}</items >",
        make_document_xml(
            valid_item,
            "<Item type='boardgame' id='x'/>",
            f"<nested>{valid_item}</nested>",
        ),
        make_document_xml(make_item_xml(8, inner="<Name value='wrong case'/>")),
        make_document_xml(make_item_xml(8, inner="<name/><name value='second'/>")),
        make_document_xml(
            make_item_xml(9, inner="<name value=' a &amp;amp; b '/><yearpublished/>")
        ),
        make_document_xml(
            make_item_xml(9, inner="<name/><image> x</image><image/><image>y</image>")
        ),
        make_document_xml(
            make_item_xml(9, inner="<name/><thumbnail><![CDATA[<t>]]></thumbnail>")
        ),
        make_document_xml(
            "<item id='10'><name value='untyped'/><yearpublished value=' 99'/></item>"
        ),
        make_document_xml(
            "<item type='thing'/>",
            make_item_xml("x", kind="videogamehardware"),
            valid_item,
        ),
        make_document_xml(
            make_item_xml(11, comment("amy", "N/A"), kind="expansion"),
            make_item_xml(12, kind="BoardGame"),
        ),
        make_document_xml(
            make_item_xml("x", inner="", total="many"),
            make_item_xml(13, comment("amy", "")),
        ),
        make_document_xml(make_item_xml(13, inner=""), make_item_xml(14, total="many")),
        *(
            make_document_xml(make_item_xml(bad_id))
            for bad_id in (" 5", "5.0", "", 1 << 63, "\u0665")
        ),
        *(
            make_document_xml(make_item_xml("+015", total=total))
            for total in ("", "-1", " 3", 1 << 31)
        ),
        *(
            make_document_xml(make_item_xml(16, comment("amy", rating)))
            for rating in ("NaN", "1e999", "7f", "0x7")
        ),
        make_document_xml(
            make_item_xml(
                17,
                *(comment("Amy", rating) for rating in (" 7.3 ", "+1e1", ".5", "-2.")),
            )
        ),
        make_document_xml(
            make_item_xml(
                18,
                "<comment rating='4'/>",
                comment("a\tb\u200b", 5, "x&#10;y\nz &lt;3"),
            )
        ),
        make_document_xml(make_item_xml(19, comment("&undefined;", 5))),
        make_document_xml(make_item_xml(19, comment("bell\x07", 5))),
    ]


def _make_raw_responses(rng):
    rows = [
        (make_url([300 + i]), "200", body)
        for i, body in enumerate(_make_edge_case_bodies())
    ]
    crawled = (_make_crawled_document(rng) for _ in range(30))
    rows += [(url, "200", body) for url, body in crawled]
    first_batch_url = make_url(range(1, 101))
    rows += [
        (first_batch_url, rng.choice(["503", "Timeout: 200", "200 "]), None)
        for _ in range(45)
    ]
    rows += [
        (first_batch_url, "200", make_document_xml(make_item_xml(50))),
        (first_batch_url, "200", "<items>"),
        (make_url(range(101, 201)), "429", None),
        (
            make_url([-(1 << 63), 1 - (1 << 63), (1 << 63) - 2, "x", "", 101, 101]),
            "200",
            "<items/>",
        ),
        (make_url([1, 2], "two"), "200", "<items/>"),
        (make_url([3], 1 << 31), "200", "<items/>"),
        ("http://games.example/api/thing?page=02&uid=9&id=4", "200", "<items/>"),
        ("no address", "404", None),
    ]
    rng.shuffle(rows)
    return [(LARGE_ID + 3 * i, *row) for i, row in enumerate(rows)]


def _make_fetch_outcomes(rng):
    rows = []
    for fetch_id in range(LARGE_ID, LARGE_ID + 80, 2):
        url, body = _make_crawled_document(rng)
        status_code = rng.choice([200, 200, 200, 503, None])
        error = rng.choice([None] * 4 + ["", "reset"])
        finished_at = START_TIME + timedelta(
            minutes=rng.choice([0, 59, 60, 125, 3000, -9000])
        )
        rows.append(
            (
                fetch_id,
                url,
                status_code,
                error,
                rng.choice([body] * 4 + [None]),
                finished_at,
            )
        )
    return [*rows, *[rows[3]] * 20]


def _make_item_catalog(rng):
    def make_row(item_id):
        item_type = _skewed_choice(
            rng, ["boardgame"] * 5 + ["BoardGame", "expansion", "", None]
        )
        name = rng.choice([None, "", "Zed ", "\uffee", "\U0001f3b2", f"Game {item_id}"])
        year = _skewed_choice(
            rng, ["1999", "2004", "0007", " 2004", "2004\n", "-500", "", None]
        )
        count = rng.choice([None, -1, 10, 11, 100, 101, 199, 200, 250])
        return (
            item_id,
            item_type,
            name,
            year,
            rng.choice([None, "", "a.jpg"]),
            "",
            count,
        )

    duplicates = [(5, "boardgame", "Copied", "1999", "", "", 101)] * 130
    popular_item = (6, "boardgame", "Huge", "2004", "", "", 60_000)
    return [*map(make_row, ITEM_IDS[:-5] * 2), *duplicates, popular_item]


def _make_item_ratings(rng):
    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    rows = []
    for _ in range(2500):
        user_index = _skewed_choice(rng, range(len(USER_IDS)))
        user_id = USER_IDS[user_index] if rng.random() < 0.998 else USER_IDS[9]
        rating = rng.choice([*range(1, 11), 7.3, 6.5, 0, -1, 11])
        text = rng.choice(["", "", " ", 'a "b"\r\nc'])
        values = (
            USER_NAMES[user_index],
            user_id,
            _skewed_choice(rng, ITEM_IDS),
            rating,
            text,
        )
        rows.append(tuple(map(maybe_null, values)))
    rows += [("loner", 9001, 9001, 5, "y" * 40_000), ("zero", 9002, 9002, 0, "")]
    for step in range(9):
        rows += [
            (f"link{step}", 8000 + step, 8020 - step + offset, 6, "")
            for offset in (0, 1)
        ]
    rows_with_ids = [(i * i - 50, *row) for i, row in enumerate(rows)]
    rows_with_ids.append((LARGE_ID, None, LARGE_ID + (1 << 33), None, None, None))
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _make_rating_lines(rng):
    valid_lines = [
        f"{_skewed_choice(rng, USER_IDS[:20])},{_skewed_choice(rng, ITEM_IDS[:20])},{rng.randint(1, 10)}"
        for _ in range(150)
    ]
    edge_cases = [
        None,
        "",
        "user,item,rate",
        "1,2",
        "1,2,",
        "1,2,3,",
        "1;2;3",
        '"1","2","3"',
        "1, 2,3",
    ]
    edge_cases += ["007,+8, 7.5 ", "1,2,1e1", "1,2,NaN", "1,2,1e999"]
    edge_cases += [f"{1 << 63},2,3", "1.0,2,3", "1,2,\u00e9"]
    return valid_lines + edge_cases


def _make_rate_event_log(rng):
    valid_json = make_event_json(1, 2, 9)
    user_ids = [*USER_IDS, 777]
    item_ids = [*ITEM_IDS, 777]
    payloads = [
        make_event_json(
            _skewed_choice(rng, user_ids),
            _skewed_choice(rng, item_ids),
            rng.randint(4, 22) / 2,
        )
        for _ in range(500)
    ]
    payloads += [
        None,
        "",
        "[]",
        "null",
        "7",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "]",
        f"{valid_json},{valid_json}",
    ]
    payloads += [
        valid_json + " tail",
        valid_json.replace('"', "'"),
        valid_json.replace("entityId", "entityid"),
    ]
    payloads += [
        make_event_json(1, 2, rating)
        for rating in (None, "7", "NaN", True, [7], math.nan, 7.3, 8)
    ]
    payloads += [
        make_event_json(bad_id, 2, 9)
        for bad_id in ("guest", " 1", "1.0", "", 1 << 63, "+01")
    ]
    payloads += [
        make_event_json(1, 2, 9, entityId=1),
        make_event_json(1, 2, 9, event="Rate"),
        make_event_json(1, 2, 9, targetEntityType="list"),
        make_event_json(1, 2, 9, properties=9),
        make_event_json(1, 2, 9, extra={"rating": [1, {"event": "view"}]}),
        valid_json.replace("9", "1e999"),
        f" \n{valid_json}\t",
    ]
    rng.shuffle(payloads)
    rows = [
        (LARGE_ID + i, START_TIME + timedelta(hours=rng.randint(-3, 240)), payload)
        for i, payload in enumerate(payloads)
    ]
    return [*rows, *[rows[0]] * 250, *rows[::40]]


def _make_factors(rng, ids):
    def make_vector():
        return [rng.randint(-8, 16) / 8 for _ in range(3)]

    fixed_vectors = [[1.0, 0.5, 0.25], [0.0, 0.0, 0.0], [2.0, 1.0, 0.5]]
    return [
        (
            id_,
            _skewed_choice(rng, [*fixed_vectors, *(make_vector() for _ in range(12))]),
        )
        for id_ in ids
    ]

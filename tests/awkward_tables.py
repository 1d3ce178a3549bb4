"""A small test dataset in which nearly every row is an edge case.

All names, addresses and malformed records are synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from nestmill.plans.hospitals import CSV_COLUMNS

EARLY_TIMESTAMP = datetime(2025, 3, 4, 8, 15)
LATE_TIMESTAMP = datetime(2025, 3, 17)
MICROSECOND_TIMESTAMP = datetime(2025, 3, 20, 1, 2, 3, 456789)
MAX_BIGINT = 2**63 - 1
HEADER = ",".join(CSV_COLUMNS)

ORDER_FEED = [
    ("1", "10", "YES", "3600", "75034", EARLY_TIMESTAMP),
    ("1", "10", "YES", "3600", "75034", EARLY_TIMESTAMP),
    ("001", "10", "YES", "3600", " 075034\t", LATE_TIMESTAMP),
    ("1", None, "YES", "3600", "75034", LATE_TIMESTAMP),
    ("2", "11", "yes", "7199", "+75034", EARLY_TIMESTAMP),
    ("2", "11", "NO", "7199", "75034", EARLY_TIMESTAMP),
    ("3", "20", "YES ", "0", "200", EARLY_TIMESTAMP),
    ("3", None, None, None, None, MICROSECOND_TIMESTAMP),
    ("4", "20", "YES", "9999999999", "200", LATE_TIMESTAMP),
    ("5", "21", "YES", "10000000000", "300", LATE_TIMESTAMP),
    ("-6", "99", "YES", "-1", "400", EARLY_TIMESTAMP),
    (str(MAX_BIGINT), str(MAX_BIGINT), "YES", "12.0", "500", LATE_TIMESTAMP),
    (str(MAX_BIGINT + 1), "", "YES", "1e3", "75034-0417", EARLY_TIMESTAMP),
    ("ORD-7", "１２", "YES", "2025-03-17 08:00", "\x0075034", LATE_TIMESTAMP),
    (None, "10", "YES", "5", " 75034", LATE_TIMESTAMP),
    ("8", "1 0", "", "+", "9" * 1400, EARLY_TIMESTAMP),
    ("9", "30", "YES", "5", "777", EARLY_TIMESTAMP),
]

ZIP_DOCUMENTS = [
    '{"zip": 75034, "customers": [{"id": 10, "address": "b"}, null, {"id": "10", "address": "a"}]}',
    '{"customers": [{"id": 10}, {"id": 10, "address": "b", "floor": 2}], "zip": " 075034"}',
    '{"zip": 200, "route": "R1", "customers": [{"id": 20, "address": "\\u00e9 \\"x\\"\\n"}]}',
    '{"zip": 200, "Route": 5, "customers": [{"id": 20.0, "address": "whole"}, {"id": "guest"}]}',
    '{"zip": 200, "ZIP": 300, "customers": [7, "x", [], {"ID": 21, "address": 12}, {}]}',
    '{"zip": 300, "customers": [], "extra": {}, "nothing": null, "none": []}',
    '{"zip": 300, "customers": null}',
    '{"zip": 400, "customers": {"id": 99, "address": "not in an array"}}',
    '{"zip": 400, "customers": "[{\\"id\\": 99}]"}',
    f'{{"zip": 500, "customers": [{{"id": {MAX_BIGINT}, "address": ""}}, {{"id": {MAX_BIGINT + 1}}}]}}',
    '{"zip": 777.0, "customers": [{"id": 30, "address": "fraction"}]}',
    '{"zip": "unknown", "customers": [{"id": 1, "address": "z"}]}',
    '{"zip": 600}',
    " {} ",
    '{"zip": 777, "customers": [{"id": 30, "address": "cut off"}',
    '{"zip": 777, "customers": [{"id": 30, "address": "trailing"}]}}',
    '[{"zip": 777, "customers": [{"id": 30, "address": "wrapped"}]}]',
    "{'zip': 777}",
    "null",
    "",
    None,
]

WAREHOUSE_INVENTORY = [
    (
        "A",
        '{"strawberry":"1","pineapple":"150","mango":"3","pears":null}',
        EARLY_TIMESTAMP,
    ),
    (
        "A",
        '{"strawberry":"1","pineapple":"150","mango":"3","pears":null}',
        EARLY_TIMESTAMP,
    ),
    ("A", '{"pineapple":"15","mango":-4}', LATE_TIMESTAMP),
    ("A", '{"pineapple":"1500","Mango":"7"}', LATE_TIMESTAMP),
    ("A", '{"pineapple":"199"', MICROSECOND_TIMESTAMP),
    (
        "a",
        '\n{ "pineapple" : " 150",\n "mango": "null", "cat. no": "" }  ',
        MICROSECOND_TIMESTAMP,
    ),
    (
        "B",
        '{"pineapple":100.5,"mango":{"a":[1,2]},"strawberry":true,"a`b":"1"}',
        EARLY_TIMESTAMP,
    ),
    (
        "C",
        '{"pineapple":"1.5e2","mango":12.0,"strawberry":" 8 ","":"blank key"}',
        EARLY_TIMESTAMP,
    ),
    (
        "D",
        '{"pineapple":"100","strawberry":"-3","note":"🍍 \\"ripe\\""}',
        LATE_TIMESTAMP,
    ),
    ("D", '{"pineapple":"200"}', None),
    ("E", '{"pineapple":"1,50"}', EARLY_TIMESTAMP),
    ("E", "{}", LATE_TIMESTAMP),
    ("", '{"pineapple":"0150"}', EARLY_TIMESTAMP),
    (None, '{"pineapple":"150d"}', EARLY_TIMESTAMP),
    ("F", '{"pineapple":"150"} and more', EARLY_TIMESTAMP),
    ("F", '{"pineapple":"150"},{"pineapple":"160"}', EARLY_TIMESTAMP),
    ("F", "[]", EARLY_TIMESTAMP),
    ("F", "null", EARLY_TIMESTAMP),
    ("F", "", EARLY_TIMESTAMP),
    (None, None, None),
]

PHONE = ("phone", "555-0100")
FAX = ("fax", "555-0101")
LONG_URL = "https://example.org/" + "é" * 40_000


def _make_person(key, identifiers=None, contacts=None, **overrides):
    names = {"name": f"Name {key}", "given_name": "Given 😀", "family_name": key}
    return {
        "id": key,
        **names,
        "identifiers": identifiers,
        "contact_details": contacts,
        **overrides,
    }


PERSONS = [
    _make_person(
        "p1",
        [("s", "1"), ("s", "1"), None],
        [PHONE, None, PHONE],
        links=[("long", LONG_URL), (None, None)],
        images=[("u",), None],
        other_names=[("ja", "ヴア\n")],
    ),
    _make_person("P1", [("s", "1"), ("t", "2")], [], links=[], given_name=None),
    _make_person("p2", [("t", "2"), ("s", "")], [FAX]),
    _make_person("p3", [("s", ""), ("s", "2"), (None, "9")], None, name=None),
    _make_person("p4", [(None, "9"), ("s1", ""), ("", "s1")], [(None, None)]),
    _make_person("～", [("a", "bc")], [FAX, PHONE]),
    _make_person("😀", [("ab", "c")], [PHONE]),
    _make_person("unused", []),
]

ORGANIZATIONS = [
    ("o1", "Assembly", "legislature", 10, [("en", "The Assembly")], [("s", "o")]),
    ("o2", "Assembly", "committee", None, [], None),
    ("o3", "ASSEMBLY", "Legislature", 3, None, []),
    ("o4", None, "legislature", 4, None, None),
    ("o5", "", "party", 5, None, None),
    ("o6", "007", None, 6, None, None),
    ("o7", "a/b: c=100% d'é %2F [x]*", "legislature", 7, None, None),
    ("o8", "No members", "legislature", 8, None, None),
    ("o9", "Only strangers", "party", 9, None, None),
]

MEMBERSHIPS = [
    *[("p1", "o1", "member", "2001", "2002")] * 9,
    *[("～", "o2", "member", "1999-01-01", None)] * 62,
    ("p1", "o1", None, None, None),
    ("P1", "o3", "chair", "2003", None),
    ("P1", "o3", "Chair", "2003", "2004"),
    ("p2", "o4", "member", "2005", None),
    ("p3", "o5", "member", "2006", None),
    ("p4", "o6", "deputy", "2007", "2008"),
    ("p4", "o6", "deputy", "2007", None),
    ("😀", "o7", "member", "2009", None),
    ("unused", "O1", "member", None, None),
    ("stranger", "o9", "member", None, None),
    (None, "o1", None, None, None),
    *[(None, None, None, None, None)] * 2,
]

HOSPITAL_CHARGES = [
    ("1 - A", "7", "ONE", "X", "QA", 1, "QA - X", 5, "$12.50", "$10.00", "$8.00"),
    ("1 - A", "7", "ONE", "X", "QA", 1, "QA - X", 5, "$12.50", "$10.00", "$8.00"),
    (
        "1 - A",
        " 007 ",
        "ONE, INC",
        "X",
        "QA",
        1,
        "QA - X",
        5,
        "12.50",
        "$1,200.00",
        "$",
    ),
    ("2 - B", "8", None, "Y", "QA", 2, "r", None, "💲1e2", "$ 5 ", "$-3"),
    ("2 - B", "8", "TWO", None, "QB", None, None, 1, "$NaN", "$Infinity", "$1e999"),
    ("2 - B", "8", "TWO", "Y", None, 2, "r", 1, "$.5", "$5.", "$1d"),
    (None, "10", "TEN", "Z", "QA", 3, "r", 1, None, "$20", None),
    ("3 - C", "15", "", "", "", 0, "", 0, "", "$0", "-$4"),
    *[
        ("1 - A", provider, "BAD", "X", "QA", 1, "r", 1, "$1", "$1", "$1")
        for provider in (None, "", "pending", "H-7", "7.0", str(MAX_BIGINT + 1))
    ],
]

CHARGE_FILES = {
    "first.csv": [
        HEADER,
        "1 - A,7,ONE,X,QA,1,QA - X,5,$12.50,$10.00,$8.00",
        '"2 - B, MILD",8,"TWO ""NORTH""", Y ,QA,02,back\\slash,1.5,"$1,200.00",,""',
        "",
        "too,few",
        "1 - A,7,ONE,X,QA,1,QA - X,5,$12.50,$10.00,$8.00,too many",
        "1 - A,7,ONE,X,QA,1,QA - X,5,$12.50,$10.00,$8.00,",
        ",,,,,,,,,,",
        "#4 - D, 9 ,é😀,null,NULL,zip,\\N,1,$1,$2,$3",
        HEADER,
        "1 - A,pending,ONE,X,QA,1,QA - X,5,$1,$1,$1",
    ],
    "_odd name [1]/é%.csv": [
        HEADER,
        ",10,TEN,Z,QA,3,r,1,,$20,",
        ",10,TEN,Z,QA,3,r,1,,$20,",
    ],
    "empty.csv": [HEADER],
}

LABEL = ("Label", None)
TRACK_CATALOG = [
    (
        1,
        "One 🎵",
        "A",
        60,
        ("T", 1999, None, LABEL),
        ["x", None, "x"],
        [("c", ["r", None])],
        None,
    ),
    (2, 'Two "b"', None, None, None, [], [], None),
    (3, None, "C", 0, (None, None, None, (None, None)), None, None, None),
    (
        4,
        "Four",
        "D",
        1,
        ("T", None, None, None),
        [None],
        [None, (None, None), (None, [])],
        None,
    ),
    (
        MAX_BIGINT,
        "",
        "",
        MAX_BIGINT,
        None,
        [""],
        [("c", None), ("c", ["r"]), ("c", ["r"])],
        None,
    ),
]


def _make_nested_object(depth):
    return {
        "title": f"level {depth}",
        **({"origin": _make_nested_object(depth - 1)} if depth else {}),
    }


TRACK_FILES = {
    "a.json": [
        '{"track_id": 1, "track_name": "Old", "artist_name": "A", "duration": 60, "lyrics": null}',
        '{"track_id": "01", "track_name": "One \\ud83c\\udfb5", "artist_name": "A", '
        '"duration": "7"}',
        '{"track_id": 2, "track_name": "Two \\"b\\"", "duration": 236.5, "genres": [], '
        '"album": {}}',
        '{"track_id": 3, "track_name": "", "artist_name": "C", "duration": {"min": 1, "sec": [2]}}',
        '{"track_id": 9.0, "duration": 236.0, "Duration": true, "genres": "pop", "a/b": {"~": 1}}',
        "",
        '{"track_id": 4, "track_name": "cut',
        '{"track_id": 4} trailing',
    ],
    "b.json": [
        '{"track_id": "T-5", "duration": "3:35", "genres": [null, "x", ["y"], {"k": 1}], "*": 1}',
        f'{{"track_id": {MAX_BIGINT + 1}, "duration": [1], "cat. no": "K", '
        '"a": {"b": 1}, "a.b": 2}',
        '{"track_id": 6, "credits": [null, {}, {"name": "c", "roles": ["r", null]}], "a.b": "x"}',
        json.dumps({"track_id": None, "origin": _make_nested_object(15)}),
        "{}",
        "[1]",
        "upload interrupted",
    ],
}


def _interleave_lines(files):
    """Return (sequence number, file name, line) rows, numbered to interleave the files."""
    return [
        (line_index * len(files) + file_index, file_name, line)
        for file_index, (file_name, lines) in enumerate(files.items())
        for line_index, line in enumerate(lines)
    ][::-1]


TABLES = {
    "people": [("a", 20), ("a", 21), ("a", 21), (None, 999), (" ", None), ("", -1)],
    "order_feed": ORDER_FEED,
    "zip_customers": list(enumerate(ZIP_DOCUMENTS)),
    "warehouse_inventory": WAREHOUSE_INVENTORY,
    "persons": PERSONS,
    "organizations": ORGANIZATIONS,
    "memberships": MEMBERSHIPS,
    "hospital_charges": HOSPITAL_CHARGES,
    "charge_csv_lines": _interleave_lines(CHARGE_FILES),
    "track_catalog": TRACK_CATALOG,
    "track_json_lines": _interleave_lines(TRACK_FILES),
}


def write_data_folder(
    output_dir: Path, schema_dir: Path, *, empty: bool = False
) -> None:
    """Write the tables as Parquet using schemas from ``schema_dir``, with no rows if ``empty``."""
    for name, rows in TABLES.items():
        schema = pq.read_schema(schema_dir / f"{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table = pa.Table.from_pylist([] if empty else records, schema)
        pq.write_table(table, output_dir / f"{name}.parquet")

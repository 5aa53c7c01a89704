"""Generate small, randomized source tables with ties, nulls, duplicates and malformed values.

All data is synthetic, including the deliberately corrupted API pages and CSV lines.
"""

import json
import random
from datetime import date, timedelta

from leadmart.sources.schemas import DEFECT_FLAGS, MAIN_FLAGS
from tests.support import at, catalogue, write_sources, page

LONG_NAME = "a_very_long_question_" * 15

_INSTANTS = [
    *(at(f"{year}-01-01") for year in range(2019, 2026)),
    at("1969-12-31T23:59:59.999999"),
    at("2019-12-31T23:59:59.999"),
    at("2023-12-31T23:59:59.999999"),
    at("2024-02-29T23:00:00"),
    at("2024-03-02T01:00:00"),
    at("2024-09-29T02:50:00"),
    at("2025-03-25"),
    at("2025-03-31T23:59:59.999999"),
    at("2025-04-01"),
    at("2025-06-30T23:59:59.999"),
    at("2025-07-01"),
]
_TIME_TEXTS = [
    *(timestamp.isoformat() for timestamp in _INSTANTS),
    *(
        "2025-04-01",
        "2025-04-01 05:30:00+05:30",
        "2025-04-08T00:00:00",
        "2025-05-05T10:00:00.5Z",
    ),
    *("2024-09-29T02:50:00", "2025-03-31T20:00:00-04:00", None, None),
    *(
        "",
        "n/a",
        "2025-02-30",
        "2025-04-01T24:00:00Z",
        " 2025-04-01",
        "2025-04-01\n",
        "2025-4-1",
    ),
]
_COUNTS = [
    None,
    None,
    "0",
    "0",
    "1",
    "2",
    " 7 ",
    "007",
    "+3",
    "-2",
    "2.0",
    "",
    "1,204",
    "\t4",
]
_COUNTS += ["9223372036854775807", "9223372036854775808"]
_TEXTS = {
    "email": [
        None,
        "",
        "none",
        " A@x.example",
        "a@X.example",
        "b@x.example",
        "c@x.example",
    ],
    "phone": [
        None,
        "123456",
        "+999 123-4567",
        "9991234567",
        "555 0000 111",
        "000 0000 222",
    ],
    "hs_lead_status": [
        None,
        "",
        "New",
        "New",
        "Retained",
        "Retained",
        "retained",
        "Lost",
    ],
    "lifecyclestage": [None, "lead", "customer", "customer", "Customer"],
    "qualified_score": [None, "pending", "0", "35", "80", "1000"],
    "hs_last_sales_activity_date": _TIME_TEXTS,
    "num_notes": _COUNTS,
    "hs_email_open": _COUNTS,
    "hs_email_click": _COUNTS,
    "num_contacted_notes": _COUNTS,
    "utm_campaign": [None, "", "spring", "spring", "Spring", "año"],
    "utm_source": [None, "google"],
    "utm_medium": [None, "cpc"],
    "utm_term": [
        None,
        " ",
        " Lemon",
        "lemon ",
        "\U0001f697",
        "ａ",
        *"abcdefghijklmnop",
    ],
    "gclid": [None, "", "click", "Click", 'a,"b"'],
    "crm_owner_id": [None, "", "o1", "o1", "o2", "o3", "o4", "unknown"],
    "crm_team_id": [None, "", "t1", "t1", "t2"],
    "source_traffic": [
        None,
        "",
        "Google fb",
        "surfboard",
        "TIK TOK",
        "plumbing",
        "Referral",
    ],
}
_MAKES = ["Arvo", "Arvo", "Arvo", "Arvo ", "Belk", "Belk", "Éon", "nan", "", None]
_MODELS = ["One", "One", "Two", "two", "Three", 'Four, 19"', "\U0001f697", "", None]
_ENTRIES = [None, "", " ", "Arvo One", " arvo one", "Arvo  One", "Belk Two", "Blek Two"]
_ENTRIES += ["Éon", "Eo"]
_CSV_FIELDS = ["1", "0", "1", "0", '"1"', " 7 ", "2020"] * 8
_CSV_FIELDS += [
    "",
    '""',
    "NA",
    '"N/A"',
    "1.5",
    "1e3",
    "x",
    '"a,b"',
    '"a ""b"""',
    'a"b',
    '"open',
]


def write_edge_case_sources(folder, seed):
    """Write all declared sources to `folder`, skewed so one contact has a third of the versions."""
    rng = random.Random(seed)
    contact_ids = ["hot"] * 60 + [
        "",
        "Hot",
        "hot ",
        "\U0001f697",
        "ａ",
        *map(str, range(115)),
    ]
    write_sources(
        folder,
        contact_versions=_random_versions(rng, contact_ids),
        contact_pages=[
            _random_page(rng, contact_ids, page_id)
            for page_id in rng.sample(range(500), 90)
        ],
        contact_properties=catalogue(
            *_TEXTS,
            "Email",
            "utm.extra",
            "a `b`",
            "page_id",
            LONG_NAME + "1",
            LONG_NAME + "2",
        ),
        pull_state=[
            {"state_key": "contacts", "high_water": "2024-03-02T01:00:00Z"},
            {
                "state_key": "contacts_search",
                "high_water": rng.choice(["2025-03-25", "never"]),
            },
        ],
        owners=[
            {
                "id": "o1",
                "firstname": "Bo",
                "lastname": None,
                "teams": ["North", "South", "North"],
            },
            {"id": "o1", "firstname": None, "lastname": None, "teams": ["East"]},
            {"id": "o2", "firstname": "", "lastname": "Li", "teams": [None, "North"]},
            {"id": "o2", "firstname": "", "lastname": "Li", "teams": [None, "North"]},
            {"id": "o3", "teams": []},
            {"id": "o4", "teams": [None]},
            {"id": "idle", "teams": ["West"]},
            {"id": "teamless", "teams": [None]},
        ],
        settlements=[_random_settlement(rng, row_id) for row_id in range(400)],
        settlement_csv=[
            {
                "line_id": line_id,
                "file_name": "export.csv",
                "line_text": _random_csv_line(rng),
            }
            for line_id in range(300)
        ],
        open_cases=[
            _random_vehicle(rng)
            | {
                "case_id": case_id,
                "contact_id": rng.choice([None, "deleted", *contact_ids]),
                "opened_at": rng.choice([None, *_INSTANTS]),
            }
            for case_id in range(150)
        ],
        vehicle_lookup=[
            {"line_no": 1, "original_entry": "Arvo One", "make": "Arvo", "model": None},
            {
                "line_no": 2,
                "original_entry": "ARVO ONE ",
                "make": "Arvo",
                "model": "One",
            },
            {
                "line_no": 3,
                "original_entry": "arvo one",
                "make": "Belk",
                "model": "Two",
            },
            {"line_no": 4, "original_entry": " ", "make": "Belk", "model": "Two"},
            {"line_no": 5, "original_entry": "éon", "make": "Éon", "model": ""},
            {
                "line_no": 6,
                "original_entry": "Belk Two",
                "make": "Belk",
                "model": "Two",
            },
        ],
        coefficient_sets=_random_coefficients(rng),
    )


def _random_versions(rng, contact_ids):
    rows = []
    for load_seq in rng.sample(range(10_000), 420):
        new_row = {name: rng.choice(values) for name, values in _TEXTS.items()}
        # Base half of the rows on an earlier row to produce multi-version periods and replays.
        row = dict(rng.choice(rows)) if rows and rng.random() < 0.5 else new_row
        row.setdefault("id", rng.choice(contact_ids))
        for column in ("createdat", "updatedat", "hs_lastmodifieddate"):
            if column not in row or rng.random() < 0.4:
                row[column] = rng.choice([None, *_INSTANTS])
        rows.append(
            row | {"load_seq": load_seq, "loaded_at": rng.choice(_INSTANTS[4:9])}
        )
    duplicate_row = rows[0] | {
        "load_seq": 10_000,
        "hs_lastmodifieddate": at("2025-06-28T01:02:03.004"),
    }
    return rows + rng.sample(rows, 40) + [duplicate_row] * 120


def _random_page(rng, contact_ids, page_id):
    cursors = [None, None, "", "a", "b", "c"]
    records = [_random_record(rng, contact_ids) for _ in range(rng.randrange(7))]
    raw_page = page(
        page_id,
        *records,
        *records[: rng.randrange(2)],
        after=rng.choice(cursors),
        request_after=rng.choice(cursors),
        pull_id=rng.randrange(14),
        fetched_at=rng.choice(_INSTANTS),
        http_status=rng.choice([200] * 12 + [None, 429]),
    )
    body = raw_page["body"]
    valid_bodies = [body, json.dumps(json.loads(body), indent=1)]
    malformed_bodies = [None, "", "<html>", "{}", '{"results": {}}']
    malformed_bodies += [body[:-1], body + "}", f"[{body}]", body * 2]
    return raw_page | {"body": rng.choice(valid_bodies * 20 + malformed_bodies)}


def _random_record(rng, contact_ids):
    properties = {name: rng.choice(values) for name, values in _TEXTS.items()}
    properties["hs_lastmodifieddate"] = rng.choice(
        [*_TIME_TEXTS, "1745000000123", 1746000000000]
    )
    extra_values = [None, 12, 12, -3, 4.5, True, "3", " 7 ", 'say ": 1,', ""]
    extra_names = [
        "Email",
        "utm.extra",
        "a `b`",
        "page_id",
        "año",
        LONG_NAME + "1",
        LONG_NAME + "2",
    ]
    for name in extra_names:
        if rng.random() < 0.7:
            properties[name] = rng.choice(extra_values)
    record = {
        "id": rng.choice([None, "new", "newer", *contact_ids]),
        "createdAt": rng.choice(_TIME_TEXTS[:-5]),
        "updatedAt": rng.choice(_TIME_TEXTS),
        "properties": rng.choice([properties] * 15 + [None, {}]),
    }
    return {key: value for key, value in record.items() if rng.random() < 0.97}


def _random_vehicle(rng):
    return {
        name: rng.choice([0] * 60 + [1] * 30 + [2, None]) for name in DEFECT_FLAGS
    } | {
        "vehicle_entry": rng.choice(_ENTRIES),
        "make": rng.choice(_MAKES),
        "model": rng.choice(_MODELS),
        "model_year": rng.choice([None, *range(1998, 2025)]),
        "structural": 0,
    }


def _random_settlement(rng, row_id):
    amounts = [None, float("nan"), float("inf"), 0.0, 9e5, *range(9_000, 30_000, 500)]
    return _random_vehicle(rng) | {
        "row_id": row_id,
        "case_id": rng.choice([None, *range(-20, 250)]),
        "settled_on": rng.choice(
            [None, *(date(2022, 12, 31) + timedelta(d) for d in range(20))]
        ),
        "amount": rng.choice(amounts),
    }


def _random_csv_line(rng):
    return ",".join(rng.choices(_CSV_FIELDS, k=rng.choice([10] * 10 + [0, 9, 11])))


def _random_coefficients(rng):
    features_by_set = {
        "encoded": [
            *("Intercept", "cat__Make_Arvo", "cat__Make_Arvo ", "cat__Model_Two"),
            *(f"remainder__{title}" for title in ["Year", *MAIN_FLAGS.values()]),
        ],
        "plain": [
            *(
                "Year",
                "Make_Belk",
                "cat__Make_Belk",
                "Make_nan",
                "Model_nan",
                "Model_",
                "Colour",
            ),
            *DEFECT_FLAGS.values(),
        ],
    }
    return [
        {
            "set_name": name,
            "feature": feature,
            "coefficient": rng.choice([0.0, -81.5, 12.25, 7e3]),
        }
        for name, features in features_by_set.items()
        for feature in features
    ]

"""Small input datasets that cover edge cases.

All data is synthetic, including the card numbers, accounts and corrupted lines.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from quayside.plans.athletes.queries import ATHLETE_EVENTS
from quayside.plans.cards.queries import CARD_FILES
from quayside.plans.devices.queries import DEVICE_DOCS
from quayside.plans.games.queries import GAME_LOGS, IP_LOCATIONS
from quayside.plans.incidents.queries import INCIDENT_LINES
from quayside.plans.members.queries import MEMBERSHIPS, ORGANIZATIONS, PERSONS
from quayside.plans.stores.queries import STORE_CHANGES
from quayside.plans.text_files import TEXT_LINES
from quayside.plans.tolls.queries import TOLL_MESSAGES
from tests.comparison import make_arrow_table

EARLY = datetime(2024, 3, 10, 2, 30, 15, 999999)
CUTOFF = datetime(2024, 3, 20)
LATE = datetime(2024, 3, 31, 2, 30)
BASE_IP_ADDRESS = 10 << 24
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_parquet(path: Path, rows: list[tuple], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_inputs(folder: Path, empty: bool = False) -> Path:
    """Write each input dataset as a directory of two Parquet files, with rows in random order."""
    inputs = [
        (GAME_LOGS, game_logs()),
        (IP_LOCATIONS, ip_locations()),
        (CARD_FILES, card_files()),
        (DEVICE_DOCS, device_docs()),
        (INCIDENT_LINES, incident_lines()),
        (PERSONS, persons()),
        (MEMBERSHIPS, memberships()),
        (ORGANIZATIONS, organizations()),
        (ATHLETE_EVENTS, athlete_events()),
        (TEXT_LINES, text_lines()),
        (TOLL_MESSAGES, toll_messages()),
        (STORE_CHANGES, store_changes()),
    ]
    for dataset, rows in inputs:
        rows = [] if empty else random.Random(7).sample(rows, len(rows))
        for part in (0, 1):
            path = Path(dataset.path(folder), f"part-{part}.parquet")
            write_parquet(path, rows[part::2], dataset.schema)
    return folder


def make_log_line(
    login="ann",
    event="login",
    time="2024-03-09 10:00:00",
    ip="10.0.0.1",
    **extra_fields,
) -> str:
    fields = {
        "user_login": login,
        "user_event": event,
        "datetime_iso8601": time,
        "ip_address": ip,
    }
    return json.dumps({**fields, **extra_fields})


def game_logs() -> list[tuple]:
    timestamps = [
        "2024-03-09 10:00:59",
        "2024-03-09T10:01:00Z",
        "2024-03-09 10:11:00.123456789",
        "2024-03-09 10:51:00",
        "2024-03-10 02:30:00",
        "2024-03-10 08:59:59",
        "2024-03-10 09:00:00",
        "1969-12-31 23:59:59.5",
        "2024-02-30 10:00:00",
        "2024-03-09 24:00:00",
        "2024-03-09 10:00:00.1234567891",
        "2024-03-09 10:00:00\n",
        "2024-03-09",
        "0000-01-01 00:00:00",
        None,
        20240309,
    ]
    addresses = [
        *(
            "10.0.0.0",
            "10.0.0.255",
            "010.000.001.000",
            "10.0.1.1",
            "10.0.2.0",
            "10.3.0.7",
        ),
        *("10.9.0.1", "10.9.1.1", "10.9.2.1", "10.9.3.1", "255.255.255.255", "0.0.0.0"),
        *("10.0.0.256", "10.0.0", " 10.0.0.1", "10.0.0.1\n", "::1", "", None, 5),
    ]
    logins = [
        "Ann",
        "ann ",
        "",
        None,
        42,
        True,
        10**25,
        "é" * 100,
        "😀" * 101,
        "fake user",
        "\uffff",
    ]
    lines = [
        *[
            make_log_line(time=time, event=("login", "logoff")[n % 2])
            for n, time in enumerate(timestamps)
        ],
        *[
            make_log_line(f"chain{n // 2}", ip=address)
            for n, address in enumerate(addresses)
        ],
        *[
            make_log_line(f"chain{(n + 1) // 2}", ip=address)
            for n, address in enumerate(addresses)
        ],
        *[
            make_log_line(login, time=time)
            for login in logins
            for time in timestamps[:2]
        ],
        *[
            make_log_line("twin", event)
            for event in ("login", "login", "logoff", None, "x" * 26)
        ],
        make_log_line("a guest", time="2024-03-10 02:30:00"),
        make_log_line("Fake User"),
        make_log_line("bob", note="a fake user 2"),
        make_log_line("both", agent=""),
        make_log_line("old", ip=None, agent="Browser/1.0"),
        ' {"User_Login": "case"}\r',
        '{\n"user_login": "two lines"}',
        '{"user_login": "fake\\u0020user"}',
        BYTE_ORDER_MARK + make_log_line(),
        make_log_line() + make_log_line(),
        make_log_line() + "]",
        make_log_line()[:30],
        *("", "{}", "[]", "null", "{'user_login': 'single'}"),
    ]
    rows = [
        (f"feed/{n % 3}.json", 3 * n + 2, EARLY, line) for n, line in enumerate(lines)
    ]
    rows += [
        ("feed/0.json", 10**12 + n, CUTOFF, line) for n, line in enumerate(lines[::2])
    ]
    return [
        *rows,
        ("x" * 101, 1, LATE, make_log_line()),
        ("ü [1]*=%41", -4, LATE, make_log_line()),
    ]


def ip_locations() -> list[tuple]:
    ranges = [
        (BASE_IP_ADDRESS, BASE_IP_ADDRESS + 255, "Alpha", "America/Denver"),
        (BASE_IP_ADDRESS + 255, BASE_IP_ADDRESS + 256, None, "Asia/Kathmandu"),
        (BASE_IP_ADDRESS + 255, BASE_IP_ADDRESS + 256, None, "Asia/Kathmandu"),
        (BASE_IP_ADDRESS + 257, BASE_IP_ADDRESS + 257, "", "Australia/Lord_Howe"),
        (BASE_IP_ADDRESS + 600, BASE_IP_ADDRESS + 400_000, "Wide", "Europe/Warsaw"),
        (BASE_IP_ADDRESS + 600, BASE_IP_ADDRESS + 700, "Inner", "UTC"),
        (BASE_IP_ADDRESS + 512, BASE_IP_ADDRESS + 1, "Reversed", "UTC"),
        (BASE_IP_ADDRESS, None, "Open", "UTC"),
        (-5, 0, "Below", "Pacific/Auckland"),
        (2**32 - 1, 2**40, "Beyond", "Asia/Tokyo"),
    ]
    for n, timezone in enumerate([None, "", "+01:00", "europe/warsaw"]):
        start = BASE_IP_ADDRESS + (9 << 16) + 256 * n
        ranges.append((start, start + 255, "No zone", timezone))
    return [
        (low, high, city, "Region", city and "XX", timezone)
        for low, high, city, timezone in ranges
    ]


def make_card_element(number=4000000000000000001, **overrides) -> dict:
    defaults = {
        "id": 1,
        "type": "PURCHASE",
        "amount": 12.5,
        "currency": "USD",
        "approved": True,
    }
    transaction = {**defaults, "timestamp": "2024-03-10T02:30:00Z", **overrides}
    return {
        "transaction": transaction,
        "card": {"number": number},
        "merchant": {"id": 7},
    }


def card_files() -> list[tuple]:
    amounts = [600, 599.99, "-12.50", "+3", "1e2", " 5", "NaN", 1e-7, True, None, [1]]
    timestamps = [
        "2024-03-11T00:00:00.123456789123",
        "2024-03-11 00:00:00",
        "2024-13-01T00:00:00",
        5,
    ]
    elements = [
        *[
            make_card_element(id=10 + n, amount=amount)
            for n, amount in enumerate(amounts)
        ],
        *[
            make_card_element(id=30 + n, timestamp=time)
            for n, time in enumerate(timestamps)
        ],
        *[
            make_card_element(number, id=40)
            for number in (9999999999999999999, "00x", 1.5, None, "")
        ],
        *[
            make_card_element(id=50, approved=approved)
            for approved in (False, "true", 1, None)
        ],
        *[make_card_element(id=60, type="REFUND", currency=None)] * 2,
        make_card_element(id=None, type=5, currency=840),
        {"Transaction": {"id": 1}, "card": None},
        *(None, 5, "text", [], {}),
    ]
    file_contents = {
        "a/CARD_1.json": json.dumps(elements),
        "b/CARD_1.json": json.dumps(elements[8:14], indent=2) + "\n",
        "CARD_cut.json": json.dumps(elements)[:400],
        "CARD_twice.json": "[{}][{}]",
        "CARD_closed.json": "[{}]]",
        "CARD_object.json": json.dumps(make_card_element()),
        "CARD_null.json": "null",
        "CARD_blank.json": "",
        "CARD_empty.json": " [] ",
        "card_lower.json": json.dumps(
            [make_card_element(currency="€")], ensure_ascii=False
        ),
        "folder/": "[1]",
    }
    rows = list(
        zip(file_contents, cycle([EARLY, CUTOFF, LATE]), file_contents.values())
    )
    return [
        *rows,
        rows[0],
        ("CARD_kept.json", datetime(2024, 3, 25), json.dumps(elements[-8:])),
    ]


def device_docs() -> list[tuple]:
    numbers = [
        "2.5",
        "-2.5",
        '"-12.5"',
        '"0.49"',
        "9" * 38,
        "1" + "0" * 38,
        "1e2",
        '"1e2"',
        "true",
    ]
    numeric_events = ",".join(
        f'{{"f":{number},"v":{{"TMPI":{number},"tmpi":1}}}}' for number in numbers
    )
    raw_values = [
        '"1,2, 3,"',
        '""',
        "null",
        "7",
        "2.50",
        "false",
        '{"z":[[1],[]],"a":{}}',
        '["é"]',
    ]
    raw_value_events = ",".join(
        f'{{"rv":{value},"v":{{"ERRS":2}}}}' for value in raw_values
    )
    timestamp_events = ",".join(
        f'{{"t":{t}}}' for t in (-1, 0, 253402300799999, 253402300800000, 10**30)
    )
    docs = [
        f'{{"device_type":"server","version":2.60,"events":[{numeric_events}]}}',
        f'{{"device_type":"server","version":"2.6","events":[{raw_value_events}]}}',
        f'{{"device_type":5,"version":null,"events":[{timestamp_events}]}}',
        *[
            '{"events":[null,{"f":null},5,[],{}],"a.b":1,"a":{"b":"2"},"":[[[{"x":true}]]]}'
        ]
        * 2,
        *[
            f'{{"events":[0,{{"f":{value}}}]}}'
            for value in ("[]", "{}", '"7.5"', "false")
        ],
        *(
            '{"events":[]}',
            '{"events":null}',
            '{"events":{"1":{"f":1}}}',
            '{"Events":[{}]}',
            "{}",
        ),
        *('{"events":[{"f":1}', "[]", ""),
    ]
    file_names = [f"server/{version}/2024/03/a.json" for version in ("2.6", "2.61")]
    file_names.append(f"{file_names[0]}.tmp")
    rows = [
        (file_names[0], 2 * n + 5, (EARLY, LATE)[n % 2], doc)
        for n, doc in enumerate(docs)
    ]
    return [*rows, *[(name, 1, CUTOFF, docs[1]) for name in file_names[1:]]]


def make_incident_line(**overrides: str) -> str:
    """Build an incident CSV line from valid defaults, overriding any of fields ``f1`` to ``f13``."""
    defaults = (
        "I1,001,Theft,THEFT,A1,,4/3/2024 7:05,2024,3,Monday,7,Part One,MAIN ST".split(
            ","
        )
    )
    return ",".join(
        overrides.get(f"f{n}", default) for n, default in enumerate(defaults, start=1)
    )


def incident_lines() -> list[tuple]:
    texts = ['"a, ""b"" \\"', ' " padded " ', '""', '"NULL"']
    texts += [r"a\, b\\", '12" nail', "NULL", r"\ x\  "]
    valid_lines = [
        *[make_incident_line(f4=text, f13=text) for text in texts],
        make_incident_line(f13="ends with \\"),
        make_incident_line(f5="😀" * 10, f6="Y", f7="10/03/2024 02:30") + "\r",
        make_incident_line(f8="+" + "9" * 38, f9="-03", f13="a\rb"),
        make_incident_line(),
        make_incident_line(),
    ]
    invalid_lines = [
        *[
            make_incident_line(f4=text)
            for text in ('"open', '"closed" early', '"a""', "a,b")
        ],
        *[
            make_incident_line(f7=time)
            for time in ("30/2/2024 7:05", "4/3/24 7:05", "4/3/2024 24:00")
        ],
        make_incident_line(f1="NULL", f2="x" * 11),
        make_incident_line(f5="😀" * 11, f8="x"),
        make_incident_line(f8="1" * 39),
        make_incident_line(f11='""'),
        *("", '"'),
    ]
    files = {
        "good.csv": valid_lines,
        "bad.csv": [*valid_lines[:2], *invalid_lines],
        "header.csv": [],
        "late.csv": valid_lines[:3],
    }
    arrival_times = dict(zip(files, (EARLY, CUTOFF, datetime(2024, 3, 13), LATE)))
    rows = [
        (name, 2 * n + 1, arrival_times[name] + timedelta(days=n), line)
        for name, lines in files.items()
        for n, line in enumerate(['"an unread header', *lines])
    ]
    return [*rows, ("headless.csv", 2, LATE, make_incident_line(f1="I2"))]


def persons() -> list[tuple]:
    def make_person(person_id, contacts, images=None, name="1999"):
        string_fields = (
            person_id,
            name,
            "Zoë",
            "",
            None,
            None,
            "1950-01-02",
            None,
            None,
        )
        return (
            *string_fields,
            contacts,
            [],
            images,
            [None],
            [{"lang": None, "name": "a\nb", "note": "7"}],
        )

    phone = {"type": "phone", "value": "555-0100"}
    duplicate = make_person("p1", [phone, None, phone, {"type": None, "value": None}])
    others = (
        make_person("p2", None, [{"url": None}]),
        make_person("p3", []),
        make_person("p4", [phone]),
    )
    return [duplicate, duplicate, *others]


def organizations() -> list[tuple]:
    names = [
        "007",
        "a/b=c%41",
        "Comité",
        "",
        None,
        "Same",
        "Same",
        "2024-01-01",
        " ",
        "Unused",
    ]
    return [
        (f"o{n}", name, "committee", None, n or None) for n, name in enumerate(names)
    ]


def memberships() -> list[tuple]:
    join_keys = [(f"p{n % 3 + 1}", f"o{n % 9}") for n in range(20)]
    join_keys += [
        ("P1", "o1"),
        ("p1", "O1"),
        (None, "o1"),
        ("p1", None),
        (None, None),
        (None, None),
    ]
    return [(*keys, "member", None, None, "term/1", "1990", None) for keys in join_keys]


def athlete_events() -> list[tuple]:
    def make_entry(age, height, weight, name="Kim", sex="F", year=2000, medal="NA"):
        return (
            1,
            name,
            sex,
            age,
            height,
            weight,
            "007",
            year,
            "",
            "City",
            "Sport",
            "Event",
            medal,
        )

    rng = random.Random(3)
    measurements = [[str(rng.randint(20, 190)) for _ in range(3)] for _ in range(12)]
    texts = ["NA", "", " NA", "na", "NaN", "1e2", "70.", ".5", " +70.5 ", "70\t", None]
    return [
        *[
            make_entry(*values, sex="MF"[n % 2], year=2000 + n % 3)
            for n, values in enumerate(measurements)
        ],
        *[make_entry("20", "170", text) for text in texts],
        *[make_entry(text, "NaN", "60", year=1990) for text in texts],
        *[
            make_entry("20", "170", "60", name)
            for name in ('a "b", c\\', " pad ", "two\r\nlines", None)
        ],
        make_entry("20", "170", "NA", sex="m", year=None),
        (None,) * 13,
    ]


def text_lines() -> list[tuple]:
    payment = "Mon Mar  4 00:24:09 2024 269567   4008 G4DD8 tag  KC20"
    visits = ["1.5# -2.5 #AB-É#No#7", "##", "1e2#2#x", "1#2", " #2#x", '+1#2#"Q"\r']
    readings = [str(n * 37 % 101 - 50) for n in range(150)]
    files = {
        "toll/a/vehicle-data.csv": ["1,t,9,véhicule,2", '2,,9," van\r', "", "4,t"],
        "toll/a/tollplaza-data.tsv": [
            "1\tt\t9\tcar\t2\t4008\tG4\r",
            "2\t\t\t\t\t\ta,b",
            "",
        ],
        "toll/a/payment-data.txt": [
            f"  1 {payment}",
            f"2 {payment}",
            "",
            f" 5 {payment}\r\r",
            " ",
        ],
        "toll/b/payment-data.txt": ["1"],
        "/vehicle-data.csv": ["1,a\\,b\nc,d"],
        "web/a/access-log.txt": [
            "header",
            *[f"2024-03-10 02:30:00#{visit}" for visit in visits],
            *("#1#2#x", "2024-02-30 00:00:00#1#2#x", "2024-03-10T02:30:00#1#2#x", ""),
        ],
        "hosts/a/accounts.txt": [
            'a,"b":x:007:1:c: /home/é\\ :/bin/sh',
            "#c:x:1:1::/\rx\r",
            *(":::::", "short:x:1:1:c", "neg:x:-1:1::/", f"long:x:{'1' * 19}:1::/", ""),
        ],
        "/accounts.txt": [":::::"],
        "sensors/a/temperature.log": [
            *readings[:70],
            "NaN",
            "",
            " +1.5 \r",
            "1e2",
            *readings[70:],
        ],
        "sensors/b/temperature.log": ["-0.5"],
        "sensors/c/temperature.log": ["error"],
        "other/notes.txt": ["ignored"],
    }
    return [
        (*path.rsplit("/", 1), 1 + n * n * 5, line)
        for path, lines in files.items()
        for n, line in enumerate(lines)
    ]


def toll_messages() -> list[tuple]:
    timestamps = [
        *(
            "Sun Mar 10 02:30:00 2024",
            "Mon  Mar  05  07:04:09  2024",
            "Thu Feb 29 23:59:59 2024",
        ),
        *(
            "Wed Dec 31 23:59:59 1969",
            "Fri Feb 30 00:00:00 2024",
            "sun Mar 10 02:30:00 2024",
        ),
        *(
            "Sun MAR 10 02:30:00 2024",
            "Sun Mar 10 24:00:00 2024",
            " Sun Mar 10 02:30:00 2024",
        ),
    ]
    suffixes = [
        *(
            "2147483647,,32767",
            "2147483648,car,1",
            "1,car,32768",
            "007, Car ,0040",
            "+1,car,1",
        ),
        *(f"1,{'é' * 15},1", f"1,{'é' * 16},1", "1,car,1,extra", "1,car", "1,car,1\n"),
    ]
    messages = [f"{time},1,car,4000" for time in timestamps * 2] + [
        f"{timestamps[0]},{suffix}" for suffix in suffixes
    ]
    payloads = [
        *map(str.encode, messages),
        None,
        b"",
        f"{timestamps[0]},1,".encode() + b"\xff,1",
    ]
    rows = [(n % 2, n // 2, payload) for n, payload in enumerate(payloads)]
    return rows + rows[::3]


def store_changes() -> list[tuple]:
    timestamps = [EARLY, datetime(2024, 3, 15), datetime(2024, 3, 25, 11, 59, 30)]
    timestamps += [datetime(2024, 3, 25, 12), LATE]
    rng = random.Random(5)
    rows = [
        (
            change_id,
            rng.choice(timestamps),
            rng.choice(["insert", "update", "update", "delete", "DELETE"]),
            rng.randrange(30),
            rng.choice(["North", "north"]),
            rng.choice(["Kim", "", None, None]),
            rng.choice([5, None]),
            100,
            None,
        )
        for change_id in range(120)
    ]
    return rows + rows[::4]

"""Edge-case payloads for JSON parsing and type coercion. All data and corruption are synthetic."""

import json
import random

NUMBERS = (
    """0 7 -7 3.7 -3.7 0.999999999999999999999999 1e2 1E+2 12e-1 1.50 100.0 2147483647
    2147483648 -2147483648 -2147483649 2147483647.9 9007199254740993 9223372036854775807
    9223372036854775808 -9223372036854775808 9223372036854775807.5 123456789012345678901234567890
    1.005 -1.005 0.004 99999999.994 99999999.995 3.5e38 1e39 1e-400 0e5 1e20 -0.5
    8999999999999999999 -1234567890123456789.9 1234567890 -0""".split()
)

JSON_STRINGS = [
    *(f'"{number}"' for number in NUMBERS),
    *r"""
    "" "ann" "Ann" "bo\"b" "back\\slash" "tab\there" "line\nbreak" "\u0001" "ann" "a\/b"
    "é" "é" "练习" "😀" "😀" "~" "~7" "7~" "1.5~" "$1" "${x}" "null" "true" "false"
    "TRUE" "+7" "07" "7." ".5" "0x10" "1,5" "1e400" "NaN" "Infinity" "７" "1f" "[1]" "{\"a\":1}"
    "{" "}" "2024-02-29" "2023-02-29" "2024-2-9" "0001-01-01" "0000-01-01" "9999-12-31"
    "1582-10-10" "2000-02-29" "1900-02-29" "2025-04-31" "2025-12-31" "2025-13-01" "2025-01-00"
    "2024-02-29T10:00:00" "\\ud83d\\ude00" "\\uD83D\\uDE00"
    """.split(),
    *map(json.dumps, ["é", "练习", "😀", "\x1f", "\x7f"]),
    '"\x7f"',
    '" 7"',
    '"7 "',
    '"7\\n"',
    '" true"',
    '"2025-03-30 02:30:00"',
    '"2025-03-30 24:00:00"',
    '"2025-03-30 23:59:60"',
    '"2025-03-30 02:30:00.5"',
    '"2025-03-30 02:30"',
]

JSON_CONTAINERS = [
    *r"""
    [] {} [null] [1,2] [1,null,"3",4.5] [1,"x"] [2147483648] [[1]] [true] ["a","b"] [1.50] [""]
    [{}] [{"k":"v"},null] [{"k":1.10,"j":{"x":"😀"}}] [{"k":"v"},7] [{"k":"a","k":"b"}] [[]]
    {"k":"v"} {"k":null} {"k":1,"K":2} {"k":"1","j":2.9} {"k":1,"k":2} {"k":"x","k":2} {"":""}
    {"k":[1,{"j":"\"q\""}]} {"~k":"~v"} {"k":1e2} {"k":true} {"kA":"é"} {"k":""}
    ["{\"k\":\"v\"}"] {"k":9007199254740993} {"end":0} [-0,10,true]
    """.split(),
    *map(
        json.dumps, [[1, 2], ["é", ","], {"é": "😀", "k": ":"}, [{"a": "b", "c": "d"}]]
    ),
    "[ 1 , 2 ]",
    "[[[[1]]]]",
    '{ "b" : [ 1.0 , "x y" ] , "a" : { } }',
]

JSON_VALUES = ["null", "true", "false", *NUMBERS, *JSON_STRINGS, *JSON_CONTAINERS]

INVALID_JSON_VALUES = [
    "NaN",
    "Infinity",
    "'a'",
    "07",
    "+7",
    "7.",
    ".5",
    "tru",
    '"a\tb"',
    '"\\x"',
    "[1,]",
    "",
]


def wrap_record(record: str) -> list[str | None]:
    """Build valid and invalid payloads by wrapping, extending or truncating a valid record."""
    body = record[1:-1]
    return [
        None,
        "",
        " \t\r\n",
        " ",
        "plain text",
        "7",
        "null",
        '"text"',
        "{}",
        "[]",
        f" \n{record}\t\r\n ",
        f"[{record}]",
        f"{record} trailing",
        f"{record}{record}",
        f"{record},{record}",
        f"{record}}}",
        f"{record}]",
        f'{record},{{"end":0}}]}}',
        f"{record}\x00",
        f"﻿{record}",
        f"/* note */{record}",
        f"{{{body},}}",
        f"{{{body}]",
        f"{{{body}x",
        f'{{{body},"more":"cut}}',
        f'{{{body},"more":{{"a":1}}',
        f'{{{body},"more":1e400}}',
        f'{{"inner":{record}}}',
        f'{{{body},"inner":{record.replace("1", "3")}}}',
        "}\x1fann\x1f12\x1f1\x1f2",
        f'{{"inner":{record},{body}}}',
        f"{{{body},{body}}}",
        f"{{{body},1.5:2}}",
        record.replace('"', "'"),
        *(f'{{{body},"more":{value}}}' for value in INVALID_JSON_VALUES),
        *(record[:length] for length in range(1, len(record))),
    ]


def generate_mutations(record: str, count: int) -> list[str]:
    """Return copies of ``record`` with one or two characters deleted, replaced or inserted."""
    rng = random.Random(record)
    replacements = ["", *'"\\{}[],:.-e0 1~\n']
    mutations = []
    for _ in range(count):
        text = record
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(replacements) + text[pos + rng.randint(0, 1) :]
            )
        mutations.append(text)
    return mutations

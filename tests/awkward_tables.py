"""Small test tables covering edge cases. All names, addresses, messages and corrupted text are synthetic."""

from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
NOON = datetime(2024, 2, 29, 12)


def make_numbered_rows(lines, *extra_values, first=0):
    return [
        (first + 3 * index, *extra_values, line) for index, line in enumerate(lines)
    ]


def flatten_layout_rows(layouts):
    rows_per_layout = (
        make_numbered_rows(lines, name, first=1000 * index)
        for index, (name, lines) in enumerate(layouts.items())
    )
    return [row for rows in rows_per_layout for row in rows]


def make_click_payload(data: str) -> str:
    return f'{{"Topic":"user_trace","Data":"{data}"}}'


def make_point_row(point_id, first, second=1.0, country="XA", hour=1.0, clicked=0):
    features = [
        first,
        second,
        3.0,
        -1.0,
        50.0 * point_id,
        0.6,
        0.8 - point_id / 100,
        float(point_id % 2),
        7.0,
        0.0,
    ]
    return (
        point_id,
        features,
        country,
        hour,
        1,
        clicked,
        point_id % 3,
        2.0 * point_id,
        1.0 + point_id,
        point_id % 2,
    )


PLATES = [
    b"A 2",
    b"A 1",
    b"A  1",
    b"A",
    b"A 1 x",
    b" A",
    b"\t ",
    b"",
    None,
    b"B\xff",
    b"B\xfe",
    b"00",
    b"0",
    b" -",
]
PLATES += [
    text.encode() for text in ("未识别", "未识别", "\U0001f697", "Ａ", "a", "\x01b")
]

PAYLOADS = {
    "traffic": [
        '{"HPHM":"A1","PUID":"7"}',
        '{"HPHM":"A1","PUID":7}',
        '{"HPHM":0,"PUID":"7"}',
        '{"HPHM":12}',
        '{"HPHM":" ","PUID":null}',
        '{"HPHM":"\\u672a\\u77e5","PUID":"7"}',
        ' {"PUID":"8","HPHM":"00"} ',
        '{"hphm":"A1","puid":"7"}',
        '{"HPHM":"A1","PUID":"7"} trailing',
        '{"HPHM":"A1","PUID":"7"},{"HPHM":"A1","PUID":"7"}',
        '[{"HPHM":"A1","PUID":"7"}]',
        "{'HPHM':'A1','PUID':'7'}",
        '{"HPHM":"A1","PUID":"7"',
        "null",
        "",
        None,
    ],
    "capture": [
        '{"cameraId":"c\\t1","captureTime":1709251199,"captureFaces":[{"vids":["v","v",null]},null,{},{"vids":[]}]}',
        '{"cameraId":"c\\t1","captureTime":"1709251200","captureFaces":[{"vids":["v",""]}]}',
        '{"captureFaces":[{"vids":["w"]}]}',
        '{"cameraId":null,"captureTime":null,"captureFaces":[{"vids":["w"]}]}',
        '{"captureTime":9999999999,"captureFaces":[{"vids":["w"]}]}',
        '{"captureTime":1709251200000,"captureFaces":[{"vids":["late"]}]}',
        '{"captureTime":-1,"captureFaces":[{"vids":["early"]}]}',
        '{"captureTime":"","captureFaces":[{"vids":["blank"]}]}',
        '{"captureTime":1.5,"captureFaces":[{"vids":["fraction"]}]}',
        '{"captureTime":1,"captureFaces":[{"vids":["cut"]}',
        '{"captureFaces":null}',
        None,
    ],
    "face": [
        '{"name":"Ada","age":20}',
        '{"name":" Bo ","age":"021"}',
        '{"age":64}',
        '{"name":"Cy","age":30.5}',
        '{"name":"Di","age":"30\\n"}',
        '{"name":"Ed","age":1234567890}',
        '{"name":"Flo","age":33}',
        '{"name":"Gus","age":34}',
        '{"name":"Hal","age":35}',
        '{"name":"Ivy","age":36',
        None,
    ],
    "user_trace": [
        make_click_payload("0=1%3A10"),
        make_click_payload("0=1%3A10")
        + "  "
        + make_click_payload("0%3D02%3a11=x")
        + " junk "
        + make_click_payload("0=3:10"),
        make_click_payload("0=1:11"),
        make_click_payload("0=1:404"),
        make_click_payload("0=1%Z10"),
        make_click_payload("%+1=1:10"),
        make_click_payload("0=1:10:7"),
        make_click_payload("0=1:10%0A"),
        make_click_payload("1:10"),
        make_click_payload("0=1234567890123456789:10"),
        make_click_payload("0=2:010"),
        '{"Data":{"a":"=1:10="}}',
        '{"Data":null}',
        None,
    ],
    "text": ["hello World  world ", " x", "", "   ", "a\tb c É", "x\ny", None, "X x"],
}

# Covers out-of-order and pre-epoch timestamps, interval boundaries, and a DST gap in the test session's time zone.
SENT_TIMESTAMPS = [
    NOON + timedelta(seconds=seconds) for seconds in (9.999, 1.5, 10, 2, 2, 0, -86400)
]
SENT_TIMESTAMPS += [
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(2024, 3, 10, 2, 30, 1),
]

LOG_LINE_TEMPLATE = (
    '{} - {} [29/Feb/2024:12:00:00 +0000] "{}" 200 {} "http://a.example/" "agent"'
)

EDGE_CASE_TABLES = {
    "vehicle_passes": [
        *[("r", plate, "7", NOON) for plate in PLATES],
        ("r", b"A", None, NOON),
        ("r", b"A", "9", None),
        ("r", b"A", "7", datetime(2024, 3, 1)),
    ],
    "topic_messages": [
        (
            topic,
            index % 2,
            2**33 + 5 * index,
            SENT_TIMESTAMPS[index % len(SENT_TIMESTAMPS)],
            payload,
        )
        for topic, payloads in PAYLOADS.items()
        for index, payload in enumerate(payloads)
    ],
    "user_traces": [
        (1, 1, "10:order,11:order,15", "2024-01-02"),
        (
            2,
            1,
            "11:add_cart:5,12:order,12:favorate,,x:order,13:,10:ORDER,14",
            "2024-01-02",
        ),
        (3, 1, "10,16", None),
        (4, 2, None, "2024-01-03"),
        (5, 2, "10:order,010,11", "2024-01-01"),
        (6, None, "10,11", "2024-01-01"),
        (7, 4, "", None),
    ],
    "goods_similarity": [
        ("10", "11:0.5,12:1e-1,11:0.25,13:1,14:1,99:1,10:1,,15:,16:NaN,17:1e999"),
        ("11", "10:0.5,12:0.5,12:0.5,13:0.25"),
        ("12", "11:2,14:-1"),
        ("13", "10:0,11:0.0"),
        ("14", "10:-1"),
        ("010", ""),
    ],
    "basket_lines": [
        (1, 1, NOON, "tea  milk tea"),
        (2, 1, NOON, " bread milk"),
        (3, 1, NOON - timedelta(1), "Tea > tea"),
        (4, 2, NOON, "milk tea >"),
        (5, 2, NOON + timedelta(1), "bread milk tea "),
        (6, 3, NOON, "  "),
        (7, None, NOON, "tea milk"),
        (8, 4, None, "bread"),
        (9, 5, NOON, "jam\tbread"),
        (10, 6, NOON, ""),
    ],
    "rating_lines": make_numbered_rows(
        [
            *[
                "1\t2\t3\t1700000000",
                "1::2::4.5::x",
                "1,20,-1e0",
                "01\t3::2,5,extra",
                "18,177,5,12345678901",
                "2,2,3,",
            ],
            *[
                "user,item,rating",
                "",
                "1,2",
                "1,2,NaN",
                "1,2,1e999",
                "1,2,3.",
                "1, 2,3",
                "1,2,3\n",
                "1:::2::3",
            ],
            *["1234567890,2,3", "1,2,3:4", "1,2,3:::4"],
            *[f"7,{item},{item % 5 + 1}" for item in range(23)],
        ]
    ),
    "access_lines": make_numbered_rows(
        [
            LOG_LINE_TEMPLATE.format("10.0.0.1", '"KIM"', "GET /a b", 2**40),
            LOG_LINE_TEMPLATE.format("10.0.0.1", '"KIM"', "GET /a b", "-")
            + " more\nfields",
            LOG_LINE_TEMPLATE.format("10.0.0.1", "kim", 'GET /"q" $1  ', "1-2"),
            LOG_LINE_TEMPLATE.format("10.0.0.1", "kim", "GET /", 2**64),
            LOG_LINE_TEMPLATE.format("10.0.0.1", "kim", "GET /", -5),
            LOG_LINE_TEMPLATE.format("10.0.0.2", "-", "GET /", 9),
            LOG_LINE_TEMPLATE.format("::1", "kim", "GET /", 9),
            " " + LOG_LINE_TEMPLATE.format("10.0.0.1", "kim", "GET /", 9),
            "",
        ]
    ),
    "link_lines": make_numbered_rows(
        [
            *[
                "a b",
                "a b 0.5",
                " a\tc  n/a ",
                "b a",
                "c c",
                "A a -1",
                "lonely",
                "",
                "c d 2 extra",
            ],
            *[f"p{index} p{index + 1}" for index in range(9)],
        ]
    ),
    "people_lines": flatten_layout_rows(
        {
            "text": [
                "Ann, 13",
                " Bea ,  19 ,x",
                ", 15",
                "Cal, 20",
                "Dee,\t15",
                "Eli, +15",
                "Fay",
                "",
                "Gil, 1 5",
            ],
            "json": [
                '{"name":"Ann","age":13,"address":{"city":"Oak","state":"N"}}',
                '{"age":19,"address":null,"extra":[1]}',
                '{"name":"Cal","age":"15","address":{}}',
                '{"name":"Dee","age":15.5}',
                '{"name":"Eli","address":"Oak","age":14}',
                '{"name":"Fay","age":15} x',
                '{"name":"Gil","age":15',
                '{"age":99999999999,"name":"Hob"}',
                "{}",
                "[]",
                "",
            ],
            "pipe": [
                *['1|20|F|"cook|01234', "002|old|||", "3| 4|M|a|b"],
                *["x|1|M|a|b", "4|1|M|a", "5|1|M|a|b|", "", "||||"],
            ],
        }
    ),
    "point_lines": flatten_layout_rows(
        {
            "sparse": [
                *[
                    "1 1:1 40:-1.5e-2",
                    "0",
                    "2.5 02:0 3:-0",
                    "1 0:1",
                    "1 41:1",
                    "1 2:1 2:1",
                    "1 3:1 2:1",
                    "1 2:",
                ],
                *["1 2:1 ", "1  2:1", "1 2:1e999", "1 99999999999999999999:1", ""],
            ],
            "space": [
                f"{label}" + f" {value}" * 9 + " 1"
                for label, value in [(1, 0.5), (-1.0, -2), (1, 9), (0, 1), (1, "?")]
            ],
            "comma": [
                "1,0.5 1",
                "0,-1 2e0",
                "0.0,3 -1",
                "2,1 1",
                "1 1 1",
                "1,1e999 1",
                "1,1",
            ],
            "pair": ["1,2", "1,2", "0.5,-0", "1,NaN", "1,2\n"],
            "bare": ["1 2 3", "1 2 3", "-1 -2 -3", "1 2", "+1 2 3"],
            "counts": [
                " ".join(["1"] * 30),
                " ".join(["0"] * 30),
                " ".join(["0.5"] * 30),
                " ".join(["1"] * 29),
            ],
            "other": ["1 2 3"],
        }
    ),
    "labeled_points": [
        make_point_row(1, 0.5, country="", clicked=1),
        make_point_row(2, -0.0, country="\U0001f30d"),
        make_point_row(3, 0.0, country="Ａ", clicked=1),
        make_point_row(4, -0.5, 0.0, hour=NAN),
        make_point_row(5, -2.0, country=None, clicked=2),
        make_point_row(6, 0.75, country=" XA", clicked=None),
        make_point_row(7, NAN),
        make_point_row(8, -INF),
        make_point_row(9, None),
        (10, [0.0] * 10, "xa", 3.0, None, 1, 1, NAN, 0.0, 1),
        (11, [1.0] * 9, "xa", 3.0, 0, 1, 1, 1.0, 1.0, 1),
        (12, None, None, None, None, None, None, None, None, None),
        *[
            make_point_row(point_id, point_id / 7, clicked=point_id % 2)
            for point_id in range(13, 19)
        ],
    ],
    "scored_cases": [
        (
            1,
            1,
            0.5,
            0,
            0,
            1.0,
            2.0,
            [1, 1, None],
            [1, 2],
            [3, None, 3],
            [None, 4, 4, 3],
        ),
        (1, 0, 0.5, 0, 1, 2.0, INF, [], [], [], [1]),
        (2, 1, -0.0, -1, 0, 4.0, 3.5, [2, 3], [], [1, 2, 9], [1, 5, 6, 7, 8, 2]),
        (3, 0, 0.0, 2, 2, NAN, 1.0, [], [7], [1], []),
        (4, 1, NAN, 2, None, None, 1.0, None, [1], None, [1]),
        (5, 2, 0.9, None, 5, 0.0, 0.0, [3], [3], [1], None),
        (6, 0, 2.0, 2, 0, -1.0, 0.0, [3], None, [2], [2]),
        (
            7,
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            list(range(0, 400, 3)),
            [398, 9, 9, *range(410, 0, -2)],
        ),
    ],
    "documents": [
        (1, "The cat  sat\r\n\r\non the\tmat. \rTHE 42 3.5 a b a\n"),
        (2, ""),
        (3, "  \t "),
        (4, None),
        (5, " É_x y the, \x01 \U0001f408 Ａ cat\x0bcat\x0c "),
        (6, "cat"),
        (7, "a the"),
    ],
    "labels": [(1, 1), (2, 0), (4, 1), (5, 2), (6, None), (7, 0), (99, 1)],
    "events": [(-13,), (3,), (3,), (2**62,), (0,)],
}

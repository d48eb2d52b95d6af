"""Seeded generator for edge-case test tables. All data, including the corrupted text, is synthetic.

The data is skewed: one IP address and one username account for over a third of the rows. Gaps between events fall on
the analysis thresholds, IDs are sparse and unordered, and strings include values that can break file formats or comparisons.
"""

import random
from datetime import datetime
from pathlib import Path

from tests.rows import (
    accepted_password_message,
    timestamp_at,
    failed_password_message,
    write_tables,
)
from vigilog.schemas import (
    FAILED_LOGIN,
    SESSION_CLOSED,
    SESSION_OPENED,
    SUCCESSFUL_LOGIN,
)

HOT_KEY_IP = "198.19.4.66"
ADDRESSES = [f"10.{n % 2}.{n % 3}.{n}" for n in range(14)]
ADDRESSES += [
    "198.19.4.6",
    "010.0.0.1",
    "10.0.0.256",
    "2001:DB8::1",
    "2001:db8::1",
    "kim",
]
USERNAMES = [
    "root",
    "admin",
    "Root",
    "lee",
    "Lee",
    "null",
    "NA",
    'o"b,r\\',
    "\uff5a",
    "\U0001d4b6",
    "#x",
    "10.0.0.0",
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\xa0pad\t",
    "two\nlines",
    "cr\rlf\r\n",
    '"',
    '""',
    "\\",
    ",",
    "1.2.3.4\n",
    "kim(uid=1)\n",
]
URLS = """
/ /a?x=1 /a?x=2 /signin /signin?next=/ /a/../b /ETC/hosts /x/WIN.INI /reboot.ini /v1..2 /...x /a/..\\/\\Up /a/..
/%2e%2e%2fx /%252E%252e/ /%25252e%2e /%%32%65. /%2e%zz+%7f%1f%c0%2e%2E /%65tc/ /etc /boot.in\u0130 /%2e% /q,"\\é..
""".split()
GAP_SECONDS = (
    [0] * 8
    + [1] * 8
    + [2, 30, 59, 60, 61, 299, 300, 599, 600, 601, 900, 901, 1800, 1801, 3600, 3601]
)
LOG_FILE_NAMES = ["a.log", "b c+d.log", "e%20[1].log.1", "ü=x.log"]

ACCESS_TIMES = """
31/Feb/2026:10:00:00 +0000|3/mAR/2026:1:2:3 -07:00|08/Mar/2026:02:30:00 Z|03/Mar/2026:10:00:60 +0000
03/Mar/2026:24:00:00 +0000|03/Mar/2026:10:00:00|03/Foo/2026:10:00:00 +0000|01/Mar/2026:00:10:00 +0545
03/Mar/2026:10:00:00 -0030|03/Mar/2026:10:00:00 +0060|2026-03-03T10:00:00Z|003/Mar/2026:10:00:00 +0000
""".strip().replace("\n", "|").split("|")
SYSLOG_HEADERS = """
Feb 29 10:00:00 gw sshd[1]:|MAR 08\t02:30:00\xa0gw  sshd[01]:|Mar 008 10:00:00 gw sshd[1]:|Mar 3 25:00:00 gw sshd[1]:
Mär 3 10:00:00 gw sshd[1]:|2026-03-03T10:00:00+00:00 gw sshd[1]:|Mar 3 10:00:00 gw sshd-session[1]:
Mar 3 10:00:00 gw sshd:|Mar 3 10:00:60 gw sshd[1]:|Mar 3 10:00:00 gw CRON[1]:
""".strip().replace("\n", "|").split("|")
STAGED_TIMES = """
2026-03-08T02:30:00.5+01:00|2026-02-30 10:00:00|2026-03-08|2026-03-08 10:00:60|2026-03-08 24:00:00| 2026-03-08 10:00:00
2026-3-8 10:00:00+01:00|2026-04-01 00:00:00 and more|0001-01-01 00:00:00|1582-10-10 00:00:00
""".strip().replace("\n", "|").split("|")
INVALID_UTF8_BYTES = [
    b"\xff",
    b"\xc3",
    b"\xe2\x82",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xf4\x90\x80\x80",
    b"\xef\xbf\xbd\x80",
]


class _EdgeCaseGenerator(random.Random):
    def rarely(self, edge_cases: list, default, probability: float = 0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def address(self) -> str:
        return self.rarely(ADDRESSES, HOT_KEY_IP, 0.6)

    def name(self) -> str:
        return self.rarely(USERNAMES, "kim", 0.6)

    def times(self, count: int) -> list[datetime]:
        elapsed_seconds, timestamps = 0, []
        for _ in range(count):
            elapsed_seconds += self.choice(GAP_SECONDS)
            timestamps.append(
                timestamp_at(
                    elapsed_seconds
                    - self.rarely([1, 3600, 3601, 86400, 86401], 0, 0.05)
                )
            )
        return timestamps

    def with_ids(self, rows: list[tuple]) -> list[tuple]:
        ids = sorted(self.sample(range(-1000, 10**15), len(rows)))
        return self.sample(
            [(row_id, *row) for row_id, row in zip(ids, rows)], len(rows)
        )

    def requests(self, count: int) -> list[tuple]:
        rows = []
        for time in self.times(count):
            status = self.choice(
                [200, 200, 299, 300, 399, 400, 401, 401, 401, 404, 500, 99]
            )
            ip, url = self.rarely(EDGE_CASE_STRINGS, self.address(), 0.03), self.rarely(
                URLS, "/signin", 0.7
            )
            url += self.rarely(EDGE_CASE_STRINGS, "")
            method = self.choice(["GET", "POST", "POST", "post"])
            rows.append((ip, time, method, url, status, self.choice([0, 7, 2**40])))
        for ip in ADDRESSES[:6]:
            interval, num_paths = self.choice([9, 60]), self.randint(8, 12)
            rows += [
                (
                    ip,
                    timestamp_at(7200 + n * interval + self.randint(0, 2)),
                    "GET",
                    "/poll",
                    200,
                    1,
                )
                for n in range(num_paths + 3)
            ]
            rows += [
                (
                    ip,
                    timestamp_at(14400 + n),
                    "GET",
                    f"/hidden{n % num_paths}?{n}",
                    404,
                    0,
                )
                for n in range(num_paths + 2)
            ]
        rows += [
            (self.address(), timestamp_at(hour * 3600), "GET", "/", 503, 0)
            for hour in (23, 24, 26)
            for _ in range(12)
        ]
        return rows + [(HOT_KEY_IP, timestamp_at(130_000), "GET", "/", 200, 0)] * 90

    def ssh_events(self, count: int) -> list[tuple]:
        rows = []
        for time in self.times(count):
            action = self.choices(
                [FAILED_LOGIN, SUCCESSFUL_LOGIN, SESSION_OPENED, SESSION_CLOSED],
                [14, 3, 3, 1],
            )[0]
            user = self.name() + self.rarely(
                ["(uid=7)"], "", 0.4 * (action == SESSION_OPENED)
            )
            ip = self.rarely(EDGE_CASE_STRINGS, self.address(), 0.03)
            user = self.rarely([None] * 9 + EDGE_CASE_STRINGS, user)
            rows.append((time, ip, action, user, self.choice([None, "", "x"])))
        for host in range(40):
            word_ids = self.sample(
                range(host // 4 * 9, host // 4 * 9 + 15),
                self.choice([2, 9, 10, 12, 15, 15]),
            )
            rows += [
                (
                    timestamp_at(9000 + word_id),
                    f"172.16.0.{host}",
                    FAILED_LOGIN,
                    f"word{word_id}",
                    None,
                )
                for word_id in word_ids
            ]
            for ip in (f"172.16.0.{host}", f"172.16.0.{host + 1}"):
                rows.append(
                    (
                        timestamp_at(self.randint(0, 20000)),
                        ip,
                        SUCCESSFUL_LOGIN,
                        f"u{host}",
                        "",
                    )
                )
        return rows + self.sample(rows, 40)

    def spoiled(self, line: str) -> str:
        truncated = line[: self.randrange(len(line))]
        padded = f"\xa0{line}\u3000\r"
        with_nbsp = line.replace(" from", "\xa0 from")
        return self.rarely(
            ["", " \t", padded, truncated, truncated + line, with_nbsp], line
        )

    def access_line(self, time: datetime) -> str:
        timestamp_text = self.rarely(
            ACCESS_TIMES, f"{time:%d/%b/%Y:%H:%M:%S} +0100", 0.2
        )
        malformed_requests = [
            "-",
            "GET /",
            "GET /a b HTTP/1.1",
            "GET /\N{LINE SEPARATOR} HTTP",
        ]
        request = self.rarely(malformed_requests, f"GET {self.choice(URLS)} HTTP/1.1")
        suffixes = [
            "200 -",
            "20 5",
            "2000 5",
            "200 12kB",
            "007 007",
            f"200 {2**63}",
            f"200 {2**63 - 1}",
            '404 1 "\u2028"',
        ]
        return self.spoiled(
            f'{self.address()} - - [{timestamp_text}] "{request}" {self.rarely(suffixes, "200 5", 0.3)}'
        )

    def message(self) -> str:
        user = self.rarely(
            ["", "invalid user", "a b", "invalid user x from y port 1"], self.name()
        )
        ip = self.address()
        return self.choice(
            [
                failed_password_message(user, ip),
                failed_password_message(f"invalid user {user}", ip),
                accepted_password_message(user, ip),
                f"pam_unix(sshd:session): session opened for user {user}(uid=7) by (uid=0)",
                f"pam_unix(sshd:session): session closed for user {user}",
                self.choice(
                    [
                        failed_password_message(user, ip)[:-5],
                        f"Accepted publickey for {user} from {ip} port 1 ssh2",
                    ]
                ),
            ]
        )

    def auth_line(self, time: datetime) -> str:
        header = self.rarely(
            SYSLOG_HEADERS, f"{time:%b %d %H:%M:%S} gw sshd[{self.randint(1, 2)}]:", 0.2
        )
        return self.spoiled(
            f"{header} {self.message()}{self.rarely([' ' + self.message()], '', 0.2)}"
        )

    def system_line(self, time: datetime) -> bytes:
        raw = self.auth_line(time).rstrip("\r").encode()
        offset = self.randint(0, len(raw))
        return raw[:offset] + self.rarely(INVALID_UTF8_BYTES, b"", 0.3) + raw[offset:]

    def log(self, make_line, count: int) -> list[tuple]:
        return self.with_ids(
            [
                (self.rarely(LOG_FILE_NAMES, "a.log", 0.5), make_line(time))
                for time in self.times(count)
            ]
        )

    def staged(self, rows: list[tuple]) -> list[tuple]:
        def to_staged_string(value) -> str | None:
            if isinstance(value, datetime):
                return self.rarely([None, "", *STAGED_TIMES], str(value), 0.2)
            edge_cases = (
                ["+1", "1.0", "-1", " 1", "1\n", "9" * 10, "9" * 19]
                if isinstance(value, int)
                else EDGE_CASE_STRINGS
            )
            return self.rarely(
                [None, *edge_cases], value if value is None else str(value)
            )

        return self.with_ids(
            [tuple(map(to_staged_string, row)) for row in rows]
            + [(None,) * len(rows[0])]
        )

    def directory(self, count: int, usernames: list[str]) -> list[tuple]:
        def make_record() -> tuple:
            fields = (
                self.rarely(usernames, "kim", 0.6),
                self.rarely(ADDRESSES[:2], HOT_KEY_IP, 0.7),
                'A "B", C',
                "Ops",
            )
            return tuple(
                self.rarely(
                    [None, f" {field}\xa0", field.upper(), *EDGE_CASE_STRINGS], field
                )
                for field in fields
            )

        return self.with_ids([make_record() for _ in range(count)])

    def verdicts(self, keys: list) -> list[tuple]:
        return [
            (self.choice(keys), *self.choices([True, False, False, None], k=2))
            for _ in range(40)
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    web_rows = generator.with_ids(generator.requests(900))
    tables = {
        "web_logs": web_rows,
        "auth_logs": generator.with_ids(generator.ssh_events(1200)),
        "access_lines": generator.log(generator.access_line, 500),
        "auth_lines": [
            *generator.log(generator.auth_line, 700),
            (-2000, "nothing-kept.log", ""),
        ],
        "system_log_lines": generator.log(generator.system_line, 700),
        "staged_web_rows": generator.staged(generator.requests(200)),
        "staged_auth_rows": generator.staged(generator.ssh_events(200)),
        "employee_directory": generator.directory(80, USERNAMES[2:8]),
        "directory_additions": generator.directory(20, USERNAMES[6:]),
        "source_labels": generator.verdicts([*ADDRESSES, "in no log"]),
        "request_labels": generator.verdicts(
            [row[0] for row in web_rows[:20]] + [-5000]
        ),
    }
    return write_tables(output_dir, tables)

"""Parsing of sshd log messages, and predicates on the parsed events."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

from vigilog.functions.text import as_column
from vigilog.schemas import FAILED_LOGIN, SUCCESSFUL_LOGIN


class MessagePattern(NamedTuple):
    """The regex for an sshd message, and a keyword used to prefilter lines cheaply."""

    keyword: str
    pattern: str


# The four message types parsed into events. The capture group holds `USER from IP`, or just the user.
FAILED_PASSWORD = MessagePattern(
    "Failed password",
    r"Failed password for (?:invalid user )?(\S+ from \S+) port [0-9]+",
)
ACCEPTED_PASSWORD = MessagePattern(
    "Accepted password", r"Accepted password for (\S+ from \S+) port [0-9]+"
)
OPENED_SESSION = MessagePattern(
    "opened for user", r"pam_unix\(sshd:session\): session opened for user (\S+)"
)
CLOSED_SESSION = MessagePattern(
    "closed for user", r"pam_unix\(sshd:session\): session closed for user (\S+)"
)

PASSWORD_MESSAGES = (FAILED_PASSWORD, ACCEPTED_PASSWORD)

# The suffix of a complete password message.
PROTOCOL_SUFFIX = " ssh2"


def extract_message(
    text: Column | str, message: MessagePattern, suffix: str = ""
) -> Column:
    """Return the capture group of the first match of `message` anywhere in the text, or null if there is none."""
    text = as_column(text)
    pattern = f"(?U){message.pattern}{suffix}"
    return when(
        text.contains(message.keyword),
        get(regexp_extract_all(text, lit(pattern), 1), 0),
    )


def extract_user(captured: Column | str) -> Column:
    """Extract the username from an `extract_message` result."""
    return substring_index(captured, " ", 1)


def extract_address(captured: Column | str) -> Column:
    """Extract the source address from the `extract_message` result for a password message."""
    return substring_index(captured, " ", -1)


def session_account(user: Column | str = "target_user") -> Column:
    """Return a session event's account, stripping the `(uid=N)` suffix that some hosts log on session open."""
    return regexp_replace(user, r"\(uid=[0-9]+\)\z", "")


def is_failure() -> Column:
    return col("action") == FAILED_LOGIN


def is_success() -> Column:
    return col("action") == SUCCESSFUL_LOGIN


def is_login_attempt() -> Column:
    return col("action").isin(FAILED_LOGIN, SUCCESSFUL_LOGIN)

"""Column expressions for HTTP request URLs and status codes."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    lower,
    ltrim,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring_index,
    url_decode,
    when,
)

from vigilog.functions.text import as_column, ascii_lower

# A URL that contains any of these substrings counts as a path traversal probe.
TRAVERSAL_MARKERS = ("..", "/etc/", "/win.ini", "boot.ini")

# Matches the two hex digits of a printable ASCII character, 20 to 7E.
_PRINTABLE_HEX_PATTERN = "(?:[2-6][0-9A-Fa-f]|7[0-9A-Ea-e])"


def is_error(status: Column | str = "status") -> Column:
    return as_column(status) >= 400


def is_success_status(status: Column | str = "status") -> Column:
    return as_column(status).between(200, 299)


def url_path(url: Column | str = "url") -> Column:
    return substring_index(url, "?", 1)


def is_traversal(
    url: Column | str = "url", markers: Sequence[str] = TRAVERSAL_MARKERS
) -> Column:
    """Check whether the undecoded URL contains a traversal marker, ignoring ASCII case only.

    A cheap substring prefilter rules out most URLs. The regex confirms the match, because `lower` also
    case-folds non-ASCII letters.
    """
    url = as_column(url)
    prefilter = reduce(
        or_, (lower(url).contains(marker.lower()) for marker in markers), lit(False)
    )
    return prefilter & url.rlike("(?i)" + "|".join(map(re.escape, markers)))


def traversal_target(url: Column | str = "url") -> Column:
    """Extract the file a probe targets: the text after the last `..`, lowercased and without leading slashes."""
    return ascii_lower(ltrim(substring_index(url, "..", -1), lit("/\\")))


def has_printable_escape(url: Column | str = "url") -> Column:
    url = as_column(url)
    return url.contains("%") & url.rlike(f"%{_PRINTABLE_HEX_PATTERN}")


def url_decode_once(url: Column) -> Column:
    """Decode percent-encoded printable ASCII. Preserve plus signs and all other escapes, even malformed ones."""
    escaped_url = regexp_replace(url, f"%(?!{_PRINTABLE_HEX_PATTERN})", "%25")
    return url_decode(replace(escaped_url, lit("+"), lit("%2B")))


def url_decode_fully(url: Column | str = "url") -> Column:
    """Decode until the URL stops changing. Return a struct of the final `text` and the number of `layers` decoded."""
    url = as_column(url)

    def make_state(text: Column, layers: Column, done: bool) -> Column:
        return struct(
            text.alias("text"), layers.alias("layers"), lit(done).alias("done")
        )

    def decode_layer(state: Column, _: Column) -> Column:
        return (
            when(state.done, state)
            .when(
                has_printable_escape(state.text),
                make_state(url_decode_once(state.text), state.layers + 1, False),
            )
            .otherwise(make_state(state.text, state.layers, True))
        )

    # Each pass shortens the text by at least two characters, so half its length bounds the iteration count.
    iterations = sequence(lit(0), (length(url) / 2).cast("int"))
    return aggregate(iterations, make_state(url, lit(0), False), decode_layer)

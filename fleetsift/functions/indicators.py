"""Threat indicators that determine which events are alerts."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, contains, lit

from fleetsift.functions.text import matches_pattern


@dataclass(frozen=True)
class Indicator:
    """A rule that matches events of one type by file name or MD5 pattern (see `matches_pattern`)."""

    event_type: str
    name_pattern: str
    md5_pattern: str

    def fits(self, event_type: Column, file_name: Column, md5: Column) -> Column:
        """Build the match predicate. A null input affects only its own comparison, and the result can be null."""
        name_matches = matches_pattern(file_name, lit(self.name_pattern))
        md5_matches = matches_pattern(md5, lit(self.md5_pattern))
        return (event_type == self.event_type) & (name_matches | md5_matches)

    def matches(self) -> Column:
        """Apply `fits` to the standard event columns."""
        return self.fits(
            col("event_type"), col("action_file_name"), col("action_file_md5")
        )

    def may_match(self, raw_value: Column) -> Column:
        """Build a cheap prefilter on the undecoded message value, with no false negatives."""
        name_may_match, md5_may_match = (
            contains(raw_value, lit(_longest_literal(pattern).encode()))
            for pattern in (self.name_pattern, self.md5_pattern)
        )
        return name_may_match | md5_may_match


def _longest_literal(pattern: str) -> str:
    # Any invalid UTF-8 sequence decodes to U+FFFD, so treat it as a wildcard when matching raw bytes.
    return max(re.split("[%_\ufffd]", pattern), key=len)


# The default indicator and its SQL equivalent, which is the streaming filter's default statement.
DEFAULT_INDICATOR = Indicator(
    event_type="3", name_pattern="bad.exe", md5_pattern="99999999"
)
DEFAULT_CONDITION = "event_type = '3' AND (action_file_name LIKE 'bad.exe' OR action_file_md5 LIKE '99999999')"
DEFAULT_STATEMENT = f"SELECT * FROM events WHERE {DEFAULT_CONDITION}"

"""Minimal regex-based preprocessing of XML strings for ``from_xml``."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters of comments, CDATA sections and processing instructions. Tags inside these sections are plain text.
SECTION_DELIMITERS = {"<!--": "-->", "<![CDATA[": "]]>", "<?": "?>"}

_SECTION_START_PATTERN = "|".join(map(re.escape, SECTION_DELIMITERS))
_CLOSED_SECTION_PATTERN = "|".join(
    f"{re.escape(start)}.*?{re.escape(end)}"
    for start, end in SECTION_DELIMITERS.items()
)
_QUOTED_VALUE_PATTERN = r"""(?:"[^"<]*+"|'[^'<]*+')"""


def extract_section_delimiters(xml: Column) -> Column:
    """Extract all opening and closing section delimiters as a space-separated string."""
    delimiter_pattern = "|".join(
        [_SECTION_START_PATTERN, *map(re.escape, SECTION_DELIMITERS.values())]
    )
    return F.array_join(F.regexp_extract_all(xml, F.lit(delimiter_pattern), 0), " ")


def find_unclosed_section(xml: Column) -> Column:
    """Return the opening delimiter of a trailing unclosed section, or an empty string if there is none."""
    return F.regexp_extract(
        xml,
        f"(?s)^(?:[^<]++|{_CLOSED_SECTION_PATTERN}|(?!{_SECTION_START_PATTERN})<)*+({_SECTION_START_PATTERN})?",
        1,
    )


def strip_sections(xml: Column) -> Column:
    """Replace each comment, CDATA section and processing instruction with a space, even if it is unclosed."""
    return F.regexp_replace(
        xml, f"(?s){_CLOSED_SECTION_PATTERN}|(?:{_SECTION_START_PATTERN}).*", " "
    )


def element_tail_pattern(name: str) -> str:
    """Build a regex for the rest of an element after ``<name``. It does not match if another end tag follows."""
    to_end_tag = (
        rf"(?:[^<]++|<(?![!?]|/{name}\s*>)|{_CLOSED_SECTION_PATTERN})*+</{name}\s*>"
    )
    return rf"""(?s)^(?:(?:[^<>"']++|{_QUOTED_VALUE_PATTERN})*+(?<=/)>|{to_end_tag})(?!{to_end_tag})"""


def prefix_case_conflicts(
    xml: Column, elements: Sequence[str], attributes: Sequence[str]
) -> Column:
    """Prefix element and attribute names that differ from an expected name only by case.

    Unless the session is case-sensitive, ``from_xml`` would read ``co2`` as ``CO2``. Values are never changed.
    """

    def conflict_pattern(names: Sequence[str]) -> str:
        return rf"(?=(?i:{'|'.join(names)})[\s=/>])(?!(?:{'|'.join(names)})[\s=/>])"

    # Skip whole attributes from the tag name or the previous match, so that no match starts inside a value.
    attribute = rf"[^\s=<>]++\s*=\s*{_QUOTED_VALUE_PATTERN}"
    up_to_attribute = rf"((?:<[^\s<>!?/]++|\G(?!^))(?:\s++(?!{conflict_pattern(attributes)}){attribute})*+\s++)({attribute})"
    renamed = F.regexp_replace(xml, up_to_attribute, "$1other.$2")
    renamed = F.regexp_replace(renamed, f"</?{conflict_pattern(elements)}", "$0other.")
    return F.when(
        xml.rlike(rf"<{conflict_pattern(elements)}|\s{conflict_pattern(attributes)}"),
        renamed,
    ).otherwise(xml)

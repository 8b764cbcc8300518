"""The code scheme: everything specific to one country's territorial codes.

Functions take a ``CodeScheme`` so that the same jobs can serve another gazetteer with
other prefixes, city-regions or cleaning rules.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered literal replacements (find, replace with) that normalise a catalogue place
# name before it is compared with crosswalk names. Order matters: later rules see the
# output of earlier ones, so for example "сел." can never match once "." is gone.
PLACE_NAME_RULES: tuple[tuple[str, str], ...] = (
    ("р-н", "район"),
    ("сільська рада", ""),
    ("селищна рада", ""),
    ("[[", ""),
    ("]]", ""),
    ("&nbsp;", " "),
    ("\u00a0", " "),  # no-break space, U+00A0 (invisible, so written as an escape)
    ("м.", ""),
    ("місто", ""),
    ("с.", ""),
    ("С.", ""),
    (".", ""),
    ("село", ""),
    ("сел.", ""),
    ("смт", ""),
    ("Смт", ""),
    ("с-ще", ""),
    ("с-щ", ""),
    ("'''", ""),
    ("''", ""),
    (",", ""),
    ("’", "'"),  # right single quotation mark, U+2019
    ("”", "'"),  # right double quotation mark, U+201D
)

# After the replacements, a name is cut before the first of each of these delimiters,
# in this order: a parenthesised note, then the label part of a piped wiki link.
PLACE_NAME_CUTS: tuple[str, ...] = ("(", "|")

# Characters stripped from both ends of a cleaned name: U+0000 to U+0020, the set that
# the JVM's String.trim removes (space, tab, newline and the other control characters).
EDGE_CHARACTERS: str = "".join(chr(code) for code in range(0x21))

LEVELS: tuple[str, ...] = ("ADM0", "ADM1", "ADM2", "ADM3", "ADM4")
LANGUAGES: tuple[str, ...] = ("EN", "UK")


@dataclass(frozen=True)
class CodeScheme:
    """Country prefix, unit code lengths, city-regions and place-name rules."""

    country: str = "UA"
    # Length of a unit code at ADM0 .. ADM4; each is a prefix of the settlement code.
    level_lengths: tuple[tuple[str, int], ...] = (
        ("ADM0", 2),
        ("ADM1", 4),
        ("ADM2", 6),
        ("ADM3", 9),
        ("ADM4", 12),
    )
    # Region codes whose monuments carry no legacy district: the whole region is one
    # district (000) in the legacy system.
    city_regions: tuple[str, ...] = ("80", "85")
    # Number of leading legacy-code characters that identify a district.
    legacy_district_prefix: int = 5
    # Crosswalk categories of settlement-level units (city, town, village, rural
    # settlement, city-region).
    settlement_categories: tuple[str, ...] = ("M", "T", "C", "X", "K")
    place_name_rules: tuple[tuple[str, str], ...] = PLACE_NAME_RULES
    place_name_cuts: tuple[str, ...] = PLACE_NAME_CUTS

    def code_length(self, level: str) -> int:
        for name, length in self.level_lengths:
            if name == level.upper():
                return length
        raise ValueError(f"unknown administrative level {level!r}")


DEFAULT_SCHEME = CodeScheme()


def check_level(level: str) -> str:
    level = level.upper()
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}, got {level!r}")
    return level


def check_language(lang: str) -> str:
    lang = lang.upper()
    if lang not in LANGUAGES:
        raise ValueError(f"language must be one of {LANGUAGES}, got {lang!r}")
    return lang

"""Place-name normalisation as a Spark column expression.

The rule list is applied in order as literal, case-sensitive replace-all steps, exactly as
the catalogue's editors wrote the names; a single regular expression would change the
results, because later rules see the output of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monutally.scheme import DEFAULT_SCHEME, EDGE_CHARACTERS, CodeScheme


def clean_place_name(raw: Column | str, scheme: CodeScheme = DEFAULT_SCHEME) -> Column:
    """Cleaned place name: ordered replacements, cut at each delimiter, edge strip.

    Null stays null. A name with nothing left gives ''.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    for find, replacement in scheme.place_name_rules:
        c = F.replace(c, F.lit(find), F.lit(replacement))
    for delimiter in scheme.place_name_cuts:
        c = F.substring_index(c, delimiter, 1)
    return F.btrim(c, F.lit(EDGE_CHARACTERS))


def fold_name(name: Column | str) -> Column:
    """Name folded for comparison: edge characters U+0000-U+0020 removed, lower case.

    Each letter is mapped to one letter on its own (simple case mapping), so a final Σ gives σ like
    any other and İ gives i.
    """
    c = F.btrim(F.col(name) if isinstance(name, str) else name, F.lit(EDGE_CHARACTERS))
    letters = F.split(F.replace(c, F.lit("İ"), F.lit("i")), "")
    return F.array_join(F.transform(letters, lambda letter: F.lower(letter)), "")

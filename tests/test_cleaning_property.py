"""The Spark place-name cleaner equals a plain sequential implementation on random text."""

from hypothesis import given, settings
from hypothesis import strategies as st

from monutally.functions import clean_place_name
from monutally.scheme import EDGE_CHARACTERS, PLACE_NAME_CUTS, PLACE_NAME_RULES

# Fragments that the rules react to, mixed with ordinary letters and edge characters.
FRAGMENTS = [find for find, _ in PLACE_NAME_RULES] + list(PLACE_NAME_CUTS) + [
    "Зоря",
    "Кам",
    "a",
    " ",
    "\t",
    "\n",
    "'",
    "|",
    "(",
    ")",
    "ї",
]


def clean_in_python(text: str) -> str:
    for find, replacement in PLACE_NAME_RULES:
        text = text.replace(find, replacement)
    for delimiter in PLACE_NAME_CUTS:
        text = text.split(delimiter, 1)[0]
    return text.strip(EDGE_CHARACTERS)


names = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1, max_size=300)


@settings(max_examples=5, deadline=None)
@given(names)
def test_cleaner_equals_sequential_replacement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean_place_name("v")).collect()]
    assert got == [clean_in_python(v) for v in values]

"""Upload-time parsing equals a plain Python reading of the accepted format."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from monutally.functions import parse_upload_time

ACCEPTED = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?", re.ASCII
)


def read_in_python(text):
    m = ACCEPTED.fullmatch(text) if text is not None else None
    if not m:
        return None
    year, month, day, hour, minute, second = (int(g) for g in m.groups()[:6])
    micros = int((m.group(7) or "0")[:6].ljust(6, "0"))
    try:
        value = dt.datetime(year, month, day, hour, minute, second, micros)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def two(lo, hi):
    return st.integers(lo, hi).map(lambda n: f"{n:02d}")


texts = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
        st.integers(1990, 2030).map(str),
        two(0, 14),
        two(0, 32),
        st.sampled_from(["T", " ", "t", "_"]),
        two(0, 25),
        two(0, 60),
        two(0, 60),
        st.sampled_from(["", ".1", ".123", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+03:00", "-02:30", "+0300", "z", "+14:00"]),
    ),
    st.sampled_from(["", "unknown", "22.09.2013 22:45", "2022-10-01", None]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=400))
def test_parsing_equals_python_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_upload_time("v")).collect()]
    assert got == [read_in_python(v) for v in values]

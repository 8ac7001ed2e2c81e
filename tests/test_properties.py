"""Property tests: decoding agrees with Python, forgetting is idempotent, labelling
with a one-row-per-cell lookup keeps every trip."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from faretrail.operators.cleaning import forget_taxis, parse_forget_list
from faretrail.operators.geocoding import dedup_lookup, geocode_both, with_cell_key
from tests.rows import forget_df, trip, trips_df, zones_df

hex_texts = st.one_of(
    st.text(alphabet="0123456789abcdefABCDEF", min_size=1, max_size=17),
    st.text(alphabet="0123456789abcdefxyz_- ", max_size=6),
    st.integers(min_value=0, max_value=2**64).map(lambda v: f"{v:x}"),
    st.integers(min_value=0, max_value=2**63 - 1).map(lambda v: f" 0x{v:X} "),
)


def python_cell(text: str):
    digits = text.strip()
    if digits[:2].lower() == "0x":
        digits = digits[2:]
    if not 1 <= len(digits) <= 16 or any(c not in "0123456789abcdefABCDEF" for c in digits):
        return None
    value = int(digits, 16)
    return value if value < 2**63 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(hex_texts, min_size=1, max_size=40))
def test_cell_decoding_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.t, r.c) for r in with_cell_key(df, "t", 16, "c").collect()]
    assert got == [(t, python_cell(t)) for t in texts]


taxi_ids = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=30)), max_size=30)
requests = st.lists(st.integers(min_value=0, max_value=30), max_size=6)


@settings(max_examples=15, deadline=None)
@given(taxi_ids, requests)
def test_forgetting_twice_changes_nothing(spark, ids, listed):
    trips = trips_df(spark, [trip(taxi_id=i) for i in ids])
    forget = parse_forget_list(forget_df(spark, [f"{v:03d}" for v in listed]))
    once = forget_taxis(trips, forget)
    twice = forget_taxis(once, forget)
    expected = sorted((i is None, i) for i in ids if i is None or i not in listed)
    assert sorted((r.taxi_id is None, r.taxi_id) for r in once.collect()) == expected
    assert twice.count() == once.count()


cells = st.integers(min_value=1, max_value=2**40)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(cells, cells), min_size=1, max_size=20), st.lists(cells, max_size=10))
def test_one_row_per_cell_lookup_keeps_every_trip(spark, ends, lookup_cells):
    trips = trips_df(spark, [trip(pickup_h3_index=f"{a:x}", dropoff_h3_index=f"{b:x}") for a, b in ends])
    # Made-up lookup lines, each cell listed twice with different labels.
    lines = [(str(c), f"Z{c % 7}", "B", "1") for c in lookup_cells] + [
        (f"0{c}", f"Y{c % 5}", "B", "2") for c in lookup_cells
    ]
    zones = zones_df(spark, lines or [("1", "Z", "B", "1")])
    assert geocode_both(trips, dedup_lookup(zones)).count() == len(ends)

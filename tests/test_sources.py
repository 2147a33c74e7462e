"""Readers and parsers: CSV round trips, LIBSVM lines, type inference, request lines."""

from __future__ import annotations

import re

import pytest

from tabfit.sources.csv import CsvShapeError, read_csv, write_csv
from tabfit.sources.libsvm import entries_long, parse_libsvm_lines, read_libsvm
from tabfit.sources.records import parse_request_lines


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up rows with separators, quotes, line breaks, spaces and a zero-padded id.
    rows = [
        (1, "0007", " admin", 'said "no", twice'),
        (2, "0010", "ADMIN ", "line one\nline two"),
        (3, "0100", "été", None),
    ]
    df = spark.createDataFrame(rows, "id int, code string, job string, note string")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, infer_types=False).orderBy("id").collect()
    assert [tuple(r) for r in back] == [(str(a), b, c, d) for a, b, c, d in rows]
    typed = read_csv(spark, path)
    assert dict(typed.dtypes)["id"] == "int"


def test_ragged_csv_is_an_error_and_index_col_realigns(spark, tmp_path):
    path = tmp_path / "ragged"
    path.mkdir()
    # Made-up export: two header names, three fields per row (an unnamed row number first).
    (path / "part-0.csv").write_text("a,b\n0,1.5,x\n1,2.5,y\n")
    with pytest.raises(CsvShapeError):
        read_csv(spark, str(path))
    fixed = read_csv(spark, str(path), index_col="row_no").orderBy("row_no").collect()
    assert [tuple(r) for r in fixed] == [(0, 1.5, "x"), (1, 2.5, "y")]


_NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _brute_force(line):
    tokens = line.split()
    if not tokens or not _NUM.match(tokens[0]):
        return None
    out = []
    last = 0
    for t in tokens[1:]:
        i, sep, v = t.partition(":")
        if not sep or not i.isdigit() or not _NUM.match(v) or int(i) < 1 or int(i) > 2**31 - 1:
            return None
        if int(i) <= last:
            return None
        last = int(i)
        out.append((int(i) - 1, float(v)))
    return float(tokens[0]), out


LINES = [
    "1.5 1:2 3:0.5",
    "  -2  2:1e3   5:-0.25  ",
    "3",
    "4 0:1.0",
    "5 2:1 2:3",
    "6 3:1 2:1",
    "7 1=0.5",
    "1:2 3:4",
    "",
    "   ",
    "8 1:abc",
    "9 99999999999:1",
    "10 1:1,5",
    "+.5 7:.25",
    "11 04:1",
]


def test_libsvm_parse_matches_brute_force(spark):
    # Made-up lines, well formed and malformed.
    df = spark.createDataFrame(list(enumerate(LINES)), "sample_id long, line string")
    parsed = {r.sample_id: r for r in parse_libsvm_lines(df).collect()}
    for i, line in enumerate(LINES):
        want = _brute_force(line)
        got = parsed[i]
        if want is None:
            assert not got.well_formed, line
        else:
            assert got.well_formed, line
            assert got.label == want[0]
            assert list(zip(got.idx, got.value)) == want[1]
    long = entries_long(parse_libsvm_lines(df)).where("sample_id = 2").collect()
    assert [(r.idx, r.value) for r in long] == [(None, None)]


def test_libsvm_reader_round_trip(spark, tmp_path):
    path = tmp_path / "data.txt"
    # Made-up LIBSVM text.
    path.write_text("1.0 1:0.5 3:2.0\n0.0 2:1.5\n")
    rows = read_libsvm(spark, str(path), num_features=3).collect()
    assert [r.label for r in rows] == [1.0, 0.0]
    assert rows[0].features.toArray().tolist() == [0.5, 0.0, 2.0]


def test_request_parsing_by_position(spark):
    # Made-up request lines: padded fields, a short line, extra fields, bad numbers.
    rows = [
        (1, "survival", " 1 ; male ;22.5;0;0;7.25;S"),
        (2, "survival", "3;female"),
        (3, "survival", "2;female;n/a;1;0;12,5;C;extra;fields"),
        (4, "tract", ""),
    ]
    df = spark.createDataFrame(rows, "request_id long, target string, line string").selectExpr(
        "request_id", "timestamp'2026-01-01 00:00:00' as received_at", "target", "line"
    )
    got = {(r.request_id, r.position): r for r in parse_request_lines(df).collect()}
    assert got[(1, 1)].text == "1" and got[(1, 1)].number == 1.0
    assert got[(1, 2)].text == "male" and got[(1, 2)].number is None
    assert got[(1, 3)].number == 22.5
    assert got[(2, 2)].text == "female" and got[(2, 3)].text is None
    assert got[(3, 3)].text == "n/a" and got[(3, 3)].number is None
    assert got[(3, 6)].text == "12,5" and got[(3, 6)].number is None
    assert (3, 8) not in got
    assert got[(4, 1)].text == "" and got[(4, 2)].text is None
    assert sum(1 for k in got if k[0] == 4) == 13


def test_rejection_reasons(spark):
    from tabfit.operators.scoring import validate_against, validate_requests

    # Made-up survival requests.
    rows = [
        (1, "survival", "1;male;22;0;0;7.25;S"),
        (2, "survival", "1;male;22"),
        (3, "survival", "1;male;22.5x;0;0;7.25;S"),
        (4, "survival", "1;MALE;22;0;0;7.25;S"),
        (5, "survival", "1.5;martian;22;0;0;7.25;S"),
        (6, "rocket", "1"),
    ]
    df = spark.createDataFrame(rows, "request_id long, target string, line string")
    vocab = {"survival": {"sex": ["male", "female"], "embarked": ["S", "C", "Q"]}}
    known = spark.createDataFrame([("survival", f, v) for f, vs in vocab["survival"].items() for v in vs], KNOWN)
    by_table = {r.request_id: r.reason for r in validate_against(df, known, ["survival"]).collect()}
    got = {r.request_id: r.reason for r in validate_requests(df, vocab).collect()}
    assert by_table == got == {1: None, 2: "too_few_fields", 3: "bad_number", 4: "unseen_category",
                   5: "bad_number", 6: "unknown_target"}


def test_a_late_bad_record_still_fails_the_read(spark, tmp_path):
    path = tmp_path / "late"
    path.mkdir()
    # Made-up export whose last record has an extra field.
    (path / "part-0.csv").write_text("a,b\n" + "".join(f"{i},{i}\n" for i in range(50)) + "9,9,9\n")
    df = read_csv(spark, str(path), infer_types=False, sample_records=5)
    with pytest.raises(Exception):
        df.collect()
    with pytest.raises(CsvShapeError):
        read_csv(spark, str(path), full_check=True)


_TOKENS = ["1", "-2.5", "+.5", "1e3", "x", "", "1:2", "2:0", "3:-1.5", "0:1", "2=1", "4:", ":3", "5:1,5", "10:7", "7:.25"]


def test_libsvm_parse_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up lines from valid and broken tokens, with leading and doubled spaces.
    line = st.tuples(
        st.lists(st.sampled_from(_TOKENS), max_size=6), st.sampled_from([" ", "  "]), st.booleans()
    ).map(lambda t: (" " if t[2] else "") + t[1].join(t[0]))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(line, min_size=1, max_size=40))
    def check(lines):
        df = spark.createDataFrame(list(enumerate(lines)), "sample_id long, line string")
        parsed = {r.sample_id: r for r in parse_libsvm_lines(df).collect()}
        for i, text in enumerate(lines):
            want = _brute_force(text)
            got = parsed[i]
            assert got.well_formed == (want is not None), text
            if want is not None:
                assert got.label == want[0]
                assert list(zip(got.idx, got.value)) == want[1]

    check()


_FIELD_TOKENS = ["1", "2", " 3 ", "-1", "22.5", ".5", "1e2", "n/a", "12,5", "", "male", "female", " male", "MALE", "S", "C", "Q", "x"]
_SURVIVAL_KINDS = ["int", "text", "double", "int", "int", "double", "text"]
_SURVIVAL_VOCAB = {1: {"male", "female"}, 6: {"S", "C", "Q"}}


def _reason_by_hand(line):
    fields = [f.strip() for f in line.split(";")]
    if len(fields) < len(_SURVIVAL_KINDS):
        return "too_few_fields"
    for f, kind in zip(fields, _SURVIVAL_KINDS):
        if kind == "int" and not re.fullmatch(r"[+-]?[0-9]+", f):
            return "bad_number"
        if kind == "double" and not _NUM.match(f):
            return "bad_number"
    for pos, seen in _SURVIVAL_VOCAB.items():
        if fields[pos] not in seen:
            return "unseen_category"
    return None


def test_request_reasons_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tabfit.operators.scoring import validate_against, validate_requests

    # Made-up request lines built from valid and broken field values.
    line = st.lists(st.sampled_from(_FIELD_TOKENS), min_size=0, max_size=9).map(";".join)
    vocab = {"survival": {"sex": ["male", "female"], "embarked": ["S", "C", "Q"]}}

    known = spark.createDataFrame([("survival", f, v) for f, vs in vocab["survival"].items() for v in vs], KNOWN)

    @settings(max_examples=6, deadline=None)
    @given(st.lists(line, min_size=1, max_size=60))
    def check(lines):
        rows = [(i, "survival", text) for i, text in enumerate(lines)]
        df = spark.createDataFrame(rows, "request_id long, target string, line string")
        got = {r.request_id: r.reason for r in validate_requests(df, vocab).collect()}
        assert got == {r.request_id: r.reason for r in validate_against(df, known, ["survival"]).collect()}
        for i, text in enumerate(lines):
            assert got[i] == _reason_by_hand(text), text

    check()


KNOWN = "target string, field string, value string"


def test_validation_against_two_million_values(spark):
    from tabfit.operators.scoring import validate_against

    known = spark.range(2_000_000).selectExpr("'survival' target", "'sex' field", "concat('v', id) value")
    known = known.union(spark.createDataFrame([("survival", "embarked", "S")], KNOWN))
    # Made-up requests: most share one value, a few have one that nobody has seen.
    sex = "if(id % 50 = 0, concat('new', id % 3), if(id % 3 = 0, 'v7', concat('v', id * 97)))"
    requests = spark.range(20_000).selectExpr("id request_id", "'survival' target", f"concat_ws(';', 1, {sex}, 2, 0, 0, 1, 'S') line")
    got = validate_against(requests, known).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in got} == {None: 19_600, "unseen_category": 400}

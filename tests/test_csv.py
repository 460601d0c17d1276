from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fenceline.sources.csv import load_cached_csv, read_csv, read_written_csv, write_csv
from fenceline.sources.csv_lines import (
    find_invalid_lines,
    parse_valid_lines,
    infer_types,
)
from fenceline.sources.tables import Table
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import NAN, get_largest_partition_fraction, rows

SCHEMA = "id bigint, x double, text string"
SPECIAL_CHARACTERS = ',"\\\r\n\t #\x00\ufeffé'


@given(
    st.lists(
        st.tuples(st.floats(allow_nan=False), st.text(SPECIAL_CHARACTERS) | st.text()),
        min_size=30,
    )
)
def test_round_trips_arbitrary_floats_and_strings(spark, frame, tmp_path, value_pairs):
    records = [
        (row_id, *pair)
        for row_id, pair in enumerate(
            [*value_pairs, *((0.1, text) for text in EDGE_CASE_STRINGS)]
        )
    ]
    write_csv(frame(records, SCHEMA), str(tmp_path / "table"))
    expected = [(row_id, x, text or None) for row_id, x, text in records]
    assert rows(read_written_csv(spark, str(tmp_path / "table"), SCHEMA)) == expected


def test_round_trips_special_character_combinations(spark, frame, tmp_path):
    records = [
        ("".join(chars),) * 2
        for length in (1, 2, 3)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    write_csv(frame(records, "first string, last string"), str(tmp_path / "table"))
    assert rows(
        read_written_csv(spark, str(tmp_path / "table"), "first string, last string")
    ) == sorted(records)


def test_missing_values_are_written_as_empty_fields(frame, tmp_path):
    write_csv(
        frame([(1, NAN, ""), (2, None, None)], SCHEMA).coalesce(1),
        str(tmp_path / "table"),
    )
    [part_file] = (tmp_path / "table").glob("*.csv")
    assert part_file.read_text() == "id,x,text\n1,,\n2,,\n"


def test_does_not_overwrite_directory_with_unrelated_files(frame, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(frame([], SCHEMA), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_infers_schema_across_mixed_line_endings_and_puts_key_first(spark, tmp_path):
    header = b"x,id,text,flag,none,n"
    (tmp_path / "a.csv").write_bytes(
        header + b'\r\n1.5,1,"a\r\nb\nc",True,,9007199254740993\r\n,2,7,,,\r\n'
    )
    (tmp_path / "b.csv").write_bytes(
        header + b"\n99999999999999999999,3,NA,false,,-4\n"
    )
    df = read_csv(spark, str(tmp_path), key="id")
    assert dict(df.dtypes) == dict(
        id="bigint",
        x="double",
        text="string",
        flag="boolean",
        none="string",
        n="bigint",
    )
    assert rows(df) == [
        (1, 1.5, "a\r\nb\nc", True, None, 9007199254740993),
        (2, None, "7", None, None, None),
        (3, 1e20, "NA", False, None, -4),
    ]


@pytest.mark.parametrize("end", [b"\n", b"\r\n"])
@pytest.mark.parametrize("multi_line", [True, False])
def test_skips_blank_lines_but_keeps_all_null_records(spark, tmp_path, end, multi_line):
    (tmp_path / "wide.csv").write_bytes(
        end.join([b"id,text", b"1,a", b"", b",", b"2,b", b"", b""])
    )
    (tmp_path / "narrow.csv").write_bytes(end.join([b"id", b"1", b"", b"2", b"", b""]))
    wide_df, narrow_df = (
        read_csv(spark, str(tmp_path / name), multi_line=multi_line)
        for name in ("wide.csv", "narrow.csv")
    )
    assert (rows(wide_df), wide_df.count()) == ([(None, None), (1, "a"), (2, "b")], 3)
    assert rows(narrow_df) == [(1,), (2,)]


@pytest.mark.parametrize("record", [b"7", b"7,a,b"])
def test_raises_on_record_with_wrong_field_count(spark, tmp_path, record):
    (tmp_path / "a.csv").write_bytes(b"id,text\r\n1,a\r\n" + record + b"\r\n")
    with pytest.raises(Exception, match="Malformed record in .*: 7"):
        read_csv(spark, str(tmp_path))


def test_accepts_unnamed_index_column_as_key(spark, tmp_path):
    (tmp_path / "indexed.csv").write_bytes(b",x\r\n0,a\r\n1,b\r\n")
    df = read_csv(spark, str(tmp_path), key="_c0")
    assert (df.columns, rows(df)) == (["_c0", "x"], [(0, "a"), (1, "b")])


def test_splits_large_file_across_partitions_when_multi_line_is_disabled(
    spark, tmp_path, configure
):
    (tmp_path / "large.csv").write_bytes(
        b'id,x,"text"\r\n' + b"".join(b'%d,0.5,"a,b"\r\n' % n for n in range(5_000))
    )
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    df = read_csv(spark, str(tmp_path), SCHEMA, multi_line=False)
    assert rows(df) == [(row_id, 0.5, "a,b") for row_id in range(5_000)]
    assert get_largest_partition_fraction(df) < 0.2


def test_rejects_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,x,text\n1,2,3\n")
    (tmp_path / "swapped.csv").write_bytes(b"x,id,text\r\n1,2,3\r\n")
    with pytest.raises(ValueError, match="swapped.csv"):
        read_csv(spark, str(tmp_path), SCHEMA)


def test_cache_is_built_reused_refreshed_and_repaired(
    spark, tmp_path, no_success_markers
):
    def fetch(sql_expr: str, refresh: bool = False) -> tuple:
        cached = load_cached_csv(
            spark,
            str(tmp_path),
            "id int",
            lambda: spark.sql(f"SELECT int({sql_expr}) AS id"),
            refresh,
        )
        return cached.hit, rows(cached.rows)

    assert fetch("1") == (False, [(1,)])
    assert fetch("2") == (True, [(1,)])
    with pytest.raises(Exception, match="made-up outage"):
        fetch("raise_error('made-up outage')", refresh=True)
    assert fetch("2") == (True, [(1,)])
    assert fetch("3", refresh=True) == (False, [(3,)])
    max(tmp_path.glob("version=*/*.csv")).unlink()
    assert fetch("4") == (False, [(4,)])


def test_lines_are_parsed_strictly(frame):
    # Synthetic lines, most of them intentionally malformed.
    valid_lines = {
        '1,"2.5e1"," a,""b""\\"': (1, 25.0, ' a,"b"\\'),
        '-0,"",': (0, None, None),
    }
    invalid_lines = {
        "1,2": "fields",
        '1,2,"open': "fields",
        '1,2,in"side': "fields",
        ",word,a": "key",
        "1,word,a": "number",
    }
    lines_df = frame(
        [(line,) for line in ["", "id,x,text", *valid_lines, *invalid_lines]],
        "line string",
    )
    table = Table("made_up", {"id": "bigint", "x": "double", "text": "string"})
    assert {
        row[0]: row[1:] for row in rows(parse_valid_lines(lines_df, table, "id"))
    } == valid_lines
    assert dict(rows(find_invalid_lines(lines_df, table, "id"))) == invalid_lines


def test_single_nonconforming_value_widens_inferred_type(frame):
    lines_df = frame(
        [("1,1,1,",), ("-2,1234567890123456789,1.,",), ("not,enough",)], "line string"
    )
    assert rows(infer_types(lines_df, ["a", "b", "c", "d"])) == [
        ("a", 1, 0, 2, 0, 0, "bigint"),
        ("b", 2, 0, 1, 1, 0, "double"),
        ("c", 3, 0, 1, 0, 1, "string"),
        ("d", 4, 2, 0, 0, 0, "string"),
    ]

"""Test CSV reading, validation and writing. All malformed records are synthetic."""

import csv
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, read_csv_parts, get_physical_plan
from tillcast.errors import (
    ConfigurationError,
    DestinationError,
    MissingColumnError,
    MissingInputError,
    MissingNameError,
)
from tillcast.functions.csv_fields import MISSING_MARKERS
from tillcast.operators import csv_checks, csv_lines
from tillcast.operators.cleaning import zero_fill
from tillcast.sources.csv import read_csv, read_fields, screen_csv, write_csv
from tillcast.sources.csv_archive import CsvArchive

ALPHABET = ['""', *'"",,a7 \t\\#\n\r\u00e9\u2028']


@pytest.fixture
def csv_file(tmp_path):
    def write(content: str, name: str = "input.csv") -> str:
        (tmp_path / name).write_bytes(content.encode())
        return str(tmp_path / name)

    return write


def random_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices(ALPHABET, k=rng.randrange(7))) for _ in range(count)]


def reference_parse_fields(record: str, num_columns: int) -> list[str | None] | None:
    """Parse a record with Python's strict CSV reader, returning None if it is malformed."""
    try:
        *fields, _ = next(csv.reader([record + ",end"], strict=True))
    except csv.Error:
        return None
    fields = [None if field in MISSING_MARKERS else field for field in fields]
    return (
        fields + [None] * (num_columns - len(fields))
        if len(fields) <= num_columns
        else None
    )


@pytest.mark.parametrize("source", ["records", "file"])
def test_parsing_random_records_matches_python_strict_reader(
    spark, frame, workspace, source
):
    texts = random_texts(4000)
    records_df = frame(
        [("f.csv", text) for text in texts], "file_path string, record_text string"
    )
    if source == "records":
        fields_df = csv_checks.parse_records(records_df, ["a", "b", "c"])
    else:
        headers_df = frame([("f.csv", "a,b,c")], "file_path string, header_text string")
        CsvArchive(headers_df, records_df.repartition(3)).restore(
            ["f.csv"], workspace.path()
        )
        fields_df = read_fields(spark, workspace.path("f.csv"))
    expected = [reference_parse_fields(text, 3) for text in texts if text]
    rows = fields_df.collect()
    assert len(rows) == len(expected)
    assert_rows_equal(
        [row[:3] for row in rows if row.malformed_record is None],
        filter(None, expected),
    )
    malformed = [text for text in texts if text and not reference_parse_fields(text, 3)]
    assert sorted(filter(None, (row.malformed_record for row in rows))) == sorted(
        malformed
    )


def test_random_strings_and_extreme_numbers_round_trip(spark, frame, workspace):
    numbers = [
        (-(2**63), 5e-324),
        (2**63 - 1, 1.7976931348623157e308),
        (None, 0.1 + 0.2),
    ]
    texts = random_texts(3000) + ["x" * 100_000, "nul\0", "\ufeffmark"]
    rows = [(text, *numbers[index % 3], text[::-1]) for index, text in enumerate(texts)]
    df = frame(rows, "first string, whole long, real double, last string")
    assert write_csv(df.repartition(3), workspace.path("copy.csv")) == len(rows)
    actual = read_csv(spark, workspace.path("copy.csv"), df.schema).collect()
    assert sorted(map(repr, map(tuple, actual))) == sorted(
        repr((first or None, long_value, double_value, last or None))
        for first, long_value, double_value, last in rows
    )


@pytest.mark.parametrize("schema", ["only string", "one string, other string"])
def test_all_null_rows_round_trip(spark, frame, workspace, schema):
    rows = [(None,) * len(schema.split(","))] * 3
    write_csv(frame(rows, schema), workspace.path("nulls.csv"))
    assert_rows_equal(
        read_csv(spark, workspace.path("nulls.csv"), StructType.fromDDL(schema)), rows
    )


def test_infers_schema_and_fills_missing_values(spark, csv_file):
    uri = csv_file(
        ",id,day,qty,price,note,ok,empty\n"
        '0,1,19970101,1,1.5,"a, ""x""",True,\n'
        "1,3000000000,19970102,,NA,,False,\n"
    )
    df = zero_fill(read_csv(spark, uri))
    assert csv_checks.schema_to_ddl(df.schema) == (
        "id INT, day INT, qty FLOAT, price FLOAT, note VARCHAR(255), ok BOOLEAN, empty FLOAT"
    )
    assert_rows_equal(
        df,
        [
            (1, 19970101, 1.0, 1.5, 'a, "x"', True, 0.0),
            (3000000000, 19970102, 0.0, 0.0, "0", False, 0.0),
        ],
    )


def test_single_record_determines_type_in_both_inference_paths(spark, frame, csv_file):
    text_type = csv_checks.TEXT_TYPE
    type_by_value = {
        "+7": "INT",
        "7.0": "FLOAT",
        "9" * 20: "FLOAT",
        "": "FLOAT",
        "30d": text_type,
    }
    type_by_value |= {
        " 7": text_type,
        "1e999": text_type,
        "Infinity": text_type,
        "True": text_type,
    }
    header = ",".join(f"c{index}" for index in range(len(type_by_value)))
    texts = [",".join("1" * len(type_by_value))] * 50 + [",".join(type_by_value)]

    schema = read_csv(spark, csv_file("\n".join([header, *texts]))).schema
    assert [f.dataType for f in schema] == [
        csv_checks.SQL_TO_SPARK_TYPES[t] for t in type_by_value.values()
    ]
    types_df = csv_checks.infer_column_types(
        frame([("f", header)], "file_path string, header_text string"),
        frame(
            [("f", record) for record in texts], "file_path string, record_text string"
        ),
    )
    assert [row.sql_type for row in types_df.orderBy("position").collect()] == [
        *type_by_value.values()
    ]


def test_rejected_records_keep_raw_values_and_first_error(spark, csv_file):
    uri = csv_file(
        "note,qty,price\nfine,1.0,2\n\nshort\nlengthy,two,free\nlengthy,1,2\na,1,2,3\n"
    )
    schema = StructType.fromDDL("price double, qty long, note string")
    with screen_csv(read_fields(spark, uri), schema, max_text=5) as records:
        assert_rows_equal(records.accepted, [(2.0, 1, "fine"), (None, None, "short")])
        assert_rows_equal(
            records.rejected,
            [
                ("lengthy", "two", "free", None, "bad_number", "qty"),
                ("lengthy", "1", "2", None, "too_long", "note"),
                ("a", "1", "2", "a,1,2,3", "malformed", None),
            ],
        )


def test_read_csv_raises_on_invalid_record(spark, csv_file):
    df = read_csv(spark, csv_file("qty\n1\ntwo\n"), StructType.fromDDL("qty long"))
    with pytest.raises(PySparkException, match="two"):
        df.collect()


def test_read_csv_evaluates_each_field_once(spark, csv_file):
    uri = csv_file("id,price,record_text\n1,2.5,tea\n1,2.5,tea\n\nNA,,None\n7\n")
    df = read_csv(
        spark, uri, StructType.fromDDL("id long, price double, record_text string")
    )
    missing_marker_checks = get_physical_plan(df).count("#N/A N/A")
    assert missing_marker_checks == 3
    assert_rows_equal(
        df, [(1, 2.5, "tea"), (1, 2.5, "tea"), (None, None, None), (7, None, None)]
    )


def test_invalid_record_raises_even_when_no_columns_are_used(spark, csv_file):
    df = read_csv(spark, csv_file("qty\n1\ntwo\n"), StructType.fromDDL("qty long"))
    with pytest.raises(PySparkException, match="two"):
        df.count()


def test_handles_crlf_bom_and_special_characters_in_column_names(spark, csv_file):
    df = read_csv(spark, csv_file('\ufeffa.b,"c, `d`"\r\n1,"x\r\ny"\r\n2,z\r\n'))
    assert df.columns == ["a.b", "c, `d`"]
    assert_rows_equal(df, [(1, "x\r\ny"), (2, "z")])


@pytest.fixture
def small_blocks(cluster_like):
    """Yield a session that reads files in 300-byte input splits."""
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield cluster_like
    cluster_like.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("oddity", [None, "only spaces", "line breaks"])
def test_large_file_is_split_across_tasks(small_blocks, csv_file, line_end, oddity):
    texts = [
        text for text in random_texts(3000) if text and reference_parse_fields(text, 3)
    ]
    if oddity == "line breaks":
        # These fields span several input splits and contain lines that look like complete records.
        texts.insert(
            500, 'a"b,"' + f'1,"",3{line_end}' * 200 + '","' + line_end * 400 + '"'
        )
    else:
        texts = [
            text for text in texts if line_end not in text and (oddity or text.strip())
        ]
    uri = csv_file(line_end.join(["a,b,c", *texts, "", "1,2,3,4"]))
    rows = (
        read_fields(small_blocks, uri)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    valid_rows = [row[:3] for row in rows if row.malformed_record is None]
    assert_rows_equal(valid_rows, [reference_parse_fields(text, 3) for text in texts])
    assert [row.malformed_record for row in rows if row.malformed_record] == ["1,2,3,4"]
    assert len({row.task for row in rows}) >= 8


@pytest.mark.parametrize("session", ["spark", "small_blocks"])
def test_malformed_quoting_does_not_affect_other_lines(request, csv_file, session):
    malformed = ['1,"DE"x,tea', '2,"FR,tea', '3,FR,"tea', '4,FR,"tea']
    valid = ["a,b,c", *["5,FR,tea"] * 100, '6,"two\nlines",tea']
    records = [
        malformed[0],
        malformed[1],
        *valid,
        malformed[2],
        valid[-1],
        malformed[3],
        *valid[:-1],
    ]
    uri = csv_file("\n".join(["a,b,c", *records]))
    rows = read_fields(request.getfixturevalue(session), uri).collect()
    assert sorted(filter(None, (row.malformed_record for row in rows))) == malformed
    expected = [
        reference_parse_fields(record, 3)
        for record in records
        if record not in malformed
    ]
    assert_rows_equal([row[:3] for row in rows if not row.malformed_record], expected)


def reference_split_records(lines: list[str]) -> list[str]:
    """Group lines into the shortest validly quoted records, falling back to a single line."""
    records = []
    while lines:
        valid_lengths = (
            length
            for length in range(1, 30)
            if reference_parse_fields("\n".join(lines[:length]), 99)
        )
        length = next(valid_lengths, 1)
        records.append("\n".join(lines[:length]))
        lines = lines[length:]
    return list(filter(None, records))


@pytest.mark.parametrize("session", ["spark", "small_blocks"])
def test_parsing_random_text_is_independent_of_split_size(
    request, csv_file, monkeypatch, session
):
    if session == "small_blocks":
        monkeypatch.setattr(csv_lines, "MAX_BROADCAST_LINES", 0)
    content = "\n".join(random_texts(2000))
    uri = csv_file(f"a,b,c\n{content}\n")
    rows = read_fields(request.getfixturevalue(session), uri).collect()
    records = reference_split_records(content.split("\n"))
    expected = [reference_parse_fields(record, 3) or [record] for record in records]
    assert_rows_equal(
        [row[3:] if row.malformed_record else row[:3] for row in rows], expected
    )


def test_changing_split_size_between_passes_preserves_records(small_blocks, csv_file):
    fields_df = read_fields(small_blocks, csv_file("a,b" + '\n1,"two\nlines"' * 100))
    small_blocks.conf.set("spark.sql.files.maxPartitionBytes", "700")
    assert_rows_equal(fields_df, [("1", "two\nlines", None)] * 100)


@pytest.mark.parametrize("records", [1, 300])
def test_part_files_must_have_matching_headers(
    small_blocks, csv_file, tmp_path, records
):
    for name, header in {"part-0": "a,b", "part-1": "b,a"}.items():
        csv_file(header + '\n1,"two\nlines"' * records, name)
    with pytest.raises(Exception, match="CSV header"):
        read_fields(small_blocks, str(tmp_path)).collect()


@pytest.mark.parametrize("other_header", ["b,a", "", '"a",b'])
def test_header_mismatch_raises_with_single_line_records(
    spark, csv_file, tmp_path, other_header
):
    csv_file("a,b\n1,2\n3,4\n", "part-0")
    csv_file(f"{other_header}\n5,6\n", "part-1")
    with pytest.raises(Exception, match="CSV header differs"):
        read_fields(spark, str(tmp_path)).count()


def test_only_first_line_of_each_part_file_is_header(small_blocks, csv_file, tmp_path):
    parts = ["a,b\n" * 200, "a,b\n", "", "a,b\n\n,\nNA\n1,2\n1,2"]
    for index, content in enumerate(parts):
        csv_file(content, f"part-{index}")
    expected = [("a", "b")] * 199 + [(None, None), ("1", "2")] * 2
    assert_rows_equal(read_fields(small_blocks, str(tmp_path))["a", "b"], expected)


@pytest.mark.parametrize(
    "record, scans_before", [('1,"one line"', 1), ('1,"three\n\nlines"', 2)]
)
def test_each_action_scans_input_lines_once(spark, record, scans_before):
    texts = f"a,b\n{record}\n2,tea\n{record}".split("\n")
    lines_read = spark.sparkContext.accumulator(0)

    def read_line(index: int) -> tuple:
        lines_read.add(1)
        return texts[index], 0, 0, index

    lines_rdd = spark.sparkContext.range(len(texts), numSlices=1).map(read_line)
    lines_df = spark.createDataFrame(
        lines_rdd, "text string, file long, block long, line long"
    )
    records_df = csv_lines.assemble_records(lines_df, "\n")
    expected = [("a,b", True), (record, False), ("2,tea", False), (record, False)]
    for num_actions in (1, 2):
        assert_rows_equal(records_df.select("record_text", "is_header"), expected)
        assert lines_read.value == (scans_before + num_actions) * len(texts)


def test_invalid_inputs_raise_clear_errors(spark, csv_file, tmp_path):
    with pytest.raises(MissingInputError, match="absent.csv"):
        read_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(MissingColumnError, match="price"):
        read_csv(spark, csv_file("qty\n1\n"), StructType.fromDDL("price double"))
    with pytest.raises(MissingColumnError, match="no header"):
        read_csv(spark, csv_file("", "empty.csv"))
    with pytest.raises(ConfigurationError, match="repeats"):
        read_csv(spark, csv_file("qty,qty\n1,2\n", "twice.csv"))


def test_write_csv_overwrites_previous_output(frame, workspace):
    uri = workspace.path("out.csv")
    write_csv(frame([(1, "old")], "id int, note string"), uri)
    write_csv(frame([(2, float("nan"))], "id int, price double"), uri)
    assert read_csv_parts(uri) == ["id,price\n2,\n"]


@pytest.mark.parametrize("uri", [None, "", "s3a://bucket", "s3a://bucket/", "lake/.."])
def test_destination_requires_object_name(spark, uri):
    with pytest.raises(MissingNameError):
        write_csv(spark.range(1), uri)


def test_does_not_overwrite_directory_with_unrelated_files(spark, csv_file, tmp_path):
    csv_file("id\n1\n", "keep.csv")
    with pytest.raises(DestinationError, match="keep.csv"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.csv").exists()
